"""Command-line entry point for the batch job: `python -m wiresift CAPTURE_DIR CSV_DIR`."""

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import timedelta
from typing import NamedTuple, NoReturn

from pyspark.sql import SparkSession

from wiresift.errors import InputError
from wiresift.operators.scaling import SCALING_METHODS
from wiresift.plans.etl import (
    DEFAULT_SETTINGS,
    EtlSettings,
    detect_input_type,
    read_report,
    run_etl,
)
from wiresift.sinks.runs import RunStore

logger = logging.getLogger(__name__)


class RunResult(NamedTuple):
    """Result of a run: exit status 0 with the reported record count, or exit status 1 with an error message."""

    input_mode: str | None
    exit_status: int
    n_records: int | None = None
    message: str | None = None
    expired_runs: tuple[str, ...] = ()


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        raise InputError(message)


def _parse_args(argv: Sequence[str] | None) -> argparse.Namespace:
    parser = _ArgumentParser(
        prog="wiresift",
        description="Turn packet captures or flow CSV files into a cleaned, scaled dataset for intrusion detection.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "capture_dir",
        nargs="?",
        default="data/raw/pcap",
        help="captures; used whenever it exists",
    )
    parser.add_argument(
        "csv_dir",
        nargs="?",
        default="data/raw/csv",
        help="folder or pattern of flow CSV files",
    )
    parser.add_argument(
        "--output",
        default="data/processed",
        help="folder in which the run is published",
    )
    parser.add_argument(
        "--timeout",
        type=float,
        default=DEFAULT_SETTINGS.timeout,
        help="session timeout in seconds",
    )
    parser.add_argument(
        "--method",
        choices=SCALING_METHODS,
        default=DEFAULT_SETTINGS.method,
        help="how features are scaled",
    )
    parser.add_argument(
        "--split",
        action="store_true",
        help="write train, val and test sets, 70/15/15 per label",
    )
    parser.add_argument(
        "--seed", type=int, default=DEFAULT_SETTINGS.seed, help="seed of the split"
    )
    parser.add_argument(
        "--keep",
        type=int,
        metavar="N",
        help="list the runs before the last N, which may be removed",
    )
    parser.add_argument(
        "--grace-hours",
        type=float,
        default=0,
        help="spare runs replaced or written to more recently",
    )
    args = parser.parse_args(argv)
    if args.keep is not None and args.keep < 1:
        parser.error("--keep must be at least 1")
    if not args.grace_hours >= 0:
        parser.error("--grace-hours must be at least 0")
    return args


def run(
    argv: Sequence[str] | None = None, spark: SparkSession | None = None
) -> RunResult:
    """Run the job with the given command-line arguments. Failures are returned as a `RunResult` with exit status 1."""
    input_mode = None
    try:
        args = _parse_args(argv)
        settings = EtlSettings(
            args.method, args.timeout, split=args.split, seed=args.seed
        )
        spark = spark or SparkSession.builder.appName("wiresift").getOrCreate()
        input_mode = detect_input_type(spark, args.capture_dir, args.csv_dir)
        run_etl(spark, args.capture_dir, args.csv_dir, args.output, settings)
        n_records = read_report(spark, args.output).first()["n_records"]
        grace_period = timedelta(hours=args.grace_hours)
        retention_plan = (
            RunStore(spark, args.output).retention_plan(args.keep, grace_period)
            if args.keep
            else []
        )
        return RunResult(
            input_mode,
            0,
            n_records,
            expired_runs=tuple(
                entry.location for entry in retention_plan if entry.expired
            ),
        )
    except InputError as error:
        return RunResult(input_mode, 1, message=str(error))
    except Exception as error:
        logger.exception("The run failed")
        return RunResult(
            input_mode, 1, message=f"{type(error).__name__}: {error}".splitlines()[0]
        )


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wiresift").setLevel(logging.INFO)
    result = run(argv)
    if result.exit_status:
        print(f"wiresift: {result.message}", file=sys.stderr)
    else:
        print(f"wiresift: wrote {result.n_records} records from {result.input_mode}")
    for location in result.expired_runs:
        print(f"wiresift: expired: {location}")
    return result.exit_status
