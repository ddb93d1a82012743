"""Map flow exporter records to the dataset schema, and validate the connection table shared by all sources."""

from pyspark.sql import DataFrame

from wiresift.errors import require_columns
from wiresift.frames import derive, nullify_non_finite
from wiresift.functions.attacks import is_attack

# Maps exporter column names to dataset column names.
EXPORTER_COLUMN_MAPPING = {
    "pkSeqID": "session_id",
    "stime": "flow_start",
    "ltime": "flow_end",
    "dur": "duration",
    "proto": "proto_name",
    "saddr": "src_ip",
    "daddr": "dst_ip",
    "sport": "src_port",
    "dport": "dst_port",
    "pkts": "pkt_count",
    "bytes": "byte_count",
    "state": "tcp_state",
    "category": "label",
    "subcategory": "sub_label",
}
# Default `source_file` for inputs that lack the column.
IMPORTED_SOURCE = "csv_import"

# Rejection reasons and their SQL conditions, in evaluation order.
REJECTION_REASONS = {
    "no_time": "flow_start IS NULL",
    "no_address": "src_ip IS NULL OR dst_ip IS NULL",
    "bad_duration": "duration IS NULL OR duration < 0",
}
REJECTION_REASON = "CASE {} END".format(
    " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in REJECTION_REASONS.items()
    )
)


def standardize_flows(records: DataFrame) -> DataFrame:
    """Rename any exporter columns present, and add `is_attack` and `source_file`. Supports streaming DataFrames."""
    new_names = {old.lower(): new for old, new in EXPORTER_COLUMN_MAPPING.items()}
    flows = nullify_non_finite(
        records.toDF(*(new_names.get(name.lower(), name) for name in records.columns))
    )
    derived_exprs = (
        {"is_attack": is_attack("label")} if "label" in flows.columns else {}
    )
    if "source_file" not in flows.columns:
        derived_exprs["source_file"] = f"'{IMPORTED_SOURCE}'"
    return derive(flows, derived_exprs)


def require_connection_columns(flows: DataFrame) -> None:
    """Raise if a column needed to validate connections is missing, reporting its dataset and exporter names."""
    display_names = {
        new: f"{new} ({old})" for old, new in EXPORTER_COLUMN_MAPPING.items()
    }
    require_columns(
        (display_names.get(name, name) for name in flows.columns),
        (
            display_names[name]
            for name in ("flow_start", "src_ip", "dst_ip", "duration")
        ),
        "Cleaning",
    )


def valid_flows(flows: DataFrame) -> DataFrame:
    """Return the flows or sessions that have a start time, both addresses and a non-negative duration."""
    require_connection_columns(flows)
    return flows.filter(
        " AND ".join(f"NOT ({condition})" for condition in REJECTION_REASONS.values())
    )
