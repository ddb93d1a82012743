"""Detect periodic beaconing. Bot and keylogger callbacks are too low-volume for the scan, flood and theft rules."""

from fractions import Fraction

from pyspark.sql import DataFrame

from wiresift.errors import InputError
from wiresift.frames import derive, aliased_columns
from wiresift.functions.sql import micros_to_seconds
from wiresift.operators.packets import IS_USABLE_PACKET
from wiresift.operators.spans import period_index, starts_session

MIN_CONTACTS = 10
MAX_JITTER = Fraction(1, 4)
# A packet starts a new contact if its channel has been idle for more than this many seconds.
CONTACT_GAP = 1

CHANNEL_KEY = ("ip_src", "ip_dst", "ip_proto", "dst_port")
_CHANNEL_PARTITION = f"PARTITION BY {', '.join(CHANNEL_KEY)}"


def find_contacts(packets: DataFrame, contact_gap: float = CONTACT_GAP) -> DataFrame:
    """Return the start time (`ts_us`) of each contact: a channel's first packet after an idle gap.

    Packets are pre-aggregated to one row per channel and `contact_gap` period before the shuffle. A channel's row
    count in a task is therefore bounded by the capture duration rather than by its traffic volume.
    """
    periods = (
        packets.filter(IS_USABLE_PACKET)
        .groupBy(
            *CHANNEL_KEY,
            *aliased_columns({"period": period_index("ts_us", contact_gap)}),
        )
        .agg(*aliased_columns({"ts_us": "min(ts_us)", "last_us": "max(ts_us)"}))
    )
    with_idle_time = derive(
        periods,
        {
            "silence_us": f"ts_us - lag(last_us) OVER ({_CHANNEL_PARTITION} ORDER BY ts_us)"
        },
    )
    return with_idle_time.filter(starts_session("silence_us", contact_gap)).select(
        *CHANNEL_KEY, "ts_us"
    )


def detect_beacons(
    packets: DataFrame,
    min_contacts: int = MIN_CONTACTS,
    max_jitter: Fraction = MAX_JITTER,
    contact_gap: float = CONTACT_GAP,
) -> DataFrame:
    """Compute `median_gap`, `jitter` and `is_beacon` for each channel with at least `min_contacts` contacts.

    Jitter is the median absolute deviation of the gaps between contacts, divided by their median. Unlike a standard
    deviation, it is robust to a few missed callbacks or an overnight pause. Both medians are exact, and `is_beacon`
    is evaluated with integer arithmetic.
    """
    if min_contacts < 2:
        raise InputError("A rhythm needs at least 2 contacts.")
    window_prefix = f"OVER ({_CHANNEL_PARTITION} ORDER BY ts_us"
    unbounded_window = (
        f"{window_prefix} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    gap_exprs = {
        "gap_us": f"ts_us - lag(ts_us) {window_prefix})",
        "n_gaps": f"count(1) {unbounded_window} - 1",
    }
    gaps = derive(find_contacts(packets, contact_gap), gap_exprs).filter(
        f"n_gaps + 1 >= {min_contacts}"
    )
    gaps = derive(
        _with_median_weight(gaps, "gap_us"),
        {"median_x2": f"sum(weight * gap_us) OVER ({_CHANNEL_PARTITION})"},
    )
    deviations = _with_median_weight(
        derive(gaps, {"distance_x2": "abs(2 * gap_us - median_x2)"}), "distance_x2"
    )
    channel_aggs = {
        "n_contacts": "count(1)",
        "first_us": "min(ts_us)",
        "last_us": "max(ts_us)",
        "median_gap": micros_to_seconds("max(median_x2) / 2"),
        "jitter": "sum(weight * distance_x2) / max(2 * median_x2)",
        "is_beacon": f"int({max_jitter.denominator}BD * sum(weight * distance_x2)"
        f" <= {max_jitter.numerator}BD * max(2 * median_x2))",
    }
    return deviations.groupBy(*CHANNEL_KEY).agg(*aliased_columns(channel_aggs))


def _with_median_weight(gaps: DataFrame, column: str) -> DataFrame:
    """Add a `weight` such that the weighted sum of `column` per channel equals twice its median."""
    ranked = derive(
        gaps,
        {
            "rank": f"row_number() OVER ({_CHANNEL_PARTITION} ORDER BY {column} NULLS LAST)"
        },
    )
    return derive(
        ranked,
        {"weight": "int(rank = (n_gaps + 1) DIV 2) + int(rank = n_gaps DIV 2 + 1)"},
    )
