"""Traffic labels and rule-based indicators for scans, floods and data exfiltration."""

from wiresift.functions.sql import MICROS_PER_SECOND, clip_lower

NORMAL = "Normal"
UNKNOWN = "Unknown"

# Traffic categories and the keywords that identify them in a capture file name. The first match wins.
CATEGORY_KEYWORDS = {
    "DDoS": ("ddos",),
    "DoS": ("dos",),
    "Reconnaissance": ("recon", "scan"),
    "Theft": ("theft", "keylog", "exfil"),
    NORMAL: ("normal", "benign"),
}
CATEGORIES = tuple(CATEGORY_KEYWORDS)

# Thresholds for the three attack indicators.
SCAN_MAX_PACKETS = 3
SCAN_DURATION_THRESHOLD_SECONDS = 1
FLOOD_THRESHOLD_PACKETS_PER_SECOND = 1000
EXFIL_THRESHOLD_BYTES = 1_000_000
EXFIL_DURATION_THRESHOLD_SECONDS = 60

# Lower bound on the duration in rate calculations, so single-packet flows don't divide by zero.
MIN_DURATION_SECONDS = "1e-9"


def label_from_file_name(name: str) -> str:
    cases = " ".join(
        f"WHEN lower({name}) RLIKE '{'|'.join(keywords)}' THEN '{category}'"
        for category, keywords in CATEGORY_KEYWORDS.items()
    )
    return f"CASE {cases} ELSE '{UNKNOWN}' END"


def normalize_category(label: str) -> str:
    """Map a label to its canonical category name (case-insensitive), or null if none matches."""
    cases = " ".join(
        f"WHEN '{category.lower()}' THEN '{category}'" for category in CATEGORIES
    )
    return f"CASE lower({label}) {cases} END"


def is_attack(label: str) -> str:
    """Return 0 for normal traffic (case-insensitive), null for a null label, and 1 otherwise."""
    return f"int(lower({label}) != '{NORMAL.lower()}')"


def rate_per_second(amount: str, duration: str) -> str:
    return f"{amount} / {clip_lower(duration, MIN_DURATION_SECONDS)}"


def is_scan(packets: str, duration: str) -> str:
    return f"({packets} <= {SCAN_MAX_PACKETS} AND {duration} < {SCAN_DURATION_THRESHOLD_SECONDS})"


def is_flood(packets: str, duration: str) -> str:
    return (
        f"({rate_per_second(packets, duration)} > {FLOOD_THRESHOLD_PACKETS_PER_SECOND})"
    )


def is_flood_exact(packets: str, duration_us: str) -> str:
    """Evaluate the flood rule in integer microseconds to avoid rounding errors at the threshold."""
    return f"({packets} * {MICROS_PER_SECOND} > {FLOOD_THRESHOLD_PACKETS_PER_SECOND} * ({duration_us}))"


def is_exfiltration(byte_count: str, duration: str) -> str:
    return f"({byte_count} > {EXFIL_THRESHOLD_BYTES} AND {duration} < {EXFIL_DURATION_THRESHOLD_SECONDS})"
