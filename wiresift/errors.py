"""User-facing errors for invalid job input or configuration."""

from collections.abc import Iterable


class InputError(ValueError):
    """Raised when a job cannot produce a result from its input or configuration."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], operation: str
) -> None:
    """Raise an `InputError` listing all missing required columns, if there are any."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(
            f"{operation} needs columns that the input lacks: {', '.join(missing)}"
        )
