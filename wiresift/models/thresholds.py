"""Convert anomaly scores to binary flags using percentile thresholds."""

from fractions import Fraction

from pyspark.sql import DataFrame

from wiresift.frames import derive
from wiresift.functions.sql import number
from wiresift.operators.quantiles import exact_quantiles

# Expected fraction of anomalous rows.
DEFAULT_CONTAMINATION = 0.1


def compute_score_thresholds(
    scored_df: DataFrame,
    columns: list[str],
    contamination: float = DEFAULT_CONTAMINATION,
) -> dict[str, float | None]:
    """Return the exact `1 - contamination` quantile of each score column, or None for a column with no scores."""
    quantiles = exact_quantiles(scored_df, columns, 1 - Fraction(str(contamination)))
    return {
        name: float(quantiles[name]) if name in quantiles else None for name in columns
    }


def exceeds_threshold(score: str, threshold: float | None) -> str:
    """Build a SQL predicate for `score` being strictly above `threshold`. A None threshold is never exceeded."""
    return f"({score} > {number(float('inf') if threshold is None else threshold)})"


def flag_anomalies(
    scored_df: DataFrame, contamination: float = DEFAULT_CONTAMINATION
) -> DataFrame:
    """Add `is_anomaly`, set to 1 where `score` exceeds the contamination threshold.

    The input is scanned several times, so materialize it first.
    """
    threshold = compute_score_thresholds(scored_df, ["score"], contamination)["score"]
    return derive(
        scored_df, {"is_anomaly": f"int({exceeds_threshold('score', threshold)})"}
    )
