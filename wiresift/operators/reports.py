"""Dataset summaries: the run report, class balance, and evaluation of attack indicators against labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wiresift.frames import conform_to_schema, derive, join_null_safe, aliased_columns
from wiresift.functions import attacks
from wiresift.functions.sql import sum_or_zero
from wiresift.operators.slices import SlicedGroups
from wiresift.operators.threats import SUSTAINED_FLOOD
from wiresift.storage import materialize

REPORT_SCHEMA = (
    "n_records bigint, n_features int, normalize_method string, n_attack bigint, n_normal bigint,"
    " pct_attack double, label_distribution string"
)

# Each indicator's predicate over flow records, and the label categories it should detect.
_INDICATOR_TARGETS = {
    "scan": (attacks.is_scan("pkt_count", "duration"), "'reconnaissance'"),
    "flood": (attacks.is_flood("pkt_count", "duration"), "'dos', 'ddos'"),
    "exfil": (attacks.is_exfiltration("byte_count", "duration"), "'theft'"),
}


def build_run_report(dataset: DataFrame, method: str) -> DataFrame:
    """Return one row with the dataset's size, attack percentage and label distribution, e.g. `DDoS:10; Normal:3`.

    Fields derived from `is_attack` or `label` are null if the dataset lacks that column.
    """
    count_aggs = {
        "n_records": "count(1)",
        "n_attack": "count_if(is_attack = 1)",
        "n_normal": "count_if(is_attack = 0)",
    }
    label_counts_df = (
        conform_to_schema(dataset, "label string, is_attack double")
        .groupBy("label")
        .agg(*aliased_columns(count_aggs))
    )
    fields = {
        "n_records": sum_or_zero("n_records"),
        "n_features": str(len(dataset.columns)),
    }
    if "is_attack" in dataset.columns:
        pct_attack = "try_divide(CAST(100 * sum(n_attack) AS DECIMAL(20)), CAST(sum(n_attack + n_normal) AS DECIMAL(17)))"
        fields |= {
            "n_attack": sum_or_zero("n_attack"),
            "n_normal": sum_or_zero("n_normal"),
            "pct_attack": f"bround({pct_attack}, 2)",
        }
    if "label" in dataset.columns:
        labels_by_count_desc = "sort_array(collect_list(struct(-n_records AS negated, coalesce(label, 'NA') AS label)))"
        entries = f"transform({labels_by_count_desc}, each -> concat(each.label, ':', -each.negated))"
        fields["label_distribution"] = (
            f"if(count(1) > 0, array_join({entries}, '; '), NULL)"
        )
    return conform_to_schema(
        label_counts_df.agg(
            *aliased_columns(fields), F.lit(method).alias("normalize_method")
        ),
        REPORT_SCHEMA,
    )


def class_balance(flows: DataFrame) -> DataFrame:
    """Count rows per `label` and `sub_label`, ranked by label count and then pair count, with null labels last on ties."""
    pair_counts_df = flows.groupBy("label", "sub_label").agg(
        *aliased_columns({"n_records": "count(1)"})
    )
    label_counts_df = pair_counts_df.groupBy("label").agg(
        *aliased_columns({"n_label": "sum(n_records)"})
    )
    counts_df = materialize(
        join_null_safe(pair_counts_df, label_counts_df, ["label"]), "labels"
    )
    n_rows = counts_df.selectExpr("sum(n_records)").first()[0] or 1
    sort_keys = {
        "_by_label_size": "-n_label",
        "_no_label": "label IS NULL",
        "_label": "label",
        "_by_size": "-n_records",
        "_no_sub_label": "sub_label IS NULL",
        "_sub_label": "sub_label",
    }
    ranked_df = (
        SlicedGroups.of(derive(counts_df, sort_keys), [], list(sort_keys))
        .with_position("rank_no")
        .result()
    )
    return ranked_df.selectExpr(
        *counts_df.columns,
        f"n_records / {n_rows} AS share",
        f"{attacks.is_attack('label')} AS is_attack",
        "int(rank_no) AS rank_no",
    )


def count_indicators(sessions: DataFrame) -> DataFrame:
    """Count the sessions flagged as scans, floods or exfiltration for each label."""
    return sessions.groupBy("label").agg(
        *aliased_columns(
            {
                "n_sessions": "count(1)",
                "n_scan": "count_if(scan_indicator = 1)",
                "n_flood": "count_if(flood_indicator = 1)",
                "n_sustained_flood": f"count_if({SUSTAINED_FLOOD})",
                "n_exfil": "count_if(exfil_indicator = 1)",
            }
        )
    )


def evaluate_indicators(flows: DataFrame) -> DataFrame:
    """Compute each indicator's confusion matrix, precision and recall over labelled flows with valid inputs."""
    confusion_exprs = []
    for indicator, (predicted, categories) in _INDICATOR_TARGETS.items():
        actual = f"lower(label) IN ({categories})"
        confusion_exprs.append(
            f"""struct('{indicator}' AS indicator,
                       count_if({predicted} AND {actual}) AS tp, count_if({predicted} AND NOT {actual}) AS fp,
                       count_if(NOT {predicted} AND {actual}) AS fn, count_if(NOT {predicted} AND NOT {actual}) AS tn)"""
        )
    return (
        flows.filter(
            "label IS NOT NULL AND pkt_count IS NOT NULL AND byte_count IS NOT NULL AND duration >= 0"
        )
        .selectExpr(f"array({', '.join(confusion_exprs)}) AS verdicts")
        .selectExpr("inline(verdicts)")
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision_rate",
            "try_divide(tp, tp + fn) AS recall_rate",
        )
    )
