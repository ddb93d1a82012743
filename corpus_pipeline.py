"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the full output of the previous stage, which is materialized as Parquet first. All stages except
the last preserve the input columns, including nulls and extra columns. Empty input produces empty output, and every
stage evaluates the full text of a document regardless of its length.

`run` leaves the session configuration unchanged. The last two stages return lazy DataFrames, so when called directly
they set an Arrow batch size limit via `use_small_batches` if the session does not already have one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.llm.corpus import read_documents, small_batches, use_small_batches
from wiresift.llm.decontamination import drop_contaminated
from wiresift.llm.jaccard_join import drop_near_duplicates
from wiresift.llm.personal_data import redact_personal_data
from wiresift.llm.quality_rules import fit_quality_rules, filter_by_quality_rules
from wiresift.llm.queries import encode_and_decode
from wiresift.sources.tables import read_table
from wiresift.storage import job_scope, create_scratch_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules fitted on the `labels` table.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality_rules(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster and one copy of each duplicate row.

    Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the `benchmark` table. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update `n_chars`. All rows are kept, and null texts remain null."""
    use_small_batches(spark)
    redacted_df = docs.withColumn("text", redact_personal_data(F.col("text")))
    n_chars = F.coalesce(F.length("text"), "n_chars")
    return (
        redacted_df.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted_df
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token `ids`, token count, and digests of the IDs and decoded text. Null texts have no IDs."""
    use_small_batches(spark)
    return encode_and_decode(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Only the final stage's output is retained in storage."""
    docs = read_documents(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with small_batches(spark), job_scope(spark):
            docs = folder.store(stage(spark, docs, sf_dir))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
