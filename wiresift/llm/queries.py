"""Ready-made corpus reports. Each applies one operator to a whole table of a data folder, mostly `documents`.

Texts, spans and token ids are reported as SHA-256 digests, which makes two runs cheap to compare. `SQL_FOLDER` states
some of the reports as plain single-machine SQL for DuckDB, for tables whose ids are unique and not null.
"""

from collections.abc import Callable
from functools import wraps
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wiresift.llm.bpe import resolve_tokenizer_path
from wiresift.llm.bpe_codec import compile_codec
from wiresift.llm.corpus import read_documents, materialize_text_job
from wiresift.llm.decontamination import find_contamination
from wiresift.llm.embedding_dedup import embedding_classes
from wiresift.llm.jaccard_join import similarity_classes
from wiresift.llm.licence_templates import FAMILY_NAME_TEMPLATES
from wiresift.llm.licences import scan_licences
from wiresift.llm.personal_data import find_personal_data
from wiresift.llm.quality_classifier import score_quality
from wiresift.llm.quality_rules import apply_quality_rules, fit_quality_rules
from wiresift.llm.recompression import remove_repeated_passages
from wiresift.llm.suffix_dedup import remove_repeated_bytes
from wiresift.llm.token_counts import count_tokens
from wiresift.sources.tables import read_table

SQL_DIR = Path(__file__).with_name("sql")

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 1024
MIN_QUALITY_SCORE = 0.3
BASE_PII_TYPES = ("email", "ip", "card", "phone")

Report = Callable[[SparkSession, str], DataFrame]


def _stored(report: Report) -> Report:
    """Compute a report at once and keep only its digests, since the operator's result can be corpus-sized."""

    @wraps(report)
    def compute(spark: SparkSession, data_dir: str) -> DataFrame:
        return materialize_text_job(
            spark, lambda: report(spark, data_dir), report.__name__
        )

    return compute


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality. A fifth of the labels is held out, to measure the model by."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trusted = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    return score_quality(read_documents(spark, data_dir), trusted).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


@_stored
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 50-word passages that an earlier one has."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


@_stored
def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that occur earlier in the corpus."""
    return remove_repeated_bytes(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies: 5-word shingles with a Jaccard similarity of 0.75 or more."""
    return similarity_classes(read_documents(spark, data_dir))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector of `embeddings`: how many others have a cosine of 0.9 or more with it, and its class."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each document's words quote `benchmark`, and from which items."""
    found = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("items").cast("array<string>")), ","), 256
        ).alias("items_sha256"),
        "contaminated",
    )


@_stored
def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes. The base columns count only the three family names."""

    def labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in FAMILY_NAME_TEMPLATES]
        ),
    )
    return scan_licences(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


@_stored
def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's size in tokens, whether it overflows the context, and how many of its characters fit."""
    docs = read_documents(spark, data_dir)
    return count_tokens(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), budgets=[CONTEXT_TOKENS]
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        F.col("chars_within")[0].alias("chars_within_limit"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's statistics, and the verdict of the rules learned from `labels`."""
    docs = read_documents(spark, data_dir)
    verdicts = apply_quality_rules(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    return verdicts.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


@_stored
def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's personal data as `kind:start:end`, with counts and a digest of the four commonest kinds."""

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_TYPES
        ),
        F.sha2(listed(of_kinds(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


@_stored
def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document encoded to token ids and decoded again."""
    return encode_and_decode(read_documents(spark, data_dir)).drop("ids")


def encode_and_decode(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_tokens`, digests of the ids and of the text decoded from them, and the packed `ids`."""
    codec = compile_codec(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    return codec.round_trip(docs).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )
