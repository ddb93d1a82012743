"""Benchmark decontamination using a prefix-filtered set join and only built-in Spark functions.

Each benchmark window is a set of positional word shingles, ordered by ascending corpus frequency. A passage that
differs from the window in k words misses at most 3k shingles, so it must contain one of the rarest 3k + 1. These form
the window's prefix, which is a single shingle for exact matching. Only prefixes are joined with the corpus. A match
determines the window's start and end, and the words are compared only if that span lies within the document.

The corpus is shingled once and never shuffled. A bounded-size Bloom filter keeps only the positions whose shingle may
occur in the benchmark, and these are materialized for both the frequency counts and the join.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wiresift.errors import require_columns
from wiresift.frames import derive, aliased_columns
from wiresift.llm.corpus import (
    broadcast_if_small,
    index_documents,
    store,
    clean_text_column,
    exclude_documents,
)
from wiresift.llm.words import ALNUM_WORD_PATTERN
from wiresift.storage import materialize_result

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5

_SHINGLE_WORDS = 3
# Maximum number of 64-bit words in the Bloom filter table. Each shingle sets three bits in a single word.
_BLOOM_FILTER_WORDS = 1 << 21
_BLOOM_FILTER_EXPRS = {
    "word_no": f"shingle >> 18 & {_BLOOM_FILTER_WORDS - 1}",
    "bits": " | ".join(
        f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in (0, 6, 12)
    ),
}


def _word_array_generator(text: Column) -> Column:
    """Tokenize `text` into `words`, wrapped in a generator so that downstream expressions don't recompute the array."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.explode(
        F.array(F.regexp_extract_all(lowercased, F.lit(ALNUM_WORD_PATTERN), 0))
    ).alias("words")


def _build_shingles(texts: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """Return `key`, `n_words`, position `at` and a `shingle` hash for every word position and shingle size.

    Shingles near the end of a text hash only the remaining words. A text with no words has the single position 0.
    """
    n_words = F.size("words")
    ngrams = F.arrays_zip(
        *(F.slice("words", i + 1, n_words).alias(f"w{i}") for i in range(max(sizes)))
    )
    positions = texts.select(
        key,
        n_words.alias("n_words"),
        F.posexplode_outer(ngrams).alias("at", "following"),
    )
    shingles = [F.xxhash64(*(f"following.w{i}" for i in range(size))) for size in sizes]
    shingle = F.explode(F.array(*shingles)) if len(shingles) > 1 else shingles[0]
    return positions.select(
        key, "n_words", F.coalesce("at", F.lit(0)).alias("at"), shingle.alias("shingle")
    )


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct (`window`, `item_id`) pairs, with each sliding window as a space-separated string."""
    require_columns(benchmark.columns, ["item_id", "text"], "A benchmark")
    items = benchmark.select(
        "item_id", _word_array_generator(clean_text_column())
    ).filter(F.size("words") > 0)
    window = F.array_join(F.slice("words", F.col("start") + 1, width), " ")
    starts = F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )
    return (
        items.withColumn("start", starts)
        .select(window.alias("window"), "item_id")
        .distinct()
    )


def _build_window_shingles(item_windows: DataFrame) -> DataFrame:
    """Return `window`, `length`, `offset` and `shingle` for every shingle of each distinct window."""
    windows = (
        item_windows.select("window")
        .distinct()
        .withColumn("words", F.split("window", " "))
    )
    shingles = _build_shingles(windows, "window", [_SHINGLE_WORDS]).toDF(
        "window", "length", "offset", "shingle"
    )
    return shingles.filter(f"offset = 0 OR offset + {_SHINGLE_WORDS} <= length")


def _bloom_filter_corpus(corpus: DataFrame, target_shingles: DataFrame) -> DataFrame:
    """Keep the positions with a target `shingle`, plus false positives and each text's position 0.

    The corpus is not shuffled.
    """
    bloom = (
        target_shingles.select(*aliased_columns(_BLOOM_FILTER_EXPRS))
        .groupBy("word_no")
        .agg(F.bit_or("bits").alias("word"))
    )
    probed = derive(corpus, _BLOOM_FILTER_EXPRS).join(
        F.broadcast(bloom), "word_no", "left"
    )
    return probed.filter("word & bits = bits OR at = 0").select(corpus.columns)


def _select_prefix_shingles(
    window_shingles: DataFrame, corpus: DataFrame, max_mismatches: int
) -> DataFrame:
    """Select each window's rarest shingles, breaking ties by offset, along with its allowed number of `mismatches`."""
    counts = corpus.groupBy("shingle").count()
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(F.asc_nulls_first("count"), "offset")
    )
    mismatches = F.least(
        F.lit(max_mismatches), F.expr(f"greatest(length DIV {_SHINGLE_WORDS} - 1, 0)")
    )
    ranked = window_shingles.join(counts, "shingle", "left").withColumns(
        {"rank": rank, "mismatches": mismatches}
    )
    return ranked.filter(
        f"rank <= {_SHINGLE_WORDS} * mismatches + 1 AND count > 0"
    ).drop("rank", "count")


def _find_candidates(corpus: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each `doc` with its `n_words` and `places`, the prefix matches whose window fits within the document."""
    prefix_keys = broadcast_if_small(
        prefixes.select("shingle", "offset", "length").distinct()
    )
    start = F.col("at") - F.col("offset")
    in_bounds = (start >= 0) & (start + F.col("length") <= F.col("n_words"))
    candidate = F.when(
        in_bounds, F.struct(start.alias("start"), "shingle", "offset", "length")
    )
    matches = (
        _bloom_filter_corpus(corpus, prefixes)
        .join(prefix_keys, "shingle", "left")
        .filter(in_bounds | (F.col("at") == 0))
    )
    return matches.groupBy("doc", "n_words").agg(
        F.collect_list(candidate).alias("places")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return `doc`, `start`, `end` and `window` for candidates that match a window within its allowed mismatches."""

    def with_words(candidate: Column) -> Column:
        positions = F.sequence(
            candidate["start"], candidate["start"] + candidate["length"] - 1
        )
        return candidate.withField(
            "words", F.transform(positions, lambda pos: F.get("words", pos))
        )

    candidate_docs = candidates.filter(F.size("places") > 0)
    passages = (
        texts.join(broadcast_if_small(candidate_docs.select("doc")), "doc", "left_semi")
        .join(candidate_docs, "doc")
        .select("doc", "places", _word_array_generator(F.col("text")))
        .select("doc", F.inline(F.transform("places", with_words)))
    )
    mismatched = F.array_remove(
        F.zip_with("words", F.split("window", " "), lambda left, right: left == right),
        True,
    )
    hits = passages.join(prefixes, ["shingle", "offset", "length"]).filter(
        F.size(mismatched) <= F.col("mismatches")
    )
    return hits.selectExpr("doc", "start", "start + length AS end", "window")


def _span_union_length(spans: Column) -> Column:
    """Return the total length covered by a sorted array of spans, counting overlaps once."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reached"], span["end"])
        return F.struct(
            acc["total"] + max_end - F.greatest(acc["reached"], span["start"]), max_end
        )

    return F.aggregate(
        spans, F.struct(F.lit(0).alias("total"), F.lit(0).alias("reached")), merge_span
    )["total"]


def _compute_contamination(
    numbered: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_hit_percent: int,
    max_mismatches: int,
) -> DataFrame:
    texts = numbered.select("doc", "text")
    item_windows = store(_build_item_windows(benchmark, window_words), "windows")
    window_shingles = store(_build_window_shingles(item_windows), "window-shingles")
    shingle_sizes = window_shingles.agg(
        F.collect_set(F.least("length", F.lit(_SHINGLE_WORDS)))
    ).first()[0]
    corpus = _build_shingles(
        texts.select("doc", _word_array_generator(F.col("text"))),
        "doc",
        shingle_sizes or [1],
    )
    corpus = store(_bloom_filter_corpus(corpus, window_shingles), "positions")
    prefixes = store(
        _select_prefix_shingles(window_shingles, corpus, max_mismatches), "prefixes"
    )
    candidates = store(_find_candidates(corpus, prefixes), "candidates")
    hits = store(_verify_candidates(texts, candidates, prefixes), "hits")

    spans = hits.groupBy("doc").agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    )
    item_matches = hits.select("doc", "window").distinct().join(item_windows, "window")
    items = item_matches.groupBy("doc").agg(
        F.sort_array(F.collect_set("item_id")).alias("items")
    )
    doc_stats = candidates.join(spans.join(items, "doc"), "doc", "left").select(
        "doc",
        F.col("n_words").cast("long"),
        F.coalesce(_span_union_length(F.col("spans")), F.lit(0))
        .cast("long")
        .alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "items")),
    )
    return doc_stats.withColumn(
        "contaminated",
        F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    max_mismatches: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the matched `spans` (start, end) and benchmark `items`, and `contaminated`.

    `benchmark` must have `item_id` and `text`. A window is `window_words` consecutive words of an item, or the whole
    item if it is shorter. Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    Every word inside a matched window is a hit, and a document is contaminated if at least `min_hit_percent` percent
    of its words are hits. A match may differ in up to `max_mismatches` words, but always in fewer than a third of the
    window's words.

    Null or empty text has no words in either input. Every row of `docs` is evaluated in full and returned, even if its
    id is null or duplicated. Items with the same id count as one. Items with a null id produce hits but are not listed
    in `items`. Other columns are ignored, and an empty benchmark flags no documents.
    """

    def build_result() -> DataFrame:
        indexed_docs = index_documents(docs)
        doc_stats = _compute_contamination(
            indexed_docs, benchmark, window_words, min_hit_percent, max_mismatches
        )
        return indexed_docs.select("doc", "doc_id").join(doc_stats, "doc").drop("doc")

    return materialize_result(docs.sparkSession, build_result, "contamination")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving all columns unchanged."""
    indexed_docs = index_documents(docs)
    doc_stats = _compute_contamination(
        indexed_docs, benchmark, window_words, min_hit_percent, max_mismatches=0
    )
    return exclude_documents(indexed_docs, doc_stats.filter("contaminated"))
