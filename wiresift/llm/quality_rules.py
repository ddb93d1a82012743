"""Interpretable quality rules: text statistics and a learned decision list, using only built-in Spark functions."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm.corpus import broadcast_if_small, select_texts, clean_text_column
from wiresift.llm.decision_lists import (
    MIN_PRECISION,
    Rule,
    first_matching_rule,
    learn_rules,
)
from wiresift.llm.words import WHITESPACE_WORD_PATTERN
from wiresift.operators.splitting import sample_rows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW_WORDS = 8
MAX_TRAINING_ROWS = 20_000

_SYMBOLS = "#*$%&|<>"


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Spark would otherwise re-evaluate it per element inside a lambda."""
    return F.transform(F.array(value), func)[0]


def _count_words_in_repeated_ngrams(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text, comparing n-grams by 64-bit hash."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["name"].isin(
                F.get(sorted_ngrams, i - 1)["name"], F.get(sorted_ngrams, i + 1)["name"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                hashes, lambda h, i: F.struct(h.alias("name"), i.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            _bind_once(
                _bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words
            )
        )

    def merge_adjacent_hashes(width: int, hashes: Column) -> Column:
        left_hashes, right_hashes = (
            F.slice(hashes, start, F.size(hashes) - width) for start in (1, 1 + width)
        )
        return F.zip_with(
            left_hashes,
            right_hashes,
            lambda left, right: F.shiftleft(left, width).bitwiseXOR(right),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for level in range(REPEAT_WINDOW_WORDS.bit_length() - 1):
        hashes = _bind_once(hashes, partial(merge_adjacent_hashes, 1 << level))
    return F.when(
        F.size(words) > REPEAT_WINDOW_WORDS, _bind_once(hashes, count_repeated_words)
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a full, non-null text. Words are delimited by ASCII whitespace.

    `word_chars` is the number of code points in words. `n_lines` counts lines containing a word, and `n_dup_lines`
    those that duplicate an earlier line. `n_repeat_words` counts the words in 8-grams that occur at least twice,
    including the first occurrence.
    """

    def compute_counts(tokens: Column) -> Column:
        words = tokens["words"]
        lines = tokens["lines"]
        special_chars = tokens["marks"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(
                F.regexp_replace(special_chars, f"[^{_SYMBOLS}]+", "")
            ),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_ngrams(words),
            "n_lines": F.size(lines),
            "n_capitals": F.length(F.regexp_replace(special_chars, "[^A-Z]+", "")),
            "n_digits": F.length(F.regexp_replace(special_chars, "[^0-9]+", "")),
            "n_exclamations": F.length(F.regexp_replace(special_chars, "[^!]+", "")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def tokenize(text: Column) -> Column:
        return F.struct(
            F.regexp_extract_all(text, F.lit(WHITESPACE_WORD_PATTERN), 0).alias(
                "words"
            ),
            F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
            ).alias("lines"),
            F.regexp_replace(text, f"[^{_SYMBOLS}!A-Z0-9]+", "").alias("marks"),
        )

    return _bind_once(_bind_once(text, tokenize), compute_counts)


def _rule_features(counts: Column) -> Column:
    """Build the struct of features available to the rules."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / F.greatest(counts[denominator], F.lit(1))

    return F.struct(
        counts["n_words"].alias("n_words"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_words", "n_lines").alias("words_per_line"),
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_exclamations", "n_words").alias("exclamations_per_word"),
        ratio("n_capitals", "word_chars").alias("capital_share"),
        ratio("n_digits", "word_chars").alias("digit_share"),
        ratio("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        ratio("n_repeat_words", "n_words").alias("repeat_share"),
    )


def _with_text_counts(docs: DataFrame) -> DataFrame:
    """Return each input `row` with its `counts`. Using `explode` stops downstream filters from recomputing them."""
    return docs.select(
        F.struct("*").alias("row"),
        F.explode(F.array(text_counts(clean_text_column()))).alias("counts"),
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    min_precision: float = MIN_PRECISION,
) -> list[Rule]:
    """Learn rules to reject documents that pass the two base rules but have `quality` 0 in `labels`.

    Training uses a deduplicated, hash-based sample of at most `max_training_rows` labelled documents. Labels with a
    null id or quality are ignored, and conflicting labels resolve to the highest quality. Returns no rules if there
    are no low-quality examples.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.expr("max(quality) = 0 AS is_bad"))
    )
    sampled_labels = sample_rows(doc_labels, ["doc_id"], max_training_rows, seed=0)
    training_df = (
        _evaluate_rules(
            select_texts(docs).join(
                broadcast_if_small(sampled_labels, max_training_rows), "doc_id"
            ),
            rules=[],
        )
        .filter("kept")
        .select(
            "row.draw_no",
            "row.is_bad",
            _rule_features(F.col("counts")).alias("statistics"),
        )
        .orderBy("draw_no", "statistics")
        .limit(max_training_rows)
        .select("is_bad", "statistics.*")
    )
    distinct_rows = list(dict.fromkeys(training_df.collect()))
    is_bad, *features = (
        np.array(distinct_rows, np.float64).reshape(-1, len(training_df.columns)).T
    )
    return learn_rules(
        dict(zip(training_df.columns[1:], features, strict=True)),
        is_bad > 0,
        min_precision,
    )


def _evaluate_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    counts = F.col("counts")
    too_short = counts["n_words"] < MIN_WORDS
    repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    reason = (
        F.when(too_short, f"n_words < {MIN_WORDS}")
        .when(repetitive, f"repeat_share > {MAX_REPEAT_PERCENT / 100}")
        .otherwise(first_matching_rule(rules, _rule_features(counts)))
    )
    return _with_text_counts(docs).withColumns(
        {"base_failed": too_short | repetitive, "kept": reason.isNull(), "rule": reason}
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `doc_id`, the `text_counts` fields, `base_failed`, `kept`, and the `rule` that rejected the document.

    Two base rules run first and set `base_failed`: fewer than 20 words, or over 30% of words in repeated 8-grams.
    Each row is evaluated independently on its full text, regardless of its id, so no shuffle is needed. A null or
    empty text gets zero counts and is rejected. Other input columns are ignored.
    """
    return _evaluate_rules(select_texts(docs), rules).select(
        "row.doc_id", "counts.*", "base_failed", "kept", "rule"
    )


def filter_by_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with all input columns unchanged."""
    return _evaluate_rules(docs, rules).filter("kept").select("row.*")
