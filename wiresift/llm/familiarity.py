"""Score texts by the frequency of their words and byte trigrams in a trusted reference corpus.

Texts are split into two folds by a hash of their words, and each is scored with the counts of the other fold. This
prevents leakage: a reference text, or a duplicate of one, scores no higher than any other similar text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wiresift.llm.arrays import lengths_to_offsets, offsets_to_parent_indices, unpack
from wiresift.llm.corpus import slice_by_bytes
from wiresift.llm.words import ALNUM_WORD_PATTERN, split_words

_BUCKET_BITS = 17
# Counts are indexed by n-gram type, fold and hash bucket.
_COUNTS_SHAPE = (2, 2, 1 << _BUCKET_BITS)
# Fibonacci hashing multiplier: an odd number near 2^32 divided by the golden ratio, with well-distributed bits.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each text's fold, and a (text indices, hash buckets) pair each for words and for byte trigrams."""
    words, (_, offsets) = split_words(
        texts, ALNUM_WORD_PATTERN, fold_case=True
    ), unpack(texts)
    word_buckets = (words.names() >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    data = words.data.astype(np.uint32)
    text_idx = offsets_to_parent_indices(offsets)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    in_same_text = text_idx[:-2] == text_idx[2:]
    ngrams = [
        (offsets_to_parent_indices(words.offsets), word_buckets),
        (
            text_idx[2:][in_same_text],
            trigrams[in_same_text] * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS,
        ),
    ]
    return np.diff(lengths_to_offsets(word_buckets)[words.offsets]) % 2, ngrams


@dataclass(frozen=True)
class NgramFrequencyModel:
    """Smoothed log relative frequencies per hash bucket and fold. The model size is independent of the corpus size."""

    log_shares: np.ndarray

    @classmethod
    def of(cls, reference_docs: DataFrame) -> NgramFrequencyModel:
        """Fit the model by counting the n-grams in the full `text` of every row."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partial_counts = np.zeros(_COUNTS_SHAPE, np.int64)
            for folds, ngrams in (
                _hash_ngrams(rows["text"])
                for batch in batches
                for rows in slice_by_bytes(batch)
            ):
                for type_counts, (text_idx, buckets) in zip(
                    partial_counts.reshape(len(ngrams), -1), ngrams, strict=True
                ):
                    type_counts += np.bincount(
                        folds[text_idx] << _BUCKET_BITS | buckets,
                        minlength=len(type_counts),
                    )
            yield pa.record_batch(
                {
                    "cell": np.flatnonzero(partial_counts),
                    "n": partial_counts[partial_counts > 0],
                }
            )

        flat_indices, totals = (
            reference_docs.select("text")
            .mapInArrow(count_ngrams, "cell long, n long")
            .groupBy("cell")
            .sum("n")
            .toArrow()
        )
        counts = np.zeros(_COUNTS_SHAPE)
        counts.flat[flat_indices.to_numpy()] = totals.to_numpy()
        fold_totals = counts.sum(axis=2, keepdims=True) + 1
        return cls(
            np.log(
                counts / fold_totals + 1 / fold_totals.sum(axis=1, keepdims=True)
            ).astype(np.float32)
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean log frequency for words and for byte trigrams, or 0 where it has none."""
        folds, ngrams = _hash_ngrams(texts)
        means = []
        for log_freqs, (text_idx, buckets) in zip(self.log_shares, ngrams, strict=True):
            sums = np.bincount(
                text_idx, log_freqs[1 - folds[text_idx], buckets], len(texts)
            )
            means.append(
                sums / np.maximum(np.bincount(text_idx, minlength=len(texts)), 1)
            )
        return np.column_stack(means).astype(np.float32)
