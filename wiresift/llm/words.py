"""Word tokenization: two regex patterns for Spark SQL and a matching vectorized splitter for Arrow batches."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wiresift.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)

# Matches words delimited by ASCII whitespace.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches words delimited by non-alphanumeric ASCII characters.
ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts as byte ranges of `data`. Text `i` has words `offsets[i]` to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def spelled(self, first: int, end: int) -> list[bytes]:
        spans = zip(
            self.starts[first:end].tolist(),
            self.lengths[first:end].tolist(),
            strict=True,
        )
        return [self.data[start : start + length].tobytes() for start, length in spans]

    def joined(self, selected: np.ndarray) -> pa.Array:
        """Return, for each text, the words in the `selected` mask joined by single spaces."""
        selected = np.flatnonzero(selected)
        boundaries = np.append(
            0, np.column_stack([self.starts, self.starts + self.lengths])[selected]
        )
        words = pack(self.data, boundaries).take(np.arange(1, len(boundaries), 2))
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(selected, self.offsets), words),
            b" ",
        )

    def names(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks. The hash is deterministic across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
            return mix64(
                (uint64_view[starts] << unused_bits)
                + remaining.view(np.uint64) * GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_chunks = (self.lengths[long_words] - 1) >> 3
        word_idx = np.repeat(long_words, n_tail_chunks)
        chunk_offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + chunk_offsets,
            self.lengths[word_idx] - chunk_offsets,
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1])
        )
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    pattern: str = WHITESPACE_WORD_PATTERN,
    fold_case: bool = False,
) -> Words:
    """Split texts into words using `WHITESPACE_WORD_PATTERN` or `ALNUM_WORD_PATTERN`.

    `fold_case` lowercases ASCII letters only.
    """
    data, text_offsets = unpack(texts)
    raw = data.tobytes().lower() if fold_case else data.tobytes()
    word_byte_table = bytearray(256)
    for match in re.finditer(pattern.encode(), bytes(range(256))):
        word_byte_table[match.start() : match.end()] = b"\1" * len(match[0])
    in_word = np.frombuffer(raw.translate(word_byte_table), bool)
    continues_word = np.zeros(len(in_word) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
    return Words(
        np.frombuffer(raw, np.uint8),
        starts,
        lengths,
        np.searchsorted(starts, text_offsets),
    )
