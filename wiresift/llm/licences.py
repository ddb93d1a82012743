"""Licence detection with a positional inverted index of rare words.

A first pass computes the inverse document frequency (IDF) of each licence word. Every template is then indexed by its
rarest words and their positions. Each occurrence of an indexed word in a document votes for a template start offset.
Only candidates with enough votes are checked for the template's required phrases and scored.
"""

import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wiresift.errors import InputError
from wiresift.llm.corpus import map_slices, small_batches, select_texts
from wiresift.llm.licence_templates import TEMPLATES, LicenceTemplate
from wiresift.llm.words import ALNUM_WORD_PATTERN, Words, split_words

POSTINGS_PER_TEMPLATE = 8
# Maximum offset, in words, that insertions and deletions may introduce between parts of a notice.
MAX_SHIFT = 8
MIN_SCORE = 0.6


class LicenceMatch(NamedTuple):
    """A match over the word range `[start, end)`. `score` is the IDF-weighted fraction of the template matched."""

    start: int
    end: int
    template: str
    label: str
    score: float


def _tokenize(text: str) -> list[bytes]:
    return re.findall(ALNUM_WORD_PATTERN.encode(), text.encode().lower())


def _find_word_occurrences(
    words: Words, vocabulary: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, position within the row and vocabulary index of each in-vocabulary word."""
    vocab_hashes = split_words(
        pa.array(vocabulary, pa.binary()), ALNUM_WORD_PATTERN
    ).names()
    word_ids = (
        pc.index_in(words.names(), value_set=pa.array(vocab_hashes))
        .fill_null(-1)
        .to_numpy()
    )
    hits = np.flatnonzero(word_ids >= 0)
    rows = np.searchsorted(words.offsets, hits, "right") - 1
    return rows, hits - words.offsets[rows], word_ids[hits]


@dataclass(frozen=True)
class _IndexedTemplate:
    """A tokenized template with its IDF weights and the positions of its rarest words."""

    template: LicenceTemplate
    words: list[bytes]
    weights: list[float]
    posted: list[int]

    def matches(
        self, votes: list[tuple[int, int]], doc_words: Words, row: int, min_score: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield `(start, end, score)` per match, given sorted votes of (start offset, position in the template)."""
        exact = not self.template.key_phrases
        shift, min_votes = (
            (0, len(self.posted)) if exact else (MAX_SHIFT, (len(self.posted) + 1) // 2)
        )
        row_start, row_end = doc_words.offsets[row : row + 2].tolist()
        last_end = 0
        for i, (start, _) in enumerate(votes):
            window_votes = votes[
                i : bisect_right(votes, (start + shift, len(self.words)))
            ]
            if len({position for _, position in window_votes}) < min_votes:
                continue
            low = max(last_end, start - shift)
            high = min(row_end - row_start, start + len(self.words) + 2 * shift)
            passage = doc_words.spelled(row_start + low, row_start + high)
            if exact and passage == self.words:
                yield start, high, 1.0
            elif (
                not exact
                and (alignment := self._align(passage))
                and alignment[2] >= min_score
            ):
                last_end = low + alignment[1]
                yield low + alignment[0], last_end, alignment[2]

    def _align(self, passage: list[bytes]) -> tuple[int, int, float] | None:
        padded = b" %b " % b" ".join(passage)
        if any(
            b" %b " % b" ".join(_tokenize(phrase)) not in padded
            for phrase in self.template.key_phrases
        ):
            return None
        blocks = SequenceMatcher(
            None, self.words, passage, autojunk=False
        ).get_matching_blocks()[:-1]
        matched = math.fsum(
            weight
            for block in blocks
            for weight in self.weights[block.a : block.a + block.size]
        )
        return (
            (
                blocks[0].b,
                blocks[-1].b + blocks[-1].size,
                matched / math.fsum(self.weights),
            )
            if blocks
            else None
        )


class LicenceIndex:
    """An inverted index from rare words to `(template index, position)` postings."""

    def __init__(
        self, templates: Sequence[LicenceTemplate], idf: Mapping[bytes, float]
    ) -> None:
        self.entries: list[_IndexedTemplate] = []
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for template_id, template in enumerate(templates):
            if not (words := _tokenize(template.wording)):
                raise InputError(f"The licence template {template.name} has no words.")
            weights = [idf[word] for word in words]
            rarest = sorted(dict.fromkeys(words), key=idf.get, reverse=True)[
                :POSTINGS_PER_TEMPLATE
            ]
            positions = [words.index(word) for word in rarest]
            self.entries.append(_IndexedTemplate(template, words, weights, positions))
            for position in positions:
                self.postings.setdefault(words[position], []).append(
                    (template_id, position)
                )

    def scan(self, words: Words, min_score: float) -> list[list[LicenceMatch]]:
        postings = list(self.postings.values())
        votes = defaultdict(list)
        for row, doc_position, word_id in np.column_stack(
            _find_word_occurrences(words, list(self.postings))
        ).tolist():
            for template_id, position in postings[word_id]:
                votes[row, template_id].append((doc_position - position, position))
        matches_by_row: list[list[LicenceMatch]] = [[] for _ in words.counts]
        for (row, template_id), template_votes in votes.items():
            entry = self.entries[template_id]
            for start, end, score in entry.matches(
                sorted(template_votes), words, row, min_score
            ):
                matches_by_row[row].append(
                    LicenceMatch(
                        start, end, entry.template.name, entry.template.label, score
                    )
                )
        return [sorted(matches) for matches in matches_by_row]


def compute_licence_word_idf(
    docs: DataFrame, templates: Sequence[LicenceTemplate] = TEMPLATES
) -> dict[bytes, float]:
    """Compute the smoothed inverse document frequency of each template word over all documents."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.wording)}
    )
    total_index = len(vocabulary)

    def count_docs(batch: pa.RecordBatch) -> list:
        row, _, word = _find_word_occurrences(
            split_words(batch["text"], ALNUM_WORD_PATTERN, fold_case=True), vocabulary
        )
        doc_freqs = np.bincount(
            np.unique(row << 32 | word) & 0xFFFFFFFF, minlength=total_index + 1
        )
        doc_freqs[total_index] = len(batch)
        return [np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]]

    with small_batches(docs.sparkSession):
        counts = dict(
            map_slices(select_texts(docs), count_docs, "word int, n long")
            .groupBy("word")
            .sum("n")
            .collect()
        )
    n_docs = counts.get(total_index, 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + counts.get(i, 0)))
        for i, word in enumerate(vocabulary)
    }


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id`, `n_words` and `matches` (start, end, template, label, score), sorted by 0-based word offset.

    Templates without key phrases are matched exactly, and every occurrence is reported. Other templates match if the
    text contains their key phrases, half of their rarest words and `min_score` of their IDF weight; ties in rarity are
    broken by position. Each row is scanned in full regardless of its id, and duplicate rows are not removed. Null or
    empty text has no words, and other columns are ignored.
    """
    index = LicenceIndex(templates, compute_licence_word_idf(docs, templates))

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["text"], ALNUM_WORD_PATTERN, fold_case=True)
        return [batch["doc_id"], words.counts, index.scan(words, min_score)]

    matches_type = "array<struct<start: long, end: long, template: string, label: string, score: double>>"
    return map_slices(
        select_texts(docs),
        scan_batch,
        f"doc_id long, n_words long, matches {matches_type}",
    )
