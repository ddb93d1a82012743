"""Exact token counts for every prefix of a text, computed by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So exactly one of the tokens ending at a position
is compatible with the last token of the preceding prefix, and the count there is that prefix's count plus one. Counts
are not monotonic: one more character can complete a long token and lower the count.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from wiresift.errors import InputError
from wiresift.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    pack,
    concat_ranges,
    unpack,
)
from wiresift.llm.bpe import MAX_SHORT_WORD_LENGTH, Vocabulary, token_to_bytes
from wiresift.llm.corpus import broadcast_model, map_slices, select_texts

# Words are deduplicated within a slice, so larger slices save computation but use more memory.
_SLICE_BYTES = 3 << 20
# A letter, a digit and a symbol. A character's class is the index of the sample it forms a single word with, or the
# whitespace class if there is none.
_CHAR_CLASS_SAMPLES = "a1!"
_SPACE_CLASS = len(_CHAR_CLASS_SAMPLES)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_NO_TOKEN = -1
# Below this many segments, a vectorized step is slower than stepping through each segment in Python.
_MIN_ABREAST = 128


class _WordTokenDP:
    """Computes prefix token counts within words by dynamic programming over their bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.spellings = [
            token_to_bytes(token)
            for token in sorted(vocabulary.ids, key=vocabulary.ids.get)
        ]
        self.made_at = np.full(len(self.spellings), -1)
        self.made_at[vocabulary.merges[:, 2]] = ranks = np.arange(
            len(vocabulary.merges)
        )
        left, right, merged = vocabulary.merges.T
        if (self.made_at[merged] != ranks).any() or not self._stay_apart(
            left, right, ranks
        ).all():
            raise InputError(
                "Prefix counts need a vocabulary in which every token is made by its one merge."
            )
        # Build a trie of the reversed tokens. A node's id is the index of its incoming edge, and the root is -1.
        edges: dict[int, int] = {}
        token_nodes = []
        for token_bytes in self.spellings:
            node = -1
            for byte in reversed(token_bytes):
                node = edges.setdefault(node * 257 + byte, len(edges))
            token_nodes.append(node)
        self.edges = pd.Index(list(edges))
        self.token_at = np.full(len(edges), _NO_TOKEN)
        self.token_at[token_nodes] = np.arange(len(token_nodes))
        suffixes, offsets = unpack(
            pa.array([token_bytes[1:] or token_bytes for token_bytes in self.spellings])
        )
        self.next_shorter = self._longest_tokens(suffixes, offsets)[offsets[1:] - 1]

    def steps(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the change in its word's running token count.

        Words are first split at every position that no vocabulary token spans, which gives short segments even for
        scripts without spaces. Segments are processed in vectorized steps of one byte, and only the few longest fall
        back to a Python loop.
        """
        sizes = np.fromiter(map(len, self.spellings), np.int64)
        last_tokens = self._longest_tokens(data, offsets)
        counts = np.ones(len(data), np.int32)
        positions = np.arange(len(data))
        starts = np.flatnonzero(
            np.minimum.accumulate((positions + 1 - sizes[last_tokens])[::-1])[::-1]
            == positions
        )
        lengths = np.diff(offsets := np.append(starts, len(data)))
        max_depth = np.sort(lengths[lengths > MAX_SHORT_WORD_LENGTH])[
            :-_MIN_ABREAST
        ].max(initial=MAX_SHORT_WORD_LENGTH)
        active = np.flatnonzero(lengths <= max_depth)
        for depth in range(2, max_depth + 1):
            active = active[lengths[active] >= depth]
            pos = starts[active] + depth - 1
            pos = pos[sizes[last_tokens[pos]] < depth]
            while len(pos):
                prev_pos = pos - sizes[last_tokens[pos]]
                pair_idx, pairs = pd.factorize(
                    last_tokens[prev_pos] * len(sizes) + last_tokens[pos]
                )
                counts[pos] = counts[prev_pos] + 1
                pos = pos[
                    ~self._stay_apart(
                        *np.divmod(pairs, len(sizes)), len(self.vocabulary.merges)
                    )[pair_idx]
                ]
                last_tokens[pos] = self.next_shorter[last_tokens[pos]]
        for i in np.flatnonzero(lengths > max_depth):
            counts[offsets[i] : offsets[i + 1]] = self._long_word_counts(
                last_tokens[offsets[i] : offsets[i + 1]]
            )
        deltas = np.diff(counts, prepend=0).astype(np.int16)
        deltas[starts] = 1
        return deltas

    def _long_word_counts(self, longest_tokens: np.ndarray) -> list[int]:
        last_tokens, counts, compatible = [], [], {}
        for pos, token in enumerate(longest_tokens.tolist()):
            while (prev_pos := pos - len(self.spellings[token])) >= 0:
                if (pair := (last_tokens[prev_pos], token)) not in compatible:
                    compatible[pair] = (
                        tuple(
                            self.vocabulary.merge(
                                b"".join(self.spellings[t] for t in pair)
                            )
                        )
                        == pair
                    )
                if compatible[pair]:
                    break
                token = self.next_shorter.item(token)
            last_tokens.append(token)
            counts.append(counts[prev_pos] + 1 if prev_pos >= 0 else 1)
        return counts

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return, for each byte, the longest token that ends at that byte and lies within its word."""
        longest = np.empty(len(data), np.int64)
        is_word_start = np.zeros(len(data), bool)
        is_word_start[offsets[:-1]] = True
        pos = np.arange(len(data))
        node = np.full(len(data), -1)
        depth = 0
        while len(pos):
            node = self.edges.get_indexer(node * 257 + data[pos])
            matched = np.flatnonzero((node >= 0) & (self.token_at[node] != _NO_TOKEN))
            longest[pos[matched] + depth] = self.token_at[node[matched]]
            active = np.flatnonzero((node >= 0) & ~is_word_start[pos])
            pos = pos[active] - 1
            node = node[active]
            depth = depth + 1
        return longest

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | int
    ) -> np.ndarray:
        """Return whether each pair of adjacent tokens forms with no merge ranked below `rank_limit` joining them.

        Merges are undone in reverse order, and every intermediate pair at the token boundary is checked.
        """
        merges = self.vocabulary.merges
        pair_idx = np.arange(len(left))
        compatible = np.ones(len(left), bool)
        while len(pair_idx):
            crosses_boundary = self.vocabulary.ranks(left, right) < rank_limit
            compatible[pair_idx[crosses_boundary]] = False
            rank = np.maximum(self.made_at[left], self.made_at[right])
            active = np.flatnonzero(~crosses_boundary & (rank >= 0))
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            rank = rank[active]
            on_right = self.made_at[right] == rank
            left = np.where(on_right, left, merges[rank, 1])
            right = np.where(on_right, merges[rank, 0], right)
            # Merges of equal rank apply left to right, so a boundary merge wins a tie only against the right token.
            rank_limit = rank + on_right
        return compatible


class PrefixCounter:
    """Builds a table of prefix token counts for each text.

    A word is a run of letters, digits or other symbols with an optional leading space, an English contraction, or the
    remaining whitespace. Truncating a text affects only its last word, except in three cases that are corrected
    explicitly: special tokens, trailing whitespace and partial contractions.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        splitter = vocabulary.pre_tokenizer
        is_supported = (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        if not is_supported or vocabulary.normalizer is not None or vocabulary.word_end:
            raise InputError(
                "Prefix counts need a byte-level tokenizer that leaves its input unchanged."
            )
        self.vocabulary = vocabulary
        self.program = _WordTokenDP(vocabulary)
        self.known_classes: dict[int, int] = {}

    def tables(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield one array per text, where element `n` is the token count of the first `n` characters encoded alone."""
        data, text_offsets = unpack(texts)
        specials = self._special_spans(data.tobytes(), text_offsets)
        totals = self._running_totals(
            data, np.concatenate([text_offsets, specials[:, 1]])
        )
        if len(specials):
            # A special token counts as ordinary text until its last character, where it becomes a single token.
            corrections = lengths_to_offsets(
                totals[specials[:, 0]] + 1 - totals[specials[:, 1]]
            ).astype(np.int32)
            totals += np.repeat(
                corrections, np.diff(specials[:, 1], prepend=0, append=len(totals))
            )
        is_char_boundary = np.append(data & 0xC0 != 0x80, True)
        for start, end in zip(
            text_offsets[:-1].tolist(), (text_offsets[1:] + 1).tolist(), strict=True
        ):
            yield totals[start:end][is_char_boundary[start:end]] - totals[start]

    def _special_spans(self, raw: bytes, text_offsets: np.ndarray) -> np.ndarray:
        text_bounds = zip(
            text_offsets[:-1].tolist(), text_offsets[1:].tolist(), strict=True
        )
        spans = [
            match.span()
            for bounds in text_bounds
            for match in self.vocabulary.specials.finditer(raw, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _running_totals(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return the token count of each prefix of `data`, forcing a word break at each offset in `boundaries`."""
        classes = self._classes(data)
        is_boundary = np.zeros(len(data) + 4, bool)
        is_boundary[boundaries] = True
        is_word_start = np.append(run_start_mask(classes), True) | is_boundary[:-3]
        run_offsets = np.flatnonzero(is_word_start)
        space_runs = np.flatnonzero(
            (classes[run_offsets[:-1]] == _SPACE_CLASS) & ~is_boundary[run_offsets[1:]]
        )
        gap_starts = run_offsets[space_runs]
        gap_ends = run_offsets[space_runs + 1]
        last_char = gap_ends - 1
        while (is_continuation := data[last_char] & 0xC0 == 0x80).any():
            last_char -= is_continuation
        is_word_start[last_char], is_word_start[gap_ends] = True, data[
            last_char
        ] != ord(" ")

        apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
        partial_contractions = []
        for suffix in _CONTRACTIONS:
            pos = apostrophes
            for step, byte in enumerate(suffix, 1):
                pos = pos[
                    ~is_boundary[pos + step]
                    & (data.take(pos + step, mode="clip") == byte)
                ]
            is_word_start[pos + 1], is_word_start[pos + 1 + len(suffix)] = False, True
            partial_contractions += [pos] * (len(suffix) - 1)

        totals = self._word_totals(data, np.flatnonzero(is_word_start))
        # A whitespace run's last character is split off before the next word, but a trailing run is a single word.
        gap_starts, gap_ends = (
            gap_starts[last_char > gap_starts],
            gap_ends[last_char > gap_starts],
        )
        gap_offsets = lengths_to_offsets(gap_ends - gap_starts)
        gap_totals = self._word_totals(
            data[concat_ranges(gap_starts, gap_ends - gap_starts)], gap_offsets
        )
        totals[gap_ends] = totals[gap_starts] + np.diff(gap_totals[gap_offsets])
        # A contraction truncated after its first letter splits into two single-byte words.
        for pos in partial_contractions:
            totals[pos + 2] = totals[pos] + 2
        return totals

    def _word_totals(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the cumulative token count before each byte of consecutive words, followed by the total."""
        words = pack(data, offsets).dictionary_encode()
        distinct_data, distinct_offsets = unpack(words.dictionary)
        deltas = self.program.steps(distinct_data, distinct_offsets)
        totals = np.zeros(len(data) + 1, np.int32)
        totals[1:] = unpack(
            pack(deltas, distinct_offsets).take(words.indices), np.int16
        )[0]
        return np.cumsum(totals, out=totals)

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        ascii_classes = bytes(map(self._class_of, range(0x80))).ljust(0x100)
        classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
        wide = np.flatnonzero(data >= 0x80)
        char_idx, code_points = pd.factorize(
            np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), "<u4")
        )
        wide_classes = np.array(
            [self._class_of(code_point) for code_point in code_points.tolist()],
            np.uint8,
        )
        classes[wide] = wide_classes[char_idx][np.cumsum(data[wide] >= 0xC0) - 1]
        return classes

    def _class_of(self, code_point: int) -> int:
        if code_point not in self.known_classes:
            matches = [
                len(self.vocabulary.words(sample + chr(code_point))) == 1
                for sample in _CHAR_CLASS_SAMPLES
            ]
            self.known_classes[code_point] = (
                matches.index(True) if any(matches) else _SPACE_CLASS
            )
        return self.known_classes[code_point]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    budgets: Sequence[int] = (),
    keep_table: bool = False,
) -> DataFrame:
    """Count the tokens in each document, returning `doc_id`, `n_bytes`, `n_tokens` and `chars_within`.

    `chars_within` holds, for each token budget, the length in characters of the longest prefix that fits. With
    `keep_table`, `prefix_tokens` holds the count for every prefix length from 0, so that `tokens_in_prefix` and
    `longest_prefix_within` can query the stored result later. No BOS or EOS token is added, and a special token
    inside a text counts as one token. Each row is counted in full and independently, regardless of its id. Null or
    empty text has zero tokens, and other columns are ignored.
    """
    if any(budget < 0 for budget in budgets):
        raise InputError("A token budget cannot be negative.")
    counter = broadcast_model(
        docs.sparkSession, PrefixCounter(Vocabulary(tokenizer_file))
    )

    def count_batch(batch: pa.RecordBatch) -> list:
        tables = list(counter.value.tables(batch["text"]))
        chars_within = [
            [np.flatnonzero(table <= budget)[-1] for budget in budgets]
            for table in tables
        ]
        return [
            batch["doc_id"],
            batch["n_bytes"],
            [table[-1] for table in tables],
            chars_within,
            *[tables] * keep_table,
        ]

    schema = "doc_id long, n_bytes long, n_tokens long, chars_within array<long>"
    df = select_texts(docs).withColumn("n_bytes", F.octet_length("text"))
    return map_slices(
        df,
        count_batch,
        f"{schema}, prefix_tokens array<int>" if keep_table else schema,
        limit=_SLICE_BYTES,
    )


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if it is shorter."""
    return F.get(
        prefix_tokens, F.least(F.lit(n_chars), F.size(prefix_tokens) - 1).cast("int")
    )


def longest_prefix_within(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix with at most `budget` tokens, or null for a negative budget."""
    within_budget = F.transform(F.reverse(prefix_tokens), lambda count: count <= budget)
    return F.size(prefix_tokens) - F.nullif(
        F.array_position(within_budget, True), F.lit(0)
    )
