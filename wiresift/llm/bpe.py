"""A byte-pair encoding (BPE) vocabulary, loaded from a JSON file in the `tokenizers` library's format."""

import heapq
import json
import os
import re
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from wiresift.errors import InputError
from wiresift.llm.arrays import lengths_to_offsets, concat_ranges, unpack

# Words up to this many bytes use the vectorized merge; longer ones are merged one at a time.
MAX_SHORT_WORD_LENGTH = 40

# Tokenizer files map printable Latin-1 bytes to themselves, and all other bytes, in order, to code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + i
    for i, byte in enumerate(sorted(set(range(0x100)) - set(_PRINTABLE_BYTES)))
}
_CODEPOINT_TO_BYTE = {codepoint: byte for byte, codepoint in _BYTE_TO_CODEPOINT.items()}

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return os.path.join(folder, file_name)


def token_to_bytes(token: str) -> bytes:
    return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")


class Vocabulary:
    """BPE tokens and merge rules. Row `r` of `merges` holds the left, right and merged token ids for rank `r`.

    Normalization and classification of unusual characters are delegated to the tokenizer, because they depend on
    the Unicode tables its library was built with.
    """

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        model = config["model"]
        added_tokens = config["added_tokens"]
        unsupported_options = [model.get(name) for name in _UNSUPPORTED_MODEL_OPTIONS]
        unsupported_options += [
            token[name] for token in added_tokens for name in _UNSUPPORTED_TOKEN_OPTIONS
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        ):
            raise InputError(f"{path} is not a plain byte-level BPE tokenizer.")
        self.ids: dict[str, int] = model["vocab"]
        self.special_ids: dict[bytes, int] = {
            token["content"].encode(): token["id"] for token in added_tokens
        }
        self.specials = re.compile(
            b"(%b)"
            % (b"|".join(map(re.escape, sorted(self.special_ids)[::-1])) or b"(?!)")
        )
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.has_decoder = config["decoder"] is not None
        byte_tokens = [chr(byte).translate(_BYTE_TO_CODEPOINT) for byte in range(0x100)]
        self.byte_ids = np.array([self.ids[token] for token in byte_tokens])
        self.last_byte_ids = np.array(
            [self.ids[token + self.word_end] for token in byte_tokens]
        )
        self.merges = np.array(
            [[self.ids[a], self.ids[b], self.ids[a + b]] for a, b in model["merges"]]
        )
        self._joinable = np.zeros((0x100, 0x100), bool)
        self._joinable[
            *zip(
                *(token_to_bytes(a[-1] + b[0]) for a, b in model["merges"]), strict=True
            )
        ] = True

    def words(self, text: str) -> list[bytes]:
        """Normalize and pre-tokenize text that has no special tokens. Merges never cross word boundaries."""
        normalized = (
            self.normalizer.normalize_str(text) if self.normalizer is not None else text
        )
        return [
            token_to_bytes(word)
            for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or `len(self.merges)` for pairs with no merge rule."""
        ranks = self._pair_index.get_indexer(
            (left * len(self.ids) + right).ravel()
        ).reshape(left.shape)
        return np.where(ranks < 0, len(self.merges), ranks)

    def merge_all(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word in a batch of non-empty words.

        Words are split between bytes that no merge rule joins, which keeps pieces short even in scripts without spaces.
        """
        data, offsets = unpack(words)
        byte_ids = self.byte_ids[data]
        is_boundary = np.ones(len(data) + 1, bool)
        byte_ids[offsets[1:] - 1] = self.last_byte_ids[data[offsets[1:] - 1]]
        is_boundary[1:-1] = ~self._joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        ids, n_ids = self._merge_pieces(
            byte_ids, piece_offsets := np.flatnonzero(is_boundary)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(n_ids)[np.searchsorted(piece_offsets, offsets)], ids
        )

    def _merge_pieces(
        self, byte_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the byte-level ids of each piece, returning the flattened token ids and the token count per piece.

        Short pieces with the same token count form a matrix. Each iteration applies one merge per row, which shrinks
        the matrix by one column, and the pieces whose byte length equals the new width are then appended.
        """
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.zeros(len(byte_ids), np.uint32)
        n_ids = np.zeros(len(starts), np.int64)
        rows = np.empty(0, np.int64)
        tokens = np.empty((0, MAX_SHORT_WORD_LENGTH), np.int64)
        for width in range(MAX_SHORT_WORD_LENGTH, 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            unmerged = byte_ids[starts[new_rows, None] + columns]
            rows = np.concatenate([rows, new_rows])
            tokens = np.concatenate([tokens, unmerged])
            priorities = (
                self.ranks(tokens[:, :-1], tokens[:, 1:]) * MAX_SHORT_WORD_LENGTH
                + columns[:-1]
            )
            rank, pos = np.divmod(
                priorities.min(
                    axis=1, initial=len(self.merges) * MAX_SHORT_WORD_LENGTH
                ),
                MAX_SHORT_WORD_LENGTH,
            )
            done = rank == len(self.merges)
            ids[starts[rows[done], None] + columns], n_ids[rows[done]] = (
                tokens[done],
                width,
            )
            rows = rows[~done]
            tokens = tokens[~done]
            rank = rank[~done]
            pos = pos[~done]
            tokens = np.where(
                columns[:-1] < pos[:, None], tokens[:, :-1], tokens[:, 1:]
            )
            tokens[np.arange(len(rows)), pos] = self.merges[rank, 2]
        for row in np.flatnonzero(lengths > MAX_SHORT_WORD_LENGTH):
            merged = self._merge_letters(
                byte_ids[offsets[row] : offsets[row + 1]].tolist()
            )
            ids[starts[row] : starts[row] + len(merged)], n_ids[row] = merged, len(
                merged
            )
        return ids[concat_ranges(starts, n_ids)], n_ids

    def merge(self, word: bytes) -> list[int]:
        """Return the token ids of a single word."""
        return self._merge_letters(
            [
                *self.byte_ids[list(word[:-1])].tolist(),
                self.last_byte_ids.item(word[-1]),
            ]
        )

    def _merge_letters(self, byte_ids: list[int]) -> list[int]:
        """Merge adjacent tokens in rank order, leftmost first, in O(n log n)."""
        ranks = self._pair_ranks
        tokens = [*byte_ids, None]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(tokens) - 1))
        heap = [
            (ranks[pair], pos)
            for pos, pair in enumerate(pairwise(tokens))
            if pair in ranks
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get((tokens[pos], tokens[right_pos])) != rank:
                continue
            tokens[pos], tokens[right_pos] = self.merges.item(rank, 2), None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if (rank := ranks.get((tokens[left], tokens[right]))) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token is not None]

    @cached_property
    def spellings(self) -> pa.Array:
        """Token strings indexed by id, including special tokens. Unused ids and one trailing sentinel are null."""
        id_to_token = {
            token_id: token for token, token_id in (self.ids | self.special_ids).items()
        }
        return pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)],
            pa.string(),
        )

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self.merges[:, 0] * len(self.ids) + self.merges[:, 1])

    @cached_property
    def _pair_ranks(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self.merges.tolist())
        }
