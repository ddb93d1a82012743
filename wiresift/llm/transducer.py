"""A minimal acyclic finite-state transducer from words to token ids, searchable directly in a memory-mapped file.

Each arc consumes one byte and emits the ids that are common to all words through it and that no earlier arc emitted.
Emitting outputs as early as possible lets equivalent states be stored once, so words share suffixes as well as
prefixes (Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from wiresift.llm.arrays import find_sorted, lengths_to_offsets, concat_ranges, unpack

# Terminates every word so that no word is a prefix of another. This byte never occurs in UTF-8.
_END_MARKER = b"\xff"
_FINAL_STATE = 0

Output = tuple[int, ...]


def compile_transducer(lexicon: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build the minimal transducer for a lexicon in one pass over its sorted words, and return it serialized."""
    states: dict[tuple, int] = {(): _FINAL_STATE}
    # The arcs (byte, output, target) of the states on the most recent word's path, which may still gain more arcs.
    unfinished: list[list[tuple[int, Output, int]]] = [[]]

    def freeze_suffix(word: bytes, depth: int) -> None:
        while len(unfinished) > depth + 1:
            arcs = unfinished.pop()
            prefix = (
                commonprefix([output for _, output, _ in arcs])
                if len(arcs) > 1
                else arcs[0][1]
            )
            signature = tuple(
                [(byte, output[len(prefix) :], target) for byte, output, target in arcs]
            )
            unfinished[-1].append(
                (
                    word[len(unfinished) - 1],
                    prefix,
                    states.setdefault(signature, len(states)),
                )
            )

    prev_word = b""
    for word, ids in sorted(
        (word + _END_MARKER, tuple(ids)) for word, ids in lexicon.items()
    ):
        freeze_suffix(prev_word, len(commonprefix([prev_word, word])))
        unfinished += [[] for _ in range(len(word) - len(unfinished))]
        unfinished[-1].append((word[-1], ids, _FINAL_STATE))
        prev_word = word
    freeze_suffix(prev_word, 0)
    start = states.setdefault(tuple(unfinished[0]), len(states))

    keys = [
        state << 8 | byte
        for signature, state in states.items()
        for byte, _, _ in signature
    ]
    targets = [target for signature in states for _, _, target in signature]
    outputs = [output for signature in states for _, output, _ in signature]
    offsets = lengths_to_offsets(
        np.array([len(output) for output in outputs], np.int64)
    )
    sections = [
        [start, len(keys)],
        keys,
        targets,
        offsets,
        [token for output in outputs for token in output],
    ]
    return b"".join(np.array(section, "<i8").tobytes() for section in sections)


@dataclass(frozen=True)
class Transducer:
    """Arcs sorted by `keys`, which pack state and input byte. Arc `i` emits `outputs[offsets[i]:offsets[i + 1]]`."""

    start: int
    keys: np.ndarray
    targets: np.ndarray
    offsets: np.ndarray
    outputs: np.ndarray

    @classmethod
    def map_file(cls, path: str) -> "Transducer":
        """Memory-map a compiled file read-only, so that all workers on a host share one copy in memory."""
        buffer = np.asarray(np.memmap(path, "<i8", "r"))
        start, n_arcs = buffer[:2].tolist()
        return cls(start, *np.split(buffer[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]))

    def look_up(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, or an empty list if it is not in the lexicon.

        The lookup is vectorized across words and consumes one byte per step.
        """
        data, bounds = unpack(words)
        data = np.insert(data, bounds[1:], ord(_END_MARKER))
        bounds = bounds + np.arange(len(bounds))
        arc_by_pos = np.zeros(len(data), np.int64)
        accepted = np.zeros(len(words), bool)
        word_idx = np.arange(len(words))
        pos = bounds[:-1]
        state = np.full(len(words), self.start)
        while len(word_idx):
            matched, arcs = find_sorted(self.keys, state << 8 | data[pos])
            word_idx = word_idx[matched]
            pos = pos[matched]
            state = self.targets[arcs]
            arc_by_pos[pos] = arcs
            active = state != _FINAL_STATE
            accepted[word_idx[~active]] = True
            word_idx = word_idx[active]
            pos = pos[active] + 1
            state = state[active]
        path_lengths = np.diff(bounds) * accepted
        arcs = arc_by_pos[concat_ranges(bounds[:-1], path_lengths)]
        output_lengths = self.offsets[arcs + 1] - self.offsets[arcs]
        ids = self.outputs[concat_ranges(self.offsets[arcs], output_lengths)].astype(
            np.uint32
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(output_lengths)[lengths_to_offsets(path_lengths)], ids
        )
