"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, SODA 2016).

A filter is a direction, and a unit vector passes it if their inner product is at least the cap height. A product code
splits the dimensions into blocks, each with a few random codewords. Every combination of one codeword per block is a
filter, so a few hundred codewords define billions of filters, and list decoding finds the ones a vector passes without
testing the rest.

Because the codes and the rotation are random, the collision probability of two vectors depends only on their angle.
It is therefore estimated from synthetic pairs rather than from the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from wiresift.llm.arrays import concat_ranges
from wiresift.llm.vectors import unit_rows

# Filters per indexed vector in each code; enough that most vectors never collide with an unrelated one.
_FILTERS_PER_VECTOR = 256
_MAX_WORDS = 256
# Lower-dimensional vectors are embedded in this many dimensions, where a cap can be selective yet hold two neighbors.
_MIN_WIDTH = 64
# Fraction of vectors that pass any filter of a code. A code's filters overlap, so adding codes beats lowering the height.
_PASS_RATE = 0.2
_TRIAL_PAIRS = 8000


@dataclass(frozen=True)
class SphericalCapFilters:
    """In code `c`, block `b` covers rotated coordinates `blocks[c, b]`; its codewords are the columns of `words[c, b]`."""

    rotation: np.ndarray
    blocks: np.ndarray
    words: np.ndarray
    height: float

    @classmethod
    def draw(
        cls, width: int, n_filters: int, n_codes: int, height: float, seed: int
    ) -> SphericalCapFilters:
        """Sample independent codes with at least `n_filters` filters each, for `width`-dimensional vectors."""
        rng = np.random.default_rng(seed)
        n_blocks = max(2, math.ceil(math.log(n_filters, _MAX_WORDS)))
        block_width = math.ceil(max(width, _MIN_WIDTH) / n_blocks)
        rotation, _ = np.linalg.qr(rng.standard_normal((n_blocks * block_width, width)))
        blocks = rng.permuted(np.tile(np.arange(len(rotation)), (n_codes, 1)), axis=1)
        codewords = rng.standard_normal(
            (n_codes, n_blocks, block_width, math.ceil(n_filters ** (1 / n_blocks)))
        )
        codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * math.sqrt(
            n_blocks
        )
        return cls(
            rotation.T.astype(np.float32),
            blocks.reshape(codewords.shape[:3]),
            codewords.astype(np.float32),
            height,
        )

    @classmethod
    def design(
        cls, width: int, n_vectors: int, min_cosine: float, recall: float, seed: int = 0
    ) -> SphericalCapFilters:
        """Size filters for `n_vectors`, with enough codes that a pair at `min_cosine` collides with probability `recall`."""
        n_filters = _FILTERS_PER_VECTOR * max(n_vectors, 1)
        trial = cls.draw(max(width, _MIN_WIDTH), n_filters, 1, 0.0, seed)
        pairs = generate_pairs_at_cosine(
            len(trial.rotation), _TRIAL_PAIRS, min_cosine, seed + 1
        )
        best_scores = (
            trial._word_scores(pairs[0] @ trial.rotation, 0).max(axis=2).sum(axis=0)
        )
        trial = replace(trial, height=float(np.quantile(best_scores, 1 - _PASS_RATE)))
        left_matches, right_matches = (
            set(zip(*trial.decode(vectors), strict=True)) for vectors in pairs
        )
        collision_rate = (
            max(len({pair_idx for pair_idx, _ in left_matches & right_matches}), 1)
            / _TRIAL_PAIRS
        )
        return cls.draw(
            width,
            n_filters,
            math.ceil(math.log1p(-recall) / math.log1p(-collision_rate)),
            trial.height,
            seed,
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every match. An id's digits are its code and codeword indices.

        A row's slack is its best filter score minus the cap height, and each suboptimal codeword consumes some of it.
        A partial filter is extended only if the best codewords of the remaining blocks would still reach the height,
        and only with the few codewords whose cost is within the row's total slack.
        """
        rotated = unit_vectors.astype(np.float32) @ self.rotation
        matches = []
        for code in range(len(self.words)):
            scores = self._word_scores(rotated, code)
            best_scores = np.take_along_axis(
                scores, scores.argmax(axis=2, keepdims=True), axis=2
            )[..., 0]
            passing_rows = np.flatnonzero(best_scores.sum(axis=0) >= self.height)
            total_slack = best_scores[:, passing_rows].sum(axis=0) - self.height
            row = np.arange(len(passing_rows))
            slack = total_slack
            filter_ids = np.full(len(passing_rows), code)
            for costs in best_scores[:, passing_rows, None] - scores.take(
                passing_rows, axis=1
            ):
                eligible = np.flatnonzero(costs <= total_slack[:, None])
                n_codewords = costs.shape[1]
                offsets = np.searchsorted(
                    eligible, n_codewords * np.arange(len(passing_rows) + 1)
                )
                n_candidates = np.diff(offsets)[row]
                parents = np.repeat(np.arange(len(row)), n_candidates)
                candidates = eligible[concat_ranges(offsets[row], n_candidates)]
                feasible = np.flatnonzero(
                    (remaining_slack := slack[parents] - costs.take(candidates)) >= 0
                )
                row, codeword = np.divmod(candidates[feasible], n_codewords)
                slack = remaining_slack[feasible]
                filter_ids = filter_ids[parents[feasible]] * n_codewords + codeword
            matches.append((passing_rows[row], filter_ids))
        rows, filter_ids = map(np.concatenate, zip(*matches, strict=True))
        sort_order = np.argsort(rows, kind="stable")
        return rows[sort_order], filter_ids[sort_order]

    def _word_scores(self, rotated: np.ndarray, code: int) -> np.ndarray:
        """Return inner products indexed by block, row and codeword."""
        return (
            np.ascontiguousarray(rotated[:, self.blocks[code]].swapaxes(0, 1))
            @ self.words[code]
        )


def generate_pairs_at_cosine(
    width: int, n_pairs: int, cosine: float, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two matrices of random unit vectors whose corresponding rows have exactly the given cosine similarity."""
    base, noise = map(
        unit_rows, np.random.default_rng(seed).standard_normal((2, n_pairs, width))
    )
    orthogonal = unit_rows(noise - base * (base * noise).sum(axis=1, keepdims=True))
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal
