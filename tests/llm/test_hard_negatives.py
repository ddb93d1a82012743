"""Tests for the vertical scan and hard negative mining against brute-force scoring. All vectors are synthetic."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from wiresift.frames import local_frame
from wiresift.llm.hard_negatives import mine_hard_negatives
from wiresift.llm.vertical_scan import ColumnBlock, select_exact_dtype
from wiresift.sources.tables import read_table

SCHEMA = "vec_id long, embedding array<double>, label int"
ANCHOR_CONDITION = "vec_id % 5 = 0"


def brute_force_hard_negatives(rows):
    points = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if label is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for anchor_id, query, anchor_label in (
        point for point in points if point[0] % 5 == 0
    ):
        ranked = sorted(
            (-sum(map(int.__mul__, query, v)), vec_id, label)
            for vec_id, v, label in points
            if vec_id != anchor_id
        )
        for pos_distance, pos_id in [
            (pos_distance, vec_id)
            for pos_distance, vec_id, label in ranked
            if label == anchor_label
        ][:5]:
            negatives = [
                (vec_id, -distance)
                for distance, vec_id, label in ranked
                if label != anchor_label
                and 95 * pos_distance <= 100 * distance <= 50 * pos_distance
            ]
            yield from (
                (anchor_id, pos_id, rank, vec_id, -pos_distance, score)
                for rank, (vec_id, score) in enumerate(negatives[:3], 1)
            )


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.sampled_from([1, 3, 100, 50_000, 10**8]),
    st.integers(1, 20),
    st.integers(1, 4),
)
def test_scan_is_exact_across_ties_and_magnitudes(seed, magnitude, width, k):
    rng = np.random.default_rng(seed)
    rows = rng.integers(-magnitude, magnitude + 1, (60, width))
    allowed = rng.random(60) < rng.random()
    scores = (rows @ rows[0]).tolist()
    dtype = select_exact_dtype(rows, rows[:1])
    random_windows = [
        (scores[a] + offset, scores[b] - offset)
        for offset, (a, b) in enumerate(rng.integers(0, 60, (2, 2)))
    ]
    ranked = sorted(
        ((i, scores[i]) for i in np.flatnonzero(allowed).tolist()),
        key=lambda match: -match[1],
    )
    for windows in (random_windows, [(-math.inf, math.inf)]):
        actual = ColumnBlock(rows.astype(dtype)).best_within(
            rows[0].astype(dtype), allowed, windows, k
        )
        assert actual == [
            [match for match in ranked if low <= match[1] <= high][:k]
            for low, high in windows
        ]


def test_scan_skips_most_cells_when_few_dimensions_dominate():
    rng = np.random.default_rng(0)
    rows = np.floor(
        rng.standard_normal((5000, 64)) * rng.permutation(2000 / np.arange(1, 65))
    )
    block, scores = ColumnBlock(rows), rows @ rows[0]
    (top_matches,) = block.best_within(
        rows[0], np.ones(len(rows), bool), [(scores.max() // 2, scores.max() - 1)], 3
    )
    assert [i for i, _ in top_matches] == np.argsort(-scores)[
        1:4
    ].tolist() and block.cells_read < rows.size / 4


@pytest.mark.parametrize("block_cells", [1 << 21, 400])
def test_triples_match_brute_force_with_ties_skewed_labels_and_invalid_rows(
    spark, block_cells
):
    rng = np.random.default_rng(1)
    vectors = (rng.integers(-2, 3, (150, 6)) / 4).tolist() + rng.standard_normal(
        (150, 6)
    ).tolist()
    vectors += [
        None,
        [],
        [0.0] * 6,
        [0.5],
        [1.0, None],
        [math.nan] * 6,
        [math.inf, 1.0],
        [3e5] * 6,
    ] * 5
    labels = [None if i % 31 == 0 else max(0, i % 9 - 5) for i in range(len(vectors))]
    rows = [
        *zip(range(-40, 1000), vectors, labels, strict=False),
        (1000, vectors[0], 77),
    ]
    df = local_frame(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["row", "score", "tile"], F.lit("extra"))
    )
    assert_same_rows(
        mine_hard_negatives(df, F.expr(ANCHOR_CONDITION), block_cells=block_cells),
        brute_force_hard_negatives(rows),
    )


def test_triples_match_brute_force_on_sample_embeddings(spark, data_dir):
    rows = zip(
        *pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict().values(),
        strict=True,
    )
    triples = mine_hard_negatives(
        read_table(spark, data_dir, "embeddings"), F.expr(ANCHOR_CONDITION)
    )
    assert_same_rows(triples, brute_force_hard_negatives(rows))


def test_duplicate_rows_are_mutual_positives_and_huge_norm_vectors_are_excluded(spark):
    rows = [
        (5, [10.0], "cat"),
        (5, [10.0], "cat"),
        (None, [7.0], "dog"),
        (6, [7.0], "dog"),
        (7, [1e200], "cat"),
    ]
    df = local_frame(spark, rows, "vec_id long, embedding array<double>, label string")
    triples = mine_hard_negatives(df, F.expr(ANCHOR_CONDITION), scale=1)
    assert_same_rows(triples, [(5, 5, 1, 6, 100, 70), (5, 5, 2, None, 100, 70)] * 2)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 0), (2, [1.0], 0)]])
def test_returns_no_triples_without_anchors(spark, rows):
    assert (
        mine_hard_negatives(
            local_frame(spark, rows, SCHEMA), F.expr(ANCHOR_CONDITION)
        ).collect()
        == []
    )
