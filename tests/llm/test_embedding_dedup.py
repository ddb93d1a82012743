"""Tests for spherical cap filters and embedding deduplication against a brute-force all-pairs comparison."""

from functools import reduce

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import generate_vector_cluster, generate_clustered_vectors
from wiresift.errors import InputError
from wiresift.frames import local_frame
from wiresift.llm import embedding_dedup
from wiresift.llm.cap_filters import SphericalCapFilters, generate_pairs_at_cosine
from wiresift.llm.embedding_dedup import embedding_classes
from wiresift.storage import job_scope

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors, min_cosine=0.9):
    arrays = {
        vec_id: np.array(vector or [], float) for vec_id, vector in vectors.items()
    }
    valid = {
        vec_id: vector
        for vec_id, vector in arrays.items()
        if vector.any() and np.isfinite(vector).all()
    }
    ids = np.array(list(valid))
    unit_vectors = np.array([v / np.linalg.norm(v) for v in valid.values()])
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    roots = ids
    while (
        roots != (new_roots := np.where(adjacency, roots, ids.max()).min(axis=1))
    ).any():
        roots = new_roots
    results = dict(
        zip(
            ids.tolist(),
            zip((adjacency.sum(axis=1) - 1).tolist(), roots.tolist(), strict=True),
            strict=True,
        )
    )
    return [
        (vec_id, n_links, root, vec_id == root)
        for vec_id in vectors
        for n_links, root in [results.get(vec_id, (0, vec_id))]
    ]


def table(spark, vectors):
    return local_frame(spark, vectors.items(), SCHEMA).coalesce(2)


def test_list_decoding_returns_exactly_the_filters_above_threshold():
    filters = SphericalCapFilters.draw(
        width=20, n_filters=70_000, n_codes=2, height=0.4, seed=3
    )
    unit_vectors, _ = generate_pairs_at_cosine(20, 30, 0.5, seed=4)
    decoded = np.zeros((len(unit_vectors), 2 * filters.words.shape[3] ** 3), bool)
    decoded[filters.decode(unit_vectors)] = True
    for rotated, passed in zip(unit_vectors @ filters.rotation, decoded, strict=True):
        code_scores = np.einsum("cbx,cbxw->cbw", rotated[filters.blocks], filters.words)
        filter_scores = np.concatenate(
            [reduce(np.add.outer, block_scores).ravel() for block_scores in code_scores]
        )
        outside_tolerance = np.abs(filter_scores - filters.height) > 1e-5
        assert (passed == (filter_scores > filters.height))[outside_tolerance].all()
    assert 0 < decoded.mean() < 0.01


@pytest.mark.parametrize(
    ("width", "n_vectors", "cosine"),
    [(2, 100, 0.9), (64, 100_000, 0.9), (300, 5000, 0.8)],
)
def test_collision_rate_meets_target_recall_and_is_low_for_unrelated_pairs(
    width, n_vectors, cosine
):
    filters = SphericalCapFilters.design(width, n_vectors, cosine, recall=0.95)

    def collision_rate(similarity):
        left, right = (
            set(zip(*filters.decode(side), strict=True))
            for side in generate_pairs_at_cosine(width, 1500, similarity, 9)
        )
        return len({pair for pair, _ in left & right}) / 1500

    assert collision_rate(cosine) > 0.92 and collision_rate(0) < 0.01


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_matches_brute_force_on_duplicates_clusters_chains_and_invalid_vectors(
    spark, block_rows
):
    arc = np.zeros((25, 64))
    arc[:, 0], arc[:, 1] = np.cos(np.arange(25) / 6), np.sin(np.arange(25) / 6)
    extra_vectors = [
        *arc.tolist(),
        *generate_vector_cluster(4, 200, 0.33),
        *generate_vector_cluster(2, 40, 0.4),
        [],
    ]
    vectors = generate_clustered_vectors() | {
        9000 - i: vector for i, vector in enumerate(extra_vectors)
    }
    result = embedding_classes(
        table(spark, vectors), recall=0.99999, block_rows=block_rows
    )
    assert_same_rows(result, brute_force_dedup(vectors))


def test_high_recall_at_threshold_and_no_false_positives(spark):
    above = generate_pairs_at_cosine(64, 600, 0.900001, 1)
    below = generate_pairs_at_cosine(64, 600, 0.899999, 2)
    vectors = dict(enumerate(np.concatenate([*above, *below]).tolist()))
    linked_ids = {
        row.vec_id
        for row in embedding_classes(table(spark, vectors))
        .filter("n_links > 0")
        .collect()
    }
    expected = {vec_id for vec_id, n_links, *_ in brute_force_dedup(vectors) if n_links}
    assert linked_ids <= expected and len(linked_ids) >= 0.97 * len(expected) > 0


def test_large_near_duplicate_clusters_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    block_sizes = []
    original_blocks = embedding_dedup._blocks

    def spy_blocks(*args):
        blocks_df = original_blocks(*args)
        block_sizes.extend(
            size for *_, size in blocks_df.groupBy("group", "block").count().collect()
        )
        return blocks_df

    monkeypatch.setattr(embedding_dedup, "_blocks", spy_blocks)
    vectors = dict(
        enumerate(
            generate_vector_cluster(0, 2000, 100)
            + generate_vector_cluster(1, 1000, 0.1)
        )
    )
    assert_same_rows(
        embedding_classes(table(spark, vectors), block_rows=32),
        brute_force_dedup(vectors),
    )
    assert max(block_sizes) < 150 and sum(block_sizes) < 1.5 * len(vectors)


def test_handles_duplicate_and_null_ids_extreme_norms_and_column_name_collisions(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (2, [1e-300]),
        (2, [0.0, 1.0]),
        (None, None),
    ]
    schema = f"{SCHEMA}, row string, `group` string, filter string, kept string"
    result = embedding_classes(
        local_frame(spark, [(*row, *"misc") for row in rows], schema)
    )
    duplicates = [
        (1, 3, 1, True),
        (1, 3, 1, False),
        (None, 3, 1, False),
        (2, 3, 1, False),
    ]
    assert_same_rows(result, [*duplicates, (2, 0, 2, True), (None, 0, None, True)])


def test_empty_input_returns_no_rows_and_retains_only_the_result_table(
    spark, remote_store, tmp_path
):
    with job_scope(spark):
        assert embedding_classes(table(spark, {})).collect() == []
        assert len(list(tmp_path.glob("shared/*"))) == 1


def test_rejects_recall_of_one(spark):
    with pytest.raises(InputError, match="between 0 and 1"):
        embedding_classes(table(spark, {}), recall=1)
