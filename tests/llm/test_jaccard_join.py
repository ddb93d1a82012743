import random

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df
from wiresift.frames import local_frame
from wiresift.llm import jaccard_join
from wiresift.llm.components import connected_components
from wiresift.llm.corpus import index_documents
from wiresift.llm.jaccard_join import similarity_classes
from wiresift.llm.rarity import MAX_FAN_OUT, FrequencyExchange
from wiresift.llm.shingles import build_shingle_profiles


@pytest.mark.parametrize(
    ("width", "min_percent", "group_documents"), [(5, 75, 256), (5, 75, 3), (2, 90, 5)]
)
def test_clusters_match_brute_force(spark, texts, width, min_percent, group_documents):
    words = [f"w{i}" for i in range(104)]
    # Sharing 75 of 100 shingles is exactly at the Jaccard threshold; 74 of 100 is just below it.
    texts = texts | {
        6000: " ".join(words),
        6001: " ".join(words[:79]),
        6002: " ".join(words[26:]),
    }
    result = collect_by_doc_id(
        similarity_classes(
            make_documents_df(spark, texts), width, min_percent, group_documents
        )
    )
    expected = brute_force.cluster_near_duplicates(texts, width, min_percent)
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in result.items()
    } == expected
    assert min_percent != 75 or (
        result[6001].component_id,
        result[6002].component_id,
    ) == (6000, 6002)


def test_finds_all_near_duplicates_in_boilerplate_texts(spark):
    rng = random.Random(3)
    boilerplate = [
        " ".join(f"s{sentence}w{word}" for word in range(20)) for sentence in range(16)
    ]
    texts = {doc_id: " ".join(rng.sample(boilerplate, 6)) for doc_id in range(300)}
    texts |= {
        1000 + doc_id: f"{texts[doc_id]} {rng.choice(boilerplate)}"
        for doc_id in range(30)
    }
    result = collect_by_doc_id(
        similarity_classes(make_documents_df(spark, texts), group_documents=20)
    )
    expected = brute_force.cluster_near_duplicates(texts, 5, 75)
    assert {
        doc_id: (row.n_shingles, row.component_id) for doc_id, row in result.items()
    } == expected
    assert all(result[1000 + doc_id].component_id <= doc_id for doc_id in range(30))


@pytest.mark.parametrize("n_docs", [1, 8, 21])
def test_passage_shingles_share_a_column_but_are_counted_individually(
    monkeypatch, n_docs
):
    monkeypatch.setattr(jaccard_join, "_COLUMNS_AT_ONCE", 5)
    rng = np.random.default_rng(n_docs)
    n_passages = 12
    left, right = (rng.random((2, n_passages, n_docs)) < 0.8).repeat(
        rng.integers(1, 40, n_passages), axis=1
    )

    def make_group(membership):
        shingle_ids = np.flatnonzero(membership.any(axis=1))
        matrix = jaccard_join._pack_membership_matrix(
            shingle_ids, membership[shingle_ids]
        )
        return jaccard_join._Group.of(range(n_docs), membership.sum(axis=0), *matrix)

    overlaps = left.T.astype(int) @ right
    unions = left.sum(axis=0)[:, None] + right.sum(axis=0) - overlaps
    for percent in range(1, 101):
        assert np.array_equal(
            make_group(left).links(make_group(right), percent),
            np.nonzero(100 * overlaps >= percent * unions),
        )
    assert len(make_group(left).columns) <= n_passages


@pytest.mark.parametrize("max_fan_out", [3, 6])
def test_multi_hop_frequency_exchange_matches_direct_exchange(docs, texts, max_fan_out):
    indexed_df = index_documents(docs).select("doc", "doc_id", "text")
    block_bytes = sum(len((text or "").encode()) + 64 for text in texts.values()) // 20
    multi_hop_df = build_shingle_profiles(indexed_df, 5, 75, block_bytes, max_fan_out)
    assert_same_rows(multi_hop_df, build_shingle_profiles(indexed_df, 5, 75))


@pytest.mark.parametrize(
    ("n_blocks", "n_hops"),
    [(1, 1), (MAX_FAN_OUT, 1), (MAX_FAN_OUT + 1, 2), (20_000_000, 2)],
)
def test_fan_out_is_bounded_regardless_of_block_count(n_blocks, n_hops):
    random_hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    hashes = np.unique(np.append(random_hashes, np.array([0, 2**64 - 1], np.uint64)))
    exchange = FrequencyExchange.among(n_blocks)
    buckets = exchange.ask(0, hashes, np.ones(len(hashes)))["bucket"].to_pylist()
    assert exchange.n_hops == n_hops and exchange.fan_out**n_hops >= n_blocks
    assert len(buckets) <= buckets[-1] + 1 == exchange.fan_out <= MAX_FAN_OUT


def test_preserves_rows_with_duplicate_or_null_ids(irregular_docs):
    clusters = [
        (row.doc_id, row.component_id)
        for row in similarity_classes(irregular_docs).collect()
    ]
    expected = [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 3),
        (4, 4),
        (None, 2),
        (None, None),
        (None, None),
    ]
    assert sorted(clusters, key=str) == expected


def test_empty_input_returns_no_clusters(no_docs):
    assert similarity_classes(no_docs).collect() == []


def test_shuffled_chain_and_star_form_two_connected_components(spark):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (100, 100),
        *[(150, leaf) for leaf in range(100, 110)],
    ]
    roots = connected_components(
        local_frame(spark, edges, "left long, right long")
    ).collect()
    assert dict(roots) == dict.fromkeys(range(1, 24), 0) | dict.fromkeys(
        [*range(101, 110), 150], 100
    )
