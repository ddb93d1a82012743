"""Tests for the conversation prefix trie against a brute-force dict of all prefixes. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.brute_force import split_on_whitespace
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from wiresift.frames import local_frame
from wiresift.llm.prefix_trie import build_prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force_trie(conversations):
    """Return the expected trie nodes and, for each terminal node, a digest of the conversation IDs that end there."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    n_words = {
        prefix: len(split_on_whitespace(prefix[-1][1])) if prefix else 0
        for prefix in ids_by_prefix
    }
    nodes, digests = [], []
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        n_leaves = sum(not children[node] for node in subtree)
        n_saved_words = sum(
            (len(ids_by_prefix[node]) - 1) * n_words[node] for node in subtree
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        nodes.append(
            (
                ids[0],
                len(prefix),
                parent_id,
                len(ids),
                len(children[prefix]),
                n_leaves,
                n_saved_words,
                n_words[prefix],
            )
        )
        if ending_ids := [
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        ]:
            digests.append(
                (
                    ids[0],
                    len(prefix),
                    hashlib.sha256(",".join(ending_ids).encode()).hexdigest(),
                )
            )
    return nodes, digests


def make_trie(spark, conversations, **kwargs):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    conv_ids = local_frame(spark, zip(conversations), "conv_id long")
    return build_prefix_trie(local_frame(spark, rows, SCHEMA), conv_ids, **kwargs)


@pytest.fixture(scope="module")
def conversations():
    """Return short chats, edge-case and long texts, long shared prefixes, and one chat duplicated to a third of the data."""
    rng = random.Random(1)
    turn_pool = [
        (role, text)
        for role in ("user", "assistant")
        for text in ("hi there", "what is  2\t+ 2")
    ]
    chats = [rng.choices(turn_pool, k=rng.randint(0, 5)) for _ in range(250)]
    chats += [
        [("system", text), (None, text)]
        for text in (*EDGE_CASE_TEXTS, generate_text(0, 30_000))
    ] * 2
    chats += [[("ab", "c")], [("a", "bc")], [("", "abc")]]
    chats += [
        [("user", f"step {i}") for i in range(length)] for length in (60, 60, 59, 30)
    ]
    chats += [turn_pool[:3]] * 150
    return dict(zip(rng.sample(range(-100, 2000), len(chats)), chats, strict=True))


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_turns": 20}, {"shard_turns": 60, "max_sample_turns": 500}]
)
def test_nodes_and_ending_digests_match_brute_force_across_shard_sizes(
    spark, conversations, sizes
):
    trie, (nodes, digests) = make_trie(spark, conversations, **sizes), brute_force_trie(
        conversations
    )
    assert_same_rows(trie.nodes, nodes)
    assert_same_rows(trie.ending_digests(), digests)


def test_ids_of_heavily_duplicated_conversation_are_not_collected_into_one_row(spark):
    conversations = dict.fromkeys(
        range(1000), [("user", "hello"), ("assistant", "how can I help")]
    )
    trie = make_trie(spark, conversations, shard_turns=150)
    assert max(len(row.ends) for row in trie.endings.collect()) < 150
    assert trie.nodes.filter("depth = 0").collect() == [
        (0, 0, None, 1000, 1, 1, 999 * 5, 0)
    ]
    assert_same_rows(trie.ending_digests(), brute_force_trie(conversations)[1])


def test_handles_null_tied_and_duplicate_turns_and_column_name_collisions(spark):
    rows = [
        (1, None, "system", "be brief"),
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
        (2, 1, "system", "be brief"),
        *[(3, 0, None, None)] * 2,
    ]
    turns_df = local_frame(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["key", "path", "depth"], F.lit("extra"))
    )
    nodes_df = (
        build_prefix_trie(turns_df)
        .with_turns(turns_df)
        .select("conv_id", "depth", "n_convs", "role", "text")
    )
    nodes = sorted(nodes_df.collect(), key=lambda node: node[:2])
    assert nodes[:2] == [(1, 0, 3, None, None), (1, 1, 2, "system", "be brief")]
    assert [node[:4] for node in nodes[2:4]] == [(1, 2, 2, "user"), (1, 3, 2, "user")]
    assert {node.text for node in nodes[2:4]} == {"a", "b"} and nodes[4:] == [
        (3, 1, 1, "", ""),
        (3, 2, 1, "", ""),
    ]


@pytest.mark.parametrize("conversations", [{}, {4: [], 11: []}])
def test_handles_empty_turns_table(spark, conversations):
    trie, (nodes, digests) = make_trie(spark, conversations), brute_force_trie(
        conversations
    )
    assert_same_rows(trie.nodes, nodes)
    assert_same_rows(trie.ending_digests(), digests)
