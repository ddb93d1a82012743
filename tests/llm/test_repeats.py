import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text
from wiresift import sizing
from wiresift.llm import corpus, induced_sorting, recompression, repeats
from wiresift.llm.arrays import mix64
from wiresift.llm.external import RadixQueue, DiskBackedArray
from wiresift.llm.induced_sorting import iter_suffix_array
from wiresift.llm.recompression import (
    longest_symbols,
    remove_repeated_passages,
    window_signatures,
)
from wiresift.llm.suffix_dedup import SuffixArraySearch, remove_repeated_bytes

# Repeating short motifs produces runs and periodic strings, the worst case for both algorithms.
motif_lists = st.lists(
    st.tuples(
        st.lists(st.sampled_from(b"\0ab\xff"), min_size=1, max_size=4),
        st.integers(1, 12),
    )
)
repetitive_bytes = motif_lists.map(
    lambda parts: b"".join(bytes(motif) * count for motif, count in parts)
)


def assert_suffix_array(text: bytes, max_lcp: int, memory_items: int) -> None:
    blocks = list(
        iter_suffix_array(np.frombuffer(text, np.uint8), max_lcp, memory_items)
    )
    suffix_array, lcp_array = (
        [int(value) for block in blocks for value in block[column]] for column in (0, 1)
    )
    assert suffix_array == sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_lcp] for start in suffix_array]
    assert lcp_array == [
        len(commonprefix(pair))
        for pair in zip([b"", *prefixes], prefixes, strict=False)
    ]


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(repetitive_bytes, st.sampled_from([7, 64, 1 << 20]))
def test_induced_sorting_builds_suffix_and_lcp_arrays(text, memory_items):
    assert_suffix_array(text + text, 20, memory_items)


def test_sorts_text_larger_than_memory():
    half = bytes(random.Random(0).choices(b"abcdefgh ", k=5000))
    assert_suffix_array(half + b"z" * 700 + half, 100, memory_items=200)


def test_keys_cached_in_tuples_avoid_text_lookups(monkeypatch):
    lookup_counts = []
    original_read_before = induced_sorting._RecursionLevel._read_before

    def read_before_spy(level, positions):
        lookup_counts.append(len(positions))
        return original_read_before(level, positions)

    monkeypatch.setattr(
        induced_sorting._RecursionLevel, "_read_before", read_before_spy
    )
    # Every fifth suffix is LMS and all LMS substrings are unique, so only the seeds of both passes read the text.
    segments = [bytes([0, 10 + i // 50, 250, 100 + i % 50, 5]) for i in range(1000)]
    assert_suffix_array(
        b"".join(random.Random(0).sample(segments, len(segments))), 20, memory_items=200
    )
    assert sum(lookup_counts) <= 2 * len(segments) + 10


def test_in_memory_text_uses_one_induction_pass_per_level(monkeypatch):
    text_lengths = []
    original_induce = induced_sorting._RecursionLevel._induce

    def induce_spy(level, *args):
        text_lengths.append(len(level.text))
        return original_induce(level, *args)

    monkeypatch.setattr(induced_sorting._RecursionLevel, "_induce", induce_spy)
    half = bytes(random.Random(0).choices(b"\0abcdefgh \xff", k=5000))
    assert_suffix_array(half + b"z" * 700 + half, 100, memory_items=3000)
    assert len(text_lengths) == len(set(text_lengths)) > 3


def test_partition_count_of_reshuffled_texts_scales_with_size(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(sizing, "TASK_ROWS", 5)
    texts = {doc_id: generate_text(doc_id % 40, 60) for doc_id in range(60)}
    result_df = remove_repeated_bytes(make_documents_df(spark, texts))
    masks = brute_force.compute_repeat_masks(
        {doc_id: text.encode() for doc_id, text in texts.items()},
        100,
        within_documents=True,
    )
    assert {
        doc_id: row.spans for doc_id, row in collect_by_doc_id(result_df).items()
    } == {doc_id: brute_force.mask_to_spans(masks[doc_id]) for doc_id in texts}
    assert result_df.rdd.getNumPartitions() > 8


def test_sorts_monotonic_runs_longer_than_cached_keys():
    segments = [
        bytes(range(1, size)) + bytes(range(size, 0, -1))
        for size in (2, 5, 6, 7, 8, 13, 60)
    ]
    assert_suffix_array(
        b"".join(random.Random(0).choices(segments, k=60)), 100, memory_items=64
    )


def test_radix_queue_and_disk_backed_array_preserve_order_when_spilled():
    queue = RadixQueue(np.arange(5), memory_items=3)
    keys = [3, 1, 3, 0, 1, 3, 3, 0, 2, 1]
    for index, key in enumerate(keys):
        queue.push(np.array([[key], [index]]))
    spilled_array = DiskBackedArray(
        np.int64, 3, (block[1] for block, _, _ in queue.drain(2))
    ).finish()
    assert isinstance(spilled_array.base, np.memmap)
    assert spilled_array.tolist() == np.argsort(keys, kind="stable").tolist()


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(repetitive_bytes, st.integers(2, 50))
def test_signatures_match_iff_windows_match(text, width):
    text = text + b"-" * width + text
    signatures = window_signatures(
        mix64(np.array(list(text), np.uint64) + np.uint64(1)), width
    ).tolist()
    windows = brute_force.windows(text, width)
    assert (
        len(set(signatures))
        == len(set(windows))
        == len(set(zip(signatures, windows, strict=True)))
    )


@settings(max_examples=40, deadline=None, derandomize=True, database=None)
@given(repetitive_bytes, repetitive_bytes)
def test_symbols_depend_only_on_their_context(text, other):
    text = other + text + b"-" * 25 + other[::-1] + text
    symbols = longest_symbols(
        mix64(np.array(list(text), np.uint64) + np.uint64(1)), 25
    ).tolist()
    contexts = brute_force.windows(text, 25)
    assert len(set(zip(contexts, symbols, strict=False))) == len(set(contexts))


@pytest.mark.parametrize(
    ("width", "shard_words"), [(50, 1 << 19), (50, 1500), (4, 5000)]
)
def test_removes_passages_seen_in_earlier_documents(docs, texts, width, shard_words):
    words = {
        doc_id: brute_force.split_on_whitespace(text) for doc_id, text in texts.items()
    }
    result = collect_by_doc_id(remove_repeated_passages(docs, width, shard_words))
    for doc_id, mask in brute_force.compute_repeat_masks(
        words, width, within_documents=False
    ).items():
        expected_text = " ".join(
            word
            for word, removed in zip(words[doc_id], mask, strict=True)
            if not removed
        )
        assert result[doc_id] == (
            doc_id,
            len(mask),
            sum(mask),
            brute_force.mask_to_spans(mask),
            expected_text,
        )


@pytest.mark.parametrize(
    ("width", "shard_bytes", "memory_items"),
    [(100, 1 << 21, 1 << 22), (17, 30_000, 8000)],
)
def test_removes_previously_seen_byte_sequences(
    docs, texts, width, shard_bytes, memory_items
):
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    result = collect_by_doc_id(
        remove_repeated_bytes(docs, width, shard_bytes, memory_items)
    )
    for doc_id, mask in brute_force.compute_repeat_masks(
        encoded, width, within_documents=True
    ).items():
        expected_bytes = bytes(
            byte
            for byte, removed in zip(encoded[doc_id], mask, strict=True)
            if not removed
        )
        assert result[doc_id] == (
            doc_id,
            len(mask),
            sum(mask),
            brute_force.mask_to_spans(mask),
            expected_bytes,
        )


def test_signature_collisions_do_not_merge_or_split_window_groups(monkeypatch):
    words = np.array(random.Random(0).choices([1, 2, 3], k=300), np.uint64)
    monkeypatch.setattr(
        recompression,
        "window_signatures",
        lambda symbols, width: symbols[width - 1 :] & np.uint64(0),
    )
    ((starts, is_group_start),) = recompression.RecompressionSearch(
        4, 1000
    ).equal_windows(words)
    windows = [tuple(words[start : start + 4]) for start in starts]
    assert is_group_start.tolist() == [
        window != previous
        for window, previous in zip(windows, [None, *windows], strict=False)
    ]
    assert is_group_start.sum() == len(set(windows))


def test_passage_in_every_document_does_not_skew_shards(spark, monkeypatch):
    passage = generate_text(0, 12)
    max_shard_sizes = []
    original_map_slices = repeats.map_slices

    def map_slices_spy(*args):
        if "shard" in (mapped_df := original_map_slices(*args)).columns:
            shard_sizes_df = (
                mapped_df.selectExpr("shard", "length(symbols) AS size")
                .groupBy("shard")
                .sum("size")
            )
            max_shard_sizes.append(max(size for _, size in shard_sizes_df.collect()))
        return mapped_df

    monkeypatch.setattr(repeats, "map_slices", map_slices_spy)
    texts = {
        doc_id: f"{generate_text(doc_id, 6)} {passage} {generate_text(-doc_id - 5000, 6)}"
        for doc_id in range(1, 500)
    }
    result = collect_by_doc_id(
        remove_repeated_bytes(make_documents_df(spark, texts), 24, shard_bytes=8000)
    )
    masks = brute_force.compute_repeat_masks(
        {doc_id: text.encode() for doc_id, text in texts.items()},
        24,
        within_documents=True,
    )
    assert {doc_id: row.spans for doc_id, row in result.items()} == {
        doc_id: brute_force.mask_to_spans(masks[doc_id]) for doc_id in texts
    }
    assert len(max_shard_sizes) > 1 and max(max_shard_sizes) < 5 * 8000


def test_repeats_are_only_reported_by_shard_search(spark):
    class NoMatchSearch(SuffixArraySearch):
        def equal_windows(self, symbols):
            yield np.arange(len(symbols)), np.ones(len(symbols), bool)

    duplicates_df = make_documents_df(
        spark, dict.fromkeys(range(200), "one sentence in many copies")
    )
    assert (
        repeats.find_repeats(duplicates_df, NoMatchSearch(10, 4000, 1 << 20))
        .filter("repeats IS NOT NULL")
        .isEmpty()
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_keeps_one_copy_of_duplicate_rows_and_orders_null_ids_last(
    irregular_docs, remove
):
    rows = remove(irregular_docs).collect()
    assert len(rows) == irregular_docs.count()
    assert sorted(str(row.doc_id) for row in rows if row.n_removed) == ["1", "None"]
    assert not any(row.kept for row in rows if row.n_removed)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(no_docs, remove):
    assert remove(no_docs).collect() == []
