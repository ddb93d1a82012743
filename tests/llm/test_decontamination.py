import pytest

from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    apply_random_edits,
    generate_dirty_rows,
    generate_text,
)
from wiresift.frames import local_frame
from wiresift.llm import corpus, decontamination
from wiresift.llm.decontamination import find_contamination

BENCHMARK_ITEMS = [
    (10, generate_text(2, 70)),
    (9, generate_text(2, 20).upper()),
    (9, generate_text(900, 13)),
    (3, generate_text(901, 12)),
    (4, "Two, words!"),
    (5, "école"),
    (6, "la " * 20),
    (None, generate_text(902, 15)),
    (7, None),
    (8, "?!"),
]


def make_benchmark_df(spark, items):
    return local_frame(spark, items, "item_id long, text string").coalesce(1)


def summarize_contamination(row):
    return row.n_words, row.n_hit, row["items"], row.contaminated


@pytest.mark.parametrize("max_mismatches", [0, 1])
def test_contamination_matches_brute_force(spark, max_mismatches):
    item_text = generate_text(900, 13)
    texts = [
        *EDGE_CASE_TEXTS,
        item_text,
        item_text.replace(" ", "--"),
        item_text.partition(" ")[2],
        generate_text(901, 12),
        generate_text(902, 15),
    ]
    texts += [f"{generate_text(seed, 247 + seed)} {item_text}" for seed in (0, 1)]
    texts += [apply_random_edits(generate_text(2, 70), seed, seed) for seed in range(8)]
    texts += [f"{generate_text(3, 300 if max_mismatches else 30_000)} {item_text}"]
    contamination_df = find_contamination(
        make_documents_df(spark, dict(enumerate(texts))),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        max_mismatches=max_mismatches,
    )
    rows_by_id = collect_by_doc_id(contamination_df)
    assert [
        summarize_contamination(rows_by_id[doc_id]) for doc_id in range(len(texts))
    ] == [
        brute_force.compute_contamination(text, BENCHMARK_ITEMS, max_mismatches)
        for text in texts
    ]
    assert {(260, 13, True), (261, 13, False)} <= {
        (r.n_words, r.n_hit, r.contaminated) for r in rows_by_id.values()
    }


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS[:2], []])
def test_rows_are_evaluated_independently(spark, irregular_docs, items):
    rows = find_contamination(irregular_docs, make_benchmark_df(spark, items)).collect()
    expected = [
        (doc_id, brute_force.compute_contamination(text, items))
        for doc_id, text, *_ in generate_dirty_rows()
    ]
    assert sorted(
        ((row.doc_id, summarize_contamination(row)) for row in rows), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark, no_docs):
    assert (
        find_contamination(no_docs, make_benchmark_df(spark, BENCHMARK_ITEMS)).collect()
        == []
    )


def test_corpus_is_shingled_once_and_prefiltered_before_shuffle(
    spark, monkeypatch, configure, capsys
):
    steps, original_store = {}, decontamination.store
    monkeypatch.setattr(corpus, "MAX_BROADCAST_KEYS", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def store_and_capture_plan(df, purpose):
        df.explain()
        stored_df = original_store(df, purpose)
        steps[purpose] = capsys.readouterr().out, stored_df.count()
        return stored_df

    monkeypatch.setattr(decontamination, "store", store_and_capture_plan)
    docs = make_documents_df(
        spark, {doc_id: generate_text(doc_id, 500) for doc_id in range(40)}
    )
    assert (
        find_contamination(docs, make_benchmark_df(spark, BENCHMARK_ITEMS[:4]))
        .filter("contaminated")
        .count()
        == 1
    )
    plan, n_positions = steps.pop("positions")
    assert (
        "arrays_zip" in plan
        and "Exchange" not in plan.partition("BroadcastExchange")[0]
        and n_positions < 200
    )
    assert not any(
        "arrays_zip" in steps[purpose][0]
        for purpose in ("prefixes", "candidates", "hits")
    )
    assert not any(
        node in step_plan
        for step_plan, _ in [(plan, 0), *steps.values()]
        for node in ("Python", "Arrow")
    )
