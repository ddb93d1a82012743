"""Tests for the report queries and the corpus pipeline on the sample corpus, against reference implementations."""

import hashlib
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_by_doc_id,
    generate_clustered_vectors,
    make_documents_df,
    apply_random_edits,
    generate_text,
)
from wiresift.llm import queries
from wiresift.llm.bpe import resolve_tokenizer_path
from wiresift.queries.definitions import build_query_sql
from wiresift.storage import job_scope

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def sample(data_dir):
    return read_column_by_id(data_dir, "documents", "text")


@pytest.fixture
def assert_report(spark, data_dir, sample):
    """Return a helper asserting that each document has a row whose values after the ID start with `expected(doc_id, text)`."""

    def check(query, expected):
        rows = collect_by_doc_id(query(spark, data_dir))
        assert rows.keys() == sample.keys()
        for doc_id, text in sample.items():
            values = expected(doc_id, text)
            assert rows[doc_id][1 : 1 + len(values)] == values

    return check


@pytest.fixture(scope="module")
def awkward_corpus_dir(tmp_path_factory, texts):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    items = [
        generate_text(2, 70),
        generate_text(4, 13),
        generate_text(5, 12),
        "TWO, words!",
        "word",
        "",
        None,
    ]
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(8, 8 + len(items)), "text": items}),
        corpus_dir / "benchmark.parquet",
    )
    vectors = generate_clustered_vectors()
    embeddings = pa.table(
        {"vec_id": list(vectors), "embedding": list(vectors.values())}
    )
    pq.write_table(embeddings, corpus_dir / "embeddings.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("tables", ["small_data_dir", "awkward_corpus_dir"])
@pytest.mark.parametrize(
    "name", sorted(path.stem for path in queries.SQL_DIR.glob("*.sql"))
)
def test_reports_match_reference_sql(spark, request, tables, name):
    input_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        getattr(queries, name)(spark, input_dir),
        build_query_sql(name, queries.SQL_DIR),
        input_dir,
    )


def test_quality_scores_predict_held_out_labels(spark, data_dir, sample):
    rows = collect_by_doc_id(queries.quality_scores(spark, data_dir))
    labels = read_column_by_id(data_dir, "labels", "quality")
    held_out = {
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert {doc_id for doc_id, row in rows.items() if row.held_out} == held_out
    assert (
        np.mean(
            [
                rows[doc_id].predicted == labels[doc_id]
                for doc_id in held_out & labels.keys()
            ]
        )
        > 0.95
    )


def test_quality_scores_ignore_held_out_labels_language_and_source(
    spark, small_data_dir, tmp_path
):
    docs, labels = (
        pq.read_table(f"{small_data_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "labels")
    )
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels["doc_id"]
    ]
    flipped = {"quality": np.bitwise_xor(labels["quality"], held_out)}
    pq.write_table(
        pa.table(docs | {"lang": docs["source"], "source": docs["lang"]}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(pa.table(labels | flipped), tmp_path / "labels.parquet")
    assert collect_by_doc_id(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_by_doc_id(queries.quality_scores(spark, small_data_dir))


def test_repeated_passages(assert_report, sample):
    words = {
        doc_id: brute_force.split_on_whitespace(text) for doc_id, text in sample.items()
    }
    masks = brute_force.compute_repeat_masks(words, 50, within_documents=False)

    def expected(doc_id, _):
        remaining_words = (
            word
            for word, removed in zip(words[doc_id], masks[doc_id], strict=True)
            if not removed
        )
        return len(masks[doc_id]), sum(masks[doc_id]), sha256(" ".join(remaining_words))

    assert_report(queries.repeated_passages, expected)


def test_repeated_bytes(assert_report, sample):
    encoded = {doc_id: (text or "").encode() for doc_id, text in sample.items()}
    masks = brute_force.compute_repeat_masks(encoded, 100, within_documents=True)

    def expected(doc_id, _):
        mask = masks[doc_id]
        remaining_bytes = bytes(
            byte
            for byte, removed in zip(encoded[doc_id], mask, strict=True)
            if not removed
        )
        return (
            len(mask),
            sum(mask),
            len(brute_force.mask_to_spans(mask)),
            sha256(remaining_bytes),
        )

    assert_report(queries.repeated_bytes, expected)


def test_licence_scan(assert_report):
    def expected(_, text):
        labels_by_position = dict(brute_force.find_licence_names(text))
        first, last = (agg(labels_by_position, default=None) for agg in (min, max))
        return (
            len(brute_force.extract_normalized_words(text)),
            len(labels_by_position),
            first,
            last,
            ",".join(sorted(set(labels_by_position.values()))),
        )

    assert_report(queries.licence_scan, expected)


def test_token_counts(assert_report):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))

    def expected(_, text):
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        return len((text or "").encode()), n_tokens, n_tokens > 1024

    assert_report(queries.token_counts, expected)


def test_quality_rule_verdicts(assert_report):
    assert_report(
        queries.quality_rule_verdicts,
        lambda _, text: brute_force.compute_text_stats(text),
    )


def test_personal_data_spans(assert_report):
    def expected(_, text):
        spans = brute_force.personal_data(text)
        counts = (
            sum(span[0] == kind for span in spans) for kind in queries.BASE_PII_TYPES
        )
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    assert_report(queries.personal_data_spans, expected)


def test_benchmark_contamination(assert_report, data_dir):
    items = list(read_column_by_id(data_dir, "benchmark", "text").items())

    def expected(_, text):
        n_words, n_hits, matched_item_ids, contaminated = (
            brute_force.compute_contamination(text, items)
        )
        return (
            n_words,
            n_hits,
            len(matched_item_ids),
            sha256(",".join(sorted(map(str, matched_item_ids)))),
            contaminated,
        )

    assert_report(queries.benchmark_contamination, expected)


def test_near_duplicate_classes(assert_report, sample):
    clusters = brute_force.cluster_near_duplicates(sample)
    assert_report(queries.near_duplicate_classes, lambda doc_id, _: clusters[doc_id])


def test_bpe_round_trip(assert_report):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))

    def expected(_, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        return (
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids, False)),
        )

    assert_report(queries.bpe_round_trip, expected)


@pytest.mark.parametrize("query", [queries.repeated_passages, queries.bpe_round_trip])
def test_supports_shared_storage_accessible_only_through_spark(
    spark, small_data_dir, request, tmp_path, query
):
    expected = collect_by_doc_id(query(spark, small_data_dir))
    request.getfixturevalue("remote_store")
    assert collect_by_doc_id(query(spark, small_data_dir)) == expected and list(
        tmp_path.glob("shared/*")
    )


@pytest.mark.parametrize(
    ("query", "own_limit"),
    [
        (queries.quality_scores, None),
        (queries.repeated_bytes, None),
        (queries.bpe_round_trip, 1 << 20),
    ],
)
def test_report_retains_one_table_and_leaves_spark_conf_unchanged(
    spark, small_data_dir, remote_store, tmp_path, configure, query, own_limit
):
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    if own_limit:
        configure(MAX_BATCH_BYTES_KEY, own_limit)
    original_conf = spark.conf.getAll
    assert (
        collect_by_doc_id(query(spark, small_data_dir)).keys()
        == read_column_by_id(small_data_dir, "documents", "text").keys()
    )
    assert (
        spark.conf.getAll == original_conf
        and len(list(tmp_path.glob("shared/*/_SUCCESS"))) == 1
    )


def test_each_stage_consumes_the_previous_stage_output(
    spark, data_dir, sample, monkeypatch
):
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, input_dir: stage_inputs.append(
            collect_by_doc_id(docs)
        ) or stage(spark, docs, input_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = collect_by_doc_id(corpus_pipeline.run(spark, data_dir))
    _, filtered, deduplicated, decontaminated, redacted = (
        {doc_id: row.text for doc_id, row in rows.items()} for rows in stage_inputs
    )

    labels = read_column_by_id(data_dir, "labels", "quality")
    items = read_column_by_id(data_dir, "benchmark", "text").items()
    passing_ids = {
        doc_id
        for doc_id, text in sample.items()
        if not brute_force.compute_text_stats(text)[-1]
    }
    assert (
        filtered.keys() <= passing_ids
        and np.mean(
            [
                (doc_id in filtered) == labels[doc_id]
                for doc_id in passing_ids & labels.keys()
            ]
        )
        > 0.98
    )
    assert (
        deduplicated.keys()
        == {
            component_id
            for _, component_id in brute_force.cluster_near_duplicates(
                filtered
            ).values()
        }
        < filtered.keys()
    )
    assert decontaminated == {
        doc_id: text
        for doc_id, text in deduplicated.items()
        if not brute_force.compute_contamination(text, items)[-1]
    }
    assert (
        decontaminated.keys() == redacted.keys() == encoded.keys() < deduplicated.keys()
    )
    assert redacted != decontaminated and not any(
        map(brute_force.personal_data, redacted.values())
    )
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1].values())
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    for doc_id in (
        doc_id for doc_id in redacted if redacted[doc_id] != decontaminated[doc_id]
    ):
        assert (
            np.frombuffer(encoded[doc_id].ids, "<u4").tolist()
            == tokenizer.encode(redacted[doc_id]).ids
        )


@pytest.mark.parametrize(("stage_no", "n_kept"), list(enumerate([6, 7, 9, 9, 9])))
def test_stages_handle_irregular_and_empty_input(
    spark, small_data_dir, irregular_docs, no_docs, stage_no, n_kept
):
    _, stage = corpus_pipeline.STAGES[stage_no]
    result_df = stage(spark, irregular_docs, small_data_dir)
    rows = result_df.collect()
    assert len(rows) == n_kept and stage(spark, no_docs, small_data_dir).collect() == []
    if stage_no < len(corpus_pipeline.STAGES) - 1:
        assert result_df.dtypes == irregular_docs.dtypes and set(rows) <= set(
            irregular_docs.collect()
        )


def test_pipeline_processes_long_texts_without_truncation_and_retains_only_the_final_table(
    spark, small_data_dir, remote_store, tmp_path, monkeypatch
):
    long_text = generate_text(0, 60_000)
    benchmark_item = max(
        read_column_by_id(small_data_dir, "benchmark", "text").values(), key=len
    )
    contaminated_text = " ".join(
        f"{benchmark_item} {generate_text(seed, 5)}"
        for seed in range(4000 // len(benchmark_item.split()))
    )
    # The email address is synthetic.
    texts = [
        f"{long_text} ann@example.org",
        apply_random_edits(long_text, 0, 20),
        generate_text(1, 40_000) + " again" * 30_000,
    ]
    texts.append(f"{generate_text(2, 50_000)} {contaminated_text}")
    monkeypatch.setattr(
        corpus_pipeline,
        "read_documents",
        lambda *_: make_documents_df(spark, dict(enumerate(texts, 9000))),
    )
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    with job_scope(spark):
        (row,) = corpus_pipeline.run(spark, small_data_dir).collect()
        assert (
            len(list(tmp_path.glob("shared/*/_SUCCESS"))) == 1
            and spark.conf.get(MAX_BATCH_BYTES_KEY, None) is None
        )
    expected = (
        Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
        .encode(f"{long_text} [EMAIL]")
        .ids
    )
    assert row.doc_id == 9000 and np.frombuffer(row.ids, "<u4").tolist() == expected
