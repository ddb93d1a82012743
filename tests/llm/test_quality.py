"""Tests for the quality classifier and quality rules, using synthetic prose and corrupted versions of it."""

import codecs

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text
from wiresift.frames import local_frame
from wiresift.llm.decision_lists import Rule, Threshold, learn_rules
from wiresift.llm.familiarity import NgramFrequencyModel
from wiresift.llm.quality_classifier import (
    QualityClassifier,
    non_negative_risk_gradients,
    estimate_prior_at_best_threshold,
    score_quality,
    extract_text_features,
)
from wiresift.llm.quality_rules import (
    apply_quality_rules,
    fit_quality_rules,
    filter_by_quality_rules,
)

N_DOCS = 1200
TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " 404 "),
)


def is_junk(doc_id):
    return doc_id % 10 < len(TEXT_CORRUPTIONS)


def is_held_out(doc_id):
    return doc_id >= 900


@pytest.fixture(scope="module")
def web(spark):
    texts = {
        doc_id: generate_text(doc_id, 40 + doc_id % 97) for doc_id in range(N_DOCS)
    }
    return make_documents_df(
        spark,
        {
            doc_id: TEXT_CORRUPTIONS[doc_id % 10](text) if is_junk(doc_id) else text
            for doc_id, text in texts.items()
        },
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        (doc_id, int(not is_junk(doc_id)))
        for doc_id in range(N_DOCS)
        if not is_held_out(doc_id)
    ]
    return local_frame(
        spark, [*rows, *rows[:9], (None, 0), (1000, None)], "doc_id long, quality int"
    ).coalesce(1)


def test_positive_unlabelled_training_estimates_prior_and_detects_held_out_junk(
    web, labels
):
    features = extract_text_features(
        web,
        NgramFrequencyModel.of(
            web.join(labels.filter("quality = 1"), "doc_id", "left_semi")
        ),
    )
    classifier = QualityClassifier.fit(
        features, labels.filter("quality = 1"), max_training_rows=500
    )
    scores = collect_by_doc_id(classifier.score(features))
    assert classifier.prior == pytest.approx(0.7, abs=0.05)
    assert (
        np.mean(
            [
                (row.score < 0.3) == is_junk(doc_id)
                for doc_id, row in scores.items()
                if is_held_out(doc_id)
            ]
        )
        > 0.98
    )
    refitted = QualityClassifier.fit(
        features.repartition(3), labels.filter("quality = 1"), max_training_rows=500
    )
    assert collect_by_doc_id(refitted.score(features)) == scores


def test_gibberish_with_normal_surface_features_scores_low(spark):
    texts = {
        doc_id: generate_text(doc_id, 40 + doc_id % 97) for doc_id in range(N_DOCS)
    }
    docs = make_documents_df(
        spark,
        {
            doc_id: codecs.encode(text, "rot13") if is_junk(doc_id) else text
            for doc_id, text in texts.items()
        },
    )
    scores = collect_by_doc_id(score_quality(docs, docs.filter("doc_id % 10 > 5")))
    assert (
        np.mean(
            [(row.score < 0.3) == is_junk(doc_id) for doc_id, row in scores.items()]
        )
        > 0.98
    )


def test_risk_gradient_matches_finite_differences():
    def risk(logits):
        positive, unlabelled = logits[:5], logits[5:]
        negative_class_risk = (
            np.log1p(np.exp(unlabelled)).mean()
            - 0.3 * np.log1p(np.exp(positive)).mean()
        )
        return 0.3 * np.log1p(np.exp(-positive)).mean() + max(0, negative_class_risk)

    logits = np.random.default_rng(0).normal(size=12)
    numerical_gradient = [
        (risk(logits + step) - risk(logits - step)) / 2e-6
        for step in 1e-6 * np.eye(len(logits))
    ]
    assert np.concatenate(
        non_negative_risk_gradients(0.3)(logits[:5], logits[5:])
    ) == pytest.approx(numerical_gradient)


def test_prior_matches_exhaustive_threshold_search_with_tied_scores():
    rng = np.random.default_rng(0)
    positive = rng.integers(4, 10, 400)
    unlabelled = np.append(rng.integers(4, 10, 3000), rng.integers(0, 6, 2000))
    error = 0.5 / np.sqrt(len(positive))
    best_threshold = min(
        range(10),
        key=lambda threshold: (np.mean(unlabelled >= threshold) + 4 * error)
        / np.mean(positive >= threshold),
    )
    counts = [
        ((unlabelled == score).sum(), (positive == score).sum())
        for score in reversed(range(10))
    ]
    assert estimate_prior_at_best_threshold(counts) == pytest.approx(
        (np.mean(unlabelled >= best_threshold) - error)
        / np.mean(positive >= best_threshold)
    )


def test_switches_to_gradient_ascent_when_risk_is_negative():
    gradients = non_negative_risk_gradients(prior=0.5)
    confident_logits = np.full(4, 5.0)
    assert (gradients(confident_logits, confident_logits)[1] > 0).all() and (
        gradients(confident_logits, -confident_logits)[1] < 0
    ).all()


def test_all_rows_are_scored_and_identical_texts_score_equally(docs, irregular_docs):
    df = irregular_docs.unionByName(docs.filter("doc_id > 4"), allowMissingColumns=True)
    scores = score_quality(df, docs.filter("doc_id % 2 = 0")).collect()
    assert len(scores) == df.count() and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (3, 4)}) == 1


def test_scores_are_neutral_without_positive_examples(irregular_docs, no_docs):
    assert {row.score for row in score_quality(irregular_docs, no_docs).collect()} == {
        0.5
    }
    assert score_quality(no_docs, irregular_docs).collect() == []


def test_text_stats_match_brute_force(spark, texts):
    words = [f"w{i}" for i in range(70)]
    repeated = "a b c d e f g h i j k l m n o"
    boundary_cases = [
        words[:19],
        words[:20],
        [repeated, *words, repeated],
        [repeated, *words[1:], repeated],
    ]
    boundary_cases += [["x"] * 8, ["x"] * 9]
    texts = texts | {
        -100 - i: " ".join(parts) for i, parts in enumerate(boundary_cases)
    }
    texts[-200] = "a <b>\n\n \na <b>\n \na <b> \n#*$%&|\r\na <b>"
    result = collect_by_doc_id(apply_quality_rules(make_documents_df(spark, texts), []))
    for doc_id, text in texts.items():
        assert (
            *result[doc_id][1:6],
            result[doc_id].base_failed,
        ) == brute_force.compute_text_stats(text)
    assert [result[-100 - i].kept for i in range(4)] == [False, True, True, False]


def test_learned_rules_generalize_to_held_out_junk_without_false_positives(
    web, labels, capsys
):
    rules = fit_quality_rules(web, labels)
    result_df = apply_quality_rules(web, rules)
    assert {
        doc_id for doc_id, row in collect_by_doc_id(result_df).items() if not row.kept
    } == set(filter(is_junk, range(N_DOCS)))
    result_df.explain()
    plan = capsys.readouterr().out
    assert len(rules) <= len(TEXT_CORRUPTIONS) and not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange")
    )


def test_rule_learning_recovers_a_conjunction_and_ignores_label_noise():
    rng = np.random.default_rng(0)
    examples = {name: rng.random(3000) for name in "xyz"}
    true_labels = (examples["x"] > 0.7) & (examples["y"] <= 0.4) | (
        examples["z"] > 0.95
    )
    rules = learn_rules(examples, true_labels ^ (rng.random(3000) < 0.02))
    assert (
        len(rules) <= 3
        and np.mean(
            np.any([rule.covers(examples) for rule in rules], axis=0) == true_labels
        )
        > 0.99
    )
    assert learn_rules(examples, rng.random(3000) < 0.1) == []


@pytest.mark.parametrize("n_examples", [4000, 20_000, 100_000])
def test_small_separable_class_yields_the_same_rule_across_sample_sizes(n_examples):
    is_target = np.arange(n_examples) < 80
    examples = {
        "noise": np.random.default_rng(0).random(n_examples),
        "x": 1.0 * is_target,
        "tied": 1.0 * is_target,
    }
    assert learn_rules(examples, is_target) == [Rule((Threshold("x", True, 0.5),))]


def test_first_matching_rule_is_reported_as_the_rejection_reason(spark):
    rules = [Rule((Threshold("n_words", True, limit),)) for limit in (90, 50)]
    docs = make_documents_df(
        spark, {n_words: generate_text(1, n_words) for n_words in (5, 50, 51, 91)}
    )
    reasons = {
        doc_id: row.rule
        for doc_id, row in collect_by_doc_id(apply_quality_rules(docs, rules)).items()
    }
    assert reasons == {
        5: "n_words < 20",
        50: None,
        51: "n_words > 50",
        91: "n_words > 90",
    }


def test_filter_leaves_passing_rows_unchanged(irregular_docs, no_docs, labels):
    filtered_df = filter_by_quality_rules(
        irregular_docs, fit_quality_rules(irregular_docs, labels.filter("quality = 1"))
    )
    assert filtered_df.collect() == irregular_docs.filter("length(text) > 0").collect()
    assert (
        apply_quality_rules(no_docs, fit_quality_rules(no_docs, labels)).collect() == []
    )
