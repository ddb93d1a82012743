import random

from tests.llm import brute_force
from tests.llm.corpora import collect_by_doc_id, make_documents_df, generate_text
from wiresift.llm.licence_templates import FAMILY_NAME_TEMPLATES, NOTICE_TEMPLATES
from wiresift.llm.licences import (
    POSTINGS_PER_TEMPLATE,
    LicenceIndex,
    compute_licence_word_idf,
    scan_licences,
)

FAMILY_TEMPLATE_NAMES = {template.name for template in FAMILY_NAME_TEMPLATES}


def test_finds_every_occurrence_of_a_licence_family_name(spark, texts):
    rng = random.Random(0)
    fragments = [
        "MIT",
        "mit ",
        "License",
        "license\n",
        "licenses ",
        "Apache-",
        "general public ",
        "public_",
        *"é .",
    ]
    texts = texts | {
        -100 - i: "".join(rng.choices(fragments, k=9)) for i in range(1500)
    }
    result = collect_by_doc_id(scan_licences(make_documents_df(spark, texts)))
    for doc_id, text in texts.items():
        occurrences = [
            (match.start, match.label)
            for match in result[doc_id].matches
            if match.template in FAMILY_TEMPLATE_NAMES
        ]
        assert (result[doc_id].n_words, occurrences) == (
            len(brute_force.extract_normalized_words(text)),
            brute_force.find_licence_names(text),
        )


def test_notice_matching_tolerates_reflow_and_small_edits_but_requires_key_phrases(
    spark,
):
    mit_text = NOTICE_TEMPLATES[0].wording
    texts = {
        doc_id: f"{generate_text(doc_id, 30)}\n# "
        + notice.wording.upper().replace(" ", "\n# ")
        for doc_id, notice in enumerate(NOTICE_TEMPLATES)
    }
    texts[-1] = mit_text.replace(
        "any person", "any person or company whatsoever"
    ).replace("merge, ", "")
    texts[-2] = mit_text.replace("without restriction", "with restrictions")
    texts[-3] = (
        " ".join(reversed(mit_text.split()))
        + " permission is hereby granted without restriction"
    )
    result = collect_by_doc_id(scan_licences(make_documents_df(spark, texts)))
    for doc_id, notice in enumerate(NOTICE_TEMPLATES):
        matches = [
            match for match in result[doc_id].matches if match.template == notice.name
        ]
        assert matches == [(30, result[doc_id].n_words, notice.name, notice.label, 1.0)]
    (edited_match,) = result[-1].matches
    assert edited_match.label == "mit" and 0.9 < edited_match.score < 1
    assert result[-2].matches == result[-3].matches == []


def test_templates_are_indexed_by_their_rarest_words_in_the_corpus(spark):
    notice = NOTICE_TEMPLATES[0]
    common_text = " ".join(
        brute_force.extract_normalized_words(notice.wording)[:-POSTINGS_PER_TEMPLATE]
    ).replace(" and ", " ")
    index = LicenceIndex(
        [notice],
        compute_licence_word_idf(
            make_documents_df(spark, {1: common_text, 2: common_text}), [notice]
        ),
    )
    assert set(index.postings) == set(
        b"merge publish distribute sublicense and or sell copies".split()
    )


def test_returns_one_row_per_input_row(irregular_docs, no_docs):
    assert [row.n_words for row in scan_licences(irregular_docs).collect()] == [
        80,
        80,
        80,
        80,
        0,
        0,
        80,
        80,
        0,
    ]
    assert scan_licences(no_docs).collect() == []
