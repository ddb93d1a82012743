"""Test token counts and BPE ids against the `tokenizers` library."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpora import (
    collect_by_doc_id,
    make_documents_df,
    generate_dirty_rows,
    generate_text,
)
from wiresift.errors import InputError
from wiresift.frames import local_frame
from wiresift.llm import token_counts
from wiresift.llm.bpe import Vocabulary, resolve_tokenizer_path
from wiresift.llm.bpe_codec import compile_codec
from wiresift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wiresift.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    tokens_in_prefix,
)
from wiresift.llm.transducer import Transducer, compile_transducer

TEXT_FRAGMENTS = [
    "'",
    "'re",
    "'ll",
    "'S",
    "s",
    "v",
    "e",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x85",
    "\x1c",
]
TEXT_FRAGMENTS += ["é", "É", "日本", "1", "22"]
TEXT_FRAGMENTS += [
    "!",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
    "the",
    "aaaa",
    "😀",
    "İ",
    "Σ",
    "=" * 21,
    "\N{EM SPACE}",
]
text_strategy = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=10
).map("".join)


@pytest.fixture(scope="module")
def byte_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(Vocabulary(resolve_tokenizer_path(BYTE_TOKENIZER)))


@pytest.fixture(scope="module")
def codec(docs):
    return compile_codec(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), lexicon_words=300
    )


def encode_reference_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(batch=st.lists(text_strategy, min_size=1, max_size=6))
def test_prefix_token_counts_match_reference(counter, byte_tokenizer, batch):
    for text, prefix_counts in zip(batch, counter.tables(pa.array(batch)), strict=True):
        assert prefix_counts.tolist() == [
            len(encode_reference_ids(byte_tokenizer, text[:end]))
            for end in range(len(text) + 1)
        ]


def test_long_unsplittable_words_are_processed_in_batches(
    counter, byte_tokenizer, monkeypatch
):
    rng = random.Random(0)
    merge_calls = []
    original_merge = Vocabulary.merge
    words = ["".join(rng.choices("aers", k=rng.randint(41, 90))) for _ in range(40)]
    words += [char * size for char in "a=0" for size in (41, 64, 65, 200, 300)]
    monkeypatch.setattr(token_counts, "_MIN_ABREAST", 3)
    monkeypatch.setattr(
        Vocabulary,
        "merge",
        lambda self, pair: merge_calls.append(pair) or original_merge(self, pair),
    )
    for word, prefix_counts in zip(words, counter.tables(pa.array(words)), strict=True):
        assert prefix_counts.tolist() == [
            len(encode_reference_ids(byte_tokenizer, word[:end]))
            for end in range(len(word) + 1)
        ]
    assert merge_calls and all(len(set(pair)) == 1 for pair in merge_calls)


def test_counts_tokens_for_every_row_regardless_of_doc_id(
    docs, texts, irregular_docs, byte_tokenizer
):
    input_df = irregular_docs.unionByName(docs, allowMissingColumns=True).coalesce(1)
    actual = (
        count_tokens(input_df, resolve_tokenizer_path(BYTE_TOKENIZER))
        .drop("chars_within")
        .collect()
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_reference_ids(byte_tokenizer, text)),
        )
        for doc_id, text, *_ in (*generate_dirty_rows(), *texts.items())
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_token_budget_lookups_use_prefix_table(spark, byte_tokenizer):
    text = f"An internationalization of {generate_text(1, 9)}"
    budgets = [0, 1, 2, 10, 999]
    prefix_col = F.col("prefix_tokens")
    counts = [
        len(encode_reference_ids(byte_tokenizer, text[:end]))
        for end in range(len(text) + 1)
    ]
    expected_lengths = [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]
    counts_df = count_tokens(
        make_documents_df(spark, {1: text}),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        budgets,
        keep_table=True,
    )
    lengths_col = F.array(
        *(longest_prefix_within(prefix_col, budget) for budget in (*budgets, -1))
    )
    row = counts_df.select(
        "chars_within",
        lengths_col,
        tokens_in_prefix(prefix_col, 12),
        tokens_in_prefix(prefix_col, 9999),
    ).first()
    assert counts != sorted(counts)
    assert row == (expected_lengths, [*expected_lengths, None], counts[12], counts[-1])


def test_token_ids_and_decoded_text_match_reference(
    spark, codec, texts, word_tokenizer
):
    rng = random.Random(1)
    texts = texts | {
        -100 - i: "".join(rng.choices(TEXT_FRAGMENTS, k=8)) for i in range(500)
    }
    docs = make_documents_df(spark, texts)
    result = collect_by_doc_id(codec.round_trip(docs))
    decoded = collect_by_doc_id(codec.decode(codec.encode(docs)))
    for doc_id, text in texts.items():
        ids = encode_reference_ids(word_tokenizer, text)
        assert (
            result[doc_id].n_tokens,
            np.frombuffer(result[doc_id].ids, "<u4").tolist(),
        ) == (len(ids), ids)
        assert (
            result[doc_id].decoded
            == decoded[doc_id].decoded
            == word_tokenizer.decode(ids, False)
        )


def test_encodes_every_row_and_skips_unknown_ids_on_decode(
    spark, codec, irregular_docs, word_tokenizer
):
    counts = [
        (row.doc_id, row.n_tokens) for row in codec.encode(irregular_docs).collect()
    ]
    assert counts == [
        (doc_id, len(encode_reference_ids(word_tokenizer, text)))
        for doc_id, text, *_ in generate_dirty_rows()
    ]
    ids = [320, 4_000_000_000, 49407]
    encoded_df = local_frame(
        spark,
        [(1, np.array(ids, "<u4").tobytes()), (2, None)],
        "doc_id long, ids binary",
    )
    assert codec.decode(encoded_df).collect() == [
        (1, word_tokenizer.decode(ids, False)),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert count_tokens(no_docs, resolve_tokenizer_path(BYTE_TOKENIZER)).collect() == []
    assert (
        compile_codec(no_docs, resolve_tokenizer_path(WORD_TOKENIZER))
        .round_trip(no_docs)
        .collect()
        == []
    )


def test_rejects_incompatible_tokenizer(no_docs):
    with pytest.raises(InputError, match="unchanged"):
        count_tokens(no_docs, resolve_tokenizer_path(WORD_TOKENIZER))
    with pytest.raises(InputError, match="white space"):
        compile_codec(no_docs, resolve_tokenizer_path(BYTE_TOKENIZER))


def memory_map_lexicon(lexicon, directory):
    (directory / "lexicon.fst").write_bytes(compile_transducer(lexicon))
    return Transducer.map_file(str(directory / "lexicon.fst"))


@pytest.mark.parametrize("n_words", [0, 1, 200])
def test_transducer_accepts_exactly_its_lexicon(tmp_path, n_words):
    rng = random.Random(2)
    words = list(
        dict.fromkeys(
            bytes(rng.choices(b"ab\0", k=rng.randint(1, 7))) for _ in range(900)
        )
    )
    lexicon = {
        word: rng.choices(range(3), k=rng.randint(1, 4)) for word in words[:n_words]
    }
    assert memory_map_lexicon(lexicon, tmp_path).look_up(
        pa.array(words)
    ).to_pylist() == [lexicon.get(word, []) for word in words]


def test_transducer_shares_common_suffixes(tmp_path):
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ing": 8, b"ed": 9}
    transducer = memory_map_lexicon(
        {
            stem + suffix: (stems[stem], suffixes[suffix])
            for stem in stems
            for suffix in suffixes
        },
        tmp_path,
    )
    assert len(transducer.keys) == len("w" "t" "alk" "ing" "ed" "$")


def test_cjk_tokenization_is_exact_and_vectorised(
    counter, byte_tokenizer, word_tokenizer, monkeypatch
):
    # Synthetic text of random Chinese and Japanese characters, with no spaces.
    text = "".join(
        map(
            chr,
            random.Random(0).choices(
                [*range(0x3041, 0x3097), *range(0x4E00, 0x5000)], k=3000
            ),
        )
    )
    vocabulary = Vocabulary(resolve_tokenizer_path(WORD_TOKENIZER))
    monkeypatch.delattr(Vocabulary, "_merge_letters")
    (prefix_counts,) = counter.tables(pa.array([text]))
    assert prefix_counts[::97].tolist() == [
        len(encode_reference_ids(byte_tokenizer, text[:end]))
        for end in range(0, len(text) + 1, 97)
    ]
    assert vocabulary.merge_all(
        pa.array(vocabulary.words(text))
    ).flatten().to_pylist() == encode_reference_ids(word_tokenizer, text)
