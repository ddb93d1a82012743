"""Small test corpora. All texts and vectors are synthetic."""

import random
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from wiresift.frames import local_frame

# The standard columns are followed by extra ones whose names collide with the operators' internal columns.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long,"
    " doc string, row string, words string, counts string, kept string, n_words string, key string, spans string"
)
_SYLLABLES = (
    "th",
    "er",
    "an",
    "ing",
    "tion",
    "ou",
    "st",
    "ble",
    "ré",
    "ß",
    "ña",
    "in",
    "on",
    "ly",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "WORD",
    "two  words",
    "Two\twords\n",
    "ÉCOLE école İstanbul ΟΔΟΣ.Α ẞ \N{KELVIN SIGN}elvin",
    "日本語のテキスト 😀 e\N{COMBINING ACUTE ACCENT} \N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE} \x00 \x1c \x85",
    "it's we'll they're 'tis ''s <|endoftext|> x<|startoftext|>y <|endoftext",
    "a" * 3000,
    "la " * 400,
    "la di " * 300,
)


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for edit_index in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"edit{seed}x{edit_index}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def generate_edge_case_texts() -> dict[int, str | None]:
    """Generate edge-case and very long texts, exact and near duplicates, and texts with shared passages.

    The texts are keyed by random IDs drawn from a range that includes negative values.
    """
    original = generate_text(1, 220)
    passage = generate_text(2, 70)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[1:],
        long_text,
        apply_random_edits(long_text, 0, 40),
        *[original] * 4,
        original.upper(),
    ]
    texts += [apply_random_edits(original, seed, seed % 12) for seed in range(40)]
    texts += [
        f"{generate_text(seed, seed % 40)} {passage} {generate_text(-seed, seed % 7)}"
        for seed in range(100, 125)
    ]
    texts += [
        " ".join(generate_text(4, 400).split()[start : start + 120])
        for start in range(0, 280, 12)
    ]
    texts += [generate_text(seed, seed - 195) for seed in range(200, 260, 3)]
    texts += [
        f"{generate_text(5, 60)}\n{generate_text(6, 10)}\n{generate_text(5, 60)}",
        generate_text(7, 49),
        generate_text(7, 49),
        generate_text(8, 50),
        generate_text(8, 50),
    ]
    return dict(
        zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts, strict=True)
    )


def generate_vector_cluster(
    seed: int, size: int, spread: float, dim: int = 64
) -> list[list[float]]:
    """Generate vectors of varying magnitude around one direction.

    Their pairwise cosine similarity is approximately 1 / (1 + spread^2).
    """
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal(dim) + spread * rng.standard_normal((size, dim))
    return (vectors * rng.uniform(0.1, 10, (size, 1))).tolist()


def generate_clustered_vectors() -> dict[int, list | None]:
    """Generate unrelated vectors, duplicates, tight clusters and invalid vectors, keyed by random IDs."""
    vectors = [
        *generate_vector_cluster(0, 300, 100),
        *generate_vector_cluster(1, 1, 0) * 30,
        *generate_vector_cluster(2, 150, 0.1),
        *generate_vector_cluster(3, 2, 0.1),
    ]
    invalid_vectors = (
        [invalid_value, *generate_vector_cluster(1, 1, 0)[0][1:]]
        for invalid_value in (None, np.nan, np.inf, -np.inf)
    )
    vectors += [None, [0.0] * 64, *invalid_vectors] * 2
    return dict(
        zip(
            random.Random(0).sample(range(-50, 5000), len(vectors)),
            vectors,
            strict=True,
        )
    )


def generate_dirty_rows() -> list[tuple]:
    """Generate `SCHEMA` rows with a duplicate row, an ID with two texts, null IDs and nulls in every other column."""
    pairs = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (2, generate_text(2, 80)),
        (2, generate_text(3, 80)),
        (3, None),
        (4, ""),
    ]
    pairs += [(None, generate_text(2, 80)), (None, generate_text(4, 80))]
    return [
        (doc_id, text, None, "web", len(text or ""), *"extra..."[:8])
        for doc_id, text in pairs
    ] + [(None,) * 13]


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    return local_frame(spark, texts.items(), "doc_id long, text string").coalesce(2)


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
