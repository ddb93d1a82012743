"""Unoptimized pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter
from collections.abc import Mapping
from functools import cache
from itertools import combinations

Texts = Mapping[int, str | None]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def extract_normalized_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(items: list | bytes, width: int) -> list:
    sequence = items if isinstance(items, bytes) else tuple(items)
    return [sequence[start : start + width] for start in range(len(items) - width + 1)]


def mask_to_spans(mask: bytes) -> list[tuple[int, int]]:
    return [match.span() for match in re.finditer(b"\1+", mask)]


def compute_repeat_masks(
    sequences: Mapping[int, list | bytes], width: int, within_documents: bool
) -> dict[int, bytes]:
    """Return a mask per document, with 1 at each position covered by a previously seen n-gram."""
    seen, masks = set(), {}
    for doc_id, items in sorted(sequences.items()):
        mask = bytearray(len(items))
        for start, ngram in enumerate(windows(items, width)):
            if ngram in seen:
                mask[start : start + width] = b"\1" * width
            if within_documents:
                seen.add(ngram)
        seen.update(windows(items, width))
        masks[doc_id] = bytes(mask)
    return masks


def cluster_near_duplicates(
    texts: Texts, width: int = 5, min_jaccard_percent: int = 75
) -> dict[int, tuple[int, int]]:
    words_by_doc = {
        doc_id: split_on_whitespace(lower_ascii(text)) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(windows(words, min(width, len(words))) if words else [])
        for doc_id, words in words_by_doc.items()
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b]) if roots[a] != roots[b] else 0
        if overlap and 100 * overlap >= min_jaccard_percent * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_root, max_root = sorted([roots[a], roots[b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return {doc_id: (len(shingles[doc_id]), roots[doc_id]) for doc_id in texts}


def compute_contamination(
    text: str | None, benchmark_items: list[tuple], max_mismatches: int = 0
) -> tuple:
    """Return the word count, matched word count, matched benchmark item IDs and contamination flag."""
    words = extract_normalized_words(text)
    matched_positions = set()
    matched_item_ids = set()
    get_doc_ngrams = cache(lambda width: windows(words, width) if width else [])
    for item_id, item_text in benchmark_items:
        width = min(13, len(extract_normalized_words(item_text)))
        tolerance, item_ngrams = min(max_mismatches, max(width // 3 - 1, 0)), set(
            windows(extract_normalized_words(item_text), width)
        )
        for start, ngram in enumerate(get_doc_ngrams(width)):
            if (
                ngram in item_ngrams
                or tolerance
                and any(
                    sum(map(str.__ne__, ngram, other)) <= tolerance
                    for other in item_ngrams
                )
            ):
                matched_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        0 < len(words) <= 20 * len(matched_positions),
    )


def compute_text_stats(text: str | None) -> tuple:
    """Return text statistics, followed by whether the text fails the fixed quality rules.

    The statistics are counts of words, characters in words, symbols, duplicate lines and words in repeated 8-grams.
    """
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(windows(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(windows(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    fails_rules = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        fails_rules,
    )


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """Return (type, start, end) for each email address, IPv4 address, card number and international phone number."""

    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    def passes_luhn(number: str) -> bool:
        weighted_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(number))
        )
        return sum(map(int, weighted_digits)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_licence_names(text: str | None) -> list[tuple[int, str]]:
    names = {
        ("mit", "license"): "mit",
        ("apache", "license"): "apache",
        ("general", "public", "license"): "gpl",
    }
    indexed_ngrams = (
        enumerate(windows(extract_normalized_words(text), width)) for width in (2, 3)
    )
    return sorted(
        (start, names[ngram])
        for ngrams in indexed_ngrams
        for start, ngram in ngrams
        if ngram in names
    )
