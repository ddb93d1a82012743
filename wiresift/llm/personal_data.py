"""PII detection and redaction using regex matching, checksum validation and context-word scoring."""

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wiresift.llm.corpus import map_slices, select_texts

CONTEXT_CHARS = 48
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
MIN_SCORE = 0.5


class Span(NamedTuple):
    """A detected entity over the code point range `[start, end)`."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """A detector for one kind of personal data.

    `pattern` finds leftmost, non-overlapping candidates. Those that fail the `confirm` validator are dropped without a
    retry, and the rest get `score` as their base score. `clue` is a simple RE2 prefilter that must match every text
    containing a valid match; it allows whole batches to be filtered in Arrow.
    """

    kind: str
    clue: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    supporting_words: str
    opposing_words: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        for match in regex.finditer(self.pattern, text):
            if self.confirm(match[0]):
                yield Span(
                    self.kind,
                    *match.span(),
                    self._score_in_context(text, *match.span()),
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(regex.findall(r"\p{L}+", context.lower()))
        bonus = CONTEXT_BONUS * (
            not context_words.isdisjoint(self.supporting_words.split())
        )
        penalty = CONTEXT_PENALTY * (
            not context_words.isdisjoint(self.opposing_words.split())
        )
        return round(min(1.0, max(0.0, self.score + bonus - penalty)), 4)


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def is_card_number(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10
        == 0
    )


def is_iban(text: str) -> bool:
    """Return whether the text has 15 to 34 non-space characters that pass the ISO 13616 mod-97 check."""
    compact = text.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def is_routing_number(text: str) -> bool:
    """Return whether a nine-digit string passes the 3-7-1 checksum for US bank routing numbers."""
    return (
        sum(
            weight * digit
            for weight, digit in zip((3, 7, 1) * 3, _extract_digits(text), strict=True)
        )
        % 10
        == 0
    )


def is_social_security_number(text: str) -> bool:
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return sum(map(bool, text.split(":"))) >= 3


def looks_random(text: str) -> bool:
    """Return whether the text mixes digits and non-digits and has at least three bits of entropy per character."""
    probabilities = [count / len(text) for count in Counter(text).values()]
    return (
        0 < len(_extract_digits(text)) < len(text)
        and -sum(p * math.log2(p) for p in probabilities) >= 3
    )


# The lookbehinds and possessive quantifiers in the first two patterns do not affect what matches. They keep the search
# linear on long runs of letters or digits. Kinds with a base score below MIN_SCORE need a supporting word nearby.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        clue="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=bool,
        score=0.8,
        supporting_words="email mail mailto contact write courriel correo",
        opposing_words="example noreply",
    ),
    Recognizer(
        kind="ip",
        clue=r"\.[0-9]+\.[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirm=is_ipv4,
        score=0.7,
        supporting_words="ip address host server client login",
        opposing_words="version release section",
    ),
    Recognizer(
        kind="card",
        clue=r"[0-9](?:[ -]?[0-9]){12}",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        confirm=is_card_number,
        score=0.7,
        supporting_words="card credit debit visa mastercard amex cvv kreditkarte carte tarjeta",
        opposing_words="isbn order serial tracking",
    ),
    Recognizer(
        kind="phone",
        clue=r"\+[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        confirm=is_phone_number,
        score=0.7,
        supporting_words="phone tel call mobile fax telefon téléphone teléfono",
        opposing_words="sum total",
    ),
    Recognizer(
        kind="iban",
        clue=r"[A-Z]{2}[0-9]{2}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{0,2}[0-9])?)\b",
        confirm=is_iban,
        score=0.8,
        supporting_words="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        kind="ipv6",
        clue=r":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        confirm=is_ipv6,
        score=0.6,
        supporting_words="ip ipv address host server client login",
        opposing_words="fingerprint checksum",
    ),
    Recognizer(
        kind="ssn",
        clue=r"-[0-9]{2}-[0-9]{4}",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=is_social_security_number,
        score=0.5,
        supporting_words="ssn social security taxpayer",
        opposing_words="order part serial invoice",
    ),
    Recognizer(
        kind="routing_number",
        clue=r"\b[0-9]{9}\b",
        pattern=r"\b[0-9]{9}\b",
        confirm=is_routing_number,
        score=0.3,
        supporting_words="routing aba rtn",
        opposing_words="order serial invoice",
    ),
    Recognizer(
        kind="secret",
        clue=r"[0-9][A-Za-z0-9_-]{10}|[A-Za-z0-9_-]{10}[0-9]",
        pattern=r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        confirm=looks_random,
        score=0.3,
        supporting_words="token key apikey secret password passwd bearer credential authorization",
        opposing_words="commit checksum digest",
    ),
)


def _find_spans(
    texts: pa.Array, recognizers: Sequence[Recognizer], min_score: float
) -> list[list[Span]]:
    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        is_candidate = pc.match_substring_regex(texts, recognizer.clue).fill_null(False)
        for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)):
            spans_by_row[row] += (
                span
                for span in recognizer.spans(texts[row].as_py())
                if span.score >= min_score
            )
    return spans_by_row


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the detected `spans` (kind, start, end, score), ordered by recognizer and then by start.

    Spans of different kinds may overlap. Each row is scanned in full and independently, regardless of its id, so
    duplicate rows produce duplicate results. Null or empty text has no spans, and other columns are ignored.
    """
    return map_slices(
        select_texts(docs),
        lambda batch: [
            batch["doc_id"],
            _find_spans(batch["text"], recognizers, min_score),
        ],
        "doc_id long, spans array<struct<kind: string, start: long, end: long, score: double>>",
        limit=1 << 22,
    )


def redact_personal_data(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each detected span with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged under the first span's placeholder. Nulls and text without personal data are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        spans_by_row = _find_spans(texts, recognizers, min_score)
        masked = [
            _mask_spans(texts[row].as_py(), spans)
            for row, spans in enumerate(spans_by_row)
            if spans
        ]
        return pc.replace_with_mask(
            texts,
            pa.array(map(bool, spans_by_row), pa.bool_()),
            pa.array(masked, texts.type),
        )

    return redact(F.make_valid_utf8(text.cast("string")))
