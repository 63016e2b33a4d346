"""PII detection: regexes find candidate spans, validators confirm them, and context words adjust the score."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from zonepulse.llm.documents import document_id, sanitized_text
from zonepulse.llm.runtime import map_text_batches

CONTEXT_CHARS = 48
CONTEXT_WEIGHT = 0.3

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_REGEX = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IBAN_REGEX = re.compile(
    r"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])"
)
_WORD_REGEX = re.compile(r"[^\W\d_]+")
_NON_DIGIT_REGEX = re.compile(r"[^0-9]")

# Country codes that issue IBANs, keyed by IBAN length (ISO 13616).
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

SpanFinder = Callable[[str], Iterator[tuple[int, int]]]


def passes_luhn(digits: str) -> bool:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the length range and mod-97 checksum of an IBAN (ISO 13616)."""
    iban = iban.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _is_valid_iban(found: str) -> bool:
    return found[:2] in _IBAN_COUNTRIES_BY_LENGTH.get(
        len(found.replace(" ", "")), ""
    ).split() and passes_mod_97(found)


def _make_digit_validator(
    min_digits: int, max_digits: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    return lambda found: min_digits <= len(
        digits := _NON_DIGIT_REGEX.sub("", found)
    ) <= max_digits and check(digits)


def _is_valid_ip_address(found: str) -> bool:
    octets = [octet.lstrip("0") for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_valid_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def make_regex_finder(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> SpanFinder:
    """Return a finder for the leftmost non-overlapping matches that pass ``is_valid``.

    Substrings of an invalid match are not retried.
    """
    compiled = re.compile(pattern)
    return lambda text: (
        match.span() for match in compiled.finditer(text) if is_valid(match[0])
    )


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans by scanning backwards from each domain, since a forward search is quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_REGEX.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield start, cursor


def _find_ibans(text: str) -> Iterator[tuple[int, int]]:
    """Yield IBAN spans.

    An IBAN may be written in space-separated groups, so a match can run past its end. Trailing groups are dropped
    until the candidate is valid, and the dropped text is searched again.
    """
    position = 0
    while match := _IBAN_REGEX.search(text, position):
        candidate = match[0]
        while candidate and not _is_valid_iban(candidate):
            candidate = candidate.rpartition(" ")[0]
        position = match.start() + (len(candidate) or 1)
        if candidate:
            yield match.start(), position


@dataclass(frozen=True)
class Recognizer:
    """Detects one type of PII.

    ``sign`` is a cheap prefilter regex that must match any text containing this type. Each span starts at ``score``,
    which ``supporting`` context words raise and ``opposing`` ones lower. If ``base`` is set, spans are kept regardless
    of their score.
    """

    kind: str
    sign: str
    find: SpanFinder
    score: float
    supporting: str
    opposing: str = "order invoice serial isbn tracking sku"
    base: bool = False

    def spans(self, text: str, min_score: float) -> Iterator[dict]:
        for start, end in self.find(text):
            context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
            words = set(_WORD_REGEX.findall(context.lower()))
            polarity = words.isdisjoint(self.opposing.split()) - words.isdisjoint(
                self.supporting.split()
            )
            score = round(min(max(self.score + CONTEXT_WEIGHT * polarity, 0.0), 1.0), 6)
            if self.base or score >= min_score:
                yield {"kind": self.kind, "start": start, "end": end, "score": score}


_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex payment karte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax telefon téléphone teléfono"
)

RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        _find_emails,
        0.85,
        "email mail contact write courriel correo",
        "example",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        make_regex_finder(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}", _is_valid_ip_address),
        0.6,
        "ip address host server client login",
        "version release build section",
        base=True,
    ),
    Recognizer(
        "card",
        r"([0-9][ -]?){14}",
        make_regex_finder(
            r"[0-9](?:[ -]?[0-9])+", _make_digit_validator(14, 19, passes_luhn)
        ),
        0.7,
        _CARD_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_validator(10, 15)),
        0.65,
        _PHONE_CONTEXT_WORDS,
        base=True,
    ),
    Recognizer(
        "iban",
        r"[A-Z]{2}[0-9]{2}",
        _find_ibans,
        0.85,
        "iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "short_card",
        r"([0-9][ -]?){12}",
        make_regex_finder(
            r"[0-9](?:[ -]?[0-9])+", _make_digit_validator(12, 13, passes_luhn)
        ),
        0.3,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"-[0-9]{2}-[0-9]{4}",
        make_regex_finder(
            r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])", _is_valid_ssn
        ),
        0.5,
        "ssn social security taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        make_regex_finder(
            r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])"
        ),
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
)


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    redact: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` (kind, start, end, score) for each row, without a shuffle.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, with ties in the order of
    ``recognizers``; spans of different kinds may overlap. ``redact`` adds a ``text`` column in which each run of
    overlapping spans is replaced by a placeholder for the first span's kind, such as ``<EMAIL>``.

    Null or empty texts have no spans, and long texts are searched in full. Null ids and duplicate rows pass through,
    other columns are dropped, and empty input gives an empty result.
    """

    def detect_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        spans = [[] for _ in range(len(texts))]
        for recognizer in recognizers:
            for row in pc.indices_nonzero(
                pc.match_substring_regex(texts, recognizer.sign)
            ).to_pylist():
                spans[row].extend(recognizer.spans(texts[row].as_py(), min_score))
        for doc_spans in spans:
            doc_spans.sort(key=lambda span: span["start"])
        redacted = (
            {"text": list(map(_redact, texts.to_pylist(), spans))} if redact else {}
        )
        return {"doc_id": batch["doc_id"], "spans": spans} | redacted

    schema = f"doc_id bigint, spans {_SPANS_SCHEMA}" + ", text string" * redact
    return map_text_batches(
        docs.select(document_id(), sanitized_text()), detect_batch, schema
    )


def _redact(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
