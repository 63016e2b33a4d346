"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from zonepulse.llm.pii import RECOGNIZERS


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
        and is_luhn_valid(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}


def find_reference_spans(text, kind):
    pattern, is_valid = REFERENCE_RULES[kind]
    return [match.span() for match in re.finditer(pattern, text) if is_valid(match[0])]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"a@.+- (é\n07", "a@b.c", "1.2.", "256", "0001", "+1 555", "0000000"]
        )
    ).map("".join)
)
def test_base_recognizers_match_reference_regexes(text):
    for recognizer in RECOGNIZERS[:4]:
        expected = find_reference_spans(text, recognizer.kind)
        assert list(recognizer.find(text)) == expected
        assert not expected or re.search(recognizer.sign, text)


def test_detects_iban_regardless_of_preceding_text():
    gb_iban = "GB82 WEST 1234 5698 7654 32"
    de_iban = "DE89 3704 0044 0532 0130 00"
    find_ibans = next(
        recognizer.find for recognizer in RECOGNIZERS if recognizer.kind == "iban"
    )
    for text, expected in [
        (f"{gb_iban} {de_iban}", [gb_iban, de_iban]),
        (f"room AB12 {de_iban}", [de_iban]),
        (f"{'XY00 ' * 2000}{gb_iban} EUR 20", [gb_iban]),
    ]:
        assert [text[start:end] for start, end in find_ibans(text)] == expected
