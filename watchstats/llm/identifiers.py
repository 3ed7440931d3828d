"""Detect direct identifiers (PII) in UTF-8 text: email addresses, IPv4 addresses, payment cards and phone numbers.

Each kind uses leftmost, non-overlapping matching. A match that fails validation is discarded, and its substrings are
not retried. Kinds are matched independently, so their spans may overlap.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_EMAIL_PATTERN = re.compile(rb"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match that fails at the start of a token also fails inside it. Lookbehinds skip those attempts to keep scans linear.
_NEXT_EMAIL_PATTERN = re.compile(rb"(?<![A-Za-z0-9._%+-])" + _EMAIL_PATTERN.pattern)
_IP_PATTERN = re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_BYTES = bytes(byte for byte in range(256) if byte not in b"0123456789")


class Mention(NamedTuple):
    """An occurrence of an identifier, with its byte offsets and normalized `value`."""

    kind: str
    start: int
    end: int
    value: bytes


def find_identifiers(
    text: bytes, names_pattern: re.Pattern | None = None
) -> list[Mention]:
    """Return mentions in `IDENTIFIER_KINDS` order, followed by matches of `names_pattern` with kind `name`."""
    mentions = [
        Mention("email", *match.span(), match[0].lower())
        for match in _find_emails(text)
    ]
    if _extract_digits(text):
        mentions += [
            Mention("ip", *match.span(), match[0])
            for match in _IP_PATTERN.finditer(text)
            if _is_valid_ipv4(match[0])
        ]
        for kind, pattern, is_valid in (
            ("card", _CARD_PATTERN, _is_valid_card_number),
            ("phone", _PHONE_PATTERN, _is_valid_phone_number),
        ):
            candidates = (
                Mention(kind, *match.span(), _extract_digits(match[0]))
                for match in pattern.finditer(text)
            )
            mentions += [
                candidate for candidate in candidates if is_valid(candidate.value)
            ]
    if names_pattern:
        mentions += [
            Mention("name", *match.span(), match[0].lower())
            for match in names_pattern.finditer(text)
        ]
    return mentions


def compile_names_pattern(names: Sequence[str]) -> re.Pattern | None:
    """Compile a pattern that matches `names` as whole words, ignoring ASCII case and preferring the longest match."""
    alternation = b"|".join(
        re.escape(name.encode())
        for name in sorted(filter(None, names), key=len, reverse=True)
    )
    return (
        re.compile(
            rb"(?i)(?<![a-z0-9\x80-\xff])(?:%b)(?![a-z0-9\x80-\xff])" % alternation
        )
        if alternation
        else None
    )


def _find_emails(text: bytes) -> Iterator[re.Match]:
    position, last_at_index = 0, text.rfind(b"@")
    while position < last_at_index and (
        match := _EMAIL_PATTERN.match(text, position)
        or _NEXT_EMAIL_PATTERN.search(text, position)
    ):
        yield match
        position = match.end()


def _extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NON_DIGIT_BYTES)


def _is_valid_ipv4(address: bytes) -> bool:
    return all(int(octet.lstrip(b"0")[:4] or 0) <= 255 for octet in address.split(b"."))


def _is_valid_card_number(digits: bytes) -> bool:
    if not 12 <= len(digits) <= 19:
        return False
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_valid_phone_number(digits: bytes) -> bool:
    return 9 <= len(digits) <= 15
