"""Detect PII in a single text: rule-validated seed mentions and candidate identifiers."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

SEED_KINDS = ("email", "ip", "card", "phone")

# Every mention contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# Possessive quantifiers and the lookbehind keep matching linear without changing the results.
_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A token consists of alphanumeric runs joined by single separators, or of digit groups.
_TOKEN_PATTERN = re.compile(r"[+(]?\w++(?:[-./+@]\w++|(?<=[0-9])\)? ?\(?[0-9]\w*+)*+")
_LEAST_LENGTH, _LEAST_DIGITS = 7, 2

# A context is up to two words within this many characters of a mention, on the same line.
_CONTEXT_WINDOW_CHARS = 48
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Mention(NamedTuple):
    """A text span in code point offsets. ``kind`` is None unless a rule validated the span."""

    kind: str | None
    start: int
    end: int


def find_mentions(text: str) -> list[Mention]:
    """Return seed mentions ordered by kind and position, then candidates that overlap no seed."""
    seeds = find_seed_mentions(text)
    sorted_seeds = sorted(seeds, key=lambda seed: seed.start)
    starts = [seed.start for seed in sorted_seeds]
    prefix_max_ends = [0, *accumulate((seed.end for seed in sorted_seeds), max)]
    return seeds + [
        candidate
        for candidate in _find_candidates(text)
        if prefix_max_ends[bisect_left(starts, candidate.end)] <= candidate.start
    ]


def find_seed_mentions(text: str) -> list[Mention]:
    """Return the leftmost non-overlapping matches of each kind that pass its validation."""
    mentions = [Mention("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        mentions += [
            Mention(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return mentions


def extract_context_patterns(text: str, mention: Mention) -> list[str]:
    """Return lexical patterns around a mention, such as ``call me _``, ``me _`` or ``_ today``."""
    left_context = text[
        max(0, mention.start - _CONTEXT_WINDOW_CHARS) : mention.start
    ].rpartition("\n")[2]
    right_context = text[mention.end : mention.end + _CONTEXT_WINDOW_CHARS].partition(
        "\n"
    )[0]
    before = _CONTEXT_WORD_PATTERN.findall(left_context.lower())[-2:]
    after = _CONTEXT_WORD_PATTERN.findall(right_context.lower())[:2]
    patterns = (
        [*before, "_"],
        [*before[-1:], "_"],
        [*before[-1:], "_", *after[:1]],
        ["_", *after],
    )
    return sorted({" ".join(pattern) for pattern in patterns} - {"_"})


def _find_candidates(text: str) -> Iterator[Mention]:
    """Yield tokens that meet the minimum length and digit count for a personal identifier."""
    position = 0
    for digits in re.finditer("[0-9]+", text):
        if digits.start() < position:
            continue
        last_whitespace = max(
            text.rfind(char, position, digits.start()) for char in " \n"
        )
        tokens = _TOKEN_PATTERN.finditer(text, max(position, last_whitespace + 1))
        token = next(token for token in tokens if token.end() > digits.start())
        position = token.end()
        if (
            len(token[0]) >= _LEAST_LENGTH
            and len(_extract_digits(token[0])) >= _LEAST_DIGITS
        ):
            yield Mention(None, *token.span())


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, matching the domain first to avoid backtracking on long words."""
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start()
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()


def _extract_digits(value: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", value)


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    doubled_sum = sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[0::2]) + doubled_sum) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15
