"""Detection of known PII formats and other candidate identifiers in a single text."""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Known PII formats, in tie-breaking order for spans with the same start offset.
_MAILBOX = r"[A-Za-z0-9._%+-]"
_EMAIL = re.compile(rf"{_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
FORMAT_KINDS = ("email", "ip", "card", "phone")
# Kinds for credentials, valid numbers adjacent to another number, and context-dependent candidates.
SECRET_KIND = "secret"
NUMBER_KIND = "number"
CANDIDATE_KIND = "identifier"
KINDS = (*FORMAT_KINDS, SECRET_KIND, NUMBER_KIND, CANDIDATE_KIND)

# Cloud access keys, and values assigned to common credential names.
_ACCESS_KEY = re.compile(r"A[KS]IA(?<!\w{5})[A-Z0-9]{16}(?!\w)")
_ASSIGNED_SECRET = re.compile(
    r"""(?:password|passwd|secret|token|(?:api|access|secret)[_-]?key)"""
    r"""["']? ?[=:] ?["']?([^\s"',;&]{7,}+)""",
    re.IGNORECASE,
)
# Require an equals sign or a colon followed by a quote, since "secret: word" also occurs in prose.
_ASSIGNMENT = re.compile(r"""=|: ?["']""")
# ``find_mentions`` finds nothing unless this matches. It behaves the same in Java and Python.
PII_PREFILTER = re.compile(f"[0-9@]|A[KS]IA|{_ASSIGNMENT.pattern}")

# Match only at the start of a run of local-part characters to keep the search linear.
_EMAIL_AT_RUN_START = re.compile(rf"(?<!{_MAILBOX}){_EMAIL.pattern}")
_GROUP = r"(?:\([0-9]++\)|[0-9]++)"
TOKEN = re.compile(r"\w++(?:[.@%+/-]\w++)*+")
# Digit groups, or a token (with optional internal punctuation) containing a digit or "@".
_CANDIDATE = re.compile(
    r"(?<![\w.@%+/-])(?=\+?\(?[\w.%+/-]*?[0-9@])"
    rf"(?:\+?{_GROUP}(?:[ .-]{_GROUP})+(?![\w@])|{TOKEN.pattern})"
)
# Common false positives: dates, decimal numbers and version strings.
_NON_PII = re.compile(
    r"[0-9]{4}[-/][0-9]{1,2}[-/][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{2,4}"
    r"|[0-9]+\.[0-9]+|v?[0-9]{1,2}\.[0-9]{1,3}\.[0-9]{1,3}|[0-9]{4}-[12][0-9]{3}"
)
MIN_CANDIDATE_CHARS = 7
_CONTEXT_CHARS = 48
_WORD_BEFORE = re.compile(r"(?<!\w)\w++\W*+\Z")
_WORDS_BEFORE = re.compile(r"(?<!\w)\w++\W++\w++\W*+\Z")
_WORD_AFTER = re.compile(r"\A\W*+\w+")
DIGIT_OR_AT = re.compile("[0-9@]")
_NUMBER = re.compile(r"\d\d*")
_NOT_DIGITS = re.compile("[^0-9]+")


class Mention(NamedTuple):
    """A half-open span of code point offsets and its entity type."""

    start: int
    end: int
    kind: str


def find_mentions(text: str) -> list[Mention]:
    """Find validated PII matches and secrets, then candidate identifiers in the remaining text."""
    if not PII_PREFILTER.search(text):
        return []
    formats: list[tuple[Iterator[re.Match], Callable[[str], bool]]] = [
        (_find_emails(text), bool),
        (_IP.finditer(text), _is_ip_address),
        (_CARD.finditer(text), _is_card),
        (_PHONE.finditer(text), _is_phone),
    ]
    mentions = [
        Mention(*match.span(), kind)
        for kind, (matches, is_valid) in zip(FORMAT_KINDS, formats)
        for match in matches
        if is_valid(match[0])
    ]
    mentions += _find_secrets(text)
    candidates = (
        m
        for gap in uncovered_spans(text, mentions)
        for m in _CANDIDATE.finditer(text, *gap)
    )
    filtered_candidates = (
        match for match in candidates if _is_candidate_identifier(match[0])
    )
    return mentions + [
        Mention(*match.span(), _classify_candidate(match[0]))
        for match in filtered_candidates
    ]


def uncovered_spans(text: str, mentions: list[Mention]) -> Iterator[tuple[int, int]]:
    """Yield the spans of text not covered by any mention."""
    cursor = 0
    for start, end, _ in [*sorted(mentions), (len(text), len(text), None)]:
        if cursor < start:
            yield cursor, start
        cursor = max(cursor, end)


def context_patterns(text: str, mention: Mention) -> list[str]:
    """Return normalized context patterns, with ``{}`` as the placeholder for the mention.

    The patterns cover the previous word, the previous two words and the next word.
    """
    before = text[max(0, mention.start - _CONTEXT_CHARS) : mention.start].rpartition(
        "\n"
    )[2]
    after = text[mention.end : mention.end + _CONTEXT_CHARS].partition("\n")[0]
    left_matches = filter(
        None, (_WORD_BEFORE.search(before), _WORDS_BEFORE.search(before))
    )
    patterns = [match[0] + "{}" for match in left_matches] + [
        "{}" + w for w in _WORD_AFTER.findall(after)
    ]
    return [normalized(pattern) for pattern in patterns]


def normalized(line: str) -> str:
    """Normalize a line for matching: lowercase, collapse whitespace and replace numbers with 0."""
    return _NUMBER.sub("0", " ".join(line.lower().split()))


def _find_emails(text: str) -> Iterator[re.Match]:
    match = _EMAIL_AT_RUN_START.search(text) if "@" in text else None
    while match:
        yield match
        match = _EMAIL.match(text, match.end()) or _EMAIL_AT_RUN_START.search(
            text, match.end()
        )


def _find_secrets(text: str) -> list[Mention]:
    key_spans = {match.span() for match in _ACCESS_KEY.finditer(text)}
    value_spans = {
        match.span(1)
        for match in _ASSIGNED_SECRET.finditer(text)
        if _is_credential(match)
    }
    return [Mention(*span, SECRET_KIND) for span in sorted(key_spans | value_spans)]


def _is_credential(match: re.Match) -> bool:
    if DIGIT_OR_AT.search(match[1]):
        return _looks_like_identifier(match[1])
    return bool(_ASSIGNMENT.search(match.string, match.start(), match.start(1)))


def _classify_candidate(match: str) -> str:
    """Classify a candidate as a valid phone or card number, or as a generic identifier.

    Adjacent numbers match as a single value and fail validation, so each is also checked separately.
    """
    is_phone = _PHONE.fullmatch(match) and _is_phone(match)
    has_card = any(
        _CARD.fullmatch(part) and _is_card(part) for part in [match, *match.split()]
    )
    return NUMBER_KIND if is_phone or has_card else CANDIDATE_KIND


def _is_ip_address(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NOT_DIGITS.sub("", match)
    if not 12 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGITS.sub("", match)) <= 15


def _is_candidate_identifier(match: str) -> bool:
    return len(match) >= MIN_CANDIDATE_CHARS and _looks_like_identifier(match)


def _looks_like_identifier(match: str) -> bool:
    return bool(DIGIT_OR_AT.search(match)) and not _NON_PII.fullmatch(match)
