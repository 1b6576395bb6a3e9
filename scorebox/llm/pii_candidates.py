"""PII pattern matching, candidate generation and feature extraction for a single line.

Strict matches are always treated as PII. Candidate generators favour recall instead: they produce
overlapping spans, mostly false positives, for a classifier to filter. Every pattern runs in time
linear in the line length.
"""

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "birthdate", "secret")

# Keywords that typically precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": (
        "mail",
        "email",
        "contact",
        "write",
        "reach",
        "courriel",
        "correo",
        "kontakt",
    ),
    "ip": ("ip", "ipv6", "host", "client", "address", "adresse", "dirección"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "ssn": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
    "birthdate": (
        "born",
        "birth",
        "dob",
        "birthday",
        "geboren",
        "naissance",
        "nacimiento",
    ),
    "secret": (
        "password",
        "passwd",
        "pwd",
        "secret",
        "token",
        "key",
        "passwort",
        "contraseña",
    ),
}
# Keywords that typically precede non-PII numbers and codes.
NON_PII_KEYWORDS = (
    *(
        "order",
        "invoice",
        "isbn",
        "serial",
        "tracking",
        "version",
        "build",
        "commit",
        "checksum",
    ),
    *(
        "sha",
        "md5",
        "total",
        "price",
        "population",
        "published",
        "updated",
        "part",
        "rechnung",
    ),
    *("commande", "pedido"),
)

# A line must match this pattern to contain a strict span or a candidate.
PREFILTER_PATTERN = r"[0-9@=:\[({]| dot | at [^ ]+\.[^ ]|[A-Za-z_+/-]{20}"

_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_AT_POSITION = re.compile(_EMAIL_PATTERN)
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL_PATTERN}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_NUMBER = re.compile(
    r"(?<![\w+])\+?\(?[0-9](?:[0-9()./-]{0,24}[0-9])?(?:\)(?= ?[0-9]))?(?!\w)"
)
_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}")
_DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "ssn": range(9, 10),
}
_MAX_NUMBER_PARTS = 6
_AT, _DOT = (rf" ?[\[({{] ?{word} ?[\])}}] ?| {word} " for word in ("at", "dot"))
# Capture group 1 of each pattern is the candidate span.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?<![\w.+-])([\w.+-]++(?:{_AT}| ?@ ?)[\w-]++(?:(?:\.|{_DOT})[\w-]++){{1,4}})",
        ),
        ("ip", r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
        ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"),
        (
            "secret",
            r"""[=:](?<=[\w"' ].) ?["']?([^\s"']{5,}[^\s"'.,;])(?![^\s"'.,;])""",
        ),
        # The pattern above consumes a long value (e.g. a URL) whole, missing nested assignments.
        (
            "secret",
            r"""[=:](?<=[\w"' ].) ?["']?([^\s"']{5,127}[^\s"'.,;])(?![^\s"'.,;])""",
        ),
        ("secret", r"(?<![\w+/-])([A-Za-z0-9_+/-]{20,}+)(?![\w+/-])"),
    )
]
_KIND_BY_KEYWORD = {
    word: kind
    for kind, words in (*CONTEXT_KEYWORDS.items(), ("", NON_PII_KEYWORDS))
    for word in words
}
_KEYWORD = re.compile(rf"(?<![^\W_])(?:{'|'.join(_KIND_BY_KEYWORD)})(?![^\W_])")
_CONTEXT_CHARS = 40
# Common formats for each kind, used as a classifier feature.
_COMMON_FORMATS = {
    "email": r".*\b(com|org|net|edu|de|fr|es|io)",
    "phone": r"(\+\d{1,3} )?(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|0\d([ .]\d\d){4}",
    "card": r"[3-6]\d{12,15}|[3-6]\d{3}([ .-])\d{4}\1\d{4}\1\d{4}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "secret": r"(AKIA|ASIA|AIza|gh[pos]_|[sp]k[_-]|xox[bp]-).*",
}


class Span(NamedTuple):
    """A PII kind and its half-open range [`start`, `end`) of code points in a text."""

    kind: str
    start: int
    end: int


def find_strict_spans(line: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind, skipping invalid ones."""
    end = 0
    while "@" in line and (
        match := _EMAIL_AT_POSITION.match(line, end)
        or _EMAIL_AT_BOUNDARY.search(line, end)
    ):
        end = match.end()
        yield Span("email", *match.span())
    for match in _IP.finditer(line):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(line):
        if 14 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(line):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def find_candidate_spans(line: str) -> list[Span]:
    """Return the candidate spans from all generators, deduplicated and sorted."""
    pattern_spans = (
        Span(kind, *match.span(1))
        for kind, pattern in _CANDIDATE_PATTERNS
        for match in pattern.finditer(line)
    )
    return sorted({*pattern_spans, *_find_number_spans(line)})


def extract_features(line: str, span: Span) -> list[float]:
    """Build a feature vector from the format and surrounding context of `span`."""
    value = line[span.start : span.end]
    left_context = line[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    right_context = line[span.end : span.end + 3]
    digit_run_lengths = [len(run) for run in re.findall("[0-9]+", value)] or [0]
    keyword_hits = [
        (_KIND_BY_KEYWORD[match[0]], len(left_context) - match.end())
        for match in _KEYWORD.finditer(left_context)
    ]
    distance_by_kind = dict(keyword_hits)
    char_freqs = [count / len(value) for count in Counter(value).values()]
    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        sum(digit_run_lengths),
        len(digit_run_lengths),
        max(digit_run_lengths),
        min(digit_run_lengths),
        sum(digit_run_lengths) / len(value),
        sum(map(str.isupper, value)) / len(value),
        sum(map(str.islower, value)) / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs),
        value.count(" "),
        value[0] in "+0",
        any(char in value for char in "@[({"),
        _is_valid(span.kind, value),
        bool(re.fullmatch(_COMMON_FORMATS.get(span.kind, ""), value)),
        distance_by_kind.get(span.kind, _CONTEXT_CHARS),
        distance_by_kind.get("", _CONTEXT_CHARS),
        bool(keyword_hits) and keyword_hits[-1][0] == span.kind,
        left_context.rstrip(" \"'")[-1:] in ("=", ":"),
        left_context.rstrip(" )")[-1:].isdigit(),
        right_context.lstrip(" (")[:1].isdigit(),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether `digits` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the IBAN's mod-97 remainder, which is 1 when its check digits are valid."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _find_number_spans(line: str) -> Iterator[Span]:
    """Yield dates, IPs and space-separated number runs, assigning runs a kind by digit count."""
    starts, end = [], -2
    for match in _NUMBER.finditer(line):
        continues_run = match.start() == end + 1 and line[end] == " "
        starts = (
            [*starts[1 - _MAX_NUMBER_PARTS :], match.start()]
            if continues_run
            else [match.start()]
        )
        end = match.end()
        for kind, pattern in (("birthdate", _DATE), ("ip", _IP)):
            if pattern.fullmatch(match[0]):
                yield Span(kind, *match.span())
        for start in starts:
            n_digits = len(_extract_digits(line[start:end]))
            yield from (
                Span(kind, start, end)
                for kind in _DIGIT_COUNTS_BY_KIND
                if n_digits in _DIGIT_COUNTS_BY_KIND[kind]
            )


def _is_valid(kind: str, value: str) -> bool:
    """Validate `value` for its kind. Kinds without a validator return False."""
    if kind == "ip":
        try:
            return not ipaddress.ip_address(value).is_loopback
        except ValueError:
            return False
    if kind == "card":
        return passes_luhn(_extract_digits(value))
    return kind == "iban" and iban_remainder(value) == 1


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)
