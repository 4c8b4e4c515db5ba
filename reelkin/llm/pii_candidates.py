"""Find base and candidate PII spans, and extract the features used to classify the candidates.

Every pattern runs in linear time: it either matches only from the start of a character run or uses bounded quantifiers.
"""

import ipaddress
import re
from collections import Counter
from collections.abc import Callable, Iterator
from math import log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "national_id", "secret")


class Span(NamedTuple):
    """A text span with zero-based code point offsets; ``end`` is exclusive."""

    start: int
    end: int
    kind: str


class CandidateGenerator(NamedTuple):
    """A regex whose last group, or whole match if it has none, is a span. It runs only on lines matching ``gate``.

    ``gate`` is a cheap prefilter used only for performance, so it must match every line that ``pattern`` matches.
    """

    kind: str
    gate: str
    pattern: str


_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_AT_RUN_START = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_BASE_PREFILTER = r"@|[0-9][ ().-]*[0-9]"

_AT = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"
_SECRET_NAMES = "password|passwd|pwd|secret|token|key|bearer"
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?i)@|[\[({{]at[\])}}]| at [^ .]+{_DOT}[^ .]",
        rf"(?i)(?<![\w.%+-])[\w.%+-]++{_AT}[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{1,8}}",
    ),
    CandidateGenerator(
        "ip",
        r":[0-9A-Fa-f]*:",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card",
        r"[0-9]{4}",
        r"(?<![\w])[0-9]{4}(?:[ .-]{0,3}[0-9]{4}){2}[ .-]{0,3}[0-9]{1,7}(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?:[0-9][ ()./-]{0,2}){7}",
        r"(?<![\w])[+(]{0,2}[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"[0-9]{4}",
        r"(?<![\w])\(?[0-9]{3}[ ).-]{1,2}[0-9]{3}[ .-][0-9]{4}(?!\w)",
    ),
    CandidateGenerator(
        "account",
        r"[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    CandidateGenerator(
        "national_id",
        r"[0-9]{4}",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
    ),
    CandidateGenerator(
        "secret",
        r"[0-9][\w+/-]{8}|[\w+/-]{8}[0-9]",
        r"(?a)(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}",
    ),
    CandidateGenerator("secret", r"[A-Z]{20}", r"\b[A-Z]{20}\b"),
    CandidateGenerator(
        "secret",
        rf"""(?i)(?:{_SECRET_NAMES})["']? ?[:=]""",
        rf"""(?i)(?:{_SECRET_NAMES})["']? ?[:=] ?["']?([^\s"',;]{{6,}}+)""",
    ),
)

# Context keywords in English, German, French and Spanish that indicate a kind of PII or a likely false positive.
_CUES = (
    "phone|tel\\b|tél|telefon|teléfono|call|mobil|móvil|cell|fax|dial|handy|appel|llam",
    "mail|contact|write|reach|kontakt|courriel|correo",
    "card|visa|amex|credit|karte|carte|tarjeta",
    "iban|account|bank|konto|compte|cuenta",
    "ssn|social|tax|national|steuer",
    f"{_SECRET_NAMES}|auth|credential|passwort|clave",
    "\\bip|host|address|client|server",
    "order|invoice|ref|isbn|sku|serial|tracking|version|build|ticket|item|commande|pedido|bestell",
    "sha|md5|commit|checksum|hash|digest|uuid|file|path",
    "date|time|since|year|page|total|price|sum|[$€£]",
)
_CUE_PATTERNS = [re.compile(cue) for cue in _CUES]
# Words after which "at example.org" refers to a website rather than an email address.
WEBSITE_CUE_WORDS = (
    "available found hosted published posted located archived listed look looking online live here more us me it them "
    "details information docs site website page blog work works working is are or and"
).split()
# Span formats: access key prefixes, dates and years, UUIDs, hexadecimal, decimals, placeholders and websites.
_FORMAT_PATTERNS = [
    re.compile(pattern)
    for pattern in (
        r"AKIA|ASIA|AIza|gh[pousr]_|github_pat_|xox[abprs]-|[sr]k[-_]|glpat-|eyJ",
        r"(?:19|20)[0-9]{2}[ ./-]|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}\b",
        r"[0-9a-f]{8}-[0-9a-f]{4}-",
        r"[0-9a-f]+$",
        r"[0-9]+\.[0-9]+$|[0-9]{1,3}(?:[ .][0-9]{3})+$",
        r"[<{$%*\[]|(?i:none|null|true|false|xxx|your|example)",
        r"[+(0]",
        rf"(?i)(?:{'|'.join(WEBSITE_CUE_WORDS)}) at [^ ]+$|[^ ]+ at www\.",
    )
]
_CONTEXT_CHARS = 32


def find_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span], list[Span]]]:
    """For each text with matches, yield its row index, text, base spans and the candidates they do not already cover.

    No pattern crosses a line break, so lines are prefiltered natively in Arrow and only the matches reach Python.
    """
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    parent_rows = line_lists.value_parent_indices().to_numpy()
    sizes = pc.utf8_length(lines).to_numpy().astype(np.int64) + 1
    offsets = np.cumsum(sizes) - sizes
    offsets -= offsets[np.searchsorted(parent_rows, parent_rows)]
    prefilters = [
        _BASE_PREFILTER,
        *(generator.gate for generator in CANDIDATE_GENERATORS),
    ]
    line_indices = np.flatnonzero(
        pc.match_substring_regex(
            lines, "|".join(f"(?:{prefilter})" for prefilter in prefilters)
        )
    )
    lines, spans_by_row = lines.take(line_indices), {}
    for prefilter, generator in zip(
        prefilters, [None, *CANDIDATE_GENERATORS], strict=True
    ):
        mask = pc.match_substring_regex(lines, prefilter)
        for i, line in zip(
            line_indices[np.flatnonzero(mask)],
            lines.filter(mask).to_pylist(),
            strict=True,
        ):
            for start, end, kind in (
                _generate_candidates(generator, line)
                if generator
                else find_base_spans(line)
            ):
                base_spans, candidates = spans_by_row.setdefault(
                    int(parent_rows[i]), ([], [])
                )
                (candidates if generator else base_spans).append(
                    Span(int(offsets[i] + start), int(offsets[i] + end), kind)
                )
    for row, (base_spans, candidates) in spans_by_row.items():
        text = texts[row].as_py()
        covered = {i for span in base_spans for i in range(span.start, span.end)}
        uncovered_candidates = (
            span for span in set(candidates) if _extends_coverage(covered, span, text)
        )
        yield row, text, base_spans, sorted(uncovered_candidates)


def find_base_spans(text: str) -> list[Span]:
    """Return spans identified by format alone: per kind, the leftmost non-overlapping matches that pass validation."""
    spans, position = [], 0
    # An address may start in the middle of a character run only where the previous match ended.
    while match := _EMAIL.match(text, position) or _EMAIL_AT_RUN_START.search(
        text, position
    ):
        spans.append(Span(match.start(), position := match.end(), "email"))
    validators: list[tuple[str, re.Pattern, Callable[[str], bool]]] = [
        (
            "ip",
            _IP,
            lambda value: all(
                int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split(".")
            ),
        ),
        (
            "card",
            _CARD,
            lambda value: 12 <= len(_extract_digits(value)) <= 19
            and passes_luhn(_extract_digits(value)),
        ),
        ("phone", _PHONE, lambda value: 9 <= len(_extract_digits(value)) <= 15),
    ]
    for kind, pattern, is_valid in validators:
        spans += [
            Span(*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def features(text: str, span: Span) -> list[float]:
    """Build the feature vector for a candidate from its format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + 2]
    groups = re.findall(r"[^\W_]+", value) or [""]
    length = len(value)
    entropy = (
        -sum(count * log2(count / length) for count in Counter(value).values()) / length
    )
    return [
        *(span.kind == kind for kind in KINDS),
        *(
            length,
            len(_extract_digits(value)),
            entropy,
            _is_well_formed(value, span.kind),
        ),
        *(len(groups), len(groups[0]), len(groups[-1]), max(map(len, groups))),
        *(
            sum(map(predicate, value)) / length
            for predicate in (str.isdigit, str.isupper, str.islower)
        ),
        len(re.findall(r"[0-9]+|[a-z]+|[A-Z]+", value)) / length,
        *(value.count(char) for char in " -./:(@"),
        *(pattern.match(value) is not None for pattern in _FORMAT_PATTERNS),
        *(_distance_to_cue(cue, before) for cue in _CUE_PATTERNS),
        before.rstrip("\"' ").endswith(("=", ":")),
        before[-1:] in tuple("-./#:") and before[-2:-1].isalnum(),
        after[:1] in tuple("-./,:") and after[1:].isalnum(),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if it is valid."""
    return (
        int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4] if char != " "))
        % 97
    )


def _generate_candidates(generator: CandidateGenerator, line: str) -> list[Span]:
    return [
        Span(*match.span(match.lastindex or 0), generator.kind)
        for match in re.finditer(generator.pattern, line)
    ]


def _extends_coverage(covered: set[int], span: Span, text: str) -> bool:
    return any(
        text[i].isalnum() and i not in covered for i in range(span.start, span.end)
    )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _distance_to_cue(cue: re.Pattern, before: str) -> int:
    return min(
        (len(before) - match.end() for match in cue.finditer(before)),
        default=_CONTEXT_CHARS,
    )


def _is_well_formed(value: str, kind: str) -> bool:
    """Return whether a value passes the checksum or strict format validation for its kind."""
    match kind:
        case "card":
            return passes_luhn(_extract_digits(value))
        case "account":
            return iban_remainder(value) == 1
        case "national_id":
            return (
                re.fullmatch(
                    r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}", value
                )
                is not None
            )
        case "email":
            return (
                re.search(r"(?i)[\W](?:com|org|net|edu|gov|info|[a-z]{2})$", value[-5:])
                is not None
            )
        case "ip":
            try:
                return not ipaddress.IPv6Address(value).is_reserved
            except ValueError:
                return False
    return False
