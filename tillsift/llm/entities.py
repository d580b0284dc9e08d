"""Detect personally identifiable information (PII) and credentials in text.

An *entity* is identified by its kind and canonical value, so differently formatted occurrences of
the same phone number or name are mentions of the same entity.
"""

import ipaddress
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillsift.llm.names import FAMILY, GIVEN_NAMES, SCRIPTS, TITLES, UNGENDERED


class Mention(NamedTuple):
    """A character span [start, stop) in a text and the entity it refers to."""

    start: int
    stop: int
    kind: str
    value: str


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum remainder, which is 0 for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(account: str) -> int:
    """Return the mod-97 checksum remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in account[4:] + account[:4])) % 97


def _keep_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _normalize_card(written: str) -> str | None:
    return None if luhn_remainder(digits := _keep_alphanumeric(written)) else digits


def _normalize_iban(written: str) -> str | None:
    return (
        account if iban_remainder(account := _keep_alphanumeric(written)) == 1 else None
    )


def _normalize_ipv4(written: str) -> str | None:
    octets = [int(octet) for octet in written.split(".")]
    return ".".join(map(str, octets)) if max(octets) <= 255 else None


def _normalize_ipv6(written: str) -> str | None:
    try:
        return ipaddress.IPv6Address(written).compressed
    except ValueError:
        return None


@dataclass(frozen=True)
class _RegexDetector:
    """Detects one entity kind using the `value` capture group of a regex.

    `canonical` normalizes the captured value, or returns None to reject a false positive.
    """

    kind: str
    pattern: str
    canonical: Callable[[str], str | None]

    def __call__(self, text: str) -> Iterator[Mention]:
        for match in regex.finditer(self.pattern, text):
            if value := self.canonical(match["value"]):
                yield Mention(*match.span("value"), self.kind, value)


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_TITLE_KINDS = {title: kind for kind, titles in TITLES.items() for title in titles}
_TITLE = _regex_alternation(_TITLE_KINDS)
_GIVEN = _regex_alternation(name.title() for name in GIVEN_NAMES if name.islower())
_CAPITALIZED = r"\p{Lu}(?:['’-]?\p{Lu})?\p{Ll}++(?:['’-]?\p{Lu}\p{Ll}++){0,2}\b"
_HANGUL_FAMILY = _regex_alternation(SCRIPTS["HANGUL"].names[FAMILY])
_HANGUL_GIVEN = _regex_alternation(SCRIPTS["HANGUL"].names[UNGENDERED])
_PERSON = regex.compile(
    rf"\b(?:(?P<title>{_TITLE})\.? ){{1,3}}"
    rf"(?:(?P<given>{_CAPITALIZED}) )?(?P<family>{_CAPITALIZED})"
    rf"|\b(?:(?P<given>{_GIVEN}) ){{1,3}}(?:\p{{Lu}}\. )?(?P<family>{_CAPITALIZED})"
    rf"|\b(?P<family>{_HANGUL_FAMILY})(?P<given>{_HANGUL_GIVEN}|[가-힣]{{2}}(?= 씨))"
)


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Find names by title or known given name, then all other occurrences of those names."""
    kind_by_name = {}
    for match in _PERSON.finditer(text):
        title_kind = next(
            (_TITLE_KINDS[title] for title in match.captures("title")), UNGENDERED
        )
        for part in ("given", "family"):
            for start, stop in match.spans(part):
                name = text[start:stop].lower()
                kind = FAMILY if part == "family" else GIVEN_NAMES.get(name, title_kind)
                yield Mention(start, stop, kind_by_name.setdefault(name, kind), name)
    if kind_by_name:
        for match in regex.finditer(
            rf"\b(?:{_CAPITALIZED}|\p{{Lu}}++\b|[가-힣]{{2}})", text
        ):
            if kind := kind_by_name.get(name := match[0].lower()):
                yield Mention(*match.span(), kind, name)


# Well-known access key prefixes, and assignments to common credential names.
_KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[pousr]_|xox[abp]-|sk-|[sr]k_live_)"
_ASSIGNMENT = (
    r"""(?i:password|passwd|pwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])"""
)

# Phone formats: North American, one-digit country code, two-digit country code, trunk prefix 0.
_PHONE_PATTERNS = (
    r"(?<![0-9])(?:\+?1[ .-]?)?\(?(?P<value>[0-9]{3}(?:\) ?|[.-])[0-9]{3}[ .-][0-9]{4})(?![0-9])",
    r"\+[17][ .-]?\(?(?P<value>[0-9](?:[ ().-]{0,2}[0-9]){9})(?![0-9])",
    r"\+[2-9][0-9][ .-]?\(?(?:0\)? ?)?(?P<value>[0-9](?:[ ().-]{0,2}[0-9]){6,11})(?![0-9])",
    r"(?<![0-9-])0(?P<value>[1-9][0-9]{0,2}-[0-9]{3,4}-[0-9]{4})(?!-?[0-9])",
)

# (prefilter, detector) pairs in order of precedence. A detector only runs on texts that match its
# cheap prefilter regex.
_DETECTORS: list[tuple[str, Callable[[str], Iterator[Mention]]]] = [
    (
        f"{_KEY_PREFIX}|{_ASSIGNMENT}",
        _RegexDetector(
            "secret",
            rf"\b{_KEY_PREFIX}(?P<value>[A-Za-z0-9_-]{{16,}})"
            rf"""|{_ASSIGNMENT}{_KEY_PREFIX}?(?P<value>[^\s"',;&]{{5,}}[^\s"',;&.)])""",
            str,
        ),
    ),
    (
        "@",
        _RegexDetector(
            "email",
            r"\b(?P<value>\w[\w.+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24})",
            str.lower,
        ),
    ),
    (
        "[A-Z]{2}[0-9]{2}",
        _RegexDetector(
            "iban",
            r"\b(?P<value>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _normalize_iban,
        ),
    ),
    (
        "[0-9]{4}",
        _RegexDetector(
            "card",
            r"(?<![0-9+]|[0-9]\.)(?P<value>[2-6][0-9]{3}(?:[0-9]{9,15}"
            r"|(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5}))(?![0-9])",
            _normalize_card,
        ),
    ),
    (
        "[0-9]{4}",
        _RegexDetector(
            "ssn",
            r"(?<![0-9-])(?P<value>[0-9]{3}-[0-9]{2}-[0-9]{4})(?!-?[0-9])",
            _keep_alphanumeric,
        ),
    ),
    (
        r"[0-9]\.[0-9]+\.[0-9]",
        _RegexDetector(
            "ipv4",
            r"(?<![0-9]\.?)(?P<value>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\.?[0-9])",
            _normalize_ipv4,
        ),
    ),
    (
        ":[0-9A-Fa-f]*:",
        _RegexDetector(
            "ipv6",
            r"(?<![\w:])(?P<value>[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7})(?!:?\w)",
            _normalize_ipv6,
        ),
    ),
    (
        r"\+[1-9]|[0-9]{4}",
        _RegexDetector("phone", "|".join(_PHONE_PATTERNS), _keep_alphanumeric),
    ),
    (rf"{_TITLE}\.? |{_GIVEN} |{_HANGUL_FAMILY}", _find_person_mentions),
]


def find_mentions(texts: pa.Array) -> list[list[Mention]]:
    """Return each text's mentions sorted by position, resolving overlaps by detector precedence."""
    prefilters = {pattern for pattern, _ in _DETECTORS}
    matching_rows = {
        pattern: pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
        for pattern in prefilters
    }
    detectors_by_row = {}
    for pattern, detect in _DETECTORS:
        for row in matching_rows[pattern].to_pylist():
            detectors_by_row.setdefault(row, []).append(detect)

    mentions = [[] for _ in range(len(texts))]
    for row, detectors in detectors_by_row.items():
        text = texts[row].as_py()
        covered = bytearray(len(text))
        for mention in (mention for detect in detectors for mention in detect(text)):
            if not any(covered[mention.start : mention.stop]):
                covered[mention.start : mention.stop] = b"\1" * (
                    mention.stop - mention.start
                )
                mentions[row].append(mention)
        mentions[row].sort()
    return mentions
