"""Generate keyed surrogates that preserve an entity's kind, gender, script and format.

A surrogate depends only on the secret key, the entity and the attempt number. Later attempts produce
values longer than the original, so retries terminate even if a format has too few possible values.
"""

import hashlib
import hmac
import ipaddress
import string
from collections.abc import Sequence
from functools import lru_cache
from itertools import count

from tillsift.llm.entities import iban_remainder, luhn_remainder
from tillsift.llm.names import FAMILY, FEMALE, MALE, SCRIPTS, UNGENDERED, script_name

# Number of attempts that draw from the name lists, and that preserve the original length.
_NAME_LIST_ATTEMPTS = 3
_EXACT_ATTEMPTS = 15

_NAME_KINDS = (FEMALE, MALE, UNGENDERED, FAMILY)
_GROUPED_NUMBER_KINDS = ("phone", "card", "ssn", "iban")
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(10, 100), 3: range(100, 224)}


class _KeyedRandom:
    """Deterministic random generator seeded by a key and context, unpredictable without the key."""

    def __init__(self, key: bytes, *context: object):
        self._seed = hmac.digest(key, "\0".join(map(str, context)).encode(), "sha256")
        self._throws = count()

    def pick(self, options: Sequence):
        hasher = hashlib.blake2b(
            str(next(self._throws)).encode(), key=self._seed, digest_size=8
        )
        return options[int.from_bytes(hasher.digest(), "big") % len(options)]

    def like(self, template: str) -> str:
        """Randomize the digits and letters of `template`, preserving character type, script and case."""
        is_hex = set(template) <= set(string.hexdigits) and not template.isalpha()
        return "".join(
            self.pick(_get_replacement_chars(character, is_hex))
            for character in template
        )


@lru_cache(4096)
def _get_replacement_chars(character: str, is_hex: bool) -> str:
    if character in string.digits:
        return string.digits
    if not character.isalpha():
        return character
    script = script_name(character)
    if script in SCRIPTS:
        letters = (
            "abcdef" if is_hex else SCRIPTS[script].consonants + SCRIPTS[script].vowels
        )
        return letters.upper() if character.isupper() else letters
    nearby_chars = map(chr, range(ord(character) & ~0xFF, (ord(character) | 0xFF) + 1))
    return "".join(
        candidate
        for candidate in nearby_chars
        if candidate.isalpha()
        and candidate.isupper() == character.isupper()
        and script_name(candidate) == script
    )


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Generate a surrogate of the same kind as `value`, in canonical form."""
    rng = _KeyedRandom(key, kind, value, attempt)
    padding = "0" * max(attempt + 1 - _EXACT_ATTEMPTS, 0)
    match kind:
        case "email":
            mailbox, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            # Addresses that share a domain get the same surrogate domain.
            return f"{rng.like(mailbox + padding)}@{_KeyedRandom(key, domain).like(host)}.{tld}"
        case "phone" | "ssn":
            return rng.pick("2345678") + rng.like(value[1:] + padding)
        case "card":
            network_and_account = value[:2] + rng.like(value[2:-1] + padding)
            return network_and_account + str(
                -luhn_remainder(network_and_account + "0") % 10
            )
        case "iban":
            country = value[:2]
            account = rng.like(value[4:] + padding)
            return (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02}{account}"
            )
        case "ipv4" if not padding:
            lengths = [len(octet) for octet in value.split(".")]
            lengths = (
                lengths
                if attempt < _NAME_LIST_ATTEMPTS
                else [rng.pick((2, 3)) for _ in lengths]
            )
            return ".".join(
                str(rng.pick(_OCTETS_BY_LENGTH[length])) for length in lengths
            )
        case "ipv4" | "ipv6":
            documentation_prefix = ipaddress.IPv6Address("2001:db8::")
            return (documentation_prefix + rng.pick(range(2**62))).compressed
        case "secret":
            return rng.like(value + padding)
    return _generate_name(rng, kind, value, attempt)


def _generate_name(rng: _KeyedRandom, kind: str, name: str, attempt: int) -> str:
    script = SCRIPTS.get(script_name(name[0]))
    if script is None:
        return rng.like(name + name[0] * (attempt // _NAME_LIST_ATTEMPTS))
    matched_suffixes = [
        suffix
        for suffix in script.gendered_endings
        if kind == FAMILY and name.endswith(suffix)
    ]
    if attempt < _NAME_LIST_ATTEMPTS and not matched_suffixes:
        return rng.pick(script.names[kind])
    letter_groups = [
        letters for letters in (script.consonants, script.vowels) if letters
    ]
    n_syllables = len(letter_groups) + attempt // (2 * _NAME_LIST_ATTEMPTS)
    stem = "".join(rng.pick(letters) for letters in letter_groups * n_syllables)
    if matched_suffixes:
        return stem + rng.pick(script.consonants) + matched_suffixes[0]
    return stem + rng.pick(script.endings[kind])


def match_original_format(original: str, kind: str, value: str) -> str:
    """Format a canonical value with the separators and letter case of the original mention."""
    if kind in _GROUPED_NUMBER_KINDS:
        value_chars = iter(value)
        formatted = "".join(
            next(value_chars) if char.isalnum() else char for char in original
        )
        return formatted + "".join(value_chars)
    if kind != "secret" and original.isupper():
        return value.upper()
    return value.title() if kind in _NAME_KINDS else value
