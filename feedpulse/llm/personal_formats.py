"""PII formats: detection patterns, validation and format-preserving pseudonymisation.

Each format's handler takes the matched text and a ``move`` function that permutes an integer range.
It returns a valid value of the same type, length and layout, or None if the input is invalid. If
the match extends past the end of the value, the result replaces only the start of the match.
"""

import math
import re
import string
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

PermuteFn = Callable[..., int]

_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
# Country codes grouped by IBAN length.
_IBAN_COUNTRIES = {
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
_IBAN_LENGTHS = {
    code: length for length, codes in _IBAN_COUNTRIES.items() for code in codes.split()
}
# Lists the one- and two-digit country calling codes. All others have three digits.
_CALLING_CODE = re.compile(
    "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|..."
)
_CHARACTERS_PER_BLOCK = 256
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_PARTS = (
    [*range(1, 666), *range(667, 900)],
    range(1, 100),
    range(1, 10_000),
)
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_ALPHABETS = (
    string.digits,
    "abcdef",
    "ABCDEF",
    "ghijklmnopqrstuvwxyz",
    "GHIJKLMNOPQRSTUVWXYZ",
)


def _pseudonymise_card(text: str, move: PermuteFn) -> str | None:
    """Pseudonymise a card number, keeping the network digit and recomputing the Luhn check digit."""
    digits = _extract_digits(text)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_characters(digits[1:-1], move)
    return _fill_layout(text, payload + _luhn_check_digit(payload))


def _pseudonymise_iban(text: str, move: PermuteFn) -> str | None:
    """Pseudonymise an IBAN, keeping the country code and recomputing the mod-97 check digits."""
    expected_length = _IBAN_LENGTHS.get(text[:2], len(text))
    while " " in text and len(text.replace(" ", "")) > expected_length:
        text = text.rpartition(" ")[0]
    iban = text.replace(" ", "")
    if iban[2:4] != _iban_check_digits(iban[:2], iban[4:]):
        return None
    account = _permute_characters(iban[4:], move)
    return _fill_layout(
        text, iban[:2] + _iban_check_digits(iban[:2], account) + account
    )


def _pseudonymise_ssn(text: str, move: PermuteFn) -> str | None:
    parts = _permute_mixed_radix(
        [int(part) for part in text.split("-")], _SOCIAL_SECURITY_PARTS, move
    )
    return parts and "{:03}-{:02}-{:04}".format(*parts)


def _pseudonymise_ip_address(text: str, move: PermuteFn) -> str | None:
    parts = text.split(".")
    octets = _permute_mixed_radix(
        [*map(int, parts)], [_OCTETS_BY_LENGTH[len(part)] for part in parts], move
    )
    return octets and ".".join(map(str, octets))


def _pseudonymise_phone(text: str, move: PermuteFn) -> str | None:
    """Pseudonymise a phone number, keeping the calling code so all its formats get the same digits."""
    digits = _extract_digits(text)
    if not 8 <= len(digits) <= 15:
        return None
    calling_code = _CALLING_CODE.match(digits)[0] if text.startswith("+") else ""
    return _fill_layout(
        text, calling_code + _permute_characters(digits[len(calling_code) :], move)
    )


def _pseudonymise_date(text: str, move: PermuteFn) -> str | None:
    """Pseudonymise a date from 1900 to 2099, consistently across date formats.

    Slash-separated dates are parsed month-first unless the first field exceeds 12. The new date has
    the same shape, so it needs the same number of digits and parses in the same field order.
    """
    separator = text.strip(string.digits)[0]
    parts = text.split(separator)
    field_order = (
        ("year", "month", "day") if separator == "-" else ("day", "month", "year")
    )
    if separator == "/" and int(parts[0]) <= 12:
        field_order = ("month", "day", "year")
    try:
        original = date(**dict(zip(field_order, map(int, parts), strict=True)))
    except ValueError:
        return None
    permuted = [original.toordinal()]
    while permuted := _permute_mixed_radix(
        permuted, [range(_FIRST_DAY, _LAST_DAY + 1)], move
    ):
        if _get_date_shape(
            candidate := date.fromordinal(permuted[0])
        ) == _get_date_shape(original):
            field_values = (str(getattr(candidate, name)) for name in field_order)
            return separator.join(map(str.zfill, field_values, map(len, parts)))
    return None


def _get_date_shape(value: date) -> tuple[bool, bool, bool]:
    return value.month > 9, value.day > 9, value.day > 12


def _pseudonymise_email(text: str, move: PermuteFn) -> str:
    """Pseudonymise an email address, keeping the top-level domain."""
    rest, _, tld = text.rpartition(".")
    return f"{_permute_characters(rest, move)}.{tld}"


def _pseudonymise_secret(text: str, move: PermuteFn) -> str:
    """Pseudonymise a secret, keeping its issuer prefix or variable name. Hex values remain hex."""
    prefix = re.match(r"(?s).*[:=\s\"']|AKIA|gh[opsu]_|sk-|", text)[0]
    return prefix + _permute_characters(text[len(prefix) :], move, _HEX_ALPHABETS)


# If several formats match at the same position, the first one listed takes precedence.
PII_FORMATS: dict[str, tuple[str, Callable[[str, PermuteFn], str | None]]] = {
    "email": (
        r"(?<![\w.+-])[\w.+-]++@(?:[\w-]++\.)+[A-Za-z]{2,}+",
        _pseudonymise_email,
    ),
    "secret": (
        r"[A-Za-z0-9]++(?i:(?<=key)|(?<=token)|(?<=secret)|(?<=password))[\"']? ?[:=] ?[\"']?"
        r"(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+"
        r"|AKIA[A-Z0-9]{16}|(?:gh[opsu]_|sk-)[A-Za-z0-9]{20,}+"
        r"|(?=[0-9]*+[A-Fa-f])(?=[A-Fa-f]*+[0-9])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+)",
        _pseudonymise_secret,
    ),
    "iban": (
        r"[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymise_iban,
    ),
    "card": (
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymise_card,
    ),
    "social_security": (r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymise_ssn),
    "ip_address": (
        r"(?<![0-9]\.)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymise_ip_address,
    ),
    "date": (
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}\.){2}[0-9]{4}|(?:[0-9]{1,2}/){2}[0-9]{4}",
        _pseudonymise_date,
    ),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[0-9](?:[ .-]?\(?[0-9]\)?){7,14}",
        _pseudonymise_phone,
    ),
}
# A match must not be adjacent to an ASCII letter or digit, except that a time may follow a date.
CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:{})(?=T[0-9]{{2}}:|[^A-Za-z0-9]|\Z)".format(
        "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items())
    )
)
# Every candidate contains a match for this pattern, which is much faster to search for.
PREFILTER_PATTERN = re.compile("[0-9@_-]|AKIA")


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _fill_layout(layout: str, characters: Iterable[str]) -> str:
    replacements = iter(characters)
    return "".join(next(replacements) if char.isalnum() else char for char in layout)


def _luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_mixed_radix(
    parts: Sequence, domains: Sequence[Sequence], move: PermuteFn
) -> list | None:
    """Encode ``parts`` as a mixed-radix integer, permute it, and decode the result."""
    number = 0
    for part, domain in zip(parts, domains, strict=True):
        if part not in domain:
            return None
        number = number * len(domain) + domain.index(part)
    number = move(number, math.prod(map(len, domains)))
    permuted = []
    for domain in reversed(domains):
        number, index = divmod(number, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(
    text: str, move: PermuteFn, alphabets: Sequence[str] = _ALPHABETS
) -> str:
    """Apply ``move`` to ``text`` block by block, keeping each character within its alphabet."""
    permuted = []
    num_blocks = -(-len(text) // _CHARACTERS_PER_BLOCK)
    for block in range(num_blocks):
        chunk = text[
            block * len(text) // num_blocks : (block + 1) * len(text) // num_blocks
        ]
        domains = [_get_alphabet(char, alphabets) for char in chunk]
        permuted += _permute_mixed_radix(chunk, domains, partial(move, block=block))
    return "".join(permuted)


def _get_alphabet(char: str, alphabets: Sequence[str]) -> str:
    """Return the alphabet that ``char`` belongs to.

    For non-ASCII input, this is every character of the same Unicode category within the same
    aligned range of 128 code points.
    """
    if char.isascii():
        return next((alphabet for alphabet in alphabets if char in alphabet), char)
    range_start = ord(char) & ~0x7F
    category = unicodedata.category(char)
    candidates = map(chr, range(range_start, range_start + 0x80))
    return "".join(
        other for other in candidates if unicodedata.category(other) == category
    )
