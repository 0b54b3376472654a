"""PII types with their regex patterns, validation and format-preserving pseudonymization."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from ipaddress import IPv6Address
from string import ascii_lowercase, digits
from typing import NamedTuple

from shopspan.llm.feistel import FeistelPermutation

# Non-ASCII code point ranges: Latin-1, Latin Extended-A, Greek and Cyrillic letters.
_SCRIPT_RANGES = (
    range(0xC0, 0x100),
    range(0x100, 0x180),
    range(0x386, 0x3CF),
    range(0x400, 0x460),
)
_LETTERS = ["".join(filter(str.isalpha, map(chr, script))) for script in _SCRIPT_RANGES]
# Only letters that round-trip through a distinct uppercase form can be permuted preserving case.
_LOWERCASE_LETTERS = [
    [c for c in letters if c.upper() != c == c.upper().lower()] for letters in _LETTERS
]
_CHAR_TO_ALPHABET = {
    c: alphabet
    for alphabet in (digits, ascii_lowercase, *_LOWERCASE_LETTERS)
    for c in alphabet
}
_HEX_CHAR_TO_ALPHABET = {
    c: alphabet for alphabet in (digits[1:], "abcdef") for c in alphabet
}
_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_digits(text: str, new_digits: str) -> str:
    remaining = iter(new_digits)
    return re.sub("[0-9]", lambda _: next(remaining), text)


def _permute_digits(
    number: str, prefix_length: int, permutation: FeistelPermutation, tweak: str
) -> str:
    """Permute a digit string, preserving its first ``prefix_length`` digits."""
    suffix = number[prefix_length:]
    return number[:prefix_length] + "".join(
        permutation.of_choices(suffix, [digits] * len(suffix), tweak)
    )


def luhn_check_digit(payload: str) -> str:
    weighted = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload)))
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    number = "".join(str(int(character, 36)) for character in f"{account}{country}00")
    return f"{98 - int(number) % 97:02}"


def _permute_chars(
    text: str,
    char_to_alphabet: Mapping[str, Sequence[str]],
    permutation: FeistelPermutation,
    tweak: str,
) -> str:
    """Permute characters within their alphabets, preserving case and any unmapped characters."""
    chars = [c for c in map(str.lower, text) if c in char_to_alphabet]
    permuted = iter(
        permutation.of_choices(chars, [char_to_alphabet[c] for c in chars], tweak)
    )

    def replace_char(character: str) -> str:
        if character.lower() not in char_to_alphabet:
            return character
        return next(permuted).upper() if character.isupper() else next(permuted)

    return "".join(map(replace_char, text))


def _pseudonymize_email(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Permute an email address, preserving script, case, digit positions and top-level domain."""
    address, tld = match[0].rsplit(".", 1)
    tweak = f"email {tld.lower()}"
    return f"{_permute_chars(address, _CHAR_TO_ALPHABET, permutation, tweak)}.{tld}"


def _pseudonymize_iban(match: re.Match, permutation: FeistelPermutation) -> str | None:
    country = match[0][:2]
    check_digits = match[0][2:4]
    account = match[0][4:]
    if check_digits != iban_check_digits(country, account.replace(" ", "")):
        return None
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), 0, permutation, country)
    )
    return country + iban_check_digits(country, account.replace(" ", "")) + account


def _pseudonymize_card(match: re.Match, permutation: FeistelPermutation) -> str | None:
    number = _extract_digits(match[0])
    if number[-1] != luhn_check_digit(number[:-1]):
        return None
    payload = _permute_digits(number[:-1], 1, permutation, f"card {number[0]}")
    return _replace_digits(match[0], payload + luhn_check_digit(payload))


def _pseudonymize_ipv4(match: re.Match, permutation: FeistelPermutation) -> str | None:
    octet_ranges = [_OCTETS_BY_LENGTH[len(octet)] for octet in match[0].split(".")]
    octets = [int(octet) for octet in match[0].split(".")]
    if not all(octet in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, permutation.of_choices(octets, octet_ranges, "ip")))


def _pseudonymize_ipv6(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Permute the nonzero hex digits, since forms of one address differ only in zeros and case."""
    try:
        IPv6Address(match[0])
    except ValueError:
        return None
    return (
        _permute_chars(match[0], _HEX_CHAR_TO_ALPHABET, permutation, "ip")
        if _extract_digits(match[0])
        else None
    )


def _pseudonymize_ssn(match: re.Match, permutation: FeistelPermutation) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(*permutation.of_choices(parts, _SSN_PARTS, "ssn"))


def _date_format_class(value: date) -> tuple[bool, ...]:
    """Return flags for a date's field widths and whether its day could be read as a month."""
    return value.month < 10, value.day < 10, value.day <= 12


def _pseudonymize_date(match: re.Match, permutation: FeistelPermutation) -> str | None:
    """Cycle-walk the permutation until it reaches a different date in the same format class."""
    try:
        original = permuted = date(
            int(match["year"]), int(match["month"]), int(match["day"])
        )
    except ValueError:
        return None
    while permuted == original or _date_format_class(permuted) != _date_format_class(
        original
    ):
        permuted = date.fromordinal(
            *permutation.of_choices([permuted.toordinal()], [_DATE_ORDINALS], "date")
        )
    fields = sorted(("year", "month", "day"), key=match.start)
    new_digits = "".join(
        str(getattr(permuted, field)).zfill(len(match[field])) for field in fields
    )
    return _replace_digits(match[0], new_digits)


def _pseudonymize_north_american_phone(
    match: re.Match, permutation: FeistelPermutation
) -> str | None:
    number = _extract_digits(match[0])
    return _replace_digits(
        match[0], _permute_digits(number, len(number) - 10, permutation, "phone 1")
    )


def _pseudonymize_international_phone(
    match: re.Match, permutation: FeistelPermutation
) -> str | None:
    number = _extract_digits(match[0])
    return _replace_digits(
        match[0], _permute_digits(number, 2, permutation, f"phone {number[:2]}")
    )


class PiiType(NamedTuple):
    """A PII type. ``pseudonym`` returns a same-length replacement, or None for an invalid match."""

    name: str
    pattern: re.Pattern
    pseudonym: Callable[[re.Match, FeistelPermutation], str | None]


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` so that it cannot match inside a word or a longer dotted number."""
    return re.compile(rf"(?<![\w+])(?<!\d\.)(?:{pattern})(?!\w|\.\d)", re.ASCII)


def _iban_pattern() -> str:
    """Build the IBAN regex, with exact lengths for known countries to exclude trailing tokens."""
    country_patterns = []
    for length, countries in _IBAN_COUNTRIES.items():
        groups, remainder = divmod(length - 4, 4)
        account = rf"(?: ?[A-Z\d]{{4}}){{{groups}}}" + (
            rf" ?[A-Z\d]{{{remainder}}}" if remainder else ""
        )
        country_patterns.append(rf"(?:{countries.replace(' ', '|')})\d\d{account}")
    fallback = r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?\d[A-Z\d]{0,2})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(country_patterns)}|{fallback})"


_LETTER = "A-Za-z" + "".join(_LETTERS)
_MAILBOX = f"[{_LETTER}0-9._%+-]"
_HOST = rf"(?:[{_LETTER}0-9-]{{1,63}}\.){{1,8}}[{_LETTER}]{{2,24}}(?![A-Za-z])"
_HEX = "[0-9A-Fa-f]"
_IPV6 = rf"(?<!{_HEX}{{4}}:){_HEX}{{4}}(?:::?{_HEX}{{1,4}}){{2,7}}(?!::?{_HEX})"
_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_ISO_DATE = rf"(?a)(?<![\w.]){_YEAR}-(?P<month>\d\d)-(?P<day>\d\d)(?!\d)"
# Dates with slashes or hyphens are parsed month-first, unless the first number exceeds 12.
_MONTH_FIRST_DATE = rf"{_MONTH}(?P<mark>[/-]){_DAY}(?P=mark){_YEAR}"
_DAY_FIRST_DATE = rf"(?P<day>1[3-9]|[23]\d)(?P<mark>[/-]){_MONTH}(?P=mark){_YEAR}"

# In priority order: when matches overlap, the earlier type takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        re.compile(f"(?<!{_MAILBOX}){_MAILBOX}{{1,256}}+@{_HOST}"),
        _pseudonymize_email,
    ),
    PiiType("iban", _compile_number_pattern(_iban_pattern()), _pseudonymize_iban),
    PiiType(
        "ip", _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiType("ip", _compile_number_pattern(_IPV6), _pseudonymize_ipv6),
    PiiType("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiType("date", re.compile(_ISO_DATE), _pseudonymize_date),
    PiiType(
        "date",
        _compile_number_pattern(rf"{_YEAR}(?P<mark>[./]){_MONTH}(?P=mark){_DAY}"),
        _pseudonymize_date,
    ),
    PiiType(
        "date",
        _compile_number_pattern(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiType("date", _compile_number_pattern(_MONTH_FIRST_DATE), _pseudonymize_date),
    PiiType("date", _compile_number_pattern(_DAY_FIRST_DATE), _pseudonymize_date),
    PiiType(
        "phone",
        _compile_number_pattern(
            r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}"
        ),
        _pseudonymize_north_american_phone,
    ),
    PiiType(
        "phone",
        _compile_number_pattern(r"\+[2-9](?:[ .()-]{0,2}\d){7,14}"),
        _pseudonymize_international_phone,
    ),
    PiiType(
        "card",
        _compile_number_pattern(
            r"[2-9]\d{3}([ -]?)(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{4,5})"
        ),
        _pseudonymize_card,
    ),
)


def _is_part_of_longer_number(match: re.Match) -> bool:
    """Check whether a hyphenated match is part of a longer hyphenated number.

    If the match has no hyphens, an adjacent hyphen is treated as punctuation.
    """
    before = match.string[max(match.start() - 2, 0) : match.start() + 1]
    after = match.string[match.end() - 1 : match.end() + 2]
    return "-" in match[0] and any(
        re.fullmatch("[0-9]-[0-9]", boundary) for boundary in (before, after)
    )


def _iter_replacements(
    kind: PiiType, text: str, permutation: FeistelPermutation
) -> Iterator[tuple[int, str]]:
    """Yield (start, pseudonym) for each valid match, even one starting inside an invalid match."""
    position = 0
    while match := kind.pattern.search(text, position):
        position = match.start() + 1
        if not _is_part_of_longer_number(match) and (
            pseudonym := kind.pseudonym(match, permutation)
        ):
            position = match.end()
            yield match.start(), pseudonym


def _apply_replacements(text: str, replacements: Iterable[tuple[int, str]]) -> str:
    parts, position = [], 0
    for start, replacement in sorted(replacements):
        parts += [text[position:start], replacement]
        position = start + len(replacement)
    return "".join(parts) + text[position:]


def pseudonymize_text(
    text: str, permutation: FeistelPermutation
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return ``text`` with valid PII values replaced, and their (kind, start, end) spans."""
    pseudonyms, spans, masked_text = [], [], text
    for kind in PII_TYPES:
        replacements = list(_iter_replacements(kind, masked_text, permutation))
        masked_text = _apply_replacements(
            masked_text, ((start, "\0" * len(value)) for start, value in replacements)
        )
        spans += [
            (kind.name, start, start + len(value)) for start, value in replacements
        ]
        pseudonyms += replacements
    return _apply_replacements(text, pseudonyms), sorted(
        spans, key=lambda span: span[1]
    )
