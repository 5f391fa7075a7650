"""PII formats: detection patterns, validation and format-preserving permutation."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import date

from meterlake.llm.feistel import Permutation

DIGITS = string.digits
LETTERS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# Hex and non-hex letters use separate alphabets so that hexadecimal tokens stay hexadecimal.
TOKEN_ALPHABETS = (
    DIGITS,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)

# Value ranges for one-, two- and three-digit IPv4 octets.
OCTETS = (range(10), range(10, 100), range(100, 256))

# Valid area, group and serial numbers for US Social Security numbers.
SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = (
    *("January", "February", "March", "April", "May", "June"),
    *("July", "August", "September", "October", "November", "December"),
)


@dataclass(frozen=True)
class PiiFormat:
    """A regex whose ``value`` group is treated as PII when ``permute`` returns a pseudonym."""

    kind: str
    pattern: re.Pattern
    permute: Callable[[re.Match, Permutation], str | None]

    def pseudonyms(
        self, text: str, permutation: Permutation
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (start, end, pseudonym) per valid match, even if it overlaps an invalid one."""
        position = 0
        while match := self.pattern.search(text, position):
            position = match.start() + 1
            if pseudonym := self.permute(match, permutation):
                yield *match.span("value"), pseudonym
                position = match.end()


def _permute_secret(match: re.Match, permutation: Permutation) -> str | None:
    token = match["value"]
    return (
        _permute_text(token, TOKEN_ALPHABETS, "secret", permutation)
        if _extract_digits(token)
        else None
    )


def _permute_email(match: re.Match, permutation: Permutation) -> str:
    """Permute an email address case-insensitively, preserving its casing and top-level domain."""
    prefix, _, tld = match["value"].rpartition(".")
    uppercase = "".join(LETTERS).upper()
    lowercased = "".join(char.lower() if char in uppercase else char for char in prefix)
    permuted = _permute_text(lowercased, (DIGITS, *LETTERS), "email", permutation)
    recased = (
        new.upper() if old in uppercase else new for old, new in zip(prefix, permuted)
    )
    return f"{''.join(recased)}.{tld}"


def _permute_iban(match: re.Match, permutation: Permutation) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    compact = match["value"].replace(" ", "")
    country, account = compact[:2], compact[4:]

    def compute_check_digits(account: str) -> str:
        number = "".join(str(int(char, 36)) for char in f"{account}{country}00")
        return f"{98 - int(number) % 97:02d}"

    if not 15 <= len(compact) <= 34 or compute_check_digits(account) != compact[2:4]:
        return None
    account = _permute_text(
        account, (DIGITS, string.ascii_uppercase), "iban", permutation
    )
    return _replace_fields(
        match["value"], r"\S", country + compute_check_digits(account) + account
    )


def _permute_card(match: re.Match, permutation: Permutation) -> str | None:
    """Permute a card number, keeping the first (network) digit and recomputing the Luhn digit."""
    digits = _extract_digits(match["value"])

    def compute_luhn_digit(payload: str) -> str:
        weighted = (
            int(digit) * (2 - index % 2) for index, digit in enumerate(payload[::-1])
        )
        return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)

    if compute_luhn_digit(digits[:-1]) != digits[-1]:
        return None
    payload = digits[0] + _permute_text(digits[1:-1], [DIGITS], "card", permutation)
    return _replace_fields(
        match["value"], "[0-9]", payload + compute_luhn_digit(payload)
    )


def _permute_ip_address(match: re.Match, permutation: Permutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    parts = match["value"].split(".")
    octets = [int(part) for part in parts]
    valid_ranges = [OCTETS[len(part) - 1] for part in parts]
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(map(str, permutation.symbols("ip_address", octets, valid_ranges)))


def _permute_ssn(match: re.Match, permutation: Permutation) -> str | None:
    fields = [int(field) for field in match["value"].split("-")]
    if not all(
        field in valid_values for field, valid_values in zip(fields, SSN_FIELDS)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *permutation.symbols("ssn", fields, SSN_FIELDS)
    )


def _permute_phone(match: re.Match, permutation: Permutation) -> str | None:
    """Permute the last ten digits, so a number maps consistently with or without a country code."""
    digits = _extract_digits(match["value"])
    if not 8 <= len(digits) <= 15:
        return None
    permuted = digits[:-10] + _permute_text(
        digits[-10:], [DIGITS], "phone", permutation
    )
    return _replace_fields(match["value"], "[0-9]", permuted)


def _permute_date(match: re.Match, permutation: Permutation) -> str | None:
    """Permute a date within 1900-2099, mapping it to the same date regardless of its format.

    Month names stay full or abbreviated as in the input; "May" is treated as a full name.
    """
    month = match["month"]
    month_names = MONTHS if month in MONTHS else [name[:3] for name in MONTHS]
    try:
        month_number = int(month) if month.isdigit() else month_names.index(month) + 1
        ordinal = date(int(match["year"]), month_number, int(match["day"])).toordinal()
    except ValueError:
        return None
    permuted = date.fromordinal(permutation.symbols("date", [ordinal], [DAYS])[0])
    is_padded = (
        len(match["day"] + month) == 4 if month.isdigit() else match["day"][0] == "0"
    )
    width = 2 if is_padded else 1
    fields = {
        "year": str(permuted.year),
        "month": (
            f"{permuted.month:0{width}d}"
            if month.isdigit()
            else month_names[permuted.month - 1]
        ),
        "day": f"{permuted.day:0{width}d}",
    }
    field_order = sorted(fields, key=match.start)
    return _replace_fields(
        match["value"], "[0-9A-Za-z]+", (fields[name] for name in field_order)
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_fields(template: str, field_pattern: str, values: Iterable[str]) -> str:
    """Replace each match of ``field_pattern`` in ``template`` with the next value."""
    values = iter(values)
    return re.sub(field_pattern, lambda _: next(values), template)


def _permute_text(
    text: str, alphabets: Iterable[str], domain: str, permutation: Permutation
) -> str:
    """Permute ``text`` as a single value, leaving characters outside ``alphabets`` unchanged."""
    char_alphabets = [
        next((alphabet for alphabet in alphabets if char in alphabet), char)
        for char in text
    ]
    return "".join(permutation.symbols(domain, text, char_alphabets))


def _compile_number_pattern(pattern: str) -> re.Pattern:
    """Compile ``pattern`` with lookarounds that prevent matches inside a word or longer number."""
    return re.compile(
        rf"(?<![A-Za-z\d+])(?<!\d[.-])(?P<value>{pattern})(?![.-]?\d)", re.ASCII
    )


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME = f"(?P<month>{'|'.join([*MONTHS, *(name[:3] for name in MONTHS)])})"
_DATES = (
    rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}",
    rf"{_DAY}\.{_MONTH}\.{_YEAR}",
    rf"{_MONTH}/{_DAY}/{_YEAR}",
    rf"{_DAY}/{_MONTH}/{_YEAR}",
    rf"{_DAY} {_MONTH_NAME} {_YEAR}",
    rf"{_MONTH_NAME} {_DAY},? {_YEAR}",
)
_SECRET_PATTERN = (
    r"(?i:token|secret|passw(?:or)?d|(?:api|access)[_-]?key)[\"']? {0,3}[:=] {0,3}[\"']?"
    r"(?P<value>[\w+/.-]{12,512})"
)
_EMAIL_PATTERN = (
    r"(?<![\w.%+-])(?P<value>[\w.%+-]{1,128}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})"
)

# Listed in priority order: when matches overlap, the earlier format takes precedence.
PII_FORMATS = (
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _permute_email),
    PiiFormat("secret", re.compile(_SECRET_PATTERN, re.ASCII), _permute_secret),
    PiiFormat(
        "iban",
        _compile_number_pattern(
            r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
        ),
        _permute_iban,
    ),
    PiiFormat(
        "iban",
        _compile_number_pattern(r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}\b"),
        _permute_iban,
    ),
    PiiFormat(
        "card",
        _compile_number_pattern(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _permute_card,
    ),
    PiiFormat(
        "ip_address",
        _compile_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _permute_ip_address,
    ),
    PiiFormat("ssn", _compile_number_pattern(r"\d{3}-\d\d-\d{4}"), _permute_ssn),
    *(
        PiiFormat("date", _compile_number_pattern(pattern), _permute_date)
        for pattern in _DATES
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(
            r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        ),
        _permute_phone,
    ),
    PiiFormat(
        "phone",
        _compile_number_pattern(r"\+\d(?:(?:[ .-]|[ .-]?\(|\)[ .-]?)?\d){7,14}"),
        _permute_phone,
    ),
)
PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))
