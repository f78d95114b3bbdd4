"""Format-preserving pseudonymization of personal identifiers, dates and addresses.

A value that passes format validation is encoded as digits, permuted with a secret key
(:mod:`triplake.llm.feistel`) and written back in its original format, with recomputed check digits.
Equal values therefore map to equal pseudonyms in every document, regardless of spacing, and
distinct values never collide. No lookup table or shuffle is needed.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    least,
    left,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from triplake.llm import corpus
from triplake.llm.expressions import let
from triplake.llm.feistel import permute

Permutation = Callable[[Column, Column], Column]

_FIRST_DAY = "1900-01-01"
# Encodes the 73,049 days from _FIRST_DAY through 2099 as two mixed-radix digits.
_DAY_RADICES = (17, 4297)
_MAILBOX_ALPHABETS = (
    string.ascii_lowercase,
    string.digits,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)


class PiiFormat(NamedTuple):
    """A PII type, its regex and its pseudonym function, which returns null for invalid values."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Permutation], Column]


def pseudonymize(
    docs: DataFrame, secret: str, restore: bool = False, day_first: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, pseudonymized ``text`` and the replacements made.

    ``pseudonyms`` lists the ``kind`` and ``value`` of each replacement, and ``n_replaced`` counts
    them. Matches that fail validation are left unchanged, and text length is preserved. Null text
    becomes an empty string, and duplicate rows produce identical output. ``restore`` reverses the
    mapping, given the same secret. ``day_first`` parses ``03/04/2020`` as 3 April; without it,
    ``29/02/1984`` is invalid and left unchanged.

    The query plan contains a digest of the secret, so protect event logs like the secret itself.
    """
    if not secret:
        raise ValueError("the secret must not be empty")
    pseudonymize_slash_date = partial(
        _pseudonymize_date, "dd/MM/yyyy" if day_first else "MM/dd/yyyy"
    )
    formats = (
        *FORMATS,
        PiiFormat("date", rf"\d\d/\d\d/{_YEAR}(?!\d)", pseudonymize_slash_date),
    )

    def build_replacement(value: Column) -> Column:
        branches = []
        for kind, pattern, pseudonym_fn in formats:
            key = lit(hashlib.sha256(f"{kind}:{secret}".encode()).hexdigest())
            pseudonym = pseudonym_fn(value, partial(permute, key=key, inverse=restore))
            replacement = struct(lit(kind).alias("kind"), pseudonym.alias("value"))
            branches.append(when(value.rlike(f"^(?:{pattern})$"), replacement))
        return coalesce(*branches)

    pii_pattern = rf"(?<!\w)(?:{'|'.join(fmt.pattern for fmt in formats)})"
    text = col("text")
    # Every format contains a digit or an at sign, so prefilter on those with a much cheaper regex.
    candidates = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pii_pattern), 0)
    )
    matches_df = (
        docs.select(corpus.doc_id(), corpus.text())
        .withColumn("old", coalesce(candidates, array()))
        .withColumn("new", transform("old", build_replacement))
    )
    replacements = zip_with("new", "old", lambda new, old: coalesce(new["value"], old))
    new_text = when(
        F.size("old") > 0, _interleave(split(text, pii_pattern), replacements)
    )
    pseudonyms = F.filter("new", lambda new: new["value"].isNotNull())
    return matches_df.select(
        "doc_id",
        new_text.otherwise(text).alias("text"),
        F.size(pseudonyms).cast("long").alias("n_replaced"),
        pseudonyms.alias("pseudonyms"),
    )


def _pseudonymize_email(value: Column, permuted: Permutation) -> Column:
    """Permute the mailbox's Latin letters and digits, preserving case, punctuation and domain."""
    chars = split(substring_index(value, "@", 1), "")

    def get_alphabet(char: Column) -> Column:
        branches = (
            when(lit(alphabet).contains(lower(char)), alphabet)
            for alphabet in _MAILBOX_ALPHABETS
        )
        letters = coalesce(*branches, char)
        return when(char == lower(char), letters).otherwise(upper(letters))

    def permute_mailbox(alphabets: Column) -> Column:
        digits = zip_with(
            chars, alphabets, lambda char, alphabet: position(char, alphabet) - 1
        )
        new_digits = permuted(
            digits, transform(alphabets, lambda alphabet: length(alphabet))
        )
        new_chars = zip_with(
            new_digits, alphabets, lambda n, alphabet: substr(alphabet, n + 1, lit(1))
        )
        return array_join(new_chars, "")

    mailbox = let(transform(chars, get_alphabet), permute_mailbox)
    return concat(mailbox, lit("@"), substring_index(value, "@", -1))


def _pseudonymize_card(value: Column, permuted: Permutation) -> Column:
    """Map a Luhn-valid card number to another, preserving the first digit (the card network)."""

    def append_check_digit(payload: Column) -> Column:
        terms = transform(
            split(reverse(payload), "").cast("array<int>"),
            lambda d, index: when(index % 2 == 1, d)
            .when(d < 5, 2 * d)
            .otherwise(2 * d - 9),
        )
        total = aggregate(terms, lit(0), lambda acc, term: acc + term)
        return concat(payload, pmod(-total, lit(10)))

    digits = _extract_digits(value)
    payload = left(digits, length(digits) - 1)
    new_digits = let(_permute_digits(payload, permuted, keep=1), append_check_digit)
    return when(
        append_check_digit(payload) == digits, _replace_digits(new_digits, value)
    )


def _pseudonymize_iban(value: Column, permuted: Permutation) -> Column:
    """Map a mod-97-valid IBAN to another, preserving the country code and bank code letters."""

    def with_check_digits(iban: Column) -> Column:
        country = left(iban, lit(2))
        account = substr(iban, lit(5))
        rearranged = split(concat(replace(account, lit(" ")), country, lit("00")), "")
        remainder = aggregate(
            transform(rearranged, lambda char: conv(char, 36, 10).cast("int")),
            lit(0),
            lambda acc, number: (acc * when(number < 10, 10).otherwise(100) + number)
            % 97,
        )
        return format_string("%s%02d%s", country, 98 - remainder, account)

    pseudonym = let(
        _replace_digits(
            _permute_digits(_extract_digits(value), permuted, keep=2), value
        ),
        with_check_digits,
    )
    return when(with_check_digits(value) == value, pseudonym)


def _pseudonymize_ssn(value: Column, permuted: Permutation) -> Column:
    """Map a valid SSN to another: area 001 to 899 except 666, with non-zero group and serial."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    digits = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        new_area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    return when(is_valid, let(permuted(digits, lit([898, 99, 9999])), format_ssn))


def _pseudonymize_north_american_phone(value: Column, permuted: Permutation) -> Column:
    """Pseudonymize a number with a ``+1`` prefix, or an area code and exchange of at least 200."""
    digits = _extract_digits(value)
    area, exchange, line = (
        substring(digits, start, size).cast("int")
        for start, size in ((-10, 3), (-7, 3), (-4, 4))
    )
    offsets = [when(code < 200, 0).otherwise(200) for code in (area, exchange)]
    radices = [when(code < 200, 200).otherwise(800) for code in (area, exchange)]

    def format_phone(parts: Column) -> Column:
        country = left(digits, length(digits) - 10)
        codes = (parts[0] + offsets[0], parts[1] + offsets[1], parts[2])
        return format_string("%s%03d%03d%04d", country, *codes)

    encoded = array(area - offsets[0], exchange - offsets[1], line)
    new_digits = let(permuted(encoded, array(*radices, lit(10_000))), format_phone)
    return when(
        value.startswith("+") | (least(area, exchange) >= 200),
        _replace_digits(new_digits, value),
    )


def _pseudonymize_international_phone(value: Column, permuted: Permutation) -> Column:
    """Pseudonymize a phone number of 8 to 15 digits, preserving the first two."""
    pseudonym = _replace_digits(
        _permute_digits(_extract_digits(value), permuted, keep=2), value
    )
    return when(length(_extract_digits(value)).between(8, 15), pseudonym)


def _pseudonymize_ipv4(value: Column, permuted: Permutation) -> Column:
    """Permute four valid octets (0 to 255, no leading zeros), preserving their digit counts."""
    octets = split(value, r"\.").cast("array<int>")
    is_valid = (array_max(octets) <= 255) & ~value.rlike(r"\b0[0-9]")
    offsets = transform(
        octets, lambda n: when(n < 10, 0).when(n < 100, 10).otherwise(100)
    )
    radices = transform(
        octets, lambda n: when(n < 10, 10).when(n < 100, 90).otherwise(156)
    )
    new_digits = permuted(
        zip_with(octets, offsets, lambda n, offset: n - offset), radices
    )
    new_octets = zip_with(
        new_digits, offsets, lambda n, offset: (n + offset).cast("string")
    )
    return when(is_valid, array_join(new_octets, "."))


def _pseudonymize_date(layout: str, value: Column, permuted: Permutation) -> Column:
    """Map a valid date from 1900 to 2099 to another in the same range."""
    epoch, (high_radix, low_radix) = lit(_FIRST_DAY).cast("date"), _DAY_RADICES
    days = datediff(try_to_date(value, layout), epoch)

    def format_date(digits: Column) -> Column:
        return date_format(
            date_add(epoch, (digits[0] * low_radix + digits[1]).cast("int")), layout
        )

    new_digits = permuted(
        array(floor(days / low_radix), days % low_radix), lit([high_radix, low_radix])
    )
    return when(days.isNotNull(), let(new_digits, format_date))


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _permute_digits(digits: Column, permuted: Permutation, keep: int) -> Column:
    """Permute a digit string, preserving the first ``keep`` digits."""
    suffix = regexp_extract_all(substr(digits, lit(keep + 1)), lit("."), 0)
    new_suffix = permuted(suffix, array_repeat(lit(10), F.size(suffix))).cast(
        "array<string>"
    )
    return concat(left(digits, lit(keep)), array_join(new_suffix, ""))


def _replace_digits(digits: Column, template: Column) -> Column:
    """Replace the digits in ``template`` with ``digits``, preserving all other characters."""
    return _interleave(split(template, "[0-9]"), split(digits, ""))


def _interleave(parts: Column, replacements: Column) -> Column:
    return array_join(
        zip_with(parts, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


_YEAR = r"(?:19|20)\d\d"
_MONTH = "[ADFJMNOS][a-z]{2}"

# If several patterns match at the same position, the first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        r"(?<!\p{L})[\p{L}\w][\p{L}\w.%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{0,2}\d)?\b",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "date", rf"{_YEAR}-\d\d-\d\d(?!\d)", partial(_pseudonymize_date, "yyyy-MM-dd")
    ),
    PiiFormat(
        "date", rf"{_YEAR}/\d\d/\d\d(?!\d)", partial(_pseudonymize_date, "yyyy/MM/dd")
    ),
    PiiFormat(
        "date",
        rf"\d\d {_MONTH} {_YEAR}(?!\d)",
        partial(_pseudonymize_date, "dd MMM yyyy"),
    ),
    PiiFormat(
        "date",
        rf"\d\d-{_MONTH}-{_YEAR}(?!\d)",
        partial(_pseudonymize_date, "dd-MMM-yyyy"),
    ),
    PiiFormat(
        "date",
        rf"{_MONTH} \d\d, {_YEAR}(?!\d)",
        partial(_pseudonymize_date, "MMM dd, yyyy"),
    ),
    PiiFormat(
        "date", rf"\d\d\.\d\d\.{_YEAR}(?!\d)", partial(_pseudonymize_date, "dd.MM.yyyy")
    ),
    PiiFormat(
        "ipv4", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _pseudonymize_ipv4
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}\b", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1\d{10}|(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})\b",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d\b",
        _pseudonymize_international_phone,
    ),
    PiiFormat(
        "card",
        r"[2-9]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})\b",
        _pseudonymize_card,
    ),
)
