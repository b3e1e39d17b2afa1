"""Format-preserving pseudonymization of PII, implemented as Spark SQL expressions.

A value that passes its format's validation is encoded as mixed-radix digits, permuted by a keyed
Feistel network and written back in its original layout. The pseudonym passes the same validation.
The mapping is deterministic across documents and runs, is collision-free, and needs no lookup
table or shuffle. As with any permutation, about one value per format maps to itself.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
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
    flatten,
    floor,
    format_string,
    inline,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    when,
    xxhash64,
    zip_with,
)

from holdshort.llm.columns import let
from holdshort.sources.small import create_local_df

FEISTEL_STEPS = 10

# The 73,049 days from 1900 to 2099 factor exactly into 17 * 4,297.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
YEAR = r"(?:19|20)\d\d"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"

# Date layouts and their regexes. An ambiguous value uses the first layout that parses it.
DATE_LAYOUTS = {
    "yyyy-MM-dd": rf"{YEAR}-\d\d-\d\d",
    "yyyy/MM/dd": rf"{YEAR}/\d\d/\d\d",
    "MM/dd/yyyy": rf"\d\d/\d\d/{YEAR}",
    "dd/MM/yyyy": rf"\d\d/\d\d/{YEAR}",
    "M/d/yyyy": rf"\d\d?/\d\d?/{YEAR}",
    "d/M/yyyy": rf"\d\d?/\d\d?/{YEAR}",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{YEAR}",
    "MMMM d, yyyy": rf"{MONTH} \d\d?, {YEAR}",
    "d MMMM yyyy": rf"\d\d? {MONTH} {YEAR}",
}

# Maps each IBAN length to the country codes that use it.
IBAN_COUNTRIES = {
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

# A grouped card number may adjoin other four-digit groups; match those unless they start a date.
DIGIT_GROUPS = r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![/-]\d\d[/-])){0,60}"
GROUP_CHARS, GROUPED_CARD_CHARS = 4, 19

# A match must not be part of a longer word or dotted number, but a time may follow a date.
VALUE_START = r"(?<![\p{L}\p{N}])(?<!\d\.)"
VALUE_END = r"(?:(?![\p{L}\p{N}]|\.\d)|(?=T\d\d:))"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format. ``pseudonym`` maps a match and a key to its replacement, or null if invalid.

    ``cut`` splits a match into parts when only validation can determine a value's boundaries.
    """

    kind: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]
    cut: Callable[[Column], Column] | None = None


def permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Apply a keyed bijection to an array whose entries are less than their ``radices``.

    The even and odd positions form the two Feistel halves. Each round adds to one half a keystream
    derived from the SHA-256 of the key and the other half, so subtraction inverts it.
    """

    def feistel_round(state: Column, round_number: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_symbol(digest: Column, symbol: Column, index: Column) -> Column:
            shifted = (
                symbol + pmod(xxhash64(digest, index), radices[index])
            ) % radices[index]
            return when(is_fixed(index), symbol).otherwise(shifted)

        fixed_half = F.filter(state, lambda _, index: is_fixed(index))
        message = concat(array(round_number), radices, fixed_half).cast("array<string>")
        return let(
            sha2(concat_ws(",", key, message), 256),
            lambda digest: transform(
                state, lambda x, index: shift_symbol(digest, x, index)
            ),
        )

    rounds = sequence(lit(1), lit(FEISTEL_STEPS))
    return aggregate(rounds, symbols.cast("array<long>"), feistel_round)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of the pattern with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern), replacements, lambda gap, new: concat_ws("", gap, new)
    )
    return concat_ws("", segments)


def _extract_digits(value: Column) -> Column:
    return _extract_matches(value, r"\d").cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _replace_matches(value, r"\d", digits.cast("array<string>"))


def _permute_digits(value: Column, key: Column) -> Column:
    """Permute the value's decimal digits as a single number, preserving other characters."""
    digits = _extract_digits(value)
    decimal_radices = array_repeat(lit(10), size(digits))
    return _replace_digits(
        value, let(decimal_radices, lambda radices: permute(digits, radices, key))
    )


def _luhn_remainder(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    terms = transform(reverse(_extract_digits(value)), luhn_term)
    return aggregate(terms, lit(0).cast("long"), lambda acc, term: acc + term) % 10


def _pseudonymize_card(value: Column, key: Column) -> Column:
    """Preserve the card network digit, permute the account and recompute the Luhn check digit."""
    network = substring(value, 1, 1)
    account = _permute_digits(
        substring(value, 2, F.length(value) - 2), concat(key, network)
    )

    def append_check_digit(payload: Column) -> Column:
        check_digit = (10 - _luhn_remainder(concat(payload, lit("0")))) % 10
        return concat(payload, check_digit.cast("string"))

    return when(
        _luhn_remainder(value) == 0, let(concat(network, account), append_check_digit)
    )


def _split_card_numbers(groups: Column) -> Column:
    """Split digit groups, left to right, into valid card numbers, other groups and separators."""

    def get_next_part(window: Column) -> Column:
        is_card = (F.length(window) == GROUPED_CARD_CHARS) & (
            _luhn_remainder(window) == 0
        )
        is_year_list = window.rlike(f"^{YEAR}(?:.{YEAR}){{3}}")
        return when(is_card & ~is_year_list, window).otherwise(
            substring(window, 1, GROUP_CHARS)
        )

    def consume_group(parts: Column, start: Column) -> Column:
        def append_part(part: Column) -> Column:
            return concat(
                parts, array(part, substring(groups, start + F.length(part), 1))
            )

        part = let(substring(groups, start, GROUPED_CARD_CHARS), get_next_part)
        is_consumed = F.length(concat_ws("", parts)) >= start
        return when(is_consumed, parts).otherwise(let(part, append_part))

    starts = sequence(lit(1), F.length(groups), lit(GROUP_CHARS + 1))
    return aggregate(starts, array().cast("array<string>"), consume_group)


def _iban_pattern() -> str:
    """Build the IBAN regex. Grouped IBANs end at their country's length to exclude trailing amounts."""

    def build_grouped_pattern(length: int, countries: str) -> str:
        full_groups, remainder = divmod(length - GROUP_CHARS, GROUP_CHARS)
        last_group = rf" [A-Z\d]{{{remainder}}}" if remainder else ""
        return rf"(?:{countries.replace(' ', '|')})\d\d(?: [A-Z\d]{{4}}){{{full_groups}}}{last_group}"

    by_country = "|".join(
        build_grouped_pattern(*entry) for entry in IBAN_COUNTRIES.items()
    )
    fallback = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{by_country}|{fallback})"


def _iban_remainder(account: Column, header: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    return aggregate(
        _extract_matches(concat(account, header), r"\w"), lit(0), update_remainder
    )


def _pseudonymize_iban(value: Column, key: Column) -> Column:
    """Preserve the country code and letters, permute the digits and recompute the check digits."""
    country = substring(value, 1, 2)
    account = substring(value, 5, F.length(value))

    def build_iban(new_account: Column) -> Column:
        check_digits = 98 - _iban_remainder(new_account, concat(country, lit("00")))
        return format_string("%s%02d%s", country, check_digits, new_account)

    is_valid = _iban_remainder(account, substring(value, 1, 4)) == 1
    return when(
        is_valid, let(_permute_digits(account, concat(key, country)), build_iban)
    )


def _pseudonymize_phone(prefix: str, value: Column, key: Column) -> Column:
    """Preserve the country code and permute the remaining digits."""
    national_number = _permute_digits(regexp_replace(value, prefix, ""), key)
    is_valid = size(_extract_digits(value)).between(8, 15)
    return when(is_valid, concat(regexp_extract(value, prefix, 0), national_number))


def _pseudonymize_ssn(value: Column, key: Column) -> Column:
    """Permute within the valid SSNs: no part is zero, and the area is neither 666 nor over 899."""
    area, group, serial = (split(value, "-")[part].cast("int") for part in range(3))
    ranks = array(area - when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + when(permuted[0] >= 665, 2).otherwise(1)
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(is_valid, let(permute(ranks, lit([898, 99, 9999]), key), format_ssn))


def _pseudonymize_ip_address(value: Column, key: Column) -> Column:
    octets = split(value, r"\.").cast("array<int>")
    new_octets = permute(octets, lit([256] * 4), key).cast("array<string>")
    return when(array_max(octets) < 256, concat_ws(".", new_octets))


def _pseudonymize_date(layout: str, value: Column, key: Column) -> Column:
    """Permute the day offset, so a date maps to the same pseudonym regardless of layout."""
    low_radix = DAY_RADICES[1]

    def permute_day(day: Column) -> Column:
        symbols = array(floor(day / low_radix), day % low_radix)
        permuted = permute(symbols, lit(list(DAY_RADICES)), key)
        new_day = let(permuted, lambda digits: digits[0] * low_radix + digits[1]).cast(
            "int"
        )
        return when(
            day.isNotNull(), date_format(date_add(lit(FIRST_DAY), new_day), layout)
        )

    return let(datediff(try_to_date(value, layout), lit(FIRST_DAY)), permute_day)


def _pseudonymize_email(value: Column, key: Column) -> Column:
    """Permute the local part's ASCII alphanumerics, preserving character classes and the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    alphanumeric = "[0-9A-Za-z]"

    def ascii_base(char: Column) -> Column:
        return (
            when(char >= "a", ord("a")).when(char >= "A", ord("A")).otherwise(ord("0"))
        )

    def permute_chars(chars: Column) -> Column:
        symbols = transform(chars, lambda char: F.ascii(char) - ascii_base(char))
        radices = transform(chars, lambda char: when(char >= "A", 26).otherwise(10))
        permuted = let(
            radices, lambda x: permute(symbols, x, concat(key, lower(domain)))
        )
        return zip_with(
            chars, permuted, lambda char, symbol: F.char(ascii_base(char) + symbol)
        )

    new_chars = let(_extract_matches(local_part, alphanumeric), permute_chars)
    return concat_ws("@", _replace_matches(local_part, alphanumeric, new_chars), domain)


# All quantifiers are bounded, so matching takes linear time. Earlier formats take precedence.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", _iban_pattern(), _pseudonymize_iban),
    PiiFormat("card", r"\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card),
    PiiFormat("card", DIGIT_GROUPS, _pseudonymize_card, _split_card_numbers),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    *(
        PiiFormat("date", pattern, partial(_pseudonymize_date, layout))
        for layout, pattern in DATE_LAYOUTS.items()
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}",
        partial(_pseudonymize_phone, r"^\+1"),
    ),
    PiiFormat(
        "phone",
        r"\+[2-9]\d(?:[ ()-]{0,2}\d){6,13}",
        partial(_pseudonymize_phone, r"^\+\d\d"),
    ),
)


def _matches_format(value: Column, fmt: PiiFormat) -> Column:
    return value.rlike(f"^(?:{fmt.pattern})$")


def _split_match(match: Column, formats: Sequence[PiiFormat]) -> Column:
    splits = (
        when(_matches_format(match, fmt), fmt.cut(match)) for fmt in formats if fmt.cut
    )
    return coalesce(*splits, array(match))


def _pseudonymize_value(
    value: Column, key: Column, formats: Sequence[PiiFormat]
) -> Column:
    """Return (kind, pseudonym) for the first format that accepts the value, or null if none does."""

    def try_format(fmt: PiiFormat) -> Column:
        def tag_with_kind(pseudonym: Column) -> Column:
            replacement = struct(
                lit(fmt.kind).alias("kind"), pseudonym.alias("pseudonym")
            )
            return when(pseudonym.isNotNull(), replacement)

        kind_key = concat(key, lit(fmt.kind))
        return when(
            _matches_format(value, fmt),
            let(fmt.pseudonym(value, kind_key), tag_with_kind),
        )

    return coalesce(*map(try_format, formats))


def pseudonymize(
    documents: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Replace PII in (doc_id, text) rows and return (doc_id, text, n_replaced, pseudonyms).

    ``pseudonyms`` lists the (kind, pseudonym) of each replacement in order of appearance. Other
    text is unchanged, including matches that fail validation, such as 31 February. Null text stays
    null. Each row is processed independently and in full, so ids may be null or duplicated.

    Anyone with the key can reverse the pseudonyms. It is passed as data to keep it out of logged plans.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    any_format = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    pattern = f"{VALUE_START}(?:{any_format}){VALUE_END}"
    text = col("text")

    def join_parts(parts: Column, replacements: Column) -> Column:
        new_parts = zip_with(
            parts, replacements, lambda old, new: coalesce(new["pseudonym"], old)
        )
        return concat_ws("", new_parts)

    def apply_replacements(values: Column, replacements: Column) -> Column:
        new_values = zip_with(values, replacements, join_parts)
        new_text = when(
            size(values) > 0, _replace_matches(text, pattern, new_values)
        ).otherwise(text)
        applied = array_compact(flatten(replacements))
        return struct(
            new_text.alias("text"),
            size(applied).cast("long").alias("n_replaced"),
            applied.alias("pseudonyms"),
        )

    def pseudonymize_parts(parts: Column) -> Column:
        return transform(
            parts, lambda part: _pseudonymize_value(part, col("key"), formats)
        )

    def build_result(values: Column) -> Column:
        return let(
            transform(values, pseudonymize_parts),
            lambda x: apply_replacements(values, x),
        )

    # Every format contains a digit or "@", and prefiltering on those is much cheaper than the full regex.
    matches = when(text.rlike("[0-9@]"), _extract_matches(text, pattern)).otherwise(
        array()
    )
    values = transform(matches, lambda match: _split_match(match, formats))
    digest = hashlib.sha256(key.encode()).hexdigest()
    key_subquery = create_local_df(
        documents.sparkSession, [(digest,)], "key string"
    ).scalar()
    keyed_df = documents.select("doc_id", "text", key_subquery.alias("key"))
    return keyed_df.select("doc_id", inline(transform(array(values), build_result)))
