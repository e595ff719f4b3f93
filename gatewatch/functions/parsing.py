"""Strict string parsers for numbers, boolean flags, dates and times of day.

Spark's casts are more permissive than the feeds allow: they accept ``1f`` and ``NaN`` as numbers
and ``1234`` as a year. Each parser therefore validates against a regex first and casts only the
values that match. Invalid input becomes null; nothing here raises.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    lower,
    lpad,
    make_dt_interval,
    octet_length,
    regexp_replace,
    right,
    rint,
    split,
    substr,
    substring_index,
    transform,
    try_add,
    try_multiply,
    upper,
    when,
    zeroifnull,
)

WHITESPACE = " \t\r\n"

# Accepted boolean strings for flag columns (case-insensitive).
TRUE_STRINGS = ("y", "yes", "true", "t")
FALSE_STRINGS = ("n", "no", "false", "f")


def _full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, allowing surrounding whitespace."""
    return rf"\A[ \t\r\n]*+(?:{pattern})[ \t\r\n]*+\z"


_NUMBER_PATTERN = _full_match_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")

# Groups 1-3: YYYY-MM-DD. Groups 4-6: M/D/YYYY. Group 7: the time of day with its separator.
_DATE_PATTERN = r"(?:(?!0000)(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(?!0000)(\d{4}))"
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)?"
_TIMESTAMP_PATTERN = _full_match_pattern(
    rf"{_DATE_PATTERN}(?:([ T]\d\d:\d\d(?::\d\d)?){_ZONE_OFFSET_PATTERN})?"
)
_FRACTIONAL_TIMESTAMP_PATTERN = _full_match_pattern(
    rf"{_DATE_PATTERN}(?:([ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?){_ZONE_OFFSET_PATTERN})?"
)
_ISO_TIMESTAMP_REPLACEMENT = "$1$6-$2$4-$3$5$7"
# Fast path for the most common format, which needs no rewriting.
_ISO_DATE_PATTERN = r"\A[12]\d{3}-\d\d-\d\d\z"

# Hand-entered and spreadsheet timestamps. Groups 1-3: year, month, day. Groups 4-6: month,
# day, year. Groups 7-9: day, month name, year. Group 10: the time of day. Group 11: A or P.
_MONTH_ABBREVIATIONS = "jan feb mar apr may jun jul aug sep oct nov dec".split()
_MONTH_NAME_PATTERN = rf"(?:{'|'.join(_MONTH_ABBREVIATIONS)})[a-z]{{0,6}}"
_LENIENT_TIMESTAMP_PATTERN = "(?i)" + _full_match_pattern(
    r"(?:([1-9]\d{3})[-/.](\d\d?)[-/.](\d\d?)"
    rf"|(\d\d?|{_MONTH_NAME_PATTERN})[-/ ](\d\d?),?[-/ ]([1-9]\d{{3}}|\d\d)"
    rf"|(\d\d?)[- ]({_MONTH_NAME_PATTERN})[- ]([1-9]\d{{3}}|\d\d))"
    rf"(?:(?:T|,? ++)(\d\d?:\d\d(?::\d\d(?:\.\d++)?)?)\h*+(?:([AP])M *+)?{_ZONE_OFFSET_PATTERN})?"
)
# The spreadsheet export format, which can be parsed by splitting on its delimiters.
_SPREADSHEET_TIMESTAMP_PATTERN = (
    r"\A\d\d?+/\d\d?+/[1-9]\d{3}(?:\z| \d\d?:\d\d(?::\d\d)?(?: [AP]M)?\z)"
)
# Matches the start of every timestamp format above.
_DATE_PREFIX_PATTERN = r"\A[ \t\r\n]*+\w{1,9}+[-/. ]\w{1,9}+,?[-/. ]\d"

# Minimum percentage of a column's rows, including empty ones, that must parse to infer a type.
TYPE_INFERENCE_THRESHOLD_PERCENT = 80


def _may_be_numeric(text: Column) -> Column:
    """Rule out words without a regex: whitespace, signs and digits all sort before a colon."""
    return text < ":"


def strip(text: Column) -> Column:
    """Trim spaces, tabs and line breaks; Spark's plain ``trim`` removes spaces only."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Return whether the string is empty or whitespace. The first check avoids most trims."""
    return (text < "!") & (strip(text) == "")


def matches_any_word(text: Column, words: tuple[str, ...]) -> Column:
    """Return whether the trimmed string is one of ``words``, ignoring case."""
    return text.rlike("(?i)" + _full_match_pattern("|".join(words)))


def as_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent."""
    value = text.try_cast("double")
    return when(
        _may_be_numeric(text) & text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf),
        value,
    )


def as_whole_number(text: Column) -> Column:
    """Parse an integer, treating ``101``, ``0101`` and ``101.0`` as the same value.

    Only scientific notation is cast via double; plain integers keep full precision.
    """
    value = text.try_cast("double")
    integer_part = substring_index(text, ".", 1)
    return when(
        text.rlike(_full_match_pattern(r"[+-]?\d++(?:\.0*+)?")),
        integer_part.try_cast("bigint"),
    ).when(
        text.rlike(_NUMBER_PATTERN) & (value == rint(value)), value.try_cast("bigint")
    )


def as_amount(text: Column, words_count: Column | bool = True) -> Column:
    """Parse a flag or count: numbers keep their value, truthy strings are 1 and the rest are 0.

    Where ``words_count`` is false, the column is treated as numeric and truthy strings are also 0.
    """
    true_value = lit(words_count).cast("double")
    # Fast path: nearly all flags use one of a few literals, which need no regex.
    return (
        when(text.isin("N", "0", "NO", "FALSE"), 0.0)
        .when(text == "1", 1.0)
        .when(
            text.isin("Y", "YES", "TRUE") | matches_any_word(text, TRUE_STRINGS),
            true_value,
        )
        .otherwise(zeroifnull(as_number(text)))
    )


def as_wall_clock(text: Column, fractional_seconds: bool = False) -> Column:
    """Parse a date with an optional time as ``timestamp_ntz``, ignoring any UTC offset."""
    pattern = (
        _FRACTIONAL_TIMESTAMP_PATTERN if fractional_seconds else _TIMESTAMP_PATTERN
    )
    iso_text = regexp_replace(text, pattern, _ISO_TIMESTAMP_REPLACEMENT)
    validated = when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(pattern), iso_text
    )
    may_be_timestamp = (octet_length(text) >= len("M/D/YYYY")) & _may_be_numeric(text)
    return when(may_be_timestamp, validated).try_cast("timestamp_ntz")


def parse_timestamp_lenient(text: Column) -> Column:
    """Like :func:`as_wall_clock`, but also ``3/4/2025 8:05 PM``, ``2025/3/4`` or ``4-Mar-25``.

    Of two numbers before a year the first is the month, and a year of two digits is after 1999.
    """
    parts = split(
        regexp_replace(
            text, _LENIENT_TIMESTAMP_PATTERN, "20$1$6$9,$2$4$8,$3$5$7,$10,$11"
        ),
        ",",
    )
    # The transform evaluates the regex once for all parts. It also makes Spark codegen emit small
    # methods for a projection with timestamps, instead of one too large for the JVM to compile.
    lenient_timestamp = when(
        text.rlike(_LENIENT_TIMESTAMP_PATTERN),
        transform(array(parts), _timestamp_from_match)[0],
    )
    return when(
        text.rlike(_SPREADSHEET_TIMESTAMP_PATTERN), _parse_spreadsheet_timestamp(text)
    ).otherwise(
        coalesce(as_wall_clock(text, fractional_seconds=True), lenient_timestamp)
    )


def _timestamp_from_match(parts: Column) -> Column:
    year, month, day, time_of_day, am_pm = (parts[index] for index in range(5))
    month_from_name = array_position(
        lit(_MONTH_ABBREVIATIONS), lower(month.substr(1, 3))
    )
    date = concat_ws(
        "-", year.substr(-4, 4), coalesce(month.try_cast("int"), month_from_name), day
    )
    return _timestamp_from_parts(date, time_of_day, upper(am_pm))


def _parse_spreadsheet_timestamp(text: Column) -> Column:
    def split_part(value: Column, delimiter: str, position: int) -> Column:
        return substring_index(
            substring_index(value, delimiter, position), delimiter, -1
        )

    year = substring_index(text, "/", -1).substr(1, 4)
    date = concat_ws("-", year, substring_index(text, "/", 1), split_part(text, "/", 2))
    time_of_day = when(text.contains(" "), split_part(text, " ", 2))
    am_pm = when(text.endswith("AM"), "A").when(text.endswith("PM"), "P").otherwise("")
    return _timestamp_from_parts(date, time_of_day, am_pm)


def _timestamp_from_parts(date: Column, time_of_day: Column, am_pm: Column) -> Column:
    """Build a timestamp from ``Y-M-D``, an optional time, and ``A`` or ``P`` for 12-hour times."""
    timestamp = concat_ws(" ", date, time_of_day).try_cast("timestamp_ntz")
    hour = substring_index(time_of_day, ":", 1).try_cast("int")
    hour_shift = when((am_pm == "P") & (hour < 12), 12).when(
        (am_pm == "A") & (hour == 12), -12
    )
    return timestamp + make_dt_interval(hours=hour_shift.otherwise(0))


def utc_offset_minutes(text: Column) -> Column:
    """Extract a timestamp's trailing UTC offset in minutes: 0 for ``Z``, null if absent."""
    suffix = right(strip(text), lit(6))
    abs_minutes = suffix.substr(2, 2).try_cast("int") * 60 + suffix.substr(
        5, 2
    ).try_cast("int")
    return when(suffix.endswith("Z"), 0).when(
        suffix.rlike(r"[+-]\d\d:\d\d"),
        when(suffix.startswith("-"), -abs_minutes).otherwise(abs_minutes),
    )


def as_clock_minutes(text: Column) -> Column:
    """Parse ``930``, ``0930`` or ``09:30`` as minutes since midnight, with no range check."""

    def to_minutes(hour: Column, minute: Column) -> Column:
        hour_minutes = try_multiply(hour.try_cast("bigint"), lit(60))
        return try_add(hour_minutes, minute.try_cast("bigint"))

    trimmed = strip(text)
    padded = lpad(trimmed, greatest(length(trimmed), lit(4)), "0")
    return when(
        trimmed.rlike(r"\A\d++\z"),
        to_minutes(padded.substr(1, 2), substr(padded, lit(3))),
    ).when(
        trimmed.rlike(r"\A\d++:\d++\z"),
        to_minutes(substring_index(trimmed, ":", 1), substring_index(trimmed, ":", -1)),
    )


def to_type_representative(text: Column) -> Column:
    """Map a string to a representative that parses as the same types (number, integer, timestamp).

    Short strings and timestamps are unchanged, as they are cheaper to count than to parse. IDs,
    amounts and free text can have high cardinality, so they collapse to one value per type.
    """
    return (
        when(
            text.isNull()
            | (octet_length(text) <= 4)
            | text.rlike(_DATE_PREFIX_PATTERN),
            text,
        )
        .when(_may_be_numeric(text) & as_whole_number(text).isNotNull(), "0")
        .when(as_number(text).isNotNull(), "0.5")
        .otherwise("text")
    )


def infer_column_type(
    row_count: Column, number_count: Column, timestamp_count: Column
) -> Column:
    """Infer ``number``, ``timestamp`` or ``text`` from how many rows parse as each type."""

    def meets_threshold(parsed_count: Column) -> Column:
        return (parsed_count > 0) & (
            parsed_count * 100 >= row_count * TYPE_INFERENCE_THRESHOLD_PERCENT
        )

    return (
        when(meets_threshold(number_count), "number")
        .when(meets_threshold(timestamp_count), "timestamp")
        .otherwise("text")
    )
