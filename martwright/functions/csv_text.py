"""Expressions that split CSV text into fields and convert the fields to typed values.

Spark's CSV reader binds columns by position, repairs malformed quotes and silently turns invalid values into nulls.
Loads must report every validation error, and headers vary between files, so lines are read as text and parsed
here instead. Each conversion returns null for invalid input.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# A field is either fully quoted, with inner quotes escaped by doubling, or contains no quotes.
FIELD_PATTERN = r'"(?:[^"\r\n]++|"")*+"|[^,"\r\n]*+'

# Accepted value formats.
SIGNED_DIGITS_PATTERN = r"[+-]?[0-9]+"
INTEGER_PATTERN = SIGNED_DIGITS_PATTERN + r"(?:\.0+)?"
DECIMAL_PATTERN = SIGNED_DIGITS_PATTERN + r"(?:\.[0-9]+)?"
COMPACT_DATE_PATTERN = r"(?!0000)[0-9]{8}"
TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]" + TIME_OF_DAY_PATTERN + ")?"
)
UUID = r"\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}"


def is_non_blank(line: Column | str) -> Column:
    """Return whether the line contains any character other than a space."""
    return ltrim(line) != ""


def has_line_break(line: Column) -> Column:
    """Return whether the line contains a line feed or carriage return."""
    return line.contains("\n") | line.contains("\r")


def parse_header(header: Column | str) -> Column:
    """Split a header on commas and lowercase its ASCII letters, without trimming."""
    return split(translate(header, ascii_uppercase, ascii_lowercase), ",")


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; null if it has malformed quotes or a line break."""
    is_plain = ~(line.contains('"') | has_line_break(line))
    is_well_formed = line.rlike(rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(is_plain, split(line, ",")).when(is_well_formed, quoted_fields)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field from ``split_fields``; null if it is empty."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def matches_pattern(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches the pattern, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def to_integer(text: Column, sql_type: str) -> Column:
    """Parse an integer within the range of ``sql_type``. Values such as ``2.0`` are accepted."""
    return when(
        matches_pattern(text, INTEGER_PATTERN),
        substring_index(text, ".", 1).try_cast(sql_type),
    )


def to_money(text: Column, sql_type: str) -> Column:
    """Parse a plain decimal number that fits ``sql_type`` after rounding to cents."""
    return when(matches_pattern(text, DECIMAL_PATTERN), text.try_cast(sql_type))


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date in ``yyyyMMdd`` or ``yyyy-MM-dd`` format, the latter with an optional time of day."""
    hyphenated = regexp_replace(text, "([0-9]{4})([0-9]{2})", "$1-$2-")
    iso = when(matches_pattern(text, ISO_TIMESTAMP_PATTERN), text).when(
        matches_pattern(text, COMPACT_DATE_PATTERN), hyphenated
    )
    return iso.try_cast("timestamp_ntz")


def to_uuid(text: Column) -> Column:
    """Parse a UUID in 8-4-4-4-12 format and normalize it to lowercase."""
    return when(matches_pattern(text, UUID), lower(trim(text)))


def to_text(text: Column, max_length: int) -> Column:
    """Return the text unchanged, or null if it exceeds ``max_length`` code points."""
    return when(length(text) <= max_length, text)
