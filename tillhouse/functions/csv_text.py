"""Strict parsing of CSV lines and field values.

Spark's built-in CSV functions repair malformed quoting, and its casts accept whitespace, signs and exponents.
Feed records with these errors must be rejected instead, so these expressions validate the text first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully double-quoted, with inner quotes escaped by doubling, or has no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^,"]*+'
VALID_LINE_PATTERN = rf"\A(?:{FIELD_PATTERN})(?:,(?:{FIELD_PATTERN}))*+\z"

# Value formats used by the feeds.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
MONTH_FIRST_TIMESTAMP_PATTERN = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})((?: [0-9]{1,2}(?::[0-5][0-9]){1,2})?)\z"
TRUE_PATTERN = r"(?i)\A(1|t|true)\z"
FALSE = r"(?i)\A(0|f|false)\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed.

    A single trailing carriage return is stripped.
    """
    stripped_line = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), stripped_line), F.lit(f",({FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(stripped_line, ",")).when(
        stripped_line.rlike(VALID_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null if unquoted and '' if quoted."""
    inner_text = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def parse_as(value: Column, data_type: str) -> Column:
    """Parse `value` as the SQL type `data_type`, returning null for null or invalid input.

    Decimals are rounded half away from zero. Timestamps are month-first, and parsing as a date drops the time.
    """
    if data_type == "string":
        return value
    if data_type == "int":
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(data_type))
    if data_type.startswith("decimal"):
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast(data_type))
    if data_type == "boolean":
        return F.when(value.rlike(TRUE_PATTERN), True).when(value.rlike(FALSE), False)
    if data_type in ("timestamp_ntz", "date"):
        year_first_text = F.regexp_replace(
            value, MONTH_FIRST_TIMESTAMP_PATTERN, "$3-$1-$2$4"
        )
        return F.when(
            value.rlike(MONTH_FIRST_TIMESTAMP_PATTERN),
            year_first_text.try_cast("timestamp_ntz").cast(data_type),
        )
    raise ValueError(f"feeds have no text form for {data_type}")
