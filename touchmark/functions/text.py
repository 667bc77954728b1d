"""Strict parsing of strings into typed values, and CSV record splitting.

Spark's casts are lenient: they read ``2024`` as a date, drop a time part and accept ``NaN``. Each
parser here first validates the whole string against the expected format, and returns null on a mismatch.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchmark.params import DATE_PATTERN


class FieldType(str, Enum):
    """Supported data types for fields in a text file."""

    BIT = "bit"
    INTEGER = "integer"
    DOUBLE = "double"
    DATE = "date"
    DATETIME = "datetime"
    TEXT = "text"


# Spark type and format regex for each field type that requires validation. Year 0 is invalid.
_TYPE_PARSE_RULES = {
    FieldType.INTEGER: ("bigint", " *+[+-]?[0-9]++ *+"),
    FieldType.DOUBLE: (
        "double",
        r" *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+",
    ),
    FieldType.DATE: ("date", "(?!0000)" + DATE_PATTERN),
    FieldType.DATETIME: (
        "timestamp_ntz",
        "(?!0000)" + DATE_PATTERN + r" [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}(\.[0-9]{1,6})?",
    ),
}

# Matches a comma and the following field. Possessive quantifiers keep matching linear in the record length.
_CSV_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def requires_validation(field_type: FieldType) -> bool:
    """Return whether parsing can reject a value of this type."""
    return field_type in _TYPE_PARSE_RULES


def parse_text(text: Column, field_type: FieldType) -> Column:
    """Parse a string as ``field_type``. Empty or malformed values become null; TEXT is returned unchanged."""
    if field_type is FieldType.TEXT:
        return text
    if field_type is FieldType.BIT:
        return F.when(text != "", F.lower(text).isin("1", "true"))
    spark_type, pattern = _TYPE_PARSE_RULES[field_type]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(spark_type))


def is_invalid_value(text: Column, field_type: FieldType) -> Column:
    """Check whether a string is non-null and non-empty but cannot be parsed as ``field_type``."""
    return text.isNotNull() & (text != "") & parse_text(text, field_type).isNull()


def split_csv_record(record: Column) -> Column:
    """Split a CSV record into fields, preserving quotes. Commas inside quoted fields are not delimiters.

    Unlike ``from_csv``, this distinguishes empty fields from missing ones and keeps any extra fields.
    """
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def unquote_csv_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes. Backslashes are treated literally."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
