"""Strict CSV parsing and type conversion.

Spark's CSV reader accepts padded numbers and short dates, and cannot report which record and
field are invalid. Rejecting bad files needs strict types and precise errors, so the text is
parsed here instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, LongType

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Possessive quantifiers make Java's regex engine loop instead of recurse, which avoids a stack
# overflow on long records.
_RECORD = r'(?:[^"\r\n]+|"[^"]*"?|\r(?!\n))++'
_FIELD = r'\G((?:[^",]+|"[^"]*")*+),'

# Required text format for each data type.
_TYPE_PATTERNS = {
    LongType: r"\A[+-]?[0-9]+\z",
    DecimalType: r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z",
    DateType: r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def split_records(content: Column) -> Column:
    """Split file content into records on LF or CRLF outside quotes, skipping empty lines."""
    without_bom = when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2)))
    return regexp_extract_all(without_bom.otherwise(content), lit(_RECORD), 0)


def count_quotes(text: Column) -> Column:
    """Count the double quotes in the text."""
    return regexp_count(text, lit('"'))


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Unbalanced quotes yield an empty array."""
    quoted_fields = regexp_extract_all(concat(record, lit(",")), lit(_FIELD), 1)
    return (
        when(~record.contains('"'), split(record, ","))
        .when(count_quotes(record) % 2 == 0, quoted_fields)
        .otherwise(array())
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones. Empty fields, quoted or not, become null."""
    inner = substr(field, lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(
            field.startswith('"') & field.endswith('"'),
            regexp_replace(inner, '""', '"'),
        )
        .otherwise(field)
    )


def matches_type_pattern(text: Column, data_type: DataType) -> Column:
    """Check whether the text matches the format for `data_type`, without checking its range."""
    return text.rlike(_TYPE_PATTERNS[type(data_type)])


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as a bigint, decimal or date, returning null if malformed or out of range."""
    return when(matches_type_pattern(text, data_type), text.try_cast(data_type))
