"""Strict parsing of CSV text into typed values. Malformed input yields null.

Spark's built-in CSV reader is too permissive for an all-or-nothing load: it skips blank lines, repairs
unescaped quotes, trims numbers and accepts partial timestamps.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, TimestampNTZType

from tillhouse.functions.money import money_to_decimal
from tillhouse.schemas import PRICE_TYPE

# Accepted formats. The quantifiers are possessive so that long fields need no backtracking stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_TIMESTAMP_PATTERN = (
    rf"\A({_DATE_PATTERN} {_TIME_PATTERN})(?: UTC|[+-][0-9]{{2}}:[0-9]{{2}})?\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR of a CRLF line ending. Slicing bytes avoids counting the line's characters."""
    stripped = substring(line.cast("binary"), lit(1), octet_length(line) - 1).cast(
        "string"
    )
    return when(line.endswith("\r"), stripped).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), quoted_fields
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. An empty field becomes null unless it is quoted."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )


def to_timestamp_ntz(text: Column) -> Column:
    """Parse `YYYY-MM-DD hh:mm:ss[.ffffff]`. A time zone suffix is allowed and ignored."""
    return regexp_extract(text, _TIMESTAMP_PATTERN, 1).try_cast(TimestampNTZType())


def to_uuid(text: Column) -> Column:
    """Validate a UUID in 8-4-4-4-12 hex format and normalize it to lowercase."""
    return when(text.rlike(_UUID_PATTERN), lower(text))


def to_declared_type(text: Column, field: StructField) -> Column:
    """Convert `text` to the type that `field` declares."""
    if isinstance(field.dataType, TimestampNTZType):
        return to_timestamp_ntz(text)
    if isinstance(field.dataType, IntegralType):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(field.dataType))
    if field.dataType == PRICE_TYPE:
        return money_to_decimal(text)
    if isinstance(field.dataType, StringType):
        return to_uuid(text) if field.metadata.get("format") == "uuid" else text
    raise ValueError(f"no CSV spelling is defined for {field.simpleString()}")
