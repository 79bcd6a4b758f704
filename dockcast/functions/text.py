"""Column expressions for parsing raw text: names, readings with units, CSV lines and JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    btrim,
    concat,
    contains,
    expr,
    from_json,
    json_array_length,
    length,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rint,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, StructType

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders for missing values in CSV exports.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_DECIMAL = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_CSV_FIELD = r',"((?:[^"]++|"")*+)"(?=,|\z)|,([^,]*+)'
_RECORD_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and no-break spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_station_name(name: Column | str) -> Column:
    """Trim and lowercase a station name for matching against manually maintained lists."""
    return lower(strip(name))


def extract_first_number(text: Column | str, signed: bool = True) -> Column:
    """Extract the first number from a reading such as ``-3 °F``; null for ``CALM`` or ``--``."""
    pattern = ("-?" if signed else "") + r"\d+(?:\.\d+)?"
    return regexp_substr(text, lit(pattern)).cast("double")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number; null if invalid. A bare cast would accept ``1d`` or ``Infinity``."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an integer such as ``3`` or ``3.0``; null if invalid, fractional or out of range."""
    as_double = text.try_cast("double")
    as_integer = when(
        (as_double == rint(as_double)) & (F.abs(as_double) < 2.0**53),
        as_double.try_cast(data_type),
    )
    return when(text.rlike(_DECIMAL), nvl(text.try_cast(data_type), as_integer))


def missing_to_null(text: Column) -> Column:
    """Replace empty strings and missing-value tokens such as ``NA`` with null."""
    # Unlike an IN list, this compiles to one short loop, which matters when it is used per column.
    return when(~array_contains(expr(f"array{MISSING_TOKENS}"), text), text)


def split_csv_line(line: Column | str) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    ``from_csv`` needs the field count in advance and does not reveal extra or missing fields.
    A line cannot contain a newline, so it is safe to use one as the intermediate delimiter.
    """
    delimited = regexp_replace(concat(lit(","), line), _CSV_FIELD, "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    return split(unquoted, "\n")


def split_csv_record(record: Column | str) -> Column:
    """Split a CSV record like ``split_csv_line``, allowing line breaks in quoted fields."""

    def unquote(field: Column) -> Column:
        content = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
        return when(field.like('"%"'), content).otherwise(field)

    raw_fields = regexp_extract_all(concat(lit(","), record), lit(_RECORD_FIELD))
    has_quotes = contains(record, lit('"'))
    return when(has_quotes, transform(raw_fields, unquote)).otherwise(
        split(record, ",")
    )


def parse_json_document(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON object with ``schema``, returning null unless the entire text is valid JSON.

    ``from_json`` ignores anything after the first value. The text is therefore wrapped in an object
    with a trailing sentinel field, which the parser reaches only if the input is not truncated.
    It is also wrapped in an array, since trailing content cannot be valid in both wrappers.
    """
    wrapped = concat(lit('{"document":'), text, lit(',"complete":true}'))
    wrapper_schema = StructType().add("document", schema).add("complete", BooleanType())
    parsed = array(from_json(wrapped, wrapper_schema, STRICT_JSON))
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return transform(
        parsed, lambda x: when(x["complete"] & is_single_value, x["document"])
    )[0]
