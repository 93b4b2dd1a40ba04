"""Strict parsing of CSV text into typed values.

Spark's built-in casts are too lenient for hand-edited files: they accept '7d' as a number, 'yes' as
true and '2025' as a date. These parsers return null for any cell that doesn't match the expected format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
)

# An RFC 4180 cell. The quantifiers are possessive, so matching takes linear time on lines of any length.
_CELL_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_UNQUOTED_RECORD_PATTERN = r'\A[^"\r\n]*+\z'
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}(?: 00:00:00)?\z"
_MAX_INT_DIGITS = 10


def split_file(content: Column) -> Column:
    """Split CSV content into records, allowing line breaks in quoted cells. A malformed line becomes its own record."""
    terminator = r"(?:\r\n?|\n|\z)"
    return regexp_extract_all(
        content,
        lit(
            rf"\G(?!\z)({_CELL_PATTERN}(?:,{_CELL_PATTERN})*+(?={terminator})|[^\r\n]*+){terminator}"
        ),
        1,
    )


def split_record(line: Column) -> Column:
    """Split a CSV record into an array of strings, or return null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        inner = cell.substr(lit(2), length(cell) - 2)
        return when(
            cell.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(cell)

    cells = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_CELL_PATTERN}),"), 1)
    fast_path = when(line.rlike(_UNQUOTED_RECORD_PATTERN), split(line, ","))
    return fast_path.when(line.rlike(_RECORD_PATTERN), transform(cells, unquote))


def parse_text(cell: Column) -> Column:
    """Return the text unchanged, or null for an empty cell."""
    return when(cell != "", cell)


def parse_number(cell: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    value = cell.try_cast("double")
    return when((F.abs(value) < float("inf")) & cell.rlike(_NUMBER_PATTERN), value)


def parse_int(cell: Column) -> Column:
    """Parse a 32-bit integer in decimal or scientific notation: '48.0' and '4.8e1' both yield 48."""
    value = cell.try_cast("double")
    # Precision loss can make a double look integral. Rule that out by allowing no more significant digits than an int.
    significant_digits = length(btrim(regexp_replace(cell, r"[eE].*|\D", ""), lit("0")))
    is_integer = (value == rint(value)) & (
        significant_digits <= when(value == 0, 0).otherwise(_MAX_INT_DIGITS)
    )
    return when(is_integer & cell.rlike(_NUMBER_PATTERN), value.try_cast("int"))


def parse_boolean(cell: Column) -> Column:
    """Parse 'true' or '1' as true and 'false' or '0' as false, case-insensitively."""
    lowercased = lower(cell)
    return when(lowercased.isin("true", "1"), True).when(
        lowercased.isin("false", "0"), False
    )


def parse_date(cell: Column) -> Column:
    """Parse a valid yyyy-MM-dd date, allowing the ' 00:00:00' suffix that spreadsheets append."""
    return when(cell.rlike(_DATE_PATTERN), substring(cell, 1, 10).try_cast("date"))


_PARSERS = {
    StringType(): parse_text,
    DoubleType(): parse_number,
    IntegerType(): parse_int,
    BooleanType(): parse_boolean,
    DateType(): parse_date,
}


def parse_cell(cell: Column, data_type: DataType) -> Column:
    return _PARSERS[data_type](cell)


def is_invalid_date(cell: Column) -> Column:
    """Return true if the cell is non-empty but cannot be parsed as a date."""
    return (cell != "") & parse_date(cell).isNull()
