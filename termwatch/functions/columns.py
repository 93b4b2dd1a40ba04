"""Column helpers for predicates, conditional expressions and aliasing."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in `select`, `agg` or `struct`."""
    return [as_column(column).alias(name) for name, column in columns.items()]


def null_to_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def to_indicator(condition: ColumnOrName) -> Column:
    """Return 1 where the condition is true, otherwise 0."""
    return when(as_column(condition), 1).otherwise(0)


def any_null(columns: Iterable[ColumnOrName]) -> Column:
    return reduce(operator.or_, map(isnull, columns))


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    first, *rest = branches
    return reduce(lambda acc, branch: acc.when(*branch), rest, when(*first)).otherwise(
        default
    )


def map_labels(label: ColumnOrName, mapping: Mapping[str, Any]) -> Column:
    """Map each label to its value, returning null for unmapped labels."""
    return case_when((as_column(label) == key, value) for key, value in mapping.items())


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Explode each input row into one row per record. A record maps column names to columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))
