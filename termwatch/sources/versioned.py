"""A keyed Parquet table that supports inserts and upserts without rewriting existing data.

Each change is written to a new delta directory, such as `00000007-upsert`, that contains only the changed rows.
It is committed once Spark writes its success marker, so an interrupted job leaves the table unchanged and
rewriting the same version is idempotent. Every file is sorted by key, so a filter on the leading key column skips
nearly all of its pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    explode,
    left,
    lit,
    regexp_extract,
    substring_index,
)
from pyspark.sql.types import StructType

from termwatch.operators.dedupe import first_per_key
from termwatch.operators.joins import union_by_name
from termwatch.sources.files import Location
from termwatch.sources.schemas import create_empty_df
from termwatch.sources.scratch import materialize, scratch_scope

# Once a version spans more parts than this, the newer ones are compacted to keep reads cheap.
MAX_PARTS = 16
# Approximate limit on the key ranges pushed down per lookup, and the longest key prefix used to group them.
MAX_RANGES, _LONGEST_PREFIX = 64, 24

INSERT, UPSERT = "insert", "upsert"


class _DeltaPart(NamedTuple):
    """A delta directory containing the changes from versions `since..version`."""

    version: int
    kind: str
    since: int

    @classmethod
    def from_name(cls, name: str) -> _DeltaPart:
        version, kind, *since_suffix = name.split("-")
        return cls(
            int(version), kind, int(since_suffix[-1] if since_suffix else version)
        )

    @property
    def name(self) -> str:
        return f"{self.version:08d}-{self.kind}" + (
            f"-since-{self.since:08d}" if self.since < self.version else ""
        )


class VersionedTable:
    """A single-writer table with one row per non-null `key`.

    Rows are conformed to `schema` on write: extra columns are dropped and missing ones are filled with null.
    Old versions are never deleted and remain readable.
    """

    def __init__(
        self,
        folder: Location,
        schema: StructType,
        key: Sequence[str],
        max_parts: int = MAX_PARTS,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.key = list(key)
        self.max_parts = max_parts

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if nothing has been committed yet."""
        return next(
            (part.version for part in self._newest_first() if self._is_finished(part)),
            None,
        )

    def create(self, rows: DataFrame, version: int = 0) -> None:
        """Write the initial version of the table."""
        self._write(_DeltaPart(version, INSERT, version), rows)

    def insert_new(
        self, rows: DataFrame, version: int | None = None, within: Column | None = None
    ) -> DataFrame:
        """Insert the rows whose key is not in the table yet, and return the inserted rows.

        If `version` is omitted, the next version is written, unless there is nothing to insert. `within` is a
        pushdown predicate (see `read`) that all input rows must satisfy.
        """
        existing_df = self._rows(
            self._parts(as_of=None if version is None else version - 1), within
        )
        # Semi-joining first lets Spark broadcast a small batch instead of shuffling all existing keys.
        matched_df = existing_df.join(rows.select(*self.key), self.key, "left_semi")
        return self._change(
            version, INSERT, rows.join(matched_df, self.key, "left_anti")
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Replace rows with matching keys, insert the rest, and return the upserted rows."""
        return self._change(version, UPSERT, rows)

    def read(
        self,
        as_of: int | None = None,
        matching: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Read the table as of a version (the latest by default), optionally limited to the keys in `matching`.

        `within` is a key predicate that is pushed down to the scans, so a lookup need not read the full history.
        """
        return self._resolve(self._parts(as_of), matching, within)

    def key_ranges(self, rows: DataFrame) -> Column:
        """Build a range predicate on the leading key column that covers all of its values in `rows`.

        Values are grouped by the longest prefix that yields at most about `MAX_RANGES` ranges. An outlying old id
        therefore gets its own range instead of widening another range to span the full history.
        """
        key_col = col(self.key[0])
        key_str = col(self.key[0]).cast("string")
        keys_df = rows.select(key_col).dropna()
        by_length = keys_df.withColumn(
            "length", explode(lit(list(range(_LONGEST_PREFIX + 1))))
        ).groupBy("length")
        prefix_counts = by_length.agg(
            approx_count_distinct(left(key_str, "length"))
        ).collect()
        prefix_length = max(
            (length for length, count in prefix_counts if count <= MAX_RANGES),
            default=0,
        )
        ranges = (
            keys_df.groupBy(left(key_str, lit(prefix_length)))
            .agg(F.min(key_col), F.max(key_col))
            .collect()
        )
        return reduce(
            or_, (key_col.between(low, high) for _, low, high in ranges), lit(False)
        )

    def inserted_after(self, version: int) -> DataFrame:
        """Return the rows added by `insert_new` after the given version."""
        parts = (
            part
            for part in self._newest_first()
            if part.kind == INSERT and part.since == part.version > version
        )
        return self._resolve(list(filter(self._is_finished, parts)))

    def _rows(
        self, parts: Sequence[_DeltaPart], within: Column | None = None
    ) -> DataFrame:
        """Read all parts in one scan, including superseded rows, with `_version` parsed from the directory name."""
        paths = [(self.folder / part.name).path for part in parts]
        if not paths:
            return create_empty_df(self.folder.spark, self.schema)
        version = regexp_extract(
            substring_index("_metadata.file_path", "/", -2), r"\d+", 0
        ).cast("int")
        df = (
            self.folder.spark.read.schema(self.schema)
            .parquet(*paths)
            .withColumn("_version", version)
        )
        return df if within is None else df.filter(within)

    def _resolve(
        self,
        parts: Sequence[_DeltaPart],
        matching: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Return the latest row per key, using at most one join regardless of the number of parts."""
        has_updates = any(part.kind == UPSERT for part in parts[1:])
        if matching is None and has_updates:
            # The oldest part usually holds most of the data, so it is only anti-joined against the newer keys.
            delta_df = self._rows(parts[1:], within)
            unchanged_df = self._rows(parts[:1], within).join(
                delta_df.select(*self.key), self.key, "left_anti"
            )
            df = union_by_name(
                [unchanged_df, delta_df if len(parts) == 2 else self._newest(delta_df)]
            )
        else:
            df = self._rows(parts, within)
            df = (
                df
                if matching is None
                else df.join(matching.select(*self.key), self.key, "left_semi")
            )
            df = self._newest(df) if has_updates else df
        return df.select(*self.schema.names)

    def _newest(self, rows: DataFrame) -> DataFrame:
        return first_per_key(rows, self.key, desc("_version"))

    def _newest_first(self) -> list[_DeltaPart]:
        parts = map(_DeltaPart.from_name, self.folder.names_matching("[0-9]*-*"))
        return sorted(parts, key=lambda part: (-part.version, part.since))

    def _is_finished(self, part: _DeltaPart) -> bool:
        return (self.folder / part.name).is_finished()

    def _parts(self, as_of: int | None) -> list[_DeltaPart]:
        """Return the minimal list of committed parts that make up a version, oldest first."""
        parts: list[_DeltaPart] = []
        for part in self._newest_first():
            if (as_of is None or part.version <= as_of) and self._is_finished(part):
                parts.insert(0, part)
                as_of = part.since - 1
        return parts

    def _write(self, part: _DeltaPart, rows: DataFrame) -> DataFrame:
        return (self.folder / part.name).write_parquet(
            rows.to(self.schema).sortWithinPartitions(*self.key)
        )

    def _change(self, version: int | None, kind: str, rows: DataFrame) -> DataFrame:
        if version is None:
            with scratch_scope():
                rows = materialize(rows.to(self.schema))
                if rows.isEmpty():
                    return create_empty_df(self.folder.spark, self.schema)
                return self._change((self.version or 0) + 1, kind, rows)
        # Compact only earlier versions, because a retry may still overwrite this one.
        earlier_parts = self._parts(as_of=version - 1)
        if len(earlier_parts) > self.max_parts:
            self._combine(earlier_parts)
        return self._write(_DeltaPart(version, kind, version), rows)

    def _combine(self, parts: list[_DeltaPart]) -> None:
        """Compact the newer parts into one, starting at the first that is no larger than all later parts combined.

        Small changes therefore never trigger a rewrite of a large table.
        """
        sizes = [(self.folder / part.name).size() for part in parts]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(parts) - 2,
        )
        to_compact = parts[start:]
        kind = INSERT if all(part.kind == INSERT for part in to_compact) else UPSERT
        self._write(
            _DeltaPart(to_compact[-1].version, kind, to_compact[0].since),
            self._resolve(to_compact),
        )
