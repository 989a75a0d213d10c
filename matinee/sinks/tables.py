"""Merge-on-read Parquet tables with idempotent appends and upserts.

Each write adds one directory (a part), which is committed by its success marker. Write cost is
therefore proportional to the incoming data, failed writes are invisible, and nothing is
overwritten in place. Reads merge the parts. A write may carry a ``load`` ID: retrying the latest
load is then a no-op, so a redelivered micro-batch is safe. A table supports one writer at a time.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matinee import filesystem
from matinee.operators.joins import semi_join
from matinee.operators.sieve import BLOOM_FILTER_BYTES, KeyBloomFilter
from matinee.runtime import empty_dataframe
from matinee.sizes import can_broadcast, estimate_size_bytes, coalesce_if_tiny

# Compaction threshold: this many parts of similar age are merged into one to keep reads fast.
FOLD_AT = 16
# Sequence column that orders rows by when they were written.
_TURN = "_turn"


@dataclass(frozen=True)
class _Part:
    """One directory of a table, covering all writes from ``since`` through ``version``."""

    version: int
    since: int
    attempt: str
    load: str

    @classmethod
    def parse(cls, name: str) -> "_Part":
        version, since, attempt, load = name.removeprefix("part=").split("_", 3)
        return cls(int(version), int(since), attempt, load)

    @property
    def name(self) -> str:
        return f"part={self.version:010d}_{self.since:010d}_{self.attempt}_{self.load}"

    @property
    def span(self) -> int:
        return self.version - self.since


class _Table(ABC):
    """Base class that manages parts; subclasses define how rows are merged in ``_combine``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self._written_here: set[_Part] = set()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one just before the load with ID ``before``."""
        return self._read_parts(self._current_before(before))

    def rows_for(
        self, keys_df: DataFrame, key: str, before: str | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but filter to rows whose ``key`` is in ``keys_df`` before merging."""
        if not (parts := self._current_before(before)):
            return empty_dataframe(self.spark, self.schema)
        return self._combine(
            semi_join(coalesce_if_tiny(self._scan(parts)), keys_df, key)
        )

    def replace(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Overwrite the table's contents with ``rows``."""
        return self._commit(rows, load, replace=True)

    def seed(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it has never been written to."""
        if not self._parts():
            self._commit(rows, None)

    @abstractmethod
    def _combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple writes, whose order is given by ``_TURN``."""

    @cached_property
    def _key_columns(self) -> list[Column]:
        """The key columns, tagged with ``key`` metadata that is stored in the file schema."""
        return [F.col(key).alias(key, metadata={"key": True}) for key in self.keys]

    def _parts(self) -> list[_Part]:
        return [
            _Part.parse(name)
            for name in filesystem.list_completed_subfolders(self.spark, self.path)
        ]

    def _current_before(self, load: str | None) -> list[_Part]:
        return _get_active_parts(
            list(takewhile(lambda part: part.load != load, self._parts()))
        )

    def _read_parts(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return empty_dataframe(self.spark, self.schema)
        if len(parts) == 1 or not self.keys:
            return self.spark.read.schema(self.schema).parquet(
                *map(self._folder, parts)
            )
        base_df = self._scan(parts[:1])
        delta_df = self._scan(parts[1:])
        if can_broadcast(base_df) or estimate_size_bytes(
            delta_df
        ) > _get_max_delta_size(base_df):
            return self._combine(coalesce_if_tiny(base_df.unionByName(delta_df)))
        # Most rows of a large table are unaffected by later writes and can skip the shuffle.
        changed_keys = KeyBloomFilter(delta_df, self.keys)
        merged_df = self._combine(
            changed_keys.candidates(base_df).unionByName(delta_df)
        )
        return changed_keys.others(base_df).drop(_TURN).unionByName(merged_df)

    def _folder(self, part: _Part) -> str:
        return f"{self.path}/{part.name}"

    def _scan(self, parts: list[_Part]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, parts))
        return df.selectExpr(*self.schema.names, f"bigint(left(part, 10)) AS {_TURN}")

    def _commit(
        self,
        rows: DataFrame,
        load: str | None,
        replace: bool = False,
        order: str | None = None,
    ) -> DataFrame:
        """Commit a load unless it is already committed, and return its rows as stored."""
        if load is not None and not re.fullmatch(r"[\w.-]+", load):
            raise ValueError(f"a load name has to fit into a folder name: {load!r}")
        parts = self._parts()
        part = next((part for part in parts if part.load == load), None)
        if part is None:
            active_parts = _get_active_parts(parts)
            self._discard_outdated(active_parts)
            if not replace:
                active_parts = self._folded(active_parts)
            version = active_parts[-1].version + 1 if active_parts else 0
            merged_df = self._combine(coalesce_if_tiny(self._narrowed(rows, order)))
            part = self._write(
                merged_df, version, 0 if replace else version, load or ""
            )
        return self._read_parts([part])

    def _narrowed(self, rows: DataFrame, order: str | None) -> DataFrame:
        casts = [
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in self.schema
        ]
        return rows.selectExpr(*casts, f"{order or 0} AS {_TURN}")

    def _write(
        self, rows: DataFrame, version: int, start_version: int, load: str
    ) -> _Part:
        part = _Part(version, start_version, uuid.uuid4().hex[:12], load)
        part_dir = self._folder(part)
        rows.write.parquet(part_dir)
        filesystem.write_success_marker(self.spark, part_dir)
        self._written_here.add(part)
        return part

    def _folded(self, parts: list[_Part]) -> list[_Part]:
        """Compact consecutive parts with equal version spans, which limits write amplification."""
        while len(parts) >= FOLD_AT and parts[-FOLD_AT].span <= parts[-1].span:
            older = parts[:-FOLD_AT]
            to_merge = parts[-FOLD_AT:]
            version = to_merge[-1].version + 1
            parts = [
                *older,
                self._write(self._read_parts(to_merge), version, to_merge[0].since, ""),
            ]
        return parts

    def _discard_outdated(self, active_parts: list[_Part]) -> None:
        """Delete superseded parts, but only those written by this instance."""
        for part in self._written_here.difference(active_parts):
            filesystem.remove_own_folder(self.spark, self._folder(part))
            self._written_here.remove(part)


def _get_max_delta_size(base_df: DataFrame) -> float:
    """Return the maximum delta size in bytes for which Bloom filtering ``base_df`` pays off."""
    return min(estimate_size_bytes(base_df) / 2, BLOOM_FILTER_BYTES)


def _get_active_parts(parts: list[_Part]) -> list[_Part]:
    """Return the parts not superseded by a later part, oldest first."""
    active_parts: list[_Part] = []
    for part in reversed(parts):
        if not active_parts or part.version < active_parts[-1].since:
            active_parts.append(part)
    return active_parts[::-1]


class AppendTable(_Table):
    """A table that appends rows without deduplicating them."""

    def append(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        return self._commit(rows, load)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.drop(_TURN)


class KeyedTable(_Table):
    """A table with one complete row per key. Values are cast to the table's column types.

    Deduplication keeps the row with the highest ``precedence`` values (nulls sort lowest). Ties
    are broken by the latest write, then by the highest values in the remaining columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        precedence: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, keys)
        self.precedence = list(precedence)

    def upsert(
        self, rows: DataFrame, load: str | None = None, order: str | None = None
    ) -> DataFrame:
        """Insert new keys and update existing ones; keys absent from ``rows`` are unchanged.

        With an ``order`` column, this is equivalent to one upsert per value, in ascending order.
        """
        return self._commit(rows, load, order=order)

    def stored_schema(self) -> StructType:
        """Return the Parquet file schema, in which key columns are tagged with ``key`` metadata."""
        return self.spark.read.parquet(self._folder(self._parts()[-1])).schema

    def _combine(self, rows: DataFrame) -> DataFrame:
        value_cols = [
            name
            for name in self.schema.names
            if name not in self.keys + self.precedence
        ]
        max_row = F.expr(
            f"max(struct({', '.join([*self.precedence, _TURN, *value_cols])})) AS winner"
        )
        columns = [
            name if name in self.keys else f"winner.{name}"
            for name in self.schema.names
        ]
        return rows.groupBy(self._key_columns).agg(max_row).selectExpr(*columns)


class SummaryTable(_Table):
    """A table of running aggregates, updated with the partial aggregates of each load.

    ``merge`` maps each non-key column to the aggregate expression that merges its partial values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        merge: dict[str, Column],
    ):
        super().__init__(spark, path, schema, keys)
        self._merges = [aggregate.alias(name) for name, aggregate in merge.items()]

    def add(self, partial_agg_df: DataFrame, load: str | None = None) -> DataFrame:
        return self._commit(partial_agg_df, load)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(self._key_columns)
            .agg(*self._merges)
            .selectExpr(*self.schema.names)
        )
