"""Many-to-one joins that handle heavily skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from matinee import filesystem
from matinee.kernels.stored import TableSource, attach
from matinee.operators.sketches import find_frequent_values
from matinee.runtime import (
    cached,
    is_shared_root_python_readable,
    make_temp_path,
    save_new,
)
from matinee.sizes import (
    get_broadcast_threshold,
    can_broadcast,
    estimate_size_bytes,
    estimate_partition_count,
    stored_bytes,
)

SALT_COLUMN = "_salt"
# A key is hot if it would fill a whole partition, with that row fraction clamped to these bounds.
# The lower bound caps the number of hot keys; milder skew is left to adaptive query execution.
_MIN_HOT_KEY_FRACTION = 0.0001
_MAX_HOT_KEY_FRACTION = 0.01
# Hot keys are split into salt buckets, sized so that this many fill a partition.
_SPLITS_PER_PARTITION = 4
# Map-side lookup limits: fact rows per dimension scan, and maximum dimension size.
_FACTS_PER_SCAN = 2_000_000
_MAX_SCAN_BYTES = 1 << 30


@dataclass(frozen=True)
class HotKeys:
    """Values of ``key`` that are too frequent for one task, grouped by salt bucket count."""

    key: str
    by_salts: dict[int, list[int]]
    partitions: int

    @classmethod
    def find(
        cls, df: DataFrame, key: str, num_partitions: int | None = None
    ) -> "HotKeys":
        """Detect at most 2 / ``_MIN_HOT_KEY_FRACTION`` hot keys in one pass over the key column."""
        num_partitions = num_partitions or int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        min_fraction = min(
            max(1 / num_partitions, _MIN_HOT_KEY_FRACTION), _MAX_HOT_KEY_FRACTION
        )
        by_salts = defaultdict(list)
        for value, count, total in find_frequent_values(
            df, key, min_fraction
        ).collect():
            num_splits = _SPLITS_PER_PARTITION * num_partitions * count / total
            if num_splits > 1:
                by_salts[2 ** math.ceil(math.log2(num_splits))].append(value)
        return cls(key, by_salts, num_partitions)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes rows with hot or null keys across buckets.

        Hashing the partition id spreads even identical rows. Unlike random numbers or computed
        floats, the partition id and the id columns are deterministic across task retries.
        """
        id_cols = [name for name, dtype in df.dtypes if dtype in ("int", "bigint")]
        return df.withColumn(SALT_COLUMN, self.salt(F.spark_partition_id(), *id_cols))

    def salt(self, *columns: Column | str) -> Column:
        """Return a salt hashed from ``columns`` for hot or null keys, and 0 for all other keys."""
        num_salts = F.when(F.col(self.key).isNull(), self.partitions).otherwise(
            self._salts()
        )
        return F.pmod(F.hash(*columns), num_salts)

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate rows with hot keys once per salt value."""
        return df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts() - 1))
        )

    def _salts(self) -> Column:
        """Return each row's salt count. Counts are powers of two, so a few set lookups suffice."""
        cases = " ".join(
            f"WHEN {self.key} IN ({', '.join(map(str, values))}) THEN {num_salts}"
            for num_salts, values in self.by_salts.items()
        )
        return F.expr(f"CASE {cases} ELSE 1 END") if cases else F.lit(1)


HotKeyFinder = Callable[[str], HotKeys]


def make_hot_key_finder(df: DataFrame) -> HotKeyFinder:
    """Return a function that finds hot keys in ``df`` on demand and caches them per column."""
    return cache(partial(HotKeys.find, df))


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    hot_keys: HotKeyFinder | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``dimension`` that is unique on the integer join ``key``.

    If the dimension is within the broadcast threshold, the planner chooses the strategy. If only
    the facts are, their keys prefilter the dimension so unmatched rows are not shuffled. Otherwise
    both sides are shuffled, with hot keys salted. If the facts are expensive to compute, pass the
    ``hot_keys`` of their source table.
    """
    return lookup_all(facts, {key: dimension}, how, hot_keys)


def lookup_all(
    facts: DataFrame,
    dimensions: dict[str, DataFrame],
    how: str = "inner",
    hot_keys: HotKeyFinder | None = None,
) -> DataFrame:
    """Run one :func:`lookup` per key. Keys are read from the unjoined facts, so no join runs twice."""
    joined = facts
    hot_keys = hot_keys or make_hot_key_finder(facts)
    for key, dimension in dimensions.items():
        if can_broadcast(dimension):
            joined = joined.join(dimension, key, how)
        elif can_broadcast(facts):
            filtered_dimension = dimension.join(
                F.broadcast(facts.select(key)), key, "left_semi"
            )
            joined = joined.join(filtered_dimension, key, how)
        else:
            skew = hot_keys(key)
            joined = (
                skew.scatter(joined)
                .join(skew.replicate(dimension), [key, SALT_COLUMN], how)
                .drop(SALT_COLUMN)
            )
    return joined


def lookup_in_shares(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run :func:`lookup` with fixed-size partitions, in preparation for a downstream sort.

    Spark sizes join tasks by their narrow input rows rather than their wider output rows.
    """
    if not (num_partitions := estimate_partition_count(facts)):
        return lookup(facts, dimension, key, how)
    skew = HotKeys.find(facts, key, num_partitions)
    salted_facts = skew.scatter(facts).repartition(num_partitions, key, SALT_COLUMN)
    return salted_facts.join(skew.replicate(dimension), [key, SALT_COLUMN], how).drop(
        SALT_COLUMN
    )


def should_scan_dimension(facts: DataFrame, dimension_bytes: int) -> bool:
    """Check if a dimension is too large to broadcast but small enough for :func:`lookup_map_side`."""
    in_size_range = (
        0 <= get_broadcast_threshold(facts) < dimension_bytes <= _MAX_SCAN_BYTES
    )
    return (
        in_size_range
        and not can_broadcast(facts)
        and is_shared_root_python_readable(facts.sparkSession)
    )


def lookup_map_side(
    facts: DataFrame,
    dimensions: dict[str, DataFrame],
    how: str = "inner",
    saved: dict[str, TableSource] | None = None,
) -> DataFrame:
    """Run an ``inner`` or ``left`` :func:`lookup_all` map-side, without shuffling the facts.

    Dimensions are written to storage eagerly unless already ``saved``, in which case they must have
    no null keys. Each task scans them and keeps only the rows matching its next batch of facts. An
    array-typed key column produces an array for each column of its dimension.
    """
    schema = StructType(list(facts.schema))
    tables = {}
    for key, dimension in dimensions.items():
        tables[key] = (saved or {}).get(key) or _stored(dimension.dropna(subset=key))
        is_array_key = isinstance(facts.schema[key].dataType, ArrayType)
        for field in dimension.drop(key).schema.toNullable():
            schema.add(
                field.name,
                ArrayType(field.dataType) if is_array_key else field.dataType,
            )
    is_inner = {"inner": True, "left": False}[how]
    join_batches = partial(
        attach, tables=tables, inner=is_inner, keys_per_scan=_FACTS_PER_SCAN
    )
    return facts.mapInArrow(join_batches, schema)


def _stored(dimension: DataFrame) -> TableSource:
    path = make_temp_path(dimension.sparkSession, "dimension")
    columns = save_new(dimension, path).columns
    return TableSource(
        filesystem.uri(dimension.sparkSession, path), dict(zip(columns, columns))
    )


def lookup_wide(
    facts: DataFrame,
    dimensions: dict[str, DataFrame],
    how: str = "inner",
    hot_keys: HotKeyFinder | None = None,
    saved: dict[str, TableSource] | None = None,
) -> DataFrame:
    """Run :func:`lookup_all` for stored dimensions with wide rows, such as vectors.

    Prefers a map-side join, since shuffling on the second key would move a wide row from the first
    dimension with every fact row.
    """
    if should_scan_dimension(facts, max(map(stored_bytes, dimensions.values()))):
        return lookup_map_side(facts, dimensions, how, saved)
    return lookup_all(facts, dimensions, how, hot_keys)


def semi_join(facts: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Return the ``facts`` whose ``key`` appears in ``filter_df``."""
    keys = filter_df.select(key)
    if can_broadcast(keys):
        return facts.join(keys, key, "left_semi").select(facts.columns)
    return lookup(facts, keys.distinct(), key, "left_semi").select(facts.columns)


def semi_join_map_side(facts: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Run :func:`semi_join` on large or wide facts, map-side if the key set's size allows."""
    keys = filter_df.select(key)
    if should_scan_dimension(facts, estimate_size_bytes(keys)):
        return lookup_map_side(facts, {key: keys.distinct()})
    return semi_join(facts, keys, key)


def anti_join_map_side(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Run a ``left_anti`` :func:`lookup`, map-side if the key set's size allows."""
    keys = dimension.select(key)
    if should_scan_dimension(facts, estimate_size_bytes(keys)):
        joined = lookup_map_side(
            facts, {key: keys.withColumn("_known", F.lit(True))}, "left"
        )
        return joined.filter("_known IS NULL").drop("_known")
    return lookup(facts, keys, key, "left_anti").select(facts.columns)


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: str, dimension_bytes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`lookup` that joins the same facts to successive dimensions of known size.

    If the dimension is too large to broadcast, the facts are salted, repartitioned and cached once,
    so each iteration only shuffles the dimension.
    """
    if dimension_bytes <= get_broadcast_threshold(facts):
        yield lambda dimension: facts.join(F.broadcast(dimension), key)
        return
    skew = HotKeys.find(facts, key)
    with cached(
        skew.scatter(facts).repartition(skew.partitions, key, SALT_COLUMN)
    ) as salted_facts:

        def join_dimension(dimension: DataFrame) -> DataFrame:
            salted_dimension = skew.replicate(dimension).hint("shuffle_hash")
            return salted_facts.join(salted_dimension, [key, SALT_COLUMN]).drop(
                SALT_COLUMN
            )

        yield join_dimension
