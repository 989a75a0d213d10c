"""The twelve keyed tables that store report and recommender results."""

from collections.abc import Callable, Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.runtime import run_concurrently
from matinee.sinks.outside import OutsideSink
from matinee.sinks.tables import KeyedTable

# Table name -> (key column, schema), as expected by downstream consumers.
REPORT_TABLES = {
    "max_min_ratings": (
        "movieid",
        "movieid bigint, title string, maxrate float, minrate float, usercount int",
    ),
    "movietitles_above_4_ratings": (
        "movieid",
        "movieid bigint, title string, rating float",
    ),
    "movietitles_based_on_year": ("movieid", "movieid bigint, title string"),
    "movietitles_with_sorted_order": ("movieid", "movieid bigint, title string"),
    "movies_rated_by_specific_user": ("userid", "userid bigint, numberofmovies int"),
    "activeusers": ("userid", "userid bigint, moviescount int"),
    "top10movies": ("movieid", "movieid bigint, title string, rating float"),
    "mostlikedanddisliked_movies": (
        "userid",
        "userid bigint, title string, mostlikedanddisliked float",
    ),
    "ratedmovies_base_on_genres": (
        "movieid",
        "movieid bigint, title string, rating float, genres string",
    ),
    "not_rated_movies": ("userid", "userid bigint, title string, rating float"),
}
MODEL_TABLES = {
    "top_n_recommendations": ("title", "userid bigint, title string, rating float"),
    "predict_ratings": ("rating", "rating float"),
}
RESULT_TABLES = REPORT_TABLES | MODEL_TABLES


class StaleStoreError(RuntimeError):
    """Raised when the store has been reset since this handle was opened."""


class _StoreTable(KeyedTable):
    """A table that calls ``check_not_stale`` before every read and write."""

    def __init__(self, check_not_stale: Callable[[], None], *args):
        super().__init__(*args)
        self._require_live = check_not_stale

    def _parts(self) -> list:
        self._require_live()
        return super()._parts()


class ResultStore:
    """The current generation of the result tables under ``root``.

    Jobs that write to the store also keep their checkpoints and state under :attr:`folder`, so a
    reset drops tables, state and checkpoints together. Rows stored by :meth:`write` are also
    appended to the ``mirror`` sink, if one is configured.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        generation: int | None = None,
        mirror: OutsideSink | None = None,
    ):
        if generation is None:
            generation = _get_latest_generation(
                filesystem.list_completed_subfolders(spark, root)
            )
        self.spark = spark
        self._root = root
        self._generation = generation
        self._mirror = mirror
        self.folder = f"{root}/generation-{generation}"
        self._tables = {
            name: _StoreTable(
                self.require_live, spark, f"{self.folder}/{name}", schema, [key]
            )
            for name, (key, schema) in RESULT_TABLES.items()
        }

    @classmethod
    def reset(cls, spark: SparkSession, root: str) -> "ResultStore":
        """Create a new generation of empty tables at ``root``, replacing any existing store.

        The switch happens atomically once all new tables exist. After that, handles to the old
        generation raise :class:`StaleStoreError`. Its files are left for their owner to clean up.
        """
        store = cls(
            spark,
            root,
            _get_latest_generation(filesystem.list_subfolders(spark, root)) + 1,
        )
        tables = store._tables.values()
        run_concurrently(
            spark, [partial(table.replace, table.read()) for table in tables]
        )
        filesystem.write_success_marker(spark, store.folder)
        return store

    def require_live(self) -> None:
        generations = filesystem.list_completed_subfolders(self.spark, self._root)
        if _get_latest_generation(generations) > self._generation:
            raise StaleStoreError(
                f"{self.folder} has been dropped; open the store again"
            )

    def __getitem__(self, name: str) -> KeyedTable:
        return self._tables[name]

    def write(
        self,
        results: dict[str, DataFrame],
        load: str | None = None,
        whole: Collection[str] = (),
        order: str | None = None,
    ) -> None:
        """Upsert into several tables concurrently. Tables in ``whole`` are overwritten instead."""

        def write_table(name: str) -> None:
            table, df = self[name], results[name]
            written_df = (
                table.replace(df, load)
                if name in whole
                else table.upsert(df, load, order)
            )
            if self._mirror:
                self._mirror.append(name, written_df)

        run_concurrently(self.spark, [partial(write_table, name) for name in results])

    def describe(self) -> DataFrame:
        """Return one row per column of each table's stored schema, with the table's row count."""
        table_dfs = run_concurrently(
            self.spark, [partial(self._describe, t) for t in RESULT_TABLES]
        )
        return reduce(DataFrame.unionByName, table_dfs)

    def _describe(self, name: str) -> DataFrame:
        column_structs = [
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(field.dataType.simpleString()).alias("column_type"),
                F.lit("key" in field.metadata).alias("is_key"),
            )
            for position, field in enumerate(self[name].stored_schema(), start=1)
        ]
        row_count_df = self[name].read().agg(F.count("*").alias("row_count"))
        return row_count_df.select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*column_structs)),
            "row_count",
        )

    def report_keys(self) -> DataFrame:
        """Return every key in the ten report tables, with its count if the table has one."""
        return reduce(DataFrame.unionByName, map(self._keys, REPORT_TABLES))

    def _keys(self, name: str) -> DataFrame:
        df = self[name].read()
        count_expr = next(
            (column for column, dtype in df.dtypes if dtype == "int"), "int(NULL)"
        )
        (key,) = self[name].keys
        return df.selectExpr(f"'{name}'", key, count_expr).toDF(
            "table_name", "row_key", "amount"
        )


def _get_latest_generation(names: list[str]) -> int:
    numbers = [
        name.removeprefix("generation-")
        for name in names
        if name.startswith("generation-")
    ]
    return max(map(int, numbers), default=0)
