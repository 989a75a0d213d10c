"""Block-partitioned alternating least squares (ALS) with skew handling.

Ids are hash-partitioned into blocks of bounded size. A regular id's ratings are stored in its own
block, which receives the factor vectors of its partners (the ids on the other side of those
ratings). A *hot* id's ratings stay in its partners' blocks, each of which sends it one partial sum,
so the work of fitting a movie with a third of all ratings is spread across all tasks.

A shuffle writes a vector once per block that needs it and keeps every step's output on disk. When
blocks need a large fraction of the other side, each step's vectors are instead written once to
files, which each block scans for its partners' vectors. Both strategies produce the same factors.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from matinee import filesystem
from matinee.kernels.fitting import (
    FACTORS_SCHEMA,
    MESSAGE_SCHEMA,
    announce,
    fit_block_factors,
    fit_block_messages,
    with_stored_mail,
)
from matinee.kernels.layout import (
    BLOCK_SCHEMA,
    BLOCK_RATING_COLUMNS,
    LINK_BATCH_SCHEMA,
    PARTNER_COLUMNS,
    ROUTING_COLUMNS,
    build_block,
    wrap,
)
from matinee.operators.joins import lookup_all
from matinee.recommender.census import Census
from matinee.recommender.settings import ModelSettings
from matinee.runtime import (
    materialize_in_new_session,
    is_shared_root_python_readable,
    materialize,
    make_temp_path,
    save_new,
    task_count,
)
from matinee.schemas import USER_MOVIE_KEYS

# At rank 20, a task needs up to 250 bytes per rating in its block.
RATINGS_PER_BLOCK = 2_000_000
_FEWEST_PER_BLOCK = 50_000
# An id is hot if its ratings would fill more than this fraction of a block.
HOT_BLOCK_FRACTION = 0.1
# The blocks determine all partitioning, so replanning after each ALS step only adds overhead.
_STATIC_PLAN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.wholeStage": "false",
}
# Use one task per file: each holds a block, which takes far more compute than its size suggests.
_TASK_PER_FILE_CONF = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
}
# Maximum number of vectors a block may scan per rating of block capacity.
_SCANNED_VECTORS_PER_RATING = 8
# Ratings that would fit in one block are spread across idle cores. For these, a shuffle is faster
# as long as a step copies at most this many vectors per rating of block capacity.
_SHUFFLED_VECTORS_PER_RATING = 0.1
# Size of a partial sum at rank 20, measured in vectors.
_VECTORS_PER_PARTIAL_SUM = 42
# Historical blocks are sized with headroom for the rating count to grow by this factor.
_GROWTH_FACTOR = 1.25


class _BlockPartitioning:
    """Assigns ratings to blocks based on the block ``count`` per side and the ``hot`` ids."""

    def __init__(self, stats: Census, ratings_per_block: float):
        spark = stats.ratings.sparkSession
        self.count = task_count(
            spark, stats.total, least=_FEWEST_PER_BLOCK, most=ratings_per_block
        )
        self.hot = materialize(self.ids_above(stats, HOT_BLOCK_FRACTION), "hot")

    def ids_above(self, stats: Census, block_fraction: float) -> DataFrame:
        return stats.ids.filter(
            F.col("rating_count") > block_fraction * stats.total / self.count
        )

    def block_of(self, key: str) -> str:
        """Return the SQL expression for the block id of ``key``. User blocks precede movie blocks."""
        return f"int(pmod(xxhash64({key}), {self.count}) + {USER_MOVIE_KEYS.index(key) * self.count})"

    def parcels(self, ratings: DataFrame) -> DataFrame:
        """Return the links of regular (non-hot) ids, packed into batches."""
        links = self._links(_with_hot_flags(ratings, self.hot))
        return links.filter("NOT hot").drop("hot").mapInArrow(wrap, LINK_BATCH_SCHEMA)

    def hot_links(self, ratings: DataFrame) -> DataFrame:
        hot_ratings = _with_hot_flags(ratings, self.hot).filter("hot_user OR hot_movie")
        return _prune_hot_links(self._links(hot_ratings).filter("hot"))

    def _links(self, ratings: DataFrame) -> DataFrame:
        """Expand each rating into two directed links: user to movie and movie to user."""
        user_exprs = f"{self.block_of('userid')}, userid, hot_user"
        movie_exprs = f"{self.block_of('movieid')}, movieid, hot_movie"
        aliases = "block, id, hot, partner_block, partner, partner_hot"
        stack_expr = f"stack(2, {user_exprs}, {movie_exprs}, {movie_exprs}, {user_exprs}) AS ({aliases})"
        return ratings.selectExpr(stack_expr, "rating")


class PastRatings:
    """Historical ratings, counted and partitioned into blocks once for reuse across training runs."""

    def __init__(self, ratings: DataFrame, ratings_per_block: int = RATINGS_PER_BLOCK):
        spark = ratings.sparkSession
        self.census, self.uri = Census.take(ratings), None
        if self.census.total > ratings_per_block and is_shared_root_python_readable(
            spark
        ):
            self.placement = _BlockPartitioning(
                self.census, ratings_per_block / _GROWTH_FACTOR
            )
            path = make_temp_path(spark, "parcels")
            num_blocks = 2 * self.placement.count
            link_batches = self.placement.parcels(self.census.ratings).repartitionById(
                num_blocks, "block"
            )
            link_batches.write.partitionBy("block").parquet(path, compression="none")
            nonempty_blocks = (
                spark.read.schema(LINK_BATCH_SCHEMA)
                .parquet(path)
                .select("block")
                .distinct()
            )
            self._filled = materialize(nonempty_blocks, "filled")
            self.uri = filesystem.uri(spark, path)

    def has_room_for(self, stats: Census) -> bool:
        """Return whether all ratings in ``stats`` fit the blocks with no heavily skewed regular id."""
        if not self.uri or stats.total > _GROWTH_FACTOR * self.census.total:
            return False
        skewed_ids = self.placement.ids_above(stats, 2 * HOT_BLOCK_FRACTION)
        return skewed_ids.join(
            self.placement.hot, ["side", "id"], "left_anti"
        ).isEmpty()

    def parcels_with(self, new_ratings: DataFrame) -> DataFrame:
        """Return link batches for ``new_ratings``, plus an empty batch per block with historical links."""
        return self.placement.parcels(new_ratings).unionByName(
            self._filled, allowMissingColumns=True
        )


class RatingBlocks:
    """Ratings on shared storage, partitioned once into user blocks and once into movie blocks.

    If ``past`` is given, the blocks and the counts in ``census`` include its ratings too.
    """

    def __init__(
        self,
        ratings: DataFrame,
        ratings_per_block: int = RATINGS_PER_BLOCK,
        past: PastRatings | None = None,
    ):
        self.census = stats = Census.take(ratings, past and past.census)
        if past and past.has_room_for(stats):
            partitioning, link_batches, uri = (
                past.placement,
                past.parcels_with(ratings),
                past.uri,
            )
        else:
            partitioning, uri = _BlockPartitioning(stats, ratings_per_block), None
            link_batches = partitioning.parcels(stats.ratings)
        self._count = partitioning.count
        self._block_of = partitioning.block_of
        self._stores_mail = _should_exchange_via_files(
            stats, partitioning, ratings_per_block
        )
        hot_links = partitioning.hot_links(stats.ratings)
        links = self._grouped(link_batches, sides=2).cogroup(
            self._grouped(hot_links, sides=2)
        )
        block_rows = links.applyInArrow(
            lambda regular, hot: build_block(regular, hot, uri), BLOCK_SCHEMA
        )
        block_rows = (
            block_rows.drop(*ROUTING_COLUMNS)
            if self._stores_mail
            else block_rows.drop(*PARTNER_COLUMNS)
        )
        blocks = materialize_in_new_session(
            block_rows, "blocks", _STATIC_PLAN_CONF | _TASK_PER_FILE_CONF
        )
        self._blocks = {
            "userid": blocks.filter(f"block < {self._count}"),
            "movieid": blocks.filter(f"block >= {self._count}"),
        }

    def alternate(
        self,
        initial_factors: DataFrame,
        settings: ModelSettings,
        turns: int,
        paths: Sequence[str] = (),
    ) -> list[DataFrame]:
        """Run ``turns`` ALS steps, each fitting one side, starting opposite ``initial_factors``.

        ``initial_factors`` must have ``factors`` for every rated ``userid`` or every rated
        ``movieid``. Nulls are randomly initialized unless the id has another row with factors.
        Each step exchanges only vectors, never ratings.

        Saves and returns the results of the last ``len(paths)`` steps (by default only the last),
        with id, ``rating_count`` and ``factors``. The ``paths`` must not already be in use.
        """
        spark = initial_factors.sparkSession
        ridge = settings.ridge
        keys = (
            USER_MOVIE_KEYS
            if "userid" in initial_factors.columns
            else USER_MOVIE_KEYS[::-1]
        )
        paths = paths or [make_temp_path(spark, "factors")]

        messages = self._announced(initial_factors, keys[0], settings)
        saved = []
        with (
            _open_file_exchange(spark)
            if self._stores_mail
            else nullcontext(self._by_shuffle)
        ) as exchange:
            for step, path in enumerate([None] * (turns - len(paths)) + [*paths], 1):
                key = keys[step % 2]
                apply_kernel = exchange(self._blocks[key], messages)
                if path:
                    fitted = apply_kernel(
                        lambda block, incoming: fit_block_factors(
                            ridge, block, incoming
                        ),
                        FACTORS_SCHEMA,
                    )
                    factors = settings.noted_in(fitted.withColumnRenamed("id", key))
                    saved.append(save_new(factors, path, spark))
                if path and not self._stores_mail:
                    # A second action on the shuffled messages would recompute all earlier steps.
                    messages = self._announced(saved[-1], key, settings)
                else:
                    messages = apply_kernel(
                        lambda block, incoming: fit_block_messages(
                            ridge, block, incoming
                        ),
                        MESSAGE_SCHEMA,
                    )
        return saved

    def _announced(
        self, factors: DataFrame, key: str, settings: ModelSettings
    ) -> DataFrame:
        """Shuffle one side's ``factors`` to their blocks and build the outgoing messages."""
        block_factors = factors.selectExpr(
            f"{self._block_of(key)} block", f"{key} id", "factors"
        )
        grouped_factors = _with_random_factors(
            self._dealt(block_factors), settings
        ).groupBy("block")
        source_blocks = self._grouped(self._blocks[key].drop(*BLOCK_RATING_COLUMNS))
        return source_blocks.cogroup(grouped_factors).applyInArrow(
            announce, MESSAGE_SCHEMA
        )

    def _by_shuffle(self, blocks: DataFrame, messages: DataFrame) -> Callable:
        return self._grouped(blocks).cogroup(self._grouped(messages)).applyInArrow

    def _grouped(self, df: DataFrame, sides: int = 1) -> GroupedData:
        return self._dealt(df, sides).groupBy("block")

    def _dealt(self, df: DataFrame, sides: int = 1) -> DataFrame:
        # Use at least two partitions; with only one, the planner would add a second shuffle.
        return df.repartitionById(max(sides * self._count, 2), "block")


def _with_random_factors(df: DataFrame, settings: ModelSettings) -> DataFrame:
    """Fill null factors with values between -0.5 and 0.5, deterministic for a given seed and id."""
    random_expr = f"float(xxhash64({settings.seed}, i, id) / pow(2, 64))"
    random_factors = F.expr(
        f"transform(sequence(1, {settings.rank}), i -> {random_expr})"
    )
    flagged = df.withColumn("drawn", F.isnull("factors"))
    return flagged.withColumn("factors", F.coalesce("factors", random_factors))


def _should_exchange_via_files(
    stats: Census, partitioning: _BlockPartitioning, ratings_per_block: int
) -> bool:
    """Return whether a step has too many vectors to shuffle to each block but few enough to scan."""
    if partitioning.count == 1 or not is_shared_root_python_readable(
        stats.ratings.sparkSession
    ):
        return False
    num_vectors = _max_vectors_per_step(stats, partitioning)
    costly_shuffle = (
        num_vectors * partitioning.count
        > _SHUFFLED_VECTORS_PER_RATING * ratings_per_block
    )
    return (
        stats.total > ratings_per_block or costly_shuffle
    ) and num_vectors <= _SCANNED_VECTORS_PER_RATING * ratings_per_block


def _max_vectors_per_step(stats: Census, partitioning: _BlockPartitioning) -> int:
    """Return an upper bound on a step's output in vectors: one side plus the hot ids' partial sums."""
    flagged = stats.ids.selectExpr("side", "false hot")
    flagged = flagged.union(partitioning.hot.selectExpr("side", "true"))
    counts_by_side = (
        flagged.groupBy("side")
        .agg(F.count_if(~F.col("hot")), F.count_if("hot"))
        .collect()
    )
    _, max_ids, max_hot_ids = map(max, zip(*counts_by_side))
    return max_ids + max_hot_ids * partitioning.count * _VECTORS_PER_PARTIAL_SUM


@contextmanager
def _open_file_exchange(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that passes messages to blocks via files, keeping at most two steps on disk."""
    exchange_dir = make_temp_path(spark, "mail")
    step_counter = count()

    def exchange(blocks: DataFrame, messages: DataFrame) -> Callable:
        step = next(step_counter)
        messages.write.parquet(f"{exchange_dir}/{step}", compression="none")
        if step:
            filesystem.remove_own_folder(spark, f"{exchange_dir}/{step - 1}")
        uri = filesystem.uri(spark, f"{exchange_dir}/{step}")
        return lambda kernel, schema: blocks.mapInArrow(
            partial(with_stored_mail, kernel, uri), schema
        )

    try:
        yield exchange
    finally:
        filesystem.remove_own_folder(spark, exchange_dir)


def _with_hot_flags(ratings: DataFrame, hot_ids: DataFrame) -> DataFrame:
    """Add ``hot_user`` and ``hot_movie`` flags based on the ``side`` and ``id`` in ``hot_ids``."""
    flag_lookups = {
        f"{side}id": hot_ids.filter(f"side = '{side}'").selectExpr(
            f"id {side}id", f"true hot_{side}"
        )
        for side in ("user", "movie")
    }
    return lookup_all(ratings, flag_lookups, "left").fillna(False)


def _prune_hot_links(links: DataFrame) -> DataFrame:
    """Reduce the links of hot ids to those needed by their own block.

    A hot id keeps one link per block containing its regular partners, used to route its vector,
    and one aggregated link per hot partner, with the number of merged links in ``copies``.
    """
    return (
        links.withColumn("partner", F.expr("if(partner_hot, partner, 0)"))
        .groupBy("block", "id", "partner_block", "partner", "partner_hot")
        .agg(F.avg("rating").alias("rating"), F.count("*").alias("copies"))
    )
