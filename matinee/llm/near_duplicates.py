"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (Pagh, 2016).

For a radius ``r``, every bit position gets a non-zero code of ``r + 1`` bits, and every such code
``v`` defines a table that hashes the positions whose code has an odd overlap with ``v``. Any ``r``
codes are all orthogonal to some ``v``, so two fingerprints within the radius collide in that table.

Fingerprints are deduplicated first. Members of a bucket that is still oversized can only differ
in the bits its table ignores (the free bits), so it is split recursively on those bits. Each split
preserves all matching pairs and halves the free bits, so no bucket stays oversized.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matinee.llm.columns import apply_text_kernel
from matinee.llm.deletion import KeyedCorpus
from matinee.llm.kernels.simhash import fingerprints, find_spanning_edges
from matinee.llm.rows import row_key
from matinee.operators.components import component_labels
from matinee.operators.joins import lookup
from matinee.runtime import materialize

ALL_BITS = -1


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for matching texts whose SimHash fingerprints differ in at most ``radius`` bits.

    LSH uses ``2 ** (radius + 1) - 1`` tables. ``bucket_size`` caps the number of fingerprints a
    task compares pairwise; it does not affect the result.
    """

    shingle_words: int = 3
    radius: int = 3
    bucket_size: int = 256

    def __post_init__(self):
        if self.bucket_size < 2**self.radius:
            raise ValueError(
                "a bucket has to hold 2 ** radius fingerprints, or it cannot be split"
            )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    Words are split on ASCII whitespace and only A-Z are lowercased. Repeated shingles count each
    time, a text with too few words forms one shingle, and tied bits are 0. Null texts and texts
    without words hash to 0.
    """
    return apply_text_kernel(
        text, lambda: partial(fingerprints, shingle_words=shingle_words), "long"
    )


def covering_masks(free_bits: int, radius: int) -> list[int]:
    """Return masks of ``free_bits`` to ignore, such that any ``radius`` free bits share a mask."""
    codes = range(1, 2 ** (radius + 1))
    bits = [1 << position for position in range(63)] + [-(1 << 63)]
    bit_codes = list(zip((bit for bit in bits if bit & free_bits), cycle(codes)))
    masks = {
        sum(bit for bit, code in bit_codes if (code & v).bit_count() % 2 == 0)
        for v in codes
    }
    if free_bits in masks and len(bit_codes) > radius:
        # Too few bits to span all codes. A matching pair must agree on one of any radius + 1 bits.
        masks = {free_bits & ~bit for bit, _ in bit_codes[: radius + 1]}
    return sorted(masks)


def find_hamming_edges(
    distinct_df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values.

    The edges yield the same connected components as all pairs within the Hamming radius.
    """
    edge_dfs = []
    pending_df = distinct_df.withColumn("free", F.lit(ALL_BITS).cast("long"))
    free_masks = [ALL_BITS]
    for depth in count():
        bucketed_df = _assign_buckets(pending_df, free_masks, settings.radius)
        bucket_sizes = bucketed_df.groupBy("bucket", "free").count()
        oversized_buckets = materialize(
            bucket_sizes.filter(F.col("count") > settings.bucket_size),
            "crowded-buckets",
        )
        small_bucket_rows = lookup(
            bucketed_df, oversized_buckets.select("bucket"), "bucket", "left_anti"
        )
        edge_dfs.append(_find_edges_within_buckets(small_bucket_rows, settings.radius))
        # Collects at most (number of tables) ** (depth + 1) masks, regardless of corpus size.
        free_masks = [
            row.free for row in oversized_buckets.select("free").distinct().collect()
        ]
        if not free_masks:
            return materialize(reduce(DataFrame.union, edge_dfs).distinct(), "links")
        pending_df = lookup(
            bucketed_df, oversized_buckets.select("bucket"), "bucket", "left_semi"
        )
        pending_df = materialize(
            pending_df.select("fingerprint", "free").distinct(), f"depth-{depth}"
        )


def _assign_buckets(
    pending_df: DataFrame, free_masks: list[int], radius: int
) -> DataFrame:
    """Assign each fingerprint a ``bucket`` in every LSH table that covers its ``free`` bits."""
    map_entries = (
        f"{free_bits}L, array({', '.join(f'{mask}L' for mask in covering_masks(free_bits, radius))})"
        for free_bits in free_masks
    )
    # Repartition explicitly: Spark would size tasks by the input, not the much larger exploded output.
    num_partitions = int(
        pending_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = pending_df.repartition(num_partitions, "free", "fingerprint")
    exploded_df = repartitioned_df.withColumn(
        "free", F.expr(f"explode(map({', '.join(map_entries)})[free])")
    )
    return exploded_df.withColumn(
        "bucket", F.expr("xxhash64(free, fingerprint | free)")
    )


def _find_edges_within_buckets(bucketed_df: DataFrame, radius: int) -> DataFrame:
    members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    candidate_buckets = (
        bucketed_df.groupBy("bucket")
        .agg(members)
        .filter("size(members) > 1")
        .select("members")
    )
    return candidate_buckets.mapInArrow(
        lambda batches: find_spanning_edges(batches, radius), "a long, b long"
    )


def _grouped(texts: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Assign rows with ``key`` and ``text`` to near-duplicate groups, preserving other columns.

    Replaces ``text`` with ``fingerprint`` and adds ``first``, the key of the group's canonical row.
    """
    simhash = fingerprint(F.col("text"), settings.shingle_words)
    hashed_df = materialize(
        texts.withColumn("fingerprint", simhash).drop("text"), "fingerprints"
    )
    labels = component_labels(
        find_hamming_edges(hashed_df.select("fingerprint").distinct(), settings)
    )
    members = lookup(
        hashed_df, labels.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("group", F.coalesce("group", "fingerprint")), "groups"
    )
    canonical_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"].alias(
        "first"
    )
    duplicate_groups = (
        members.groupBy("group")
        .agg(canonical_key, F.count("*").alias("size"))
        .filter("size > 1")
    )
    joined_df = lookup(
        members, materialize(duplicate_groups.drop("size"), "firsts"), "group", "left"
    )
    return joined_df.withColumn("first", F.coalesce("first", "key"))


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Null and empty texts have fingerprint 0 and are grouped like any other. Duplicate input rows
    each produce an output row. ``component_id`` is null only if all ids in the group are null.
    Empty input returns an empty DataFrame.
    """
    texts = docs.select(row_key(F.col(id_col), F.col(text_col)), text_col).toDF(
        "key", "text"
    )
    return _grouped(texts, settings).selectExpr(
        "key.id AS doc_id", "fingerprint", "first.id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each of the :func:`near_duplicate_groups`."""
    corpus = KeyedCorpus(docs, id_col, text_col)
    texts = (
        corpus.docs.select(corpus.mark, text_col)
        .toDF("mark", "text")
        .select("mark.*", "text")
    )
    flag_exprs = ["struct(key, stretch) AS mark", "key = first AS is_first"]
    flagged_df = materialize(
        _grouped(texts, settings).selectExpr(flag_exprs), "verdicts"
    )
    canonical_df = flagged_df.filter("is_first")
    key = F.col("mark.key")
    key_counts = canonical_df.groupBy(key.alias("repeated")).count()
    duplicate_keys = materialize(key_counts.filter("count > 1"), "repeated-firsts")
    retained_df = corpus.docs.filter(
        ~corpus.is_among(flagged_df.filter("NOT is_first"))
    )
    if duplicate_keys.isEmpty():
        return retained_df
    has_duplicate_key = corpus.is_among(
        canonical_df.join(duplicate_keys, key == F.col("repeated"), "left_semi")
    )
    deduplicated_df = retained_df.filter(has_duplicate_key).dropDuplicates(
        [id_col, text_col]
    )
    return retained_df.filter(~has_duplicate_key).union(deduplicated_df)
