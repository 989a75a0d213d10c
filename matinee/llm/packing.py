"""Pack documents into as few training sequences as possible, splitting only oversized documents.

The packing plan is computed once for the whole corpus from a histogram of chunk lengths, which has
at most ``capacity`` rows. Each chunk is then assigned a slot by its rank in a distributed sort.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.bin_slack import generate_bin_patterns
from matinee.llm.columns import limit_arrow_batches
from matinee.llm.kernels.pieces import tokenize_and_chunk
from matinee.llm.tokenizer import ENCODE_BATCH_BYTES, create_encoder_factory
from matinee.operators.ranking import add_global_row_number
from matinee.runtime import materialize

CAPACITY = 2048
_RUN_FIELDS = (
    "length",
    "first",
    "last",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    separator: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, add ``separator`` and split into chunks of up to ``capacity`` tokens.

    Only a document's first chunk may be shorter than ``capacity``. Each output row has ``doc_id``,
    ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian uint32).
    Null or empty text produces only the separator. Each input row is treated as a separate
    document, even if its id is null or duplicated. Empty input returns an empty DataFrame.
    """
    limit_arrow_batches(docs.sparkSession)
    encoder_factory = create_encoder_factory(docs.sparkSession, tokenizer_path)
    return docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    ).mapInArrow(
        lambda batches: tokenize_and_chunk(
            batches, encoder_factory(), capacity, separator, ENCODE_BATCH_BYTES
        ),
        f"doc_id {docs.schema[id_col].dataType.simpleString()}, "
        "piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` using minimum bin slack.

    ``chunks`` must have a ``doc_id`` and a ``length`` from 1 to ``capacity``; other lengths raise
    ``ValueError``. Existing ``sequence_id`` and ``offset`` columns are replaced and all others are
    preserved. Chunks of equal length are assigned slots in ``doc_id`` order, so the result does not
    depend on the partitioning.
    """
    materialized = materialize(chunks.select(F.struct("*").alias("piece")), "pieces")
    length = F.col("piece.length")
    histogram = dict(
        materialized.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = pa.schema([(name, pa.int64()) for name in _RUN_FIELDS])
    plan = [dict(zip(_RUN_FIELDS, run)) for run in _slot_runs(histogram, capacity)]
    runs = chunks.sparkSession.createDataFrame(pa.Table.from_pylist(plan, schema))

    position = F.col("position")
    join_condition = (length == runs["length"]) & position.between(
        runs["first"], runs["last"]
    )
    joined = add_global_row_number(materialized, [length, "piece.doc_id"]).join(
        F.broadcast(runs), join_condition
    )
    slot_cols = {
        "sequence_id": F.expr("first_sequence + (position - first) div per_sequence"),
        "offset": F.expr("first_offset + (position - first) % per_sequence * length"),
    }
    passthrough_cols = [
        F.col("piece")[name].alias(name)
        for name in chunks.columns
        if name not in slot_cols
    ]
    return joined.select(
        *passthrough_cols, *(value.alias(name) for name, value in slot_cols.items())
    )


def _slot_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield runs that map length-sorted row numbers to slots, one per bin pattern and chunk length.

    Each pattern nearly exhausts one length, so the number of runs is bounded by the capacity alone.
    """
    lengths = sorted(histogram)
    next_position = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=1))
    )
    sequence_id = 0
    for pattern, num_bins in generate_bin_patterns(histogram, capacity):
        offset = 0
        for length, chunks_per_bin in sorted(pattern.items(), reverse=True):
            first = next_position[length]
            next_position[length] += num_bins * chunks_per_bin
            yield length, first, next_position[
                length
            ] - 1, chunks_per_bin, sequence_id, offset
            offset += length * chunks_per_bin
        sequence_id += num_bins


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence and list its chunks' ``doc_ids`` and ``lengths`` in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
