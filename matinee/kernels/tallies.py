"""Count duplicate rows of 64-bit values, shuffling them as sorted, compressed partial counts.

Each ``tally`` blob holds a task's distinct rows and their counts for one partition (``share``).
Each row is XOR-encoded against the previous one, since adjacent rows differ in only a few bits.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import runs, compress_array, decompress_array
from matinee.kernels.stored import portions

PARTIAL_COUNTS_SCHEMA = "share int, tally binary"
# A task sorts this many rows at a time, using about 200 MB.
_ROWS_PER_BATCH = 1_500_000


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate (partition id, keys..., count) rows into ``PARTIAL_COUNTS_SCHEMA`` rows."""
    for chunk in portions(batches, [], _ROWS_PER_BATCH):
        yield _pack_counts(pa.Table.from_batches(chunk))


def merge_partial_counts(partial_counts: pa.Table, schema: pa.Schema) -> pa.Table:
    """Sum ``partial_counts`` by key; ``schema`` lists the key columns, then the count column."""
    if not len(partial_counts):
        return schema.empty_table()
    rows = np.concatenate(
        [_unpack_counts(blob, len(schema) + 1) for blob in partial_counts["tally"]]
    )
    null_masks, *columns = _sum_by_key(rows.T)
    arrays = [
        pa.array(bits, mask=null_masks >> i & 1 == 1).view(data_type)
        for i, (bits, data_type) in enumerate(zip(columns, schema.types))
    ]
    return pa.table(arrays, schema=schema)


def _pack_counts(table: pa.Table) -> pa.RecordBatch:
    partition_col, *keys, counts = table.columns
    null_masks = sum(
        key.is_null().to_numpy().astype(np.int64) << i for i, key in enumerate(keys)
    )
    partition_ids, *columns = _sum_by_key(
        [partition_col.to_numpy(), null_masks, *map(_bits, keys), counts.to_numpy()]
    )
    (starts, sizes), blobs = runs(partition_ids), []
    for start, size in zip(starts, sizes):
        rows = np.stack([column[start : start + size] for column in columns], axis=1)
        rows[1:] = rows[1:] ^ rows[:-1]
        blobs.append(compress_array(rows.view(f"V{rows[0].nbytes}")))
    return pa.record_batch(
        {"share": partition_ids[starts], "tally": pa.array(blobs, pa.binary())}
    )


def _unpack_counts(blob: pa.BinaryScalar, num_columns: int) -> np.ndarray:
    return np.bitwise_xor.accumulate(
        decompress_array(blob, np.int64).reshape(-1, num_columns)
    )


def _bits(column: pa.ChunkedArray) -> np.ndarray:
    values = column.fill_null(0).to_numpy()
    if pa.types.is_floating(column.type):
        # Match Spark's grouping semantics: -0.0 equals 0.0, and all NaNs are equal.
        values = np.where(np.isnan(values), np.nan, values + 0.0)
    return values.view(np.int64)


def _sum_by_key(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the last column, grouped and sorted by all the other columns."""
    *keys, counts = columns
    # NumPy sorts 16-bit integers in linear time.
    sort_keys = [
        key.astype(np.uint16) if not (key >> 16).any() else key for key in keys
    ]
    order = np.lexsort(sort_keys[::-1])
    is_group_start = np.zeros(len(counts), bool)
    for key in sort_keys:
        is_group_start[runs(key[order])[0]] = True
    starts = np.flatnonzero(is_group_start)
    return [
        *(key[order[starts]] for key in keys),
        np.add.reduceat(counts[order], starts),
    ]
