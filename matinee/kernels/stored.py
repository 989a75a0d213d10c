"""Look up rows in a Parquet table on shared storage, keeping only the matches in task memory."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs


class TableSource(NamedTuple):
    """A projection of the table at ``uri``; ``columns`` maps stored names to their aliases."""

    uri: str
    columns: dict[str, str]

    def scan(self) -> Iterator[pa.RecordBatch]:
        for batch in scan(self.uri):
            yield batch.select(list(self.columns)).rename_columns(self.columns)


def can_open(uri: str) -> bool:
    """Check whether PyArrow finds a directory at ``uri``; it supports fewer file systems than Spark."""
    try:
        filesystem, path = fs.FileSystem.from_uri(uri)
        return filesystem.get_file_info(path).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def scan(uri: str) -> Iterator[pa.RecordBatch]:
    """Read the Parquet files that Spark wrote to ``uri``, yielding at least one batch per file."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        if entry.extension == "parquet":
            with filesystem.open_input_file(entry.path) as file:
                parquet = pq.ParquetFile(file)
                if parquet.metadata.num_rows:
                    yield from parquet.iter_batches(use_threads=False)
                else:
                    yield pa.RecordBatch.from_pylist([], parquet.schema_arrow)


def attach(
    batches: Iterable[pa.RecordBatch],
    tables: Mapping[str, TableSource],
    inner: bool,
    keys_per_scan: int,
) -> Iterator[pa.RecordBatch]:
    """Join ``batches`` to ``tables``, which maps each join key column to its lookup table.

    A list-typed key column produces lists of values, with a null for each unmatched key.
    """
    for chunk in portions(batches, tables, keys_per_scan):
        lookups = {
            key: _lookup_rows(table, key, chunk) for key, table in tables.items()
        }
        for batch_idx, batch in enumerate(chunk):
            is_matched = np.ones(len(batch), bool)
            for key, (matches, indices) in lookups.items():
                keys = batch[key]
                values = matches.take(indices[batch_idx])
                for name in values.drop_columns(key).column_names:
                    batch = batch.append_column(name, _reshape_like(keys, values[name]))
                if not pa.types.is_list(keys.type):
                    is_matched &= (
                        indices[batch_idx].is_valid().to_numpy(zero_copy_only=False)
                    )
            yield batch.filter(is_matched) if inner else batch
        del lookups, matches, indices


def _flatten_keys(keys: pa.Array) -> pa.Array:
    return keys.flatten() if pa.types.is_list(keys.type) else keys


def _reshape_like(keys: pa.Array, values: pa.Array) -> pa.Array:
    if not pa.types.is_list(keys.type):
        return values
    return pa.ListArray.from_arrays(pc.subtract(keys.offsets, keys.offsets[0]), values)


def portions(
    batches: Iterable[pa.RecordBatch], keys: Iterable[str], target_size: int
) -> Iterator[list[pa.RecordBatch]]:
    """Group consecutive batches into chunks of about ``target_size`` rows or flattened key values."""
    chunk, chunk_size = [], 0
    for batch in batches:
        chunk.append(batch)
        chunk_size += max(
            [len(batch), *(len(_flatten_keys(batch[key])) for key in keys)]
        )
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _lookup_rows(
    table: TableSource, key: str, chunk: list[pa.RecordBatch]
) -> tuple[pa.RecordBatch, list[pa.Array]]:
    """Return the table rows matching the chunk's keys, and each batch's indices into those rows."""
    lookup_keys = pa.chunked_array([_flatten_keys(batch[key]) for batch in chunk])
    distinct_keys = pd.Index(lookup_keys.unique().drop_null().to_numpy())
    matches = pa.concat_batches(
        [
            batch.filter(distinct_keys.get_indexer(batch[key].to_numpy()) >= 0)
            for batch in table.scan()
        ]
    )
    indices = pc.index_in(lookup_keys.combine_chunks(), matches[key])
    ends = np.cumsum([len(keys) for keys in lookup_keys.chunks])
    return matches, [
        indices[end - len(keys) : end] for keys, end in zip(lookup_keys.chunks, ends)
    ]
