"""Split tokenized documents into chunks that fit a training sequence."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import pack_binary
from matinee.llm.kernels.bpe import Encoder
from matinee.llm.kernels.texts import portions, expand_runs


def tokenize_and_chunk(
    batches: Iterable[pa.RecordBatch],
    encoder: Encoder,
    chunk_size: int,
    separator_id: int,
    sub_batch_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize each ``doc_id``'s ``text`` into chunks of ``chunk_size`` ids, remainder first."""
    for batch in batches:
        row_offset = 0
        for texts in portions(batch["text"], sub_batch_bytes):
            ids, offsets = encoder.encode(texts).joined_ids()
            sizes = np.diff(offsets) + 1
            text_idx, chunk_idx = expand_runs(-(-sizes // chunk_size))
            ends = ((sizes - 1) % chunk_size + 1)[text_idx] + chunk_idx * chunk_size
            starts = np.maximum(ends - chunk_size, 0)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_offset + text_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": pack_binary(
                        np.insert(ids, offsets[1:], separator_id), ends - starts
                    ),
                }
            )
            row_offset += len(texts)
    pa.default_memory_pool().release_unused()
