"""Per-task kernels for alternating least squares (ALS) on one block of users or movies.

An id's factor vector is solved from its *moments* V^T [V r] (the augmented normal equations), where
V holds the partner's vector for each of its ratings r. Moments are sums over ratings, so those of a
hot id can be aggregated from partial sums.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    to_list_array,
    to_matrix,
    pack_binary,
    runs,
    compress_array,
    unpack_binary,
    decompress_array,
)
from matinee.kernels.layout import PARTNER_COLUMNS, Block
from matinee.kernels.stored import scan

# A message holds packed vectors, or partial moments over ``rating_count`` ratings of a hot ``id``.
# A broadcast message (addressed to ``_ALL_BLOCKS``) holds all of its sender's vectors, with their
# delta-encoded ids in ``owners``; both arrays are compressed.
MESSAGE_SCHEMA = "block int, sender int, numbers binary, id bigint, rating_count bigint, owners binary"
_ALL_BLOCKS = -1
FACTORS_SCHEMA = "id bigint, rating_count bigint, factors array<float>"

# Number of rows of V to multiply per batch, sized to fit in the CPU cache.
_STACK_ROWS = 4096


@dataclass(frozen=True)
class RidgeSolver:
    """Least squares solver with L2 regularization of ``penalty`` times the rating count."""

    rank: int
    penalty: float

    def solve(self, moments: np.ndarray, counts: np.ndarray) -> np.ndarray:
        gram = moments[:, :, :-1]
        diagonal = np.einsum("ijj->ij", gram)
        # The relative term keeps the matrix nonsingular when an extreme rating dwarfs the penalty.
        diagonal += self.penalty * counts[:, None] + 1e-14 * diagonal
        return np.linalg.solve(gram, moments[:, :, -1:])[:, :, 0]


def announce(stored: pa.Table, given: pa.Table) -> pa.Table:
    """Build a block's outgoing messages from the ``id`` and ``factors`` rows in ``given``.

    Randomly initialized factors (flagged ``drawn``) are used only for ids with no other factors.
    """
    if not len(stored):
        return pa.table({})
    block = Block(stored)
    given = given.sort_by([("id", "ascending"), ("drawn", "ascending")])
    vectors = to_matrix(given["factors"])[
        np.searchsorted(given["id"].to_numpy(), block.ids)
    ]
    return _build_outgoing_messages(block, vectors.astype(np.float32))


def fit_block_messages(
    solver: RidgeSolver, stored: pa.Table, messages: pa.Table
) -> pa.Table:
    """Fit a block from its incoming ``messages`` and return its outgoing messages."""
    block = Block(stored)
    vectors, _ = _fit_block(solver, block, messages)
    return _build_outgoing_messages(block, vectors)


def fit_block_factors(
    solver: RidgeSolver, stored: pa.Table, messages: pa.Table
) -> pa.Table:
    """Fit a block and return its rows of ``id``, ``rating_count`` and ``factors``."""
    block = Block(stored)
    vectors, counts = _fit_block(solver, block, messages)
    return pa.table(
        {"id": block.ids, "rating_count": counts, "factors": to_list_array(vectors)}
    )


def with_stored_mail(
    step: Callable[[pa.Table, pa.Table], pa.Table],
    uri: str,
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply ``step`` to each block and its incoming messages, read from ``uri``."""
    for batch in blocks:
        for row in range(len(batch)):
            stored = pa.table(batch.slice(row, 1))
            recipient = Block(stored.select(["block", *PARTNER_COLUMNS]))
            yield from step(
                stored, _select_block_messages(recipient, scan(uri))
            ).to_batches()


def _select_block_messages(
    block: Block, message_batches: Iterable[pa.RecordBatch]
) -> pa.Table:
    """Return a block's direct messages, plus one with its partners' vectors from broadcasts."""
    selected, chunks = [], {}
    for batch in message_batches:
        targets = batch["block"].to_numpy()
        senders = batch["sender"].to_numpy()
        selected.append(pa.table(batch.take(np.flatnonzero(targets == block.number))))
        for row in np.flatnonzero(targets == _ALL_BLOCKS):
            start, end = np.searchsorted(
                block.senders, [senders[row], senders[row] + 1]
            )
            if start < end:
                vector_ids = decompress_array(batch["owners"][row], np.int64).cumsum()
                partner_indices = np.searchsorted(vector_ids, block.partners[start:end])
                chunks[start] = decompress_array(
                    batch["numbers"][row], np.float32, partner_indices
                )
    if chunks:
        vectors = np.concatenate([chunks[start] for start in sorted(chunks)])
        selected.append(
            _build_message_table(
                block, [block.number], pack_binary(vectors, [len(vectors)])
            )
        )
    return pa.concat_tables(selected)


def _compute_moments(
    vectors: np.ndarray,
    sizes: np.ndarray,
    vector_indices: np.ndarray,
    ratings: np.ndarray,
    weights: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices and moments of contiguous rating groups, batched by group size."""
    padded = np.pad(vectors, [(0, 0), (0, 1)])
    offsets = np.cumsum(sizes) - sizes
    size_order = np.argsort(sizes)
    size_order = size_order[sizes[size_order] > 0]
    for start, count in zip(*runs(sizes[size_order])):
        group_size = sizes[size_order[start]]
        batch_size = _STACK_ROWS // (group_size + padded.shape[1]) + 1
        for batch_start in range(start, start + count, batch_size):
            group_indices = size_order[
                batch_start : min(batch_start + batch_size, start + count)
            ]
            rating_indices = offsets[group_indices, None] + np.arange(group_size)
            augmented = padded.take(vector_indices[rating_indices], axis=0).astype(
                np.float64
            )
            augmented[:, :, -1] = ratings[rating_indices]
            weighted = (
                augmented
                if weights is None
                else augmented * weights[rating_indices, None]
            )
            yield group_indices, augmented[:, :, :-1].swapaxes(1, 2) @ weighted


def _fit_block(
    solver: RidgeSolver, block: Block, messages: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the factor vector and rating count for each id in the block."""
    vectors = np.empty((len(block.ids), solver.rank), np.float32)
    counts = block.sizes.astype(np.int64)

    sender_order = np.argsort(messages["sender"].to_numpy())
    vector_message_rows = sender_order[
        messages["id"].is_null().to_numpy()[sender_order]
    ]
    payloads = [messages["numbers"][row] for row in vector_message_rows]
    partner_vectors = unpack_binary(payloads, np.float32).reshape(-1, solver.rank)
    for indices, moments in _compute_moments(
        partner_vectors, block.sizes, block.rows, block.ratings
    ):
        vectors[indices] = solver.solve(moments, counts[indices])

    partials = messages.drop_columns("owners").drop_null().sort_by("id")
    hot_ids, offsets = np.unique(partials["id"].to_numpy(), return_index=True)
    partial_moments = unpack_binary(partials["numbers"], np.float64).reshape(
        -1, solver.rank, solver.rank + 1
    )
    hot_indices = np.searchsorted(block.ids, hot_ids)
    counts[hot_indices] = np.add.reduceat(partials["rating_count"].to_numpy(), offsets)
    vectors[hot_indices] = solver.solve(
        np.add.reduceat(partial_moments, offsets), counts[hot_indices]
    )
    return vectors, counts


def _build_message_table(
    sender: Block, targets, payloads: pa.Array, ids=None, counts=None, owners=None
) -> pa.Table:
    nulls = pa.nulls(len(targets), pa.int64())
    return pa.table(
        {
            "block": np.asarray(targets, np.int32),
            "sender": np.full(len(targets), sender.number, np.int32),
            "numbers": payloads,
            "id": nulls if ids is None else ids,
            "rating_count": nulls if counts is None else counts,
            "owners": pa.nulls(len(targets), pa.binary()) if owners is None else owners,
        }
    )


def _build_outgoing_messages(block: Block, vectors: np.ndarray) -> pa.Table:
    """Build messages with vectors for regular partners and partial moments for hot partners.

    A block loaded without its routing columns broadcasts its vectors to all blocks.
    """
    if hasattr(block, "targets"):
        payloads = pack_binary(
            vectors.take(block.target_rows, axis=0), block.target_sizes
        )
        messages = [_build_message_table(block, block.targets, payloads)]
    else:
        id_deltas = np.diff(block.ids, prepend=0)
        payloads, encoded_ids = (
            pa.array([compress_array(values)]) for values in (vectors, id_deltas)
        )
        messages = [
            _build_message_table(block, [_ALL_BLOCKS], payloads, owners=encoded_ids)
        ]

    counts = np.add.reduceat(
        block.hot_copies, np.cumsum(block.hot_sizes) - block.hot_sizes
    )
    hot_links = block.hot_sizes, block.hot_rows, block.hot_ratings, block.hot_copies
    for hot_indices, moments in _compute_moments(vectors, *hot_links):
        partial_moments = pack_binary(moments, np.ones(len(hot_indices), int))
        targets = block.hot_targets[hot_indices]
        ids = block.hot_ids[hot_indices]
        messages.append(
            _build_message_table(
                block, targets, partial_moments, ids, counts[hot_indices]
            )
        )
    return pa.concat_tables(messages)
