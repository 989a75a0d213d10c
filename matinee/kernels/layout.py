"""Rating layout for one block of users or movies, built once and reused in every iteration.

A block is built from *links*: rows of ``id``, ``partner``, ``partner_block``, ``partner_hot`` and
``rating``. A user's partner is a movie, and a movie's partner is a user. Ratings are sorted
deterministically so that floating-point rounding does not depend on shuffle order.

Links are shuffled in *link batches*: a task's links for one block, sorted and compressed together.
"""

from collections.abc import Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import (
    distinct,
    pack_binary,
    runs,
    compress_array,
    unpack_binary,
    decompress_array,
)
from matinee.kernels.stored import portions, scan

LINK_BATCH_SCHEMA = "block int, links binary"
_LINK_DTYPE = np.dtype(
    [
        ("id", np.int64),
        ("partner_block", np.int32),
        ("partner", np.int64),
        ("partner_hot", np.bool_),
        ("rating", np.float64),
    ]
)
# A task sorts this many links at a time, using about 200 MB.
_LINKS_PER_BATCH = 2_000_000

_ARRAY_DTYPES = {
    # The block's ids in ascending order. Its vectors are stored in the same order.
    "ids": np.int64,
    # Each id's ratings, with each partner's index in the received vectors. Hot ids have none.
    "sizes": np.int32,
    "rows": np.int32,
    "ratings": np.float32,
    # The partner id and source block of each received vector, in the order received.
    "partners": np.int64,
    "senders": np.int32,
    # The blocks on the other side that need vectors from this block, and the rows each needs.
    "targets": np.int32,
    "target_sizes": np.int32,
    "target_rows": np.int32,
    # The hot partners, with their blocks and the ratings that link them to this block's ids.
    "hot_ids": np.int64,
    "hot_targets": np.int32,
    "hot_sizes": np.int32,
    "hot_rows": np.int32,
    "hot_ratings": np.float64,
    "hot_copies": np.int64,
}
# These have long ascending runs, so they are delta-encoded to compress well.
_SORTED_ARRAYS = {"ids", "partners", "senders", "target_rows"}
BLOCK_SCHEMA = "block int, " + ", ".join(f"{name} binary" for name in _ARRAY_DTYPES)
# The column subsets needed to look up stored vectors, to fit a block, and to route vectors.
PARTNER_COLUMNS = ["partners", "senders"]
BLOCK_RATING_COLUMNS = ["sizes", "rows", "ratings", *PARTNER_COLUMNS]
ROUTING_COLUMNS = ["targets", "target_sizes", "target_rows"]

Arrays = dict[str, np.ndarray]


class Block(SimpleNamespace):
    """A deserialized ``BLOCK_SCHEMA`` row, with its ``number`` and arrays as attributes."""

    def __init__(self, block_row: pa.Table):
        names = _ARRAY_DTYPES.keys() & block_row.column_names
        arrays = {
            name: unpack_binary(block_row[name], _ARRAY_DTYPES[name]) for name in names
        }
        arrays |= {
            name: arrays[name].cumsum(dtype=_ARRAY_DTYPES[name])
            for name in names & _SORTED_ARRAYS
        }
        super().__init__(number=block_row["block"][0].as_py(), **arrays)


def wrap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group links by ``block`` and serialize them as ``LINK_BATCH_SCHEMA`` rows."""
    for chunk in map(pa.Table.from_batches, portions(batches, [], _LINKS_PER_BATCH)):
        blocks = chunk["block"].to_numpy()
        order = np.lexsort((chunk["id"].to_numpy(), blocks))
        columns = {name: chunk[name].to_numpy() for name in _LINK_DTYPE.names}
        (starts, sizes), blobs = runs(blocks[order]), []
        for start, size in zip(starts, sizes):
            links = np.empty(size, _LINK_DTYPE)
            for name, values in columns.items():
                links[name] = values[order[start : start + size]]
            links["id"] = np.diff(links["id"], prepend=0)
            blobs.append(compress_array(links))
        block_ids = blocks[order[starts]]
        yield pa.record_batch(
            {"block": block_ids, "links": pa.array(blobs, pa.binary())}
        )


def _deserialize_links(blobs: Iterable[pa.BinaryScalar]) -> np.ndarray:
    link_batches = [decompress_array(blob, _LINK_DTYPE) for blob in blobs]
    for links in link_batches:
        links["id"] = links["id"].cumsum()
    return np.concatenate([np.empty(0, _LINK_DTYPE), *link_batches])


def build_block(
    link_batches: pa.Table, hot_links: pa.Table, uri: str | None = None
) -> pa.Table:
    """Build one ``BLOCK_SCHEMA`` row from regular ids' ``link_batches`` and hot ids' ``hot_links``.

    A batch with null ``links`` is a placeholder for the block's batches stored under ``uri``.
    """
    block_id = (link_batches if len(link_batches) else hot_links)["block"][:1]
    blobs = [*link_batches["links"].drop_null()]
    if link_batches["links"].null_count:
        blobs += [
            blob
            for batch in scan(f"{uri}/block={block_id[0]}")
            for blob in batch["links"]
        ]
    regular_links = _deserialize_links(blobs)
    links = {
        name: np.concatenate([regular_links[name], hot_links[name].to_numpy()])
        for name in _LINK_DTYPE.names
    }
    ids, links["row"] = distinct(links["id"])
    arrays = {
        "ids": ids,
        **_build_rating_arrays(
            {name: values[: len(regular_links)] for name, values in links.items()},
            len(ids),
        ),
        **_build_routing_arrays(links, len(ids)),
        **_build_hot_partner_arrays(
            links,
            np.r_[
                np.ones(len(regular_links), np.int64), hot_links["copies"].to_numpy()
            ],
        ),
    }
    arrays |= {name: np.diff(arrays[name], prepend=0) for name in _SORTED_ARRAYS}
    blobs = {
        name: pack_binary(arrays[name].astype(dtype), [len(arrays[name])])
        for name, dtype in _ARRAY_DTYPES.items()
    }
    return pa.table({"block": block_id, **blobs})


def _build_rating_arrays(links: Arrays, id_count: int) -> Arrays:
    partners, partner_idx = distinct(links["partner"])
    senders = np.empty(len(partners), np.int32)
    senders[partner_idx] = links["partner_block"]
    # Vectors are received in (sender, id) order, so they can be shuffled without their ids.
    by_sender = np.argsort(senders, kind="stable")
    received_idx = np.argsort(by_sender)
    by_id = np.lexsort((links["rating"], links["row"] * len(partners) + partner_idx))
    return {
        "sizes": np.bincount(links["row"], minlength=id_count),
        "rows": received_idx[partner_idx[by_id]],
        "ratings": links["rating"][by_id],
        "partners": partners[by_sender],
        "senders": senders[by_sender],
    }


def _build_routing_arrays(links: Arrays, id_count: int) -> Arrays:
    routes = links["partner_block"].astype(np.int64) * id_count + links["row"]
    routes = np.sort(routes[~links["partner_hot"]])
    targets, rows = np.divmod(routes[runs(routes)[0]], id_count)
    starts, sizes = runs(targets)
    return {"targets": targets[starts], "target_sizes": sizes, "target_rows": rows}


def _build_hot_partner_arrays(links: Arrays, link_counts: np.ndarray) -> Arrays:
    hot_idx = np.flatnonzero(links["partner_hot"])
    hot_idx = hot_idx[
        np.lexsort([links[name][hot_idx] for name in ("rating", "row", "partner")])
    ]
    starts, sizes = runs(links["partner"][hot_idx])
    return {
        "hot_ids": links["partner"][hot_idx[starts]],
        "hot_targets": links["partner_block"][hot_idx[starts]],
        "hot_sizes": sizes,
        "hot_rows": links["row"][hot_idx],
        "hot_ratings": links["rating"][hot_idx],
        "hot_copies": link_counts[hot_idx],
    }
