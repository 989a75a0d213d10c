"""Compute SimHash fingerprints and find connected components within each bucket."""

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from matinee.llm.kernels.texts import sizes_to_offsets, expand_runs

_SEED = 42
# Row v holds the eight bits of the byte v, least significant first.
_BYTE_TO_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)
_BYTE_OFFSETS = 256 * np.arange(8, dtype=np.uint16)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash: the bits set in more than half of its shingles' XXH64 hashes."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ):
        if words := text.lower().split():
            shifted = [
                words[offset:] for offset in range(min(shingle_words, len(words)))
            ]
            shingles = map(b" ".join, zip(*shifted))
            hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
            byte_bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
            counts = np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
            majority_bits[row] = 2 * (counts @ _BYTE_TO_BITS).ravel() > len(hashes)
    return pa.array(np.packbits(majority_bits, bitorder="little").view("<i8"))


def find_spanning_edges(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield the edges (``a``, ``b``) of a spanning forest over each ``members`` list.

    Members are neighbours if their Hamming distance is at most ``radius``. Each list yields fewer
    edges than it has members, regardless of the number of neighbouring pairs.
    """
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_ends = sizes_to_offsets(sizes)[1:][expand_runs(sizes)[0]]
        unsigned = members.view(np.uint64)
        parents = np.arange(len(members))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_ends[left]]
            matched = left[
                np.bitwise_count(unsigned[left] ^ unsigned[left + offset]) <= radius
            ]
            _union(parents, matched, matched + offset)
        linked = np.flatnonzero(parents != np.arange(len(members)))
        yield pa.record_batch(
            {"a": members[_find_roots(parents, linked)], "b": members[linked]}
        )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((parent_nodes := parents[nodes]) != nodes).any():
        nodes = parent_nodes
    return nodes


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        disjoint = left != right
        left, right = (
            np.minimum(left, right)[disjoint],
            np.maximum(left, right)[disjoint],
        )
        np.minimum.at(parents, right, left)
