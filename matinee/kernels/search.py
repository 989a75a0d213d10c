"""Top-k vector search of one shard for a query stream, or of many shards for a query partition."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import to_matrix
from matinee.kernels.cells import SAMPLE_PER_CELL, VoronoiCells
from matinee.kernels.stored import portions, scan

# Scores are computed in blocks of this many queries and items, which fit in the CPU cache.
_QUERY_BLOCK_SIZE = 512
_ITEM_BLOCK_SIZE = 1024
# Number of nearest cells that a query probes first.
_INITIAL_PROBE_CELLS = 8
# The start and exclusive end of a range in a shard, and a mask of the queries that scan it.
ScanRange = tuple[int, int, np.ndarray]
# Maps query vectors to shard ids in search order, each with a score upper bound per query.
Route = Callable[[np.ndarray], Iterable[tuple[int, np.ndarray]]]


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


class VectorShard:
    """A searchable shard of ``item`` and ``vector`` rows, sorted by descending vector norm."""

    _queries_at_once = _QUERY_BLOCK_SIZE

    def __init__(self, items: pa.Table):
        items = items.sort_by("item")
        ids = items["item"].to_numpy()
        vectors = to_matrix(items["vector"])
        order = np.argsort(self._arrange(vectors), kind="stable")
        self.ids = ids[order]
        self.vectors = vectors[order]
        self._by_id = np.argsort(self.ids)

    def _arrange(self, vectors: np.ndarray) -> np.ndarray:
        """Return the sort key of each item."""
        return -_row_norms(vectors)

    def _stretches(
        self, vectors: np.ndarray, top_scores: np.ndarray
    ) -> Iterator[ScanRange]:
        """Yield ranges that may improve ``top_scores``, which the caller updates between yields."""
        norms = _row_norms(vectors)
        for start in range(0, len(self.ids), _ITEM_BLOCK_SIZE):
            # A dot product is at most the product of the norms, and item norms are descending.
            is_active = norms * np.linalg.norm(self.vectors[start]) > top_scores[:, -1]
            if not is_active.any():
                return
            yield start, start + _ITEM_BLOCK_SIZE, is_active

    def search(
        self, batches: Iterable[pa.RecordBatch], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top ``k`` items scoring above ``floor``, excluding ``banned`` ones."""
        for batch in batches:
            for start in range(0, batch.num_rows, self._queries_at_once):
                yield self._search_block(batch.slice(start, self._queries_at_once), k)

    def _search_block(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        vectors = to_matrix(queries["vector"])
        banned_rows, banned_idx = self._banned(queries["banned"])
        top_scores = np.repeat(queries["floor"].to_numpy()[:, None], k, axis=1)
        top_idx = np.full(top_scores.shape, -1)
        for start, end, is_active in self._stretches(vectors, top_scores):
            rows = np.flatnonzero(is_active)
            scores = vectors[rows] @ self.vectors[start:end].T
            in_range = slice(*np.searchsorted(banned_idx, [start, end]))
            row = banned_rows[in_range]
            column = banned_idx[in_range] - start
            scores[
                np.searchsorted(rows, row[is_active[row]]), column[is_active[row]]
            ] = -np.inf
            _update_top_k(scores, rows, start, top_scores, top_idx)
        row, rank = np.nonzero(top_idx >= 0)
        return pa.record_batch(
            {
                "query": queries["query"].to_numpy()[row],
                "position": (rank + 1).astype(np.int32),
                "item": self.ids[top_idx[row, rank]],
                "score": top_scores[row, rank],
            }
        )

    def _banned(self, banned_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query row and item index of each banned item in this shard, in index order."""
        rows = np.repeat(
            np.arange(len(banned_lists)),
            banned_lists.value_lengths().fill_null(0).to_numpy(),
        )
        items = banned_lists.flatten().to_numpy()
        item_idx = self._by_id.take(
            np.searchsorted(self.ids, items, sorter=self._by_id), mode="clip"
        )
        present = np.flatnonzero(self.ids[item_idx] == items)
        order = present[np.argsort(item_idx[present])]
        return rows[order], item_idx[order]


class UnitVectorShard(VectorShard):
    """A shard of unit or zero vectors, clustered by direction into :class:`VoronoiCells`."""

    # Cells are smaller than item blocks, and only a subset of the queries probes each one.
    _queries_at_once = 4 * _QUERY_BLOCK_SIZE

    def _arrange(self, vectors: np.ndarray) -> np.ndarray:
        sample_size = SAMPLE_PER_CELL * 2 * math.isqrt(len(vectors))
        self._cells = VoronoiCells(
            np.random.default_rng(0).permutation(vectors)[:sample_size]
        )
        cell_ids = self._cells.homes(vectors)
        self._margins = self._cells.margins(vectors, cell_ids)
        offsets = np.cumulative_sum(np.bincount(cell_ids), include_initial=True)
        self._pieces = [
            (cell, start, min(start + _ITEM_BLOCK_SIZE, cell_end))
            for cell, (cell_start, cell_end) in enumerate(pairwise(offsets))
            for start in range(cell_start, cell_end, _ITEM_BLOCK_SIZE)
        ]
        return cell_ids

    def _stretches(
        self, vectors: np.ndarray, top_scores: np.ndarray
    ) -> Iterator[ScanRange]:
        """Yield each query's nearest cells first, since their scores prune the most other cells."""
        upper_bounds = self._cells.ceilings(vectors, self._margins)
        num_probes = min(_INITIAL_PROBE_CELLS, len(self._cells))
        is_near = (
            upper_bounds >= np.partition(upper_bounds, -num_probes)[:, [-num_probes]]
        )
        for probe_mask in (is_near, ~is_near):
            masked_bounds = np.where(probe_mask, upper_bounds, -np.inf).T.copy()
            for cell, start, end in self._pieces:
                if (is_active := masked_bounds[cell] > top_scores[:, -1]).any():
                    yield start, end, is_active


def find_candidate_cells(
    cells: VoronoiCells, vectors: pa.Array, thresholds: pa.Array
) -> pa.ListArray:
    """Return, for each vector, the cells that may contain an item scoring above its threshold."""
    results = []
    for chunk, chunk_thresholds in zip(
        cells.portions(to_matrix(vectors)), cells.portions(thresholds.to_numpy())
    ):
        is_candidate = cells.ceilings(chunk) > chunk_thresholds[:, None]
        offsets = np.cumulative_sum(
            is_candidate.sum(axis=1), dtype=np.int32, include_initial=True
        )
        results.append(
            pa.ListArray.from_arrays(
                offsets, np.nonzero(is_candidate)[1].astype(np.int32)
            )
        )
    return pa.concat_arrays(results)


def longest_first(
    longest: Mapping[int, float], vectors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route queries through shards numbered by descending maximum norm, given in ``longest``."""
    norms = _row_norms(vectors)
    for shard_id in sorted(longest):
        yield shard_id, norms * longest[shard_id]


def route_nearest_first(
    regions: VoronoiCells, shard_counts: Sequence[int], vectors: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Route queries through shards numbered by region, highest mean upper bound first."""
    upper_bounds = np.concatenate(
        [regions.ceilings(chunk) for chunk in regions.portions(vectors)]
    )
    shard_regions = np.repeat(np.arange(len(regions)), shard_counts)
    for shard_id in np.argsort(
        -upper_bounds.mean(axis=0)[shard_regions], kind="stable"
    ):
        yield shard_id, upper_bounds[:, shard_regions[shard_id]]


def search_streamed_items(
    queries: pa.Table, items: Iterable[pa.RecordBatch], k: int, shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a stream of ``items`` into shards and yield each query's top ``k`` per shard."""
    for chunk in portions(items, [], shard_size):
        yield from VectorShard(pa.Table.from_batches(chunk)).search(
            queries.to_batches(), k
        )


def search_stored_shards(
    queries: pa.Table,
    banned: pa.Table,
    uris: Mapping[int, str],
    route: Route,
    k: int,
    shard_class: type[VectorShard],
) -> pa.Table:
    """Return each query's top ``k`` items across the shards at ``uris``, loading one at a time."""
    if not len(queries):
        return pa.table({})
    queries = queries.sort_by("query")
    ids = queries["query"].to_numpy()
    vectors = queries["vector"]
    query_columns = {
        "query": np.arange(len(ids)),
        "vector": vectors,
        "banned": _group_items_by_query(ids, banned),
    }
    # Each row holds the running top k, followed by space for the next shard's top k.
    scores, items = np.full((len(ids), 2 * k), -np.inf), np.zeros(
        (len(ids), 2 * k), np.int64
    )
    for shard_id, upper_bounds in route(to_matrix(vectors)):
        thresholds = scores[:, k - 1]
        active_queries = pa.table(query_columns | {"floor": thresholds}).filter(
            upper_bounds > thresholds
        )
        if shard_id not in uris or not len(active_queries):
            continue
        shard = shard_class(pa.Table.from_batches(scan(uris[shard_id])))
        for hits in shard.search(active_queries.to_batches(), k):
            idx = hits["query"].to_numpy(), hits["position"].to_numpy() + k - 1
            scores[idx], items[idx] = hits["score"].to_numpy(), hits["item"].to_numpy()
        order = np.lexsort((items, -scores))
        scores, items = (
            np.take_along_axis(values, order, axis=1) for values in (scores, items)
        )
        scores[:, k:] = -np.inf
    row, rank = np.nonzero(scores > -np.inf)
    return pa.table(
        {
            "query": ids[row],
            "position": (rank + 1).astype(np.int32),
            "item": items[row, rank],
            "score": scores[row, rank],
        }
    )


def _group_items_by_query(query_ids: np.ndarray, pairs: pa.Table) -> pa.ListArray:
    """Collect the items in ``pairs`` for each of ``query_ids``, which must be sorted ascending."""
    pairs = pairs.filter(np.isin(pairs["query"].to_numpy(), query_ids)).sort_by("query")
    offsets = np.r_[np.searchsorted(pairs["query"].to_numpy(), query_ids), len(pairs)]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pairs["item"].to_numpy())


def _update_top_k(scores, rows, start, top_scores, top_idx) -> None:
    """Merge each row's highest ``scores`` into the sorted ``top_scores`` and ``top_idx`` in place."""
    while len(rows):
        column = scores.argmax(axis=1)
        row_max = scores[np.arange(len(rows)), column]
        is_better = row_max > top_scores[rows, -1]
        rows = rows[is_better]
        scores = scores[is_better]
        column = column[is_better]
        scores[np.arange(len(rows)), column] = -np.inf
        top_scores[rows, -1], top_idx[rows, -1] = row_max[is_better], start + column
        order = np.argsort(-top_scores[rows], axis=1, kind="stable")
        top_scores[rows] = np.take_along_axis(top_scores[rows], order, axis=1)
        top_idx[rows] = np.take_along_axis(top_idx[rows], order, axis=1)
