"""One tile of the movie-by-movie matrix of common fans."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import distinct, runs

_PAIR_COLUMNS = ["movieid", "similar_movieid", "fan_sum", "heavy", "counted"]
PAIR_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS)
_TERMS_PER_BAND = 1 << 17


def count_common_fans(likes: pa.Table, k: int, at_least: int) -> pa.Table:
    """The fans that a tile's left and right movies have in common, as rows of ``PAIR_COUNTS``.

    These are the ``counted`` users of ``likes``, and the ``heavy`` ones in both bit sets.
    A ``complete`` tile holds all fans, so it returns only each movie's ``k`` best partners.
    A slice of a tile returns all its counts, to be added to those of the other slices.
    """
    ids, movie = distinct(likes["movieid"].to_numpy())
    _, user = distinct(likes["userid"].to_numpy())
    fans, heavy = np.empty((2, len(ids)), np.int64)
    fans[movie], heavy[movie] = likes["fans"].to_numpy(), likes["heavy_fans"].to_numpy()
    is_complete = likes["complete"][0].as_py()

    def best_of(cells: np.ndarray) -> np.ndarray:
        a, b, counted = cells
        shared = counted + _count_common_bits(heavy[a], heavy[b])
        return cells[
            :, _top_k_per_group(a, b, shared / (fans[a] + fans[b] - shared), k)
        ]

    kept = [np.empty((3, 0), np.int64)]
    for cells in _sparse_product(
        user, movie, likes["is_left"].to_numpy(), likes["is_right"].to_numpy()
    ):
        if is_complete:
            a, b, counted = cells
            cells = cells[
                :, counted + _count_common_bits(heavy[a], heavy[b]) >= at_least
            ]
        kept += [cells, cells[[1, 0, 2]]]
        if is_complete and sum(some.size for some in kept) > 2 * kept[0].size:
            kept = [best_of(np.hstack(kept))]
    a, b, counted = best_of(np.hstack(kept)) if is_complete else np.hstack(kept)
    pairs = [
        ids[a],
        ids[b],
        fans[a] + fans[b],
        _count_common_bits(heavy[a], heavy[b]),
        counted,
    ]
    return pa.table(pairs, _PAIR_COLUMNS)


def _count_common_bits(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.bitwise_count(first & second).astype(np.int64)


def top_k_by_heavy_fans(
    batches: Iterable[pa.RecordBatch], contenders: pa.Table, k: int, at_least: int
) -> Iterator[pa.RecordBatch]:
    """Each movie's ``k`` best ``contenders`` if only heavy fans are shared, as ``PAIR_COUNTS``."""
    names = ["movieid", "fans", "heavy_fans"]
    fewest_fans_first = contenders.sort_by(
        [("fans", "ascending"), ("movieid", "ascending")]
    )
    other_ids, other_fans, other_sets = (
        fewest_fans_first[name].to_numpy() for name in names
    )
    for batch in batches:
        ids, fans, bit_sets = (batch[name].to_numpy() for name in names)
        for bit_set in np.unique(bit_sets):
            own, shared = np.flatnonzero(bit_sets == bit_set), _count_common_bits(
                other_sets, bit_set
            )
            sizes = range(at_least, shared.max() + 1)
            best = np.concatenate(
                [np.flatnonzero(shared == size)[: k + 1] for size in sizes]
            )
            a, b = np.nonzero(ids[own, None] != other_ids[best])
            a, b = own[a], best[b]
            similarity = shared[b] / (fans[a] + other_fans[b] - shared[b])
            top = _top_k_per_group(a, other_ids[b], similarity, k)
            a, b = a[top], b[top]
            pairs = [
                ids[a],
                other_ids[b],
                fans[a] + other_fans[b],
                shared[b],
                np.zeros_like(a),
            ]
            yield pa.record_batch(pairs, _PAIR_COLUMNS)


def _sparse_product(
    user: np.ndarray, movie: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[np.ndarray]:
    """Row, column and value of each non-zero cell in the product of the left and right likes.

    They come in bands of whole rows, so that only one band's terms are in memory at a time.
    """
    rights_per_user = np.bincount(user[right], minlength=user.max() + 1)
    rights_by_user = movie[right][np.argsort(user[right])]
    user_ends = np.cumsum(rights_per_user)
    lefts = np.flatnonzero(left)[np.argsort(movie[left])]
    is_diagonal = (left & right).any()
    rows, _ = runs(movie[lefts])
    terms_before = np.cumulative_sum(
        rights_per_user[user[lefts]], include_initial=True
    )[rows]
    bands, _ = runs(terms_before // _TERMS_PER_BAND)
    for band in np.split(lefts, rows[bands[1:]]):
        sizes = rights_per_user[user[band]]
        ends = user_ends[user[band]]
        a = np.repeat(movie[band], sizes)
        b = rights_by_user[
            np.arange(len(a)) + np.repeat(ends - np.cumsum(sizes), sizes)
        ]
        if is_diagonal:
            # A tile on the diagonal has the same movies on both sides, so half of it is enough.
            a, b = a[a < b], b[a < b]
        cells, counts = np.unique(a * len(movie) + b, return_counts=True)
        yield np.stack([*np.divmod(cells, len(movie)), counts])


def _top_k_per_group(
    group: np.ndarray, tie_break: np.ndarray, score: np.ndarray, k: int
):
    """Indices of each group's ``k`` best entries, by group, falling score and tie break."""
    order = np.lexsort((tie_break, -score, group))
    starts, sizes = runs(group[order])
    return order[np.arange(len(order)) - np.repeat(starts, sizes) < k]
