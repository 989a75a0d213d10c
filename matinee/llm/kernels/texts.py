"""Convert text batches to flat NumPy arrays and results to Arrow. Nulls count as empty text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike, DTypeLike

# Polynomial hash base: 2**64 divided by the golden ratio. It is odd, so invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15
# The multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def portions(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split into consecutive batches of whole texts, each at most ``batch_bytes`` plus one text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    split_points = np.r_[
        0, np.flatnonzero(np.diff(ends // batch_bytes)) + 1, len(texts)
    ]
    return (texts[start:end] for start, end in zip(split_points, split_points[1:]))


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    large_strings = texts.fill_null("").cast(pa.large_string())
    _, offset_buffer, data = large_strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(large_strings) + 1, 8 * large_strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with a newline after each text, and the text offsets."""
    strings = texts.fill_null("").to_pylist()
    joined = "\n".join([*strings, ""]).encode("utf-32-le")
    return np.frombuffer(joined, np.int32), sizes_to_offsets(
        [len(string) + 1 for string in strings]
    )


def map_code_points(
    code_points: np.ndarray, func: Callable[[str], int], dtype: DTypeLike
) -> np.ndarray:
    """Map ``func`` over the code points, calling it once per distinct character."""
    counts = np.bincount(code_points)
    lookup_table = np.zeros(len(counts), dtype)
    distinct_points = np.flatnonzero(counts)
    lookup_table[distinct_points] = [
        func(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table.take(code_points)


def sizes_to_offsets(sizes: ArrayLike) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64s, so each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each span's content."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        _powers(HASH_BASE, len(values)) * values.astype(np.uint64), out=prefix_sums[1:]
    )
    inverse_powers = _powers(pow(HASH_BASE, -1, 2**64), len(values))
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def _powers(base: int, count: int, block_size: int = 1024) -> np.ndarray:
    """Return ``base`` raised to the powers 0 to ``count - 1``, modulo 2**64."""

    def geometric_sequence(ratio: int, length: int) -> np.ndarray:
        return np.cumulative_prod(
            np.full(length - 1, ratio, np.uint64), include_initial=True
        )

    block_powers = geometric_sequence(
        pow(base, block_size, 2**64), count // block_size + 1
    )
    return np.multiply.outer(
        block_powers, geometric_sequence(base, block_size)
    ).ravel()[:count]


def to_struct_array(**fields: ArrayLike) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), names=list(fields)
    )


def to_struct_lists(
    owners: np.ndarray, count: int, **fields: ArrayLike
) -> pa.ListArray:
    """Group structs into ``count`` lists by ``owners``, their list indices in ascending order."""
    offsets = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, to_struct_array(**fields))
