"""Sliding-window search for text whose SimHash is close to that of a benchmark item."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.llm.kernels.texts import (
    HASH_BASE,
    sizes_to_offsets,
    to_code_points,
    mix64,
    map_code_points,
    portions,
    span_hashes,
    to_struct_lists,
    expand_runs,
)

# Number of shingles to fingerprint, or index entries to compare, per batch.
_BATCH_SIZE = 1 << 15
_ITEM_BYTES_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class MatchSettings:
    """Match thresholds: Hamming distance at most ``radius``, Jaccard at least ``min_similarity``.

    At a similarity of 0.8, fingerprints differ in 10 of 64 bits on average, and in over 19 for one
    pair in a thousand. ``block_bits`` (4, 8 or 16) affects only the index layout, not the results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 19
    block_bits: int = 8


def _folded(character: str) -> int:
    return ord(character.lower()[0]) if character.isalnum() else 0


class Shingles:
    """Flattened word shingles for a batch of texts; ``bounds`` holds the per-text offsets.

    Words are lowercased alphanumeric runs. Shingles are weighted by the total length of their
    words, so short function words count least. A text with too few words forms a single shingle.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        code_points, self._origins = to_code_points(texts)
        self._letters = map_code_points(code_points, _folded, np.int32)
        word_boundaries = np.flatnonzero(np.diff(self._letters != 0, prepend=False))
        self._starts = word_boundaries[::2]
        self._ends = word_boundaries[1::2]
        word_offsets = np.searchsorted(self._starts, self._origins)
        word_counts = np.diff(word_offsets)
        shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
        self.bounds = sizes_to_offsets(shingle_counts)
        text_indices, positions = expand_runs(shingle_counts)
        self._first = word_offsets[text_indices] + positions
        self._after = self._first + np.minimum(word_counts, shingle_words)[text_indices]

        word_hashes = span_hashes(self._letters, self._starts, self._ends)
        self.hashes = mix64(
            span_hashes(word_hashes, self._first, self._after) + np.uint64(HASH_BASE)
        )
        cumulative_chars = sizes_to_offsets(self._ends - self._starts)
        self.weights = cumulative_chars[self._after] - cumulative_chars[self._first]

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the weighted SimHash of each shingle range using prefix sums."""
        run_indices, positions = expand_runs(ends - starts)
        indices = np.unique(starts[run_indices] + positions)
        bits = np.unpackbits(self.hashes[indices].view(np.uint8)).reshape(-1, 64)
        signed_weights = (2 * bits.astype(np.int64) - 1) * self.weights[indices, None]
        prefix_sums = np.cumulative_sum(signed_weights, axis=0, include_initial=True)
        bit_sums = (
            prefix_sums[np.searchsorted(indices, ends)]
            - prefix_sums[np.searchsorted(indices, starts)]
        )
        return np.packbits(bit_sums > 0).view(np.uint64)

    def bag(self, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a range, keyed by words, not hash."""
        first_word = self._first[start]
        last_word = self._after[end - 1] - 1
        code_points = self._letters[self._starts[first_word] : self._ends[last_word]]
        words = code_points.tobytes().decode("utf-32-le").replace("\0", " ").split()
        shingle_words = self._after[start] - first_word
        shingle_weights = Counter()
        for position, weight in enumerate(self.weights[start:end].tolist()):
            shingle_weights[tuple(words[position : position + shingle_words])] += weight
        return shingle_weights

    def offsets(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Return the start and end character offsets of a shingle range within its text."""
        first_word = self._first[start]
        last_word = self._after[end - 1] - 1
        text_start = self._origins[text_idx]
        return self._starts[first_word] - text_start, self._ends[last_word] - text_start


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) of fingerprints, keyed by group id.

    Fingerprints are split into blocks, and each block is probed with all values within its radius.
    The block radii are just large enough that exceeding all of them exceeds the overall radius,
    so there are no false negatives.
    """

    def __init__(
        self,
        fingerprints: np.ndarray,
        group_ids: np.ndarray,
        radius: int,
        block_bits: int,
    ):
        self._fingerprints = fingerprints
        self._radius = radius
        self._bits = block_bits
        num_blocks = 64 // block_bits
        distances = np.bitwise_count(np.arange(1 << block_bits))
        block_radii = (radius - np.arange(num_blocks)) // num_blocks
        self._probed_blocks, self._flips = np.nonzero(distances <= block_radii[:, None])
        keys = self._block_keys(fingerprints, group_ids)
        order = np.argsort(keys, axis=None, kind="stable")
        self._keys = keys.ravel()[order]
        self._entries = order // keys.shape[1]

    def _block_keys(
        self, fingerprints: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        shifts = np.arange(0, 64, self._bits)
        values = (fingerprints.view(np.int64)[:, None] >> shifts) & (
            (1 << self._bits) - 1
        )
        return ((64 * group_ids[:, None] + shifts) << self._bits) | values

    def search(self, queries: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return the distinct (query, entry) index pairs in the same group and within the radius."""
        probes = (
            self._block_keys(queries, group_ids)[:, self._probed_blocks] ^ self._flips
        )
        bucket_starts = np.searchsorted(self._keys, probes.ravel())
        bucket_sizes = (
            np.searchsorted(self._keys, probes.ravel(), side="right") - bucket_starts
        )
        hits, pairs = np.flatnonzero(bucket_sizes), []
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(bucket_sizes[hits]) // _BATCH_SIZE)) + 1
        )
        for batch in np.split(hits, split_points):
            run_indices, positions = expand_runs(bucket_sizes[batch])
            query_idx = batch[run_indices] // probes[:1].size
            entry_idx = self._entries[bucket_starts[batch][run_indices] + positions]
            in_radius = (
                np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
                <= self._radius
            )
            pairs.append(np.column_stack([query_idx[in_radius], entry_idx[in_radius]]))
        return np.unique(np.concatenate(pairs), axis=0)


class BenchmarkIndex:
    """Index of benchmark item fingerprints, grouped by shingle count."""

    def __init__(self, ids: pa.Array, texts: pa.Array, settings: MatchSettings):
        self._ids = ids
        self._texts = texts
        self._settings = settings
        batch_features = map(self._describe, portions(texts, _ITEM_BYTES_PER_BATCH))
        sizes, weights, fingerprints, hashes = map(np.concatenate, zip(*batch_features))
        self._index = HammingIndex(
            fingerprints, sizes, settings.radius, settings.block_bits
        )
        self._sizes = np.unique(sizes[sizes > 0])
        self._lightest = np.array(
            [weights[sizes == size].min() for size in self._sizes], float
        )
        self._known = np.unique(hashes)
        self._maybe_known = np.zeros(16 << len(self._known).bit_length(), bool)
        self._maybe_known[self._slots(self._known)] = True

    def _describe(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        shingles = Shingles(texts, self._settings.shingle_words)
        weights = np.diff(sizes_to_offsets(shingles.weights)[shingles.bounds])
        fingerprints = shingles.fingerprints(shingles.bounds[:-1], shingles.bounds[1:])
        return np.diff(shingles.bounds), weights, fingerprints, shingles.hashes

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._maybe_known) - 1)

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Return the most similar window per matching (text, item) pair; ties go to the earliest."""
        shingle_words = self._settings.shingle_words
        shingles = Shingles(texts, shingle_words)
        item_bags = {}
        best_matches = {}
        for text_indices, starts, ends, sizes in self._windows(shingles):
            for window_idx, item_idx in self._index.search(
                shingles.fingerprints(starts, ends), sizes
            ):
                if item_idx not in item_bags:
                    item_shingles = Shingles(
                        self._texts[item_idx : item_idx + 1], shingle_words
                    )
                    item_bags[item_idx] = item_shingles.bag(*item_shingles.bounds)
                text_idx = text_indices[window_idx]
                start = starts[window_idx]
                end = ends[window_idx]
                similarity = weighted_jaccard(
                    shingles.bag(start, end), item_bags[item_idx]
                )
                if similarity >= self._settings.min_similarity:
                    match = (-similarity, *shingles.offsets(text_idx, start, end))
                    best_matches[text_idx, item_idx] = min(
                        match, best_matches.get((text_idx, item_idx), match)
                    )
        rows = np.array(
            sorted((*pair, *match) for pair, match in best_matches.items())
        ).reshape(-1, 5)
        text_idx, item_idx, _, start, end = rows.T.astype(np.int32)
        fields = {"item_id": self._ids.take(item_idx), "start": start, "end": end}
        return to_struct_lists(text_idx, len(texts), **fields, similarity=-rows[:, 2])

    def _windows(self, shingles: Shingles) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of candidate windows as (text index, start shingle, end shingle, item size).

        A window of each item size starts at every word; a shorter text forms a single window.
        Shingles absent from all items can only lower the similarity, which gives an upper bound.
        Windows whose bound is too low are pruned before fingerprinting, without affecting results.
        """
        threshold = self._settings.min_similarity * (1 - 1e-9)
        is_known = self._maybe_known[self._slots(shingles.hashes)]
        candidate_hashes = shingles.hashes[is_known]
        is_known[is_known] = (
            self._known.take(
                np.searchsorted(self._known, candidate_hashes), mode="clip"
            )
            == candidate_hashes
        )
        weight_sums = sizes_to_offsets(shingles.weights)
        overlap_sums = sizes_to_offsets(shingles.weights * is_known)
        overlap_by_text = np.diff(overlap_sums[shingles.bounds])
        shingle_counts = np.diff(shingles.bounds)
        for size, min_item_weight in zip(self._sizes, self._lightest):
            candidate_texts = np.flatnonzero(
                overlap_by_text >= threshold * min_item_weight
            )
            if not len(candidate_texts):
                continue
            run_indices, positions = expand_runs(
                np.maximum(shingle_counts[candidate_texts] - size + 1, 1)
            )
            text_indices = candidate_texts[run_indices]
            starts = shingles.bounds[text_indices] + positions
            ends = np.minimum(starts + size, shingles.bounds[text_indices + 1])
            min_union = np.maximum(
                weight_sums[ends] - weight_sums[starts], min_item_weight
            )
            candidate_windows = np.flatnonzero(
                overlap_sums[ends] - overlap_sums[starts] >= threshold * min_union
            )
            windows_per_batch = _BATCH_SIZE // (size + 16) + 1
            for offset in range(0, len(candidate_windows), windows_per_batch):
                batch = candidate_windows[offset : offset + windows_per_batch]
                yield text_indices[batch], starts[batch], ends[batch], np.full(
                    len(batch), size
                )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection = (left & right).total()
    return intersection / (left.total() + right.total() - intersection)
