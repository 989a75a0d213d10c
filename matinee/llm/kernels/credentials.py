"""Detect secrets in text with high-confidence regex patterns and a CRF token tagger."""

import re
from bisect import bisect_right
from itertools import accumulate
from string import ascii_letters, ascii_uppercase, digits
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matinee.llm.kernels import crf
from matinee.llm.kernels.texts import (
    sizes_to_offsets,
    to_code_points,
    mix64,
    map_code_points,
    span_hashes,
    to_struct_lists,
    expand_runs,
)

# Maps each kind to (regex, capture group holding the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

# Character classes. The first five are bit flags that combine into a word's shape.
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _FOREIGN, _SIGN, _BLANK, _BREAK = (
    1 << n for n in range(8)
)
# Inclusive lower edges of the bins for lengths and counts.
_BIN_EDGES = np.array([1, 2, 3, 5, 8, 12, 16, 20, 28, 40, 64, 128])
_BIN_LOOKUP = np.searchsorted(
    _BIN_EDGES, np.arange(_BIN_EDGES[-1] + 1), side="right"
).astype(np.int32)
_NEIGHBOUR_OFFSETS = (-4, -3, -2, -1, 1)
_LONG_WORD = 12
_PREFIX_LENGTH = 4
FEATURE_SLOTS = 15
# Fibonacci hashing: an odd multiplier (2**32 / golden ratio) spreads feature ids over the table.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Training snippet length, and the number of snippets sampled per token category in a document.
SNIPPET_TOKENS = 16
SNIPPETS_PER_CATEGORY = 2
_LEFT_CONTEXT_TOKENS = 4
# Common key alphabets (hex, base32, base62 and base64) and lengths.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_letters + digits,
    ascii_letters + digits + "-_",
    ascii_letters + digits + "+/",
)
_KEY_LENGTHS = (16, 65)


def find_pattern_matches(texts: pa.Array) -> list[tuple[int, int, re.Match]]:
    """Return (text index, kind index, match) for leftmost matches that meet the minimum length."""
    matches = []
    for kind, (pattern, group, min_length) in enumerate(PATTERNS.values()):
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
                if len(match[group]) >= min_length:
                    matches.append((row, kind, match))
    return matches


def pattern_labels(texts: pa.Array) -> pa.ListArray:
    """Return regex-matched secret spans as training labels, excluding the assignment's name."""
    groups = [group for _, group, _ in PATTERNS.values()]
    spans = sorted(
        (row, *match.span(groups[kind]))
        for row, kind, match in find_pattern_matches(texts)
    )
    row, start, end = np.array(spans, np.int32).reshape(-1, 3).T
    return to_struct_lists(row, len(texts), start=start, end=end)


def _classify_char(character: str) -> int:
    if not character.isalnum():
        return _BREAK if character == "\n" else _BLANK if character.isspace() else _SIGN
    if not character.isascii():
        return _FOREIGN
    if character.isdigit():
        return _DIGIT
    return (_UPPER if character.isupper() else _LOWER) | _NOT_HEX * (
        character.lower() > "f"
    )


def _bin_counts(counts: np.ndarray) -> np.ndarray:
    return _BIN_LOOKUP.take(counts, mode="clip")


class Tokens:
    """The tokens in a batch of texts: alphanumeric runs, and runs of a single repeated symbol."""

    def __init__(self, texts: pa.Array):
        self._points, self.origins = to_code_points(texts)
        self._classes = classes = map_code_points(
            self._points, _classify_char, np.uint8
        )
        runs = np.flatnonzero(
            np.diff(np.where(classes < _SIGN, -1, self._points), prepend=-2)
        )
        non_blank = np.flatnonzero(classes[runs] < _BLANK)
        self.starts = runs[non_blank]
        self.ends = runs[non_blank + 1]
        self.mixtures = np.bitwise_or.reduceat(classes, runs)[non_blank].astype(
            np.int32
        )
        self.text_bounds = np.searchsorted(self.starts, self.origins)
        self.owners, self._places = expand_runs(np.diff(self.text_bounds))
        newlines = runs[classes[runs] == _BREAK]
        self.line_bounds = np.union1d(np.searchsorted(self.starts, newlines), 0)

    def features(self) -> np.ndarray:
        """Return (slot, token) hashed feature ids from each token's shape, context and document."""
        starts = self.starts
        lengths = self.ends - self.starts
        is_symbol = self.mixtures == _SIGN
        first = self._points[starts]
        shapes = np.where(is_symbol, _SIGN + first, self.mixtures) * 16 + _bin_counts(
            lengths
        )
        slots = [
            *self._own(shapes, lengths),
            *self._context(shapes),
            *self._file(is_symbol, first),
        ]
        features = np.array(slots, np.uint32)
        features *= np.uint32(FEATURE_SLOTS)
        features += np.arange(1, FEATURE_SLOTS + 1, dtype=np.uint32)[:, None]
        features *= _HASH_MULTIPLIER
        features >>= np.uint32(33 - crf.NUM_FEATURES.bit_length())
        return features

    def _own(self, shapes: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Return token features: shape, case and digit alternations, and long-word prefix."""
        changes = np.flatnonzero(np.diff(self._classes & (_UPPER | _DIGIT)))
        token_idx = np.searchsorted(self.starts, changes, side="right") - 1
        token_idx = token_idx[(token_idx >= 0) & (changes + 1 < self.ends[token_idx])]
        alternations = np.bincount(token_idx, minlength=len(shapes))
        prefixes = np.zeros_like(shapes)
        long_idx = np.flatnonzero(lengths >= _LONG_WORD)
        for i in range(_PREFIX_LENGTH):
            prefixes[long_idx] = (
                127 * prefixes[long_idx] + self._points[self.starts[long_idx] + i]
            )
        return [shapes, self.mixtures, _bin_counts(alternations), prefixes]

    def _context(self, shapes: np.ndarray) -> list[np.ndarray]:
        """Return context features: nearby words, adjacent shapes and non-whitespace run length."""
        lowered = self._points + 32 * (self._classes & _UPPER > 0).astype(np.int32)
        words = span_hashes(lowered, self.starts, self.ends).astype(np.int32)
        remaining = np.diff(self.text_bounds)[self.owners] - self._places
        context = [
            np.roll(words, -n) * (-n <= self._places) * (n < remaining)
            for n in _NEIGHBOUR_OFFSETS
        ]
        adjacent = self.starts == np.roll(self.ends, 1)
        run_starts = np.flatnonzero(~adjacent)
        run_lengths = np.add.reduceat(self.ends - self.starts, run_starts)
        run_bins = np.repeat(
            _bin_counts(run_lengths), np.diff(run_starts, append=len(shapes))
        )
        return [
            *context,
            np.roll(shapes, 1) * adjacent,
            np.roll(shapes * adjacent, -1),
            run_bins,
        ]

    def _file(self, is_symbol: np.ndarray, first_chars: np.ndarray) -> list[np.ndarray]:
        """Return document features: size, symbol ratio and assignment ratio.

        These distinguish prose, code and configuration files.
        """
        sizes = np.diff(self.text_bounds)

        def percent(flags: np.ndarray) -> np.ndarray:
            return (
                100
                * np.diff(sizes_to_offsets(flags)[self.text_bounds])
                // np.maximum(sizes, 1)
            )

        is_assignment = (first_chars == ord("=")) | (first_chars == ord(":"))
        stats = [sizes // 64, percent(is_symbol), percent(is_assignment)]
        return [np.repeat(_bin_counts(stat), sizes) for stat in stats]


def training_snippets(text: str, secrets: list[tuple[int, int]]) -> bytes:
    """Extract training snippets from a text and, if it has secrets, from an augmented copy."""
    return _extract_snippets(text, secrets) + (
        _extract_snippets(*_augment_text(text, secrets)) if secrets else b""
    )


def _augment_text(
    text: str, secrets: list[tuple[int, int]]
) -> tuple[str, list[tuple[int, int]]]:
    """Replace the secrets with random synthetic keys and insert another between two words.

    A corpus may contain only one key format in one context, which the CRF would overfit to.
    """
    rng = np.random.default_rng(crc32(text.encode()))
    augmented = ""
    spans = []
    cursor = 0
    insert_at = text.find(" ", rng.integers(len(text) + 1))
    for start, end in sorted([*secrets, (insert_at, insert_at)]):
        if start >= cursor:
            key = rng.choice(
                list(rng.choice(_KEY_ALPHABETS)), rng.integers(*_KEY_LENGTHS)
            )
            augmented += (
                text[cursor:start] + (" " if start == end else "") + "".join(key)
            )
            spans.append((len(augmented) - len(key), len(augmented)))
        cursor = max(cursor, end)
    return augmented + text[cursor:], spans


def _extract_snippets(text: str, secrets: list[tuple[int, int]]) -> bytes:
    """Sample features and tags around four token categories: secret, with a digit, long and other.

    The result is a serialized (snippet, step, slot) int32 array, with the tag as an extra slot.
    """
    tokens = Tokens(pa.array([text]))
    tags = np.full(len(tokens.starts), crf.OUTSIDE)
    for start, end in secrets:
        first_token = np.searchsorted(tokens.ends, start, side="right")
        tags[first_token : np.searchsorted(tokens.starts, end)] = crf.INSIDE
    tags[np.diff(tags, prepend=crf.OUTSIDE) > 0] = crf.BEGIN
    table = np.pad(
        np.vstack([tokens.features(), tags]).T,
        ((_LEFT_CONTEXT_TOKENS, SNIPPET_TOKENS), (0, 0)),
    )

    is_outside = tags == crf.OUTSIDE
    is_long = tokens.ends - tokens.starts >= _LONG_WORD
    can_start = table[: len(tags), -1] != crf.INSIDE
    shuffled = np.argsort(mix64((tokens.starts + len(tags)).astype(np.uint64)))
    has_digit = tokens.mixtures & _DIGIT > 0
    masks = (
        tags == crf.BEGIN,
        is_outside & has_digit,
        is_outside & is_long,
        is_outside,
    )
    samples = [
        shuffled[(mask & can_start)[shuffled]][:SNIPPETS_PER_CATEGORY] for mask in masks
    ]
    snippet_starts = np.concatenate(samples)
    return (
        table[snippet_starts[:, None] + np.arange(SNIPPET_TOKENS)]
        .astype("<i4")
        .tobytes()
    )


def fit_snippets(blobs: list[bytes], steps: int, seed: int) -> crf.LinearChainCRF:
    table = (
        np.frombuffer(b"".join(blobs), "<i4")
        .reshape(-1, SNIPPET_TOKENS, FEATURE_SLOTS + 1)
        .T
    )
    return crf.fit(table[:-1], table[-1], steps, seed)


def find_secrets(field: crf.LinearChainCRF, texts: pa.Array) -> pa.ListArray:
    """Return each text's regex matches, plus CRF-tagged spans not contained in any of them."""
    matches = sorted(
        (row, m.start(), kind, m.end()) for row, kind, m in find_pattern_matches(texts)
    )
    max_ends = list(
        accumulate(((row, end) for row, _, _, end in matches), max, initial=(-1, 0))
    )
    tokens = Tokens(texts)
    tags = field.viterbi(tokens.features(), tokens.line_bounds)
    first = np.flatnonzero(tags == crf.BEGIN)
    last = np.flatnonzero((tags != crf.OUTSIDE) & (np.roll(tags, -1) != crf.INSIDE))
    rows = tokens.owners[first]
    starts, ends = (
        pos - tokens.origins[rows] for pos in (tokens.starts[first], tokens.ends[last])
    )
    tagged = [
        (row, start, len(PATTERNS), end) for row, start, end in zip(rows, starts, ends)
    ]
    extra = [
        span
        for span in tagged
        if max_ends[bisect_right(matches, span)] < (span[0], span[-1])
    ]
    row, start, kind, end = np.array(sorted(matches + extra), np.int32).reshape(-1, 4).T
    return to_struct_lists(
        row, len(texts), kind=pa.array(KINDS).take(kind), start=start, end=end
    )
