"""Segment trees over the pre-tokens of a text, updated incrementally as the text is edited."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa

from matinee.llm.kernels.bpe import Encoder
from matinee.llm.kernels.texts import sizes_to_offsets, to_struct_array, expand_runs

# A leaf holds the pre-tokens of this many segments, which are mostly single words.
LEAF_SEGMENTS = 8
CHARACTERS, TOKENS = 0, 1

Edit = tuple[int, int, str]


class TokenTree:
    """Segment tree of character and token counts. Node n has children 2n and 2n + 1."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "TokenTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = np.zeros((2 * capacity, 2), "<i4")
        nodes[capacity : capacity + len(leaves)] = leaves
        while capacity > 1:
            level = nodes[capacity : 2 * capacity]
            np.add(level[::2], level[1::2], out=nodes[capacity // 2 : capacity])
            capacity //= 2
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def tokens(self) -> int:
        return int(self.nodes[1, TOKENS])

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return the index, start and end of the leaf at or nearest to character ``offset``."""
        offset = max(min(offset, self.nodes[1, CHARACTERS] - 1), 0)
        capacity, node, start = len(self.nodes) // 2, 1, 0
        while node < capacity:
            node *= 2
            if start + self.nodes[node, CHARACTERS] <= offset:
                start += int(self.nodes[node, CHARACTERS])
                node += 1
        return node - capacity, start, start + int(self.nodes[node, CHARACTERS])

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace leaves ``first`` to ``last`` inclusive with ``leaves`` and update ancestor sums.

        The existing slots absorb up to twice as many leaves. Beyond that, the tree is rebuilt from
        its leaf counts.
        """
        capacity = len(self.nodes) // 2
        num_slots = last - first + 1
        low, high = capacity + first, capacity + last + 1
        if len(leaves) > 2 * num_slots:
            spliced = np.concatenate(
                [self.nodes[capacity:low], leaves, self.nodes[high:]]
            )
            self.nodes = TokenTree.over(np.trim_zeros(spliced, "b", axis=0)).nodes
            return
        self.nodes[low:high] = 0
        np.add.at(
            self.nodes,
            low + np.arange(len(leaves)) * num_slots // max(len(leaves), 1),
            leaves,
        )
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            children = self.nodes[2 * low : 2 * high]
            self.nodes[low:high] = children[::2] + children[1::2]


def _build_leaves(encoder: Encoder, texts: pa.Array) -> list[np.ndarray]:
    """Return the per-leaf character and token counts for each text."""
    segments = encoder.encode(texts)
    leaf_counts = -(-np.diff(segments.bounds) // LEAF_SEGMENTS)
    text_indices, leaf_indices = expand_runs(leaf_counts)
    segment_sizes = np.column_stack([segments.characters(), segments.tokens()])
    leaves = np.add.reduceat(
        segment_sizes, segments.bounds[text_indices] + leaf_indices * LEAF_SEGMENTS
    )
    return [leaves[start:end] for start, end in pairwise(sizes_to_offsets(leaf_counts))]


def _stored(trees: list[TokenTree]) -> pa.StructArray:
    return to_struct_array(
        n_tokens=pa.array([tree.tokens for tree in trees], pa.int64()),
        tree=pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
    )


def build_trees(encoder: Encoder, texts: pa.Array) -> pa.StructArray:
    return _stored([TokenTree.over(leaves) for leaves in _build_leaves(encoder, texts)])


@dataclass
class _Region:
    """A range of whole leaves, ``first`` to ``last`` inclusive, and the edits within it."""

    first: int
    start: int
    last: int = 0
    end: int = 0
    edits: list[Edit] = field(default_factory=list)


def _normalise_edits(edits: list[dict | None], text_length: int) -> Iterator[Edit]:
    """Yield edits with non-null offsets in order, clamped to fit the text and avoid overlaps."""
    valid_edits = [
        edit for edit in edits if edit and None not in (edit["start"], edit["end"])
    ]
    end = 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        yield start, end, edit["replacement"] or ""


def _find_affected_regions(tree: TokenTree, edits: list[Edit]) -> list[_Region]:
    """Group edits into the leaf ranges that need re-encoding.

    Ranges include the characters adjacent to each edit, because a segment boundary depends on the
    characters on both sides of it.
    """
    regions: list[_Region] = []
    for start, end, replacement in edits:
        first_leaf, leaf_start, _ = tree.locate(start - 1)
        if not regions or first_leaf > regions[-1].last:
            regions.append(_Region(first_leaf, leaf_start))
        regions[-1].last, _, regions[-1].end = tree.locate(end)
        regions[-1].edits.append((start, end, replacement))
    return regions


def _apply_range_edits(text: str, start: int, end: int, edits: list[Edit]) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def apply_edits(encoder: Encoder, changes: pa.StructArray) -> pa.StructArray:
    """Apply each row's ``edits``; return the new text, tree and re-encoded character count."""
    texts, trees, reencoded_chars = [], [], []
    for change in map(pa.StructScalar.as_py, changes.drop_null()):
        text, tree = change["text"], TokenTree.from_bytes(change["tree"])
        if tree.nodes[1, CHARACTERS] != len(text):
            raise ValueError("a token index does not belong to the text it came with")
        edits = list(_normalise_edits(change["edits"], len(text)))
        # Process right to left so new leaves do not shift the indices of the remaining regions.
        regions = _find_affected_regions(tree, edits)[::-1]
        edited_spans = [
            _apply_range_edits(text, region.start, region.end, region.edits)
            for region in regions
        ]
        for region, leaves in zip(
            regions, _build_leaves(encoder, pa.array(edited_spans, pa.string()))
        ):
            tree.replace(region.first, region.last, leaves)
        texts.append(_apply_range_edits(text, 0, len(text), edits))
        trees.append(tree)
        reencoded_chars.append(sum(map(len, edited_spans)))
    results = to_struct_array(
        text=pa.array(texts, pa.string()),
        index=_stored(trees),
        reencoded_chars=pa.array(reencoded_chars, pa.int64()),
    )
    is_valid = changes.is_valid().to_numpy(zero_copy_only=False)
    return results.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))
