"""Connected components of the edges in a single partition, computed with union-find."""

from collections.abc import Iterable, Iterator

import pyarrow as pa


def lowest_connected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each node in a small ``(a, b)`` edge list with the minimum id in its component."""
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for edge in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            parent[max_root] = min_root
    if parent:
        yield pa.record_batch(
            {"node": list(parent), "label": list(map(find_root, parent))}
        )
