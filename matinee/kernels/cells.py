"""Voronoi partitioning of unit vectors, with per-cell upper bounds on cosine similarity."""

import numpy as np

# Number of sample vectors per cell used to train the centroids.
SAMPLE_PER_CELL = 16
_REFINEMENT_ITERATIONS = 5
# Distances between centroids are clamped to this minimum, which only loosens the bounds.
_MIN_GAP = 1e-3
_PRODUCTS_PER_BATCH = 1 << 20


class VoronoiCells:
    """Voronoi partition that assigns each vector to the centroid with the highest dot product.

    A hyperplane separates each pair of cells. The angle between a vector and any member of another
    cell is at least its angle to that hyperplane (Ramaswamy and Rose, 2011). In high dimensions
    this is much tighter than a bounding cone. Vectors must be unit length or all zeros.
    """

    def __init__(self, sample: np.ndarray):
        """Fit spherical k-means on ``sample``. The bounds are valid regardless of convergence."""
        self.centres = sample[::SAMPLE_PER_CELL]
        for _ in range(_REFINEMENT_ITERATIONS):
            sums = np.zeros_like(self.centres)
            np.add.at(sums, self.homes(sample), sample)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            self.centres = np.unique(sums / np.where(norms > 0, norms, 1), axis=0)
        self._gaps = np.sqrt(
            np.maximum(2 - 2 * self.centres @ self.centres.T, _MIN_GAP**2)
        )

    def __len__(self) -> int:
        return len(self.centres)

    def portions(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Split ``vectors`` into batches small enough to compare with all centroids at once."""
        return np.array_split(
            vectors, len(vectors) * len(self) // _PRODUCTS_PER_BATCH + 1
        )

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the cell assigned to each vector."""
        nearest = [
            (batch @ self.centres.T).argmax(axis=1) for batch in self.portions(vectors)
        ]
        return np.concatenate(nearest)

    def _walls(self, vectors: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Return the sine of each vector's angle to its cell's boundary with every other cell."""
        similarities = vectors @ self.centres.T
        similarity_diffs = (
            similarities[np.arange(len(vectors)), cell_ids, None] - similarities
        )
        return np.clip(similarity_diffs / self._gaps[cell_ids], 0, 1)

    def margins(self, members: np.ndarray, cell_ids: np.ndarray) -> np.ndarray:
        """Compute the margin for each pair of cells.

        Entry (a, b) is the minimum sine of the angle from any member of b to the a-b hyperplane.
        """
        min_sines = np.ones((len(self), len(self)))
        for cell in np.unique(cell_ids):
            batches = self.portions(members[cell_ids == cell])
            min_sines[:, cell] = np.min(
                [self._walls(batch, cell).min(axis=0) for batch in batches], axis=0
            )
        return min_sines

    def ceilings(
        self, vectors: np.ndarray, margins: np.ndarray | None = None
    ) -> np.ndarray:
        """Return an upper bound on each vector's cosine similarity to the members of each cell.

        The bound is cos(hyperplane angle + margin angle). A rounding tolerance is subtracted to
        avoid searching every identical vector just to break a tie.
        """
        cell_ids = self.homes(vectors)
        boundary_sines = self._walls(vectors, cell_ids)
        margin_sines = 0 if margins is None else margins[cell_ids]
        cosines = (
            np.sqrt((1 - boundary_sines**2) * (1 - margin_sines**2))
            - boundary_sines * margin_sines
        )
        return cosines * vectors.any(axis=1, keepdims=True) - 1e-12
