"""Sensitivity of a user's predicted score for one movie to their ratings of other movies."""

import numpy as np
import pyarrow as pa

from matinee.kernels.arrays import to_list_array, to_matrix
from matinee.kernels.fitting import RidgeSolver


def gram_matrices(
    rank: int, vectors: pa.ListArray, weights: pa.ListArray
) -> pa.ListArray:
    """Compute the flattened, weighted Gram matrix of each list of vectors, ignoring nulls."""
    rows = vectors.flatten()
    weighted = np.zeros((len(rows), rank))
    is_valid = rows.is_valid().to_numpy(zero_copy_only=False)
    weighted[is_valid] = rows.flatten().to_numpy().reshape(-1, rank)
    weighted *= np.sqrt(weights.flatten().to_numpy())[:, None]
    groups = np.split(weighted, np.cumsum(vectors.value_lengths())[:-1])
    return to_list_array(np.array([(group.T @ group).ravel() for group in groups]))


def solve_sensitivities(
    solver: RidgeSolver,
    partial_grams: pa.ListArray,
    counts: pa.Array,
    targets: pa.ListArray,
) -> pa.ListArray:
    """Sum each user's partial Gram matrices and solve the normal equations.

    The right-hand side is the factor vector of the user's target movie.
    """
    num_partials = partial_grams.value_lengths().to_numpy()
    sums = np.add.reduceat(
        to_matrix(partial_grams.flatten()), np.cumsum(num_partials) - num_partials
    )
    moments = np.dstack(
        [sums.reshape(-1, solver.rank, solver.rank), to_matrix(targets)]
    )
    return to_list_array(solver.solve(moments, counts.to_numpy()))
