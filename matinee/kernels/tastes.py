"""Score a block of movies against users' genre preferences."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CANDIDATE_SCHEMA = "userid bigint, movieid bigint, merit double, similarity double"
_CELLS_PER_BATCH = 1 << 21


def top_genre_candidates(
    batches: Iterable[pa.RecordBatch], genre_sets: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield all ``movies`` in each user's ``k`` most similar ``genre_sets``.

    Ties go to the genre set with the lowest movie id. ``merit`` ranks like cosine similarity, but
    it is a ratio of integers, so equal cosines always give exactly equal values.
    """
    genre_sets = genre_sets.take(
        pc.sort_indices(pc.list_element(genre_sets["movies"], 0))
    )
    genres = genre_sets["genres"].combine_chunks()
    movies = genre_sets["movies"].combine_chunks()
    encoded_genres = genres.flatten().dictionary_encode()
    sizes = genres.value_lengths().to_numpy()
    step = _CELLS_PER_BATCH // len(encoded_genres) + 1
    for users in (
        batch.slice(n, step) for batch in batches for n in range(0, len(batch), step)
    ):
        user_genres, like_counts = users["taste"].flatten().flatten()
        user_idx = np.repeat(np.arange(len(users)), users["taste"].value_lengths())
        # The last row collects the genres that no movie in this block has.
        profiles = np.zeros((len(encoded_genres.dictionary) + 1, len(users)))
        profiles[
            pc.index_in(user_genres, encoded_genres.dictionary).fill_null(-1), user_idx
        ] = like_counts
        dot_products = np.add.reduceat(
            profiles[encoded_genres.indices], np.cumsum(sizes) - sizes
        ).T
        squared_norms = np.bincount(user_idx, like_counts.to_numpy().astype(float) ** 2)
        scores = np.ascontiguousarray(dot_products**2 / sizes)
        for _ in range(k):
            best_sets = scores.argmax(axis=1)
            matched_users = np.flatnonzero(scores[np.arange(len(users)), best_sets] > 0)
            candidates = movies.take(best_sets[matched_users])
            row = np.repeat(matched_users, candidates.value_lengths())
            set_idx = best_sets[row]
            yield pa.record_batch(
                {
                    "userid": users["userid"].take(row),
                    "movieid": candidates.flatten(),
                    "merit": scores[row, set_idx],
                    "similarity": np.sqrt(scores[row, set_idx] / squared_norms[row]),
                }
            )
            scores[row, set_idx] = 0
