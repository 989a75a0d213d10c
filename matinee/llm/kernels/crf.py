"""A linear-chain conditional random field (Lafferty et al., 2001) with begin/inside/outside tags.

Each token is represented by a fixed number of feature ids. Id 0 denotes a missing feature.
"""

from dataclasses import dataclass

import numpy as np

from matinee.llm.kernels.learning import minimise

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
NUM_FEATURES = 1 << 18
# Sequences start from an implicit OUTSIDE tag, and OUTSIDE -> INSIDE transitions are forbidden.
_IMPOSSIBLE_SCORE = -1e4
_BATCH_SIZE = 256
# Feature dropout forces shape and context features to be predictive independently.
_DROPOUT = 0.25
_PENALTY = 1e-4


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with weights ``emissions[feature, tag]`` and ``transitions[previous tag, tag]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return (..., tag) emission scores for (feature slot, ...) feature ids."""
        scores = np.zeros((*features.shape[1:], len(TAGS)), self.emissions.dtype)
        for slot in features:
            scores += self.emissions.take(slot, axis=0)
        return scores

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Batch-decode the most likely tags of the non-empty sequences delimited by ``offsets``."""
        scores = self.scores(features)
        lengths = np.diff(offsets)
        order = np.argsort(-lengths, kind="stable")
        starts = offsets[order]
        num_active = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        best = np.full((len(TAGS), len(starts)), -np.inf)
        best[OUTSIDE] = 0
        trellis = []
        for step, count in enumerate(num_active):
            incoming = (best[:, None, :count] + self.transitions[..., None]).max(axis=0)
            trellis.append(best := incoming + scores[starts[:count] + step].T)
        tags = np.empty(len(scores), np.int8)
        next_tags = np.empty(0, np.intp)
        for step, best in reversed(list(enumerate(trellis))):
            best[:, : len(next_tags)] += self.transitions[:, next_tags]
            tags[starts[: num_active[step]] + step] = next_tags = best.argmax(axis=0)
        return tags

    def gradients(self, features: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean negative log-likelihood of (step, sequence) ``tags``.

        Uses the forward-backward algorithm.
        """
        scores = self.scores(features)
        emit = np.exp(scores - scores.max(axis=-1, keepdims=True))
        trans = np.exp(self.transitions)
        gold = np.eye(len(TAGS))[np.vstack([np.full(tags.shape[1], OUTSIDE), tags])]
        forward = gold.copy()
        backward = np.ones_like(gold)
        norms = np.empty((*tags.shape, 1))
        for step in range(len(tags)):
            unscaled = forward[step] @ trans * emit[step]
            norms[step] = unscaled.sum(axis=1, keepdims=True)
            forward[step + 1] = unscaled / norms[step]
        messages = emit / norms
        for step in reversed(range(len(tags))):
            messages[step] *= backward[step + 1]
            backward[step] = messages[step] @ trans.T

        def pair_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return left.reshape(-1, len(TAGS)).T @ right.reshape(-1, len(TAGS))

        d_transitions = trans * pair_sums(forward[:-1], messages) - pair_sums(
            gold[:-1], gold[1:]
        )
        errors = np.tile(
            (forward * backward - gold)[1:].reshape(-1, len(TAGS)).T, len(features)
        )
        d_emissions = [
            np.bincount(features.ravel(), err, len(self.emissions)) for err in errors
        ]
        return [
            np.transpose(d_emissions) / tags.shape[1],
            d_transitions / tags.shape[1],
        ]


def fit(
    features: np.ndarray, tags: np.ndarray, steps: int, seed: int
) -> LinearChainCRF:
    """Train on (slot, step, sequence) features and (step, sequence) tags.

    With no training sequences, the model tags every token as outside.
    """
    rng = np.random.default_rng(seed)
    seen = np.union1d(features, [0])
    indices = np.searchsorted(seen, features)
    model = LinearChainCRF(
        np.zeros((len(seen), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    )
    model.transitions[OUTSIDE, INSIDE] = _IMPOSSIBLE_SCORE

    def compute_gradients() -> list[np.ndarray]:
        batch = rng.integers(tags.shape[1], size=_BATCH_SIZE)
        masked = indices[..., batch] * (
            rng.random((*indices.shape[:2], _BATCH_SIZE)) >= _DROPOUT
        )
        d_emissions, d_transitions = model.gradients(masked, tags[:, batch])
        d_emissions[0] = 0
        return [d_emissions + _PENALTY * model.emissions, d_transitions]

    minimise(
        [model.emissions, model.transitions],
        compute_gradients,
        steps if tags.size else 0,
        rate=0.1,
    )
    emissions = np.zeros((NUM_FEATURES, len(TAGS)), np.float32)
    emissions[seen] = model.emissions
    return LinearChainCRF(emissions, model.transitions)
