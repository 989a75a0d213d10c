"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a text.

Both directions are computed together along the ``direction`` axis. The activation is softsign,
``x / (1 + |x|)``, at a quarter of the cost of ``tanh``. Gates use softsign rescaled to (0, 1).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matinee.llm.kernels.learning import minimise
from matinee.llm.kernels.texts import (
    to_struct_lists,
    to_struct_array,
    expand_runs,
    to_utf8_bytes,
)

# The vocabulary is the 256 byte values plus a padding symbol for positions outside a text.
PAD_SYMBOL = 256
VOCAB_SIZE = 257
# Maps each byte to its symbol, lowercasing A-Z.
_BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)
# The top two bits of a UTF-8 continuation byte.
_CONTINUATION = 0b10
# Texts are labelled in batched windows, each with a margin of context on both sides.
WINDOW = 192
MARGIN = 8
_WINDOWS_PER_BATCH = 512
_TRAINING_WINDOW = 48
_TRAINING_BATCH_SIZE = 112
_SCRAMBLED_PER_BATCH = 16
_SPLICED_FRACTION = 0.25


def _softsign(values: np.ndarray) -> np.ndarray:
    """Apply softsign in place."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    return values


def _stack_directions(forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Stack (step, ...) arrays in text order as (direction, step, ...), reversing ``backward``."""
    return np.stack([forward, backward[::-1]])


@dataclass(frozen=True)
class Network:
    """GRU weights. The first axis of ``inputs`` and ``recurrent`` is (update, reset, candidate)."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray

    @classmethod
    def random(
        cls, units: int, num_classes: int, rng: np.random.Generator
    ) -> "Network":
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            normal(0.5, 3, 2 * VOCAB_SIZE, units),
            normal(units**-0.5, 3, 2, units, units),
            normal(units**-0.5, 2, num_classes, units),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.outputs]

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return (class, step, window) probabilities for (step, window) symbols."""
        return self._classify(
            self._states(_stack_directions(symbols, symbols + VOCAB_SIZE))
        )

    def _states(self, input_ids: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return (direction, step, window, unit) hidden states for row indices into ``inputs``."""
        states = np.empty((*input_ids.shape, self.inputs.shape[-1]), self.inputs.dtype)
        state = np.zeros_like(states[:, 0])
        for step in range(input_ids.shape[1]):
            x_proj = self.inputs.take(input_ids[:, step], axis=1)
            h_proj = state @ self.recurrent
            update, reset = 0.5 + 0.5 * _softsign(x_proj[:2] + h_proj[:2])
            candidate = _softsign(x_proj[2] + reset * h_proj[2])
            if cache is not None:
                cache.append((state, update, reset, candidate, h_proj[2]))
            states[:, step] = state = candidate + update * (state - candidate)
        return states

    def _classify(self, states: np.ndarray) -> np.ndarray:
        _, steps, num_windows, units = states.shape
        logits = self.outputs @ states.reshape(2, -1, units).mT
        forward, backward = logits.reshape(2, -1, steps, num_windows)
        probs = forward + backward[:, ::-1]
        probs -= probs.max(axis=0)
        np.exp(probs, out=probs)
        probs /= probs.sum(axis=0)
        return probs

    def gradients(self, symbols: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return gradients of the mean per-byte cross-entropy, by backpropagation through time.

        ``targets`` has shape (step, window, class).
        """
        input_ids = _stack_directions(symbols, symbols + VOCAB_SIZE)
        cache = []
        states = self._states(input_ids, cache)
        units = states.shape[-1]
        errors = self._classify(states).transpose(1, 2, 0)
        errors -= targets
        mask = symbols != PAD_SYMBOL
        errors *= (mask / mask.sum())[..., None]
        errors = _stack_directions(errors, errors).reshape(2, symbols.size, -1)
        upstream_grads = (errors @ self.outputs).reshape(states.shape)

        d_x_proj = np.empty((3, *states.shape), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for step, (h_prev, update, reset, candidate, h_proj) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + upstream_grads[:, step]
            d_candidate = d_state * (1 - update) * (1 - np.abs(candidate)) ** 2
            d_update = d_state * (h_prev - candidate) * _gate_derivative(update)
            d_reset = d_candidate * h_proj * _gate_derivative(reset)
            d_x_proj[:, :, step] = d_h_proj = np.stack([d_update, d_reset, d_candidate])
            d_h_proj[2] *= reset
            d_recurrent += h_prev.mT @ d_h_proj
            d_state = d_state * update + (d_h_proj @ self.recurrent.mT).sum(axis=0)

        indices = (
            input_ids.astype(np.intp)[..., None] * units + np.arange(units)
        ).ravel()
        d_inputs = [
            np.bincount(indices, grad.ravel(), 2 * VOCAB_SIZE * units)
            for grad in d_x_proj
        ]
        d_outputs = errors.mT @ states.reshape(2, -1, units)
        return [np.reshape(d_inputs, self.inputs.shape), d_recurrent, d_outputs]

    def _labelled(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices and (class, step, window) probabilities per window batch, in order.

        Probabilities are 0 at padded positions.
        """
        text_idx, window_idx = expand_runs(-(-np.diff(offsets) // WINDOW))
        for batch_start in range(0, len(text_idx), _WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
            starts = window_idx[batch] * WINDOW - MARGIN
            symbols = _windows(
                data, offsets, text_idx[batch], starts, WINDOW + 2 * MARGIN
            )
            probabilities = self.probabilities(symbols) * (symbols != PAD_SYMBOL)
            yield text_idx[batch], probabilities[:, MARGIN:-MARGIN]

    def pooled(self, texts: pa.Array, names: pa.Array) -> pa.StructArray:
        """Predict each text's class by mean-pooling the probabilities over its bytes.

        ``score`` is that class's mean probability; ``certainty`` is the mean per-byte maximum.
        """
        sums = np.zeros((len(texts), len(names)))
        max_prob_sums = np.zeros(len(texts))
        for text_idx, probabilities in self._labelled(*to_utf8_bytes(texts)):
            np.add.at(sums, text_idx, probabilities.sum(axis=1).T)
            np.add.at(max_prob_sums, text_idx, probabilities.max(axis=0).sum(axis=0))
        sizes = np.maximum(sums.sum(axis=1), 0.5)
        return to_struct_array(
            lang_pred=names.take(sums.argmax(axis=1)),
            score=sums.max(axis=1) / sizes,
            certainty=np.minimum(max_prob_sums / sizes, 1),
        )

    def runs(self, texts: pa.Array, names: pa.Array, reach: int) -> pa.ListArray:
        """Split texts into single-class character spans, smoothing over +/- ``reach`` bytes."""
        data, offsets = to_utf8_bytes(texts)
        byte_probs = [np.zeros((1, len(names)))]
        byte_probs += [
            probs.T[probs.any(axis=0).T] for _, probs in self._labelled(data, offsets)
        ]
        prefix_sums = np.cumsum(np.concatenate(byte_probs), axis=0)
        char_starts = np.flatnonzero(data >> 6 != _CONTINUATION)
        text_idx, char_idx = expand_runs(np.diff(np.searchsorted(char_starts, offsets)))
        window_starts = np.maximum(char_starts - reach, offsets[text_idx])
        window_ends = np.minimum(char_starts + reach + 1, offsets[text_idx + 1])
        labels = (prefix_sums[window_ends] - prefix_sums[window_starts]).argmax(axis=1)
        heads = np.flatnonzero((char_idx == 0) | (labels != np.roll(labels, 1)))
        starts = char_idx[heads]
        lengths = np.diff(heads, append=len(char_starts))
        spans = {
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
        }
        return to_struct_lists(
            text_idx[heads], len(texts), lang=names.take(labels[heads]), **spans
        )


def _gate_derivative(gate: np.ndarray) -> np.ndarray:
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _windows(
    data: np.ndarray,
    offsets: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return (step, window) symbols for windows ``starts`` bytes into the texts at ``text_idx``."""
    positions = offsets[text_idx] + starts + np.arange(width)[:, None]
    in_bounds = (positions >= offsets[text_idx]) & (positions < offsets[text_idx + 1])
    return np.where(
        in_bounds, _BYTE_TO_SYMBOL.take(data.take(positions, mode="clip")), PAD_SYMBOL
    )


def fit(
    texts: pa.Array, labels: np.ndarray, units: int, steps: int, seed: int
) -> Network:
    """Train on random windows of non-empty ``texts``, sampling the labels 0, 1, ... uniformly."""
    rng = np.random.default_rng(seed)
    data, offsets = to_utf8_bytes(texts)
    lengths = np.diff(offsets)
    class_counts = np.bincount(labels)
    sample_probs = 1 / (class_counts[labels] * len(class_counts))
    batches = iter(
        rng.choice(len(labels), (steps, _TRAINING_BATCH_SIZE), p=sample_probs)
    )
    network = Network.random(units, len(class_counts), rng)

    def compute_gradients() -> list[np.ndarray]:
        text_idx = next(batches)
        max_starts = np.maximum(lengths[text_idx] - _TRAINING_WINDOW + MARGIN, 0)
        starts = rng.integers(-MARGIN, max_starts, endpoint=True)
        symbols = _windows(data, offsets, text_idx, starts, _TRAINING_WINDOW)
        targets = np.tile(
            np.eye(len(class_counts))[labels[text_idx]], (_TRAINING_WINDOW, 1, 1)
        )
        _augment_windows(symbols, targets, rng)
        return network.gradients(symbols, targets)

    minimise(network.weights, compute_gradients, steps, rate=0.04)
    return network


def _augment_windows(
    symbols: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> None:
    """Augment some windows in place with cases that single-label documents do not cover.

    Scrambled words get uniform targets, so that the network is not overconfident on unseen
    scripts. Splicing on the tail of another window teaches it to detect class boundaries.
    """
    scrambled = symbols[:, :_SCRAMBLED_PER_BATCH]
    in_word = (scrambled > ord(" ")) & (scrambled != PAD_SYMBOL)
    scrambled[in_word] = _BYTE_TO_SYMBOL[rng.integers(ord("0"), 256, in_word.sum())]
    targets[:, :_SCRAMBLED_PER_BATCH] = 1 / targets.shape[-1]

    steps, num_windows = symbols.shape
    is_tail = (
        np.arange(steps)[:, None] > rng.random(num_windows) * steps / _SPLICED_FRACTION
    )
    for array in (symbols, targets):
        array[is_tail] = np.roll(array, 1, axis=1)[is_tail]
