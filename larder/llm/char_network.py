"""A character-level CNN in NumPy that distinguishes secrets from false positives."""

from __future__ import annotations

import math

import numpy as np

from larder.llm.learning import sigmoid

CONTEXT_CHARS = 24
VALUE_CHARS = 48
WINDOW_CHARS = VALUE_CHARS + 2 * CONTEXT_CHARS
NUM_FILTERS = 32

_STEPS, _BATCH, _RATE = 300, 48, 0.01
_WINDOWS_PER_BATCH = 64

# Positions of the left context, the value and the right context in the convolution output.
_LEFT_CONTEXT_SLICE = slice(0, CONTEXT_CHARS - 1)
_VALUE_SLICE = slice(_LEFT_CONTEXT_SLICE.stop, _LEFT_CONTEXT_SLICE.stop + VALUE_CHARS)
_POOLING_SLICES = (_LEFT_CONTEXT_SLICE, _VALUE_SLICE, slice(_VALUE_SLICE.stop, None))


def extract_windows(text: str, start: int, end: int) -> list[bytes]:
    """Return zero-padded, fixed-width windows covering a value, each with left and right context."""
    last_start = max(end - VALUE_CHARS, start)
    windows = []
    for chunk_start in (*range(start, last_start, VALUE_CHARS), last_start):
        chunk_end = min(chunk_start + VALUE_CHARS, end)
        left_context = text[max(chunk_start - CONTEXT_CHARS, 0) : chunk_start].rjust(
            CONTEXT_CHARS, "\0"
        )
        right_context = text[chunk_end : chunk_end + CONTEXT_CHARS].ljust(
            CONTEXT_CHARS, "\0"
        )
        window = (
            left_context
            + text[chunk_start:chunk_end].ljust(VALUE_CHARS, "\0")
            + right_context
        )
        windows.append(window.encode("ascii", "replace"))
    return windows


def encode_windows(windows: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW_CHARS)


class CharCNN:
    """A width-3 convolution over one-hot characters, followed by ReLU, pooling and a logistic head.

    Each filter is max-pooled over the left context, the value and the right context, and
    mean-pooled over the value.
    """

    def __init__(
        self, char_codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ):
        """Initialize the weights randomly and train them with :meth:`learn`."""
        self.kernel = rng.normal(0, 0.1, (3, 128, NUM_FILTERS)).astype(np.float32)
        self.head = rng.normal(0, 0.1, 4 * NUM_FILTERS + 1).astype(np.float32)
        self.learn(char_codes, labels, rng)

    @classmethod
    def from_weights(cls, weights: np.ndarray) -> CharCNN:
        network = cls.__new__(cls)
        kernel, network.head = np.split(
            weights.astype(np.float32), [3 * 128 * NUM_FILTERS]
        )
        network.kernel = kernel.reshape(3, 128, NUM_FILTERS)
        return network

    def weights(self) -> np.ndarray:
        return np.concatenate([self.kernel.ravel(), self.head])

    def learn(
        self, char_codes: np.ndarray, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Minimize log loss with Adam, using class-balanced batches that cover every window."""
        weights = (self.kernel, self.head)
        moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
        class_indices = [
            rng.permutation(np.flatnonzero(labels == label))
            for label in np.unique(labels)
        ]
        samples_per_class = _BATCH // len(class_indices)
        num_steps = max(
            _STEPS, math.ceil(max(map(len, class_indices)) / samples_per_class)
        )
        batches = np.hstack(
            [
                np.resize(indices, (num_steps, samples_per_class))
                for indices in class_indices
            ]
        )
        for step, batch in enumerate(batches, 1):
            gradients = self.gradients(char_codes[batch], labels[batch])
            step_size = _RATE * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, gradient, (exp_avg, exp_avg_sq) in zip(
                weights, gradients, moments, strict=True
            ):
                exp_avg += 0.1 * (gradient - exp_avg)
                exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def margins(self, char_codes: np.ndarray) -> np.ndarray:
        margins = np.zeros(len(char_codes))
        for start in range(0, len(char_codes), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            margins[batch] = self._forward(char_codes[batch])[1] @ self.head
        return margins

    def gradients(
        self, char_codes: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the mean log loss with respect to the kernel and the head."""
        activations, pooled = self._forward(char_codes)
        errors = (sigmoid(pooled @ self.head) - labels) / len(labels)
        *max_pool_grads, mean_pool_grad = np.split(
            np.outer(errors, self.head[:-1])[:, None], 4, axis=2
        )
        output_grad = np.zeros_like(activations)
        for region, gradient in zip(_POOLING_SLICES, max_pool_grads, strict=True):
            max_indices = activations[:, region].argmax(axis=1, keepdims=True)
            np.put_along_axis(output_grad[:, region], max_indices, gradient, axis=1)
        output_grad[:, _VALUE_SLICE] += (
            mean_pool_grad / _value_lengths(char_codes)[:, None]
        )
        output_grad = (output_grad * (activations > 0)).reshape(-1, NUM_FILTERS)
        one_hot = np.eye(128, dtype=np.float32)
        kernel_grad = [
            one_hot[shifted.ravel()].T @ output_grad
            for shifted in _trigram_views(char_codes)
        ]
        return np.array(kernel_grad), errors @ pooled

    def _forward(self, char_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, middle, right = _trigram_views(char_codes)
        # Mask padding positions so that their activations are zero after ReLU.
        centre_weights = self.kernel[1].copy()
        centre_weights[0] = -np.inf
        activations = centre_weights.take(middle, axis=0)
        activations += self.kernel[0].take(left, axis=0)
        activations += self.kernel[2].take(right, axis=0)
        np.maximum(activations, 0, out=activations)
        max_pooled = [activations[:, region].max(axis=1) for region in _POOLING_SLICES]
        mean_pooled = activations[:, _VALUE_SLICE].sum(axis=1) / _value_lengths(
            char_codes
        )
        return activations, np.column_stack(
            [*max_pooled, mean_pooled, np.ones(len(char_codes))]
        )


def _trigram_views(char_codes: np.ndarray) -> tuple[np.ndarray, ...]:
    return char_codes[:, :-2], char_codes[:, 1:-1], char_codes[:, 2:]


def _value_lengths(char_codes: np.ndarray) -> np.ndarray:
    return np.maximum(
        (char_codes[:, 1:-1][:, _VALUE_SLICE] > 0).sum(axis=1, keepdims=True), 1
    )
