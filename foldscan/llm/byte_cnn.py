"""A small convolutional network over raw bytes, in NumPy.

Filters are applied at every byte of a text. The feature maps are max-pooled over chunks with 50% overlap,
passed through a hidden layer, and averaged across chunks to predict one probability. Pooling per chunk
lets the network detect the local absence of a feature, such as variety, as well as its presence.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from foldscan.llm.arrays import (
    to_byte_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
)

FILTER_BYTES = 4
N_FILTERS = 16
N_HIDDEN = 16

# A chunk is two adjacent cells, so each filter response is computed once and shared by two chunks.
CELL_BYTES = 64

_PADDING, _N_SYMBOLS = 256, 257
_CELL_BATCH_SIZE = 64


class _Layout(NamedTuple):
    """Encoded texts: one row of symbols per cell, the first cell of each chunk, and each text's chunk offsets."""

    cells: np.ndarray
    chunk_cells: np.ndarray
    chunk_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Layout":
        """Pad each text to whole cells, with enough left padding that no filter window spans two texts."""
        data, offsets = to_byte_buffer(texts)
        left_pad = FILTER_BYTES - 1
        n_cells = np.maximum(-(-(np.diff(offsets) + left_pad) // CELL_BYTES), 2)
        cell_offsets = sizes_to_offsets(n_cells)
        symbols = np.full(cell_offsets[-1] * CELL_BYTES + left_pad, _PADDING, np.int16)
        for dest, start, end in zip(
            cell_offsets * CELL_BYTES + left_pad, offsets, offsets[1:]
        ):
            symbols[dest : dest + end - start] = data[start:end]
        cells = sliding_window_view(symbols, CELL_BYTES + left_pad)[::CELL_BYTES]
        return cls(
            cells, ranges(cell_offsets[:-1], n_cells - 1), sizes_to_offsets(n_cells - 1)
        )


@dataclass
class ByteNetwork:
    """The network's weights. ``filters[i, symbol]`` holds each filter's weight for a symbol at position ``i``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network that predicts 0.5 for every text."""
        filters = rng.normal(0, 0.2, (FILTER_BYTES, _N_SYMBOLS, N_FILTERS)).astype(
            np.float32
        )
        hidden = rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)).astype(
            np.float32
        )
        return cls(
            filters,
            hidden - hidden.mean(0),
            np.zeros(N_HIDDEN, np.float32),
            np.zeros(N_HIDDEN),
            np.zeros(1),
        )

    def _responses(self, cells: np.ndarray):
        """Yield filter responses indexed by (position, cell, filter), in batches that fit in the CPU cache."""
        for start in range(0, len(cells), _CELL_BATCH_SIZE):
            symbols = cells[start : start + _CELL_BATCH_SIZE].T.astype(
                np.intp, order="C"
            )
            responses = self.filters[0].take(symbols[:CELL_BYTES], axis=0)
            for shift in range(1, FILTER_BYTES):
                responses += self.filters[shift].take(
                    symbols[shift : shift + CELL_BYTES], axis=0
                )
            yield responses

    def _judge(self, layout: _Layout, cell_max: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run the forward pass from each cell's maximum filter responses.

        Return the pooled inputs and activations per chunk, then the mean activations and probability per text.
        """
        pooled = np.maximum(
            cell_max[layout.chunk_cells], cell_max[layout.chunk_cells + 1]
        )
        activations = np.tanh(
            np.einsum("cf,fh->ch", pooled, self.hidden) + self.hidden_bias
        )
        sums = np.add.reduceat(activations, layout.chunk_offsets[:-1], dtype=float)
        means = sums / np.diff(layout.chunk_offsets)[:, None]
        return (
            pooled,
            activations,
            means,
            0.5
            + 0.5 * np.tanh(((means * self.output).sum(axis=1) + self.output_bias) / 2),
        )

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Predict the probability of label 1 for each full text."""
        layout = _Layout.of(texts)
        cell_max = np.concatenate(
            [responses.max(axis=0) for responses in self._responses(layout.cells)]
        )
        return pa.array(self._judge(layout, cell_max)[-1])

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each weight array."""
        layout = _Layout.of(texts)
        batch_maxima = [
            (responses.max(axis=0), responses.argmax(axis=0))
            for responses in self._responses(layout.cells)
        ]
        cell_max, cell_argmax = map(np.concatenate, zip(*batch_maxima))
        pooled, activations, means, probs = self._judge(layout, cell_max)

        grad_logits = (probs - labels) / len(labels)
        grad_chunks = (grad_logits / np.diff(layout.chunk_offsets))[
            offsets_to_row_indices(layout.chunk_offsets)
        ]
        grad_hidden = grad_chunks[:, None] * self.output * (1 - activations**2)
        grad_pooled = np.einsum("ch,fh->cf", grad_hidden, self.hidden).reshape(-1)

        # Max pooling propagates the gradient only to the bytes that produced a chunk's maximum response.
        filter_idx = np.arange(N_FILTERS)
        argmax_cells = layout.chunk_cells[:, None] + (
            pooled != cell_max[layout.chunk_cells]
        )
        starts = cell_argmax[argmax_cells, filter_idx]
        weight_indices = (
            layout.cells[argmax_cells, starts + shift] * N_FILTERS + filter_idx
            for shift in range(FILTER_BYTES)
        )
        grad_filters = [
            np.bincount(idx.reshape(-1), grad_pooled, _N_SYMBOLS * N_FILTERS)
            for idx in weight_indices
        ]
        return {
            "filters": np.reshape(grad_filters, self.filters.shape),
            "hidden": np.einsum("cf,ch->fh", pooled, grad_hidden),
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ means,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def train(
    texts: pa.Array, labels: np.ndarray, steps: int, batch_size: int = 24, seed: int = 0
) -> ByteNetwork:
    """Train a network on full texts with Adam, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    first_moment, second_moment = (
        {name: 0.0 for name in vars(network)} for _ in range(2)
    )
    for step in range(1, steps + 1 if len(texts) else 1):
        batch = rng.integers(len(texts), size=batch_size)
        learning_rate = (
            0.03 * (1 - (step - 1) / steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in network.gradients(
            texts.take(batch), labels[batch]
        ).items():
            first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
            second_moment[name] = 0.99 * second_moment[name] + 0.01 * gradient**2
            weights = getattr(network, name)
            weights -= (
                learning_rate
                * first_moment[name]
                / (np.sqrt(second_moment[name]) + 1e-5)
            )
    return network
