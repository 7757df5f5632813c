"""A small character-level CNN that scores a candidate secret together with its surrounding context.

Bytes are embedded and convolved, then max-pooled separately over the left context, the candidate and the right
context. One hidden layer maps the pooled features to a logit. Long candidates are split into tiles, not truncated.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from tillroll.llm.batches import sizes_to_offsets
from tillroll.llm.learning import Adam, sigmoid

BEFORE, TILE, AFTER = 32, 64, 12
_EMBEDDING = 12
_KERNEL = 4
_FILTERS = 32
_HIDDEN = 32
_CONV_POSITIONS = BEFORE + TILE + AFTER - _KERNEL + 1
_SEGMENTS = list(pairwise((0, BEFORE - 1, BEFORE + TILE, _CONV_POSITIONS)))
_BATCH_SIZE = 64


def build_tiles(
    findings: Iterable[tuple[str, str, str]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width byte tiles for (before, value, after) findings, and the offsets of each finding's tiles."""
    tiles, tile_counts = [], []
    for before, value, after in findings:
        left, right = before.encode()[-BEFORE:].rjust(BEFORE, b"\n"), after.encode()[
            :AFTER
        ].ljust(AFTER, b"\n")
        data = value.encode()
        starts = [*range(0, len(data) - TILE, TILE), max(len(data) - TILE, 0)]
        tiles += [
            left + data[start : start + TILE].ljust(TILE, b"\0") + right
            for start in starts
        ]
        tile_counts.append(len(starts))
    return np.frombuffer(b"".join(tiles), np.uint8).reshape(
        -1, BEFORE + TILE + AFTER
    ), sizes_to_offsets(tile_counts)


class CharacterNetwork:
    """A character-level CNN classifier with randomly initialized weights. Call `fit` to train it."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        shapes = [
            (_KERNEL * _EMBEDDING, _FILTERS),
            (len(_SEGMENTS) * _FILTERS, _HIDDEN),
            (_HIDDEN, 1),
        ]
        self.parameters = [
            self._random.standard_normal((256, _EMBEDDING), np.float32) * 0.5
        ]
        for fan_in, fan_out in shapes:
            self.parameters.append(
                self._random.standard_normal((fan_in, fan_out), np.float32)
                * fan_in**-0.5
            )
            self.parameters.append(np.zeros(fan_out, np.float32))

    def fit(self, tiles: np.ndarray, labels: np.ndarray, steps: int) -> None:
        """Train on tiles from `build_tiles`, using class-balanced mini-batches."""
        optimizer = Adam(self.parameters, 0.01, steps)
        classes = [np.flatnonzero(labels), np.flatnonzero(~labels)]
        for _ in range(steps):
            batch = np.concatenate(
                [self._random.choice(indices, _BATCH_SIZE // 2) for indices in classes]
            )
            optimizer.step(self.gradients(tiles[batch], labels[batch]))

    def score(self, findings: Iterable[tuple[str, str, str]]) -> np.ndarray:
        """Return the maximum logit over each finding's tiles."""
        tiles, offsets = build_tiles(findings)
        return np.maximum.reduceat(self.logits(tiles), offsets[:-1])

    def logits(self, tiles: np.ndarray) -> np.ndarray:
        """Return the logit for each tile from `build_tiles`."""
        batches = (
            tiles[start : start + _BATCH_SIZE]
            for start in range(0, len(tiles), _BATCH_SIZE)
        )
        return np.concatenate([[], *(self._forward(batch)[-1] for batch in batches)])

    def gradients(self, tiles: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each of the `parameters`."""
        embedding, kernel, _, hidden_weights, _, output_weights, _ = self.parameters
        windows, conv_out, pooled, hidden, logits = self._forward(tiles)
        grad_logits = ((sigmoid(logits) - labels) / len(tiles))[:, None]
        grad_hidden = grad_logits @ output_weights.T * (hidden > 0)
        grad_pooled = (grad_hidden @ hidden_weights.T * (pooled > 0)).reshape(
            len(tiles), len(_SEGMENTS), _FILTERS
        )
        max_indices = np.stack(
            [start + conv_out[:, start:end].argmax(axis=1) for start, end in _SEGMENTS],
            axis=1,
        )
        grad_conv_out = np.zeros_like(conv_out)
        np.put_along_axis(grad_conv_out, max_indices, grad_pooled, axis=1)
        grad_windows = (grad_conv_out @ kernel.T).reshape(-1, _EMBEDDING)
        byte_ids = _sliding_windows(tiles).ravel()
        return [
            np.column_stack(
                [
                    np.bincount(byte_ids, column, len(embedding))
                    for column in grad_windows.T
                ]
            ),
            (windows.transpose(0, 2, 1) @ grad_conv_out).sum(axis=0),
            grad_pooled.sum(axis=(0, 1)),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _forward(self, tiles: np.ndarray) -> tuple[np.ndarray, ...]:
        (
            embedding,
            kernel,
            kernel_bias,
            hidden_weights,
            hidden_bias,
            output_weights,
            output_bias,
        ) = self.parameters
        windows = embedding.take(_sliding_windows(tiles), axis=0).reshape(
            len(tiles), _CONV_POSITIONS, -1
        )
        conv_out = windows @ kernel
        segment_max = np.stack(
            [conv_out[:, start:end].max(axis=1) for start, end in _SEGMENTS], axis=1
        )
        pooled = np.maximum(segment_max + kernel_bias, 0).reshape(len(tiles), -1)
        hidden = np.maximum(pooled @ hidden_weights + hidden_bias, 0)
        return (
            windows,
            conv_out,
            pooled,
            hidden,
            (hidden @ output_weights + output_bias)[:, 0],
        )


def _sliding_windows(tiles: np.ndarray) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(tiles, _KERNEL, axis=1)
