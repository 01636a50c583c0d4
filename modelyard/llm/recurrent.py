"""A small bidirectional LSTM that outputs one logit per sequence element.

Variable-length sequences are batched without padding: step ``t`` processes the ``t``-th element of every sequence
that is long enough, counting from the start in the forward direction and from the end in the backward direction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_DIRECTION_INDICES = np.arange(2)[:, None]


class _StepCache(NamedTuple):
    """Inputs and activations of one time step, with a leading axis for the two directions."""

    rows: np.ndarray
    hidden_before: np.ndarray
    memory_before: np.ndarray
    gates: np.ndarray
    squashed: np.ndarray
    hidden: np.ndarray


class BiLstm(NamedTuple):
    """Per-direction weights for the four gates, plus an output layer over both directions with an input skip connection.

    There are no bias terms; one input feature is expected to be constant.
    """

    from_input: np.ndarray
    from_hidden: np.ndarray
    read_out: np.ndarray
    shortcut: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> BiLstm:
        shapes = (
            (2, input_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, hidden_size),
            (input_size,),
        )
        return cls(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``inputs``, which holds concatenated sequences delimited by ``offsets``."""
        return self._read(inputs, self._steps(inputs, offsets))

    def gradient(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean cross-entropy over rows labeled 0 or 1 by backpropagation through time."""
        steps = list(self._steps(inputs, offsets))
        is_labeled = labels >= 0
        d_logits = (
            (_sigmoid(self._read(inputs, steps)) - labels)
            * is_labeled
            / max(1, int(is_labeled.sum()))
        )
        d_projected = np.zeros((2, len(inputs), self.from_input.shape[2]), inputs.dtype)
        d_from_hidden = np.zeros_like(self.from_hidden)
        d_read_out = np.zeros_like(self.read_out)
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(offsets) - 1, self.read_out.shape[1]), inputs.dtype
        )
        for step in reversed(steps):
            n_active = step.rows.shape[1]
            d_step_logits = d_logits[step.rows][:, :, None]
            input_gate, forget_gate, output_gate, cell_gate = np.split(
                step.gates, 4, axis=2
            )
            d_hidden = (
                d_hidden_next[:, :n_active] + d_step_logits * self.read_out[:, None]
            )
            d_cell = d_cell_next[:, :n_active] + d_hidden * output_gate * (
                1 - step.squashed**2
            )
            d_gates = (
                (2 * cell_gate - 1) * d_cell,
                step.memory_before * d_cell,
                step.squashed * d_hidden,
            )
            d_gate_logits = (
                np.concatenate([*d_gates, 2 * input_gate * d_cell], axis=2)
                * step.gates
                * (1 - step.gates)
            )
            d_projected[_DIRECTION_INDICES, step.rows] = d_gate_logits
            d_read_out += (d_step_logits * step.hidden).sum(axis=1)
            d_from_hidden += step.hidden_before.swapaxes(1, 2) @ d_gate_logits
            d_hidden_next[:, :n_active] = d_gate_logits @ self.from_hidden.swapaxes(
                1, 2
            )
            d_cell_next[:, :n_active] = d_cell * forget_gate
        return BiLstm(
            inputs.T @ d_projected, d_from_hidden, d_read_out, d_logits @ inputs
        )

    def trained(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> BiLstm:
        """Return a copy of the model after one RMSProp step per batch of (inputs, offsets, labels)."""
        model = BiLstm(*(weights.copy() for weights in self))
        mean_squares = [np.full_like(weights, 1e-4) for weights in self]
        for learning_rate, batch in zip(learning_rates, batches):
            for weights, mean_square, grad in zip(
                model, mean_squares, model.gradient(*batch)
            ):
                mean_square += 0.05 * (grad**2 - mean_square)
                weights -= learning_rate * grad / (np.sqrt(mean_square) + 1e-7)
        return model

    def _steps(self, inputs: np.ndarray, offsets: np.ndarray) -> Iterator[_StepCache]:
        longest_first = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[:-1][longest_first]
        ends = offsets[1:][longest_first]
        projected = inputs @ self.from_input
        hidden = cell = np.zeros((2, len(starts), self.read_out.shape[1]), inputs.dtype)
        for t, n_active in enumerate(
            np.searchsorted(starts - ends, -np.arange((ends - starts).max(initial=0)))
        ):
            rows = np.stack([starts[:n_active] + t, ends[:n_active] - 1 - t])
            prev_hidden = hidden[:, :n_active]
            prev_cell = cell[:, :n_active]
            gates = _sigmoid(
                projected[_DIRECTION_INDICES, rows] + prev_hidden @ self.from_hidden
            )
            input_gate, forget_gate, output_gate, cell_gate = np.split(gates, 4, axis=2)
            cell = forget_gate * prev_cell + input_gate * (2 * cell_gate - 1)
            hidden = output_gate * (cell_tanh := np.tanh(cell))
            yield _StepCache(rows, prev_hidden, prev_cell, gates, cell_tanh, hidden)

    def _read(self, inputs: np.ndarray, steps: Iterable[_StepCache]) -> np.ndarray:
        direction_logits = np.zeros((2, len(inputs)), inputs.dtype)
        for step in steps:
            direction_logits[_DIRECTION_INDICES, step.rows] = (
                step.hidden @ self.read_out[:, :, None]
            )[:, :, 0]
        return direction_logits.sum(axis=0) + inputs @ self.shortcut


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
