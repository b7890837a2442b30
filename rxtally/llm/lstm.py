"""A NumPy bidirectional LSTM for binary sequence labelling.

See Graves and Schmidhuber, "Framewise Phoneme Classification with Bidirectional LSTM", 2005.
Sequences are concatenated as the rows of one matrix, delimited by `offsets`. They are processed as
a packed batch, longest first and without padding, with both directions stacked on a leading axis.
"""

from typing import NamedTuple

import numpy as np

from rxtally.llm.arrays import lengths_to_offsets, concat_ranges

_SEQUENCES_PER_STEP = 32
_LEARNING_RATE = 0.03
_WEIGHT_DECAY = 0.02


class _ForwardCache(NamedTuple):
    """Forward-pass results. All but `logits` follow `rows` order: time-major, per direction."""

    rows: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


class BiLSTM:
    """Bidirectional LSTM whose logits are linear in each element's input and both hidden states."""

    def __init__(self, inputs: int, hidden: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        # Gates are concatenated along the last axis: input, forget, output, candidate.
        weights = {
            "input": rng.normal(0, 0.03, (2, inputs, 4 * hidden)),
            "state": rng.normal(0, 0.3 / hidden**0.5, (2, hidden, 4 * hidden)),
            "bias": np.tile(np.repeat([0, 0.5, 0, 0], hidden), (2, 1, 1)),
            "readout": rng.normal(0, 0.1, (2, hidden, 1)),
            "direct": np.zeros(inputs),
        }
        self.hidden = hidden
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each element."""
        return self._forward(inputs, offsets).logits

    def fit(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_steps: int
    ) -> None:
        """Train with Adam on random mini-batches of sequences. Labels are 1, 0 or NaN (unknown)."""
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in self.weights.items()
        }
        for step in range(1, n_steps + 1):
            batch = rng.integers(len(lengths), size=_SEQUENCES_PER_STEP)
            rows = concat_ranges(offsets[batch], lengths[batch])
            learning_rate = _LEARNING_RATE * min(
                1, step / 10, 2 * (1 - step / (n_steps + 1))
            )
            gradients = self.gradients(
                inputs[rows], lengths_to_offsets(lengths[batch]), labels[rows]
            )
            for name, gradient in gradients.items():
                mean, mean_square = moments[name]
                mean += 0.1 * (gradient - mean)
                mean_square += 0.01 * (gradient**2 - mean_square)
                # The large epsilon keeps rare features from taking full steps on little evidence.
                update = (
                    mean
                    / (1 - 0.9**step)
                    / (np.sqrt(mean_square / (1 - 0.99**step)) + 0.3)
                )
                self.weights[name] -= learning_rate * (
                    update + _WEIGHT_DECAY * self.weights[name]
                )

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the summed cross-entropy loss by backpropagation through time."""
        rows, steps, gates, cells, states, logits = self._forward(inputs, offsets)
        d_logits = np.nan_to_num(0.5 + 0.5 * np.tanh(logits / 2) - labels).astype(
            inputs.dtype
        )
        prev_cells, prev_states = np.zeros((2, *cells.shape), inputs.dtype)
        prev_steps = [
            _continuing_slice(prev_step, step)
            for prev_step, step in zip(steps, steps[1:])
        ]
        for prev_step, step in zip(prev_steps, steps[1:]):
            prev_cells[:, step], prev_states[:, step] = (
                cells[:, prev_step],
                states[:, prev_step],
            )
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)
        # Local derivatives of the cell (hidden state for the output gate) w.r.t. pre-activations.
        d_gates = np.concatenate(
            [
                candidate * 2 * input_gate * (1 - input_gate),
                prev_cells * 2 * forget_gate * (1 - forget_gate),
                tanh_cells * 2 * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        d_states = d_logits[rows][..., None] * self.weights["readout"].mT
        d_cells = np.zeros_like(cells)
        for prev_step, step in zip([*prev_steps[::-1], None], steps[::-1]):
            d_cell = d_cells[:, step] + d_states[:, step] * d_state_d_cell[:, step]
            d_gates[:, step] *= np.concatenate(
                [d_cell, d_cell, d_states[:, step], d_cell], axis=2
            )
            if prev_step:
                d_states[:, prev_step] += d_gates[:, step] @ self.weights["state"].mT
                d_cells[:, prev_step] = d_cell * forget_gate[:, step]
        return {
            "input": inputs[rows].mT @ d_gates,
            "state": prev_states.mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "readout": states.mT @ d_logits[rows][..., None],
            "direct": d_logits @ inputs,
        }

    def _forward(self, inputs: np.ndarray, offsets: np.ndarray) -> _ForwardCache:
        rows, steps = _pack_sequences(offsets)
        hidden = self.hidden
        gates = inputs[rows] @ self.weights["input"] + self.weights["bias"]
        cells, states = np.zeros((2, 2, len(inputs), hidden), gates.dtype)
        for prev_step, step in zip([None, *steps], steps):
            gate = gates[:, step]
            prev_active = prev_step and _continuing_slice(prev_step, step)
            if prev_active:
                gate += states[:, prev_active] @ self.weights["state"]
            np.tanh(gate, out=gate)
            gate[..., : 3 * hidden] = 0.5 + 0.5 * gate[..., : 3 * hidden]
            cell = gate[..., :hidden] * gate[..., 3 * hidden :]
            if prev_active:
                cell += gate[..., hidden : 2 * hidden] * cells[:, prev_active]
            cells[:, step], states[:, step] = cell, gate[
                ..., 2 * hidden : 3 * hidden
            ] * np.tanh(cell)
        logits = inputs @ self.weights["direct"]
        for direction_rows, direction_logits in zip(
            rows, states @ self.weights["readout"]
        ):
            logits[direction_rows] += direction_logits[:, 0]
        return _ForwardCache(rows, steps, gates, cells, states, logits)


def _pack_sequences(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the packed row order for each direction and each time step's slice of that order."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    sequence_ids = longest_first[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
    step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    step_offsets = lengths_to_offsets(batch_sizes).tolist()
    rows = np.stack(
        [offsets[sequence_ids] + step, offsets[sequence_ids + 1] - 1 - step]
    )
    return rows, list(map(slice, step_offsets, step_offsets[1:]))


def _continuing_slice(prev_step: slice, step: slice) -> slice:
    """Return the part of `prev_step` holding the sequences that are still active at `step`."""
    return slice(prev_step.start, prev_step.start + step.stop - step.start)
