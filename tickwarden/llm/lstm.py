"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are packed, not padded: step ``t`` processes the ``t``-th element of every sequence that
is long enough. Both directions are computed together, stacked along the first array axis.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tickwarden.llm.arrays import Ragged, concat_ranges

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class TrainingSettings:
    """Layer sizes and hyperparameters for Adam with decoupled weight decay (AdamW)."""

    embedding: int = 32
    hidden: int = 16
    steps: int = 400
    batch: int = 24
    learning_rate: float = 0.02
    weight_decay: float = 0.1
    seed: int = 0


def init_parameters(n_features: int, settings: TrainingSettings) -> Parameters:
    rng = np.random.default_rng(settings.seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.5 * shape[-2] ** -0.5, shape).astype(np.float32)

    return {
        "embed": init_weights(n_features, settings.embedding),
        "input": init_weights(2, settings.embedding, 4 * settings.hidden),
        "recurrent": init_weights(2, settings.hidden, 4 * settings.hidden),
        "gate_bias": np.zeros((2, 1, 4 * settings.hidden), np.float32),
        "output": init_weights(settings.embedding + 2 * settings.hidden, 1)[:, 0],
        "bias": np.zeros(1, np.float32),
    }


class ForwardPass:
    """One forward pass over ``sequences``, with per-element ``logits`` in input order."""

    def __init__(self, parameters: Parameters, sequences: Ragged) -> None:
        self.parameters = parameters
        self.features = sequences.values
        self.rows, self.steps = _pack_sequences(sequences)
        self.embedded = np.tanh(self.features @ parameters["embed"])

        hidden_size = parameters["recurrent"].shape[1]
        self.gates = (
            self.embedded[self.rows] @ parameters["input"] + parameters["gate_bias"]
        )
        self.cells = np.empty((*self.rows.shape, hidden_size), self.gates.dtype)
        self.states = np.empty_like(self.cells)
        state = cell = np.zeros((2, len(sequences), hidden_size), self.gates.dtype)
        for step in self.steps:
            gates = self.gates[:, step]
            batch_size = step.stop - step.start
            gates += state[:, :batch_size] @ parameters["recurrent"]
            # Apply tanh to all four, then rescale the input, forget and output gates to [0, 1].
            np.tanh(gates, out=gates)
            gates[..., hidden_size:] = (gates[..., hidden_size:] + 1) / 2
            candidate, input_gate, forget_gate, output_gate = _split_gates(gates)
            cell = self.cells[:, step] = (
                forget_gate * cell[:, :batch_size] + input_gate * candidate
            )
            state = self.states[:, step] = output_gate * np.tanh(cell)

        unpacked_states = np.take_along_axis(
            self.states, np.argsort(self.rows)[..., None], axis=1
        )
        self.summary = np.hstack((self.embedded, *unpacked_states))
        self.logits = self.summary @ parameters["output"] + parameters["bias"]

    def gradients(self, d_logits: np.ndarray) -> Parameters:
        """Backpropagate through time, given the loss gradient with respect to each logit."""
        parameters = self.parameters
        embedding_dim = self.embedded.shape[1]
        d_summary = np.outer(d_logits, parameters["output"])
        d_states = np.stack(np.hsplit(d_summary[:, embedding_dim:], 2))
        d_states = np.take_along_axis(d_states, self.rows[..., None], axis=1)

        prev_states = np.zeros_like(self.states)
        prev_cells = np.zeros_like(self.cells)
        for prev_step, step in pairwise(self.steps):
            source = slice(prev_step.start, prev_step.start + step.stop - step.start)
            prev_states[:, step] = self.states[:, source]
            prev_cells[:, step] = self.cells[:, source]

        candidate, input_gate, forget_gate, output_gate = _split_gates(self.gates)
        tanh_cells = np.tanh(self.cells)
        gate_operands = [
            (input_gate, candidate),
            (forget_gate, prev_cells),
            (output_gate, tanh_cells),
        ]
        local_grads = [
            input_gate * (1 - candidate**2),
            *(2 * gate * (1 - gate) * x for gate, x in gate_operands),
        ]
        d_gates = np.concatenate(local_grads, axis=2)
        d_state_d_cell = output_gate * (1 - tanh_cells**2)

        recurrent_transposed = parameters["recurrent"].transpose(0, 2, 1)
        d_state_next = d_cell_next = self.states[:, :0]
        for step in reversed(self.steps):
            d_state = d_states[:, step]
            next_batch_size = d_state_next.shape[1]
            d_state[:, :next_batch_size] += d_state_next
            d_cell = d_state * d_state_d_cell[:, step]
            d_cell[:, :next_batch_size] += d_cell_next
            d_gates[:, step] *= np.concatenate(
                (d_cell, d_cell, d_cell, d_state), axis=2
            )
            d_state_next = d_gates[:, step] @ recurrent_transposed
            d_cell_next = d_cell * forget_gate[:, step]

        d_embedded = d_summary[:, :embedding_dim]
        for rows, d_inputs in zip(
            self.rows, d_gates @ parameters["input"].transpose(0, 2, 1)
        ):
            d_embedded[rows] += d_inputs
        return {
            "embed": self.features.T @ (d_embedded * (1 - self.embedded**2)),
            "input": self.embedded[self.rows].transpose(0, 2, 1) @ d_gates,
            "recurrent": prev_states.transpose(0, 2, 1) @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": d_logits @ self.summary,
            "bias": d_logits.sum(keepdims=True),
        }


def fit_labeller(
    sequences: Ragged, labels: np.ndarray, settings: TrainingSettings
) -> Parameters:
    """Minimise the cross-entropy of ``labels``. Elements labelled NaN serve only as context."""
    rng = np.random.default_rng(settings.seed)
    parameters = init_parameters(sequences.values.shape[1], settings)
    first_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    second_moments = {name: np.zeros_like(value) for name, value in parameters.items()}
    by_length = np.argsort(sequences.sizes, kind="stable")
    for step in range(1, settings.steps + 1):
        # Batch sequences of similar length to reduce the number of time steps.
        jitter = rng.integers(-3, 4, settings.batch) * settings.batch
        positions = rng.integers(len(by_length)) + jitter
        batch = by_length.take(positions + np.arange(settings.batch), mode="clip")
        forward = ForwardPass(parameters, sequences.take(batch))
        probs = (np.tanh(forward.logits / 2) + 1) / 2
        errors = np.nan_to_num(probs - sequences.holding(labels).take(batch).values)
        lr = settings.learning_rate * (1 - step / (settings.steps + 1))
        for name, gradient in forward.gradients(errors / max(len(errors), 1)).items():
            first_moments[name] += (gradient - first_moments[name]) * 0.1
            second_moments[name] += (gradient**2 - second_moments[name]) * 0.01
            scale = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-6
            decay = settings.weight_decay * parameters[name]
            parameters[name] -= lr * (
                first_moments[name] / (1 - 0.9**step) / scale + decay
            )
    return parameters


def _pack_sequences(sequences: Ragged) -> tuple[np.ndarray, list[slice]]:
    """Return time-major element indices for both directions, and the slice for each time step."""
    lengths = sequences.sizes
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    seq_ids = longest_first[concat_ranges(0, batch_sizes)]
    time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    first_rows = sequences.offsets[seq_ids]
    last_rows = sequences.offsets[seq_ids + 1] - 1
    rows = np.stack((first_rows + time_steps, last_rows - time_steps))
    return rows, [
        slice(*bounds) for bounds in pairwise([0, *np.cumsum(batch_sizes).tolist()])
    ]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[2] // 4
    return [gates[..., i * hidden_size : (i + 1) * hidden_size] for i in range(4)]
