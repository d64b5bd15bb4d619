"""A NumPy bidirectional LSTM for sequence labelling, trained with backpropagation through time."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from roadledger.llm.arrays import sizes_to_offsets, repeat_indices

EMBEDDING_DIM = 32
HIDDEN_DIM = 16
WEIGHT_DECAY = 0.05
DIRECTIONS = ("forward", "backward")

Weights = dict[str, np.ndarray]


def init_weights(input_dim: int, rng: np.random.Generator) -> Weights:
    """Return random weight matrices. The last row of each non-recurrent matrix is the bias."""
    shapes = {
        "embed": (input_dim + 1, EMBEDDING_DIM),
        "decide": (EMBEDDING_DIM + 2 * HIDDEN_DIM + 1, 1),
    }
    for direction in DIRECTIONS:
        shapes |= {
            f"{direction}_input": (EMBEDDING_DIM + 1, 4 * HIDDEN_DIM),
            f"{direction}_state": (HIDDEN_DIM, 4 * HIDDEN_DIM),
        }
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        for name, shape in shapes.items()
    }


def _affine(inputs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return inputs @ matrix[:-1] + matrix[-1]


def _affine_gradient(inputs: np.ndarray, output_grads: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ output_grads, output_grads.sum(axis=0)])


class _DirectionalPass:
    """An LSTM pass in one direction over a batch of sequences.

    Rows are packed by time step, longest sequence first, so each step is one matrix product and needs no padding.
    """

    def __init__(
        self,
        driven: np.ndarray,
        sizes: np.ndarray,
        recurrent: np.ndarray,
        reverse: bool,
    ) -> None:
        seq_ids = repeat_indices(sizes)
        timesteps = np.arange(len(seq_ids)) - sizes_to_offsets(sizes)[seq_ids]
        timesteps = sizes[seq_ids] - 1 - timesteps if reverse else timesteps
        self.order = np.lexsort([seq_ids, -sizes[seq_ids], timesteps])
        self.recurrent = recurrent
        self.gates = driven[self.order].reshape(-1, 4, HIDDEN_DIM)
        # The extra trailing rows stay zero and serve as the initial state.
        self.states, self.cells = np.zeros(
            (2, len(driven) + len(sizes), HIDDEN_DIM), driven.dtype
        )
        self.steps, prev_start = [], len(driven)
        for start, end in pairwise(sizes_to_offsets(np.bincount(timesteps)).tolist()):
            curr = slice(start, end)
            prev = slice(prev_start, prev_start + end - start)
            prev_start = start
            gates = self.gates[curr]
            np.tanh(
                gates + (self.states[prev] @ recurrent).reshape(gates.shape), out=gates
            )
            gates[:, :3] = (gates[:, :3] + 1) / 2
            in_gate, forget_gate, out_gate, candidate = gates.transpose(1, 0, 2)
            self.cells[curr] = forget_gate * self.cells[prev] + in_gate * candidate
            self.states[curr] = out_gate * np.tanh(self.cells[curr])
            self.steps.append((curr, prev))

    def outputs(self) -> np.ndarray:
        return self.states[np.argsort(self.order)]

    def propagate(self, output_grads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backpropagate through time and return the gradients of the gate inputs and the recurrent weights."""
        state_grads, cell_grads = np.zeros((2, *self.states.shape), self.states.dtype)
        state_grads[: len(self.order)] = output_grads[self.order]
        gate_grads = 2 * self.gates * (1 - self.gates)
        prev_states = np.zeros_like(output_grads)
        gate_grads[:, 3] = 1 - self.gates[:, 3] ** 2
        for curr, prev in reversed(self.steps):
            in_gate, forget_gate, out_gate, candidate = self.gates[curr].transpose(
                1, 0, 2
            )
            cell_tanh = np.tanh(self.cells[curr])
            grad = cell_grads[curr] + state_grads[curr] * out_gate * (1 - cell_tanh**2)
            upstream_grads = (
                grad * candidate,
                grad * self.cells[prev],
                state_grads[curr] * cell_tanh,
                grad * in_gate,
            )
            gate_grads[curr] *= np.stack(upstream_grads, axis=1)
            cell_grads[prev] = grad * forget_gate
            state_grads[prev] += (
                gate_grads[curr].reshape(-1, 4 * HIDDEN_DIM) @ self.recurrent.T
            )
            prev_states[curr] = self.states[prev]
        gate_grads = gate_grads.reshape(-1, 4 * HIDDEN_DIM)
        return gate_grads[np.argsort(self.order)], prev_states.T @ gate_grads


def _forward(
    weights: Weights, inputs: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[_DirectionalPass]]:
    embedded = np.tanh(_affine(inputs, weights["embed"]))
    passes = [
        _DirectionalPass(
            _affine(embedded, weights[f"{name}_input"]),
            sizes,
            weights[f"{name}_state"],
            name == "backward",
        )
        for name in DIRECTIONS
    ]
    features = np.hstack([embedded, *(lstm_pass.outputs() for lstm_pass in passes)])
    return _affine(features, weights["decide"])[:, 0], features, passes


def log_odds(weights: Weights, inputs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the positive-class log-odds per row of `inputs`, a concatenation of sequences with lengths `sizes`."""
    return _forward(weights, inputs, sizes)[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean log loss. Time steps with a NaN label are masked out."""
    logits, features, passes = _forward(weights, inputs, sizes)
    logit_grads = np.nan_to_num((1 + np.tanh(logits / 2)) / 2 - labels)[:, None] / len(
        labels
    )
    grads = {"decide": _affine_gradient(features, logit_grads)}
    embedded = features[:, :EMBEDDING_DIM]
    embed_grads, *output_grads = np.hsplit(
        logit_grads @ weights["decide"][:-1].T,
        [EMBEDDING_DIM, EMBEDDING_DIM + HIDDEN_DIM],
    )
    for name, lstm_pass, pass_grads in zip(
        DIRECTIONS, passes, output_grads, strict=True
    ):
        gate_grads, grads[f"{name}_state"] = lstm_pass.propagate(pass_grads)
        grads[f"{name}_input"] = _affine_gradient(embedded, gate_grads)
        embed_grads = embed_grads + gate_grads @ weights[f"{name}_input"][:-1].T
    return grads | {"embed": _affine_gradient(inputs, embed_grads * (1 - embedded**2))}


def fit_labeller(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    epochs: int = 7,
    batch_size: int = 32,
    lr: float = 0.02,
) -> Weights:
    """Train on (inputs, labels) sequences using Adam with weight decay and a learning rate that decays to zero."""
    rng = np.random.default_rng(0)
    num_steps = epochs * len(examples) // batch_size
    weights = init_weights(examples[0][0].shape[1], rng)
    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(matrix) for name, matrix in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        inputs, labels = zip(
            *(examples[i] for i in rng.integers(len(examples), size=batch_size)),
            strict=True,
        )
        grads = compute_gradients(
            weights,
            np.vstack(inputs),
            np.array([len(seq) for seq in labels]),
            np.concatenate(labels),
        )
        step_size = (
            lr * (1 - step / num_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in grads.items():
            exp_avg[name] += 0.1 * (grad - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (grad**2 - exp_avg_sq[name])
            weights[name] -= step_size * (
                exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                + WEIGHT_DECAY * weights[name]
            )
    return weights
