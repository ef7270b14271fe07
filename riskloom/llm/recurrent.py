"""A bidirectional LSTM (Hochreiter and Schmidhuber 1997) that predicts log-odds for each item in a sequence.

Sequences are passed as one matrix of concatenated rows, along with their lengths. Each row is embedded, the LSTM runs
over the embeddings in both directions, and a linear layer scores the row from its embedding and both hidden states.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from riskloom.llm.learning import Adam, Parameters, sigmoid
from riskloom.llm.words import lengths_to_offsets, concat_ranges

EMBEDDED, HIDDEN = 48, 16

_SEQUENCES_PER_STEP = 24
_RATE = 0.01
_DECAY = 0.15
# Sequences are batched for inference up to this many rows, including padding.
_MAX_PADDED_ROWS = 1 << 14
_DIRECTIONS = np.arange(2)[None, :, None]


class _ForwardCache(NamedTuple):
    """Forward-pass values for backpropagation. Fields from ``rows`` on are indexed by time, direction and sequence."""

    log_odds: np.ndarray
    judged: np.ndarray
    rows: np.ndarray
    read: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


def init_network(n_features: int, rng: np.random.Generator) -> Parameters:
    params = {
        "embedding": rng.normal(0, n_features**-0.5, (n_features, EMBEDDED)),
        "embedding_bias": np.full(EMBEDDED, 0.1),
        "input": rng.normal(0, EMBEDDED**-0.5, (2, EMBEDDED, 4 * HIDDEN)),
        "recurrent": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)),
        # Gate order is input, forget, output, candidate. The forget bias starts at 1 to retain cell state.
        "gate_bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN), (2, 1, 1)),
        "output": rng.normal(0, 0.1, 2 * HIDDEN + EMBEDDED),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in params.items()}


def train(
    inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Parameters:
    """Train on per-row binary ``labels`` using Adam and mini-batches of similar-length sequences."""
    rng = np.random.default_rng(seed)
    params = init_network(inputs.shape[1], rng)
    optimizer = Adam(params, _RATE, steps, _DECAY)
    offsets = lengths_to_offsets(lengths)
    by_length = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
    length_buckets = np.array_split(
        by_length, max(1, min(4, len(by_length) // _SEQUENCES_PER_STEP))
    )
    for step in range(steps if len(by_length) else 0):
        batch = rng.choice(
            length_buckets[step % len(length_buckets)], _SEQUENCES_PER_STEP
        )
        rows = concat_ranges(offsets[batch], lengths[batch])
        optimizer.step(
            compute_gradients(
                params, inputs[rows].astype(np.float32), lengths[batch], labels[rows]
            )
        )
    return params


def log_odds(params: Parameters, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Predict the log-odds of each row, using its full sequence as context."""
    logits = np.zeros(len(inputs))
    offsets = lengths_to_offsets(lengths)
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        batch, pending = np.split(
            pending, [max(1, _MAX_PADDED_ROWS // lengths[pending[0]])]
        )
        rows = concat_ranges(offsets[batch], lengths[batch])
        logits[rows] = _forward(params, inputs[rows], lengths[batch]).log_odds
    return logits


def compute_gradients(
    params: Parameters, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
    cache = _forward(params, inputs, lengths)
    d_logits = (sigmoid(cache.log_odds) - labels) / len(labels)
    d_features = np.outer(np.pad(d_logits, (0, 1)), params["output"])
    d_context = d_features[:, : 2 * HIDDEN].reshape(-1, 2, HIDDEN)[
        cache.rows, _DIRECTIONS
    ]
    d_gates = np.empty_like(cache.gates)
    d_state = 0.0
    d_cell = 0.0
    for t in reversed(range(len(cache.rows))):
        input_gate, forget_gate, output_gate, candidate = _split_gates(cache.gates[t])
        d_state = d_state + d_context[t]
        tanh_cell = np.tanh(cache.cells[t + 1])
        d_cell = d_cell + d_state * output_gate * (1 - tanh_cell**2)
        d_input_gate, d_forget_gate, d_output_gate, d_candidate = _split_gates(
            d_gates[t]
        )
        d_input_gate[:] = d_cell * candidate * input_gate * (1 - input_gate)
        d_forget_gate[:] = d_cell * cache.cells[t] * forget_gate * (1 - forget_gate)
        d_output_gate[:] = d_state * tanh_cell * output_gate * (1 - output_gate)
        d_candidate[:] = d_cell * input_gate * (1 - candidate**2)
        d_state = d_gates[t] @ params["recurrent"].mT
        d_cell = d_cell * forget_gate

    d_lstm_inputs = np.zeros((len(inputs) + 1, 2, EMBEDDED), d_features.dtype)
    d_lstm_inputs[cache.rows, _DIRECTIONS] = d_gates @ params["input"].mT
    d_embedded = (d_lstm_inputs.sum(axis=1) + d_features[:, 2 * HIDDEN :])[:-1] * (
        cache.judged[:, 2 * HIDDEN :] > 0
    )
    return {
        "embedding": inputs.T @ d_embedded,
        "embedding_bias": d_embedded.sum(axis=0),
        "input": (cache.read.mT @ d_gates).sum(axis=0),
        "recurrent": (cache.states[:-1].mT @ d_gates).sum(axis=0),
        "gate_bias": d_gates.sum(axis=(0, 2))[:, None],
        "output": d_logits @ cache.judged,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _forward(
    params: Parameters, inputs: np.ndarray, lengths: np.ndarray
) -> _ForwardCache:
    embedded = np.maximum(inputs @ params["embedding"] + params["embedding_bias"], 0)
    # Padding maps to one extra row and comes last in both directions, so it never affects a real row.
    offsets = lengths_to_offsets(lengths)
    timesteps = np.arange(lengths.max())[:, None]
    rows = np.stack([offsets[:-1] + timesteps, offsets[1:] - 1 - timesteps], axis=1)
    rows = np.where((timesteps < lengths)[:, None], rows, len(inputs))
    lstm_inputs = np.pad(embedded, ((0, 1), (0, 0)))[rows]
    gates = lstm_inputs @ params["input"] + params["gate_bias"]
    cells, states = np.zeros((2, len(rows) + 1, 2, len(lengths), HIDDEN), gates.dtype)
    for t, gates_t in enumerate(gates):
        gates_t += states[t] @ params["recurrent"]
        gates_t[..., :-HIDDEN], gates_t[..., -HIDDEN:] = sigmoid(
            gates_t[..., :-HIDDEN]
        ), np.tanh(gates_t[..., -HIDDEN:])
        input_gate, forget_gate, output_gate, candidate = _split_gates(gates_t)
        cells[t + 1] = forget_gate * cells[t] + input_gate * candidate
        states[t + 1] = output_gate * np.tanh(cells[t + 1])
    context = np.zeros((len(inputs) + 1, 2, HIDDEN), gates.dtype)
    context[rows, _DIRECTIONS] = states[1:]
    features = np.hstack([context[:-1].reshape(len(inputs), -1), embedded])
    return _ForwardCache(
        features @ params["output"] + params["output_bias"],
        features,
        rows,
        lstm_inputs,
        gates,
        cells,
        states,
    )


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [gates[..., i * HIDDEN : (i + 1) * HIDDEN] for i in range(4)]
