"""A bidirectional GRU with attention pooling, with forward and backward passes implemented in NumPy.

Inputs have shape (steps, features, batch). Both directions run in one loop, stacked on an axis of length two.
Based on Cho et al. (2014) and Yang et al., "Hierarchical Attention Networks" (2016).
"""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]
# Maps the logit gradients to (weight gradients, input gradients).
Backward = Callable[[np.ndarray], tuple[Weights, np.ndarray]]


def init_weights(
    input_size: int, hidden_size: int, attention_size: int, rng: np.random.Generator
) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": sample_normal(2, 3 * hidden_size, input_size),
        "recurrent": sample_normal(2, 3 * hidden_size, hidden_size),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
        "key": sample_normal(attention_size, 2 * hidden_size),
        "query": sample_normal(attention_size),
        "output": sample_normal(2 * hidden_size),
        "output_bias": np.zeros(1, np.float32),
    }


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def forward(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, learn: bool = False
) -> tuple[np.ndarray, Backward]:
    """Return one logit per sequence and a function that runs the backward pass.

    Attention covers only the steps where ``mask`` is true. The backward pass requires ``learn=True``.
    """
    n_steps, _, batch_size = inputs.shape
    hidden_size = weights["recurrent"].shape[2]
    bidir_inputs = np.stack([inputs, inputs[::-1]], axis=1)
    states = np.zeros((n_steps + 1, 2, hidden_size, batch_size), inputs.dtype)
    cache = []
    for step in range(n_steps):
        x_proj = weights["input"] @ bidir_inputs[step] + weights["gate_bias"]
        h_proj = weights["recurrent"] @ states[step]
        gates = sigmoid(x_proj[:, hidden_size:] + h_proj[:, hidden_size:])
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        candidate = np.tanh(x_proj[:, :hidden_size] + reset * h_proj[:, :hidden_size])
        np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
        if learn:
            cache.append((reset, update, candidate, h_proj[:, :hidden_size]))

    outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
    keys = np.tanh(weights["key"] @ outputs)
    scores = np.where(mask, weights["query"] @ keys, -1e4)
    attention = np.exp(scores - scores.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,thb->hb", attention, outputs)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_pooled = np.outer(weights["output"], d_logits)
        d_attention = np.einsum("hb,thb->tb", d_pooled, outputs)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_keys = weights["query"][:, None] * d_scores[:, None] * (1 - keys**2)
        d_outputs = attention[:, None] * d_pooled + weights["key"].T @ d_keys
        d_states = np.stack(
            [d_outputs[:, :hidden_size], d_outputs[::-1, hidden_size:]], axis=1
        )
        d_x_proj, d_h_proj = _backprop_through_time(
            weights["recurrent"], states, cache, d_states
        )
        d_inputs = weights["input"].mT @ d_x_proj
        gradients = {
            "input": (d_x_proj @ bidir_inputs.mT).sum(axis=0),
            "recurrent": (d_h_proj @ states[:-1].mT).sum(axis=0),
            "gate_bias": d_x_proj.sum(axis=(0, 3))[..., None],
            "key": (d_keys @ outputs.mT).sum(axis=0),
            "query": np.einsum("tb,tab->a", d_scores, keys),
            "output": pooled @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]

    return weights["output"] @ pooled + weights["output_bias"], backward


def _backprop_through_time(
    recurrent_weights: np.ndarray,
    states: np.ndarray,
    cache: list[tuple[np.ndarray, ...]],
    d_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-step gradients of the input and hidden-state projections that feed the gates."""
    d_x_proj, d_h_proj, d_state = [], [], 0
    for step, (reset, update, candidate, h_proj) in reversed(list(enumerate(cache))):
        d_state = d_state + d_states[step]
        d_candidate = d_state * (1 - update) * (1 - candidate**2)
        d_reset = d_candidate * h_proj * reset * (1 - reset)
        d_update = d_state * (states[step] - candidate) * update * (1 - update)
        d_x_proj.append(np.concatenate([d_candidate, d_reset, d_update], axis=1))
        d_h_proj.append(
            np.concatenate([d_candidate * reset, d_reset, d_update], axis=1)
        )
        d_state = d_state * update + recurrent_weights.mT @ d_h_proj[-1]
    return np.stack(d_x_proj[::-1]), np.stack(d_h_proj[::-1])


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015), which updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.01 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
