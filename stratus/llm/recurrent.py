"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of vectors and gives one logit per window. Both directions run together:
arrays carry the direction (forward, backward) in their first axis after time.
"""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(inputs: int, hidden: int, rng: np.random.Generator) -> Parameters:
    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)

    return {
        "input": normal(2, inputs, 3 * hidden),
        "state": normal(2, hidden, 3 * hidden),
        "bias": np.zeros((2, 1, 3 * hidden), np.float32),
        "attend": normal(2 * hidden, 1)[:, 0],
        "out": normal(2 * hidden, 1)[:, 0],
        "offset": np.zeros(1, np.float32),
    }


def gates_of(net: Parameters, vectors: np.ndarray) -> np.ndarray:
    """What each input vector adds to the gates of both directions: (2, vectors, 3 * hidden)."""
    return vectors @ net["input"] + net["bias"]


def forward(net: Parameters, gates: np.ndarray, present: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logits of windows. ``gates``: (time, 2, windows, 3 * hidden), the second direction in
    reverse order of time; ``present``: (windows, time), false where a window is padded."""
    time, _, windows, width = gates.shape
    h = width // 3
    state = np.zeros((2, windows, h), np.float32)
    states, kept = np.empty((time + 1, 2, windows, h), np.float32), []
    states[0] = state
    for t in range(time):
        back = state @ net["state"]
        both = _sigmoid(gates[t, :, :, : 2 * h] + back[:, :, : 2 * h])
        reset, update = both[:, :, :h], both[:, :, h:]
        new = np.tanh(gates[t, :, :, 2 * h :] + reset * back[:, :, 2 * h :])
        state = new + update * (state - new)
        states[t + 1] = state
        kept.append((back[:, :, 2 * h :], reset, update, new))
    words = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=2).transpose(1, 0, 2)
    weight = np.where(present, words @ net["attend"], np.float32(-1e9))
    weight = np.exp(weight - weight.max(1, keepdims=True))
    weight /= weight.sum(1, keepdims=True)
    pooled = (words * weight[:, :, None]).sum(1)
    return pooled @ net["out"] + net["offset"], (states, kept, words, weight, pooled)


def backward(net: Parameters, run: tuple, slope: np.ndarray) -> tuple[Parameters, np.ndarray]:
    """Gradients of the parameters behind the gates, and of the gates, given those of the logits."""
    states, kept, words, weight, pooled = run
    time, h = len(kept), states.shape[-1]
    grads = {"out": slope @ pooled, "offset": slope.sum(keepdims=True)}
    to_pool = slope[:, None] * net["out"]
    to_weight = (words * to_pool[:, None]).sum(2)
    to_score = weight * (to_weight - (weight * to_weight).sum(1, keepdims=True))
    grads["attend"] = np.einsum("wt,wth->h", to_score, words)
    to_words = weight[:, :, None] * to_pool[:, None] + to_score[:, :, None] * net["attend"]
    to_states = np.stack([to_words[:, :, :h].transpose(1, 0, 2), to_words[:, ::-1, h:].transpose(1, 0, 2)], 1)
    grads["state"] = np.zeros_like(net["state"])
    to_gates = np.empty((time, *states.shape[1:3], 3 * h), np.float32)
    carried = np.zeros(states.shape[1:], np.float32)
    for t in reversed(range(time)):
        back, reset, update, new = kept[t]
        total = to_states[t] + carried
        to_new = total * (1 - update) * (1 - new * new)
        to_update = total * (states[t] - new) * update * (1 - update)
        to_reset = to_new * back * reset * (1 - reset)
        to_gates[t] = np.concatenate([to_reset, to_update, to_new], axis=2)
        to_back = np.concatenate([to_reset, to_update, to_new * reset], axis=2)
        grads["state"] += states[t].transpose(0, 2, 1) @ to_back
        carried = total * update + to_back @ net["state"].transpose(0, 2, 1)
    return grads, to_gates


class Adam:
    """Adaptive steps for parameters held in a dictionary."""

    def __init__(self, rate: float):
        self.rate, self.steps, self.means = rate, 0, {}

    def step(self, parameters: Parameters, grads: Parameters) -> None:
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for name, grad in grads.items():
            mean, square = self.means.setdefault(name, (np.zeros_like(grad), np.zeros_like(grad)))
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            parameters[name] -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
