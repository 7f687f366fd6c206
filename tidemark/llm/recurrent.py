"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads sequences of steps, each with several categorical inputs (an id per input, 0 for
"nothing special"), and returns one logit per sequence.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_weights(sizes: Sequence[int], width: int = 6, hidden: int = 8, seed: int = 3) -> Weights:
    """Random weights for inputs with the given numbers of ids."""
    rng = np.random.default_rng(seed)
    out = {f"embed{i}": rng.normal(0, 0.3, (n, width)) for i, n in enumerate(sizes)}
    for way in "fb":
        out |= {f"in_{way}": rng.normal(0, 0.3, (width * len(sizes), 3 * hidden)),
                f"state_{way}": rng.normal(0, 0.3, (hidden, 3 * hidden)), f"bias_{way}": np.zeros(3 * hidden)}
    return out | {"attend": rng.normal(0, 0.3, 2 * hidden), "out": rng.normal(0, 0.3, 2 * hidden), "shift": np.zeros(1)}


def _run(weights: Weights, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
    """States of one direction for all steps, and what its gradient needs."""
    u = weights[f"state_{way}"]
    size, k = x.shape[:2], u.shape[0]
    given = x @ weights[f"in_{way}"] + weights[f"bias_{way}"]
    states, kept, h = np.zeros((*size, k)), [], np.zeros((size[0], k))
    for t in range(size[1]) if way == "f" else range(size[1] - 1, -1, -1):
        inner = h @ u
        z, r = _sigmoid(given[:, t, :k] + inner[:, :k]), _sigmoid(given[:, t, k:2 * k] + inner[:, k:2 * k])
        n = np.tanh(given[:, t, 2 * k:] + r * inner[:, 2 * k:])
        kept.append((t, h, z, r, n, inner[:, 2 * k:]))
        h = (1 - z) * n + z * h
        states[:, t] = h
    return states, kept


def _forward(weights: Weights, ids: np.ndarray) -> tuple[np.ndarray, tuple]:
    x = np.concatenate([weights[f"embed{i}"][ids[:, :, i]] for i in range(ids.shape[2])], axis=2)
    ahead, kept_f = _run(weights, "f", x)
    back, kept_b = _run(weights, "b", x)
    states = np.concatenate([ahead, back], axis=2)
    share = np.exp(states @ weights["attend"])
    share /= share.sum(axis=1, keepdims=True)
    pooled = np.einsum("nt,ntk->nk", share, states)
    return pooled @ weights["out"] + weights["shift"][0], (x, states, share, pooled, kept_f, kept_b)


def logits(weights: Weights, ids: np.ndarray) -> np.ndarray:
    """Logits of sequences given as ids of shape (sequences, steps, inputs)."""
    parts = [_forward(weights, ids[i:i + 2048])[0] for i in range(0, len(ids), 2048)]
    return np.concatenate(parts) if parts else np.zeros(0)


def gradients(weights: Weights, ids: np.ndarray, label: np.ndarray, importance: np.ndarray) -> tuple[float, Weights]:
    """Weighted log loss and its gradient with respect to every weight."""
    logit, (x, states, share, pooled, *kept) = _forward(weights, ids)
    p = _sigmoid(logit)
    loss = -(importance * (label * np.log(p + 1e-12) + (1 - label) * np.log(1 - p + 1e-12))).sum()
    d = importance * (p - label)
    out = {"out": d @ pooled, "shift": np.array([d.sum()])}
    d_pooled = d[:, None] * weights["out"]
    d_share = np.einsum("nk,ntk->nt", d_pooled, states)
    d_score = share * (d_share - (share * d_share).sum(axis=1, keepdims=True))
    out["attend"] = np.einsum("nt,ntk->k", d_score, states)
    d_states = share[:, :, None] * d_pooled[:, None] + d_score[:, :, None] * weights["attend"]
    d_x, k = np.zeros_like(x), states.shape[2] // 2
    for way, steps, d_own in (("f", kept[0], d_states[:, :, :k]), ("b", kept[1], d_states[:, :, k:])):
        u, w = weights[f"state_{way}"], weights[f"in_{way}"]
        d_u, d_given, d_h = np.zeros_like(u), np.zeros((*x.shape[:2], 3 * k)), np.zeros((len(x), k))
        for t, h, z, r, n, inner in reversed(steps):
            d_h = d_h + d_own[:, t]
            d_n = d_h * (1 - z) * (1 - n * n)
            d_r, d_z = d_n * inner * r * (1 - r), d_h * (h - n) * z * (1 - z)
            d_given[:, t] = np.concatenate([d_z, d_r, d_n], axis=1)
            d_inner = np.concatenate([d_z, d_r, d_n * r], axis=1)
            d_u += h.T @ d_inner
            d_h = d_h * z + d_inner @ u.T
        out |= {f"state_{way}": d_u, f"in_{way}": np.einsum("nti,ntk->ik", x, d_given),
                f"bias_{way}": d_given.sum(axis=(0, 1))}
        d_x += d_given @ w.T
    for i, part in enumerate(np.split(d_x, ids.shape[2], axis=2)):
        out[f"embed{i}"] = np.zeros_like(weights[f"embed{i}"])
        np.add.at(out[f"embed{i}"], ids[:, :, i], part)
    return float(loss), out


class Adam:
    """Adaptive moment steps on a set of weights, with decay towards 0."""

    def __init__(self, weights: Weights, rate: float = 0.02, decay: float = 1e-4):
        self.weights, self.rate, self.decay, self.steps = weights, rate, decay, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def step(self, gradient: Weights) -> None:
        self.steps += 1
        for k, g in gradient.items():
            g = g + self.decay * self.weights[k]
            self.mean[k] = 0.9 * self.mean[k] + 0.1 * g
            self.square[k] = 0.99 * self.square[k] + 0.01 * g * g
            self.weights[k] -= (self.rate * self.mean[k] / (1 - 0.9**self.steps)
                                / (np.sqrt(self.square[k] / (1 - 0.99**self.steps)) + 1e-8))
