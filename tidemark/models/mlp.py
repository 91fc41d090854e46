"""Dense binary classifier (ReLU hidden layers, dropout, sigmoid output) as a NumPy kernel.

Used for the 90-day mortality model: standardised chart features -> 64 -> 32 -> 1. Gradients of
the binary cross-entropy are exact. Weights start Glorot-uniform with zero biases.
"""

from __future__ import annotations

import math

import numpy as np


def init_params(sizes: list[int], seed: int = 42) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    p = {}
    for i, (n_in, n_out) in enumerate(zip(sizes[:-1], sizes[1:])):
        limit = math.sqrt(6.0 / (n_in + n_out))
        p[f"W{i}"] = rng.uniform(-limit, limit, (n_in, n_out))
        p[f"b{i}"] = np.zeros(n_out)
    return p


def _n_layers(p) -> int:
    return sum(1 for k in p if k.startswith("W"))


def forward(p, x, dropout: float = 0.0, rng=None):
    """Logits ``(n,)`` and the cache; dropout follows each hidden layer when ``rng`` is given."""
    cache = {"a0": x}
    h = x
    n = _n_layers(p)
    for i in range(n):
        z = h @ p[f"W{i}"] + p[f"b{i}"]
        if i < n - 1:
            h = np.maximum(z, 0.0)
            cache[f"z{i}"] = z
            if rng is not None and dropout > 0:
                mask = (rng.random(h.shape) >= dropout) / (1.0 - dropout)
                h = h * mask
                cache[f"m{i}"] = mask
            cache[f"a{i + 1}"] = h
        else:
            logits = z[:, 0]
    return logits, cache


def probability(p, x) -> np.ndarray:
    logits, _ = forward(p, x)
    return 1.0 / (1.0 + np.exp(-logits))


def bce_loss(logits, y):
    """Mean binary cross-entropy on logits and its gradient."""
    loss = np.maximum(logits, 0) - logits * y + np.log1p(np.exp(-np.abs(logits)))
    prob = 1.0 / (1.0 + np.exp(-logits))
    return float(loss.mean()), (prob - y) / y.size


def backward(p, cache, dlogits):
    g = {}
    n = _n_layers(p)
    dz = dlogits[:, None]
    for i in range(n - 1, -1, -1):
        a = cache[f"a{i}"]
        g[f"W{i}"] = a.T @ dz
        g[f"b{i}"] = dz.sum(axis=0)
        if i > 0:
            da = dz @ p[f"W{i}"].T
            if f"m{i - 1}" in cache:
                da = da * cache[f"m{i - 1}"]
            dz = da * (cache[f"z{i - 1}"] > 0)
    return g


def shapley_permutation(p, x: np.ndarray, baseline: np.ndarray, n_perm: int = 32, seed: int = 7) -> np.ndarray:
    """Shapley attributions of the output probability against a baseline input.

    The value of a feature set S is the probability with features in S taken from the row and the
    rest from ``baseline``. Attributions are averaged marginal contributions over a fixed set of
    feature orderings (half random, half their reverses); for every ordering they add up to
    ``f(x) - f(baseline)`` exactly, so the average does too.
    """
    n, d = x.shape
    rng = np.random.default_rng(seed)
    half = [rng.permutation(d) for _ in range(max(1, n_perm // 2))]
    perms = half + [q[::-1] for q in half]
    phi = np.zeros((n, d))
    base_prob = probability(p, np.broadcast_to(baseline, (n, d)).copy())
    for perm in perms:
        cur = np.broadcast_to(baseline, (n, d)).copy()
        prev = base_prob
        for j in perm:
            cur[:, j] = x[:, j]
            now = probability(p, cur)
            phi[:, j] += now - prev
            prev = now
    return phi / len(perms)


class Adam:
    """Adam (epsilon 1e-7) on dicts of arrays."""

    def __init__(self, lr=1e-3, beta1=0.9, beta2=0.999, eps=1e-7):
        self.lr, self.beta1, self.beta2, self.eps = lr, beta1, beta2, eps

    def step(self, params, grads, state):
        t = state.get("_step", np.zeros(1))[0] + 1
        state["_step"] = np.array([t])
        for k, grad in grads.items():
            m = state.setdefault("m_" + k, np.zeros_like(grad))
            v = state.setdefault("v_" + k, np.zeros_like(grad))
            m[...] = self.beta1 * m + (1 - self.beta1) * grad
            v[...] = self.beta2 * v + (1 - self.beta2) * grad * grad
            lr_t = self.lr * math.sqrt(1 - self.beta2 ** t) / (1 - self.beta1 ** t)
            params[k] = params[k] - lr_t * m / (np.sqrt(v) + self.eps)
