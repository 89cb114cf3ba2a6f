"""Gated recurrent layers and an optimiser in numpy, with gradients."""

from __future__ import annotations

import numpy as np

# Weights that one step of the optimiser treats together.
AT_ONCE = 1 << 14


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def gru_step(x: np.ndarray, h: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, tuple]:
    """The next state from projected inputs ``x`` (gates side by side) and state ``h``."""
    n = h.shape[1]
    a = h @ u
    gates = sigmoid(x[:, : 2 * n] + a[:, : 2 * n])
    keep, reset = gates[:, :n], gates[:, n:]
    new = np.tanh(x[:, 2 * n :] + reset * a[:, 2 * n :])
    return new + keep * (h - new), (h, keep, reset, new, a[:, 2 * n :])


def gru_back(grad: np.ndarray, past: tuple, u: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradients of a step's projected inputs, previous state and weights, from that of its state."""
    h, keep, reset, new, a = past
    d_new = grad * (1 - keep) * (1 - new * new)
    d_keep = grad * (h - new) * keep * (1 - keep)
    d_reset = d_new * a * reset * (1 - reset)
    d_a = np.hstack([d_keep, d_reset, d_new * reset])
    return np.hstack([d_keep, d_reset, d_new]), grad * keep + d_a @ u.T, h.T @ d_a


def gru_window(table: np.ndarray, inputs: np.ndarray, starts: np.ndarray, h: np.ndarray, u: np.ndarray, learning: bool = False) -> tuple[np.ndarray, tuple]:
    """States ``(steps, units, rows)`` after each of several steps that read ``inputs`` ``(steps, rows)``.

    ``table`` ``(inputs, gates)`` holds the projection of every input, ``h`` the
    states before, ``(units, rows)``: with rows side by side, each gate of a step is
    one block of memory.  Where ``starts`` is set the state before the step is
    empty.  When ``learning``, also returns what :func:`gru_window_back` needs.
    """
    (steps, rows), n = inputs.shape, len(h)
    back, out = np.ascontiguousarray(u.T), np.empty((steps, n, rows), table.dtype)
    before, gates, a, new = (np.empty((steps if learning else 1, k * n, rows), table.dtype) for k in (1, 2, 3, 1))
    some = starts.any(axis=1).tolist()
    for t in range(steps):
        b, g, s, z = (p[t if learning else 0] for p in (before, gates, a, new))
        b[...] = h
        if some[t]:
            b[:, starts[t]] = 0
        np.matmul(back, b, out=s)
        x = table.take(inputs[t], axis=0).T
        # Sigmoids are computed as hyperbolic tangents of half the value.
        np.add(x[: 2 * n], s[: 2 * n], out=g)
        g *= 0.5
        np.tanh(g, out=g)
        g *= 0.5
        g += 0.5
        np.multiply(g[n:], s[2 * n :], out=z)
        z += x[2 * n :]
        np.tanh(z, out=z)
        h = np.subtract(b, z, out=out[t])
        h *= g[:n]
        h += z
    return out, (before, gates, a[:, 2 * n :], new)


def gru_window_back(grad: np.ndarray, starts: np.ndarray, past: tuple, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of projected inputs ``(steps, gates, rows)`` and weights, from those of the states of a window, which are changed."""
    before, gates, a, new = past
    steps, n, rows = before.shape
    keep, reset = gates[:, :n], gates[:, n:]
    # What the gradient of a state is multiplied by for each gate.
    factors = np.empty((steps, 3, n, rows), grad.dtype)
    of_keep, of_reset, of_sum = factors[:, 0], factors[:, 1], factors[:, 2]
    pass_on = 1 - keep
    of_new = new * new
    np.subtract(1, of_new, out=of_new)
    of_new *= pass_on
    np.subtract(before, new, out=of_keep)
    of_keep *= keep
    of_keep *= pass_on
    np.multiply(of_new, reset, out=of_sum)
    np.subtract(1, reset, out=of_reset)
    of_reset *= of_sum
    of_reset *= a
    later, weights = np.zeros((n, rows), grad.dtype), np.zeros((n, 3 * n), grad.dtype)
    some = starts.any(axis=1).tolist()
    for t in range(steps - 1, -1, -1):
        g, d = grad[t], factors[t]
        g += later
        d *= g
        d = d.reshape(3 * n, rows)
        weights += before[t] @ d.T
        np.matmul(u, d, out=later)
        later += g * keep[t]
        if some[t]:
            later[:, starts[t]] = 0
    np.multiply(of_new, grad, out=of_sum)
    return factors.reshape(steps, 3 * n, rows), weights


def summed(rows: np.ndarray, index: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows: the sums of those ``rows`` with each ``index``."""
    out = np.zeros((n, rows.shape[1]), np.float32)
    if len(index):
        order = np.argsort(index, kind="stable")
        starts = np.flatnonzero(np.diff(index[order], prepend=-1))
        out[index[order][starts]] = np.add.reduceat(rows[order], starts, axis=0)
    return out


def summed_by_input(rows: np.ndarray, index: np.ndarray, n: int) -> np.ndarray:
    """As :func:`summed`, and faster where few of many inputs make up most rows."""
    order = np.argsort(index, kind="stable")
    starts = np.flatnonzero(np.diff(index[order].astype(np.int64), prepend=-1))
    sizes = np.diff(starts, append=len(order))
    by_size = np.argsort(-sizes, kind="stable")
    found, starts, sizes = index[order[starts[by_size]]], starts[by_size], sizes[by_size]
    sums = rows.take(order[starts], axis=0)
    # The second row of every input that has one, the third, and so on; then the rest of the most frequent inputs.
    more = np.searchsorted(-sizes, -np.arange(sizes[0]), "left").tolist()
    turn = 1
    while turn < len(more) and more[turn] > 24:
        sums[: more[turn]] += rows.take(order[starts[: more[turn]] + turn], axis=0)
        turn += 1
    for i in range(more[turn] if turn < len(more) else 0):
        sums[i] += rows.take(order[starts[i] + turn : starts[i] + sizes[i]], axis=0).sum(axis=0)
    out = np.zeros((n, rows.shape[1]), rows.dtype)
    out[found] = sums
    return out


class Adam:
    """Adam steps on a dict of arrays, in place, with gradients clipped by their common norm."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, clip: float = 5.0):
        self.weights, self.rate, self.clip, self.steps = weights, rate, clip, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def step(self, grads: dict[str, np.ndarray]) -> None:
        self.steps += 1
        norm = float(np.sqrt(sum(float((g * g).sum()) for g in grads.values())))
        scale = min(1.0, self.clip / (norm + 1e-9))
        for k, g in grads.items():
            parts = g, self.mean[k], self.square[k], self.weights[k]
            # A few rows at a time, which stay in the processor's cache.
            some = max(1, AT_ONCE * len(parts[0]) // max(1, g.size))
            for at in range(0, len(parts[0]), some):
                g, mean, square, w = (x[at : at + some] for x in parts)
                g = g * scale
                change = g - mean
                change *= 0.1
                mean += change
                g *= g
                g -= square
                g *= 0.001
                square += g
                change = mean / (1 - 0.9**self.steps)
                change *= self.rate
                spread = square / (1 - 0.999**self.steps)
                np.sqrt(spread, out=spread)
                spread += 1e-8
                change /= spread
                w -= change.astype(w.dtype, copy=False)
