"""NumPy kernels of the dense ReLU classifier, run inside Spark tasks.

Parameters are one flat vector laid out layer by layer: the out x in weight
matrix row by row (one row per output unit), then the out biases. Hidden
layers apply ReLU; the last layer gives raw logits. Training takes one such
vector, or a row for each of several models that learn from the same batches.
This module imports only NumPy so its functions can be shipped to Python
workers by value.
"""

from __future__ import annotations

import numpy as np

DEFAULT_LAYERS = (64, 32, 16, 10)


def n_params(layers) -> int:
    return int(sum(a * b + b for a, b in zip(layers[:-1], layers[1:])))


def unpack(layers, flat: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Views (W, b) per layer into the flat parameter vector."""
    out, pos = [], 0
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        w = flat[..., pos : pos + fan_in * fan_out].reshape(*flat.shape[:-1], fan_out, fan_in)
        pos += fan_in * fan_out
        b = flat[..., pos : pos + fan_out]
        pos += fan_out
        out.append((w, b))
    if pos != flat.shape[-1]:
        raise ValueError(f"expected {pos} parameters for layers {list(layers)}, got {flat.shape[-1]}")
    return out


def init_params(layers, rng: np.random.Generator) -> np.ndarray:
    """Uniform in +-1/sqrt(fan_in) for weights and biases."""
    parts = []
    for fan_in, fan_out in zip(layers[:-1], layers[1:]):
        bound = 1.0 / np.sqrt(fan_in)
        parts.append(rng.uniform(-bound, bound, size=fan_in * fan_out))
        parts.append(rng.uniform(-bound, bound, size=fan_out))
    return np.concatenate(parts)


def logits(layers, flat: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Raw class scores for a batch of rows."""
    h = x
    params = unpack(layers, flat)
    for i, (w, b) in enumerate(params):
        h = h @ w.T + b
        if i < len(params) - 1:
            h = np.maximum(h, 0.0)
    return h


def predict(z: np.ndarray) -> np.ndarray:
    """Index of the largest logit; the lowest index wins a tie."""
    return np.argmax(z, axis=1)


def cross_entropy(z: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per-row softmax cross-entropy: logsumexp(z) - z[label]."""
    m = z.max(axis=1, keepdims=True)
    lse = m[:, 0] + np.log(np.exp(z - m).sum(axis=1))
    return lse - z[np.arange(len(y)), y]


def loss_and_grad(
    layers, flat: np.ndarray, x: np.ndarray, y: np.ndarray, out: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Mean cross-entropy of a batch and its gradient (flat layout), written
    into ``out`` when given; one of each for every model."""
    params = unpack(layers, flat)
    grad = np.empty_like(flat) if out is None else out
    grads = unpack(layers, grad)
    acts = [x]
    h = x
    for i, (w, b) in enumerate(params):
        h = h @ w.swapaxes(-1, -2)
        h += b[..., None, :]
        if i < len(params) - 1:
            np.maximum(h, 0.0, out=h)
        acts.append(h)
    z = acts[-1]
    m = z.max(axis=-1, keepdims=True)
    e = np.exp(z - m)
    s = e.sum(axis=-1, keepdims=True)
    n = len(y)
    rows = np.arange(n)
    loss = np.mean(np.log(s[..., 0]) + m[..., 0] - z[..., rows, y], axis=-1)
    delta = e / s
    delta[..., rows, y] -= 1.0
    delta /= n
    for i in range(len(params) - 1, -1, -1):
        w, _ = params[i]
        gw, gb = grads[i]
        np.matmul(delta.swapaxes(-1, -2), acts[i], out=gw)
        delta.sum(axis=-2, out=gb)
        if i > 0:
            delta = (delta @ w) * (acts[i] > 0)
    return loss, grad


def adam_epoch(
    layers,
    flat: np.ndarray,
    m: np.ndarray,
    v: np.ndarray,
    t: int,
    x: np.ndarray,
    y: np.ndarray,
    order: np.ndarray,
    batch_size: int = 32,
    lr: float | np.ndarray = 0.005,
    beta1: float = 0.9,
    beta2: float = 0.999,
    eps: float = 1e-8,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int, list]:
    """One pass of mini-batch Adam over rows taken in ``order``; the last
    batch may be short. Returns parameters, moments, step count and the
    mean loss of every batch. Several models (rows of ``flat``, ``m`` and ``v``)
    take each step together, with a column of their rates as ``lr``; none
    affects another. Buffers are updated in place."""
    flat, m, v = flat.copy(), m.copy(), v.copy()
    grad = np.empty_like(flat)
    tmp = np.empty_like(flat)
    losses = []
    for start in range(0, len(order), batch_size):
        idx = order[start : start + batch_size]
        loss, g = loss_and_grad(layers, flat, x[idx], y[idx], grad)
        t += 1
        m *= beta1
        np.multiply(g, 1 - beta1, out=tmp)
        m += tmp
        np.multiply(g, g, out=tmp)
        tmp *= 1 - beta2
        v *= beta2
        v += tmp
        step = lr / (1 - beta1**t)
        np.sqrt(v, out=tmp)
        tmp /= np.sqrt(1 - beta2**t)
        tmp += eps
        np.multiply(m, step, out=grad)
        grad /= tmp
        flat -= grad
        losses.append(loss)
    return flat, m, v, t, losses
