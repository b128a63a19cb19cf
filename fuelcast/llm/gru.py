"""A bidirectional gated recurrent network over bytes that labels every position."""

from __future__ import annotations

import numpy as np

HIDDEN = 8
LANES = 1024  # pieces of text that are read side by side


def new_network(labels: int, rng: np.random.Generator, hidden: int = HIDDEN) -> dict[str, np.ndarray]:
    """Weights of both directions and of the output.  Arrays have one column for each piece of text."""
    def normal(*shape: int, scale: float) -> np.ndarray:
        return (scale * rng.standard_normal(shape)).astype(np.float32)
    out = {"out": normal(labels, 2 * hidden + 1, scale=0.1)}
    for way in ("forward", "backward"):
        # Rows: update gate, reset gate, candidate.  The byte's column serves as the bias.
        out[way + "_in"] = normal(3 * hidden, 256, scale=0.3)
        out[way + "_state"] = normal(3 * hidden, hidden, scale=hidden ** -0.5)
    return out


def _run(into: np.ndarray, state: np.ndarray, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step of ``steps`` (time x pieces)."""
    n = state.shape[1]
    # sigmoid(x) is (1 + tanh(x / 2)) / 2, so that one tanh serves both gates.
    half = np.repeat(np.array([0.5, 1], np.float32), [2 * n, n])[:, None]
    into, state = into * half, state * half
    states = np.zeros((len(steps) + 1, n, steps.shape[1]), into.dtype)
    given, recalled = (np.empty((3 * n, steps.shape[1]), into.dtype) for _ in range(2))
    for t, codes in enumerate(steps):
        before = states[t]
        into.take(codes, axis=1, out=given, mode="clip")
        np.matmul(state, before, out=recalled)
        gates = given[:2 * n]
        gates += recalled[:2 * n]
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        update, reset, candidate = gates[:n], gates[n:], given[2 * n:]
        if trace is not None:
            trace.append([update.copy(), reset.copy(), None, recalled[2 * n:].copy()])
        reset *= recalled[2 * n:]
        candidate += reset
        np.tanh(candidate, out=candidate)
        np.subtract(before, candidate, out=states[t + 1])
        states[t + 1] *= update
        states[t + 1] += candidate
        if trace is not None:
            trace[-1][2] = candidate.copy()
    return states


def _features(net: dict[str, np.ndarray], codes: np.ndarray, traces: tuple = (None, None)) -> tuple:
    ahead = _run(net["forward_in"], net["forward_state"], codes, traces[0])
    behind = _run(net["backward_in"], net["backward_state"], codes[::-1], traces[1])
    ones = np.ones((len(codes), 1, codes.shape[1]), np.float32)
    return ahead, behind, np.concatenate([ahead[1:], behind[:0:-1], ones], axis=1)


def label_positions(net: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Probabilities (time x labels x pieces) of the labels at every byte."""
    raw = net["out"] @ _features(net, codes)[2]
    raw = np.exp(raw - raw.max(axis=1, keepdims=True))
    return raw / raw.sum(axis=1, keepdims=True)


def _back(net: dict[str, np.ndarray], way: str, codes: np.ndarray, states: np.ndarray, trace: list,
          from_out: np.ndarray, grads: dict[str, np.ndarray]) -> None:
    """Backpropagation through time for one direction."""
    state = net[way + "_state"]
    n, onward = state.shape[1], np.zeros_like(states[0])
    into, grads[way + "_state"] = np.empty((len(codes), 3 * n, codes.shape[1]), np.float32), np.zeros_like(state)
    for t in range(len(codes) - 1, -1, -1):
        update, reset, candidate, recalled = trace[t]
        d = from_out[t] + onward
        d_update = d * (states[t] - candidate) * update * (1 - update)
        d_candidate = d * (1 - update) * (1 - candidate ** 2)
        d_reset = d_candidate * recalled * reset * (1 - reset)
        into[t] = np.concatenate([d_update, d_reset, d_candidate])
        through = np.concatenate([d_update, d_reset, d_candidate * reset])
        grads[way + "_state"] += through @ states[t].T
        onward = d * update + state.T @ through
    flat, rows = codes.ravel(), into.transpose(1, 0, 2).reshape(3 * n, -1)
    grads[way + "_in"] = np.stack([np.bincount(flat, row, 256) for row in rows]).astype(np.float32)


def gradients(net: dict[str, np.ndarray], codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions, and its gradients; ``labels`` has one label per piece."""
    traces: tuple[list, list] = ([], [])
    ahead, behind, features = _features(net, codes, traces)
    raw = net["out"] @ features
    chance = np.exp(raw - raw.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    piece = np.arange(codes.shape[1])
    loss = float(-np.log(chance[:, labels, piece] + 1e-9).mean())
    chance[:, labels, piece] -= 1
    chance /= codes.size
    grads = {"out": np.einsum("tlp,tfp->lf", chance, features)}
    down = net["out"].T @ chance
    n = ahead.shape[1]
    _back(net, "forward", codes, ahead, traces[0], down[:, :n], grads)
    _back(net, "backward", codes[::-1], behind, traces[1], down[::-1, n:2 * n], grads)
    return loss, grads


def train(codes: np.ndarray, labels: np.ndarray, n_labels: int, seed: int = 7, batches: int = 300,
          batch: int = 128, rate: float = 0.02) -> dict[str, np.ndarray]:
    """Fit a network on pieces of equal length (time x pieces) by Adam."""
    rng = np.random.default_rng(seed)
    net = new_network(n_labels, rng)
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, batches + 1):
        chosen = rng.integers(0, codes.shape[1], batch)
        _, grads = gradients(net, codes[:, chosen], labels[chosen])
        pace = rate * (1 - step / (batches + 1)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            net[k] -= pace * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return net


def pool_texts(net: dict[str, np.ndarray], texts: list[bytes], piece: int = 256) -> np.ndarray:
    """Mean label probabilities (texts x labels) over all bytes of each text, read in pieces of ``piece`` bytes."""
    counts = np.array([-(-len(text) // piece) for text in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    sums = np.zeros((len(texts), len(net["out"])))
    lengths = np.array([len(text) for text in texts])
    rest = lengths[owner] - piece * (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts))
    sizes = np.minimum(rest, piece)
    # Padding follows a text, so that every piece starts at a multiple of its length.
    codes = np.frombuffer(b"".join(text.ljust(n * piece, b"\0") for text, n in zip(texts, counts)), np.uint8).reshape(-1, piece)
    order = np.argsort(-sizes, kind="stable")
    for i in range(0, len(order), LANES):
        at = order[i:i + LANES]
        chance = label_positions(net, np.ascontiguousarray(codes[at, :sizes[at[0]]].T))
        real = np.arange(len(chance))[:, None] < sizes[at]
        np.add.at(sums, owner[at], np.einsum("tlp,tp->pl", chance, real.astype(np.float32)))
    return sums / np.maximum(lengths, 1)[:, None]
