"""A convolutional network over characters that tells how likely a marked part of a text is what it was trained on."""

from __future__ import annotations

import numpy as np

WIDTH, FILTERS = 5, 24
INSIDE = 128  # added to the codes of the marked characters
POSITIONS_AT_ONCE = 1 << 18


def encode(before: str, marked: str, after: str) -> np.ndarray:
    """One code for each character; those beyond ASCII share one.  Zeros at both ends keep pieces apart."""
    codes = np.frombuffer((before + marked + after).encode("ascii", "replace"), np.uint8)
    codes = np.maximum(codes, 1)
    codes[len(before):len(before) + len(marked)] += INSIDE
    return np.pad(codes, WIDTH // 2)


def _join(pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(piece) for piece in pieces])
    return np.concatenate(pieces), np.cumsum(lengths) - lengths


def _pool(net: dict[str, np.ndarray], codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Filter values at all positions, and each piece's greatest and mean values with a constant."""
    around = np.pad(codes, WIDTH // 2)
    found = np.zeros((len(codes), FILTERS), np.float32) + net["bias"]
    for k in range(WIDTH):
        found += net["taps"][k][around[k:k + len(codes)]]
    np.maximum(found, 0, out=found)
    sizes = np.diff(starts, append=len(codes))[:, None]
    return found, np.concatenate([np.maximum.reduceat(found, starts), np.add.reduceat(found, starts) / sizes,
                                  np.ones((len(starts), 1))], axis=1, dtype=np.float32)


def logits(net: dict[str, np.ndarray], pieces: list[np.ndarray]) -> np.ndarray:
    """The network's raw answer for every piece; pieces of any length are read whole."""
    out, at = [np.zeros(0)], 0
    while at < len(pieces):
        end, size = at, 0
        while end < len(pieces) and (end == at or size + len(pieces[end]) <= POSITIONS_AT_ONCE):
            size, end = size + len(pieces[end]), end + 1
        out.append(_pool(net, *_join(pieces[at:end]))[1] @ net["out"])
        at = end
    return np.concatenate(out)


def gradients(net: dict[str, np.ndarray], pieces: list[np.ndarray], labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy of the pieces, and its gradients."""
    codes, starts = _join(pieces)
    found, pooled = _pool(net, codes, starts)
    raw = pooled @ net["out"]
    loss = float(np.mean(np.logaddexp(0, raw) - labels * raw))
    error = ((1 / (1 + np.exp(-raw)) - labels) / len(labels)).astype(np.float32)
    sizes = np.diff(starts, append=len(codes))
    owner = np.repeat(np.arange(len(starts)), sizes)
    down = error[:, None] * net["out"][:2 * FILTERS]
    back = (found == pooled[owner, :FILTERS]) * down[owner, :FILTERS] + (down[:, FILTERS:] / sizes[:, None])[owner]
    back *= found > 0
    around = np.pad(codes, WIDTH // 2)
    taps = np.stack([np.stack([np.bincount(around[k:k + len(codes)], column, 256) for column in back.T], axis=1) for k in range(WIDTH)])
    return loss, {"taps": taps.astype(np.float32), "bias": back.sum(axis=0), "out": pooled.T @ error}


def train(pieces: list[np.ndarray], labels: np.ndarray, seed: int = 11, steps: int = 400, batch: int = 96,
          rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit a network by Adam."""
    rng = np.random.default_rng(seed)
    net = {"taps": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)), "bias": np.zeros(FILTERS), "out": rng.normal(0, 0.1, 2 * FILTERS + 1)}
    net = {k: v.astype(np.float32) for k, v in net.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.integers(0, len(pieces), batch)
        _, grads = gradients(net, [pieces[i] for i in chosen], labels[chosen])
        pace = rate * (1 - step / (steps + 1)) * (1 - 0.999 ** step) ** 0.5 / (1 - 0.9 ** step)
        for k, g in grads.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g * g
            net[k] -= pace * mean[k] / (np.sqrt(square[k]) + 1e-8)
    return net


def calibrate(raw: np.ndarray, labels: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that turn raw answers into probabilities (Platt scaling by Newton's method)."""
    rows = np.stack([raw, np.ones_like(raw)], axis=1).astype(np.float64)
    # Softened targets keep the slope finite where the answers separate the labels.
    goal = np.where(labels > 0, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    weights = np.array([1.0, 0.0])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 1e-3 * np.eye(2)
        weights -= np.clip(np.linalg.solve(curve, rows.T @ (chance - goal)), -1, 1)
    return float(weights[0]), float(weights[1])
