"""Integer arrays as binary values that Spark's shuffle compression handles well."""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Differences of neighbouring values, byte plane by byte plane; small steps leave planes of zeros."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())
