"""Texts as arrays of code points."""

from __future__ import annotations

import numpy as np


def code_points(text: str) -> np.ndarray:
    """The text's code points as unsigned 32-bit numbers."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def joined(texts: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, each followed by `gap` zeros, and the number of the text each belongs to."""
    points = code_points(("\0" * gap).join([*texts, ""]))
    return points, np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) + gap for t in texts])
