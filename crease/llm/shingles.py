"""Runs of neighbouring words, as hashes."""

from __future__ import annotations

import functools

import numpy as np

from crease.llm.code_points import code_points

WIDTH = 5
LONGEST = 4096  # characters of a word that get a factor of their own


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all their bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


FACTORS = mixed(np.arange(1, LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


@functools.lru_cache(maxsize=1)
def word_characters() -> np.ndarray:
    """For each code point its lower case if it is a letter or digit, else 0."""
    table = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalnum():
            lower = c.lower()
            table[point] = ord(lower) if len(lower) == 1 else point
    return table


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word: a run of letters and digits, whatever their case."""
    points = word_characters()[code_points(text)]
    within = points != 0
    edges = np.flatnonzero(np.diff(within, prepend=False, append=False))
    if not len(edges):
        return np.zeros(0, np.uint64)
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    letters = points[within].astype(np.uint64)
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return mixed(np.add.reduceat(letters * FACTORS[place % LONGEST], firsts))


def shingles(text: str, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The text's distinct runs of `width` words, sorted by hash, and how often each occurs.

    A text of fewer words, but one at least, has one run: all of them.
    """
    words = word_hashes(text)
    width = min(width, len(words))
    if not width:
        return words, np.zeros(0, np.int64)
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        runs += words[i : len(words) - width + 1 + i] * FACTORS[i]
    return np.unique(mixed(runs), return_counts=True)
