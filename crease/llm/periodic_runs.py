"""Find passages that repeat themselves, word for word, and collapse them to one turn.

A run is a longest possible stretch of words in which each word equals the one
a fixed number of places before it: its period.  Every run contains a Lyndon
word, one turn of the run that is smaller than all of its own endings, either
under the usual order of words or under the reverse one.  The longest Lyndon
words at all positions come from the first phase of Baier's suffix sorter,
which groups positions by exactly these words.  Where a word is followed by
another of its group, the repetition is extended both ways by comparing
words, until it ends.

A word is a run of characters other than white space (blank, tab to carriage
return).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.llm.shingles import mixed
from crease.llm.tables import text_slices

LEAST_WORDS = 24
LEAST_TURNS = 3
#: A run's words without its last turn are this many at least; each such window then occurs twice.
WINDOW = LEAST_WORDS - LEAST_WORDS // LEAST_TURNS

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def lyndon_words(letters: list[int]) -> tuple[list[int], list[int]]:
    """The length of the longest Lyndon word at each position, and a number that only equal ones share.

    Positions are grouped by letter, and the groups are taken from the largest
    to the smallest.  Positions not yet taken form a chain.  When a group's
    turn comes, the word of each of its positions reaches to the next one in
    the chain.  The position before it in the chain takes that word over as the
    end of its own, and so moves to a larger group: directly above its old
    one, and higher the more such words it takes over at once.
    """
    n = len(letters)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    lengths = [0] * n
    order = sorted(set(letters))
    number = {letter: i for i, letter in enumerate(order)}
    group = [number[letter] for letter in letters]
    members: list[list[int]] = [[] for _ in order]
    for i, g in enumerate(group):
        members[g].append(i)
    below = list(range(-1, len(order) - 1))
    above = list(range(1, len(order) + 1))
    above[-1] = -1
    largest = len(order) - 1
    while largest >= 0:
        taken: dict[int, int] = {}  # position before -> words it takes over
        for i in members[largest]:
            if group[i] != largest:
                continue  # moved on since
            previous, following = before[i], after[i]
            lengths[i] = following - i
            if following < n:
                before[following] = previous
            if previous >= 0:
                after[previous] = following
                taken[previous] = taken.get(previous, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, words in taken.items():
            moved.setdefault((group[i], words), []).append(i)
        # The fewer words taken over, the closer to the old group.
        for old, words in sorted(moved, reverse=True):
            new = len(members)
            members.append(moved[old, words])
            for i in members[new]:
                group[i] = new
            up = above[old]
            below.append(old)
            above.append(up)
            above[old] = new
            if up >= 0:
                below[up] = new
        largest = below[largest]
    return lengths, group


def common_start(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements the two arrays share."""
    n, done, step = min(len(a), len(b)), 0, 16
    while done < n:
        same = a[done : min(n, done + step)] == b[done : min(n, done + step)]
        if not same.all():
            return done + int(same.argmin())
        done += step
        step *= 2
    return n


def all_runs(words: np.ndarray) -> set[tuple[int, int, int]]:
    """Start, length and smallest period of each run of three turns or more.

    In such a run the Lyndon word of one turn follows itself at least once.
    """
    runs = set()
    for letters in (words, -words):
        lengths, group = (np.array(x) for x in lyndon_words(letters.tolist()))
        places = np.arange(len(words))
        following, previous = places + lengths, places - lengths
        again = (following < len(words)) & (group[np.minimum(following, len(words) - 1)] == group)
        first = (previous < 0) | (group[np.maximum(previous, 0)] != group)
        for i in np.flatnonzero(again & first).tolist():
            period = int(lengths[i])
            start = i - common_start(words[:i][::-1], words[: i + period][::-1])
            end = i + period + common_start(words[i + period :], words[i:])
            if end - start >= LEAST_TURNS * period:
                runs.add((start, end - start, period))
    return runs


def repetitive_stretches(words: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of the stretches that hold every run of `long_runs`.

    All of a run's words lie in windows that occur again one period away, so
    words outside of repeated windows need no closer look.
    """
    hashes, width = mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while width < WINDOW:
        step = min(width, WINDOW - width)
        hashes = mixed(hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:])
        width += step
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    repeated = np.concatenate([order[1:][same], order[:-1][same]])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + WINDOW, -1)
    within = np.cumsum(edges)[:-1] > 0
    bounds = np.flatnonzero(np.diff(within, prepend=False, append=False))
    for start, end in zip(bounds[::2].tolist(), bounds[1::2].tolist()):
        if end - start >= LEAST_WORDS:
            yield start, end


def long_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of 24 words and three turns or more, by start, then period."""
    numbers: dict[bytes, int] = {}
    # A run repeats two thirds of its words at least.
    if len(words) - len(set(words)) < WINDOW:
        return []
    coded = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    return sorted(
        (start + at, length, period)
        for start, end in repetitive_stretches(coded)
        for at, length, period in all_runs(coded[start:end])
        if length >= max(LEAST_WORDS, LEAST_TURNS * period)
    )


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by blanks, without those that a run holds after its first turn."""
    if runs:
        dropped = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped)[:-1] == 0)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of each whole text: doc_id, runs, collapsed.

    `runs` lists start (a word's number, from 0), length and period, in words,
    of every run of at least 24 words and three turns, by start, then period.
    `collapsed` is the text with one turn of each, its words joined by blanks.
    A NULL text, like an empty one, has no runs and collapses to ''.  Repeated
    rows give a row each; other columns of `docs` are never read.
    """

    def find(batches):
        for part, texts in text_slices(batches):
            runs, kept = [], []
            for text in texts:
                words = text.encode().split()
                found = long_runs(words)
                runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
                kept.append(collapsed(words, found).decode())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(runs, kind), pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {kind}, runs {RUNS}, collapsed string")


def most_turns(runs: Column) -> Column:
    """The run with the most turns, length / period compared exactly; of equal ones the first.  NULL if there are none."""
    return F.aggregate(
        F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))),
        F.get(runs, F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with the most turns, and digests of all runs and of the collapsed text.

    Columns doc_id, n_runs, start, length, period, exponent_milli (1000 *
    length / period, rounded down), runs_sha256 (of a line `start,length,period`
    per run), collapsed_sha256.  Without runs the four columns of the run are NULL.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).select("doc_id", "runs", "collapsed", most_turns(F.col("runs")).alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
