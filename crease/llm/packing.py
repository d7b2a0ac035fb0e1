"""Pack documents into as few training sequences of a fixed length as possible.

Only the lengths decide how pieces combine, and there are at most `capacity`
of them.  So the plan is made from their histogram, whatever the corpus' size:
for each length, from the longest down, look up in an index of sums one, two or
three other lengths that fill the gap exactly and use that combination as often
as the counts allow; place what remains by best fit.  The plan lists combinations
with the number of sequences they fill.  Each piece then finds its place from
its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import struct
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.tables import read_table, stored, text_slices
from crease.llm.word_codec import codec, pieces

CAPACITY = 4096
END_ID = 1
#: Words whose ids a task remembers, and pieces of text likewise.
REMEMBERED_PIECES = 350_000
#: Pieces handed on at once: at the usual capacity, 16 MB of ids.
PIECES = 1024
#: A combination: lengths with their number in one sequence, and how many sequences it fills.
Combination = tuple[list[tuple[int, int]], int]


class IdBytes(dict):
    """Maps a piece of text without white space to its ids as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_path: str):
        self.codec = codec(tokenizer_path)
        self.model = self.codec.tokenizer.model
        self.words: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """The ids of a word in the vocabulary's own characters."""
        if len(self.words) >= REMEMBERED_PIECES:
            self.words.clear()
        ids = [token.id for token in self.model.tokenize(word)]
        self.words[word] = packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return packed_ids

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if words := self.codec.plain_words(piece):
            ids = b"".join([self.words.get(word) or self.word(word) for word in words])
        else:
            ids = np.array(self.codec.encode_piece(piece).split(), "<u4").tobytes()
        self[piece] = ids
        return ids


@functools.lru_cache(maxsize=1)
def id_bytes(tokenizer_path: str) -> IdBytes:
    return IdBytes(tokenizer_path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The documents' ids, each followed by `end_id`, cut after every `capacity` tokens.

    Columns doc_id, piece, start, length, ids (little-endian unsigned 32-bit
    numbers), and for numbering the pieces part, the task that cut this one, and
    nth, how many of its length that task had cut before.  A NULL text counts as
    empty and gives one piece, the end id.
    """
    end = int(end_id).to_bytes(4, "little")

    def cut(batches):
        to_ids = id_bytes(tokenizer_path)
        task, before = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for part, texts in text_slices(batches):
            rows, of = [], []
            for i, text in enumerate(texts):
                ids = b"".join(map(to_ids.__getitem__, pieces(text))) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((n, at // 4, length, own, task, before[length]))
                    before[length] += 1
                    of.append(i)
            for at in range(0, len(rows), PIECES):
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows[at : at + PIECES]), kinds)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(of[at : at + PIECES])), *columns],
                    ["doc_id", "piece", "start", "length", "ids", "part", "nth"],
                )

    kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary, part int, nth long"
    )


class Sums:
    """Counts of pieces by length, with an index from each sum to the pairs of lengths that make it.

    A single length that makes a sum is found in `counts`; three lengths are one
    of them and a pair that makes what it leaves.  Counts only fall, so pairs
    that are used up leave the index for good.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.counts, self.capacity = dict(counts), capacity
        lengths = np.array(sorted(counts), np.int32)
        self.there = np.isin(np.arange(capacity + 1), lengths)
        shorter = [lengths[: np.searchsorted(lengths, min(n, capacity - n), side="right")] for n in lengths.tolist()]
        longer = np.repeat(lengths, [len(s) for s in shorter])
        sums = longer + np.concatenate([*shorter, lengths[:0]])
        self.longer = longer[np.argsort(sums, kind="stable")]  # of each pair, by sum, then length
        self.ends = np.cumsum(np.bincount(sums, minlength=capacity + 1))
        self.starts = np.concatenate([[0], self.ends[:-1]])

    def take(self, length: int, number: int) -> None:
        self.counts[length] -= number
        self.there[length] = self.counts[length] > 0

    def enough(self, lengths: list[int]) -> int:
        """How many times the combination can be taken."""
        return min(self.counts.get(n, 0) // lengths.count(n) for n in lengths)

    def pair(self, total: int, *others: int) -> list[int] | None:
        """Two lengths that add up to `total` and can be taken along with `others`."""
        start, end = self.starts[total], self.ends[total]
        longer = self.longer[start:end]
        left = np.flatnonzero(self.there[longer] & self.there[total - longer])
        self.ends[total] = start + left[-1] + 1 if len(left) else start
        for n in map(int, longer[left[::-1]]):
            if self.enough([*others, n, total - n]):
                return [n, total - n]
        return None

    def filling(self, length: int) -> list[int] | None:
        """Up to three lengths that, with `length`, fill a sequence exactly."""
        gap = self.capacity - length
        if not gap or self.enough([length, gap]):
            return [gap] if gap else []
        if found := self.pair(gap, length):
            return found
        paired = (self.ends > self.starts)[gap:0:-1]  # whether a pair makes what each length leaves of the gap
        for first in np.flatnonzero(self.there[:gap] & paired)[::-1].tolist():
            if 3 * first < gap:  # the longest of three is a third at least
                return None
            if self.enough([length, first]) and (found := self.pair(gap - first, length, first)):
                return [first, *found]
        return None


def grouped(lengths: list[int]) -> list[tuple[int, int]]:
    return [(n, lengths.count(n)) for n in dict.fromkeys(lengths)]


def combinations(counts: dict[int, int], capacity: int = CAPACITY) -> Iterator[Combination]:
    """Combinations of lengths that use up `counts`: exact fillings first, then best fit."""
    left = Sums({n: c for n, c in counts.items() if c}, capacity)
    rest: list[tuple[int, int]] = []
    for length in sorted(left.counts, reverse=True):
        while left.counts[length]:
            others = left.filling(length)
            if others is None:
                rest.append((length, left.counts[length]))
                left.take(length, left.counts[length])
                break
            times = left.enough(own := [length, *others])
            for n, copies in grouped(own):
                left.take(n, copies * times)
            yield grouped(own), times
    yield from best_fit(rest, capacity)


def best_fit(counts: list[tuple[int, int]], capacity: int) -> Iterator[Combination]:
    """Place lengths, longest first, where the least room remains; equal sequences are handled together."""
    open_gaps: list[int] = []  # sorted; `bins` has the combinations of each gap
    bins: dict[int, list[Combination]] = {}

    def put(gap: int, members: list[tuple[int, int]], times: int) -> None:
        if times:
            if gap not in bins:
                insort(open_gaps, gap)
            bins.setdefault(gap, []).append((members, times))

    for length, number in counts:
        while number:
            at = bisect_left(open_gaps, length)
            if at < len(open_gaps):
                gap = open_gaps[at]
                members, times = bins[gap].pop()
                if not bins[gap]:
                    del bins[gap], open_gaps[at]
            else:
                gap, members, times = capacity, [], number
            each = min(gap // length, number)
            filled = min(times, number // each)
            put(gap - each * length, [*members, (length, each)], filled)
            if members:
                put(gap, members, times - filled)
            number -= each * filled
    for group in bins.values():
        yield from group


def places(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Where the pieces of each length go: runs of ranks, with the first sequence, offset and pieces per sequence."""
    used, sequence, rows = dict.fromkeys(counts, 0), 0, []
    for members, times in combinations(counts, capacity):
        offset = 0
        for length, each in members:
            rows.append((length, used[length], sequence, offset, each))
            used[length] += each * times
            offset += each * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset", "each"]).sort_values(["length", "rank"])


def ranked(found: DataFrame) -> DataFrame:
    """Number the stored pieces of each length from 0, as column `rank`.

    A length may be shared by a large part of all pieces, so these are never
    brought together: each moves up by the number of pieces of its length in the
    parts before its own.
    """
    sizes = found.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("first"))
    return found.join(starts.hint("shuffle_hash"), ["length", "part"]).withColumn("rank", F.col("first") + F.col("nth"))


def packed(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most `capacity` tokens; one row per piece.

    Columns doc_id, piece, start, length, ids, sequence_id, offset.  `ids` has
    the piece's tokens as little-endian unsigned 32-bit numbers; those of a
    sequence's pieces, by offset, are the sequence.  Only documents longer than
    a sequence are cut.  A NULL text counts as empty;
    repeated rows are packed as often as they occur; other columns of `docs`
    are ignored.  An empty table gives no rows.
    """
    found = stored(token_pieces(docs, tokenizer_path, capacity, end_id), "token-pieces")
    counts = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}  # `capacity` rows at most
    plan = places(counts, capacity)
    starts = plan["length"].to_numpy(np.int64) << 40 | plan["rank"].to_numpy(np.int64)
    known = found.sparkSession.sparkContext.broadcast((starts, plan[["rank", "sequence", "offset", "each"]].to_numpy(np.int64)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, rows = known.value
        at = np.searchsorted(starts, length.to_numpy() << 40 | rank.to_numpy(), side="right") - 1
        first, sequence, offset, each = rows[at].T
        run, within = np.divmod(rank.to_numpy() - first, each)
        return pd.DataFrame({"sequence_id": sequence + run, "offset": offset + within * length.to_numpy()})

    return ranked(found).select(
        "doc_id", "piece", "start", "length", "ids", place("length", "rank").alias("place")
    ).select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where all documents of a corpus folder go when packed with the word-level vocabulary, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(read_table(spark, root, "documents"), path).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
