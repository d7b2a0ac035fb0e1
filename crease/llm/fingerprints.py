"""Fingerprint texts by winnowing.

Every run of `gram` characters gets a hash, and of every `window` neighbouring
hashes the smallest is kept (the rightmost of equal ones), with its position.
Two texts that share a passage of gram + window - 1 characters thus share a
kept hash, wherever the passage stands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.code_points import code_points
from crease.llm.tables import read_table, text_slices

# Short, so that texts of a line or two that share most of their wording share hashes.
GRAM, WINDOW = 8, 16
PLACE_BITS = 20  # positions within a block share a number with their hash
BLOCK = 1 << PLACE_BITS
BASE = 0x9E3779B97F4A7C15


def powers(base: int, count: int) -> np.ndarray:
    """The powers 0 to count - 1 of `base`, modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


UP = powers(BASE, BLOCK + GRAM + WINDOW)
DOWN = powers(pow(BASE, -1, 1 << 64), BLOCK + GRAM + WINDOW)


@dataclass(frozen=True)
class Fingerprint:
    hashes: np.ndarray  # 32-bit hashes in text order
    positions: np.ndarray  # of the characters where their runs begin

    def __str__(self) -> str:
        return self.hashes.astype(">u4").tobytes().hex()

    def likeness(self, other: Fingerprint) -> float:
        """The share of kept hashes that both have, of all that either has; 1 if neither has any."""
        mine, others = set(self.hashes.tolist()), set(other.hashes.tolist())
        return len(mine & others) / len(mine | others) if mine or others else 1.0


def run_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """A hash for each run of `gram` code points, by one pass of a rolling polynomial."""
    sums = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * UP[: len(points)], out=sums[1:])
    hashes = (sums[gram:] - sums[:-gram]) * DOWN[: len(points) - gram + 1]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest value of each window."""
    size = 1
    while 2 * size <= window:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (window - size)], values[window - size :]) if size < window else values


def fingerprint(text: str, gram: int = GRAM, window: int = WINDOW) -> Fingerprint:
    """The text's kept hashes; one at least, unless the text is empty.

    A text shorter than a run is hashed as a whole, and one shorter than a
    window has one window.
    """
    points = code_points(text)
    if not len(points):
        return Fingerprint(np.zeros(0, np.uint32), np.zeros(0, np.int64))
    gram = min(gram, len(points))
    window = min(window, len(points) - gram + 1)
    places = np.uint64(BLOCK - 1)
    kept = []
    for start in range(0, len(points) - gram - window + 2, BLOCK - window):
        hashes = run_hashes(points[start : start + BLOCK + gram - 1], gram)
        # The low bits count down, so that of equal hashes the rightmost is the smallest.
        marked = (hashes & ~places) | (places - np.arange(len(hashes), dtype=np.uint64))
        best = smallest(marked, window)
        best = best[np.append(True, best[1:] != best[:-1])]
        kept.append(((best >> np.uint64(32)).astype(np.uint32), (places - (best & places)).astype(np.int64) + start))
    hashes, positions = (np.concatenate(x) for x in zip(*kept))
    positions, first = np.unique(positions, return_index=True)
    return Fingerprint(hashes[first], positions)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """The fingerprint of each whole text, with positions: doc_id, prints.

    `prints` lists, in text order, each kept hash and the position of the
    character where its run begins.  Where two texts have a hash in common, the
    positions tell where the passage that they share stands in either.  A
    NULL text, like an empty one, has none.  Repeated rows give a row each;
    other columns of `docs` are never read.
    """

    def prints(batches) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            found = [fingerprint(text) for text in texts]
            ends = np.cumsum([0, *(len(f.hashes) for f in found)])
            columns = [np.concatenate([f.hashes for f in found]).astype(np.int64), np.concatenate([f.positions for f in found])]
            pairs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["hash", "position"])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["doc_id", "prints"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(prints, f"doc_id {kind}, prints array<struct<hash: bigint, position: bigint>>")


def parts_of(docs: DataFrame, size: int = 64_000_000) -> int:
    """Into how many parts of about `size` bytes of text the documents go: as many as tasks of a shuffle, at least."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // size)


def with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Deal documents into `parts` runs of descending doc_id, each followed by the document after its last.

    Columns doc_id, text, extra; the rows of a partition are in order, and
    `extra` marks the document that only follows.  After the last document of
    all comes the first.  Equal ids are ordered by text, NULL ids come last.
    """
    fractions = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", fractions, 100 * parts).alias("bounds")).first() if fractions else None
    bounds = sorted(set(found["bounds"] or [])) if found else []
    part = F.when(F.col("doc_id").isNull(), len(bounds)).otherwise(
        F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: F.col("doc_id") < b)) if bounds else F.lit(0)
    )
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), part.cast("int").alias("part"))
    # One row per part: its first id, which the part before (for the first, the last) needs too.
    heads = sorted((r["part"], r["head"]) for r in own.groupBy("part").agg(F.max("doc_id").alias("head")).collect())
    needs = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    kind = docs.schema["doc_id"].dataType.simpleString()
    needed = F.broadcast(docs.sparkSession.createDataFrame(needs, f"head {kind}, before int"))
    places = F.array(F.struct("part", F.lit(False).alias("extra")), F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")))
    return (
        own.join(needed, F.col("doc_id").eqNullSafe(F.col("head")), "left")
        .select("doc_id", "text", F.explode(F.when(F.col("before").isNull(), F.slice(places, 1, 1)).otherwise(places)).alias("at"))
        .select("doc_id", "text", "at.part", "at.extra")
        .repartitionById(len(bounds) + 1, F.col("part"))
        .sortWithinPartitions("extra", F.desc_nulls_last("doc_id"), F.xxhash64("text"), "text")
        .select("doc_id", "text", "extra")
    )


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the beginning of the following one."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def compared(docs: DataFrame, parts: int) -> DataFrame:
    """Fingerprint each whole text and an edited version of it, and tell how alike they are.

    The edited text ends with the beginning of the next document's, by
    descending doc_id.  Columns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint (hashes in hexadecimal, eight digits each), near_edited
    and near_next: the fingerprint's likeness to that of the edited text and of
    the next document.  A NULL text counts as empty.  Repeated rows give a row
    each; other columns of `docs` are ignored.
    """

    def compare(batches) -> Iterator[pa.RecordBatch]:
        before = None
        for part, texts in text_slices(batches):
            rows = []
            for doc_id, text, extra in zip(part.column("doc_id").to_pylist(), texts, part.column("extra").to_pylist()):
                if extra and before is None:
                    continue
                own = fingerprint(text)
                if before:
                    its_id, its_text, its_own = before
                    changed = edited(its_text, text)
                    its_edited = fingerprint(changed)
                    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
                    rows.append(
                        (its_id, len(its_text), digest, str(its_own), str(its_edited), its_own.likeness(its_edited), its_own.likeness(own))
                    )
                before = None if extra else (doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [None, pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    types[0] = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}.get(kind)
    return with_next(docs, parts).mapInArrow(
        compare,
        f"doc_id {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document of a corpus folder and of its edited version."""
    docs = read_table(spark, root, "documents")
    return compared(docs, parts_of(docs))
