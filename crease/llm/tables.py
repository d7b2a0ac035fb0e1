"""Reading corpus tables and keeping intermediate results where every executor sees them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.sinks import new_run_dir, write_new_table

#: Fine enough to choose a few rows out of many billions.
DRAWS = 1 << 48


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` (a file or a folder of files) of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder under the shared work folder and read it back.

    Later steps then start from files that outlive any executor instead of
    computing `df` again.
    """
    path = new_run_dir(df.sparkSession, purpose)
    write_new_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_fold(key: str, folds: int):
    """crc32 of the column's value written as text, modulo `folds`; NULL for a NULL value."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def drawn(wanted: int, rows: int) -> int:
    """How many of the `DRAWS` values of `draw` to accept, to choose about `wanted` of `rows` rows."""
    return DRAWS * wanted // max(1, rows) + 1


def draw(*columns: str) -> Column:
    """A number below `DRAWS` from a hash of the columns: the same for a row in every run."""
    return F.pmod(F.xxhash64(*columns), F.lit(DRAWS))


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", chars: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches so that the texts of each slice hold about `chars` bytes; NULL texts become ''.

    Every row comes through, in order; a text longer than `chars` is a slice of its own.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
        start = held = 0
        for i, size in enumerate(sizes):
            if held and held + size > chars:
                part = batch.slice(start, i - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, held = i, 0
            held += size
        if start < len(sizes):
            part = batch.slice(start)
            yield part, [t or "" for t in part.column(column).to_pylist()]


def spread_join(rows: DataFrame, lookup: DataFrame, on: list[str], by: str, how: str = "inner", shares: int = 16) -> DataFrame:
    """Join `rows` to `lookup`, whose keys are unique, where a single key may hold a large part of `rows`.

    Each key's rows are dealt to `shares` tasks by a hash of the column `by`;
    the matching row of `lookup` goes to all of them.  The copies are never
    broadcast: Spark judges them by the size of the files behind `lookup`, which
    are far smaller.
    """
    dealt = rows.withColumn("_share", F.pmod(F.hash(by), F.lit(shares)))
    copies = lookup.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    return dealt.join(copies.hint("merge"), [*on, "_share"], how).drop("_share")
