"""Idempotent upserts of micro-batches into partitioned Parquet tables.

Plain Parquet has no MERGE, so a micro-batch is merged in two phases:

1. *stage*: read the table's partitions the batch touches (partition
   pruning), merge them with the batch and write the result to
   `<staging>/batch=<id>`;
2. *publish*: overwrite exactly those partitions of the table with the staged
   files (dynamic partition overwrite).

If a run stops anywhere, Structured Streaming replays the batch.  A complete
staging folder (one with `_SUCCESS`) is then published again as it is; an
incomplete one is recomputed, which is safe because the table was not
touched yet.  So a batch is applied once, however often it is replayed.

Batches are numbered by each stream, so a stream's staging folders lie under
its own id: a new checkpoint over an existing table starts a new stream, which
never takes another's batch for its own.

The table is partitioned by the week of the match.  Corrections and late
rows arrive within weeks of the match, so a batch rewrites only the few
recent weeks it touches, never the whole table; weeks rather than days keep
the number of folders (and commit work) per batch small for the same volume
rewritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crease.sources.sinks import list_dirs, path_exists, remove_own

# Tables are partitioned by the week of the match (the Monday it starts).
PARTITION = "match_week"
# Files of a feed that one micro-batch of a stream that keeps running reads, unless the caller says otherwise.
FILES_PER_BATCH = 64
# The staging folder that this process wrote last for each table.
_STAGED: dict[str, str] = {}


def files_per_batch(asked: int | None, available_now: bool) -> int | None:
    """How many files a micro-batch reads; None is all there are.

    A stream that catches up and stops merges all files at once unless the caller
    says otherwise: in several batches, it would rewrite the same weeks for each.
    """
    return asked or (None if available_now else FILES_PER_BATCH)


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that a stream keeps in its checkpoint, however often it restarts."""
    return json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]


def with_waiting(spark: SparkSession, batch: DataFrame, matches: DataFrame, waiting_root: str, batch_id: int) -> DataFrame:
    """The batch's rows of known matches, with those that waited for their match until now.

    A match may be added after its first deliveries arrive.  Rows of matches
    still unknown are written to `<waiting_root>/batch=<id>`, where the next
    batch finds them; a replay writes the same rows again.
    """
    before, own = (f"{waiting_root.rstrip('/')}/batch={n}" for n in (batch_id - 1, batch_id))
    if _complete(spark, before):
        batch = batch.unionByName(spark.read.schema(batch.schema).parquet(before))
    known = matches.select("match_id")
    batch.join(known, "match_id", "left_anti").select(*batch.columns).write.mode("overwrite").parquet(own)
    return batch.join(known, "match_id", "left_semi").select(*batch.columns)


def last_waiting(spark: SparkSession, waiting_root: str) -> int | None:
    """The number of the last batch that left its waiting rows, or None."""
    numbers = [int(path.rsplit("=", 1)[1]) for path in list_dirs(spark, waiting_root) if "batch=" in path]
    return max(numbers, default=None)


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table at `path` (with its partition column), or an empty one if none was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def upsert_batch(
    spark: SparkSession,
    updates: DataFrame,
    table_path: str,
    staging_root: str,
    batch_id: int,
    schema: StructType,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Merge `updates` into the table at `table_path`, partitioned by match week.

    `schema` is the table's schema including the partition column;
    `merge(existing, updates)` returns the new content of the touched
    partitions.
    """
    staging = f"{staging_root.rstrip('/')}/batch={batch_id}"
    made = not _complete(spark, staging)
    if made:
        # Distinct match weeks of one batch: bounded by the league's calendar.
        touched = [r[0] for r in updates.select(PARTITION).distinct().collect()]
        if not touched:
            return
        existing = read_partitioned(spark, table_path, schema).where(F.col(PARTITION).isin(touched))
        merged = merge(existing, updates.select(*schema.fieldNames()))
        (
            merged.select(*schema.fieldNames())
            .hint("rebalance", PARTITION)  # several tasks share a large week
            .write.mode("overwrite")
            .partitionBy(PARTITION)
            .parquet(staging)
        )
    (
        spark.read.schema(schema)
        .parquet(staging)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(table_path)
    )
    # Once a batch is published, the one before is never replayed.
    before = _STAGED.get(table_path)
    if before and before != staging:
        remove_own(spark, before)
    if made:
        _STAGED[table_path] = staging


def match_weeks(matches: DataFrame) -> DataFrame:
    """match_id and the week (Monday's date) the match was played in."""
    return matches.select("match_id", F.to_date(F.date_trunc("week", "match_date")).alias(PARTITION))


def with_match_date(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach each row's match week (rows of unknown matches are dropped)."""
    return df.join(match_weeks(matches), "match_id")
