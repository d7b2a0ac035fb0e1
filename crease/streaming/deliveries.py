"""Streaming upsert of deliveries into the clean delivery table.

Rows are read from the delivery feed as a stream.  Each micro-batch is
validated against the matches table exactly as the batch cleaning job does;
invalid rows go to a quarantine folder (one folder per batch, so a replay
rewrites rather than duplicates them), and valid rows are merged into the
clean table keeping, per delivery key, the version with the latest
recorded_at.  A late row with an older recorded_at than the stored one
therefore never replaces it, and corrections that arrive weeks later still
apply.  The stream's checkpoint plus the idempotent merge make a stop and
restart at any point lose nothing and apply nothing twice.

No streaming state store is needed: the clean table itself is the state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from crease.plans.ingest import check_deliveries, latest_version
from crease.sources.league import read_table, read_table_stream
from crease.sources.schemas import BALL_BY_BALL
from crease.sources.sinks import new_run_dir
from crease.streaming.upsert import (
    PARTITION,
    files_per_batch,
    last_waiting,
    read_partitioned,
    stream_id,
    upsert_batch,
    with_match_date,
    with_waiting,
)

CLEAN_DELIVERIES = StructType(BALL_BY_BALL.fields + [StructField(PARTITION, DateType(), True)])


def delivery_paths(out_dir: str) -> dict[str, str]:
    out = out_dir.rstrip("/")
    return {
        "table": f"{out}/deliveries",
        "staging": f"{out}/staging/deliveries",
        "quarantine": f"{out}/quarantine/deliveries",
        "waiting": f"{out}/waiting/deliveries",
    }


def _merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return latest_version(existing.unionByName(updates).repartition("match_id"))


def apply_delivery_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, matches: DataFrame, out_dir: str, stream: str = "direct"
) -> None:
    """Validate one micro-batch of delivery rows and merge the valid ones into the clean table.

    `stream` is the id of the stream that numbers the batches.  Rows whose
    match is unknown wait for the next batch.
    """
    paths = {name: path if name == "table" else f"{path}/stream={stream}" for name, path in delivery_paths(out_dir).items()}
    rows = with_waiting(spark, batch.select(*BALL_BY_BALL.fieldNames()), matches, paths["waiting"], batch_id)
    # Read again for each use: a batch may be a whole archive, too large to keep.
    checked = check_deliveries(rows, matches)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{paths['quarantine']}/batch={batch_id}")
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    updates = with_match_date(valid, matches)  # merging keeps the latest version
    upsert_batch(spark, updates, paths["table"], paths["staging"], batch_id, CLEAN_DELIVERIES, _merge_latest)


def read_clean_deliveries(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean delivery table written by the stream, in the feed's columns."""
    table = read_partitioned(spark, delivery_paths(out_dir)["table"], CLEAN_DELIVERIES)
    return table.select(*BALL_BY_BALL.fieldNames())


def retry_waiting(spark: SparkSession, root: str, out_dir: str, stream: str) -> None:
    """Merge the deliveries whose match has been added since the stream's last batch."""
    waiting = f"{delivery_paths(out_dir)['waiting']}/stream={stream}"
    last = last_waiting(spark, waiting)
    if last is not None:
        rows = spark.read.schema(BALL_BY_BALL).parquet(f"{waiting}/batch={last}")
        matches = read_table(spark, root, "matches")
        if not rows.join(matches, "match_id", "left_semi").isEmpty():
            apply_delivery_batch(spark, rows, 0, matches, out_dir, f"{stream}-retry-{uuid.uuid4().hex[:12]}")


def start_delivery_ingest(
    spark: SparkSession,
    root: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming upsert of a league folder's delivery feed; returns the StreamingQuery.

    New files of the feed, and new matches, are picked up as they land.  With `available_now`
    the query processes what is there and stops.
    """
    stream = read_table_stream(spark, root, "ball_by_ball", files_per_batch(max_files_per_trigger, available_now))
    writer = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: apply_delivery_batch(
                spark, batch, batch_id, read_table(spark, root, "matches"), out_dir, stream_id(spark, checkpoint_dir)
            )
        )
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def incremental_delivery_ingest(
    spark: SparkSession, root: str, out_dir: str, checkpoint_dir: str | None = None
) -> DataFrame:
    """Stream a league folder's delivery feed into a clean table under `out_dir` and return it."""
    checkpoint_dir = checkpoint_dir or f"{out_dir.rstrip('/')}/_checkpoint"
    query = start_delivery_ingest(spark, root, out_dir, checkpoint_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    retry_waiting(spark, root, out_dir, stream_id(spark, checkpoint_dir))
    return read_clean_deliveries(spark, out_dir)


def incremental_delivery_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The streaming upsert over a league folder, into a new folder of the shared work area."""
    return incremental_delivery_ingest(spark, root, new_run_dir(spark, "delivery-stream"))
