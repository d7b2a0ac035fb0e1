"""Streaming scoreboard: runs, extras, deliveries and dismissals per innings, kept current.

The delivery, extras and dismissal feeds are read as one stream (their rows
tagged by feed), so a single checkpoint tracks all three.  Each micro-batch:

1. merges delivery rows into the clean delivery table (latest valid version
   per key), dismissals into the clean dismissal table and extras into the
   clean extras table (kinds and types normalised, repeats once);
2. recomputes the score of every innings of the matches the batch touched,
   from those three tables, and merges the new scores into the scoreboard.

Every table is partitioned by match week and merged idempotently (see
`crease.streaming.upsert`), so late rows and corrections are applied when
they arrive and a restart neither loses nor repeats anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from crease.plans.clean_sql import with_clean
from crease.plans.ingest import check_deliveries, latest_version, normalise_label
from crease.sources.league import read_table, read_table_stream
from crease.sources.schemas import BALL_BY_BALL, DELIVERY_KEY, EXTRA_RUNS, WICKET_TAKEN
from crease.sources.sinks import new_run_dir
from crease.streaming.deliveries import CLEAN_DELIVERIES
from crease.streaming.upsert import (
    PARTITION,
    files_per_batch,
    last_waiting,
    match_weeks,
    read_partitioned,
    stream_id,
    upsert_batch,
    with_match_date,
    with_waiting,
)


def _with_date(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(PARTITION, DateType(), True)])


CLEAN_WICKETS = _with_date(WICKET_TAKEN)
CLEAN_EXTRAS = _with_date(EXTRA_RUNS)
SCOREBOARD = StructType(
    [
        StructField("match_id", LongType(), True),
        StructField("innings_no", BALL_BY_BALL["innings_no"].dataType, True),
        StructField("team_batting", LongType(), True),
        StructField("bat_runs", LongType(), True),
        StructField("extras", LongType(), True),
        StructField("total_runs", LongType(), True),
        StructField("deliveries", LongType(), True),
        StructField("wickets", LongType(), True),
        StructField(PARTITION, DateType(), True),
    ]
)

FEEDS = {"ball_by_ball": BALL_BY_BALL, "wicket_taken": WICKET_TAKEN, "extra_runs": EXTRA_RUNS}


def _paths(out_dir: str, name: str) -> tuple[str, str]:
    out = out_dir.rstrip("/")
    return f"{out}/{name}", f"{out}/staging/{name}"


def _waiting(out_dir: str, stream: str) -> str:
    return f"{out_dir.rstrip('/')}/waiting/stream={stream}"


def _merge_distinct(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return existing.unionByName(updates).dropDuplicates()


def _merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    return latest_version(existing.unionByName(updates).repartition("match_id"))


def _merge_replace(existing: DataFrame, updates: DataFrame) -> DataFrame:
    keys = ["match_id", "innings_no"]
    return existing.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def innings_scores(deliveries: DataFrame, extras: DataFrame, wickets: DataFrame) -> DataFrame:
    """Per (match_id, innings_no) with deliveries: batting side, runs, extras, total, balls, dismissals."""
    extra_per_ball = extras.groupBy(*DELIVERY_KEY).agg(F.sum("extra_runs").alias("extra"))
    wickets_per_ball = wickets.groupBy(*DELIVERY_KEY).agg(F.count(F.lit(1)).alias("outs"))
    return (
        deliveries.join(extra_per_ball, DELIVERY_KEY, "left")
        .join(wickets_per_ball, DELIVERY_KEY, "left")
        .groupBy("match_id", "innings_no")
        .agg(
            F.max("team_batting").alias("team_batting"),
            F.sum("runs_scored").cast("long").alias("bat_runs"),
            F.coalesce(F.sum("extra"), F.lit(0)).cast("long").alias("extras"),
            F.count(F.lit(1)).alias("deliveries"),
            F.coalesce(F.sum("outs"), F.lit(0)).cast("long").alias("wickets"),
        )
        .withColumn("total_runs", F.col("bat_runs") + F.col("extras"))
    )


def apply_scoreboard_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, matches: DataFrame, out_dir: str, stream: str = "direct"
) -> None:
    """Merge one tagged micro-batch into the clean tables, then rescore the innings it touched.

    `stream` is the id of the stream that numbers the batches.  Rows whose
    match is unknown wait for the next batch.
    """
    batch = with_waiting(spark, batch, matches, _waiting(out_dir, stream), batch_id).persist()
    try:
        def feed(name: str) -> DataFrame:
            return batch.where(F.col("feed") == name).select(*FEEDS[name].fieldNames())

        checked = check_deliveries(feed("ball_by_ball"), matches)
        # Merging keeps the latest version of each delivery.
        deliveries = with_match_date(checked.where(F.col("reason").isNull()).drop("reason"), matches)
        wickets = with_match_date(
            feed("wicket_taken").withColumn("kind_out", normalise_label(F.col("kind_out"))).dropDuplicates(),
            matches,
        )
        extras = with_match_date(
            feed("extra_runs")
            .where(F.col("extra_runs") >= 0)
            .withColumn("extra_type", normalise_label(F.col("extra_type")))
            .dropDuplicates(),
            matches,
        )
        for name, updates, schema, merge in [
            ("deliveries", deliveries, CLEAN_DELIVERIES, _merge_latest),
            ("wickets", wickets, CLEAN_WICKETS, _merge_distinct),
            ("extras", extras, CLEAN_EXTRAS, _merge_distinct),
        ]:
            table, staging = _paths(out_dir, name)
            upsert_batch(spark, updates, table, f"{staging}/stream={stream}", batch_id, schema, merge)

        touched = (
            batch.select("match_id").distinct().join(match_weeks(matches), "match_id")
        )
        # Distinct match weeks of one batch: bounded by the league's calendar.
        dates = [r[0] for r in touched.select(PARTITION).distinct().collect()]
        if not dates:
            return

        def current(name: str, schema: StructType) -> DataFrame:
            return (
                read_partitioned(spark, _paths(out_dir, name)[0], schema)
                .where(F.col(PARTITION).isin(dates))
                .join(touched.select("match_id"), "match_id", "left_semi")
            )

        scores = innings_scores(
            current("deliveries", CLEAN_DELIVERIES),
            current("extras", CLEAN_EXTRAS),
            current("wickets", CLEAN_WICKETS),
        ).join(touched, "match_id")
        table, staging = _paths(out_dir, "scoreboard")
        upsert_batch(spark, scores, table, f"{staging}/stream={stream}", batch_id, SCOREBOARD, _merge_replace)
    finally:
        batch.unpersist()


def tagged_feeds(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The three feeds as one stream, each row tagged with its feed name."""
    streams = [
        read_table_stream(spark, root, name, max_files_per_trigger).withColumn("feed", F.lit(name))
        for name in FEEDS
    ]
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s, allowMissingColumns=True)
    return out


def read_scoreboard(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_partitioned(spark, _paths(out_dir, "scoreboard")[0], SCOREBOARD).drop(PARTITION)


def live_innings_scores(
    spark: SparkSession,
    root: str,
    out_dir: str,
    checkpoint_dir: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the scoreboard stream over a league folder's feeds and return the scoreboard.

    With `available_now` the stream processes the files present and stops;
    otherwise it keeps running and this returns once it is stopped.
    """
    checkpoint_dir = checkpoint_dir or f"{out_dir.rstrip('/')}/_checkpoint"
    writer = (
        tagged_feeds(spark, root, files_per_batch(max_files_per_trigger, available_now))
        .writeStream.foreachBatch(
            lambda batch, batch_id: apply_scoreboard_batch(
                spark, batch, batch_id, read_table(spark, root, "matches"), out_dir, stream_id(spark, checkpoint_dir)
            )
        )
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    # Score the rows whose match has been added since the last batch.
    stream = stream_id(spark, checkpoint_dir)
    last = last_waiting(spark, _waiting(out_dir, stream))
    if last is not None:
        rows = spark.read.schema(tagged_feeds(spark, root).schema).parquet(f"{_waiting(out_dir, stream)}/batch={last}")
        matches = read_table(spark, root, "matches")
        if not rows.join(matches, "match_id", "left_semi").isEmpty():
            apply_scoreboard_batch(spark, rows, 0, matches, out_dir, f"{stream}-retry-{uuid.uuid4().hex[:12]}")
    return read_scoreboard(spark, out_dir)


def live_innings_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """The scoreboard stream over a league folder, into a new folder of the shared work area."""
    return live_innings_scores(spark, root, new_run_dir(spark, "scoreboard-stream"))


# Reference query over the clean league, for DuckDB.

LIVE_INNINGS_SCORES_SQL = with_clean("""
SELECT d.match_id, d.innings_no, max(d.team_batting) AS team_batting,
       CAST(sum(d.runs_scored) AS BIGINT) AS bat_runs,
       CAST(coalesce(sum(e.extra_runs), 0) AS BIGINT) AS extras,
       CAST(sum(d.runs_scored) + coalesce(sum(e.extra_runs), 0) AS BIGINT) AS total_runs,
       count(*) AS deliveries,
       count(w.match_id) AS wickets
FROM clean_deliveries d
LEFT JOIN clean_extras e ON e.match_id = d.match_id AND e.innings_no = d.innings_no
    AND e.over_id = d.over_id AND e.ball_id = d.ball_id
LEFT JOIN clean_wickets w ON w.match_id = d.match_id AND w.innings_no = d.innings_no
    AND w.over_id = d.over_id AND w.ball_id = d.ball_id
GROUP BY d.match_id, d.innings_no
""")
