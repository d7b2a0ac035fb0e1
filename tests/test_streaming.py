"""Streaming upsert and scoreboard: staged arrival, restarts and replays."""

from __future__ import annotations

from pyspark.sql import functions as F

from crease.plans import clean_sql
from crease.plans.ingest import ingest_deliveries
from crease.sources.league import read_table
from crease.sources.sinks import list_dirs
from crease.streaming import deliveries as stream_deliveries
from crease.streaming import scoreboard
from tests.conftest import duckdb_over, league_folder, normalised


def _split_league(spark, source: str, target: str, feeds: list[str]) -> dict:
    """Copy `source` into `target`, with each feed split in two halves; only the first half lands now."""
    halves = {}
    for name in ["matches", *feeds]:
        df = read_table(spark, source, name)
        if name == "matches":
            df.write.parquet(f"{target}/{name}.parquet")
            continue
        first, second = df.randomSplit([0.5, 0.5], seed=7)
        first.repartition(2).write.parquet(f"{target}/{name}.parquet")
        halves[name] = second
    return halves


def _land(halves: dict, target: str) -> None:
    for name, df in halves.items():
        df.repartition(2).write.mode("append").parquet(f"{target}/{name}.parquet")


def test_upsert_survives_restart_and_matches_batch_cleaning(spark, scratch):
    source = league_folder("sf0.001")
    league = f"{scratch}/league"
    halves = _split_league(spark, source, league, ["ball_by_ball"])
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"

    # First run sees half of the feed, one file per micro-batch, then stops.
    q = stream_deliveries.start_delivery_ingest(spark, league, out, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()
    partial = stream_deliveries.read_clean_deliveries(spark, out).count()

    # The rest arrives; a restart from the same checkpoint picks up only the new files.
    _land(halves, league)
    q = stream_deliveries.start_delivery_ingest(spark, league, out, checkpoint, max_files_per_trigger=1)
    q.awaitTermination()

    got = stream_deliveries.read_clean_deliveries(spark, out)
    expected = ingest_deliveries(read_table(spark, source, "ball_by_ball"), read_table(spark, source, "matches")).kept
    assert 0 < partial < got.count()
    assert normalised(got.collect()) == normalised(expected.collect())


def test_replayed_batch_is_applied_once(spark, scratch):
    source = league_folder("sf0.001")
    matches = read_table(spark, source, "matches")
    feed = read_table(spark, source, "ball_by_ball")
    out = f"{scratch}/out"
    stream_deliveries.apply_delivery_batch(spark, feed, 0, matches, out)
    once = normalised(stream_deliveries.read_clean_deliveries(spark, out).collect())
    # The same batch again, as after a stop before its commit was recorded.
    stream_deliveries.apply_delivery_batch(spark, feed, 0, matches, out)
    assert normalised(stream_deliveries.read_clean_deliveries(spark, out).collect()) == once
    # An older version arriving later never replaces the stored one.
    stored = stream_deliveries.read_clean_deliveries(spark, out)
    older = stored.withColumn("recorded_at", F.col("recorded_at") - F.expr("INTERVAL 1 DAY")).withColumn(
        "runs_scored", F.lit(0)
    )
    stream_deliveries.apply_delivery_batch(spark, older, 1, matches, out)
    assert normalised(stream_deliveries.read_clean_deliveries(spark, out).collect()) == once


def test_scoreboard_after_restart_matches_reference(spark, scratch):
    source = league_folder("sf0.001")
    league = f"{scratch}/league"
    halves = _split_league(spark, source, league, ["ball_by_ball", "wicket_taken", "extra_runs"])
    out, checkpoint = f"{scratch}/out", f"{scratch}/checkpoint"
    scoreboard.live_innings_scores(spark, league, out, checkpoint, max_files_per_trigger=2)
    _land(halves, league)
    got = scoreboard.live_innings_scores(spark, league, out, checkpoint, max_files_per_trigger=2)
    con = duckdb_over(source)
    result = con.execute(scoreboard.LIVE_INNINGS_SCORES_SQL)
    assert got.columns == [d[0] for d in result.description]
    assert normalised(got.collect()) == normalised(result.fetchall())
    # The clean delivery table kept by the stream equals the batch cleaning's.
    assert con.execute(f"SELECT count(*) FROM ({clean_sql.INGEST_DELIVERIES_SQL})").fetchall()[0][0] == (
        spark.read.parquet(f"{out}/deliveries").count()
    )


def test_new_checkpoint_and_late_match_lose_nothing(spark, scratch):
    source = league_folder("sf0.001")
    league = f"{scratch}/league"
    feeds = ["ball_by_ball", "wicket_taken", "extra_runs"]
    halves = _split_league(spark, source, f"{scratch}/first", feeds)
    matches = read_table(spark, source, "matches")
    late = F.col("match_id") % 5 == 0
    matches.where(~late).write.parquet(f"{league}/matches.parquet")
    for name in feeds:
        read_table(spark, f"{scratch}/first", name).write.parquet(f"{league}/{name}.parquet")
    out, board = f"{scratch}/out", f"{scratch}/board"
    stream_deliveries.incremental_delivery_ingest(spark, league, out, f"{scratch}/a")
    scoreboard.live_innings_scores(spark, league, board, f"{scratch}/a2")

    # The other half of the rows goes to a stream with a checkpoint of its own, over the same output.
    _land(halves, league)
    stream_deliveries.incremental_delivery_ingest(spark, league, out, f"{scratch}/b")
    scoreboard.live_innings_scores(spark, league, board, f"{scratch}/b2")

    # The missing matches arrive last, with no new delivery.
    matches.where(late).write.mode("append").parquet(f"{league}/matches.parquet")
    got = stream_deliveries.incremental_delivery_ingest(spark, league, out, f"{scratch}/b")
    scores = scoreboard.live_innings_scores(spark, league, board, f"{scratch}/b2")
    con = duckdb_over(source)
    assert normalised(got.collect()) == normalised(con.execute(clean_sql.INGEST_DELIVERIES_SQL).fetchall())
    assert normalised(scores.collect()) == normalised(con.execute(scoreboard.LIVE_INNINGS_SCORES_SQL).fetchall())


def test_catching_up_merges_all_files_at_once(spark, scratch):
    league, out = f"{scratch}/league", f"{scratch}/out"
    for name, files in (("matches", 1), ("ball_by_ball", 70)):
        read_table(spark, league_folder("sf0.001"), name).limit(700).repartition(files).write.parquet(f"{league}/{name}.parquet")
    stream_deliveries.incremental_delivery_ingest(spark, league, out)
    (stream,) = list_dirs(spark, f"{out}/quarantine/deliveries")
    assert len(list_dirs(spark, stream)) == 1
