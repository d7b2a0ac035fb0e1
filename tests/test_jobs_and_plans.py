"""Writes, the load and report jobs, distributed ranks and physical plans."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from crease.operators import factors, flat, innings, insights, league
from crease.plans import jobs
from crease.plans.load import load_league, read_clean_league
from crease.plans.report import TEAM_ANALYSES, team_analyses, write_team_report
from crease.plans.ingest import CLEANING, clean_feeds, ingest_deliveries
from crease.sources.league import SchemaMismatchError, by_match, read_league, read_table
from crease.sources.schemas import LEAGUE_SCHEMAS
from crease.sources.sinks import TargetExistsError, list_dirs, shared_work_dir, write_new_table
from tests.conftest import duckdb_over, league_folder, normalised


def test_second_create_on_the_same_target_fails(spark, scratch):
    df = spark.createDataFrame([(1, "Oval")], "venue_id long, venue_name string")
    write_new_table(df, f"{scratch}/t")
    with pytest.raises(Exception, match="already exists"):
        write_new_table(df, f"{scratch}/t")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/t").collect()] == [(1, "Oval")]


def test_load_league_reports_counts_and_writes_clean_tables(spark, scratch):
    from crease.plans.clean_sql import LOAD_LEAGUE_SQL

    root = league_folder("odd")
    report = load_league(spark, root, f"{scratch}/load")
    con = duckdb_over(root)
    assert normalised(report.collect()) == normalised(con.execute(LOAD_LEAGUE_SQL).fetchall())
    quarantine = spark.read.parquet(f"{scratch}/load/quarantine")
    assert set(quarantine.columns) == {"table_name", "reason", "row"}
    with pytest.raises(TargetExistsError):
        load_league(spark, root, f"{scratch}/load")


def test_team_report_writes_every_analysis(spark, scratch):
    root = league_folder("sf0.001")
    load_league(spark, root, f"{scratch}/load").collect()
    lg = read_clean_league(spark, root, f"{scratch}/load")
    report = {r.query_name: r.row_count for r in write_team_report(spark, lg, f"{scratch}/report").collect()}
    assert set(report) == {name for name, _, _ in TEAM_ANALYSES}
    expected = team_analyses(lg)
    for name in ["top_strike_rates", "season_summary", "venue_record"]:
        assert report[name] == expected[name].count()
        assert spark.read.parquet(f"{scratch}/report/{name}").count() == report[name]
    with pytest.raises(TargetExistsError):
        write_team_report(spark, lg, f"{scratch}/report")
    corrected = write_team_report(spark, lg, f"{scratch}/report-corrected", corrected=True)
    assert "season_summary_corrected" in {r.query_name for r in corrected.collect()}


def test_histogram_rank_equals_window_rank(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(1, 4), i, rnd.randint(0, 30)) for i in range(400)]
    df = spark.createDataFrame(rows, "season_id int, player_id long, runs long")
    got = league.rank_within(df, "season_id", "runs", "r").select("season_id", "player_id", "r")
    window = Window.partitionBy("season_id").orderBy(F.col("runs").desc())
    expected = df.select("season_id", "player_id", F.rank().over(window).alias("r"))
    assert sorted(got.collect()) == sorted(expected.collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_and_no_nested_loops(spark, clean_samples):
    """No analysis evaluates Python or pairs rows in a nested-loop or cartesian join."""
    lg = clean_samples(league_folder("sf0.001"))
    frames = {**team_analyses(lg), **{f"{k} (corrected)": v for k, v in team_analyses(lg, corrected=True).items()}}
    frames.update(
        season_standings=league.season_standings(lg),
        venue_record_all_teams=league.venue_record_all_teams(lg),
        head_to_head=league.head_to_head(lg),
        batting_leaderboard=league.batting_leaderboard(lg),
        bowling_leaderboard=league.bowling_leaderboard(lg),
        season_trend_all_teams=league.season_trend_all_teams(lg),
        phase_rates_by_team=league.phase_rates_by_team(lg),
        player_career_summary=league.player_career_summary(lg),
        player_phase_figures=league.player_phase_figures(lg),
        home_ground_advantage=insights.home_ground_advantage(lg),
        season_shortfall_analysis=insights.season_shortfall_analysis(
            lg, read_table(spark, league_folder("sf0.001"), "match_stage")
        ),
        match_timeline=innings.match_timeline(lg),
        win_factors=factors.win_factors(lg),
    )
    for name, df in frames.items():
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_filters_reach_the_scan(spark):
    from crease.plans.jobs import clean

    lg = clean(spark, league_folder("sf0.001"))
    plan = _plan(lg.ball_by_ball.where("team_batting = 2").select("runs_scored"))
    assert "EqualTo(team_batting,2)" in plan
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "runs_scored" in read_schema and "striker" not in read_schema


def test_league_version_changes_when_a_folder_table_gains_a_file(spark, scratch):
    from crease.plans.load import league_version
    from crease.sources.schemas import LEAGUE_SCHEMAS

    src = league_folder("sf0.001")
    root = f"{scratch}/league"
    for name in LEAGUE_SCHEMAS:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    before = league_version(spark, root)
    assert league_version(spark, root) == before
    extra = spark.read.parquet(f"{src}/ball_by_ball.parquet").limit(5)
    extra.write.mode("append").parquet(f"{root}/ball_by_ball.parquet")
    assert league_version(spark, root) != before


@pytest.mark.parametrize(
    "job, table",
    [
        (jobs.ingest_deliveries, "ball_by_ball"),
        (jobs.ingest_wickets, "wicket_taken"),
        (jobs.ingest_extras, "extra_runs"),
        (jobs.ingest_rosters, "player_match"),
        (jobs.ingest_matches, "matches"),
    ],
)
def test_ingest_jobs_write_their_table_and_quarantine(spark, job, table):
    root = league_folder("odd")
    before = set(list_dirs(spark, shared_work_dir(spark)))
    returned = job(spark, root)
    (written,) = [path for path in list_dirs(spark, shared_work_dir(spark)) if path not in before]
    cleaned = clean_feeds(read_league(spark, root))[table]
    stored = spark.read.parquet(f"{written}/clean/{table}")
    assert normalised(stored.collect()) == normalised(returned.collect()) == normalised(cleaned.kept.collect())
    quarantine = spark.read.parquet(f"{written}/quarantine")
    assert quarantine.count() == cleaned.quarantined.count()
    assert quarantine.where("reason is null or row is null").isEmpty()


def test_an_analysis_cleans_nothing_twice(spark, monkeypatch):
    root = league_folder("sf0.001")
    first = jobs.batting_averages(spark, root).collect()
    monkeypatch.setattr("crease.plans.load.CLEANING", {name: (sources, None) for name, (sources, _) in CLEANING.items()})
    assert jobs.batting_averages(spark, root).collect() == first


def test_wickets_are_read_without_joining_the_deliveries(spark):
    lg = jobs.clean(spark, league_folder("sf0.001"))
    plan = _plan(league.season_bowling(lg))
    assert "wicket_taken" not in plan and plan.count("Join") == plan.count("matches") > 0


def _copy_league(spark, source, target):
    for name in LEAGUE_SCHEMAS:
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")


def _stored(spark, start):
    """Folders under the shared work folder whose name begins with `start`."""
    return {path for path in list_dirs(spark, shared_work_dir(spark)) if path.rsplit("/", 1)[-1].startswith(start)}


def test_only_what_is_needed_and_new_is_cleaned(spark, scratch):
    league = f"{scratch}/league"
    _copy_league(spark, league_folder("sf0.001"), league)
    before = _stored(spark, "clean-ball_by_ball")
    jobs.season_wins(spark, league).collect()
    assert _stored(spark, "clean-ball_by_ball") == before  # wins need no delivery
    jobs.batting_leaderboard(spark, league).collect()
    deliveries, rosters = _stored(spark, "clean-ball_by_ball"), _stored(spark, "clean-player_match")
    assert len(deliveries) == len(before) + 1
    read_table(spark, league, "player_match").limit(3).write.mode("append").parquet(f"{league}/player_match.parquet")
    jobs.player_career_summary(spark, league).collect()
    assert _stored(spark, "clean-ball_by_ball") == deliveries
    assert len(_stored(spark, "clean-player_match")) == len(rosters) + 1


def test_one_file_of_another_type_fails_the_load_before_it_writes(spark, scratch):
    league = f"{scratch}/league"
    _copy_league(spark, league_folder("sf0.001"), league)
    wrong = read_table(spark, league, "wicket_taken").limit(5).selectExpr("* except (kind_out)", "7 as kind_out")
    wrong.coalesce(1).write.mode("append").parquet(f"{league}/wicket_taken.parquet")
    with pytest.raises(SchemaMismatchError):
        load_league(spark, league, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_partitions_stay_small_however_long_the_files(spark, monkeypatch):
    deliveries = read_table(spark, league_folder("sf0.001"), "ball_by_ball")
    few = by_match(deliveries)
    monkeypatch.setattr("crease.sources.league.PARTITION_BYTES", 1000)
    many = by_match(deliveries)
    size = sum(os.path.getsize(file.removeprefix("file://")) for file in deliveries.inputFiles())
    assert many.rdd.getNumPartitions() == -(-size // 1000) > few.rdd.getNumPartitions()
    assert many.groupBy("match_id", F.spark_partition_id()).count().count() == deliveries.select("match_id").distinct().count()


def test_wide_table_sends_deliveries_to_their_match_once(spark):
    root = league_folder("sf0.001")
    plan = _plan(flat.flat_deliveries(read_league(spark, root), read_table(spark, root, "non_strikers")))
    assert "hashpartitioning(match_id" in plan
    assert not [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ball_id" in line]
