"""Cleaning jobs on small hand-built feeds, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from crease.plans.ingest import (
    ingest_deliveries,
    ingest_extras,
    ingest_matches,
    ingest_rosters,
    ingest_wickets,
    recorded_blocks,
)
from crease.sources.league import SchemaMismatchError, read_table
from crease.sources.schemas import (
    BALL_BY_BALL,
    EXTRA_RUNS,
    MATCHES,
    PLAYER_MATCH,
    WICKET_TAKEN,
)

T0 = dt.datetime(2015, 4, 1, 14, 0, 0)


def matches_df(spark):
    rows = [
        (1, 8, dt.date(2015, 4, 1), 2, 3, 1, 2, "bat", 2),
        (2, 8, dt.date(2015, 4, 2), 3, 4, 1, 4, " Field ", None),
        (3, 8, dt.date(2015, 4, 3), 5, 5, 1, 5, "bat", 5),  # same team twice
        (4, 8, dt.date(2015, 4, 4), 2, 4, 1, 3, "bat", 2),  # toss winner did not play
        (5, 8, dt.date(2015, 4, 5), 2, 4, None, 2, "bowl", 2),  # unknown decision
        (6, 8, dt.date(2015, 4, 6), 2, 4, None, 2, "field", 9),  # winner did not play
    ]
    return spark.createDataFrame(rows, MATCHES)


def deliveries_df(spark):
    def row(m, inn, over, ball, bat, bowl, pos, striker, bowler, runs, minutes):
        return (m, inn, over, ball, bat, bowl, pos, striker, bowler, runs, T0 + dt.timedelta(minutes=minutes))

    rows = [
        row(1, 1, 1, 1, 2, 3, 1, 10, 20, 4, 0),
        row(1, 1, 1, 1, 2, 3, 1, 10, 20, 4, 0),  # exact repeat
        row(1, 1, 1, 2, 2, 3, 1, 10, 20, 1, 1),
        row(1, 1, 1, 2, 2, 3, 1, 10, 20, 6, 600),  # correction, later
        row(1, 1, 1, 3, 2, 3, None, 11, 20, 0, 2),  # NULL position is valid
        row(1, 1, 1, 4, 2, 3, 1, 10, 20, -1, 3),  # invalid runs
        row(1, 1, 1, 5, 2, 3, 1, 10, 20, 2, 4),
        row(1, 1, 1, 5, 2, 3, 1, 10, 20, -1, 900),  # invalid later version loses
        row(1, 3, 1, 1, 2, 3, 1, 10, 20, 0, 5),  # innings 3
        row(1, 2, 21, 1, 3, 2, 1, 30, 40, 0, 6),  # over 21
        row(1, 2, 1, 0, 3, 2, 1, 30, 40, 0, 7),  # ball 0
        row(99, 1, 1, 1, 2, 3, 1, 10, 20, 0, 8),  # unknown match
        row(1, 2, 1, 1, 2, 4, 1, 30, 40, 0, 9),  # bowling side did not play
        row(1, 2, 1, 2, 3, 2, 1, 30, 40, 3, 10),
    ]
    return spark.createDataFrame(rows, BALL_BY_BALL)


def test_matches_are_validated(spark):
    cleaned = ingest_matches(matches_df(spark))
    assert sorted(r.match_id for r in cleaned.kept.collect()) == [1, 2]
    reasons = {r.match_id: r.reason for r in cleaned.quarantined.collect()}
    assert set(reasons) == {3, 4, 5, 6}
    # Values are kept as they are, toss decision included.
    assert cleaned.kept.where("match_id = 2").first().toss_decision == " Field "


def test_deliveries_keep_latest_valid_version(spark):
    cleaned = ingest_deliveries(deliveries_df(spark), matches_df(spark))
    kept = {(r.innings_no, r.over_id, r.ball_id): r for r in cleaned.kept.collect()}
    assert set(kept) == {(1, 1, 1), (1, 1, 2), (1, 1, 3), (1, 1, 5), (2, 1, 2)}
    assert kept[(1, 1, 2)].runs_scored == 6
    assert kept[(1, 1, 5)].runs_scored == 2
    assert kept[(1, 1, 3)].striker_batting_position is None
    assert cleaned.quarantined.count() == 7


def test_deliveries_do_not_depend_on_row_order(spark):
    df = deliveries_df(spark)
    a = ingest_deliveries(df, matches_df(spark)).kept.collect()
    b = ingest_deliveries(df.orderBy("recorded_at", ascending=False).repartition(5), matches_df(spark)).kept.collect()
    assert sorted(a) == sorted(b)


def test_wickets_are_normalised_and_orphans_quarantined(spark):
    rows = [
        (1, 1, 1, 1, 10, "Caught "),
        (1, 1, 1, 1, 10, "Caught "),  # repeat
        (1, 1, 1, 2, None, "RUN OUT"),
        (1, 1, 1, 4, 10, None),  # on a delivery whose only row is invalid: still known
        (1, 1, 9, 9, 10, "bowled"),  # no such delivery
    ]
    cleaned = ingest_wickets(spark.createDataFrame(rows, WICKET_TAKEN), deliveries_df(spark))
    kept = {(r.over_id, r.ball_id): r for r in cleaned.kept.collect()}
    assert set(kept) == {(1, 1), (1, 2), (1, 4)}
    assert kept[(1, 1)].kind_out == "caught"
    assert kept[(1, 2)].kind_out == "run out" and kept[(1, 2)].player_out is None
    assert kept[(1, 4)].kind_out is None
    assert cleaned.quarantined.count() == 1


def test_extras_are_normalised_and_checked(spark):
    rows = [
        (1, 1, 1, 1, " Wides", 1),
        (1, 1, 1, 1, " Wides", 1),
        (1, 1, 1, 2, "byes", -2),  # negative
        (1, 1, 7, 7, "byes", 1),  # no such delivery
    ]
    cleaned = ingest_extras(spark.createDataFrame(rows, EXTRA_RUNS), deliveries_df(spark))
    assert [tuple(r) for r in cleaned.kept.collect()] == [(1, 1, 1, 1, "wides", 1)]
    assert cleaned.quarantined.count() == 2


def test_rosters_drop_repeats_and_foreign_teams(spark):
    rows = [(1, 10, 2), (1, 10, 2), (1, 11, 3), (1, 12, 4), (99, 13, 2)]
    cleaned = ingest_rosters(spark.createDataFrame(rows, PLAYER_MATCH), matches_df(spark))
    assert sorted(tuple(r) for r in cleaned.kept.collect()) == [(1, 10, 2), (1, 11, 3)]
    assert cleaned.quarantined.count() == 2


def test_a_column_of_another_type_fails_the_load(spark, scratch):
    # kind_out stored as an integer code instead of text.
    spark.createDataFrame([Row(match_id=1, innings_no=1, over_id=1, ball_id=1, player_out=3, kind_out=2)]).write.parquet(
        f"{scratch}/wicket_taken.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="kind_out"):
        read_table(spark, scratch, "wicket_taken")


def test_column_names_in_other_case_still_load(spark, scratch):
    spark.createDataFrame([(1, "North")], "City_ID long, CITY_NAME string").write.parquet(f"{scratch}/city.parquet")
    assert [tuple(r) for r in read_table(spark, scratch, "city").collect()] == [(1, "North")]


def test_dismissals_are_known_by_any_ball_number_and_never_broadcast(spark, scratch):
    balls = [(1, 1, 1, ball, 2, 3, 1, 5, 6, 0, T0) for ball in (1, 63, 64, 130, -1)]
    outs = [(1, 1, 1, ball, 5, "bowled") for ball in (1, 2, 63, 64, 65, 128, 130, -1, -65, None)] + [(1, 2, 1, 1, 5, "bowled")]
    spark.createDataFrame(balls, BALL_BY_BALL).write.parquet(f"{scratch}/balls")
    spark.createDataFrame(outs, WICKET_TAKEN).write.parquet(f"{scratch}/outs")
    deliveries, wickets = (spark.read.schema(s).parquet(f"{scratch}/{n}") for s, n in ((BALL_BY_BALL, "balls"), (WICKET_TAKEN, "outs")))
    result = ingest_wickets(wickets, deliveries)
    assert sorted((r.innings_no, r.ball_id) for r in result.kept.collect()) == [(1, -1), (1, 1), (1, 63), (1, 64), (1, 130)]
    assert result.quarantined.count() == 6
    plan = result.kept._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" not in plan and "BuildLeft" not in plan


def test_deliveries_are_shuffled_once_and_by_match(spark, scratch):
    balls = [(1, 1, 1, ball, 2, 3, 1, 5, 6, runs, dt.datetime(2020, 1, day)) for ball in (1, 2) for runs, day in ((0, 1), (4, 2))]
    match = [(1, 1, dt.date(2020, 1, 1), 2, 3, None, 2, "bat", 2)]
    result = ingest_deliveries(spark.createDataFrame(balls, BALL_BY_BALL), spark.createDataFrame(match, MATCHES))
    assert sorted((r.ball_id, r.runs_scored) for r in result.kept.collect()) == [(1, 4), (2, 4)]
    shuffles = [line for line in result.kept._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and all("hashpartitioning(match_id" in line and "innings_no" not in line for line in shuffles)


def test_an_innings_is_few_rows_to_look_deliveries_up_in(spark):
    innings = spark.createDataFrame([(1, 1, over, ball) for over in range(1, 21) for ball in range(1, 7)], "match_id long, innings_no int, over_id int, ball_id int")
    assert recorded_blocks(innings).count() == 3
