"""Every analysis against its reference SQL, run by DuckDB over the same raw tables.

The reference SQL states each result directly over the raw tables (cleaning
included), with plain joins where the Spark code rewrites them (per-match
pre-aggregation, exploded roles, histogram ranks), so a rewrite that changes
a figure shows up here.  Both the small sample league and the league with
odd rows (NULLs, repeats, repeated keys) are checked.
"""

from __future__ import annotations

import pytest

from crease.operators import  flat, innings, league, quality, revisions
from crease.plans import clean_sql
from crease.plans.ingest import clean_feeds
from crease.sources.league import read_league, read_table
from tests.conftest import duckdb_over, normalised


def _compare(df, con, sql):
    result = con.execute(sql)
    assert df.columns == [d[0] for d in result.description]
    assert normalised(df.collect()) == normalised(result.fetchall())


def test_partnerships_and_scorecards(spark, clean_samples, sample_root):
    lg, con = clean_samples(sample_root), duckdb_over(sample_root)
    ends = read_table(spark, sample_root, "non_strikers")
    _compare(innings.partnership_runs(lg, ends), con, innings.PARTNERSHIP_RUNS_SQL)
    _compare(innings.batting_cards(innings.deliveries_with_events(lg, ends), lg.player), con, innings.BATTING_CARDS_SQL)


def test_flat_deliveries(spark, clean_samples, sample_root):
    found = flat.flat_deliveries(clean_samples(sample_root), read_table(spark, sample_root, "non_strikers"))
    _compare(found, duckdb_over(sample_root), flat.FLAT_DELIVERIES_SQL)


def test_score_revisions(spark, sample_root):
    bbb, matches = (read_table(spark, sample_root, name) for name in ("ball_by_ball", "matches"))
    found = revisions.score_revisions(revisions.delivery_history(bbb, matches), matches)
    _compare(found, duckdb_over(sample_root), revisions.SCORE_REVISIONS_SQL)


@pytest.mark.parametrize(
    "table, sql",
    [
        ("matches", clean_sql.INGEST_MATCHES_SQL),
        ("player_match", clean_sql.INGEST_ROSTERS_SQL),
        ("ball_by_ball", clean_sql.INGEST_DELIVERIES_SQL),
        ("wicket_taken", clean_sql.INGEST_WICKETS_SQL),
        ("extra_runs", clean_sql.INGEST_EXTRAS_SQL),
    ],
)
def test_cleaning(spark, sample_root, table, sql):
    cleaned = clean_feeds(read_league(spark, sample_root))[table]
    _compare(cleaned.kept, duckdb_over(sample_root), sql)


def test_profiles_and_feed_quality(spark, sample_root):
    con = duckdb_over(sample_root)
    _compare(quality.column_profile(read_table(spark, sample_root, "ball_by_ball")), con, quality.COLUMN_PROFILE_SQL)
    _compare(quality.league_profile(read_league(spark, sample_root)), con, quality.LEAGUE_PROFILE_SQL)
    bbb = read_table(spark, sample_root, "ball_by_ball")
    matches = read_table(spark, sample_root, "matches")
    _compare(quality.delivery_quality_report(bbb, matches), con, quality.DELIVERY_QUALITY_REPORT_SQL)
