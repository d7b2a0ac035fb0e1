"""A seven-delivery league whose figures were worked out by hand, in both modes.

Team 2 (Beta) is the focus team.  Match 3 was abandoned and has no
deliveries; match 1 has a dismissal at over 16, ball 1 in innings 1 only, so
the match-over-ball join credits it to the innings-2 bowler as well.
"""

from __future__ import annotations

import datetime as dt

import pytest

from crease.operators import bowling, league, quality, venues
from crease.sources.league import League
from crease.sources.schemas import LEAGUE_SCHEMAS

T0 = dt.datetime(2013, 4, 5, 14, 0)


@pytest.fixture(scope="module")
def lg(spark):
    rows = {
        "team": [(1, "Alpha"), (2, "Beta")],
        "city": [(1, "North"), (2, "South")],
        "venue": [(1, "Oval", 1), (2, "Park", 2)],
        "bowling_style": [(1, "Pace"), (2, "Spin")],
        "player": [
            (1, "P1", dt.date(1988, 12, 31), "Right-hand bat", None),
            (2, "P2", dt.date(1989, 1, 1), "Right-hand bat", 1),
            (3, "P3", dt.date(1980, 6, 15), "Left-hand bat", 2),
        ],
        "matches": [
            (1, 6, dt.date(2013, 4, 5), 2, 1, 1, 2, "bat", 2),
            (2, 7, dt.date(2014, 4, 20), 1, 2, 1, 2, "field", 1),
            (3, 7, dt.date(2014, 5, 1), 2, 1, 2, 1, "bat", None),
        ],
        "player_match": [(1, 1, 2), (1, 2, 2), (1, 3, 1), (2, 1, 2), (2, 2, 2), (2, 3, 1)],
        "wicket_taken": [
            (1, 1, 16, 1, 2, "caught"),
            (1, 2, 16, 2, 3, "bowled"),
            (2, 2, 1, 1, 3, "run out"),
        ],
        "extra_runs": [(2, 1, 1, 1, "wides", 1)],
        "ball_by_ball": [
            (1, 1, 1, 1, 2, 1, 1, 1, 3, 4, T0),
            (1, 1, 16, 1, 2, 1, 4, 2, 3, 0, T0),
            (1, 2, 16, 1, 1, 2, 1, 3, 2, 6, T0),
            (1, 2, 16, 2, 1, 2, 1, 3, 2, 0, T0),
            (2, 1, 1, 1, 2, 1, 1, 1, 3, 1, T0),
            (2, 1, 1, 2, 2, 1, 4, 2, 3, 2, T0),
            (2, 2, 1, 1, 1, 2, 1, 3, 2, 1, T0),
        ],
    }
    return League(**{n: spark.createDataFrame(rows[n], LEAGUE_SCHEMAS[n]) for n in LEAGUE_SCHEMAS})


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_wicket_averages(lg):
    assert rows(bowling.wicket_averages(lg)) == [(2, "P2", 2.0)]
    assert rows(bowling.wicket_averages(lg, corrected=True)) == [(2, "P2", 0.5)]


def test_venue_record(lg):
    assert rows(venues.venue_record(lg)) == [("Oval", 1, 1), ("Park", 0, 0)]


def test_wickets_by_bowling_style(lg):
    assert rows(bowling.wickets_by_bowling_style(lg)) == [("Pace", 2)]
    assert rows(bowling.wickets_by_bowling_style(lg, corrected=True)) == [("Pace", 1)]


def test_venue_bowler_ranks(lg):
    assert rows(venues.venue_bowler_ranks(lg)) == [(1, "Oval", 2, "P2", 2.0, 1)]
    assert rows(venues.venue_bowler_ranks(lg, corrected=True)) == [(1, "Oval", 2, "P2", 0.5, 1)]


def test_venue_batting(lg):
    assert rows(venues.venue_batting(lg, min_runs=2)) == [("Oval", "P1", 5, 2.5)]


def test_toss_impact(lg):
    assert rows(venues.toss_impact_by_team(lg)) == [("Beta", 2, 1, 50.0), ("Alpha", 1, 0, 0.0)]
    assert rows(venues.toss_impact_by_venue(lg)) == [("Oval", 2, 1, 50.0), ("Park", 1, 0, 0.0)]
    assert rows(venues.toss_decision_by_venue(lg)) == [("Oval", "bat", 1, 1, 100.0), ("Oval", "field", 1, 0, 0.0), ("Park", "bat", 1, 0, 0.0)]


def test_city_performance(lg):
    assert rows(venues.city_performance(lg)) == [("North", "Beta", 2.0, 14, 6, 2)]
    assert rows(venues.city_performance(lg, corrected=True)) == [("North", "Beta", 1.75, 4, 1, 2)]


def test_rename_team(lg):
    renamed = quality.rename_team(lg.team, "ALPHA", "Gamma")
    assert rows(renamed) == [(1, "Gamma"), (2, "Beta")]
    # Renaming again changes nothing, and a name that merely contains the old one is untouched.
    assert rows(quality.rename_team(renamed, "ALPHA", "Gamma")) == rows(renamed)
    assert rows(quality.rename_team(lg.team, "Alph", "Gamma")) == rows(lg.team)


def test_player_phase_figures(lg):
    # Over 1 is the powerplay and over 16 the death; the run out credits nobody.
    assert rows(league.player_phase_figures(lg)) == [
        (6, 2, "P2", "death", 1, 0, 0.0, 2, 6, 1, 18.0),
        (6, 3, "P3", "death", 2, 6, 300.0, 1, 0, 1, 0.0),
        (6, 1, "P1", "powerplay", 1, 4, 400.0, 0, 0, 0, None),
        (6, 3, "P3", "powerplay", 0, 0, None, 1, 4, 0, 24.0),
        (7, 1, "P1", "powerplay", 1, 1, 100.0, 0, 0, 0, None),
        (7, 2, "P2", "powerplay", 1, 2, 200.0, 1, 1, 0, 6.0),
        (7, 3, "P3", "powerplay", 1, 1, 100.0, 2, 3, 0, 9.0),
    ]


def with_rows(spark, lg, **tables):
    return lg.with_tables(**{n: spark.createDataFrame(r, LEAGUE_SCHEMAS[n]) for n, r in tables.items()})


def test_batter_bowler_matchups(lg):
    assert sorted(rows(league.batter_bowler_matchups(lg))) == [
        (1, 3, "P1", "P3", 2, 5, 0, 250.0),
        (2, 3, "P2", "P3", 2, 2, 1, 100.0),
        (3, 2, "P3", "P2", 3, 7, 1, 233.33),
    ]
