"""Timelines, scorecards, partnerships, projections, strengths and win factors, on small made-up leagues worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.functions import relations
from crease.operators import chases, factors, flat, form, innings, projection, quality, ratings, revisions
from crease.sources.league import League
from crease.sources.schemas import ALL_SCHEMAS, LEAGUE_SCHEMAS

DAY = dt.date(2017, 4, 5)
T0 = dt.datetime(2017, 4, 5, 14, 0)


def table(spark, name, rows):
    return spark.createDataFrame(rows, ALL_SCHEMAS[name])


def small_league(spark, **tables):
    return League(**{name: table(spark, name, tables.get(name, [])) for name in LEAGUE_SCHEMAS})


def match(match_id, winner, season=1, sides=(1, 2), toss=1):
    return (match_id, season, DAY, *sides, 1, toss, "bat", winner)


def ball(match_id, inn, over, no, runs, striker=11, bowler=21, position=1, sides=(1, 2)):
    batting, bowling = sides if inn == 1 else sides[::-1]
    return (match_id, inn, over, no, batting, bowling, position, striker, bowler, runs, T0)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def lg(spark):
    """Match 1: 4+0+1w+6 = 11, chased with 5 and 7.  Match 2 is in no clean match and has a second innings only."""
    return small_league(
        spark,
        player=[(11, "One", None, "Right-hand bat", None), (21, "Two", None, "Right-hand bat", None)],
        matches=[match(1, 2)],
        ball_by_ball=[
            ball(1, 1, 2, 1, 6, striker=12),
            ball(1, 1, 1, 1, 4),
            ball(1, 1, 1, 2, 0),
            ball(1, 1, 1, 3, 0),
            ball(1, 2, 1, 1, 5, striker=21, bowler=11),
            ball(1, 2, 1, 2, 6, striker=22, bowler=11),
            ball(2, 2, 1, 1, 1, striker=21, bowler=11),
        ],
        extra_runs=[(1, 1, 1, 3, "wides", 1), (1, 2, 1, 2, "byes", 1), (1, 1, 9, 9, "byes", 5)],
        wicket_taken=[(1, 1, 1, 2, 12, "run out"), (1, 1, 1, 3, 11, "caught"), (1, 2, 1, 1, 22, None), (1, 1, 9, 9, 11, "bowled")],
    )


@pytest.fixture(scope="module")
def ends(spark):
    """Player 12 is at the other end at first; once given twice, once as the striker, once not at all, once for no delivery."""
    return table(spark, "non_strikers", [(1, 1, 1, 1, 12), (1, 1, 1, 1, 12), (1, 1, 1, 2, 12), (1, 1, 2, 1, 11), (1, 2, 1, 1, 21), (1, 2, 1, 2, None), (1, 1, 8, 8, 99)])


def test_match_timeline(lg):
    assert rows(innings.match_timeline(lg)) == [
        (1, 1, 1, 1, 1, 4, 4, 0, None),
        (1, 1, 1, 1, 2, 0, 4, 1, None),
        (1, 1, 1, 1, 3, 1, 5, 2, None),
        (1, 1, 1, 2, 1, 6, 11, 2, None),
        (1, 1, 2, 1, 1, 5, 5, 1, 7),
        (1, 1, 2, 1, 2, 7, 12, 1, 0),
        (None, 2, 2, 1, 1, 1, 1, 0, None),
    ]


def test_partnerships(lg, ends):
    assert rows(innings.partnership_runs(lg, ends)) == [
        (1, 1, 11, 12, 3, 10, 0, 10),
        (1, 1, 11, None, 1, 0, 1, 1),
        (1, 2, 21, None, 1, 5, 0, 5),
        (1, 2, 22, None, 1, 6, 1, 7),
        (2, 2, 21, None, 1, 1, 0, 1),
    ]


def test_scorecards_are_both_written(spark, lg, ends, scratch):
    innings.write_scorecards(lg, ends, f"{scratch}/cards")
    assert rows(spark.read.parquet(f"{scratch}/cards/batting")) == [
        (1, 1, 11, "One", 4, 3, 1, 0, True, "caught", 21),
        (1, 1, 12, None, 6, 1, 0, 1, True, "run out", None),
        (1, 2, 21, "Two", 5, 1, 0, 0, False, None, None),
        (1, 2, 22, None, 6, 1, 0, 1, True, None, None),
        (2, 2, 21, "Two", 1, 1, 0, 0, False, None, None),
    ]
    assert rows(spark.read.parquet(f"{scratch}/cards/bowling")) == [(1, 1, 21, 4, 10, 1), (1, 2, 11, 2, 11, 0), (2, 2, 11, 1, 1, 0)]


def test_events_are_brought_together_in_one_shuffle(lg, ends):
    plan = innings.partnership_runs(lg, ends)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_win_factors(spark):
    # Match 1: level in the powerplay (1 run in 2 balls, 2 in 4), death overs bowled by one side only.  Match 2 has no delivery.
    lg = small_league(
        spark,
        matches=[match(1, 2), match(2, 1), match(3, None)],
        ball_by_ball=[
            *[ball(1, 1, 1, i, int(i == 1), position=None) for i in (1, 2)],
            ball(1, 1, 16, 1, 3, position=4),
            *[ball(1, 2, 1, i, int(i < 3)) for i in (1, 2, 3, 4)],
            ball(3, 1, 1, 1, 6),
        ],
        wicket_taken=[(1, 1, 1, 2, 11, "bowled"), (1, 2, 1, 1, 11, "run out"), (1, 2, 1, 2, 11, None)],
    )
    assert rows(factors.win_factors(lg)) == sorted(
        [
            ("toss", 2, 1, 0, 50.0),
            ("batted_first", 1, 0, 1, 0.0),
            ("powerplay", 0, 0, 2, None),
            ("death_overs", 0, 0, 2, None),
            ("top_order", 1, 1, 1, 100.0),
            ("wickets", 1, 1, 1, 100.0),
        ],
        key=repr,
    )
    assert [r[1:] for r in rows(factors.win_factors(small_league(spark)))] == [(0, 0, 0, None)] * 6


def strengths(lg):
    return {r["team_id"]: r["strength"] for r in ratings.team_strength(lg).collect()}


def test_team_strength_solves_its_equations(spark):
    chance = random.Random(1)
    # Two groups of teams that meet only through team 1; team 9 lost its only match.
    pairs = [chance.choice([(1, 2), (2, 3), (3, 4), (1, 5), (5, 6), (6, 7), (7, 5), (3, 2)]) for _ in range(200)] + [(9, 4)]
    games = [(*sides, chance.choice([min(sides), min(sides), max(sides)]) if 9 not in sides else 4) for sides in pairs]
    lg = small_league(spark, matches=[match(i, w, sides=(a, b)) for i, (a, b, w) in enumerate(games)] + [match(999, None, sides=(10, 11))])
    found = strengths(lg)
    assert set(found) == {1, 2, 3, 4, 5, 6, 7, 9}
    for team, r in found.items():
        expected = sum(r / (r + found[a + b - team]) for a, b, _ in games if team in (a, b))
        won = sum(w == team for *_, w in games)
        assert abs(won - expected - math.log(r)) < 1e-3

    # Had every loser won, or had the sides been named the other way round:
    lost = lg.with_tables(matches=lg.matches.withColumn("match_winner", F.col("team_1") + F.col("team_2") - F.col("match_winner")))
    named = lg.with_tables(matches=lg.matches.withColumns({"team_1": F.col("team_2"), "team_2": F.col("team_1")}))
    assert {t: pytest.approx(1 / r, rel=2e-3) for t, r in found.items()} == strengths(lost)
    assert {t: pytest.approx(r, rel=2e-3) for t, r in found.items()} == strengths(named)


def test_one_win_each_is_strength_one(spark):
    lg = small_league(spark, team=[(1, "A")], matches=[match(1, 1), match(2, 2)])
    assert [(r[0], r[1], r[2], r[3], pytest.approx(r[4], rel=1e-3)) for r in rows(ratings.team_strength(lg))] == [(1, "A", 2, 1, 1.0), (2, None, 2, 1, 1.0)]
    assert ratings.team_strength(small_league(spark)).isEmpty()


def made_up_innings(chance, match_id, season):
    """20 overs of two balls; a side that scores early goes on to score."""
    pace = chance.choice([1, 3, 5])
    return [ball(match_id, inn, over, no, chance.randint(0, pace)) for inn in (1, 2) for over in range(1, 21) for no in (1, 2)]


def test_projection_beats_simple_forecasts_and_sees_no_later_delivery(spark):
    chance = random.Random(2)
    seasons = {i: 1 + i // 40 for i in range(120)}
    lg = small_league(
        spark,
        matches=[match(i, 1, season=s) for i, s in seasons.items()],
        ball_by_ball=[b for i, s in seasons.items() for b in made_up_innings(chance, i, s)],
        wicket_taken=[(i, 1, over, 1, 11, "bowled") for i in seasons for over in (3, 12)],
    )
    found = projection.innings_projection(lg).collect()
    assert len(found) == 80 and all(r["projected_runs"] >= r["runs_so_far"] for r in found)
    earlier = lg.ball_by_ball.where("match_id < 80").agg(F.sum("runs_scored") / 160).first()[0]
    error = sum(abs(r["projected_runs"] - r["actual_runs"]) for r in found)
    assert error < sum(abs(20 * r["runs_so_far"] / 6 - r["actual_runs"]) for r in found)
    assert error < sum(abs(earlier - r["actual_runs"]) for r in found)

    # A first innings of the latest season loses all that came after its sixth over.
    cut = "not (match_id >= 80 and innings_no = 1 and over_id > 6)"
    shorter = lg.with_tables(ball_by_ball=lg.ball_by_ball.where(cut), wicket_taken=lg.wicket_taken.where(cut), matches=lg.matches.withColumn("match_winner", F.lit(2)))
    first = {r["match_id"]: r["projected_runs"] for r in found if r["innings_no"] == 1}
    assert first == {r["match_id"]: r["projected_runs"] for r in projection.innings_projection(shorter).collect() if r["innings_no"] == 1}
    cut = "not (match_id >= 80 and innings_no = 2 and over_id > 6)"
    shorter = lg.with_tables(ball_by_ball=lg.ball_by_ball.where(cut), wicket_taken=lg.wicket_taken.where(cut))
    assert sorted((r["match_id"], r["innings_no"], r["projected_runs"]) for r in found) == sorted(
        (r["match_id"], r["innings_no"], r["projected_runs"]) for r in projection.innings_projection(shorter).collect()
    )


def test_no_projection_without_an_earlier_season(spark):
    lg = small_league(spark, matches=[match(1, 1)], ball_by_ball=[ball(1, 1, 1, 1, 4), ball(1, 1, 7, 1, 2), ball(1, 2, 7, 1, 1)])
    assert rows(projection.innings_projection(lg)) == [(1, 1, 4, None, 6)]


def test_form_goes_on_over_seasons_and_idle_matches(spark):
    # Player 11 scores 4, 0 (idle) and 6 in matches 1 to 3; match 4 has no delivery, and match 5 is in no clean match.
    lg = small_league(
        spark,
        matches=[match(1, 1), match(2, 1), match(3, 1, season=2), match(4, None)],
        player_match=[(i, 11, 1) for i in (1, 2, 3, 4, 5)],
        ball_by_ball=[ball(1, 1, 1, 1, 4), ball(2, 1, 1, 1, 3, striker=12), ball(3, 1, 1, 1, 6), ball(3, 2, 1, 1, 1, striker=21, bowler=11), ball(5, 1, 1, 1, 2)],
        wicket_taken=[(3, 2, 1, 1, 21, "bowled")],
    )
    assert [r[:2] + r[3:] for r in rows(form.player_form(lg, last=2))] == [
        (11, 1, 1, 4, 0, 1, 4, 0),
        (11, 2, 2, 4, 0, 2, 4, 0),
        (11, 3, 2, 6, 1, 3, 10, 1),
    ]


def test_half_of_the_runs_is_exact(spark):
    # 5 runs: 2, 2 and 1, so two batters are needed; nobody took a wicket.
    lg = small_league(spark, matches=[match(1, 1)], ball_by_ball=[ball(1, 1, 1, i, r, striker=10 + i) for i, r in ((1, 2), (2, 2), (3, 1))])
    assert rows(form.key_contributors(lg)) == [(1, 1, 5, 3, 2, 0, 0, 0), (1, 2, 0, 0, 0, 0, 1, 0)]


def test_corrections_after_match_day(spark):
    """A run added two days later, taken back on the fifth day while another delivery gains it, and an equal correction after that."""
    days = [T0 + dt.timedelta(days=i) for i in range(8)]

    def at(no, runs, day):
        return (*ball(1, 1, 1, no, runs)[:-1], days[day])

    bbb = table(spark, "ball_by_ball", [at(1, 4, 0), at(1, 4, 0), at(2, 0, 0), at(1, 5, 2), at(1, 4, 5), at(2, 1, 5), at(2, 1, 7), at(3, -1, 6)])
    matches = table(spark, "matches", [match(1, 1)])
    history = revisions.delivery_history(bbb, matches)
    assert sorted((r["ball_id"], r["runs_scored"], r["valid_from"], r["valid_to"] or days[7]) for r in history.collect()) == [
        (1, 4, days[0], days[2]),
        (1, 4, days[5], days[7]),
        (1, 5, days[2], days[5]),
        (2, 0, days[0], days[5]),
        (2, 1, days[5], days[7]),
        (2, 1, days[7], days[7]),
    ]
    assert rows(revisions.score_revisions(history, matches)) == [(1, 1, 4, 2, 5, 2, days[2])]


def test_flat_deliveries_refresh_one_season(spark, scratch):
    """Match 2 of season 2 is corrected and match 3 leaves that season; season 1 changes as well, but isn't refreshed."""
    lg = small_league(
        spark,
        player=[(11, "One", None, "Right-hand bat", 7)],
        bowling_style=[(7, "Legbreak")],
        matches=[match(1, 1), match(2, 1, season=2), match(3, 1, season=2)],
        ball_by_ball=[ball(i, 1, 1, 1, 4, bowler=11) for i in (1, 2, 3, 4)],
        wicket_taken=[(2, 1, 1, 1, None, None)],
    )
    nobody = table(spark, "non_strikers", [])
    flat.write_flat(flat.flat_deliveries(lg, nobody), f"{scratch}/flat")
    shown = "match_id", "season_id", "runs_scored", "striker_name", "bowling_style", "is_wicket", "extra_runs"
    before = [(1, 1, 4, "One", "Legbreak", False, 0), (2, 2, 4, "One", "Legbreak", True, 0), (3, 2, 4, "One", "Legbreak", False, 0), (4, None, 4, "One", "Legbreak", False, 0)]
    assert rows(flat.read_flat(spark, f"{scratch}/flat").select(*shown)) == before

    corrected = lg.with_tables(ball_by_ball=lg.ball_by_ball.withColumn("runs_scored", F.lit(6)), matches=lg.matches.where("match_id < 3"))
    flat.write_flat(flat.flat_deliveries(corrected, nobody, season=2), f"{scratch}/flat", season=2)
    assert rows(flat.read_flat(spark, f"{scratch}/flat").select(*shown)) == [before[0], (2, 2, 6, "One", "Legbreak", True, 0), before[3]]

    # A season without any delivery left is empty afterwards; writing all seasons starts anew.
    flat.write_flat(flat.flat_deliveries(corrected.with_tables(matches=lg.matches.where("match_id = 1")), nobody, season=2), f"{scratch}/flat", season=2)
    assert rows(flat.read_flat(spark, f"{scratch}/flat").select(*shown)) == [before[0], before[3]]
    flat.write_flat(flat.flat_deliveries(lg, nobody), f"{scratch}/flat")
    assert rows(flat.read_flat(spark, f"{scratch}/flat").select(*shown)) == before


def test_scoring_ratings_solve_the_least_squares(spark):
    chance = random.Random(3)
    # Batter 11 also bowls; match 3 has no venue, and match 4 is in no clean match.
    games = [match(1, 1), match(2, 1)[:5] + (2,) + match(2, 1)[6:], match(3, 1)[:5] + (None,) + match(3, 1)[6:]]
    balls = [ball(m, 1, o, b, chance.choice([0, 1, 4]) + (m == 2), striker=chance.choice([11, 12, 13]), bowler=chance.choice([11, 21])) for m in (1, 2, 3, 4) for o in range(1, 11) for b in range(1, 7)]
    lg = small_league(spark, player=[(11, "One", None, "Right-hand bat", None)], venue=[(2, "Ground", None)], matches=games, ball_by_ball=balls)
    found = {(r["role"], r["id"]): r for r in ratings.scoring_ratings(lg, penalty=5).collect()}

    venue = {g[0]: g[5] for g in games}
    keys = [[("batter", b[7]), ("bowler", b[8]), ("venue", venue.get(b[0]))] for b in balls]
    ids = sorted({k for three in keys for k in three if k[1] is not None})
    there = np.array([[float(i in three) for i in ids] for three in keys])
    runs = np.array([b[9] for b in balls])
    effects = np.linalg.solve(there.T @ there + 5 * np.eye(len(ids)), there.T @ (runs - runs.mean()))
    assert set(found) == set(ids)
    for i, effect, seen in zip(ids, effects, there.T):
        assert found[i]["adjusted_runs"] == pytest.approx(runs.mean() + effect, rel=1e-3)
        assert (found[i]["deliveries"], found[i]["raw_runs"]) == (seen.sum(), pytest.approx(runs[seen > 0].mean()))
    assert (found["batter", 11]["name"], found["bowler", 11]["name"], found["venue", 2]["name"], found["venue", 1]["name"]) == ("One", "One", "Ground", None)
    assert ratings.scoring_ratings(small_league(spark)).isEmpty()


def test_chances_beat_the_share_of_successes_and_see_no_later_delivery(spark):
    chance = random.Random(4)
    season = {i: 1 + i // 60 for i in range(120)}
    lg = small_league(
        spark,
        matches=[match(i, 1, season=s) for i, s in season.items()],
        ball_by_ball=[b for i, s in season.items() for b in made_up_innings(chance, i, s)],
        wicket_taken=[(i, 2, over, 1, 11, "bowled") for i in season for over in (3, 12)],
    )
    found = chases.chase_chances(lg).collect()
    assert len(found) == 60 * 20 and {r["match_id"] for r in found} == set(range(60, 120))
    assert all(0 <= r["chance"] <= 1 and (r["runs_needed"] > 0 or r["chance"] == 1) for r in found)
    earlier = chases.chase_states(lg).where("season_id = 1 and over_id = 1").agg(F.avg(F.col("succeeded").cast("int"))).first()[0]
    open_ = [r for r in found if r["runs_needed"]]
    assert sum((r["chance"] - r["succeeded"]) ** 2 for r in open_) < 0.9 * sum((earlier - r["succeeded"]) ** 2 for r in open_)

    cut = "not (match_id >= 60 and innings_no = 2 and over_id > 8)"
    shorter = lg.with_tables(ball_by_ball=lg.ball_by_ball.where(cut), wicket_taken=lg.wicket_taken.where(cut), matches=lg.matches.withColumn("match_winner", F.lit(2)))
    until = {(r["match_id"], r["over_id"]): r["chance"] for r in found if r["over_id"] <= 8}
    assert until == {(r["match_id"], r["over_id"]): pytest.approx(r["chance"]) for r in chases.chase_chances(shorter).collect()}


def test_chances_without_earlier_chases(spark):
    first = [ball(1, 1, 1, 1, 4), ball(1, 2, 1, 1, 1), ball(1, 2, 2, 1, 4)]
    lg = small_league(spark, matches=[match(1, 1), match(2, 1, season=2)], ball_by_ball=[*first, ball(2, 2, 1, 1, 1)])
    assert rows(chases.chase_chances(lg)) == [(1, 1, 4, None, True), (1, 2, 0, 1.0, True)]
    assert chases.chase_chances(small_league(spark)).isEmpty()


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("hashpartitioning(")[1] for line in plan.splitlines() if "hashpartitioning(" in line]


def test_timeline_only_counts_dismissals(lg):
    assert "collect_list" not in innings.match_timeline(lg)._jdf.queryExecution().executedPlan().toString()


def test_history_goes_to_its_match_once_and_drops_repeats(spark):
    later = (*ball(1, 1, 1, 1, 4)[:-1], T0 + dt.timedelta(days=1))
    balls, matches = table(spark, "ball_by_ball", [ball(1, 1, 1, 1, 0), ball(1, 1, 1, 1, 0), later, later]), table(spark, "matches", [match(1, 1)])
    history = revisions.delivery_history(balls, matches)
    assert sorted((r.runs_scored, r.valid_to is None) for r in history.collect()) == [(0, False), (4, True)]
    for df in (history, revisions.score_revisions(table(spark, "ball_by_ball", []).selectExpr("*", "recorded_at AS valid_from", "recorded_at AS valid_to"), matches)):
        assert shuffles(df) and all("innings_no" not in keys for keys in shuffles(df))


def test_dismissals_join_their_match(spark):
    outs = [(1, 1, 1, 1, 11, "bowled"), (1, 1, 1, 1, None, None), (1, 2, 1, 1, 12, "caught"), (2, 1, 1, 1, 13, "lbw")]
    lg = small_league(spark, ball_by_ball=[ball(1, 1, 1, 1, 0), ball(1, 1, 1, 2, 1)], wicket_taken=outs)
    found = relations.dismissed(lg)
    assert rows(found.select("ball_id", "player_out", "kind_out")) == [(1, 11, "bowled"), (1, None, None)]
    assert shuffles(found) and all("innings_no" not in keys for keys in shuffles(found))


def test_quality_report_counts_versions_without_grouping_rows(spark):
    first, second = ball(1, 1, 1, 1, 0), ball(1, 1, 1, 1, 4)
    feed = table(spark, "ball_by_ball", [first, first, second, second, second, ball(1, 1, 1, 2, 1), ball(1, 1, 1, 3, 1), ball(1, 1, 1, 3, 1)])
    report = quality.delivery_quality_report(feed, table(spark, "matches", [match(1, 1)]))
    assert rows(report) == [(1, 8, 3, 4, 1, 0)]
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(keys=" in line and "ball_id" in line.split("functions=")[0]]
