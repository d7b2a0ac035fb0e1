"""The home-ground and season-shortfall reports against plain-Python versions of the same rules."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest

from crease.operators import insights
from crease.sources.league import read_table
from tests.test_match_course import match, small_league, table

TEAM = 2


def exact_ratio(num, den):
    """num / den rounded half away from zero to 2 decimals; None on a missing value or zero denominator."""
    if num is None or den is None or den <= 0:
        return None
    q = Fraction(num, den)
    # Exact decimal quotient to ample places, then rounded half away from zero.
    exact = Decimal(q.numerator) / Decimal(q.denominator)
    return float(exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def rows_of(df):
    return [r.asDict() for r in df.collect()]


def test_home_ground_advantage_by_hand(sample_root, clean_samples):
    lg = clean_samples(sample_root)
    matches = [m for m in rows_of(lg.matches) if TEAM in (m["team_1"], m["team_2"])]
    played = defaultdict(int)
    for m in matches:
        if m["venue_id"] is not None:
            played[m["venue_id"]] += 1
    home = min(played, key=lambda v: (-played[v], v))
    venue = {v["venue_id"]: v for v in rows_of(lg.venue)}
    city = {c["city_id"]: c["city_name"] for c in rows_of(lg.city)}
    team_name = {t["team_id"]: t["team_name"] for t in rows_of(lg.team)}[TEAM]
    expected = []
    grounds = {home: "home", None: "unknown"}
    for ground in ["home", "away", "unknown"]:
        mine = [m for m in matches if grounds.get(m["venue_id"], "away") == ground]
        if not mine:
            continue
        wins = sum(m["match_winner"] == TEAM for m in mine)
        losses = sum(m["match_winner"] is not None and m["match_winner"] != TEAM for m in mine)
        no_result = sum(m["match_winner"] is None for m in mine)
        expected.append(
            (team_name, ground, venue[home]["venue_name"], city.get(venue[home]["city_id"]),
             len(mine), wins, losses, no_result, exact_ratio(100 * wins, len(mine)))
        )
    assert [tuple(r) for r in insights.home_ground_advantage(lg, TEAM).collect()] == expected


def playoffs_by_hand(matches, stages, season):
    """How far the team got in a season, and who won its final."""
    known = sorted((m["match_date"], m["match_id"], stages[m["match_id"]], m) for m in matches if m["season_id"] == season and m["match_id"] in stages)
    finals = [m for *_, stage, m in known if stage == "final"]
    champion = finals[-1]["match_winner"] if finals else None
    mine = [stage for *_, stage, m in known if stage != "league" and TEAM in (m["team_1"], m["team_2"])]
    return ("champion" if champion == TEAM else "final" if "final" in mine else mine[-1] if mine else "league"), champion


def test_season_shortfall_analysis_by_hand(spark, sample_root, clean_samples):
    lg = clean_samples(sample_root)
    matches = rows_of(lg.matches)
    match_stage = read_table(spark, sample_root, "match_stage")
    stages = {r["match_id"]: r["stage"].strip().lower() for r in rows_of(match_stage)}
    names = {t["team_id"]: t["team_name"] for t in rows_of(lg.team)}
    season_of = {m["match_id"]: m["season_id"] for m in matches}
    wins, played = defaultdict(int), defaultdict(int)
    for m in matches:
        for side in (m["team_1"], m["team_2"]):
            played[(m["season_id"], side)] += 1
            wins[(m["season_id"], side)] += m["match_winner"] == side
    credited = {
        (w["match_id"], w["innings_no"], w["over_id"], w["ball_id"])
        for w in rows_of(lg.wicket_taken)
        if w["kind_out"] is not None and w["kind_out"] != "run out"
    }
    per_season = defaultdict(lambda: defaultdict(list))
    for d in rows_of(lg.ball_by_ball):
        season = season_of.get(d["match_id"])
        if season is None:
            continue
        s = per_season[season]
        credit = int((d["match_id"], d["innings_no"], d["over_id"], d["ball_id"]) in credited)
        bat, bowl = d["team_batting"] == TEAM, d["team_bowling"] == TEAM
        pp, death = 1 <= d["over_id"] <= 6, 16 <= d["over_id"] <= 20
        s["league_runs"].append(d["runs_scored"])
        s["league_wickets"].append(credit)
        s["innings"].append((d["match_id"], d["innings_no"]))
        if pp:
            s["league_pp"].append(d["runs_scored"])
        if death:
            s["league_death"].append(d["runs_scored"])
        if bat:
            s["runs_for"].append(d["runs_scored"])
        if bowl:
            s["runs_against"].append(d["runs_scored"])
            s["wickets_for"].append(credit)
        if bat or bowl:
            s["played_in"].append(d["match_id"])
        if bat and pp:
            s["pp"].append(d["runs_scored"])
        if bowl and death:
            s["death"].append(d["runs_scored"])

    def total(xs):
        return sum(xs) if xs else None

    expected = []
    for season in sorted(per_season):
        if (season, TEAM) not in played:
            continue
        mine = wins[(season, TEAM)]
        rivals = [w for (se, _), w in wins.items() if se == season]
        s = per_season[season]
        n, innings = len(set(s["played_in"])), len(set(s["innings"]))
        reached, champion = playoffs_by_hand(matches, stages, season)
        row = {
            "season_id": season,
            "reached": reached,
            "champion": champion,
            "champion_name": names.get(champion),
            "played": played[(season, TEAM)],
            "wins": mine,
            "finish": 1 + sum(w > mine for w in rivals),
            "leader_wins": max(rivals),
            "wins_behind_leader": max(rivals) - mine,
            "runs_per_match": exact_ratio(total(s["runs_for"]), n),
            "conceded_per_match": exact_ratio(total(s["runs_against"]), n),
            "league_runs_per_innings": exact_ratio(total(s["league_runs"]), innings),
            "wickets_per_match": exact_ratio(total(s["wickets_for"]), n),
            "league_wickets_per_innings": exact_ratio(total(s["league_wickets"]), innings),
            "powerplay_run_rate": exact_ratio(None if not s["pp"] else 6 * sum(s["pp"]), len(s["pp"])),
            "league_powerplay_run_rate": exact_ratio(
                None if not s["league_pp"] else 6 * sum(s["league_pp"]), len(s["league_pp"])
            ),
            "death_over_economy": exact_ratio(None if not s["death"] else 6 * sum(s["death"]), len(s["death"])),
            "league_death_over_economy": exact_ratio(
                None if not s["league_death"] else 6 * sum(s["league_death"]), len(s["league_death"])
            ),
        }

        def worse(a, b, higher_is_worse):
            return a is not None and b is not None and (a > b if higher_is_worse else a < b)

        reasons = [
            name
            for name, flag in [
                ("death bowling", worse(row["death_over_economy"], row["league_death_over_economy"], True)),
                ("powerplay batting", worse(row["powerplay_run_rate"], row["league_powerplay_run_rate"], False)),
                ("run scoring", worse(row["runs_per_match"], row["league_runs_per_innings"], False)),
                ("wicket taking", worse(row["wickets_per_match"], row["league_wickets_per_innings"], False)),
            ]
            if flag
        ]
        stopped = {"league": "missed the playoffs", "final": "lost the final" if champion else "final without result"}
        row["shortfall"] = (
            "won the title"
            if reached == "champion"
            else f"{stopped.get(reached, f'out in the {reached}')}: {', '.join(reasons) or 'close margins'}"
        )
        expected.append(row)
    got = rows_of(insights.season_shortfall_analysis(lg, match_stage, TEAM))
    assert got == expected


@pytest.mark.parametrize(
    "winner, stage, reached, reason",
    [
        (1, "Final ", "final", "lost the final"),
        (None, "final", "final", "final without result"),
        (2, "FINAL", "champion", "won the title"),
        (1, "eliminator", "eliminator", "out in the eliminator"),
        (1, "league", "league", "missed the playoffs"),
    ],
)
def test_titles_come_from_finals(spark, winner, stage, reached, reason):
    """Team 2 tops the table with three wins; a fourth match decides the title."""
    lg = small_league(spark, team=[(1, "A"), (2, "B")], matches=[match(i, 2) for i in (1, 2, 3)] + [match(4, winner)])
    stages = table(spark, "match_stage", [(i, "league") for i in (1, 2, 3)] + [(4, stage)])
    (found,) = insights.season_shortfall_analysis(lg, stages).collect()
    assert (found["finish"], found["reached"]) == (1, reached)
    assert found["shortfall"].split(":")[0] == reason
    assert found["champion"] == (winner if "final" in stage.lower() else None)
