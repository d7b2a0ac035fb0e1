"""League-wide tables: standings, head-to-head, leaderboards, trends and careers.

These run over every team at once.  Per-season ranks are computed from a
histogram of the ranked value (how many players reached each total), which
stays small however many players there are, instead of sorting a whole
season's players in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.ratios import ratio, sql_ratio
from crease.functions.relations import (
    NOT_BOWLER_KINDS,
    balls_and_wickets,
    credited_league_wide,
    credits_bowler,
    dismissed,
)
from crease.operators.seasons import status_against_previous
from crease.plans.clean_sql import with_clean
from crease.sources.league import League


def _both_sides(matches: DataFrame) -> DataFrame:
    """One row per match and side: (match columns..., team_id)."""
    return matches.select("*", F.explode(F.array("team_1", "team_2")).alias("team_id"))


def _results(team: Column) -> list[Column]:
    winner = F.col("match_winner")
    return [
        F.count_if(winner == team).alias("won"),
        F.count_if(winner.isNotNull() & (winner != team)).alias("lost"),
        F.count_if(winner.isNull()).alias("no_result"),
    ]


def season_standings(lg: League) -> DataFrame:
    """League table per season: matches, wins, losses, no-results and win percentage per team."""
    per_team = _both_sides(lg.matches).groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"), *_results(F.col("team_id"))
    )
    return (
        per_team.join(lg.team.select("team_id", "team_name"), "team_id", "left")
        .select(
            "season_id",
            "team_id",
            "team_name",
            "played",
            "won",
            "lost",
            "no_result",
            ratio(F.col("won") * 100, F.col("played")).alias("win_percentage"),
        )
        .orderBy("season_id", F.col("win_percentage").desc_nulls_last(), "team_id")
    )


def venue_record_all_teams(lg: League) -> DataFrame:
    """Every team's wins, losses and no-results at every venue id."""
    per_pair = (
        _both_sides(lg.matches.where(F.col("venue_id").isNotNull()))
        .groupBy("team_id", "venue_id")
        .agg(*_results(F.col("team_id")))
    )
    venues = F.broadcast(lg.venue.select("venue_id", "venue_name"))
    return (
        per_pair.join(venues, "venue_id", "left")
        .select(
            "team_id",
            "venue_id",
            "venue_name",
            F.col("won").alias("matches_won"),
            F.col("lost").alias("matches_lost"),
            "no_result",
        )
        .orderBy("team_id", "venue_id")
    )


def batter_bowler_matchups(lg: League) -> DataFrame:
    """Every batter's record against every bowler faced, over all seasons.

    A dismissal counts if it is the striker's on that delivery and credited to
    the bowler (its kind is known and no run out).  Only deliveries of clean
    matches count, as in the leaderboards.
    """
    pair = ["striker", "bowler"]
    counts = credits_bowler(F.col("kind_out")) & (F.col("player_out") == F.col("striker"))
    records = (
        balls_and_wickets(lg, counts)
        .join(lg.matches.select("match_id"), "match_id", "left_semi")
        .groupBy(*pair)
        .agg(
            F.count("runs_scored").alias("balls"),
            F.sum("runs_scored").cast("long").alias("runs"),
            F.sum("wicket").cast("long").alias("dismissals"),
        )
    )

    def names(role: str) -> DataFrame:
        return lg.player.select(F.col("player_id").alias(role), F.col("player_name").alias(f"{role}_name"))

    return (
        records.join(names("striker"), "striker", "left")
        .join(names("bowler"), "bowler", "left")
        .select(
            *pair,
            "striker_name",
            "bowler_name",
            "balls",
            "runs",
            "dismissals",
            ratio(F.col("runs") * 100, F.col("balls")).alias("strike_rate"),
        )
    )


def head_to_head(lg: League) -> DataFrame:
    """Every pair of teams that met (lower id first): meetings, wins of each, no-results."""
    a = F.least("team_1", "team_2")
    b = F.greatest("team_1", "team_2")
    return (
        lg.matches.select(a.alias("team_a"), b.alias("team_b"), "match_winner")
        .groupBy("team_a", "team_b")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(F.col("match_winner") == F.col("team_a")).alias("wins_a"),
            F.count_if(F.col("match_winner") == F.col("team_b")).alias("wins_b"),
            F.count_if(F.col("match_winner").isNull()).alias("no_result"),
        )
        .orderBy("team_a", "team_b")
    )


def toss_decision_impact(lg: League) -> DataFrame:
    """Per toss decision (bat or field): matches and the share the toss winner won."""
    return (
        lg.matches.groupBy(F.lower(F.trim("toss_decision")).alias("toss_decision"))
        .agg(
            F.count(F.lit(1)).alias("total_matches"),
            F.count_if(F.col("match_winner") == F.col("toss_winner")).alias("toss_winner_won"),
        )
        .withColumn(
            "toss_win_percentage", ratio(F.col("toss_winner_won") * 100, F.col("total_matches"))
        )
        .orderBy("toss_decision")
    )


def rank_within(df: DataFrame, group: str, value: str, alias: str) -> DataFrame:
    """Add `alias`: the rank of `value` within `group`, highest 1, ties shared, gaps after ties.

    rank = 1 + number of rows of the group with a strictly higher value.  The
    counts come from a histogram of (group, value), which has a row for each
    distinct value, not for each row of `df`.  `df` is read twice, so an
    aggregate of many rows is best stored first.
    """
    histogram = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_at_value"))
    higher_first = Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        group,
        value,
        (F.lit(1) + F.coalesce(F.sum("_at_value").over(higher_first), F.lit(0)))
        .cast("int")
        .alias(alias),
    )
    return df.join(ranks, [group, value])


def season_batting(lg: League) -> DataFrame:
    """Per season and batter: runs, balls faced and matches."""
    return (
        lg.ball_by_ball.join(lg.matches.select("match_id", "season_id"), "match_id")
        .groupBy("season_id", F.col("striker").alias("player_id"))
        .agg(
            F.sum("runs_scored").cast("long").alias("runs"),
            F.count(F.lit(1)).alias("balls"),
            F.count_distinct("match_id").alias("matches"),
        )
    )


def batting_leaderboard(lg: League, per_batter: DataFrame | None = None) -> DataFrame:
    """Per season and batter: runs, balls faced, matches, strike rate and run rank.

    `per_batter` is the result of `season_batting` where it is already stored.
    """
    return (
        rank_within(season_batting(lg) if per_batter is None else per_batter, "season_id", "runs", "runs_rank")
        .join(lg.player.select("player_id", "player_name"), "player_id", "left")
        .select(
            "season_id",
            "player_id",
            "player_name",
            "runs",
            "balls",
            "matches",
            ratio(F.col("runs") * 100, F.col("balls")).alias("strike_rate"),
            "runs_rank",
        )
        .orderBy("season_id", "runs_rank", "player_id")
    )


def season_bowling(lg: League) -> DataFrame:
    """Per season and bowler: deliveries, runs conceded and credited wickets.

    Run outs, retired hurt, obstructing the field and unknown kinds credit no
    bowler.
    """
    return (
        balls_and_wickets(lg, credited_league_wide(F.col("kind_out")))
        .join(lg.matches.select("match_id", "season_id"), "match_id")
        .groupBy("season_id", F.col("bowler").alias("player_id"))
        .agg(
            F.count("runs_scored").alias("deliveries"),
            F.sum("runs_scored").cast("long").alias("runs_conceded"),
            F.sum("wicket").cast("long").alias("wickets"),
        )
    )


def bowling_leaderboard(lg: League, per_bowler: DataFrame | None = None) -> DataFrame:
    """Per season and bowler: deliveries, runs conceded, credited wickets, economy, wicket rank.

    `per_bowler` is the result of `season_bowling` where it is already stored.
    """
    return (
        rank_within(season_bowling(lg) if per_bowler is None else per_bowler, "season_id", "wickets", "wickets_rank")
        .join(lg.player.select("player_id", "player_name"), "player_id", "left")
        .select(
            "season_id",
            "player_id",
            "player_name",
            "deliveries",
            "runs_conceded",
            "wickets",
            ratio(F.col("runs_conceded") * 6, F.col("deliveries")).alias("economy"),
            "wickets_rank",
        )
        .orderBy("season_id", "wickets_rank", "player_id")
    )


def season_trend_all_teams(lg: League) -> DataFrame:
    """For every team: season runs and credited wickets, labelled against its previous listed season.

    Wickets are credited on the full delivery key (no run outs, no unknown
    kinds); seasons missing either figure are left out.
    """
    played = balls_and_wickets(lg, credits_bowler(F.col("kind_out"))).join(
        lg.matches.select("match_id", "season_id"), "match_id"
    )
    sides = F.array(
        F.struct(
            F.col("team_batting").alias("team_id"),
            F.col("runs_scored").alias("runs"),
            F.lit(None).cast("int").alias("wicket"),
        ),
        F.struct(
            F.col("team_bowling").alias("team_id"),
            F.lit(None).cast("int").alias("runs"),
            F.col("wicket"),
        ),
    )
    per_team = (
        played.select("season_id", F.inline(sides))
        .groupBy("team_id", "season_id")
        .agg(
            F.sum("runs").cast("long").alias("total_runs"),
            F.sum("wicket").cast("long").alias("total_wickets"),
        )
        .where(F.col("total_runs").isNotNull() & (F.col("total_wickets") > 0))
    )
    return per_team.select(
        "team_id",
        "season_id",
        "total_runs",
        "total_wickets",
        status_against_previous(["season_id"], ["team_id"]).alias("performance_status"),
    ).orderBy("team_id", "season_id")


def phase_rates_by_team(lg: League, powerplay: tuple[int, int] = (1, 6), death: tuple[int, int] = (16, 20)) -> DataFrame:
    """Per team and season: powerplay runs and death-over runs conceded, per six deliveries."""
    in_powerplay = F.col("over_id").between(*powerplay)
    in_death = F.col("over_id").between(*death)
    sides = F.array(
        F.struct(
            F.col("team_batting").alias("team_id"),
            F.when(in_powerplay, F.col("runs_scored")).alias("pp_runs"),
            F.lit(None).cast("int").alias("death_runs"),
        ),
        F.struct(
            F.col("team_bowling").alias("team_id"),
            F.lit(None).cast("int").alias("pp_runs"),
            F.when(in_death, F.col("runs_scored")).alias("death_runs"),
        ),
    )
    return (
        lg.ball_by_ball.join(lg.matches.select("match_id", "season_id"), "match_id")
        .select("season_id", F.inline(sides))
        .groupBy("team_id", "season_id")
        .agg(
            ratio(F.sum("pp_runs") * 6, F.count("pp_runs")).alias("powerplay_run_rate"),
            ratio(F.sum("death_runs") * 6, F.count("death_runs")).alias("death_over_economy"),
        )
        .orderBy("team_id", "season_id")
    )


# Phases of an innings by over, inclusive: the powerplay and the death overs.
POWERPLAY_OVERS = (1, 6)
DEATH_OVERS = (16, 20)


def player_phase_figures(
    lg: League, powerplay: tuple[int, int] = POWERPLAY_OVERS, death: tuple[int, int] = DEATH_OVERS
) -> DataFrame:
    """Per season, player and phase (powerplay or death): batting and bowling figures.

    League-wide, to pick specialists for each phase of an innings.  As a
    batter: balls faced, runs off the bat and strike rate (runs per hundred
    balls).  As a bowler: balls bowled, runs off the bat conceded, credited
    wickets (no run outs, retired hurt, obstructing the field or unknown
    kinds) and economy (runs per six balls).  Every delivery row counts as a
    ball.  A player appears in a phase once they faced or bowled a ball in it; a
    rate with no balls is NULL.

    One pass over the phase deliveries: each delivery becomes a batter row
    and a bowler row, and one grouped aggregate (combined map-side, so a
    prolific player's rows never meet in one task) gives every figure.
    Names are joined after aggregating.
    """
    phase = (
        F.when(F.col("over_id").between(*powerplay), F.lit("powerplay"))
        .when(F.col("over_id").between(*death), F.lit("death"))
    )
    roles = F.array(
        F.struct(
            F.col("striker").alias("player_id"),
            F.col("runs_scored").alias("bat_runs"),
            F.lit(None).cast("int").alias("conceded"),
            F.lit(None).cast("int").alias("credit"),
        ),
        F.struct(
            F.col("bowler").alias("player_id"),
            F.lit(None).cast("int").alias("bat_runs"),
            F.col("runs_scored").alias("conceded"),
            F.col("wicket").alias("credit"),
        ),
    )
    figures = (
        balls_and_wickets(lg, credited_league_wide(F.col("kind_out")))
        .where(phase.isNotNull())
        .join(lg.matches.select("match_id", "season_id"), "match_id")
        .select("season_id", phase.alias("phase"), F.inline(roles))
        .groupBy("season_id", "player_id", "phase")
        .agg(
            F.count("bat_runs").alias("balls_faced"),
            F.coalesce(F.sum("bat_runs"), F.lit(0)).cast("long").alias("runs"),
            F.count("conceded").alias("balls_bowled"),
            F.coalesce(F.sum("conceded"), F.lit(0)).cast("long").alias("runs_conceded"),
            F.coalesce(F.sum("credit"), F.lit(0)).cast("long").alias("wickets"),
        )
    )
    return (
        figures.join(lg.player.select("player_id", "player_name"), "player_id", "left")
        .select(
            "season_id",
            "player_id",
            "player_name",
            "phase",
            "balls_faced",
            "runs",
            ratio(F.col("runs") * 100, F.col("balls_faced")).alias("strike_rate"),
            "balls_bowled",
            "runs_conceded",
            "wickets",
            ratio(F.col("runs_conceded") * 6, F.col("balls_bowled")).alias("economy"),
        )
        .orderBy("season_id", "phase", "player_id")
    )


def player_career_summary(lg: League) -> DataFrame:
    """Career line per listed player: matches rostered, runs, balls faced, credited wickets, seasons.

    Each source is reduced to one row per player before the joins.
    """
    rostered = (
        lg.player_match.join(lg.matches.select("match_id", "season_id"), "match_id", "left")
        .groupBy("player_id")
        .agg(
            F.count_distinct("match_id").alias("matches"),
            F.min("season_id").alias("first_season"),
            F.max("season_id").alias("last_season"),
        )
    )
    batting = lg.ball_by_ball.groupBy(F.col("striker").alias("player_id")).agg(
        F.sum("runs_scored").cast("long").alias("runs"), F.count(F.lit(1)).alias("balls_faced")
    )
    bowling = (
        dismissed(lg)
        .where(credited_league_wide(F.col("kind_out")))
        .groupBy(F.col("bowler").alias("player_id"))
        .agg(F.count(F.lit(1)).alias("wickets"))
    )
    zero = F.lit(0).cast("long")
    return (
        lg.player.select("player_id", "player_name")
        .join(rostered, "player_id", "left")
        .join(batting, "player_id", "left")
        .join(bowling, "player_id", "left")
        .select(
            "player_id",
            "player_name",
            F.coalesce("matches", zero).alias("matches"),
            F.coalesce("runs", zero).alias("runs"),
            F.coalesce("balls_faced", zero).alias("balls_faced"),
            F.coalesce("wickets", zero).alias("wickets"),
            "first_season",
            "last_season",
        )
        .orderBy("player_id")
    )


# Reference queries over the clean league, for DuckDB.

SEASON_STANDINGS_SQL = with_clean(f""",
sides AS (
    SELECT season_id, team_1 AS team_id, match_winner FROM clean_matches
    UNION ALL
    SELECT season_id, team_2 AS team_id, match_winner FROM clean_matches
),
per_team AS (
    SELECT season_id, team_id, count(*) AS played,
           count(*) FILTER (WHERE match_winner = team_id) AS won,
           count(*) FILTER (WHERE match_winner IS NULL) AS no_result
    FROM sides GROUP BY season_id, team_id
)
SELECT s.season_id, s.team_id, t.team_name, s.played, s.won,
       s.played - s.won - s.no_result AS lost, s.no_result,
       {sql_ratio("100 * s.won", "s.played")} AS win_percentage
FROM per_team s LEFT JOIN team t ON t.team_id = s.team_id
""")

VENUE_RECORD_ALL_TEAMS_SQL = with_clean(""",
sides AS (
    SELECT venue_id, team_1 AS team_id, match_winner FROM clean_matches WHERE venue_id IS NOT NULL
    UNION ALL
    SELECT venue_id, team_2 AS team_id, match_winner FROM clean_matches WHERE venue_id IS NOT NULL
)
SELECT s.team_id, s.venue_id, v.venue_name,
       count(*) FILTER (WHERE s.match_winner = s.team_id) AS matches_won,
       count(*) FILTER (WHERE s.match_winner <> s.team_id) AS matches_lost,
       count(*) FILTER (WHERE s.match_winner IS NULL) AS no_result
FROM sides s LEFT JOIN venue v ON v.venue_id = s.venue_id
GROUP BY s.team_id, s.venue_id, v.venue_name
""")

HEAD_TO_HEAD_SQL = with_clean("""
SELECT least(team_1, team_2) AS team_a, greatest(team_1, team_2) AS team_b,
       count(*) AS matches,
       count(*) FILTER (WHERE match_winner = least(team_1, team_2)) AS wins_a,
       count(*) FILTER (WHERE match_winner = greatest(team_1, team_2)) AS wins_b,
       count(*) FILTER (WHERE match_winner IS NULL) AS no_result
FROM clean_matches
GROUP BY least(team_1, team_2), greatest(team_1, team_2)
""")

TOSS_DECISION_IMPACT_SQL = with_clean(f"""
SELECT lower(trim(toss_decision)) AS toss_decision, count(*) AS total_matches,
       count(*) FILTER (WHERE match_winner = toss_winner) AS toss_winner_won,
       {sql_ratio("100 * count(*) FILTER (WHERE match_winner = toss_winner)", "count(*)")}
           AS toss_win_percentage
FROM clean_matches GROUP BY lower(trim(toss_decision))
""")

BATTING_LEADERBOARD_SQL = with_clean(f""",
per_batter AS (
    SELECT m.season_id, b.striker AS player_id, CAST(sum(b.runs_scored) AS BIGINT) AS runs,
           count(*) AS balls, count(DISTINCT b.match_id) AS matches
    FROM clean_deliveries b JOIN clean_matches m ON m.match_id = b.match_id
    GROUP BY m.season_id, b.striker
)
SELECT s.season_id, s.player_id, p.player_name, s.runs, s.balls, s.matches,
       {sql_ratio("100 * s.runs", "s.balls")} AS strike_rate,
       CAST(rank() OVER (PARTITION BY s.season_id ORDER BY s.runs DESC) AS INTEGER) AS runs_rank
FROM per_batter s LEFT JOIN player p ON p.player_id = s.player_id
""")

_NOT_BOWLER = ", ".join(f"'{k}'" for k in NOT_BOWLER_KINDS)

BOWLING_LEADERBOARD_SQL = with_clean(f""",
per_bowler AS (
    SELECT m.season_id, b.bowler AS player_id, count(*) AS deliveries,
           CAST(sum(b.runs_scored) AS BIGINT) AS runs_conceded, count(w.match_id) AS wickets
    FROM clean_deliveries b
    JOIN clean_matches m ON m.match_id = b.match_id
    LEFT JOIN clean_wickets w ON w.match_id = b.match_id AND w.innings_no = b.innings_no
        AND w.over_id = b.over_id AND w.ball_id = b.ball_id
        AND w.kind_out NOT IN ({_NOT_BOWLER})
    GROUP BY m.season_id, b.bowler
)
SELECT s.season_id, s.player_id, p.player_name, s.deliveries, s.runs_conceded, s.wickets,
       {sql_ratio("6 * s.runs_conceded", "s.deliveries")} AS economy,
       CAST(rank() OVER (PARTITION BY s.season_id ORDER BY s.wickets DESC) AS INTEGER) AS wickets_rank
FROM per_bowler s LEFT JOIN player p ON p.player_id = s.player_id
""")

SEASON_TREND_ALL_TEAMS_SQL = with_clean(""",
runs AS (
    SELECT b.team_batting AS team_id, m.season_id, CAST(sum(b.runs_scored) AS BIGINT) AS total_runs
    FROM clean_deliveries b JOIN clean_matches m ON m.match_id = b.match_id
    GROUP BY b.team_batting, m.season_id
),
wkts AS (
    SELECT b.team_bowling AS team_id, m.season_id, count(*) AS total_wickets
    FROM clean_deliveries b
    JOIN clean_wickets w ON w.match_id = b.match_id AND w.innings_no = b.innings_no
        AND w.over_id = b.over_id AND w.ball_id = b.ball_id
    JOIN clean_matches m ON m.match_id = b.match_id
    WHERE w.kind_out <> 'run out'
    GROUP BY b.team_bowling, m.season_id
),
both_sides AS (
    SELECT r.team_id, r.season_id, r.total_runs, k.total_wickets,
           lag(r.total_runs) OVER (PARTITION BY r.team_id ORDER BY r.season_id) AS prev_runs,
           lag(k.total_wickets) OVER (PARTITION BY r.team_id ORDER BY r.season_id) AS prev_wickets
    FROM runs r JOIN wkts k ON k.team_id = r.team_id AND k.season_id = r.season_id
)
SELECT team_id, season_id, total_runs, total_wickets,
       CASE WHEN total_runs > prev_runs AND total_wickets > prev_wickets THEN 'Better'
            WHEN total_runs < prev_runs AND total_wickets < prev_wickets THEN 'Worse'
            ELSE 'Mixed' END AS performance_status
FROM both_sides
""")

PHASE_RATES_BY_TEAM_SQL = with_clean(f""",
sides AS (
    SELECT b.team_batting AS team_id, m.season_id,
           CASE WHEN b.over_id BETWEEN 1 AND 6 THEN b.runs_scored END AS pp_runs,
           CAST(NULL AS INTEGER) AS death_runs
    FROM clean_deliveries b JOIN clean_matches m ON m.match_id = b.match_id
    UNION ALL
    SELECT b.team_bowling AS team_id, m.season_id, CAST(NULL AS INTEGER) AS pp_runs,
           CASE WHEN b.over_id BETWEEN 16 AND 20 THEN b.runs_scored END AS death_runs
    FROM clean_deliveries b JOIN clean_matches m ON m.match_id = b.match_id
)
SELECT team_id, season_id,
       {sql_ratio("6 * sum(pp_runs)", "count(pp_runs)")} AS powerplay_run_rate,
       {sql_ratio("6 * sum(death_runs)", "count(death_runs)")} AS death_over_economy
FROM sides GROUP BY team_id, season_id
""")

PLAYER_CAREER_SUMMARY_SQL = with_clean(f""",
rostered AS (
    SELECT r.player_id, count(DISTINCT r.match_id) AS matches,
           min(m.season_id) AS first_season, max(m.season_id) AS last_season
    FROM clean_rosters r JOIN clean_matches m ON m.match_id = r.match_id
    GROUP BY r.player_id
),
bat AS (
    SELECT striker AS player_id, CAST(sum(runs_scored) AS BIGINT) AS runs, count(*) AS balls_faced
    FROM clean_deliveries GROUP BY striker
),
bowl AS (
    SELECT b.bowler AS player_id, count(*) AS wickets
    FROM clean_deliveries b
    JOIN clean_wickets w ON w.match_id = b.match_id AND w.innings_no = b.innings_no
        AND w.over_id = b.over_id AND w.ball_id = b.ball_id
    WHERE w.kind_out NOT IN ({_NOT_BOWLER})
    GROUP BY b.bowler
)
SELECT p.player_id, p.player_name,
       coalesce(r.matches, 0) AS matches, coalesce(b.runs, 0) AS runs,
       coalesce(b.balls_faced, 0) AS balls_faced, coalesce(w.wickets, 0) AS wickets,
       r.first_season, r.last_season
FROM player p
LEFT JOIN rostered r ON r.player_id = p.player_id
LEFT JOIN bat b ON b.player_id = p.player_id
LEFT JOIN bowl w ON w.player_id = p.player_id
""")

PLAYER_PHASE_FIGURES_SQL = with_clean(f""",
phased AS (
    SELECT m.season_id, b.striker, b.bowler, b.runs_scored,
           CASE WHEN b.over_id BETWEEN 1 AND 6 THEN 'powerplay' ELSE 'death' END AS phase,
           CASE WHEN w.match_id IS NULL THEN 0 ELSE 1 END AS credited
    FROM clean_deliveries b
    JOIN clean_matches m ON m.match_id = b.match_id
    LEFT JOIN clean_wickets w ON w.match_id = b.match_id AND w.innings_no = b.innings_no
        AND w.over_id = b.over_id AND w.ball_id = b.ball_id
        AND w.kind_out NOT IN ({_NOT_BOWLER})
    WHERE b.over_id BETWEEN 1 AND 6 OR b.over_id BETWEEN 16 AND 20
),
batting AS (
    SELECT season_id, striker AS player_id, phase, count(*) AS balls_faced,
           CAST(sum(runs_scored) AS BIGINT) AS runs
    FROM phased GROUP BY season_id, striker, phase
),
bowling AS (
    SELECT season_id, bowler AS player_id, phase, count(*) AS balls_bowled,
           CAST(sum(runs_scored) AS BIGINT) AS runs_conceded, CAST(sum(credited) AS BIGINT) AS wickets
    FROM phased GROUP BY season_id, bowler, phase
),
both_roles AS (
    SELECT coalesce(a.season_id, o.season_id) AS season_id,
           coalesce(a.player_id, o.player_id) AS player_id,
           coalesce(a.phase, o.phase) AS phase,
           coalesce(a.balls_faced, 0) AS balls_faced, coalesce(a.runs, 0) AS runs,
           coalesce(o.balls_bowled, 0) AS balls_bowled,
           coalesce(o.runs_conceded, 0) AS runs_conceded, coalesce(o.wickets, 0) AS wickets
    FROM batting a FULL JOIN bowling o
      ON a.season_id = o.season_id AND a.player_id = o.player_id AND a.phase = o.phase
)
SELECT r.season_id, r.player_id, p.player_name, r.phase, r.balls_faced, r.runs,
       {sql_ratio("100 * r.runs", "r.balls_faced")} AS strike_rate,
       r.balls_bowled, r.runs_conceded, r.wickets,
       {sql_ratio("6 * r.runs_conceded", "r.balls_bowled")} AS economy
FROM both_roles r LEFT JOIN player p ON p.player_id = r.player_id
""")
