"""Conditions: venues, cities and the toss.

Venue, city and bowling-style tables are small fixed dimensions (tens of rows
whatever the league size), so they are broadcast; facts are aggregated to one
row per venue or match before any name is attached, which keeps the skew of a
few busy grounds inside map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.ratios import ratio, sql_ratio
from crease.functions.relations import (
    balls_and_wickets,
    batting,
    credited_as_written,
    credits_bowler,
    team_matches,
    with_team_name,
)
from crease.plans.clean_sql import with_clean
from crease.sources.league import League

FOCUS_TEAM = 2


def _venues(lg: League) -> DataFrame:
    return F.broadcast(lg.venue.select("venue_id", "venue_name", "city_id"))


def venue_record(lg: League, team: int = FOCUS_TEAM) -> DataFrame:
    """Wins and losses of the team per venue name (venues sharing a name merge).

    A no-result counts as neither.  The result is meant to be stored as a
    table: see `crease.sources.sinks.write_new_table`.
    """
    won = F.col("match_winner") == F.lit(team)
    lost = F.col("match_winner").isNotNull() & (F.col("match_winner") != F.lit(team))
    per_venue = team_matches(lg, team).groupBy("venue_id").agg(
        F.count_if(won).alias("won"), F.count_if(lost).alias("lost")
    )
    return (
        per_venue.join(_venues(lg), "venue_id")
        .groupBy("venue_name")
        .agg(
            F.sum("won").cast("long").alias("matches_won"),
            F.sum("lost").cast("long").alias("matches_lost"),
        )
        .orderBy("venue_name")
    )


def venue_bowler_ranks(lg: League, team: int = FOCUS_TEAM, corrected: bool = False) -> DataFrame:
    """Bowlers of the team ranked at each venue by credited wickets per match.

    Ranks use the unrounded ratio (ties share a rank, the next rank skips).
    As written, only credited rows (joined on match, over and ball) count,
    matches included; `corrected=True` counts every match bowled at the venue
    and credits on the full delivery key, so wicketless bowlers rank at 0.
    The ranked rows are at most one per venue and squad member.
    """
    venue_of_match = lg.matches.select("match_id", "venue_id")
    if corrected:
        rows = balls_and_wickets(lg, credits_bowler(F.col("kind_out"))).where(F.col("team_bowling") == F.lit(team))
        wickets = F.sum("wicket")
    else:
        rows = credited_as_written(lg, team)
        wickets = F.count(F.lit(1))
    per_bowler = (
        rows.join(venue_of_match, "match_id")
        .groupBy("venue_id", F.col("bowler").alias("player_id"))
        .agg(wickets.cast("long").alias("wickets"), F.count_distinct("match_id").alias("matches"))
    )
    in_venue = Window.partitionBy("venue_id").orderBy(
        (F.col("wickets") / F.col("matches")).desc()
    )
    return (
        per_bowler.join(_venues(lg).drop("city_id"), "venue_id")
        .join(lg.player.select("player_id", F.col("player_name").alias("bowler_name")), "player_id")
        .select(
            "venue_id",
            "venue_name",
            "player_id",
            "bowler_name",
            ratio(F.col("wickets"), F.col("matches")).alias("avg_wickets"),
            F.rank().over(in_venue).alias("venue_rank"),
        )
        .orderBy("venue_id", "venue_rank", "player_id")
    )


def venue_batting(lg: League, team: int = FOCUS_TEAM, min_runs: int = 200) -> DataFrame:
    """Runs and runs per ball per venue name and batter name, above `min_runs` runs.

    Deliveries are summed per venue id and striker first; names (which can
    repeat) are attached and merged afterwards.
    """
    per_striker = (
        batting(lg, team)
        .join(lg.matches.select("match_id", "venue_id"), "match_id")
        .groupBy("venue_id", F.col("striker").alias("player_id"))
        .agg(F.sum("runs_scored").alias("runs"), F.count(F.lit(1)).alias("balls"))
    )
    return (
        per_striker.join(_venues(lg), "venue_id")
        .join(lg.player.select("player_id", "player_name"), "player_id")
        .groupBy("venue_name", "player_name")
        .agg(F.sum("runs").cast("long").alias("total_runs"), F.sum("balls").alias("balls"))
        .where(F.col("total_runs") > F.lit(min_runs))
        .select(
            "venue_name",
            "player_name",
            "total_runs",
            ratio(F.col("total_runs"), F.col("balls")).alias("avg_runs_per_ball"),
        )
        .orderBy(F.col("venue_name").asc(), F.col("avg_runs_per_ball").desc(), "player_name")
    )


def _toss_counts(matches: DataFrame, by: str) -> DataFrame:
    return matches.groupBy(by).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("match_winner") == F.col("toss_winner")).alias("won"),
    )


def toss_impact_by_team(lg: League) -> DataFrame:
    """League-wide, per toss-winning team name: tosses won, matches then won, percentage.

    No-results stay in the total.  The toss decision is not used (see
    `crease.operators.league.toss_decision_impact` for that).
    """
    return (
        _toss_counts(lg.matches, "toss_winner")
        .join(lg.team.select(F.col("team_id").alias("toss_winner"), "team_name"), "toss_winner")
        .groupBy("team_name")
        .agg(F.sum("total").alias("total_matches"), F.sum("won").alias("matches_won_after_toss"))
        .select(
            F.col("team_name").alias("toss_winner"),
            "total_matches",
            "matches_won_after_toss",
            ratio(F.col("matches_won_after_toss") * 100, F.col("total_matches")).alias(
                "toss_impact_percentage"
            ),
        )
        .orderBy(F.col("toss_impact_percentage").desc_nulls_last(), "toss_winner")
    )


def toss_impact_by_venue(lg: League) -> DataFrame:
    """League-wide, per venue name: matches, those the toss winner won, percentage."""
    return (
        _toss_counts(lg.matches, "venue_id")
        .join(_venues(lg), "venue_id")
        .groupBy("venue_name")
        .agg(F.sum("total").alias("total_matches"), F.sum("won").alias("matches_won_after_toss"))
        .select(
            "venue_name",
            "total_matches",
            "matches_won_after_toss",
            ratio(F.col("matches_won_after_toss") * 100, F.col("total_matches")).alias(
                "toss_win_percentage"
            ),
        )
        .orderBy(F.col("toss_win_percentage").desc_nulls_last(), "venue_name")
    )


def toss_decision_by_venue(lg: League) -> DataFrame:
    """League-wide, per venue name and toss decision: matches, those the toss winner won, percentage.

    Shows whether the decision matters only at some venues.  No-results stay in
    the total; matches without a known venue drop out.
    """
    return (
        lg.matches.groupBy("venue_id", F.lower(F.trim("toss_decision")).alias("toss_decision"))
        .agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("match_winner") == F.col("toss_winner")).alias("won"))
        .join(_venues(lg), "venue_id")
        .groupBy("venue_name", "toss_decision")
        .agg(F.sum("total").alias("total_matches"), F.sum("won").alias("matches_won_after_toss"))
        .withColumn("toss_win_percentage", ratio(F.col("matches_won_after_toss") * 100, F.col("total_matches")))
        .orderBy("venue_name", "toss_decision")
    )


def _match_cities(lg: League) -> DataFrame:
    cities = F.broadcast(lg.city.select("city_id", "city_name"))
    return (
        lg.matches.select("match_id", "venue_id")
        .join(_venues(lg), "venue_id")
        .join(cities, "city_id")
        .select("match_id", "city_name")
    )


def city_performance(lg: League, team: int = FOCUS_TEAM, corrected: bool = False) -> DataFrame:
    """Per city: runs per ball, balls, dismissals and matches around the team's games.

    As written, each of the team's roster entries is paired with every
    delivery of its match (both sides batting), so every delivery counts once
    per rostered player.  Deliveries are therefore aggregated per match first
    and multiplied by the roster size, which gives the same totals without
    building the pairs.  `corrected=True` counts each of the team's own
    batting deliveries once.  avg_runs has 5 decimals.
    """
    deliveries = balls_and_wickets(lg, F.col("player_out").isNotNull())
    if corrected:
        deliveries = deliveries.where(F.col("team_batting") == F.lit(team))
    per_match = deliveries.groupBy("match_id").agg(
        F.sum("runs_scored").alias("runs"),
        F.count("runs_scored").alias("balls"),
        F.sum("wicket").alias("wickets"),
    )
    if not corrected:
        roster_size = (
            lg.player_match.where(F.col("team_id") == F.lit(team))
            .groupBy("match_id")
            .agg(F.count(F.lit(1)).alias("copies"))
        )
        per_match = per_match.join(roster_size, "match_id").select(
            "match_id",
            (F.col("runs") * F.col("copies")).alias("runs"),
            (F.col("balls") * F.col("copies")).alias("balls"),
            (F.col("wickets") * F.col("copies")).alias("wickets"),
        )
    per_city = (
        per_match.join(_match_cities(lg), "match_id")
        .groupBy("city_name")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("balls").cast("long").alias("total_balls"),
            F.sum("wickets").cast("long").alias("total_wickets"),
            F.count(F.lit(1)).alias("total_matches"),
        )
    )
    return (
        with_team_name(per_city, lg, team)
        .select(
            "city_name",
            "team_name",
            ratio(F.col("runs"), F.col("total_balls"), 5).alias("avg_runs"),
            "total_balls",
            "total_wickets",
            "total_matches",
        )
        .orderBy(F.col("avg_runs").desc_nulls_last(), "city_name")
    )


# Reference queries over the clean league, for DuckDB.

VENUE_RECORD_SQL = with_clean("""
SELECT v.venue_name,
       CAST(sum(CASE WHEN m.match_winner = 2 THEN 1 ELSE 0 END) AS BIGINT) AS matches_won,
       CAST(sum(CASE WHEN m.match_winner <> 2 THEN 1 ELSE 0 END) AS BIGINT) AS matches_lost
FROM clean_matches m JOIN venue v ON m.venue_id = v.venue_id
WHERE m.team_1 = 2 OR m.team_2 = 2
GROUP BY v.venue_name
""")

VENUE_BOWLER_RANKS_SQL = with_clean(f""",
per_bowler AS (
    SELECT v.venue_id, v.venue_name, p.player_id, p.player_name AS bowler_name,
           count(*) AS wickets, count(DISTINCT b.match_id) AS matches
    FROM clean_deliveries b
    JOIN clean_wickets w ON b.match_id = w.match_id AND b.over_id = w.over_id AND b.ball_id = w.ball_id
    JOIN clean_matches m ON m.match_id = b.match_id
    JOIN venue v ON v.venue_id = m.venue_id
    JOIN player p ON p.player_id = b.bowler
    WHERE b.team_bowling = 2 AND w.kind_out <> 'run out'
    GROUP BY v.venue_id, v.venue_name, p.player_id, p.player_name
)
SELECT venue_id, venue_name, player_id, bowler_name,
       {sql_ratio("wickets", "matches")} AS avg_wickets,
       CAST(rank() OVER (PARTITION BY venue_id ORDER BY wickets / matches DESC) AS INTEGER) AS venue_rank
FROM per_bowler
""")

VENUE_BOWLER_RANKS_CORRECTED_SQL = with_clean(f""",
per_bowler AS (
    SELECT v.venue_id, v.venue_name, p.player_id, p.player_name AS bowler_name,
           count(w.match_id) AS wickets, count(DISTINCT b.match_id) AS matches
    FROM clean_deliveries b
    LEFT JOIN clean_wickets w ON b.match_id = w.match_id AND b.innings_no = w.innings_no
        AND b.over_id = w.over_id AND b.ball_id = w.ball_id AND w.kind_out <> 'run out'
    JOIN clean_matches m ON m.match_id = b.match_id
    JOIN venue v ON v.venue_id = m.venue_id
    JOIN player p ON p.player_id = b.bowler
    WHERE b.team_bowling = 2
    GROUP BY v.venue_id, v.venue_name, p.player_id, p.player_name
)
SELECT venue_id, venue_name, player_id, bowler_name,
       {sql_ratio("wickets", "matches")} AS avg_wickets,
       CAST(rank() OVER (PARTITION BY venue_id ORDER BY wickets / matches DESC) AS INTEGER) AS venue_rank
FROM per_bowler
""")

VENUE_BATTING_SQL = with_clean(f"""
SELECT v.venue_name, p.player_name, CAST(sum(b.runs_scored) AS BIGINT) AS total_runs,
       {sql_ratio("sum(b.runs_scored)", "count(*)")} AS avg_runs_per_ball
FROM clean_deliveries b
JOIN clean_matches m ON m.match_id = b.match_id
JOIN venue v ON v.venue_id = m.venue_id
JOIN player p ON p.player_id = b.striker
WHERE b.team_batting = 2
GROUP BY v.venue_name, p.player_name
HAVING sum(b.runs_scored) > 200
""")

TOSS_IMPACT_BY_TEAM_SQL = with_clean(f"""
SELECT t.team_name AS toss_winner, count(*) AS total_matches,
       CAST(sum(CASE WHEN m.match_winner = m.toss_winner THEN 1 ELSE 0 END) AS BIGINT) AS matches_won_after_toss,
       {sql_ratio("100 * sum(CASE WHEN m.match_winner = m.toss_winner THEN 1 ELSE 0 END)", "count(*)")}
           AS toss_impact_percentage
FROM clean_matches m JOIN team t ON t.team_id = m.toss_winner
GROUP BY t.team_name
""")

TOSS_IMPACT_BY_VENUE_SQL = with_clean(f"""
SELECT v.venue_name, count(*) AS total_matches,
       CAST(sum(CASE WHEN m.match_winner = m.toss_winner THEN 1 ELSE 0 END) AS BIGINT) AS matches_won_after_toss,
       {sql_ratio("100 * sum(CASE WHEN m.match_winner = m.toss_winner THEN 1 ELSE 0 END)", "count(*)")}
           AS toss_win_percentage
FROM clean_matches m JOIN venue v ON v.venue_id = m.venue_id
GROUP BY v.venue_name
""")
