"""Players' form from match to match, and how few of them carry a team."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.relations import balls_and_wickets, credits_bowler
from crease.plans.clean_sql import with_clean
from crease.sources.league import League


def match_figures(lg: League) -> DataFrame:
    """Per match and player who batted or bowled in it: runs off the bat and credited wickets."""
    roles = F.array(
        F.struct(F.col("striker").alias("player_id"), F.col("runs_scored").alias("runs"), F.lit(0).alias("wickets")),
        F.struct(F.col("bowler").alias("player_id"), F.lit(0).alias("runs"), F.col("wicket").alias("wickets")),
    )
    return (
        balls_and_wickets(lg, credits_bowler(F.col("kind_out")))
        .select("match_id", F.inline(roles))
        .groupBy("match_id", "player_id")
        .agg(F.coalesce(F.sum("runs"), F.lit(0)).cast("long").alias("runs"), F.sum("wickets").cast("long").alias("wickets"))
    )


def player_form(lg: League, last: int = 5) -> DataFrame:
    """After each match of a player: matches, runs and wickets in the `last` matches, and so far in the career.

    A player's matches are those with a delivery that have the player on the
    roster, by date, whether or not the player batted or bowled.  So the window
    of a player holds one row per match played.
    """
    by_date = Window.partitionBy("player_id").orderBy("match_date", "match_id")
    recent, career = by_date.rowsBetween(1 - last, 0), by_date.rowsBetween(Window.unboundedPreceding, 0)
    played = (
        lg.player_match.select("match_id", "player_id")
        .distinct()
        .join(lg.matches.select("match_id", "match_date"), "match_id")
        .join(lg.ball_by_ball.select("match_id").distinct(), "match_id", "left_semi")
        .join(match_figures(lg), ["match_id", "player_id"], "left")
        .na.fill(0, ["runs", "wickets"])
    )
    return played.select(
        "player_id",
        "match_id",
        "match_date",
        *[
            total.over(frame).alias(f"{name}_{what}")
            for name, frame in (("recent", recent), ("career", career))
            for what, total in (("matches", F.count(F.lit(1))), ("runs", F.sum("runs")), ("wickets", F.sum("wickets")))
        ],
    )


def fewest_for_half(shares: DataFrame, what: str, players: str, fewest: str) -> DataFrame:
    """Per season and team: the sum of `what`, the number of players, and the fewest who together have half of the sum.

    `shares` has one row per season, team and player.  A player is needed if
    those with more have less than half together.
    """
    team = Window.partitionBy("season_id", "team_id")
    with_more = F.coalesce(F.sum(what).over(team.orderBy(F.desc(what), "player_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    needed = shares.withColumn("with_more", with_more).withColumn("total", F.sum(what).over(team))
    return needed.groupBy("season_id", "team_id").agg(
        F.max("total").alias(f"total_{what}"),
        F.count(F.lit(1)).alias(players),
        F.count_if(2 * F.col("with_more") < F.col("total")).alias(fewest),
    )


def key_contributors(lg: League) -> DataFrame:
    """Per season and team: the fewest batters who made half of its runs, and bowlers who took half of its wickets.

    All who batted or bowled a delivery count as batters or bowlers.  Half is
    exact.  Where a total is 0, nobody was needed for it.
    """
    season = lg.matches.select("match_id", "season_id")
    deliveries = balls_and_wickets(lg, credits_bowler(F.col("kind_out"))).join(season, "match_id")

    def shares(team: str, player: str, amount: str, what: str) -> DataFrame:
        by_player = deliveries.groupBy("season_id", F.col(team).alias("team_id"), F.col(player).alias("player_id"))
        return by_player.agg(F.sum(amount).cast("long").alias(what))

    runs = fewest_for_half(shares("team_batting", "striker", "runs_scored", "runs"), "runs", "batters", "half_runs_batters")
    wickets = fewest_for_half(shares("team_bowling", "bowler", "wicket", "wickets"), "wickets", "bowlers", "half_wickets_bowlers")
    return runs.join(wickets, ["season_id", "team_id"], "full").na.fill(0).select(
        "season_id", "team_id", "total_runs", "batters", "half_runs_batters", "total_wickets", "bowlers", "half_wickets_bowlers"
    )


# Reference queries, for DuckDB.

PLAYER_FORM_SQL = with_clean("""
, runs AS (SELECT match_id, striker AS player_id, sum(runs_scored) AS runs FROM clean_deliveries GROUP BY ALL),
wickets AS (
    SELECT match_id, bowler AS player_id, count(*) AS wickets
    FROM clean_deliveries JOIN clean_wickets USING (match_id, innings_no, over_id, ball_id) WHERE kind_out <> 'run out' GROUP BY ALL
),
played AS (
    SELECT DISTINCT player_id, match_id, match_date, coalesce(runs, 0) AS runs, coalesce(wickets, 0) AS wickets
    FROM clean_rosters JOIN clean_matches USING (match_id)
    LEFT JOIN runs USING (match_id, player_id) LEFT JOIN wickets USING (match_id, player_id)
    WHERE match_id IN (SELECT match_id FROM clean_deliveries)
)
SELECT player_id, match_id, match_date,
       count(*) OVER recent AS recent_matches, CAST(sum(runs) OVER recent AS BIGINT) AS recent_runs, CAST(sum(wickets) OVER recent AS BIGINT) AS recent_wickets,
       count(*) OVER career AS career_matches, CAST(sum(runs) OVER career AS BIGINT) AS career_runs, CAST(sum(wickets) OVER career AS BIGINT) AS career_wickets
FROM played
WINDOW recent AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS 4 PRECEDING),
       career AS (PARTITION BY player_id ORDER BY match_date, match_id ROWS UNBOUNDED PRECEDING)
""")

KEY_CONTRIBUTORS_SQL = with_clean("""
, shares AS (
    SELECT 'bat' AS part, season_id, team_batting AS team_id, striker AS player_id, sum(runs_scored) AS amount
    FROM clean_deliveries JOIN clean_matches USING (match_id) GROUP BY ALL
    UNION ALL
    SELECT 'bowl', season_id, team_bowling, bowler, count(*) FILTER (kind_out <> 'run out')
    FROM clean_deliveries JOIN clean_matches USING (match_id) LEFT JOIN clean_wickets USING (match_id, innings_no, over_id, ball_id) GROUP BY ALL
),
placed AS (
    SELECT part, season_id, team_id, amount, row_number() OVER best AS place, sum(amount) OVER best AS together,
           sum(amount) OVER (PARTITION BY part, season_id, team_id) AS total
    FROM shares WINDOW best AS (PARTITION BY part, season_id, team_id ORDER BY amount DESC, player_id ROWS UNBOUNDED PRECEDING)
),
halves AS (
    SELECT part, season_id, team_id, max(total) AS total, count(*) AS players,
           CASE WHEN max(total) = 0 THEN 0 ELSE min(place) FILTER (2 * together >= total) END AS fewest
    FROM placed GROUP BY ALL
)
SELECT season_id, team_id, CAST(coalesce(b.total, 0) AS BIGINT) AS total_runs, coalesce(b.players, 0) AS batters, coalesce(b.fewest, 0) AS half_runs_batters,
       CAST(coalesce(w.total, 0) AS BIGINT) AS total_wickets, coalesce(w.players, 0) AS bowlers, coalesce(w.fewest, 0) AS half_wickets_bowlers
FROM (FROM halves WHERE part = 'bat') b FULL JOIN (FROM halves WHERE part = 'bowl') w USING (season_id, team_id)
""")
