"""Focus-team bowling analyses.

Credited wickets exclude run outs (and dismissals of unknown kind).  As first
written, these analyses join dismissals to deliveries on match, over and ball
only, so a bowler is also credited with a dismissal in the other innings at
the same over and ball, and matches are counted only among credited rows.
`corrected=True` joins on the full delivery key and divides by every match
bowled in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.ratios import ratio, sql_ratio
from crease.functions.relations import balls_and_wickets, bowling, credited, credited_as_written, credits_bowler
from crease.plans.clean_sql import with_clean
from crease.sources.league import League

FOCUS_TEAM = 2


def bowler_wicket_rates(lg: League, team: int = FOCUS_TEAM, corrected: bool = False) -> DataFrame:
    """Per bowler id (present in player or not): `wickets` and `matches` behind the average.

    As written both count over credited rows only.  Corrected, every bowling
    delivery counts toward the matches and wicketless bowlers have 0 wickets.
    """
    if corrected:
        bowled = balls_and_wickets(lg, credits_bowler(F.col("kind_out"))).where(F.col("team_bowling") == F.lit(team))
        return bowled.groupBy(F.col("bowler").alias("player_id")).agg(
            F.sum("wicket").cast("long").alias("wickets"),
            F.count_distinct("match_id").alias("matches"),
        )
    return credited_as_written(lg, team).groupBy(F.col("bowler").alias("player_id")).agg(
        F.count(F.lit(1)).alias("wickets"),
        F.count_distinct("match_id").alias("matches"),
    )


def wicket_averages(lg: League, team: int = FOCUS_TEAM, corrected: bool = False) -> DataFrame:
    """Credited wickets per match, per bowler of the team.

    As written, matches without a credited wicket are not counted, so no
    average is below 1; `corrected=True` divides by all matches bowled in and
    keeps wicketless bowlers at 0.
    """
    return (
        bowler_wicket_rates(lg, team, corrected)
        .join(lg.player.select("player_id", "player_name"), "player_id")
        .select(
            "player_id",
            "player_name",
            ratio(F.col("wickets"), F.col("matches")).alias("avg_wickets"),
        )
        .orderBy(F.col("avg_wickets").desc_nulls_last(), "player_id")
    )


def wickets_by_bowling_style(lg: League, team: int = FOCUS_TEAM, corrected: bool = False) -> DataFrame:
    """Credited wickets per bowling style label; bowlers without a known style drop out.

    As written, the match-over-ball join can credit a dismissal from the other
    innings; `corrected=True` uses the full delivery key.
    """
    rows = credited(lg, team) if corrected else credited_as_written(lg, team)
    per_bowler = rows.groupBy("bowler").agg(F.count(F.lit(1)).alias("wickets"))
    styles = F.broadcast(lg.bowling_style.select(F.col("bowling_id"), F.col("bowling_skill").alias("label")))
    return (
        per_bowler.join(
            lg.player.select(F.col("player_id").alias("bowler"), F.col("bowling_skill").alias("bowling_id")),
            "bowler",
        )
        .join(styles, "bowling_id")
        .groupBy(F.col("label").alias("bowling_skill"))
        .agg(F.sum("wickets").cast("long").alias("total_wickets"))
        .orderBy(F.col("total_wickets").desc(), "bowling_skill")
    )


def death_over_economy(
    lg: League, team: int = FOCUS_TEAM, overs: tuple[int, int] = (16, 20), corrected: bool = False
) -> DataFrame:
    """Runs off the bat conceded in the death overs (inclusive range).

    As written this is runs per delivery row; `corrected=True` gives runs per
    six deliveries.  Extras are excluded either way.
    """
    factor = 6 if corrected else 1
    return (
        bowling(lg, team)
        .where(F.col("over_id").between(overs[0], overs[1]))
        .agg(ratio(F.sum("runs_scored") * factor, F.count(F.lit(1))).alias("death_over_economy"))
    )


def bowling_strike_rate(lg: League, team: int = FOCUS_TEAM, corrected: bool = False) -> DataFrame:
    """Deliveries per credited wicket.

    As written, both counts are taken over the same credited rows, so the
    figure is always 1.00 (NULL with no credited rows).  `corrected=True`
    divides all bowling deliveries by credited dismissals on the full key.
    """
    if corrected:
        bowled = balls_and_wickets(lg, credits_bowler(F.col("kind_out"))).where(F.col("team_bowling") == F.lit(team))
        return bowled.agg(
            ratio(F.count("runs_scored"), F.sum("wicket")).alias("bowling_strike_rate")
        )
    rows = credited_as_written(lg, team)
    return rows.agg(ratio(F.count(F.lit(1)), F.count(F.lit(1))).alias("bowling_strike_rate"))


# Reference queries over the clean league, for DuckDB.

_AS_WRITTEN_JOIN = """clean_deliveries b
JOIN clean_wickets w ON b.match_id = w.match_id AND b.over_id = w.over_id AND b.ball_id = w.ball_id"""

_FULL_KEY_JOIN = """clean_deliveries b
JOIN clean_wickets w ON b.match_id = w.match_id AND b.innings_no = w.innings_no
    AND b.over_id = w.over_id AND b.ball_id = w.ball_id"""

WICKET_AVERAGES_SQL = with_clean(f"""
SELECT p.player_id, p.player_name,
       {sql_ratio("count(*)", "count(DISTINCT b.match_id)")} AS avg_wickets
FROM {_AS_WRITTEN_JOIN}
JOIN player p ON p.player_id = b.bowler
WHERE b.team_bowling = 2 AND w.kind_out <> 'run out'
GROUP BY p.player_id, p.player_name
""")

WICKET_AVERAGES_CORRECTED_SQL = with_clean(f"""
SELECT p.player_id, p.player_name,
       {sql_ratio("count(w.match_id)", "count(DISTINCT b.match_id)")} AS avg_wickets
FROM clean_deliveries b
LEFT JOIN clean_wickets w ON b.match_id = w.match_id AND b.innings_no = w.innings_no
    AND b.over_id = w.over_id AND b.ball_id = w.ball_id AND w.kind_out <> 'run out'
JOIN player p ON p.player_id = b.bowler
WHERE b.team_bowling = 2
GROUP BY p.player_id, p.player_name
""")

WICKETS_BY_BOWLING_STYLE_SQL = with_clean(f"""
SELECT bs.bowling_skill, count(*) AS total_wickets
FROM {_AS_WRITTEN_JOIN}
JOIN player p ON p.player_id = b.bowler
JOIN bowling_style bs ON bs.bowling_id = p.bowling_skill
WHERE b.team_bowling = 2 AND w.kind_out <> 'run out'
GROUP BY bs.bowling_skill
""")

WICKETS_BY_BOWLING_STYLE_CORRECTED_SQL = with_clean(f"""
SELECT bs.bowling_skill, count(*) AS total_wickets
FROM {_FULL_KEY_JOIN}
JOIN player p ON p.player_id = b.bowler
JOIN bowling_style bs ON bs.bowling_id = p.bowling_skill
WHERE b.team_bowling = 2 AND w.kind_out <> 'run out'
GROUP BY bs.bowling_skill
""")

DEATH_OVER_ECONOMY_SQL = with_clean(f"""
SELECT {sql_ratio("sum(runs_scored)", "count(*)")} AS death_over_economy
FROM clean_deliveries WHERE team_bowling = 2 AND over_id BETWEEN 16 AND 20
""")

DEATH_OVER_ECONOMY_CORRECTED_SQL = with_clean(f"""
SELECT {sql_ratio("6 * sum(runs_scored)", "count(*)")} AS death_over_economy
FROM clean_deliveries WHERE team_bowling = 2 AND over_id BETWEEN 16 AND 20
""")

BOWLING_STRIKE_RATE_SQL = with_clean(f"""
SELECT {sql_ratio("count(b.ball_id)", "count(w.ball_id)")} AS bowling_strike_rate
FROM {_AS_WRITTEN_JOIN}
WHERE b.team_bowling = 2 AND w.kind_out <> 'run out'
""")

BOWLING_STRIKE_RATE_CORRECTED_SQL = with_clean(f"""
SELECT {sql_ratio("count(*)", "count(w.match_id)")} AS bowling_strike_rate
FROM clean_deliveries b
LEFT JOIN clean_wickets w ON b.match_id = w.match_id AND b.innings_no = w.innings_no
    AND b.over_id = w.over_id AND b.ball_id = w.ball_id AND w.kind_out <> 'run out'
WHERE b.team_bowling = 2
""")
