"""Which advantages go with winning a match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.ratios import ratio, sql_ratio
from crease.functions.relations import credits_bowler
from crease.plans.clean_sql import with_clean
from crease.sources.league import League
from crease.sources.schemas import DELIVERY_KEY

POWERPLAY_OVERS = (1, 6)
DEATH_OVERS = (16, 20)
TOP_ORDER = 3  # batting positions

#: What each side of a match did: numerator and denominator of each factor's value (no denominator: a sum or count).
FACTORS = {
    "toss": ("toss", None),
    "batted_first": ("first_balls", None),
    "powerplay": ("powerplay_runs", "powerplay_balls"),
    "death_overs": ("death_runs", "death_balls"),
    "top_order": ("top_runs", None),
    "wickets": ("wickets", None),
}


def side_figures(lg: League) -> DataFrame:
    """Per match and team: what it scored by phase and batting order, and the wickets it took.

    Dismissals are few, so they are joined to their deliveries on their own,
    and all deliveries are summed without a join.
    """
    runs = F.col("runs_scored")
    powerplay, death = F.col("over_id").between(*POWERPLAY_OVERS), F.col("over_id").between(*DEATH_OVERS)
    batted = lg.ball_by_ball.groupBy("match_id", F.col("team_batting").alias("team_id")).agg(
        F.count_if(F.col("innings_no") == 1).alias("first_balls"),
        F.sum(F.when(powerplay, runs)).alias("powerplay_runs"),
        F.count_if(powerplay).alias("powerplay_balls"),
        F.sum(F.when(death, runs)).alias("death_runs"),
        F.count_if(death).alias("death_balls"),
        F.sum(F.when(F.col("striker_batting_position").between(1, TOP_ORDER), runs)).alias("top_runs"),
    )
    bowled = (
        lg.wicket_taken.where(credits_bowler(F.col("kind_out")))
        .join(lg.ball_by_ball.select(*DELIVERY_KEY, F.col("team_bowling").alias("team_id")), DELIVERY_KEY)
        .groupBy("match_id", "team_id")
        .agg(F.count(F.lit(1)).alias("wickets"))
    )
    return batted.join(bowled, ["match_id", "team_id"], "full")


def win_factors(lg: League) -> DataFrame:
    """Per advantage, how often the side that had it won: factor, matches, won, level, win_percentage.

    The factors are the toss, batting first, runs per ball in the powerplay and
    in the death overs, runs of the top order, and credited wickets.  Matches
    with a winner count.  `level` are those where both sides did equally well
    or one had no ball to be measured by; `matches` are the others.  Fractions
    are compared exactly, by multiplying crosswise.
    """
    decided = lg.matches.where(F.col("match_winner").isNotNull()).select("match_id", "team_1", "team_2", "toss_winner", "match_winner")
    measures = sorted({m for pair in FACTORS.values() for m in pair if m} - {"toss"})
    figures = side_figures(lg).groupBy("match_id").agg(F.collect_list(F.struct("team_id", *measures)).alias("sides"))
    played = decided.join(figures, "match_id", "left")

    def value(measure: str | None, team: str) -> Column:
        if measure is None:
            return F.lit(1)
        if measure == "toss":
            return (F.col("toss_winner") == F.col(team)).cast("int")
        side = F.get(F.filter("sides", lambda s: s["team_id"] == F.col(team)), F.lit(0))
        return F.coalesce(side[measure], F.lit(0))

    def lead(top: str, bottom: str | None) -> Column:
        """1 if team_1 is ahead, -1 if team_2 is, 0 if they are level."""
        one = value(top, "team_1") * value(bottom, "team_2")
        two = value(top, "team_2") * value(bottom, "team_1")
        measured = (value(bottom, "team_1") > 0) & (value(bottom, "team_2") > 0)
        return F.when(measured, F.signum((one - two).cast("double")).cast("int")).otherwise(0)

    winner = F.when(F.col("match_winner") == F.col("team_1"), 1).otherwise(-1)
    leads = played.select(winner.alias("winner"), *[lead(*pair).alias(name) for name, pair in FACTORS.items()])
    # A global aggregate, so every factor has its row even without matches.
    counted = leads.agg(
        *[
            F.struct(
                F.lit(name).alias("factor"),
                F.count_if(F.col(name) != 0).alias("matches"),
                F.count_if(F.col(name) == F.col("winner")).alias("won"),
                F.count_if(F.col(name) == 0).alias("level"),
            ).alias(name)
            for name in FACTORS
        ]
    )
    return counted.select(F.inline(F.array(*FACTORS))).withColumn("win_percentage", ratio(F.col("won") * 100, F.col("matches")))


# Reference query, for DuckDB.

WIN_FACTORS_SQL = with_clean(f"""
, decided AS (SELECT * FROM clean_matches WHERE match_winner IS NOT NULL),
sides AS (
    SELECT match_id, team_1 AS team, toss_winner, match_winner FROM decided
    UNION ALL SELECT match_id, team_2, toss_winner, match_winner FROM decided
),
taken AS (
    SELECT match_id, team_bowling AS team, count(*) AS wickets
    FROM clean_deliveries JOIN clean_wickets USING (match_id, innings_no, over_id, ball_id)
    WHERE kind_out <> 'run out' GROUP BY ALL
),
scored AS (
    SELECT s.match_id, s.team, any_value(match_winner = s.team) AS won, any_value((toss_winner = s.team)::INT) AS toss,
           count(*) FILTER (innings_no = 1) AS batted_first,
           coalesce(sum(runs_scored) FILTER (over_id BETWEEN 1 AND 6), 0) AS pp, count(*) FILTER (over_id BETWEEN 1 AND 6) AS pp_balls,
           coalesce(sum(runs_scored) FILTER (over_id BETWEEN 16 AND 20), 0) AS death, count(*) FILTER (over_id BETWEEN 16 AND 20) AS death_balls,
           coalesce(sum(runs_scored) FILTER (striker_batting_position IN (1, 2, 3)), 0) AS top_order
    FROM sides s LEFT JOIN clean_deliveries d ON d.match_id = s.match_id AND d.team_batting = s.team
    GROUP BY s.match_id, s.team
),
measured AS (
    SELECT match_id, won, unnest([
        {{'factor': 'toss', 'top': toss, 'bottom': 1}}, {{'factor': 'batted_first', 'top': batted_first, 'bottom': 1}},
        {{'factor': 'powerplay', 'top': pp, 'bottom': pp_balls}}, {{'factor': 'death_overs', 'top': death, 'bottom': death_balls}},
        {{'factor': 'top_order', 'top': top_order, 'bottom': 1}}, {{'factor': 'wickets', 'top': coalesce(wickets, 0), 'bottom': 1}}], recursive := true)
    FROM scored LEFT JOIN taken USING (match_id, team)
),
compared AS (
    SELECT w.factor, w.bottom > 0 AND l.bottom > 0 AND w.top * l.bottom > l.top * w.bottom AS winner_ahead,
           w.bottom > 0 AND l.bottom > 0 AND w.top * l.bottom < l.top * w.bottom AS loser_ahead
    FROM measured w JOIN measured l ON l.match_id = w.match_id AND l.factor = w.factor AND w.won AND NOT l.won
),
counted AS (
    SELECT factor, count(*) FILTER (winner_ahead OR loser_ahead) AS matches, count(*) FILTER (winner_ahead) AS won,
           count(*) FILTER (NOT winner_ahead AND NOT loser_ahead) AS level
    FROM compared GROUP BY factor
)
SELECT factor, matches, won, level, {sql_ratio("100 * won", "matches")} AS win_percentage FROM counted
""")
