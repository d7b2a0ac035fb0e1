"""The history of the delivery feed: every version of each delivery, and how totals moved after match day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.plans.ingest import check_deliveries
from crease.sources.league import by_match
from crease.sources.schemas import DELIVERY_KEY

DAY = 86_400_000_000  # microseconds


def delivery_history(ball_by_ball: DataFrame, matches: DataFrame) -> DataFrame:
    """Every valid version of each delivery, with valid_from and valid_to.

    A version holds from its recorded_at to that of the next one; valid_to is
    NULL for the last.  Exact repeats are one version.  The state at a moment
    is thus what a filter on the two columns leaves.

    Rows are shuffled once, by match; all else happens where they are.
    """
    by_time = Window.partitionBy(*DELIVERY_KEY).orderBy("recorded_at")
    # Repeats share the rank of their first row.
    versions = (
        check_deliveries(by_match(ball_by_ball), matches)
        .where("reason is null")
        .withColumn("repeat", F.row_number().over(by_time) != F.rank().over(by_time))
        .where(~F.col("repeat"))
        .drop("reason", "repeat")
    )
    return versions.select("*", F.col("recorded_at").alias("valid_from"), F.lead("recorded_at").over(by_time).alias("valid_to"))


def score_revisions(history: DataFrame, matches: DataFrame) -> DataFrame:
    """Per innings: runs and deliveries when match day ended (UTC), those known in the end, and since when they stand.

    settled_at is the last moment at which either figure changed.  Corrections
    that leave the runs as they were, or cancel out at one moment, are no change.
    The history is shuffled once, by match.
    """
    history = by_match(history.select(*DELIVERY_KEY, "runs_scored", "valid_from", "valid_to"))
    by_time = Window.partitionBy(*DELIVERY_KEY).orderBy("valid_from")
    runs, before = F.col("runs_scored"), F.lag("runs_scored").over(by_time)
    # Compared as numbers, so that the session's time zone plays no part.
    day_ends = (F.unix_date("match_date") + F.lit(1).cast("long")) * DAY
    at_end = (F.unix_micros("valid_from") < F.col("day_ends")) & (F.col("valid_to").isNull() | (F.unix_micros("valid_to") >= F.col("day_ends")))
    changes = (
        history.withColumn("more_runs", runs - F.coalesce(before, F.lit(0)))
        .withColumn("more_balls", before.isNull().cast("int"))
        .join(matches.select("match_id", day_ends.alias("day_ends")), "match_id")
        .groupBy("match_id", "innings_no", "valid_from")
        .agg(
            F.sum("more_runs").alias("more_runs"),
            F.sum("more_balls").alias("more_balls"),
            F.sum(F.when(at_end, runs)).alias("day_runs"),
            F.count_if(at_end).alias("day_balls"),
        )
    )
    return changes.groupBy("match_id", "innings_no").agg(
        F.coalesce(F.sum("day_runs"), F.lit(0)).cast("long").alias("match_day_runs"),
        F.sum("day_balls").cast("long").alias("match_day_deliveries"),
        F.sum("more_runs").cast("long").alias("final_runs"),
        F.sum("more_balls").cast("long").alias("final_deliveries"),
        F.max(F.when((F.col("more_runs") != 0) | (F.col("more_balls") != 0), F.col("valid_from"))).alias("settled_at"),
    )


# Reference query, for DuckDB.

SCORE_REVISIONS_SQL = """
WITH valid AS (
    SELECT DISTINCT b.match_id, innings_no, over_id, ball_id, runs_scored, recorded_at, recorded_at < match_date + INTERVAL 1 DAY AS on_day
    FROM ball_by_ball b JOIN matches m ON m.match_id = b.match_id
    WHERE innings_no IN (1, 2) AND over_id BETWEEN 1 AND 20 AND ball_id >= 1 AND runs_scored BETWEEN 0 AND 6
      AND ((team_batting = team_1 AND team_bowling = team_2) OR (team_batting = team_2 AND team_bowling = team_1))
),
moments AS (SELECT DISTINCT match_id, innings_no, recorded_at AS moment FROM valid),
states AS (
    SELECT match_id, innings_no, moment, sum(runs) AS runs, count(*) AS balls
    FROM (
        SELECT v.match_id, v.innings_no, moment, arg_max(runs_scored, recorded_at) AS runs
        FROM moments m JOIN valid v ON v.match_id = m.match_id AND v.innings_no = m.innings_no AND recorded_at <= moment
        GROUP BY v.match_id, v.innings_no, moment, over_id, ball_id
    ) GROUP BY ALL
),
steps AS (
    SELECT *, lag(runs) OVER w AS runs_before, lag(balls) OVER w AS balls_before FROM states
    WINDOW w AS (PARTITION BY match_id, innings_no ORDER BY moment)
),
settled AS (
    SELECT match_id, innings_no, max(moment) AS settled_at FROM steps
    WHERE runs_before IS NULL OR runs <> runs_before OR balls <> balls_before GROUP BY ALL
),
versions AS (
    SELECT match_id, innings_no, arg_max(runs_scored, recorded_at) AS runs, arg_max(runs_scored, recorded_at) FILTER (on_day) AS day_runs
    FROM valid GROUP BY match_id, innings_no, over_id, ball_id
)
SELECT match_id, innings_no, CAST(coalesce(sum(day_runs), 0) AS BIGINT) AS match_day_runs, count(day_runs) AS match_day_deliveries,
       CAST(sum(runs) AS BIGINT) AS final_runs, count(*) AS final_deliveries, any_value(settled_at) AS settled_at
FROM versions JOIN settled USING (match_id, innings_no) GROUP BY match_id, innings_no
"""
