"""Data quality: table profiles, the delivery feed's dirt report, and name corrections."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.league import League, by_match
from crease.sources.schemas import BALL_BY_BALL, DELIVERY_KEY


def _profile_rows(df: DataFrame, table_name: str | None) -> DataFrame:
    """One row per column from a single pass over `df`: name, type, NULL count (and row count)."""
    columns = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(columns)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name.lower()).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(columns)
        ]
    )
    rows = counts.select(F.col("_rows").alias("row_count"), F.inline(entries))
    if table_name is None:
        return rows.select("column_name", "data_type", "null_count")
    return rows.select(
        F.lit(table_name).alias("table_name"), "column_name", "data_type", "row_count", "null_count"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Each column of one table: lower-case name, Spark SQL type name and NULL count.

    The table is read once, whatever its width.
    """
    return _profile_rows(df, None)


def league_profile(raw: League) -> DataFrame:
    """Per table and column of the league as stored: type, row count and NULL count."""
    return reduce(
        DataFrame.unionByName,
        [_profile_rows(df, name) for name, df in raw.tables().items()],
    )


def utc_date(ts) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def delivery_quality_report(ball_by_ball: DataFrame, matches: DataFrame) -> DataFrame:
    """Per match in the raw delivery feed: how dirty it is.

    raw_rows counts rows; deliveries the distinct delivery keys; repeated_rows
    the rows beyond the first copy of each distinct row; corrected_keys the
    keys with two or more distinct rows; late_rows the rows logged on a UTC
    date after the match date (NULL for an unknown match).

    The rows are shuffled once by match and sorted there, so that copies and
    versions are counted row by row, without holding the deliveries of a
    partition in memory.  Late rows are summed per match and day before their
    shuffle.
    """
    others = [f.name for f in BALL_BY_BALL.fields if f.name not in DELIVERY_KEY]
    versions = Window.partitionBy(*DELIVERY_KEY).orderBy(*others)
    row, rank, version = F.col("_row"), F.col("_rank"), F.col("_version")
    per_match = (
        by_match(ball_by_ball)
        .select("match_id", F.row_number().over(versions).alias("_row"), F.rank().over(versions).alias("_rank"), F.dense_rank().over(versions).alias("_version"))
        .groupBy("match_id")
        .agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(row == 1).alias("deliveries"),
            # Equal rows share the rank of their first copy.
            F.count_if(row != rank).alias("repeated_rows"),
            F.count_if((version == 2) & (row == rank)).alias("corrected_keys"),
        )
    )
    per_day = ball_by_ball.groupBy("match_id", utc_date(F.col("recorded_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    late = (
        per_day.join(matches.select("match_id", "match_date"), "match_id", "left")
        .groupBy("match_id")
        .agg(
            F.when(
                F.max("match_date").isNotNull(),
                F.coalesce(F.sum(F.when(F.col("day") > F.col("match_date"), F.col("rows"))), F.lit(0)),
            )
            .cast("long")
            .alias("late_rows")
        )
    )
    return per_match.join(late, "match_id").orderBy("match_id")


def rename_team(team: DataFrame, old: str, new: str) -> DataFrame:
    """The team table with `old` replaced by `new` where the name equals `old` ignoring case.

    Only letter case is ignored: blanks and every other character must match,
    and names that merely contain `old` are untouched.  Nothing is filtered
    out; write the result to a new target with
    `crease.sources.sinks.write_new_table`, never over the table read.
    """
    matches_old = F.lower(F.col("team_name")) == F.lower(F.lit(old))
    return team.select(
        "team_id",
        F.when(matches_old, F.lit(new)).otherwise(F.col("team_name")).alias("team_name"),
    )


# Reference queries over the stored tables, for DuckDB.

RENAME_TEAM_SQL = """
SELECT team_id,
       CASE WHEN lower(team_name) = lower('Delhi Capitals') THEN 'Delhi Daredevils' ELSE team_name END
           AS team_name
FROM team
"""

COLUMN_PROFILE_SQL = """
SELECT 'match_id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE match_id IS NULL) AS null_count FROM ball_by_ball
UNION ALL SELECT 'innings_no', 'int', count(*) FILTER (WHERE innings_no IS NULL) FROM ball_by_ball
UNION ALL SELECT 'over_id', 'int', count(*) FILTER (WHERE over_id IS NULL) FROM ball_by_ball
UNION ALL SELECT 'ball_id', 'int', count(*) FILTER (WHERE ball_id IS NULL) FROM ball_by_ball
UNION ALL SELECT 'team_batting', 'bigint', count(*) FILTER (WHERE team_batting IS NULL) FROM ball_by_ball
UNION ALL SELECT 'team_bowling', 'bigint', count(*) FILTER (WHERE team_bowling IS NULL) FROM ball_by_ball
UNION ALL SELECT 'striker_batting_position', 'int', count(*) FILTER (WHERE striker_batting_position IS NULL) FROM ball_by_ball
UNION ALL SELECT 'striker', 'bigint', count(*) FILTER (WHERE striker IS NULL) FROM ball_by_ball
UNION ALL SELECT 'bowler', 'bigint', count(*) FILTER (WHERE bowler IS NULL) FROM ball_by_ball
UNION ALL SELECT 'runs_scored', 'int', count(*) FILTER (WHERE runs_scored IS NULL) FROM ball_by_ball
UNION ALL SELECT 'recorded_at', 'timestamp', count(*) FILTER (WHERE recorded_at IS NULL) FROM ball_by_ball
"""

DELIVERY_QUALITY_REPORT_SQL = """
WITH per_key AS (
    SELECT match_id, innings_no, over_id, ball_id, count(*) AS n_rows,
           count(DISTINCT (team_batting, team_bowling, striker_batting_position, striker,
                           bowler, runs_scored, recorded_at)) AS versions
    FROM ball_by_ball GROUP BY match_id, innings_no, over_id, ball_id
),
per_match AS (
    SELECT match_id, CAST(sum(n_rows) AS BIGINT) AS raw_rows, count(*) AS deliveries,
           CAST(sum(n_rows) - sum(versions) AS BIGINT) AS repeated_rows,
           count(*) FILTER (WHERE versions >= 2) AS corrected_keys
    FROM per_key GROUP BY match_id
),
late AS (
    SELECT b.match_id,
           CASE WHEN max(m.match_date) IS NOT NULL THEN count(*) FILTER (
               WHERE DATE '1970-01-01' + CAST(floor(epoch(b.recorded_at) / 86400) AS INTEGER) > m.match_date)
           END AS late_rows
    FROM ball_by_ball b LEFT JOIN matches m ON m.match_id = b.match_id
    GROUP BY b.match_id
)
SELECT p.match_id, p.raw_rows, p.deliveries, p.repeated_rows, p.corrected_keys, l.late_rows
FROM per_match p JOIN late l ON l.match_id = p.match_id
"""


def _league_profile_sql() -> str:
    from crease.sources.schemas import LEAGUE_SCHEMAS

    parts = [
        f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, count(*) AS row_count, "
        f"count(*) FILTER (WHERE {f.name} IS NULL) AS null_count FROM {table}"
        for table, schema in LEAGUE_SCHEMAS.items()
        for f in schema.fields
    ]
    return "\nUNION ALL ".join(parts)


LEAGUE_PROFILE_SQL = _league_profile_sql()
