"""Declared schemas of the ten league tables.

Every table is read with one of these schemas, never with an inferred one, so a
file whose column types drift fails at load time instead of producing quietly
wrong figures later.  Names are lower case; files whose columns differ only in
letter case still match them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CITY = _schema(("city_id", LongType()), ("city_name", StringType()))

VENUE = _schema(
    ("venue_id", LongType()), ("venue_name", StringType()), ("city_id", LongType())
)

BOWLING_STYLE = _schema(("bowling_id", LongType()), ("bowling_skill", StringType()))

TEAM = _schema(("team_id", LongType()), ("team_name", StringType()))

PLAYER = _schema(
    ("player_id", LongType()),
    ("player_name", StringType()),
    ("dob", DateType()),
    ("batting_hand", StringType()),
    ("bowling_skill", LongType()),
)

MATCHES = _schema(
    ("match_id", LongType()),
    ("season_id", IntegerType()),
    ("match_date", DateType()),
    ("team_1", LongType()),
    ("team_2", LongType()),
    ("venue_id", LongType()),
    ("toss_winner", LongType()),
    ("toss_decision", StringType()),
    ("match_winner", LongType()),
)

PLAYER_MATCH = _schema(
    ("match_id", LongType()), ("player_id", LongType()), ("team_id", LongType())
)

BALL_BY_BALL = _schema(
    ("match_id", LongType()),
    ("innings_no", IntegerType()),
    ("over_id", IntegerType()),
    ("ball_id", IntegerType()),
    ("team_batting", LongType()),
    ("team_bowling", LongType()),
    ("striker_batting_position", IntegerType()),
    ("striker", LongType()),
    ("bowler", LongType()),
    ("runs_scored", IntegerType()),
    ("recorded_at", TimestampType()),
)

WICKET_TAKEN = _schema(
    ("match_id", LongType()),
    ("innings_no", IntegerType()),
    ("over_id", IntegerType()),
    ("ball_id", IntegerType()),
    ("player_out", LongType()),
    ("kind_out", StringType()),
)

EXTRA_RUNS = _schema(
    ("match_id", LongType()),
    ("innings_no", IntegerType()),
    ("over_id", IntegerType()),
    ("ball_id", IntegerType()),
    ("extra_type", StringType()),
    ("extra_runs", IntegerType()),
)

# What only some analyses need: the stage of each match, and the batter at the other end of each delivery.
MATCH_STAGE = _schema(("match_id", LongType()), ("stage", StringType()))

NON_STRIKERS = _schema(
    ("match_id", LongType()),
    ("innings_no", IntegerType()),
    ("over_id", IntegerType()),
    ("ball_id", IntegerType()),
    ("non_striker", LongType()),
)

# Deliveries with a dismissal, as the load keeps them for the analyses.
DISMISSALS = StructType([*BALL_BY_BALL.fields, *WICKET_TAKEN.fields[-2:]])

# Table name -> declared schema, dimensions first, facts last.
LEAGUE_SCHEMAS: dict[str, StructType] = {
    "city": CITY,
    "venue": VENUE,
    "bowling_style": BOWLING_STYLE,
    "team": TEAM,
    "player": PLAYER,
    "matches": MATCHES,
    "player_match": PLAYER_MATCH,
    "ball_by_ball": BALL_BY_BALL,
    "wicket_taken": WICKET_TAKEN,
    "extra_runs": EXTRA_RUNS,
}

ALL_SCHEMAS = LEAGUE_SCHEMAS | {"match_stage": MATCH_STAGE, "non_strikers": NON_STRIKERS}

# The delivery key, and the same key without the innings.
DELIVERY_KEY = ["match_id", "innings_no", "over_id", "ball_id"]
KEY_WITHOUT_INNINGS = ["match_id", "over_id", "ball_id"]
