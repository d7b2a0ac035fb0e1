"""Relations the focus-team analyses share.

`team` is the focus team's id throughout.  "Credited" dismissals are those a
bowler gets credit for: every kind except run out, with a NULL kind dropped.
The *as written* form joins dismissals on match, over and ball only, so a
bowler is also credited with the other innings' dismissal at the same over
and ball; the full form joins on the whole delivery key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.league import League, by_match
from crease.sources.schemas import DELIVERY_KEY, KEY_WITHOUT_INNINGS

# Dismissal kinds that credit nobody as bowler, for the focus-team analyses.
RUN_OUT = "run out"
# Dismissal kinds the league-wide bowling figures do not credit to the bowler.
NOT_BOWLER_KINDS = ["run out", "retired hurt", "obstructing the field"]


def batting(lg: League, team: int) -> DataFrame:
    """Deliveries the team batted on."""
    return lg.ball_by_ball.where(F.col("team_batting") == F.lit(team))


def bowling(lg: League, team: int) -> DataFrame:
    """Deliveries the team bowled."""
    return lg.ball_by_ball.where(F.col("team_bowling") == F.lit(team))


def plays_in(team: int) -> Column:
    """Predicate on matches: the team is one of the two sides."""
    return (F.col("team_1") == F.lit(team)) | (F.col("team_2") == F.lit(team))


def takes_part(team: int) -> Column:
    """Predicate on deliveries: the team bats or bowls."""
    return (F.col("team_batting") == F.lit(team)) | (F.col("team_bowling") == F.lit(team))


def team_matches(lg: League, team: int) -> DataFrame:
    """Matches the team played."""
    return lg.matches.where(plays_in(team))


def credits_bowler(kind: Column) -> Column:
    """kind_out is known and is not a run out."""
    return kind != F.lit(RUN_OUT)


def credited_as_written(lg: League, team: int) -> DataFrame:
    """Team's bowling deliveries joined to credited dismissals on match, over and ball.

    Each joined row counts as one wicket; a delivery can join the dismissals
    of both innings.  A long history has too many dismissals to broadcast,
    however small their files.
    """
    wickets = lg.wicket_taken.where(credits_bowler(F.col("kind_out"))).select(
        *KEY_WITHOUT_INNINGS, F.col("innings_no").alias("_wicket_innings"), "player_out"
    )
    return bowling(lg, team).join(wickets.hint("merge"), KEY_WITHOUT_INNINGS)


def credited(lg: League, team: int) -> DataFrame:
    """Team's bowling deliveries joined to credited dismissals on the full key."""
    return dismissed(lg).where(credits_bowler(F.col("kind_out")) & (F.col("team_bowling") == F.lit(team)))


def dismissed(lg: League) -> DataFrame:
    """The deliveries with a dismissal, each with its player_out and kind_out: read where they are stored, else joined."""
    if lg.dismissals is not None:
        return lg.dismissals
    # All dismissals of a long history are too many to broadcast, however small their files.  A match has few,
    # so they join as its list: deliveries sent to their match keep their stored order, and take less room.
    place = [c for c in DELIVERY_KEY if c != "match_id"]
    outs = by_match(lg.wicket_taken, sized_by=lg.ball_by_ball).groupBy("match_id").agg(F.collect_list(F.struct(*place, "player_out", "kind_out")).alias("_outs"))
    own = F.filter("_outs", lambda out: (out["innings_no"] == F.col("innings_no")) & (out["over_id"] == F.col("over_id")) & (out["ball_id"] == F.col("ball_id")))
    named = F.transform(own, lambda out: F.struct(out["player_out"].alias("player_out"), out["kind_out"].alias("kind_out")))
    return by_match(lg.ball_by_ball).join(outs.hint("shuffle_hash"), "match_id").select(*lg.ball_by_ball.columns, F.inline(named))


def balls_and_wickets(lg: League, counts: Column) -> DataFrame:
    """All deliveries, and those whose dismissal `counts` once more, to be summed together without a join.

    The column `wicket` is 0 for a delivery and 1 for a dismissal, whose
    runs_scored is NULL.  So count("runs_scored") gives the balls, and the sums
    of runs_scored and wicket the runs and wickets.
    """
    wickets = dismissed(lg).where(counts).withColumn("runs_scored", F.lit(None).cast("int"))
    return lg.ball_by_ball.withColumn("wicket", F.lit(0)).unionByName(
        wickets.select(*lg.ball_by_ball.columns, F.lit(1).alias("wicket"))
    )


def credited_league_wide(kind: Column) -> Column:
    """kind_out is known and counts for the bowler in the league-wide figures."""
    return ~kind.isin(*NOT_BOWLER_KINDS)


def season_of_match(lg: League) -> DataFrame:
    return lg.matches.select("match_id", "season_id")


def team_name_of(lg: League, team: int) -> Column:
    """The team's name as an uncorrelated scalar subquery; NULL when the team is unknown.

    team_id is the team table's key, so the subquery yields at most one row
    and is computed once per query, however many rows use it.
    """
    return lg.team.where(F.col("team_id") == F.lit(team)).select("team_name").scalar()


def with_team_name(df: DataFrame, lg: League, team: int) -> DataFrame:
    """`df` with the team's name as `team_name`; no rows when the team is unknown.

    This is the inner join of every row with the team's single row, written
    as a scalar subquery so no row pairing is planned.
    """
    return df.withColumn("team_name", team_name_of(lg, team)).where(F.col("team_name").isNotNull())


# The fact feeds a team slice cuts; dimensions and matches stay whole.
SLICED_FEEDS = ["ball_by_ball", "wicket_taken", "extra_runs", "player_match"]


def team_slice(lg: League, validated_against: DataFrame, team: int) -> League:
    """The clean league with its fact feeds cut to the matches the team is a side of.

    Every focus-team analysis reaches facts only through the team's own
    matches (its batting, its bowling, its rosters, or all deliveries of its
    matches), so it gives the same result on this slice as on the whole
    league while reading about a fifth of the facts.  Match membership
    follows `validated_against`, the matches table the feeds were checked
    against, so facts of a match that was itself quarantined stay in.
    Dimensions and matches are kept whole: league-wide toss figures and the
    league's latest seasons need every match.  Deliveries are cut by a filter
    the Parquet scan can push down, since a valid delivery of the team's
    match always has the team batting or bowling.
    """
    ids = validated_against.where(plays_in(team)).select("match_id")
    return lg.with_tables(
        dismissals=dismissed(lg).where(takes_part(team)),
        ball_by_ball=lg.ball_by_ball.where(takes_part(team)),
        wicket_taken=lg.wicket_taken.join(ids, "match_id", "left_semi"),
        extra_runs=lg.extra_runs.join(ids, "match_id", "left_semi"),
        player_match=lg.player_match.join(ids, "match_id", "left_semi"),
    )
