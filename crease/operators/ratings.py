"""Rating teams by whom they beat, and players and venues by their own part in the scoring."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.league import League
from crease.sources.sinks import Steps

#: A bound on the error of each strength's logarithm: 0.05 %.
TOLERANCE = 5e-4

#: Whose effects make up the runs expected off a delivery, and the columns that name them.
ROLES = {"batter": "striker", "bowler": "bowler", "venue": "venue_id"}
#: A bound on the error of each effect, as a part of the mean runs of a delivery.
EFFECT_TOLERANCE = 1e-4


def team_strength(lg: League, tolerance: float = TOLERANCE) -> DataFrame:
    """Every team's strength, from all decided matches: team_id, team_name, played, won, strength.

    A team of strength r is expected to win r / (r + s) of its matches against
    one of strength s.  Strengths are such that, for each team, the wins beyond
    those expected equal the logarithm of its strength.  So 1 is a team that
    won as often as expected, and few matches can't make a strength extreme.

    The equations are solved for all teams at once.  In each step, every team
    moves by what its equation is off, divided by a bound on how fast that
    changes; momentum carries moves on while they go the right way.  A step
    joins one row per pair of teams that met to the strengths so far.  No
    logarithm is further from its solution than the largest amount by which an
    equation is off, so the steps end when that is within `tolerance`.
    """
    decided = lg.matches.where(F.col("match_winner").isNotNull())
    sides = F.array(F.struct(F.col("team_1").alias("team_id"), F.col("team_2").alias("other")), F.struct(F.col("team_2").alias("team_id"), F.col("team_1").alias("other")))
    met = decided.select("match_winner", F.inline(sides)).groupBy("team_id", "other").agg(
        F.count(F.lit(1)).alias("met"), F.count_if(F.col("match_winner") == F.col("team_id")).alias("beat")
    )
    steps = Steps(lg.matches.sparkSession, "team-strength")
    pairs = steps.keep(met)
    teams = pairs.groupBy("team_id").agg(F.sum("met").alias("played"), F.sum("beat").alias("won"))
    # Logarithms of strengths: `at` is where the equations are evaluated, `now` and `before` are the last two results.
    state = teams.select("*", *[F.lit(0.0).alias(c) for c in ("at", "now", "before")])
    speed, turns = 0.0, 0
    while True:
        expected = (
            pairs.join(state.select(F.col("team_id").alias("other"), F.col("at").alias("other_at")), "other")
            .join(state.select("team_id", "at"), "team_id")
            .groupBy("team_id")
            .agg(F.sum(F.col("met") / (1 + F.exp(F.col("other_at") - F.col("at")))).alias("expected"))
        )
        off = F.col("won") - F.col("expected") - F.col("at")
        state = steps.replace(
            state.join(expected, "team_id")
            .withColumn("off", off)
            .select("team_id", "played", "won", "at", "off", (F.col("at") + F.col("off") / (1 + F.col("played") / 2)).alias("now"), F.col("now").alias("before"))
        )
        largest, onward, mean = state.agg(F.max(F.abs("off")), F.sum(F.col("off") * (F.col("now") - F.col("before"))), F.avg("now")).first()
        if largest is None or largest <= tolerance:
            break
        turns = turns + 1 if onward >= 0 else 0
        speed = turns / (turns + 3)
        # All logarithms add up to 0 in the solution.
        ahead = F.col("now") + speed * (F.col("now") - F.col("before")) - mean
        state = state.withColumn("at", ahead).withColumn("now", F.col("now") - mean)
    return state.join(lg.team.select("team_id", "team_name"), "team_id", "left").select(
        "team_id", "team_name", "played", "won", F.exp("at").alias("strength")
    )


def by_role(cells: DataFrame, **sums: str) -> DataFrame:
    """Sums over the deliveries of each batter, bowler and venue: role, id and the named sums."""
    each = F.array(*[F.struct(F.lit(role).alias("role"), F.col(column).alias("id")) for role, column in ROLES.items()])
    return (
        cells.select(*sums.values(), F.inline(each))
        .where(F.col("id").isNotNull())
        .groupBy("role", "id")
        .agg(*[F.sum(column).alias(name) for name, column in sums.items()])
    )


def scoring_ratings(lg: League, penalty: float = 100.0, tolerance: float = EFFECT_TOLERANCE) -> DataFrame:
    """Runs a delivery of every batter, bowler and venue, adjusted for whom and where they met.

    Columns role, id, name, deliveries, raw_runs, adjusted_runs.  The runs
    expected off a delivery are the mean of all deliveries plus the effects of its
    batter, its bowler and its venue (none if that is unknown).  The effects make
    the squared errors, plus `penalty` (above 0) times the squared effects, as
    small as possible.  adjusted_runs is the mean plus the effect.

    Deliveries are summed once by batter, bowler and venue.  The equations are
    then solved by conjugate gradients: in each step all effects move together,
    and a join of the moves to those sums tells how far each equation changes.  No
    effect is further from the solution than the length of what all equations are
    off, divided by the penalty; the steps end when that is small.
    """
    steps = Steps(lg.matches.sparkSession, "scoring-ratings")
    cells = steps.keep(
        lg.ball_by_ball.join(lg.matches.select("match_id", "venue_id"), "match_id", "left")
        .groupBy(*ROLES.values())
        .agg(F.count(F.lit(1)).alias("balls"), F.sum("runs_scored").alias("runs"))
    )
    balls, runs = cells.agg(F.sum("balls"), F.sum("runs")).first()
    mean = runs / balls if balls else 0.0
    off, weight, move, change = (F.col(c) for c in ("off", "weight", "move", "change"))
    state = (
        by_role(cells, deliveries="balls", runs="runs")
        .withColumns({"weight": F.col("deliveries") + penalty, "effect": F.lit(0.0), "off": F.col("runs") - mean * F.col("deliveries")})
        .withColumn("move", off / weight)
    )
    while True:
        state = steps.replace(state)
        moved = cells
        for role, column in ROLES.items():
            moved = moved.join(state.where(F.col("role") == role).select(F.col("id").alias(column), move.alias(f"{role}_move")), column, "left")
        together = sum((F.coalesce(f"{role}_move", F.lit(0.0)) for role in ROLES), F.lit(0.0))
        pulls = by_role(moved.withColumn("pull", F.col("balls") * together), pull="pull")
        state = steps.replace(state.join(pulls, ["role", "id"]).withColumn("change", F.col("pull") + penalty * move).drop("pull"))
        length, now, along, mixed, changed = state.agg(
            F.sum(off * off), F.sum(off * off / weight), F.sum(move * change), F.sum(off * change / weight), F.sum(change * change / weight)
        ).first()
        if not length or math.sqrt(length) <= penalty * tolerance * abs(mean):
            break
        far = now / along
        onward = max(now - 2 * far * mixed + far * far * changed, 0.0) / now
        state = (
            state.withColumns({"effect": F.col("effect") + far * move, "off": off - far * change})
            .withColumn("move", off / weight + onward * move)
            .drop("change")
        )
    players = lg.player.select(F.explode(F.array(F.lit("batter"), F.lit("bowler"))).alias("role"), F.col("player_id").alias("id"), F.col("player_name").alias("name"))
    names = players.unionByName(lg.venue.select(F.lit("venue").alias("role"), F.col("venue_id").alias("id"), F.col("venue_name").alias("name")))
    return state.join(names, ["role", "id"], "left").select(
        "role", "id", "name", "deliveries", (F.col("runs") / F.col("deliveries")).alias("raw_runs"), (F.col("effect") + mean).alias("adjusted_runs")
    )
