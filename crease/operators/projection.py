"""Projecting an innings' final runs from its first overs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.league import League

POWERPLAY = 6


def innings_so_far(lg: League, overs: int) -> DataFrame:
    """Per innings: what is known after `overs` overs, and its final runs.

    Columns season_id, match_id, innings_no, balls and runs_so_far, wickets
    (dismissals of any kind so far), to_chase (the runs still needed in a second
    innings, else 0) and actual_runs.  Runs are those off the bat.
    """
    early = F.col("over_id") <= overs
    scored = lg.ball_by_ball.groupBy("match_id", "innings_no").agg(
        F.count_if(early).alias("balls"),
        F.coalesce(F.sum(F.when(early, F.col("runs_scored"))), F.lit(0)).cast("long").alias("runs_so_far"),
        F.sum("runs_scored").cast("long").alias("actual_runs"),
    )
    lost = lg.wicket_taken.where(early).groupBy("match_id", "innings_no").agg(F.count(F.lit(1)).alias("wickets"))
    first = F.max(F.when(F.col("innings_no") == 1, F.col("actual_runs"))).over(Window.partitionBy("match_id"))
    to_chase = F.when(F.col("innings_no") == 2, F.greatest(first + 1 - F.col("runs_so_far"), F.lit(0)))
    return (
        scored.join(lost, ["match_id", "innings_no"], "left")
        .join(lg.matches.select("match_id", "season_id"), "match_id")
        .withColumn("wickets", F.coalesce("wickets", F.lit(0)))
        .withColumn("to_chase", F.coalesce(to_chase, F.lit(0)))
    )


def signs(overs: int) -> list[Column]:
    """What the rest of an innings is projected from: besides the score so far, wickets and the chase.

    A chase ends at its target, so its last part counts less the closer the
    target is: runs to chase enter up to three levels as well.
    """
    first, chase = (F.col("innings_no") == 1).cast("double"), F.col("to_chase")
    ways = [F.least(chase, F.lit(level * (20 - overs))) for level in (4, 7, 10)]
    of_both = [F.lit(1.0), F.col("runs_so_far"), F.col("wickets")]
    return [x.cast("double") for x in [*[first * x for x in of_both], *[(1 - first) * x for x in of_both], *ways, chase]]


def innings_projection(lg: League, overs: int = POWERPLAY) -> DataFrame:
    """Project the innings of the latest season from their first overs: match_id, innings_no, runs_so_far, projected_runs, actual_runs.

    The runs still to come are learned by least squares from all innings of
    earlier seasons.  Spark sums the products of all pairs of signs; what
    is left to solve has ten unknowns, however many innings there are.  Nothing
    that happens after the first `overs` overs enters an innings' projection,
    and it is never below the runs so far.  Without earlier seasons it is
    NULL.  Innings without a delivery in those overs are left out.
    """
    innings = innings_so_far(lg, overs)
    latest = lg.matches.agg(F.max("season_id")).first()[0]
    x = signs(overs)
    terms = [*x, (F.col("actual_runs") - F.col("runs_so_far")).cast("double")]
    sums = innings.where(F.col("season_id") < F.lit(latest)).agg(
        F.count(F.lit(1)), *[F.sum(a * b) for i, a in enumerate(terms) for b in terms[i:]]
    ).first()
    projected = F.lit(None).cast("double")
    if sums[0]:
        products = np.zeros((len(terms), len(terms)))
        products[np.triu_indices(len(terms))] = sums[1:]
        products = np.maximum(products, products.T)
        weights = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-12)[0]
        to_come = sum((F.lit(float(w)) * sign for w, sign in zip(weights, x)), F.lit(0.0))
        projected = F.col("runs_so_far") + F.greatest(to_come, F.lit(0.0))
    return innings.where((F.col("season_id") == F.lit(latest)) & (F.col("balls") > 0)).select(
        "match_id", "innings_no", "runs_so_far", projected.alias("projected_runs"), "actual_runs"
    )
