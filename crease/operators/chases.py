"""How likely a chase is to succeed, after every over."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.operators.innings import match_timeline
from crease.sources.league import League
from crease.sources.sinks import Steps

OVERS = 20
#: Keeps weights finite where a sign alone decides, as no chase succeeds after its last over.
PENALTY = 1e-5


def chase_states(lg: League) -> DataFrame:
    """Every chase after each over bowled in it: season_id, match_id, over_id, score, runs_needed, wickets, succeeded.

    A chase is a second innings after a first one with deliveries, in a match
    of the clean matches.  Runs include extras.
    """
    return (
        match_timeline(lg)
        .where((F.col("innings_no") == 2) & F.col("runs_needed").isNotNull() & F.col("season_id").isNotNull())
        .groupBy("season_id", "match_id", "over_id")
        .agg(F.max("score").alias("score"), F.min("runs_needed").alias("runs_needed"), F.max("wickets").alias("wickets"))
        .withColumn("succeeded", F.min("runs_needed").over(Window.partitionBy("match_id")) == 0)
    )


def signs(overs: int) -> list[Column]:
    """What a chance is learned from.

    The runs still to come grow with the overs left, and their spread with the
    root of these.  So the runs needed, the overs left, the wickets down and what
    the first innings' pace would still bring count in units of that spread.
    """
    left = F.greatest(F.lit(overs) - F.col("over_id"), F.lit(0))
    spread = F.sqrt(left + 1)
    at_pace = (F.col("score") + F.col("runs_needed")) * left / overs
    parts = [F.lit(1), at_pace, F.col("runs_needed"), left, F.col("wickets"), F.col("wickets") * left]
    return [*[part / spread for part in parts], (left == 0).cast("double")]


def learned_chance(earlier: DataFrame, overs: int) -> Column:
    """The chance of a chase with runs still needed, by logistic regression on `earlier` chases; NULL if there are none.

    Chases in the same state are counted first.  There are only so many states
    (over, score, runs needed, wickets), so learning takes no longer with more seasons.
    """
    states = earlier.where(F.col("runs_needed") > 0).groupBy("over_id", "score", "runs_needed", "wickets", "succeeded").agg(F.count(F.lit(1)).alias("times"))
    names = [f"sign_{i}" for i in range(len(signs(overs)))]
    rows = states.select(F.col("succeeded").cast("double").alias("label"), F.col("times").cast("double"), *[s.alias(n) for s, n in zip(signs(overs), names)])
    successes = dict(states.groupBy("succeeded").agg(F.sum("times")).collect())
    if len(successes) < 2:  # all ended alike, or none ever needed a run after an over
        share = earlier.agg(F.avg(F.col("succeeded").cast("double"))).first()[0]
        return F.lit(share).cast("double")
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    model = LogisticRegression(weightCol="times", regParam=PENALTY).fit(vectors)
    score = sum((F.lit(float(w)) * sign for w, sign in zip(model.coefficients, signs(overs))), F.lit(float(model.intercept)))
    return 1 / (1 + F.exp(-score))


def chase_chances(lg: League, overs: int = OVERS) -> DataFrame:
    """The chases of the latest season that has any, after each over: match_id, over_id, runs_needed, chance, succeeded.

    `chance` is learned from the chases of earlier seasons and depends on nothing
    but the over, the score, the runs still needed and the wickets down when the over ends.
    It is 1 once no run is needed, and else NULL if there is no earlier chase.
    """
    states = Steps(lg.matches.sparkSession, "chases").keep(chase_states(lg))
    latest = F.lit(states.agg(F.max("season_id")).first()[0])
    chance = learned_chance(states.where(F.col("season_id") < latest), overs)
    return states.where(F.col("season_id") == latest).select(
        "match_id", "over_id", "runs_needed", F.when(F.col("runs_needed") == 0, 1.0).otherwise(chance).alias("chance"), "succeeded"
    )
