"""The course of innings: timelines, scorecards and partnerships.

All three need each delivery together with what else happened on it.  The
feeds are laid on top of each other, brought together by match in one shuffle,
and folded into one row per delivery; everything else happens within a match,
where the rows already are.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.relations import credits_bowler
from crease.plans.clean_sql import with_clean
from crease.sources.league import League, by_match
from crease.sources.schemas import DELIVERY_KEY
from crease.sources.sinks import write_new_table


def laid_together(*feeds: DataFrame) -> DataFrame:
    """The rows of all feeds, each with NULL in the columns it lacks, partitioned by match."""
    return by_match(reduce(lambda rows, feed: rows.unionByName(feed, allowMissingColumns=True), feeds))


def deliveries_with_events(lg: League, non_strikers: DataFrame | None = None, count_only: bool = False) -> DataFrame:
    """One row per delivery: its key, striker, non_striker, bowler, runs_scored, extra_runs and dismissals.

    `extra_runs` is 0 without extras, and `dismissals` lists player_out and
    kind_out, or is their number with `count_only`, which needs far less memory.  Extras, dismissals and non-strikers of unknown deliveries are
    left out; repeated rows of `non_strikers` count once.  The result is
    partitioned by match.
    """
    feeds = [
        lg.ball_by_ball.select(*DELIVERY_KEY, "striker", "bowler", "runs_scored"),
        lg.extra_runs.select(*DELIVERY_KEY, "extra_runs"),
        lg.wicket_taken.select(*DELIVERY_KEY, F.struct("player_out", "kind_out").alias("dismissal")),
    ]
    if non_strikers is not None:
        feeds.append(non_strikers.select(*DELIVERY_KEY, "non_striker"))
    ends = [F.max("non_striker").alias("non_striker")] if non_strikers is not None else []
    return (
        laid_together(*feeds)
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max("striker").alias("striker"),
            *ends,
            F.max("bowler").alias("bowler"),
            F.max("runs_scored").alias("runs_scored"),
            F.coalesce(F.sum("extra_runs"), F.lit(0)).alias("extra_runs"),
            (F.count if count_only else F.collect_list)("dismissal").alias("dismissals"),
        )
        .where(F.col("runs_scored").isNotNull())
    )


def match_timeline(lg: League) -> DataFrame:
    """After every delivery: the score, the wickets down and, in a chase, the runs still needed.

    An innings runs by over, then ball, whenever a delivery was recorded.
    ball_runs includes extras.  Dismissals of all kinds count as wickets.
    runs_needed is NULL in the first innings, and if that had no delivery.
    season_id is NULL for a match that is not in the clean matches.
    """
    so_far = Window.partitionBy("match_id", "innings_no").orderBy("over_id", "ball_id").rowsBetween(Window.unboundedPreceding, 0)
    ball_runs = (F.col("runs_scored") + F.col("extra_runs")).cast("long")
    first_total = F.sum(F.when(F.col("innings_no") == 1, F.col("ball_runs"))).over(Window.partitionBy("match_id"))
    course = (
        deliveries_with_events(lg, count_only=True)
        .select(*DELIVERY_KEY, ball_runs.alias("ball_runs"), F.col("dismissals").alias("outs"))
        .withColumn("score", F.sum("ball_runs").over(so_far))
        .withColumn("wickets", F.sum("outs").over(so_far))
        .withColumn("first_total", first_total)
    )
    needed = F.when((F.col("innings_no") == 2) & F.col("first_total").isNotNull(), F.greatest(F.col("first_total") + 1 - F.col("score"), F.lit(0)))
    return course.join(lg.matches.select("match_id", "season_id"), "match_id", "left").select(
        "season_id", *DELIVERY_KEY, "ball_runs", "score", "wickets", needed.alias("runs_needed")
    )


def partnership_runs(lg: League, non_strikers: DataFrame) -> DataFrame:
    """Runs that each pair of batters added in an innings, whoever was on strike.

    A delivery whose other batter is unknown, or given as the striker too,
    belongs to the striker alone: batter_2 is then NULL.
    """
    striker, other = F.col("striker"), F.col("non_striker")
    paired = other.isNotNull() & (other != striker)
    return (
        deliveries_with_events(lg, non_strikers)
        .withColumn("batter_1", F.when(paired, F.least(striker, other)).otherwise(striker))
        .withColumn("batter_2", F.when(paired, F.greatest(striker, other)))
        .groupBy("match_id", "innings_no", "batter_1", "batter_2")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.sum("runs_scored").cast("long").alias("bat_runs"),
            F.sum("extra_runs").cast("long").alias("extras"),
            F.sum(F.col("runs_scored") + F.col("extra_runs")).cast("long").alias("total_runs"),
        )
    )


def batting_cards(deliveries: DataFrame, player: DataFrame) -> DataFrame:
    """Per innings and batter: runs, balls, fours, sixes, and how they were out.

    `deliveries` comes from `deliveries_with_events`.  Everyone counts who was
    striker, non-striker or out.  The last dismissal of a batter tells how and by whom;
    nobody is credited with a run out or a dismissal of unknown kind.
    """
    runs, nothing = F.col("runs_scored"), F.lit(0)

    def part(who: Column, balls: Column, scored: Column, out: Column) -> Column:
        return F.struct(who.alias("player_id"), balls.alias("balls"), scored.alias("runs"), out.alias("out"))

    def out(d: Column) -> Column:
        return F.struct("over_id", "ball_id", d["kind_out"].alias("kind"), F.when(credits_bowler(d["kind_out"]), F.col("bowler")).alias("bowler"))

    not_out = F.lit(None).cast("struct<over_id: int, ball_id: int, kind: string, bowler: bigint>")
    parts = F.concat(
        F.array(part(F.col("striker"), F.lit(1), runs, not_out), part(F.col("non_striker"), nothing, nothing, not_out)),
        F.transform("dismissals", lambda d: part(d["player_out"], nothing, nothing, out(d))),
    )
    cards = (
        deliveries.select("match_id", "innings_no", F.inline(parts))
        .where(F.col("player_id").isNotNull())
        .groupBy("match_id", "innings_no", "player_id")
        .agg(
            F.sum("runs").cast("long").alias("runs"),
            F.sum("balls").cast("long").alias("balls"),
            F.count_if(F.col("runs") == 4).alias("fours"),
            F.count_if(F.col("runs") == 6).alias("sixes"),
            F.max("out").alias("out"),
        )
    )
    return cards.join(player.select("player_id", "player_name"), "player_id", "left").select(
        "match_id",
        "innings_no",
        "player_id",
        "player_name",
        "runs",
        "balls",
        "fours",
        "sixes",
        F.col("out").isNotNull().alias("is_out"),
        F.col("out.kind").alias("how_out"),
        F.col("out.bowler").alias("bowler"),
    )


def bowling_cards(deliveries: DataFrame) -> DataFrame:
    """Per innings and bowler: deliveries, runs off the bat conceded and credited wickets."""
    credited = F.size(F.filter("dismissals", lambda d: credits_bowler(d["kind_out"])))
    return deliveries.groupBy("match_id", "innings_no", "bowler").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("runs_scored").cast("long").alias("runs_conceded"),
        F.sum(credited).cast("long").alias("wickets"),
    )


def write_scorecards(lg: League, non_strikers: DataFrame, out_dir: str) -> None:
    """Write the cards of all matches as the new tables `batting` and `bowling` under `out_dir`.

    Both are made from the same deliveries, which are kept for the second one.
    """
    deliveries = deliveries_with_events(lg, non_strikers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_new_table(batting_cards(deliveries, lg.player), f"{out_dir}/batting")
        write_new_table(bowling_cards(deliveries), f"{out_dir}/bowling")
    finally:
        deliveries.unpersist()


# Reference queries, for DuckDB.

_EVENTS = """,
extras AS (SELECT match_id, innings_no, over_id, ball_id, sum(extra_runs) AS extra FROM clean_extras GROUP BY ALL),
outs AS (SELECT match_id, innings_no, over_id, ball_id, count(*) AS n_out FROM clean_wickets GROUP BY ALL),
ends AS (SELECT match_id, innings_no, over_id, ball_id, max(non_striker) AS other FROM non_strikers GROUP BY ALL)
"""

MATCH_TIMELINE_SQL = with_clean(_EVENTS.rstrip() + """,
course AS (
    SELECT d.*, runs_scored + coalesce(extra, 0) AS ball_runs,
           sum(runs_scored + coalesce(extra, 0)) OVER innings AS score,
           sum(coalesce(n_out, 0)) OVER innings AS wickets
    FROM clean_deliveries d
    LEFT JOIN extras USING (match_id, innings_no, over_id, ball_id)
    LEFT JOIN outs USING (match_id, innings_no, over_id, ball_id)
    WINDOW innings AS (PARTITION BY match_id, innings_no ORDER BY over_id, ball_id ROWS UNBOUNDED PRECEDING)
),
targets AS (SELECT match_id, max(score) + 1 AS target FROM course WHERE innings_no = 1 GROUP BY match_id)
SELECT season_id, c.match_id, innings_no, over_id, ball_id, CAST(ball_runs AS BIGINT) AS ball_runs,
       CAST(score AS BIGINT) AS score, CAST(wickets AS BIGINT) AS wickets,
       CAST(CASE WHEN innings_no = 2 AND target IS NOT NULL THEN greatest(target - score, 0) END AS BIGINT) AS runs_needed
FROM course c LEFT JOIN targets t ON t.match_id = c.match_id LEFT JOIN clean_matches m ON m.match_id = c.match_id
""")

PARTNERSHIP_RUNS_SQL = with_clean(_EVENTS.rstrip() + """,
pairs AS (
    SELECT match_id, innings_no, runs_scored, coalesce(extra, 0) AS extra, striker,
           CASE WHEN other <> striker THEN other END AS other
    FROM clean_deliveries
    LEFT JOIN extras USING (match_id, innings_no, over_id, ball_id)
    LEFT JOIN ends USING (match_id, innings_no, over_id, ball_id)
)
SELECT match_id, innings_no, least(striker, other) AS batter_1, CASE WHEN other IS NOT NULL THEN greatest(striker, other) END AS batter_2,
       count(*) AS deliveries, CAST(sum(runs_scored) AS BIGINT) AS bat_runs, CAST(sum(extra) AS BIGINT) AS extras,
       CAST(sum(runs_scored + extra) AS BIGINT) AS total_runs
FROM pairs GROUP BY ALL
""")

BATTING_CARDS_SQL = with_clean("""
, at_the_crease AS (
    SELECT match_id, innings_no, striker AS player_id, runs_scored AS runs, 1 AS balls FROM clean_deliveries
    UNION ALL
    SELECT match_id, innings_no, non_striker, 0, 0 FROM non_strikers SEMI JOIN clean_deliveries USING (match_id, innings_no, over_id, ball_id)
    UNION ALL
    SELECT match_id, innings_no, player_out, 0, 0 FROM clean_wickets SEMI JOIN clean_deliveries USING (match_id, innings_no, over_id, ball_id)
),
last_out AS (
    SELECT w.match_id, w.innings_no, player_out AS player_id, kind_out, CASE WHEN kind_out <> 'run out' THEN bowler END AS bowler
    FROM clean_wickets w JOIN clean_deliveries USING (match_id, innings_no, over_id, ball_id)
    QUALIFY row_number() OVER (PARTITION BY w.match_id, w.innings_no, player_out ORDER BY over_id DESC, ball_id DESC) = 1
),
cards AS (
    SELECT match_id, innings_no, player_id, CAST(sum(runs) AS BIGINT) AS runs, CAST(sum(balls) AS BIGINT) AS balls,
           count(*) FILTER (runs = 4) AS fours, count(*) FILTER (runs = 6) AS sixes
    FROM at_the_crease WHERE player_id IS NOT NULL GROUP BY ALL
)
SELECT c.match_id, c.innings_no, c.player_id, player_name, runs, balls, fours, sixes,
       o.player_id IS NOT NULL AS is_out, kind_out AS how_out, bowler
FROM cards c
LEFT JOIN last_out o ON o.match_id = c.match_id AND o.innings_no = c.innings_no AND o.player_id = c.player_id
LEFT JOIN player p ON p.player_id = c.player_id
""")
