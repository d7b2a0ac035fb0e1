"""One wide table of all deliveries, for dashboards and spreadsheets that can't join.

The table is a folder of versions: one of all seasons, then one for each season
refreshed since.  A refresh only adds a version, so whoever is reading the table
meanwhile is not disturbed, and no file is ever changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.innings import laid_together
from crease.plans.clean_sql import with_clean
from crease.sources.league import League
from crease.sources.schemas import DELIVERY_KEY
from crease.sources.sinks import list_dirs, path_exists, touch, write_new_table

FLAT_SCHEMA = """
    season_id int, match_date date, match_id long, innings_no int, over_id int, ball_id int, venue_name string, city_name string,
    team_batting long, batting_team_name string, team_bowling long, bowling_team_name string,
    striker long, striker_name string, non_striker long, non_striker_name string,
    bowler long, bowler_name string, bowling_style string, runs_scored int, extra_type string, extra_runs int,
    is_wicket boolean, kind_out string, player_out long, player_out_name string
"""
COLUMNS = [column.split()[0] for column in FLAT_SCHEMA.split(",")]
ALL_SEASONS = "all"
COMPLETE = "_complete"


def with_name(df: DataFrame, column: str, dimension: DataFrame, name: str) -> DataFrame:
    """`df` with the name that `dimension` (id, name) has for the id in `column`; NULL where it has none."""
    return df.join(dimension.toDF(column, name), column, "left")


def flat_deliveries(lg: League, non_strikers: DataFrame, season: int | None = None) -> DataFrame:
    """Every delivery with the names of all that it refers to; only those of one season if `season` is given.

    What is unknown is NULL, and never drops a delivery: season, date, venue and
    city if the match is not in the clean matches, the other batter, a player
    or style without a name.  extra_runs is 0 without extras.  Repeated rows of
    `non_strikers` count once.  All feeds go to their match in one shuffle, where
    the rows of a delivery become one.  Names of players out are looked up
    before, as most deliveries have none.
    """
    matches, feeds = lg.matches, [lg.ball_by_ball, lg.extra_runs, lg.wicket_taken, non_strikers]
    if season is not None:
        matches = matches.where(F.col("season_id") == F.lit(season))
        feeds = [feed.join(matches.select("match_id"), "match_id", "left_semi") for feed in feeds]
    deliveries, extras, wickets, ends = feeds
    players = lg.player.select("player_id", "player_name")
    styles = lg.player.select("player_id", F.col("bowling_skill").alias("bowling_id")).join(
        lg.bowling_style.select("bowling_id", F.col("bowling_skill").alias("bowling_style")), "bowling_id"
    )
    grounds = lg.venue.join(lg.city, "city_id", "left").select("venue_id", "venue_name", "city_name")
    played = matches.join(grounds, "venue_id", "left").select("match_id", "season_id", "match_date", "venue_name", "city_name")
    facts = ["team_batting", "team_bowling", "striker", "bowler", "runs_scored"]
    together = laid_together(
        deliveries.select(*DELIVERY_KEY, *facts),
        extras.select(*DELIVERY_KEY, F.struct("extra_type", "extra_runs").alias("extra")),
        with_name(wickets, "player_out", players, "player_out_name").select(
            *DELIVERY_KEY, F.struct("kind_out", "player_out", "player_out_name").alias("dismissal")
        ),
        ends.select(*DELIVERY_KEY, "non_striker"),
    )
    flat = (
        together.groupBy(*DELIVERY_KEY)
        .agg(*[F.max(c).alias(c) for c in [*facts, "non_striker"]], *[F.collect_list(c).alias(c) for c in ["extra", "dismissal"]])
        .where(F.col("runs_scored").isNotNull())
        .withColumn("extra", F.explode_outer("extra"))
        .withColumn("dismissal", F.explode_outer("dismissal"))
        .select(
            *DELIVERY_KEY, *facts, "non_striker", "extra.extra_type", F.coalesce("extra.extra_runs", F.lit(0)).alias("extra_runs"),
            F.col("dismissal").isNotNull().alias("is_wicket"), "dismissal.kind_out", "dismissal.player_out", "dismissal.player_out_name",
        )
        .join(played.hint("shuffle_hash"), "match_id", "left")
    )
    teams = lg.team.select("team_id", "team_name")
    for column, dimension, name in [
        ("team_batting", teams, "batting_team_name"),
        ("team_bowling", teams, "bowling_team_name"),
        ("striker", players, "striker_name"),
        ("non_striker", players, "non_striker_name"),
        ("bowler", players, "bowler_name"),
        ("bowler", styles.select("player_id", "bowling_style"), "bowling_style"),
    ]:
        flat = with_name(flat, column, dimension, name)
    return flat.select(*COLUMNS)


def write_flat(flat: DataFrame, target: str, season: int | None = None) -> None:
    """Store `flat` as the table at `target`, or as the new state of one season of it.

    With a season, `flat` has that season's rows: they take the place of those
    stored before, and all other seasons stay as they are.  One writer at a time.
    """
    spark = flat.sparkSession
    number = len(list_dirs(spark, target)) + 1
    version = f"{target.rstrip('/')}/{number:06d}-{ALL_SEASONS if season is None else season}"
    write_new_table(flat, version)
    touch(spark, f"{version}/{COMPLETE}")


def read_flat(spark: SparkSession, target: str) -> DataFrame:
    """The table at `target`: each season as last written.  Versions whose writing was cut short don't count."""
    newest: dict[str, str] = {}
    for version in list_dirs(spark, target):
        if path_exists(spark, f"{version}/{COMPLETE}"):
            season = version.rsplit("/", 1)[-1].split("-", 1)[1]
            newest = {season: version} if season == ALL_SEASONS else newest | {season: version}
    table = spark.createDataFrame([], FLAT_SCHEMA)
    whole = newest.pop(ALL_SEASONS, None)
    if whole:
        table = spark.read.schema(FLAT_SCHEMA).parquet(whole)
        if newest:
            table = table.where(F.col("season_id").isNull() | ~F.col("season_id").isin(*map(int, newest)))
    return table.unionByName(spark.read.schema(FLAT_SCHEMA).parquet(*newest.values())) if newest else table


FLAT_DELIVERIES_SQL = with_clean("""
SELECT season_id, match_date, d.match_id, d.innings_no, d.over_id, d.ball_id, venue_name, city_name,
       d.team_batting, batting.team_name AS batting_team_name, d.team_bowling, fielding.team_name AS bowling_team_name,
       d.striker, s.player_name AS striker_name, n.non_striker, o.player_name AS non_striker_name,
       d.bowler, b.player_name AS bowler_name, style.bowling_skill AS bowling_style, d.runs_scored,
       e.extra_type, coalesce(e.extra_runs, 0) AS extra_runs, w.match_id IS NOT NULL AS is_wicket,
       w.kind_out, w.player_out, p.player_name AS player_out_name
FROM clean_deliveries d
LEFT JOIN clean_matches m ON m.match_id = d.match_id
LEFT JOIN venue v ON v.venue_id = m.venue_id
LEFT JOIN city c ON c.city_id = v.city_id
LEFT JOIN team batting ON batting.team_id = d.team_batting
LEFT JOIN team fielding ON fielding.team_id = d.team_bowling
LEFT JOIN player s ON s.player_id = d.striker
LEFT JOIN player b ON b.player_id = d.bowler
LEFT JOIN bowling_style style ON style.bowling_id = b.bowling_skill
LEFT JOIN (SELECT DISTINCT * FROM non_strikers) n
       ON (n.match_id, n.innings_no, n.over_id, n.ball_id) = (d.match_id, d.innings_no, d.over_id, d.ball_id)
LEFT JOIN player o ON o.player_id = n.non_striker
LEFT JOIN clean_extras e
       ON (e.match_id, e.innings_no, e.over_id, e.ball_id) = (d.match_id, d.innings_no, d.over_id, d.ball_id)
LEFT JOIN clean_wickets w
       ON (w.match_id, w.innings_no, w.over_id, w.ball_id) = (d.match_id, d.innings_no, d.over_id, d.ball_id)
LEFT JOIN player p ON p.player_id = w.player_out
""")
