"""The team report job: every focus-team analysis for one team, each written as a table."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from crease.operators import batting, bowling, seasons, squad, venues
from crease.plans.load import (
    load_league,
    materialized_team_slice,
    read_clean_league,
    read_team_slice,
    write_team_slice,
)
from crease.sources.league import League, read_table
from crease.sources.sinks import TargetExistsError, path_exists, write_new_table

FOCUS_TEAM = 2

# The focus-team analyses in report order: (name, function, has a corrected form).
TEAM_ANALYSES: list[tuple[str, Callable[..., DataFrame], bool]] = [
    ("first_season_runs", batting.first_season_runs, True),
    ("players_over_age", squad.players_over_age, True),
    ("season_wins", seasons.season_wins, False),
    ("top_strike_rates", batting.top_strike_rates, False),
    ("batting_averages", batting.batting_averages, False),
    ("wicket_averages", bowling.wicket_averages, True),
    ("above_average_all_rounders", squad.above_average_all_rounders, True),
    ("venue_record", venues.venue_record, False),
    ("wickets_by_bowling_style", bowling.wickets_by_bowling_style, True),
    ("season_trend", seasons.season_trend, True),
    ("season_win_rate", seasons.season_win_rate, False),
    ("runs_per_match", batting.runs_per_match, False),
    ("death_over_economy", bowling.death_over_economy, True),
    ("powerplay_run_rate", batting.powerplay_run_rate, True),
    ("top_order_share", batting.top_order_share, False),
    ("bowling_strike_rate", bowling.bowling_strike_rate, True),
    ("venue_bowler_ranks", venues.venue_bowler_ranks, True),
    ("batting_consistency", batting.batting_consistency, False),
    ("venue_batting", venues.venue_batting, False),
    ("toss_impact_by_team", venues.toss_impact_by_team, False),
    ("toss_impact_by_venue", venues.toss_impact_by_venue, False),
    ("top_run_scorers", batting.top_run_scorers, True),
    ("selection_scores", squad.selection_scores, True),
    ("player_versatility", squad.player_versatility, True),
    ("win_rate_with_player", squad.win_rate_with_player, True),
    ("city_performance", venues.city_performance, True),
    ("season_summary", seasons.season_summary, True),
]

# League-wide analyses among them take no team.
_LEAGUE_WIDE = {"toss_impact_by_team", "toss_impact_by_venue"}


def team_analyses(lg: League, team: int = FOCUS_TEAM, corrected: bool = False) -> dict[str, DataFrame]:
    """Every focus-team analysis as a lazy DataFrame, keyed by its name.

    With `corrected=True`, analyses that have a corrected form run it and
    are named `<name>_corrected`.
    """
    out = {}
    for name, fn, has_corrected in TEAM_ANALYSES:
        if name in _LEAGUE_WIDE:
            out[name] = fn(lg)
        elif corrected and has_corrected:
            out[f"{name}_corrected"] = fn(lg, team, corrected=True)
        else:
            out[name] = fn(lg, team)
    return out


def write_team_report(
    spark: SparkSession,
    lg: League,
    out_dir: str,
    team: int = FOCUS_TEAM,
    corrected: bool = False,
    parallelism: int = 8,
) -> DataFrame:
    """Write each analysis under `out_dir/<name>` and return (query_name, row_count).

    Fails before writing if `out_dir` exists.  The small analysis jobs are
    submitted from a few threads so the cluster runs several at once; row
    counts are read back from what was written.
    """
    if path_exists(spark, out_dir):
        raise TargetExistsError(f"output folder exists: {out_dir}")
    analyses = team_analyses(lg, team, corrected)

    def run(item: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = item
        path = f"{out_dir.rstrip('/')}/{name}"
        write_new_table(df, path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(run, analyses.items()))
    return spark.createDataFrame(counts, "query_name string, row_count bigint")


def team_report(
    spark: SparkSession,
    raw_root: str,
    out_dir: str,
    team: int = FOCUS_TEAM,
    corrected: bool = False,
    work_dir: str | None = None,
) -> DataFrame:
    """Clean a league folder, then write the team's report to `out_dir`.

    Every analysis reads written tables, never the cleaning plan: the team's
    slice of the clean league (the facts of its matches, see
    `crease.functions.relations.team_slice`), on which each analysis gives
    the same result as on the whole league.  With `work_dir`, the load job
    writes the clean tables, quarantine and slice there first; without it,
    the slice kept for this version of the raw tables and this team under the
    cluster's shared checkpoint folder is used (and written on first use).
    The raw inputs are only read.
    """
    if path_exists(spark, out_dir):
        raise TargetExistsError(f"output folder exists: {out_dir}")
    if work_dir is None:
        lg = materialized_team_slice(spark, raw_root, team)
    else:
        load_league(spark, raw_root, work_dir).collect()
        clean = read_clean_league(spark, raw_root, work_dir)
        slice_dir = f"{work_dir.rstrip('/')}/team-{int(team)}"
        write_team_slice(clean, read_table(spark, raw_root, "matches"), team, slice_dir)
        lg = read_team_slice(spark, clean, slice_dir)
    return write_team_report(spark, lg, out_dir, team, corrected)
