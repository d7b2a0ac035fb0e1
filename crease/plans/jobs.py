"""Every analysis as a job over a league folder.

Each function takes a session and the folder holding the ten league tables
(`<root>/<table>.parquet`) and returns the analysis for the focus team (id 2)
with its default parameters.  The analyses read the clean league, which is
cleaned from the raw tables once per version of those tables and kept under
the cluster's shared checkpoint folder: cleaning the whole delivery feed
again for every analysis would dominate the work at scale.  The focus-team
analyses go one step further and read the team's slice of the clean league
(the facts of its matches), kept the same way, so each scans about a fifth
of the facts.  The cleaning
jobs themselves always read the raw tables.  Jobs that store results write
to a new folder under the same shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import (
    batting,
    bowling,
    chases,
    factors,
    flat,
    form,
    innings,
    insights,
    league,
    projection,
    quality,
    ratings,
    revisions,
    seasons,
    squad,
    venues,
)
from crease.plans.load import ingest_table, materialized_clean_league, materialized_team_slice
from crease.plans.load import load_league as _load_league
from crease.plans.report import team_report as _team_report
from crease.sources.league import League, read_league, read_table
from crease.sources.sinks import new_run_dir, write_new_table

FOCUS_TEAM = 2


def clean(spark: SparkSession, root: str, *tables: str) -> League:
    """The clean league of a folder, or only the named clean tables: each cleaned once per version, then read."""
    return materialized_clean_league(spark, root, tables) if tables else materialized_clean_league(spark, root)


def team_league(spark: SparkSession, root: str, team: int = FOCUS_TEAM) -> League:
    """The clean league cut to the team's matches, stored once per version of the raw tables.

    The focus-team analyses give the same result on it as on the whole clean
    league (see `crease.functions.relations.team_slice`) and scan about a
    fifth of the facts.
    """
    return materialized_team_slice(spark, root, team)


def _raw(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to a new folder under the shared work folder and read it back."""
    target = new_run_dir(df.sparkSession, purpose)
    write_new_table(df, target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


# Cleaning jobs: each writes its clean table and its quarantine to a new folder.

def ingest_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "ball_by_ball", new_run_dir(spark, "ingest-deliveries"))


def ingest_wickets(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "wicket_taken", new_run_dir(spark, "ingest-wickets"))


def ingest_extras(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "extra_runs", new_run_dir(spark, "ingest-extras"))


def ingest_rosters(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "player_match", new_run_dir(spark, "ingest-rosters"))


def ingest_matches(spark: SparkSession, root: str) -> DataFrame:
    return ingest_table(spark, root, "matches", new_run_dir(spark, "ingest-matches"))


def load_league(spark: SparkSession, root: str) -> DataFrame:
    return _load_league(spark, root, new_run_dir(spark, "load-league"))


def team_report(spark: SparkSession, root: str) -> DataFrame:
    return _team_report(spark, root, new_run_dir(spark, "team-report"))


# Profiles and feed quality, over the tables as stored.

def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(read_table(spark, root, "ball_by_ball"))


def league_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.league_profile(read_league(spark, root))


def delivery_quality_report(spark: SparkSession, root: str) -> DataFrame:
    bbb, matches = _raw(spark, root, "ball_by_ball", "matches")
    return quality.delivery_quality_report(bbb, matches)


# The correction the original analysis applied to the team table.
RENAME_FROM = "Delhi Capitals"
RENAME_TO = "Delhi Daredevils"


def rename_team(spark: SparkSession, root: str, old: str = RENAME_FROM, new: str = RENAME_TO) -> DataFrame:
    """Rename a team and write the corrected team table to a new folder; returns what was written."""
    target = new_run_dir(spark, "team-renamed")
    write_new_table(quality.rename_team(read_table(spark, root, "team"), old, new), target)
    return spark.read.parquet(target)


# Focus-team analyses.

def first_season_runs(spark: SparkSession, root: str) -> DataFrame:
    return batting.first_season_runs(team_league(spark, root))


def first_season_runs_corrected(spark: SparkSession, root: str) -> DataFrame:
    return batting.first_season_runs(team_league(spark, root), corrected=True)


def players_over_age(spark: SparkSession, root: str) -> DataFrame:
    return squad.players_over_age(clean(spark, root, "matches", "player_match"))


def players_over_age_corrected(spark: SparkSession, root: str) -> DataFrame:
    return squad.players_over_age(clean(spark, root, "matches", "player_match"), corrected=True)


def season_wins(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_wins(clean(spark, root, "matches"))


def top_strike_rates(spark: SparkSession, root: str) -> DataFrame:
    return batting.top_strike_rates(team_league(spark, root))


def batting_averages(spark: SparkSession, root: str) -> DataFrame:
    return batting.batting_averages(team_league(spark, root))


def wicket_averages(spark: SparkSession, root: str) -> DataFrame:
    return bowling.wicket_averages(team_league(spark, root))


def wicket_averages_corrected(spark: SparkSession, root: str) -> DataFrame:
    return bowling.wicket_averages(team_league(spark, root), corrected=True)


def above_average_all_rounders(spark: SparkSession, root: str) -> DataFrame:
    return squad.above_average_all_rounders(team_league(spark, root))


def above_average_all_rounders_corrected(spark: SparkSession, root: str) -> DataFrame:
    return squad.above_average_all_rounders(team_league(spark, root), corrected=True)


def venue_record(spark: SparkSession, root: str) -> DataFrame:
    """Store the venue record as a new table and return what was written."""
    target = new_run_dir(spark, "venue-record")
    write_new_table(venues.venue_record(clean(spark, root, "matches")), target)
    return spark.read.parquet(target)


def wickets_by_bowling_style(spark: SparkSession, root: str) -> DataFrame:
    return bowling.wickets_by_bowling_style(team_league(spark, root))


def wickets_by_bowling_style_corrected(spark: SparkSession, root: str) -> DataFrame:
    return bowling.wickets_by_bowling_style(team_league(spark, root), corrected=True)


def season_trend(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_trend(team_league(spark, root))


def season_trend_corrected(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_trend(team_league(spark, root), corrected=True)


def season_win_rate(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_win_rate(clean(spark, root, "matches"))


def runs_per_match(spark: SparkSession, root: str) -> DataFrame:
    return batting.runs_per_match(team_league(spark, root))


def death_over_economy(spark: SparkSession, root: str) -> DataFrame:
    return bowling.death_over_economy(team_league(spark, root))


def death_over_economy_corrected(spark: SparkSession, root: str) -> DataFrame:
    return bowling.death_over_economy(team_league(spark, root), corrected=True)


def powerplay_run_rate(spark: SparkSession, root: str) -> DataFrame:
    return batting.powerplay_run_rate(team_league(spark, root))


def powerplay_run_rate_corrected(spark: SparkSession, root: str) -> DataFrame:
    return batting.powerplay_run_rate(team_league(spark, root), corrected=True)


def top_order_share(spark: SparkSession, root: str) -> DataFrame:
    return batting.top_order_share(team_league(spark, root))


def bowling_strike_rate(spark: SparkSession, root: str) -> DataFrame:
    return bowling.bowling_strike_rate(team_league(spark, root))


def bowling_strike_rate_corrected(spark: SparkSession, root: str) -> DataFrame:
    return bowling.bowling_strike_rate(team_league(spark, root), corrected=True)


def venue_bowler_ranks(spark: SparkSession, root: str) -> DataFrame:
    return venues.venue_bowler_ranks(team_league(spark, root))


def venue_bowler_ranks_corrected(spark: SparkSession, root: str) -> DataFrame:
    return venues.venue_bowler_ranks(team_league(spark, root), corrected=True)


def batting_consistency(spark: SparkSession, root: str) -> DataFrame:
    return batting.batting_consistency(team_league(spark, root))


def venue_batting(spark: SparkSession, root: str) -> DataFrame:
    return venues.venue_batting(team_league(spark, root))


def toss_impact_by_team(spark: SparkSession, root: str) -> DataFrame:
    return venues.toss_impact_by_team(clean(spark, root, "matches"))


def toss_impact_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return venues.toss_impact_by_venue(clean(spark, root, "matches"))


def toss_decision_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return venues.toss_decision_by_venue(clean(spark, root, "matches"))


def top_run_scorers(spark: SparkSession, root: str) -> DataFrame:
    return batting.top_run_scorers(team_league(spark, root))


def top_run_scorers_corrected(spark: SparkSession, root: str) -> DataFrame:
    return batting.top_run_scorers(team_league(spark, root), corrected=True)


def selection_scores(spark: SparkSession, root: str) -> DataFrame:
    return squad.selection_scores(team_league(spark, root))


def selection_scores_corrected(spark: SparkSession, root: str) -> DataFrame:
    return squad.selection_scores(team_league(spark, root), corrected=True)


def player_versatility(spark: SparkSession, root: str) -> DataFrame:
    return squad.player_versatility(team_league(spark, root))


def player_versatility_corrected(spark: SparkSession, root: str) -> DataFrame:
    return squad.player_versatility(team_league(spark, root), corrected=True)


def win_rate_with_player(spark: SparkSession, root: str) -> DataFrame:
    return squad.win_rate_with_player(clean(spark, root, "matches", "player_match"))


def win_rate_with_player_corrected(spark: SparkSession, root: str) -> DataFrame:
    return squad.win_rate_with_player(clean(spark, root, "matches", "player_match"), corrected=True)


def city_performance(spark: SparkSession, root: str) -> DataFrame:
    return venues.city_performance(team_league(spark, root))


def city_performance_corrected(spark: SparkSession, root: str) -> DataFrame:
    return venues.city_performance(team_league(spark, root), corrected=True)


def season_summary(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_summary(team_league(spark, root))


def season_summary_corrected(spark: SparkSession, root: str) -> DataFrame:
    return seasons.season_summary(team_league(spark, root), corrected=True)


def home_ground_advantage(spark: SparkSession, root: str) -> DataFrame:
    return insights.home_ground_advantage(clean(spark, root, "matches"))


def season_shortfall_analysis(spark: SparkSession, root: str) -> DataFrame:
    lg = clean(spark, root, "ball_by_ball", "matches", "wicket_taken")
    return insights.season_shortfall_analysis(lg, read_table(spark, root, "match_stage"))


# The course of matches.

def match_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Write every match's ball-by-ball course as a new table and return it."""
    lg = clean(spark, root, "ball_by_ball", "matches", "extra_runs", "wicket_taken")
    return _stored(innings.match_timeline(lg), "match-timeline")


def match_scorecards(spark: SparkSession, root: str) -> DataFrame:
    """Write the batting and the bowling cards of all matches as new tables and return the batting cards."""
    lg = clean(spark, root, "ball_by_ball", "extra_runs", "wicket_taken")
    target = new_run_dir(spark, "scorecards")
    innings.write_scorecards(lg, read_table(spark, root, "non_strikers"), target)
    return spark.read.parquet(f"{target}/batting")


def partnership_runs(spark: SparkSession, root: str) -> DataFrame:
    lg = clean(spark, root, "ball_by_ball", "extra_runs", "wicket_taken")
    return innings.partnership_runs(lg, read_table(spark, root, "non_strikers"))


def score_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all delivery versions as a new table, and return how far each innings moved after match day."""
    bbb, matches = _raw(spark, root, "ball_by_ball", "matches")
    return revisions.score_revisions(_stored(revisions.delivery_history(bbb, matches), "delivery-history"), matches)


def player_form(spark: SparkSession, root: str) -> DataFrame:
    return form.player_form(clean(spark, root, "ball_by_ball", "matches", "wicket_taken", "player_match"))


def key_contributors(spark: SparkSession, root: str) -> DataFrame:
    return form.key_contributors(clean(spark, root, "ball_by_ball", "matches", "wicket_taken"))


def innings_projection(spark: SparkSession, root: str) -> DataFrame:
    return projection.innings_projection(clean(spark, root, "ball_by_ball", "matches", "wicket_taken"))


def chase_chances(spark: SparkSession, root: str) -> DataFrame:
    return chases.chase_chances(clean(spark, root, "ball_by_ball", "matches", "extra_runs", "wicket_taken"))


def flat_deliveries(spark: SparkSession, root: str, season: int | None = None, target: str | None = None) -> DataFrame:
    """Write the wide table of all deliveries and return it.

    With a season, only its rows are made anew, replaced in the table at `target`
    and returned.  Without a target, the table is a new one.
    """
    target = target or new_run_dir(spark, "flat-deliveries")
    lg = clean(spark, root, "ball_by_ball", "matches", "extra_runs", "wicket_taken")
    flat.write_flat(flat.flat_deliveries(lg, read_table(spark, root, "non_strikers"), season), target, season)
    written = flat.read_flat(spark, target)
    return written if season is None else written.where(written["season_id"] == season)


# League-wide analyses.

def win_factors(spark: SparkSession, root: str) -> DataFrame:
    return factors.win_factors(clean(spark, root, "ball_by_ball", "matches", "wicket_taken"))


def team_strength(spark: SparkSession, root: str) -> DataFrame:
    return ratings.team_strength(clean(spark, root, "matches"))


def scoring_ratings(spark: SparkSession, root: str) -> DataFrame:
    return ratings.scoring_ratings(clean(spark, root, "ball_by_ball", "matches"))


def season_standings(spark: SparkSession, root: str) -> DataFrame:
    return league.season_standings(clean(spark, root, "matches"))


def venue_record_all_teams(spark: SparkSession, root: str) -> DataFrame:
    return league.venue_record_all_teams(clean(spark, root, "matches"))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return league.head_to_head(clean(spark, root, "matches"))


def toss_decision_impact(spark: SparkSession, root: str) -> DataFrame:
    return league.toss_decision_impact(clean(spark, root, "matches"))


def batting_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Ranks need each batter's totals twice, so these are stored and the deliveries read once."""
    lg = clean(spark, root, "ball_by_ball", "matches")
    return league.batting_leaderboard(lg, _stored(league.season_batting(lg), "season-batting"))


def bowling_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """As for batters, each bowler's totals are stored first."""
    lg = clean(spark, root, "ball_by_ball", "matches", "wicket_taken")
    return league.bowling_leaderboard(lg, _stored(league.season_bowling(lg), "season-bowling"))


def season_trend_all_teams(spark: SparkSession, root: str) -> DataFrame:
    return league.season_trend_all_teams(clean(spark, root))


def phase_rates_by_team(spark: SparkSession, root: str) -> DataFrame:
    return league.phase_rates_by_team(clean(spark, root))


def player_phase_figures(spark: SparkSession, root: str) -> DataFrame:
    return league.player_phase_figures(clean(spark, root))


def player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return league.player_career_summary(clean(spark, root))


def batter_bowler_matchups(spark: SparkSession, root: str) -> DataFrame:
    return league.batter_bowler_matchups(clean(spark, root, "ball_by_ball", "matches", "wicket_taken"))
