"""Explanatory reports on the focus team: home advantage and title shortfalls.

These answer open questions ("does the home ground help?", "why no title?")
with figures, so their columns are a design of this library rather than a
fixed formula.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.ratios import ratio
from crease.functions.relations import balls_and_wickets, credits_bowler, plays_in, team_matches, with_team_name
from crease.sources.league import League

FOCUS_TEAM = 2


def home_venue(lg: League, team: int = FOCUS_TEAM) -> DataFrame:
    """The team's home ground: the venue it played at most often (ties: lower venue_id).

    One row, `venue_id`, NULL when the team has no match at a known venue.
    The per-venue counts are one row per ground (a fixed-size dimension) and
    the choice among them is a single global aggregate.
    """
    per_venue = (
        team_matches(lg, team)
        .where(F.col("venue_id").isNotNull())
        .groupBy("venue_id")
        .agg(F.count(F.lit(1)).alias("played"))
    )
    return per_venue.agg(
        F.max_by(F.col("venue_id"), F.struct(F.col("played"), -F.col("venue_id"))).alias("venue_id")
    )


def home_ground_advantage(lg: League, team: int = FOCUS_TEAM) -> DataFrame:
    """The team's record at its home ground against all other grounds.

    One row per ground, 'home', 'away' and, if the team has matches without a
    known venue, 'unknown': matches, wins, losses, no-results and win percentage, with the
    home venue's and city's names and the team's name on each row.  The
    home ground is the venue the team played at most often.
    """
    home = home_venue(lg, team)
    # At most one row: safe to broadcast whatever the league's size.
    home_flag = home.select("venue_id", F.lit("home").alias("ground"))
    names = (
        home.join(F.broadcast(lg.venue), "venue_id", "left")
        .join(F.broadcast(lg.city), "city_id", "left")
        .select(F.struct("venue_name", "city_name"))
        .scalar()
    )
    winner = F.col("match_winner")
    per_ground = (
        team_matches(lg, team)
        .join(F.broadcast(home_flag), "venue_id", "left")
        .withColumn("ground", F.when(F.col("venue_id").isNull(), "unknown").otherwise(F.coalesce("ground", F.lit("away"))))
        .groupBy("ground")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.count_if(winner == F.lit(team)).alias("wins"),
            F.count_if(winner.isNotNull() & (winner != F.lit(team))).alias("losses"),
            F.count_if(winner.isNull()).alias("no_result"),
        )
    )
    return (
        with_team_name(per_ground, lg, team)
        .select(
            "team_name",
            "ground",
            names["venue_name"].alias("home_venue"),
            names["city_name"].alias("home_city"),
            "matches",
            "wins",
            "losses",
            "no_result",
            ratio(F.col("wins") * 100, F.col("matches")).alias("win_percentage"),
        )
        .orderBy(F.col("ground") != "home", "ground")
    )


def playoff_results(lg: League, match_stage: DataFrame, team: int) -> DataFrame:
    """Per season that the team played: the champion's id, and how far the team got.

    The champion is the winner of the season's final; a final without result,
    or a season without one, has none.  `reached` is 'champion', 'final', the
    stage of the last playoff match that the team played, or 'league'.
    """
    stage = F.lower(F.trim("stage"))
    staged = lg.matches.join(match_stage.groupBy("match_id").agg(F.max(stage).alias("stage")), "match_id", "left")
    final = F.col("stage") == "final"
    playoff = plays_in(team) & F.col("stage").isNotNull() & (F.col("stage") != "league")
    per_season = staged.groupBy("season_id").agg(
        F.max(F.when(final, F.col("match_winner"))).alias("champion"),
        F.max(F.when(playoff, F.struct(final.alias("final"), "match_date", "match_id", "stage")))["stage"].alias("reached"),
    )
    return per_season.withColumn(
        "reached", F.when(F.col("champion") == F.lit(team), "champion").otherwise(F.coalesce("reached", F.lit("league")))
    )


def season_shortfall_analysis(lg: League, match_stage: DataFrame, team: int = FOCUS_TEAM) -> DataFrame:
    """Per season: how close the team came to the title, and which of its figures were behind the league's.

    For each season the team played: how far it got and who won the title (see
    `playoff_results`), its wins and those of the table's leader, its place in the
    table (1 + teams with more wins), runs scored and conceded per match,
    wickets taken per match, powerplay scoring and death-over economy (per six
    deliveries), each beside the league's figure for that season.  `shortfall`
    puts the reason in plain words: 'won the title', or where the team was
    stopped ('lost the final', 'final without result', 'out in the eliminator',
    'missed the playoffs'), followed by the figures in which it was worse than
    the league ('death bowling', 'powerplay batting', 'run scoring', 'wicket
    taking'), or by 'close margins' when there are none.
    """
    seasons = lg.matches.select("match_id", "season_id")
    sides = lg.matches.select(
        "season_id", "match_winner", F.explode(F.array("team_1", "team_2")).alias("team_id")
    )
    wins = sides.groupBy("season_id", "team_id").agg(
        F.count(F.lit(1)).alias("played"), F.count_if(F.col("match_winner") == F.col("team_id")).alias("wins")
    )
    mine = wins.where(F.col("team_id") == F.lit(team)).select("season_id", "played", "wins")
    table = (
        wins.join(F.broadcast(mine.select("season_id", F.col("wins").alias("_mine"))), "season_id")
        .groupBy("season_id")
        .agg(
            F.max("wins").alias("leader_wins"),
            (F.count_if(F.col("wins") > F.col("_mine")) + 1).alias("finish"),
        )
    )

    played = balls_and_wickets(lg, credits_bowler(F.col("kind_out"))).join(seasons, "match_id")
    is_bat = F.col("team_batting") == F.lit(team)
    is_bowl = F.col("team_bowling") == F.lit(team)
    powerplay = F.col("over_id").between(1, 6)
    death = F.col("over_id").between(16, 20)
    runs = F.col("runs_scored")
    # Per innings first: map-side combining collapses each innings' deliveries
    # into one row, so the season totals and the two distinct counts below
    # work on two rows per match instead of every delivery.
    sums = {
        "runs_for": F.sum(F.when(is_bat, runs)),
        "runs_against": F.sum(F.when(is_bowl, runs)),
        "wickets_for": F.sum(F.when(is_bowl, F.col("wicket"))),
        "pp_runs": F.sum(F.when(is_bat & powerplay, runs)),
        "pp_balls": F.count(F.when(is_bat & powerplay, runs)),
        "death_runs": F.sum(F.when(is_bowl & death, runs)),
        "death_balls": F.count(F.when(is_bowl & death, runs)),
        # League-wide figures of the same innings.
        "league_runs": F.sum(runs),
        "league_wickets": F.sum("wicket"),
        "league_pp_runs": F.sum(F.when(powerplay, runs)),
        "league_pp_balls": F.count(F.when(powerplay, runs)),
        "league_death_runs": F.sum(F.when(death, runs)),
        "league_death_balls": F.count(F.when(death, runs)),
    }
    per_innings = played.groupBy("season_id", "match_id", "innings_no").agg(
        F.max(is_bat | is_bowl).alias("team_plays"), *[total.alias(name) for name, total in sums.items()]
    )
    figures = per_innings.groupBy("season_id").agg(
        *[F.sum(name).alias(name) for name in sums],
        F.count_distinct(F.when(F.col("team_plays"), F.col("match_id"))).alias("matches_with_play"),
        F.count(F.lit(1)).alias("league_innings"),
    )
    runs_pm = ratio(F.col("runs_for"), F.col("matches_with_play"))
    conceded_pm = ratio(F.col("runs_against"), F.col("matches_with_play"))
    wickets_pm = ratio(F.col("wickets_for"), F.col("matches_with_play"))
    league_runs_pi = ratio(F.col("league_runs"), F.col("league_innings"))
    league_wickets_pi = ratio(F.col("league_wickets"), F.col("league_innings"))
    pp = ratio(F.col("pp_runs") * 6, F.col("pp_balls"))
    league_pp = ratio(F.col("league_pp_runs") * 6, F.col("league_pp_balls"))
    death_econ = ratio(F.col("death_runs") * 6, F.col("death_balls"))
    league_death = ratio(F.col("league_death_runs") * 6, F.col("league_death_balls"))
    champions = lg.team.select(F.col("team_id").alias("champion"), F.col("team_name").alias("champion_name"))
    playoffs = playoff_results(lg, match_stage, team).join(champions, "champion", "left")
    report = mine.join(table, "season_id").join(playoffs, "season_id").join(figures, "season_id", "left").select(
        "season_id",
        "reached",
        "champion",
        "champion_name",
        "played",
        "wins",
        "finish",
        "leader_wins",
        (F.col("leader_wins") - F.col("wins")).alias("wins_behind_leader"),
        runs_pm.alias("runs_per_match"),
        conceded_pm.alias("conceded_per_match"),
        league_runs_pi.alias("league_runs_per_innings"),
        wickets_pm.alias("wickets_per_match"),
        league_wickets_pi.alias("league_wickets_per_innings"),
        pp.alias("powerplay_run_rate"),
        league_pp.alias("league_powerplay_run_rate"),
        death_econ.alias("death_over_economy"),
        league_death.alias("league_death_over_economy"),
    )
    weaknesses = F.concat_ws(
        ", ",
        F.when(F.col("death_over_economy") > F.col("league_death_over_economy"), F.lit("death bowling")),
        F.when(F.col("powerplay_run_rate") < F.col("league_powerplay_run_rate"), F.lit("powerplay batting")),
        F.when(F.col("runs_per_match") < F.col("league_runs_per_innings"), F.lit("run scoring")),
        F.when(F.col("wickets_per_match") < F.col("league_wickets_per_innings"), F.lit("wicket taking")),
    )
    stopped = (
        F.when(F.col("reached") == "league", F.lit("missed the playoffs"))
        .when((F.col("reached") == "final") & F.col("champion").isNull(), F.lit("final without result"))
        .when(F.col("reached") == "final", F.lit("lost the final"))
        .otherwise(F.concat(F.lit("out in the "), "reached"))
    )
    reasons = F.when(weaknesses == "", F.lit("close margins")).otherwise(weaknesses)
    return report.withColumn(
        "shortfall",
        F.when(F.col("reached") == "champion", F.lit("won the title")).otherwise(F.concat(stopped, F.lit(": "), reasons)),
    ).orderBy("season_id")
