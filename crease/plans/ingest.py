"""Cleaning jobs: from the raw feeds to the clean league.

Each job returns the rows it keeps and the rows it quarantines (with a
`reason`).  Quarantined rows are invalid ones; repeats and superseded versions
of a delivery are simply not kept.  The analyses all run on the clean league
that `clean_league` assembles from these jobs.

Rules:

* matches: a match is inconsistent if team_1 equals team_2, the toss winner is
  neither side, the toss decision is not bat or field (ignoring case and
  surrounding blanks) or a non-NULL winner is neither side.
* player_match: exact repeats count once; a roster row whose match is unknown
  or whose team did not play the match is quarantined.
* ball_by_ball: a row is invalid if innings_no is not 1 or 2, over_id is not
  1-20, ball_id is below 1, runs_scored is not 0-6, the match is unknown or
  the batting and bowling sides are not the match's two teams.  Of the valid
  rows of one delivery, the one with the latest recorded_at wins; exact
  repeats share that time and content, so they collapse into it.
* wicket_taken: kind_out is trimmed and lower-cased, exact repeats count
  once, and a dismissal on a delivery key with no ball_by_ball row at all is
  quarantined.
* extra_runs: extra_type is trimmed and lower-cased, exact repeats count
  once, and extras on unknown deliveries or with negative runs are
  quarantined.

Membership checks look at the input tables as given (the raw matches and
ball_by_ball), so a delivery whose only rows are invalid still makes its
dismissal known.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.sources.league import League, by_match
from crease.sources.schemas import (
    DELIVERY_KEY,
    EXTRA_RUNS,
    MATCHES,
    PLAYER_MATCH,
    WICKET_TAKEN,
)


@dataclass(frozen=True)
class Cleaned:
    """The rows a cleaning job keeps, and the invalid rows it sets aside.

    `checked` is the input with its `reason` column, from which both outputs
    are derived; a job writing both can keep it for the two writes, so the
    checks (a shuffle against the delivery keys) run once.
    """

    kept: DataFrame
    quarantined: DataFrame
    checked: DataFrame | None = None


def _fails(condition: Column) -> Column:
    """True when `condition` is false or NULL: a NULL never passes a check."""
    return ~F.coalesce(condition, F.lit(False))


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, NULL when all pass."""
    expr = None
    for condition, message in checks:
        expr = (F.when if expr is None else expr.when)(_fails(condition), F.lit(message))
    return expr


def normalise_label(col: Column) -> Column:
    """Trim leading and trailing white space and lower-case; NULL stays NULL."""
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def _columns(schema) -> list[str]:
    return [f.name for f in schema.fields]


def ingest_matches(matches: DataFrame) -> Cleaned:
    """Keep consistent matches unchanged; quarantine the others with a reason."""
    t1, t2 = F.col("team_1"), F.col("team_2")
    reason = _first_reason(
        (t1 != t2, "team_1 equals team_2"),
        (F.col("toss_winner").isin(t1, t2), "toss winner did not play"),
        (
            F.lower(F.trim(F.col("toss_decision"))).isin("bat", "field"),
            "toss decision is not bat or field",
        ),
        (
            F.col("match_winner").isNull() | F.col("match_winner").isin(t1, t2),
            "winner did not play",
        ),
    )
    checked = matches.withColumn("reason", reason)
    return Cleaned(
        kept=checked.where(F.col("reason").isNull()).select(*_columns(MATCHES)),
        quarantined=checked.where(F.col("reason").isNotNull()),
        checked=checked,
    )


def _match_sides(matches: DataFrame) -> DataFrame:
    return matches.select(
        "match_id",
        F.col("team_1").alias("_side_1"),
        F.col("team_2").alias("_side_2"),
        F.lit(True).alias("_known_match"),
    )


def ingest_rosters(player_match: DataFrame, matches: DataFrame) -> Cleaned:
    """One row per roster entry; entries for an unknown match or absent team are quarantined."""
    checked = (
        player_match.join(_match_sides(matches), "match_id", "left")
        .withColumn(
            "reason",
            _first_reason(
                (F.col("_known_match"), "unknown match"),
                (
                    F.col("team_id").isin(F.col("_side_1"), F.col("_side_2")),
                    "team did not play the match",
                ),
            ),
        )
        .drop("_side_1", "_side_2", "_known_match")
    )
    return Cleaned(
        kept=checked.where(F.col("reason").isNull())
        .select(*_columns(PLAYER_MATCH))
        .dropDuplicates(),
        quarantined=checked.where(F.col("reason").isNotNull()),
        checked=checked,
    )


def delivery_checks() -> Column:
    """The reason a delivery row is invalid, NULL when valid.

    Expects the columns of ball_by_ball plus `_side_1`, `_side_2` and
    `_known_match` from the delivery's match (NULL when it has none).
    """
    batting, bowling = F.col("team_batting"), F.col("team_bowling")
    s1, s2 = F.col("_side_1"), F.col("_side_2")
    return _first_reason(
        (F.col("innings_no").isin(1, 2), "innings_no is not 1 or 2"),
        (F.col("over_id").between(1, 20), "over_id is not 1-20"),
        (F.col("ball_id") >= 1, "ball_id is below 1"),
        (F.col("runs_scored").between(0, 6), "runs_scored is not 0-6"),
        (F.col("_known_match"), "unknown match"),
        (
            ((batting == s1) & (bowling == s2)) | ((batting == s2) & (bowling == s1)),
            "sides are not the match's teams",
        ),
    )


def check_deliveries(ball_by_ball: DataFrame, matches: DataFrame) -> DataFrame:
    """ball_by_ball rows with a `reason` column, NULL for valid rows."""
    return (
        ball_by_ball.join(_match_sides(matches), "match_id", "left")
        .withColumn("reason", delivery_checks())
        .drop("_side_1", "_side_2", "_known_match")
    )


def latest_version(deliveries: DataFrame) -> DataFrame:
    """One row per delivery key: the version with the latest recorded_at.

    Every column besides the key is taken from that version.  Hardly any
    delivery has several versions, so combining them before the shuffle would
    only make rows wider: give rows that are partitioned by match, which is
    part of the key, and they are not shuffled again.  The result is sorted by
    key within each partition, which keeps written files small.
    """
    others = [c for c in deliveries.columns if c not in DELIVERY_KEY and c != "recorded_at"]
    latest = deliveries.groupBy(*DELIVERY_KEY).agg(
        F.max_by(F.struct(*others), F.col("recorded_at")).alias("latest"),
        F.max("recorded_at").alias("recorded_at"),
    )
    return latest.select(*[F.col(f"latest.{c}").alias(c) if c in others else F.col(c) for c in deliveries.columns])


def ingest_deliveries(ball_by_ball: DataFrame, matches: DataFrame) -> Cleaned:
    """The clean delivery table: valid rows only, latest version per delivery key."""
    checked = check_deliveries(ball_by_ball, matches)
    # Deliveries are at their match already, so matches can join them there instead of being broadcast.
    together = check_deliveries(by_match(ball_by_ball), matches.hint("shuffle_hash"))
    valid = together.where(F.col("reason").isNull()).drop("reason")
    return Cleaned(
        kept=latest_version(valid),
        quarantined=checked.where(F.col("reason").isNotNull()),
        checked=checked,
    )


# The block of eight overs and eight balls that a delivery belongs to, and its bit there.
_BLOCKS = {"_overs": "shiftright(over_id, 3)", "_balls": "shiftright(ball_id, 3)"}
_BIT = "shiftleft(1L, (over_id & 7) * 8 + (ball_id & 7))"


def recorded_blocks(ball_by_ball: DataFrame) -> DataFrame:
    """Which deliveries there are: per match and innings, eight balls of eight overs are one row with a bit for each."""
    return ball_by_ball.withColumns({name: F.expr(block) for name, block in _BLOCKS.items()}).groupBy("match_id", "innings_no", *_BLOCKS).agg(F.bit_or(F.expr(_BIT)).alias("_recorded"))


def _with_known(feed: DataFrame, ball_by_ball: DataFrame) -> DataFrame:
    """The feed's rows with `_known`: true if ball_by_ball has their delivery, else false or NULL.

    An innings is a few rows of `recorded_blocks` to be grouped, shuffled and
    sorted, instead of 120 deliveries.
    """
    blocks = {name: F.expr(block) for name, block in _BLOCKS.items()}
    known = F.col("_recorded").bitwiseAND(F.expr(_BIT)) != 0
    marked = feed.withColumns(blocks).join(recorded_blocks(ball_by_ball), ["match_id", "innings_no", *blocks], "left")
    return marked.withColumn("_known", known).select(*feed.columns, "_known")


def ingest_wickets(wicket_taken: DataFrame, ball_by_ball: DataFrame) -> Cleaned:
    """Distinct dismissals with a normalised kind; orphans are quarantined.

    One outer join against the deliveries marks every dismissal known or
    not; both outputs are filters of that marked table.
    """
    checked = (
        _with_known(wicket_taken, ball_by_ball)
        .withColumn("reason", _first_reason((F.col("_known"), "no such delivery")))
        .drop("_known")
        .select(*_columns(WICKET_TAKEN), "reason")
    )
    kept = (
        checked.where(F.col("reason").isNull())
        .select(
            *[c for c in _columns(WICKET_TAKEN) if c != "kind_out"],
            normalise_label(F.col("kind_out")).alias("kind_out"),
        )
        .dropDuplicates()
    )
    return Cleaned(kept=kept, quarantined=checked.where(F.col("reason").isNotNull()), checked=checked)


def ingest_extras(extra_runs: DataFrame, ball_by_ball: DataFrame) -> Cleaned:
    """Distinct extras with a normalised type; orphan or negative extras are quarantined."""
    checked = _with_known(extra_runs, ball_by_ball).withColumn(
        "reason",
        _first_reason(
            (F.col("_known"), "no such delivery"),
            (F.col("extra_runs") >= 0, "negative extra_runs"),
        ),
    ).drop("_known")
    kept = (
        checked.where(F.col("reason").isNull())
        .select(
            *DELIVERY_KEY,
            normalise_label(F.col("extra_type")).alias("extra_type"),
            "extra_runs",
        )
        .dropDuplicates()
        .select(*_columns(EXTRA_RUNS))
    )
    return Cleaned(kept=kept, quarantined=checked.where(F.col("reason").isNotNull()), checked=checked)


# The raw tables that each clean table is made from, and the job that makes it of them.
CLEANING: dict[str, tuple[list[str], Callable[..., Cleaned]]] = {
    "matches": (["matches"], ingest_matches),
    "player_match": (["player_match", "matches"], ingest_rosters),
    "ball_by_ball": (["ball_by_ball", "matches"], ingest_deliveries),
    "wicket_taken": (["wicket_taken", "ball_by_ball"], ingest_wickets),
    "extra_runs": (["extra_runs", "ball_by_ball"], ingest_extras),
}


def clean_feeds(raw: League) -> dict[str, Cleaned]:
    """Run the five cleaning jobs over a raw league."""
    tables = raw.tables()
    return {name: job(*[tables[n] for n in sources]) for name, (sources, job) in CLEANING.items()}


def clean_league(raw: League) -> League:
    """The clean league: dimensions as read, the five feeds as their jobs keep them."""
    return raw.with_tables(**{name: c.kept for name, c in clean_feeds(raw).items()})
