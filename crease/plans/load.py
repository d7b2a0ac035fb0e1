"""The load job: read a league folder, clean it, write the clean tables and a quarantine.

Output layout under `out_dir` (which must not exist):

    <out_dir>/clean/<table>       the five cleaned feeds, Parquet
    <out_dir>/quarantine          rejected rows: table_name, reason, row (JSON)

The returned report is read back from the written tables, so its counts are
what was stored, and later jobs reading `<out_dir>/clean` start from short
lineage instead of re-running the cleaning.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.ingest import CLEANING, Cleaned, clean_feeds
from crease.functions.relations import SLICED_FEEDS, dismissed, plays_in, takes_part, team_slice
from crease.sources.league import League, read_league, read_table, table_files, table_path
from crease.sources.schemas import DISMISSALS, LEAGUE_SCHEMAS
from crease.sources.sinks import (
    TargetExistsError,
    list_dirs,
    path_exists,
    shared_work_dir,
    touch,
    write_new_table,
)

QUARANTINE_SCHEMA = "table_name string, reason string, row string"
CLEANED_TABLES = ["matches", "player_match", "ball_by_ball", "wicket_taken", "extra_runs"]
# Feeds whose checked rows are kept while both their outputs are written.
SHARED_CHECKS = ["matches", "player_match", "wicket_taken", "extra_runs"]


def clean_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/clean/{table}"


def quarantine_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/quarantine"


def write_cleaned(name: str, result: Cleaned, out_dir: str) -> None:
    """Write the rows that a cleaning job keeps, and those it quarantines with their reasons.

    The checked rows of the smaller feeds serve both writes: they are kept
    (spilling to disk if need be) while one output is written after the other.
    The delivery feed is the whole archive and is read twice instead.
    """
    shared = result.checked is not None and name in SHARED_CHECKS
    if shared:
        result.checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_new_table(result.kept, clean_path(out_dir, name))
        rejected = result.quarantined
        row = F.to_json(F.struct(*[c for c in rejected.columns if c != "reason"])).alias("row")
        write_new_table(rejected.select("reason", row), f"{quarantine_path(out_dir)}/table_name={name}")
    finally:
        if shared:
            result.checked.unpersist()


def write_clean_league(raw: League, out_dir: str, parallelism: int = 6) -> None:
    """Run the cleaning jobs over `raw` and write their kept and quarantined rows.

    The five feeds are independent jobs, written from a few threads so that
    the scheduler can run them side by side.  Quarantined rows of each table go
    to `quarantine/table_name=<table>`, so the quarantine reads back as one
    table partitioned by table name.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda item: write_cleaned(*item, out_dir), clean_feeds(raw).items()))


def ingest_table(spark: SparkSession, raw_root: str, name: str, out_dir: str) -> DataFrame:
    """Clean one feed, write its clean table and its quarantine under `out_dir`, and return the clean table as written."""
    if path_exists(spark, out_dir):
        raise TargetExistsError(f"output folder exists: {out_dir}")
    sources, job = CLEANING[name]
    write_cleaned(name, job(*[read_table(spark, raw_root, s) for s in sources]), out_dir)
    return spark.read.schema(LEAGUE_SCHEMAS[name]).parquet(clean_path(out_dir, name))


def league_version(
    spark: SparkSession, raw_root: str, tables: Iterable[str] = tuple(LEAGUE_SCHEMAS), files: dict[str, list] | None = None
) -> str:
    """A digest of path, modification time and length of every file of the raw tables.

    `files` holds the `table_files` of the tables, where they are known.
    """
    found = [files[name] if files else table_files(spark, table_path(raw_root, name)) for name in tables]
    return hashlib.sha1(repr((raw_root, found)).encode()).hexdigest()[:16]


_MATERIALIZING = threading.Lock()
_SLICING = threading.Lock()
COMPLETE_MARKER = "_COMPLETE"


def _written_once(spark: SparkSession, base: str, write: Callable[[str], None]) -> str:
    """The finished folder under `base`, which `write` fills if there is none yet.

    Each attempt has a folder of its own, which counts only once its marker
    exists, so a write that was cut short is never read.
    """
    done = _complete_attempt(spark, base)
    if done is None:
        done = f"{base}/{uuid.uuid4().hex[:12]}"
        write(done)
        touch(spark, f"{done}/{COMPLETE_MARKER}")
    return done


def _files(spark: SparkSession, raw_root: str) -> dict[str, list]:
    return {name: table_files(spark, table_path(raw_root, name)) for name in LEAGUE_SCHEMAS}


def _with_dimensions(spark: SparkSession, raw_root: str, files: dict[str, list], facts: dict[str, DataFrame]) -> League:
    """A league of the raw dimensions and the given clean tables; those not given are None."""
    return League(
        **{name: facts.get(name) if name in CLEANED_TABLES else read_table(spark, raw_root, name, files[name]) for name in LEAGUE_SCHEMAS}
    )


def _clean_table(spark: SparkSession, raw_root: str, name: str, files: dict[str, list]) -> DataFrame:
    """One clean table, made only if this version of it is not stored yet."""
    sources, job = CLEANING[name]

    def write(out: str) -> None:
        write_new_table(job(*[read_table(spark, raw_root, s, files[s]) for s in sources]).kept, clean_path(out, name))

    done = _written_once(spark, f"{shared_work_dir(spark)}/clean-{name}-{league_version(spark, raw_root, sources, files)}", write)
    return spark.read.schema(LEAGUE_SCHEMAS[name]).parquet(clean_path(done, name))


def materialized_clean_league(
    spark: SparkSession, raw_root: str, tables: Iterable[str] = tuple(CLEANED_TABLES), files: dict[str, list] | None = None
) -> League:
    """The clean league of a folder, with the clean tables in `tables`; the other fact tables are None.

    Each table is cleaned once per version of the raw tables it is made from
    and kept under the shared work folder.  So an analysis of the matches alone
    never touches a delivery, and new rosters leave the clean deliveries as
    they are.
    """
    tables, files = list(tables), files or _files(spark, raw_root)
    with _MATERIALIZING:
        with ThreadPoolExecutor(max_workers=len(CLEANED_TABLES)) as pool:
            found = dict(zip(tables, pool.map(lambda name: _clean_table(spark, raw_root, name, files), tables)))
        clean = _with_dimensions(spark, raw_root, files, found)
        if {"ball_by_ball", "wicket_taken"} <= found.keys():
            clean = clean.with_tables(dismissals=_dismissals(spark, raw_root, clean, files))
    return clean


def _dismissals(spark: SparkSession, raw_root: str, clean: League, files: dict[str, list]) -> DataFrame:
    """The deliveries with a dismissal: joined once for each version of the tables, so that no analysis needs to."""
    version = league_version(spark, raw_root, ["ball_by_ball", "wicket_taken", "matches"], files)
    done = _written_once(spark, f"{shared_work_dir(spark)}/dismissals-{version}", lambda out: write_new_table(dismissed(clean), clean_path(out, "dismissals")))
    return spark.read.schema(DISMISSALS).parquet(clean_path(done, "dismissals"))


def write_team_slice(clean: League, raw_matches: DataFrame, team: int, out_dir: str, parallelism: int = 4) -> None:
    """Write the team's slice of the clean fact feeds under `out_dir/clean/<table>`."""
    league = team_slice(clean, raw_matches, team)
    sliced = {**{n: league.tables()[n] for n in SLICED_FEEDS}, "dismissals": league.dismissals}
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(lambda n: write_new_table(sliced[n], clean_path(out_dir, n)), sliced))


def read_team_slice(spark: SparkSession, clean: League, out_dir: str) -> League:
    """`clean` with its fact feeds read from a written team slice."""
    return clean.with_tables(
        dismissals=spark.read.schema(DISMISSALS).parquet(clean_path(out_dir, "dismissals")),
        **{n: spark.read.schema(LEAGUE_SCHEMAS[n]).parquet(clean_path(out_dir, n)) for n in SLICED_FEEDS},
    )


def write_cleaned_slice(raw: League, team: int, out_dir: str, parallelism: int = 4) -> None:
    """Write the same slice as `write_team_slice`, but clean only the facts of the team's matches.

    Every cleaning rule looks at one match at a time, so a team's facts can be
    cut out first; the rest of a long history is then never shuffled or written.
    Dismissals and extras are still checked against all deliveries, since invalid
    ones make them known as well.
    """
    spark, ids = raw.matches.sparkSession, raw.matches.where(plays_in(team)).select("match_id")
    cut = {n: raw.tables()[n].join(ids, "match_id", "left_semi") for n in SLICED_FEEDS if n != "ball_by_ball"}
    cut["ball_by_ball"] = raw.ball_by_ball.where(takes_part(team))

    def write(name: str) -> None:
        (_, *others), job = CLEANING[name]
        write_new_table(job(cut[name], *[raw.tables()[n] for n in others]).kept, clean_path(out_dir, name))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        list(pool.map(write, SLICED_FEEDS))
    stored = {n: spark.read.schema(LEAGUE_SCHEMAS[n]).parquet(clean_path(out_dir, n)) for n in SLICED_FEEDS}
    write_new_table(dismissed(raw.with_tables(**stored)), clean_path(out_dir, "dismissals"))


def materialized_team_slice(spark: SparkSession, raw_root: str, team: int) -> League:
    """The clean league cut to the team's matches, written once per version of the raw tables and team.

    The focus-team analyses read it instead of the whole fact feeds.
    """
    files = _files(spark, raw_root)
    base = f"{shared_work_dir(spark)}/team-{int(team)}-{league_version(spark, raw_root, CLEANED_TABLES, files)}"

    def write(out: str) -> None:
        write_cleaned_slice(League(**{name: read_table(spark, raw_root, name, files[name]) for name in LEAGUE_SCHEMAS}), team, out)

    with _SLICING:
        done = _written_once(spark, base, write)
    return read_team_slice(spark, materialized_clean_league(spark, raw_root, ["matches"], files), done)


def _complete_attempt(spark: SparkSession, base: str) -> str | None:
    for attempt in list_dirs(spark, base):
        if path_exists(spark, f"{attempt}/{COMPLETE_MARKER}"):
            return attempt
    return None


def read_clean_league(spark: SparkSession, raw_root: str, out_dir: str) -> League:
    """The clean league: dimensions from the raw folder, cleaned feeds from `out_dir`."""
    raw = read_league(spark, raw_root)
    return raw.with_tables(
        **{name: spark.read.schema(LEAGUE_SCHEMAS[name]).parquet(clean_path(out_dir, name)) for name in CLEANED_TABLES}
    )


def load_league(spark: SparkSession, raw_root: str, out_dir: str) -> DataFrame:
    """Load all ten tables with declared schemas, clean the feeds, write them, report counts.

    Fails before writing anything if a table's stored types differ from the
    declared ones, or if `out_dir` exists.  The report has one row per input
    table: rows_read, rows_kept (the clean table's rows; the input's for the
    dimensions) and rows_quarantined (invalid rows only, not repeats or
    superseded versions).
    """
    if path_exists(spark, out_dir):
        raise TargetExistsError(f"output folder exists: {out_dir}")
    raw = read_league(spark, raw_root)
    write_clean_league(raw, out_dir)
    quarantine = (
        spark.read.schema(QUARANTINE_SCHEMA)
        .parquet(quarantine_path(out_dir))
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("rows_quarantined"))
    )

    def row_count(df: DataFrame, name: str, alias: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(alias)).select(F.lit(name).alias("table_name"), alias)

    read = reduce(DataFrame.unionByName, [row_count(df, n, "rows_read") for n, df in raw.tables().items()])
    kept = reduce(
        DataFrame.unionByName,
        [row_count(spark.read.parquet(clean_path(out_dir, n)), n, "rows_kept") for n in CLEANED_TABLES],
    )
    # Ten rows per side: the joins on table_name are tiny broadcast joins.
    return (
        read.join(F.broadcast(kept), "table_name", "left")
        .join(F.broadcast(quarantine), "table_name", "left")
        .select(
            "table_name",
            "rows_read",
            F.coalesce(F.col("rows_kept"), F.col("rows_read")).alias("rows_kept"),
            F.coalesce(F.col("rows_quarantined"), F.lit(0)).cast("long").alias("rows_quarantined"),
        )
    )
