"""Shared fixtures: one local Spark session and the sample league folders."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from crease.plans.ingest import clean_league
from crease.sources.league import read_league
from crease.sources.schemas import ALL_SCHEMAS


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="crease-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("crease-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        # One session runs thousands of queries; their plans need not be kept.
        .config("spark.driver.memory", "4g")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    """A fresh folder for files a test writes."""
    return tempfile.mkdtemp(prefix="crease-test-", dir="/tmp")


def league_folder(name: str) -> str:
    path = os.path.join(data_dir(), name)
    if not os.path.exists(os.path.join(path, "ball_by_ball.parquet")):
        pytest.skip(f"no league tables in {path}")
    return path


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def sample_root(request):
    return league_folder(request.param)


@pytest.fixture(scope="session")
def clean_samples(spark):
    """Clean leagues of the sample folders, computed once and kept in memory for the tests."""
    cache = {}

    def get(root: str):
        if root not in cache:
            lg = clean_league(read_league(spark, root))
            cache[root] = lg.with_tables(**{n: df.persist() for n, df in lg.tables().items()})
        return cache[root]

    return get


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every league table of `root` as a view."""
    con = duckdb.connect()
    for name in ALL_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def normalised(rows):
    """Rows as sortable tuples; doubles to 6 places, timestamps without zone."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            elif getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
