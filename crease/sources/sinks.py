"""Writing results and finding the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class TargetExistsError(FileExistsError):
    """A write was asked to create a table where one already exists."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if `path` exists on the file system the session writes to."""
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """The sub-folders of `path` (none if it does not exist)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(hadoop_path) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.create(hadoop_path, False).close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made in this run."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.delete(hadoop_path, True)


def write_new_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as a new Parquet table at `path`; fail if anything is there.

    The mode is errorifexists, so an existing table is never replaced, and a
    target that is also an input can never be overwritten.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by spark.checkpoint.dir.

    Jobs that cut lineage or keep streaming state put their files here, in a
    folder of their own, because every executor and a restarted driver can see
    it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


class Steps:
    """Stores what the steps of an iteration need, so that each starts from files that outlive any executor."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark, self.root = spark, new_run_dir(spark, purpose)
        self.written = 0
        self.current: list[str] = []  # the last two results of `replace`

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` and read it back."""
        self.written += 1
        path = f"{self.root}/{self.written}"
        write_new_table(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Like `keep`, and remove the result before the last one, which no step reads any more."""
        kept = self.keep(df)
        self.current.append(f"{self.root}/{self.written}")
        if len(self.current) > 2:
            remove_own(self.spark, self.current.pop(0))
        return kept
