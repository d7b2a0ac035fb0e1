"""Reading the league tables.

A league is ten tables: four dimensions (city, venue, bowling_style, team),
the player and match entities, and four fact feeds (player_match, ball_by_ball,
wicket_taken, extra_runs).  `read_league` reads them from one folder of Parquet
tables, one `<name>.parquet` per table, with the declared schemas of
`crease.sources.schemas`.  Two further tables, match_stage and non_strikers, are
read one by one, by the analyses that need them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crease.sources.schemas import ALL_SCHEMAS, LEAGUE_SCHEMAS


class SchemaMismatchError(TypeError):
    """A stored table does not have the declared column types."""


@dataclass(frozen=True)
class League:
    """The ten league tables as DataFrames, raw or cleaned."""

    city: DataFrame
    venue: DataFrame
    bowling_style: DataFrame
    team: DataFrame
    player: DataFrame
    matches: DataFrame
    player_match: DataFrame
    ball_by_ball: DataFrame
    wicket_taken: DataFrame
    extra_runs: DataFrame
    #: Deliveries with a dismissal, where they are stored; made from the tables above (see `relations.dismissed`).
    dismissals: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LEAGUE_SCHEMAS}

    def with_tables(self, **tables: DataFrame) -> "League":
        """This league with other tables; stored dismissals go unless they are given too, since they would not fit."""
        return replace(self, **{"dismissals": None, **tables})


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored, declared) -> None:
    """Raise SchemaMismatchError unless every declared column is stored with its type.

    Names are compared in lower case; extra stored columns are allowed and
    never read.
    """
    stored_types = {f.name.lower(): f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        found = stored_types.get(field.name)
        if found is None:
            problems.append(f"{field.name} is missing")
        elif found != field.dataType:
            problems.append(
                f"{field.name} is {found.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatchError(f"table {name}: " + "; ".join(problems))


# Tables already found to have their declared types, by name and by path, time and length of each file.
_CHECKED: set[tuple] = set()


def file_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path)


def table_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, modification time and length of each file of a table, hidden ones left out."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(hadoop_path, True)
    files = []
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files.append((status.getPath().toString(), int(status.getModificationTime()), int(status.getLen())))
    return sorted(files)


#: Deliveries take some fifteen times as much memory as they do in their files: a partition can be sorted in about 120 MB.
PARTITION_BYTES = 8 * 1024 * 1024


def by_match(df: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """`df` with all rows of a match in one partition, and partitions small enough to be sorted in memory.

    Their number follows from the length of the files that `df` is read from, or
    `sized_by` where two tables are to meet.  Spark would otherwise put packed
    rows together up to a size that, unpacked, spills.  Where there are only few, or no
    files, the number is left to Spark.
    """
    spark = df.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in (df if sized_by is None else sized_by).inputFiles()]
    parts = -(-sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths) // PARTITION_BYTES)
    return df.repartition(parts, "match_id") if parts > spark.sparkContext.defaultParallelism else df.repartition("match_id")


def check_stored_types(spark: SparkSession, name: str, path: str, declared: StructType, files: list | None = None) -> None:
    """Raise SchemaMismatchError if any file of the table has a column of another type than declared.

    Merging the footers' schemas fails where two files disagree, so every file
    is looked at before any row is read.  The result is remembered until a
    file changes.  `files` is the table's `table_files`, where they are known.
    """
    key = (name, *(table_files(spark, path) if files is None else files))
    if key in _CHECKED:
        return
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(f"table {name}: its files differ in the type of a column") from error
    check_schema(name, stored, declared)
    _CHECKED.add(key)


def read_table(spark: SparkSession, root: str, name: str, files: list | None = None) -> DataFrame:
    """Read one league table with its declared schema.

    The stored schema comes from the Parquet footers (no data is scanned); a
    column of another type fails the load before any job runs.  `files` is the
    table's `table_files`, where they are known.
    """
    declared = ALL_SCHEMAS[name]
    path = table_path(root, name)
    check_stored_types(spark, name, path, declared, files)
    return spark.read.schema(declared).parquet(path)


def read_table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One league table as a stream of the files that land in it, with its declared schema.

    A table stored as a folder is watched as that folder; a table stored as a
    single file is watched through its parent folder, filtered to that file
    name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(LEAGUE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_status(spark, path).isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def read_league(spark: SparkSession, root: str) -> League:
    """Read all ten tables of a league folder with their declared schemas."""
    return League(**{name: read_table(spark, root, name) for name in LEAGUE_SCHEMAS})
