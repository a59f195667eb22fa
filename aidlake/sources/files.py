"""Input tables and the current file set.

Every fetch of a publisher file is one row (path, snapshot, fetch time, HTTP
status, whole XML text). The current file set keeps, per file path, the fetch
of the latest snapshot (then the latest fetch time), and counts the distinct
fetches seen for the path.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import profile as P
from ..session import stage

FILE_COLUMNS = ["file_path", "prefix", "dataset", "snapshot_date", "fetched_at", "http_status", "content"]
# Readers decode up to 4,096 rows of a row group at once; with whole XML files in them, small groups save memory.
TEXT_OPTIONS = {"parquet.block.size": 16 << 20}


class Tables:
    """Reads the job's input tables (one Parquet dataset each) under a base path."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)


def located(fetches: DataFrame) -> DataFrame:
    """The fetches with ``_at``: the file and row that hold each of them. Rows that lie in no file are written first."""
    at = F.struct(F.col("_metadata.file_path").alias("part"), F.col("_metadata.row_index").alias("row")).alias("_at")
    try:
        return fetches.select(*FILE_COLUMNS, at)
    except AnalysisException:
        return stage(fetches.select(*FILE_COLUMNS), "fetches", **TEXT_OPTIONS).select(*FILE_COLUMNS, at)


def file_fetches(activity_files: DataFrame | None, organisation_files: DataFrame | None) -> DataFrame:
    """All fetches of both record kinds, tagged with ``filetype`` and with the place they lie in."""
    parts = []
    for kind, df in ((P.ACTIVITY, activity_files), (P.ORGANISATION, organisation_files)):
        if df is not None:
            parts.append(located(df).withColumn("filetype", F.lit(kind)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))


def newest_fetches(fetches: DataFrame, file: tuple[str, ...] = ("filetype", "file_path")) -> DataFrame:
    """The newest fetch of each (filetype, file_path), or other columns, without its text.

    Beside its keys and times a row holds the digest of the text, the place ``_at`` of the fetch, and the number
    of distinct fetches. Fetches of one file and moment that differ in text are the only ones whose text is compared:
    the greater text wins.
    """
    narrow = [c for c in ("filetype", *FILE_COLUMNS) if c != "content"]
    distinct = fetches.select(*narrow, F.sha2("content", 256).alias("digest"), "_at") \
        .groupBy(*narrow, "digest").agg(F.min("_at").alias("_at"))
    per_file = Window.partitionBy(*file)
    newest = per_file.orderBy(F.col("snapshot_date").desc_nulls_last(), F.col("fetched_at").desc_nulls_last())
    first = stage(
        distinct.withColumn("fetches", F.count(F.lit(1)).over(per_file)).withColumn("_rank", F.rank().over(newest))
        .filter("_rank = 1").drop("_rank").withColumn("_tied", F.count(F.lit(1)).over(per_file)), "newest_fetches")
    tied = first.filter("_tied > 1")
    if tied.isEmpty():
        return first.drop("_tied")
    greatest = per_file.orderBy(*[F.col(c).desc_nulls_last() for c in ("content", "http_status", "prefix", "dataset")])
    settled = fetches.join(tied.select("_at"), "_at").withColumn("_nth", F.row_number().over(greatest)) \
        .filter("_nth = 1").select("_at")
    return first.join(stage(settled, "settled_fetches").withColumn("_settled", F.lit(True)), "_at", "left") \
        .filter("_tied = 1 OR _settled").drop("_tied", "_settled")


def latest_file_versions(fetches: DataFrame, file: tuple[str, ...] = ("filetype", "file_path")) -> DataFrame:
    """One row per (filetype, file_path), or other columns: the newest fetch and the number of distinct fetches.

    Fetches are compared by their keys, times and a digest of the XML text. Only the rows that win are then
    read with their text, which is never sorted or de-duplicated.
    """
    return fetches.join(newest_fetches(fetches, file).select("_at", "fetches"), "_at") \
        .select("filetype", *FILE_COLUMNS, "fetches")


def spread(files: DataFrame) -> DataFrame:
    """The files dealt evenly for parsing, which is bound by CPU.

    An explicit partition count keeps adaptive execution from merging them into a few tasks.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file_path")


# The current file set stated in SQL over the two fetch tables (DuckDB dialect).
LATEST_FILE_VERSIONS_SQL = """
WITH fetches AS (
  SELECT 'activity' AS filetype, file_path, prefix, dataset, snapshot_date, fetched_at, http_status, content
  FROM activity_files
  UNION ALL
  SELECT 'organisation', file_path, prefix, dataset, snapshot_date, fetched_at, http_status, content
  FROM organisation_files),
distinct_fetches AS (SELECT DISTINCT * FROM fetches),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY filetype, file_path) AS fetches,
         row_number() OVER (PARTITION BY filetype, file_path ORDER BY snapshot_date DESC NULLS LAST,
           fetched_at DESC NULLS LAST, content DESC NULLS LAST, http_status DESC NULLS LAST,
           prefix DESC NULLS LAST, dataset DESC NULLS LAST) AS rn
  FROM distinct_fetches)
SELECT filetype, file_path, prefix, dataset, snapshot_date, fetched_at, http_status, content, fetches
FROM ranked WHERE rn = 1
"""
