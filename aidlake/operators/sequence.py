"""Gap-free numbering over a global order, without a single-partition window.

``row_number() over (order by ...)`` with no partition moves every row into one
task. Instead rows are range-partitioned by the order key, the partition ids are
fixed by a checkpoint (so that recomputation after a lost executor cannot move a
row to another partition), per-partition totals (one row per partition) give
each partition its starting offset, and a window partitioned by partition id
gives the offset inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import reliable_checkpoint

PART = "_seq_part"


def exclusive_running_total(df: DataFrame, order_cols: list[str], count_col: str, out_col: str,
                            partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``count_col`` over all rows before this one in
    ``order_cols`` order (rows must be unique on ``order_cols``)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_cols).withColumn(PART, F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    totals = ranged.groupBy(PART).agg(F.sum(count_col).alias("_part_total"))
    # One row per partition: the partition count is bounded by configuration.
    starts = totals.withColumn(
        "_part_start",
        F.coalesce(F.sum("_part_total").over(Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select(PART, "_part_start")
    within = Window.partitionBy(PART).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(count_col).over(within), F.lit(0)))
        .join(F.broadcast(starts), PART)
        .withColumn(out_col, (F.col("_part_start") + F.col("_within")).cast("bigint"))
        .drop(PART, "_part_start", "_within")
    )
