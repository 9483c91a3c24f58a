"""Distributed global numbering.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Instead, rows are range-partitioned on the ordering key, each partition
numbers its own rows, and a prefix sum over the per-partition counts (one row
per partition) offsets them.  The partitioned rows are checkpointed first so
the numbering is stable if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def global_positions(df: DataFrame, order: list[str], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with a 0-based ``name`` column in ascending ``order`` (ties broken arbitrarily)."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    numbered = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local")).cast("long"))
            .drop("_pid", "_off", "_local"))
