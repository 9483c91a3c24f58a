"""Reading landed realtime documents (one JSON document per file) into snapshot rows.

A landed file has no store id: a number in its file name (an archive member
such as ``120.json``) is used when present, otherwise the file's modification
time in microseconds.  ``received_at`` is the modification time.  Each file
is one row, read whole on an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_snapshot_files(spark: SparkSession, glob: str) -> DataFrame:
    """(snapshot_id, received_at, data) of every document matching ``glob``."""
    docs = spark.read.text(glob, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("mtime"),
        F.col("value").alias("data"))
    number = F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"^([0-9]+)[.]", 1)
    micros = F.unix_micros(F.col("mtime"))
    return docs.select(F.coalesce(number.try_cast("long"), micros).alias("snapshot_id"),
                       F.col("mtime").alias("received_at"), "data")
