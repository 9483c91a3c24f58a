"""A folder of raw tables plus the staged tables derived from it.

Jobs share typed tables (deduplicated, typed and checked timetable rows), the
realtime update history and the schedule profile.  Each is computed once,
written as Parquet under the staging folder, and read back by every later
job, which both cuts lineage (a lost executor recomputes from the written
table, not from the raw files) and makes a rerun reuse earlier work.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tramline.session import stage_root
from tramline.sources.catalog import (ALL_FILES, ARCHIVE_TABLE, REALTIME_TABLE, SITE_TABLE, VOLUME_TABLE,
                                      read_table)

SCHEMA_FILE = "_schema.json"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (),
                  cluster_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet, replacing what is at ``path``.

    Rows are first range-partitioned on ``cluster_by`` when given.  Each task
    then covers a contiguous key range: with ``partition_by`` (which should
    lead ``cluster_by``) it writes files for one or two partition values
    instead of one file per value, and a large value is still spread over
    several tasks; without it, each file holds a narrow key range, so Parquet
    min/max statistics let filters on the leading key skip whole files.
    """
    if cluster_by:
        df = df.repartitionByRange(*cluster_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    jvm = df.sparkSession.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{path}/{SCHEMA_FILE}")
    out = target.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    out.write(df.schema.json().encode())
    out.close()


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """A table saved by ``write_parquet``, with the columns it had then.

    An empty partitioned table has no files to take a schema from, and a folder
    name such as ``feed_path=007`` would be read as a number.
    """
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(f"{path}/{SCHEMA_FILE}")
    stream = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(source)
    schema = StructType.fromJson(json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
    stream.close()
    return spark.read.schema(schema).parquet(path).select(*[f"`{c}`" for c in schema.names])


class Workspace:
    """Raw tables under ``source_dir`` and staged tables under ``stage_dir``."""

    def __init__(self, spark: SparkSession, source_dir: str, stage_dir: str | None = None):
        # Instants are computed in UTC and local zones are passed explicitly;
        # wall-clock texts (traffic hours) must not shift through a session zone.
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self.stage_dir = (stage_dir or stage_root(
            spark, self.source_dir, [f.table for f in ALL_FILES.values()]
            + [ARCHIVE_TABLE, REALTIME_TABLE, SITE_TABLE, VOLUME_TABLE])).rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        if table not in self._frames:
            self._frames[table] = read_table(self.spark, self.source_dir, table)
        return self._frames[table]

    def has(self, table: str) -> bool:
        """Whether the folder holds a raw table; some are optional."""
        return path_exists(self.spark, f"{self.source_dir}/{table}.parquet")

    def path(self, name: str) -> str:
        return f"{self.stage_dir}/{name}"

    def is_staged(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def staged(self, name: str, build: Callable[[], DataFrame],
               partition_by: tuple[str, ...] = (), reuse: bool = True,
               cluster_by: tuple[str, ...] = ()) -> DataFrame:
        """The staged table ``name``, written by ``build`` unless already present."""
        key = f"stage:{name}"
        if reuse and key in self._frames:
            return self._frames[key]
        path = self.path(name)
        if not (reuse and self.is_staged(name)):
            write_parquet(build(), path, partition_by, cluster_by)
        df = read_written(self.spark, path)
        self._frames[key] = df
        return df


def run_concurrently(steps: Sequence[Callable[[], object]], workers: int = 8) -> list:
    """Run independent Spark actions from several driver threads (at most ``workers``).

    Each small job leaves most cores idle; submitting independent jobs at once
    lets the scheduler fill them.  Steps must not depend on each other.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(steps)))) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]
