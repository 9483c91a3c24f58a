"""Nightly loads of the realtime archive: each day's documents are read once and only new reports are added.

A load writes its tables into folders of its own, and the folder of new
reports comes last.  A day counts as loaded once that folder is complete, so a
load that was stopped half-way starts afresh and a repeated one does nothing.
Documents that reach the archive after their day was loaded are added to that
day by a further load of their own.
"""

from __future__ import annotations

import datetime as dt
from uuid import uuid4
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramline.operators import realtime
from tramline.plans.realtime import LOCAL_ZONE, Realtime

UPDATE_SCHEMA = ("trip_id string, route_id string, start_date string, start_time string, stop_sequence int, "
                 "departure int, arrival int, stop_id string, timestamp timestamp")
CURRENT_SCHEMA = "snapshot_id long, received_at timestamp, data string"
LOG_SCHEMA = "snapshot_id long, status string"


class DailyLoads:
    """The tables that daily loads build up under ``folder``: ``log``, ``current`` and ``updates``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.runs: dict[str, dict[int, str]] = {}
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/updates/load_date=*/run=*/_SUCCESS")
        files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
        for run in sorted(f.getPath().getParent().toString() for f in files or []):
            day, name = run.rsplit("/", 2)[1:]
            name = name.removeprefix("run=")
            number = int(name.split("-")[0]) if "-" in name else 0
            self.runs.setdefault(day.removeprefix("load_date="), {}).setdefault(number, name)

    def read(self, table: str, schema: str, before: str = "9999", first: int = 0) -> DataFrame:
        """Rows of all finished loads of days before ``before``, with their ``load_date``.

        A day's loads are numbered from 0; those before ``first`` are left out.
        """
        base = f"{self.folder}/{table}"
        full = f"{schema}, load_date date, run string"
        paths = [f"{base}/load_date={day}/run={run}" for day, runs in self.runs.items() if day < before
                 for number, run in runs.items() if number >= first]
        if not paths:
            return self.spark.createDataFrame([], full).drop("run")
        return self.spark.read.schema(full).option("basePath", base).parquet(*paths).drop("run")

    def unread(self, snapshots: DataFrame) -> DataFrame:
        """The documents that no load has read."""
        log = self.read("log", LOG_SCHEMA).select(F.col("snapshot_id").alias("_id"))
        return snapshots.join(log, F.col("snapshot_id").eqNullSafe(F.col("_id")), "left_anti")

    def updates(self) -> DataFrame:
        """All reports, each under the first day that has it.

        A late document can hold a report that a later day was the first to
        bring; that day's row then no longer counts.
        """
        rows = self.read("updates", UPDATE_SCHEMA)
        if not any(number for runs in self.runs.values() for number in runs):
            return rows
        late = self.read("updates", UPDATE_SCHEMA, first=1).select(
            F.col("load_date").alias("_day"), *[F.col(c).alias(f"_{c}") for c in realtime.UPDATE_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in realtime.UPDATE_KEY]
        return rows.join(late, [*same, F.col("_day") < F.col("load_date")], "left_anti")

    def load(self, day: str, snapshots: DataFrame, lookup: DataFrame) -> None:
        """Add the documents received on one local day that are not loaded yet; new days are loaded in order."""
        number = max(self.runs.get(day, {-1: ""})) + 1
        run = f"{number}-{uuid4().hex}"

        def path(table: str) -> str:
            return f"{self.folder}/{table}/load_date={day}/run={run}"

        after = (dt.date.fromisoformat(day) + dt.timedelta(days=1)).isoformat()
        first, end = (F.to_utc_timestamp(F.lit(d).cast("timestamp"), LOCAL_ZONE) for d in (day, after))
        landed = snapshots.where((F.col("received_at") >= first) & (F.col("received_at") < end))
        if number:
            landed = self.unread(landed)
            if landed.isEmpty():
                return
        realtime.parse_snapshots(landed).write.parquet(path("parsed"))
        parsed = self.spark.read.parquet(path("parsed"))
        parsed.select("snapshot_id", "status").write.parquet(path("log"))
        newest = self.read("current", CURRENT_SCHEMA, after).agg(F.max("snapshot_id")).first()[0]
        latest = realtime.accepted(parsed).agg(F.max("snapshot_id")).first()[0]
        newer = latest is not None and (newest is None or latest > newest)
        landed.where(F.col("snapshot_id") == F.lit(latest if newer else None)).select(
            "snapshot_id", "received_at", "data").write.parquet(path("current"))
        reports = realtime.update_history(realtime.flatten_updates(parsed), lookup)
        known = self.read("updates", UPDATE_SCHEMA, after).select(
            *[F.col(c).alias(f"_{c}") for c in realtime.UPDATE_KEY])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in realtime.UPDATE_KEY]
        reports.join(known, same, "left_anti").write.parquet(path("updates"))
        self.runs.setdefault(day, {})[number] = run

    def current_snapshot(self) -> DataFrame:
        """The newest accepted document of all loads."""
        return realtime.latest_snapshot(self.read("current", CURRENT_SCHEMA).drop("load_date"))

    def report(self) -> DataFrame:
        """What each load found, and the totals up to it."""
        log = self.read("log", LOG_SCHEMA).groupBy("load_date").agg(
            F.count(F.lit(1)).alias("snapshots"), F.count_if(F.col("status") == "ok").alias("accepted"),
            F.max(F.when(F.col("status") == "ok", F.col("snapshot_id"))).alias("newest"))
        new = self.updates().groupBy("load_date").agg(F.count(F.lit(1)).alias("new"))
        # One row per day is left, so one task can run the totals.
        so_far = Window.orderBy("load_date")
        count = F.coalesce("new", F.lit(0))
        return log.join(new, "load_date", "left").select(
            "load_date", "snapshots", "accepted", count.alias("new_reports"),
            F.sum(count).over(so_far).alias("total_reports"), F.max("newest").over(so_far).alias("latest_snapshot_id"))


def daily_archive_loads_job(spark: SparkSession, source_dir: str, folder: str | None = None,
                            today: dt.date | None = None) -> DataFrame:
    """Load what the archive holds and no load has read, day by day in order, and report all loads.

    A nightly job names the ``folder`` that its loads add to.  It loads the
    days before ``today`` (by default the local date), as more documents of the
    current one are still to come, and adds late documents to earlier days.
    Without a folder, all days of this archive go to its staging folder.
    """
    rt = Realtime.of(spark, source_dir)
    loads = DailyLoads(spark, folder or rt.ws.path("realtime/daily_loads"))
    received = F.to_date(F.from_utc_timestamp("received_at", LOCAL_ZONE)).cast("string")
    days = [r[0] for r in loads.unread(rt.snapshots()).select(received).distinct().collect()]
    if folder:
        end = (today or dt.datetime.now(ZoneInfo(LOCAL_ZONE)).date()).isoformat()
        days = [day for day in days if day < end]
    for day in sorted(days):
        loads.load(day, rt.snapshots(), rt.route_lookup())
    return loads.report()
