"""Realtime jobs: snapshot ingest, flattening, id matching and the update history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import board, realtime
from tramline.operators.ranking import global_positions
from tramline.plans.timetable import Timetable, board_services
from tramline.plans.workspace import Workspace
from tramline.sources.catalog import REALTIME_TABLE

LOCAL_ZONE = "Europe/Dublin"


class Realtime:
    """Parsed snapshots and the update history of one folder of raw tables."""

    def __init__(self, tt: Timetable):
        self.tt = tt
        self.ws = tt.ws

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "Realtime":
        return cls(Timetable(Workspace(spark, source_dir)))

    def snapshots(self) -> DataFrame:
        return self.ws.raw(REALTIME_TABLE)

    def parsed(self) -> DataFrame:
        """Every document classified and parsed once (the accepted log plus rejects)."""
        return self.ws.staged("realtime/parsed", lambda: realtime.parse_snapshots(self.snapshots()),
                              cluster_by=("snapshot_id",))

    def flat(self) -> DataFrame:
        return realtime.flatten_updates(self.parsed())

    def route_lookup(self) -> DataFrame:
        return self.ws.staged("realtime/route_lookup", lambda: realtime.route_prefix_lookup(
            self.tt.raw("routes").select("feed_path", "row_num", "route_id")))

    def updates(self) -> DataFrame:
        """Distinct delay reports with timetable route ids (the update history)."""
        return self.ws.staged("realtime/updates", lambda: realtime.update_history(self.flat(), self.route_lookup()),
                              cluster_by=("start_date", "route_id", "trip_id"))

    def latest_header_time(self) -> int | None:
        """Header time, in epoch seconds, of the accepted snapshot with the highest id."""
        row = (realtime.accepted(self.parsed()).orderBy(F.col("snapshot_id").desc())
               .select(F.unix_timestamp("header_time").alias("t")).limit(1).collect())
        return int(row[0][0]) if row else None


def local_wall_clock(epoch_seconds: int, zone: str = LOCAL_ZONE) -> dt.datetime:
    """An instant (epoch seconds) as naive local wall-clock time, whole seconds."""
    from zoneinfo import ZoneInfo
    return dt.datetime.fromtimestamp(int(epoch_seconds), ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def snapshot_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every stored document as accepted, rate-limited or invalid.

    Accepted snapshots go to the log table and rejected documents, with their
    status, to a side table.
    """
    rt = Realtime.of(spark, source_dir)
    parsed = rt.parsed()
    rt.ws.staged("realtime/accepted_log", lambda: realtime.accepted(parsed).select(
        "snapshot_id", "received_at", "header_time"))
    rt.ws.staged("realtime/rejected", lambda: parsed.where(F.col("status") != "ok")
                 .select("snapshot_id", "status").join(rt.snapshots(), "snapshot_id"))
    return realtime.snapshot_ingest(parsed)


def flatten_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stop time update of every accepted snapshot."""
    return Realtime.of(spark, source_dir).flat()


def latest_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored snapshot with the highest id."""
    return realtime.latest_snapshot(Realtime.of(spark, source_dir).snapshots())


def snapshot_sizes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities and stop updates of every accepted snapshot."""
    return realtime.snapshot_sizes(Realtime.of(spark, source_dir).parsed())


def snapshot_month_export(snaps: DataFrame, year: int, month: int, every: int = 10) -> DataFrame:
    """Every ``every``-th snapshot received in a local month, numbered by id from 0.

    The month's bounds are converted to UTC instants, so the filter prunes the
    Parquet scan; only ids are numbered, then the payloads are joined back.
    """
    first = dt.datetime(year, month, 1)
    last = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    lo = F.to_utc_timestamp(F.lit(first.isoformat(sep=" ")), LOCAL_ZONE)
    hi = F.to_utc_timestamp(F.lit(last.isoformat(sep=" ")), LOCAL_ZONE)
    ids = snaps.where((F.col("received_at") >= lo) & (F.col("received_at") < hi)).select("snapshot_id")
    numbered = global_positions(ids, ["snapshot_id"], "i").where(F.col("i") % every == 0)
    return numbered.join(snaps.select("snapshot_id", "data"), "snapshot_id").select(
        F.concat(F.col("i").cast("string"), F.lit(".json")).alias("member_name"), "snapshot_id",
        F.col("data").alias("document"))


def snapshot_month_export_job(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 3,
                              every: int = 10) -> DataFrame:
    """Every tenth snapshot received in a local month, written as one archive folder.

    The archive is staged (reused on rerun); an empty month writes nothing.
    """
    rt = Realtime.of(spark, source_dir)
    picked = snapshot_month_export(rt.snapshots(), year, month, every)
    name = f"exports/snapshots/{year:04d}-{month:02d}-{every}"
    if rt.ws.is_staged(name) or not picked.isEmpty():
        return rt.ws.staged(name, lambda: picked)
    return picked


def route_id_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each realtime route id mapped to its first matching timetable route."""
    rt = Realtime.of(spark, source_dir)
    return realtime.route_id_matches(rt.flat(), rt.route_lookup())


def trip_id_matches_job(spark: SparkSession, source_dir: str, loose: bool = False) -> DataFrame:
    """Each realtime trip id mapped to its first matching timetable trip."""
    rt = Realtime.of(spark, source_dir)
    return realtime.trip_id_matches(rt.flat(), rt.tt.raw("trips"), loose)


def realtime_update_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of distinct delay reports per trip run and stop."""
    return Realtime.of(spark, source_dir).updates()


def derive_direction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direction of each five-part realtime trip id."""
    return realtime.derive_direction(Realtime.of(spark, source_dir).flat())


def live_departure_board_job(spark: SparkSession, source_dir: str, as_of: str | None = None,
                             honor_added: bool = False, cross_midnight: bool = False) -> DataFrame:
    """All-stop departure board with the latest realtime delays laid over it.

    ``as_of`` defaults to the latest accepted snapshot's header time as local
    wall-clock time; the board is empty until there is a snapshot.
    """
    rt = Realtime.of(spark, source_dir)
    tt = rt.tt
    if as_of is None:
        header = rt.latest_header_time()
        instant = local_wall_clock(header or 0)
    else:
        instant = board.parse_instant(as_of)
    services = board_services(tt, instant.isoformat(sep=" "), honor_added, cross_midnight)
    b = board.departure_board(tt.stop_times(), tt.trips(), tt.routes(), services, instant,
                              cross_midnight=cross_midnight)
    if as_of is None and header is None:
        b = b.limit(0)
    return realtime.overlay_delays(b, realtime.latest_trip_updates(rt.parsed()).drop("snapshot_id", "header_time"))
