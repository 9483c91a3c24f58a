"""Streaming jobs over landed realtime documents.

Each job streams the snapshot table's files, runs until everything available
has been processed, and returns the resulting table.  Outputs and checkpoints
live under the staging folder, so calling a job again resumes from its
checkpoint: rows already processed are neither lost nor repeated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import board, realtime
from tramline.plans.realtime import Realtime, local_wall_clock
from tramline.streaming import snapshots as streams
from tramline.sources.catalog import REALTIME_TABLE


def _folder(rt: Realtime, source: str, name: str) -> str:
    """Output or checkpoint folder of one stream, keyed by the stream's source."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:10]
    return rt.ws.path(f"stream/{digest}/{name}")


def _source(source_dir: str) -> str:
    """Glob of the snapshot table's files: a folder of landed files, or the table's one file."""
    return f"{source_dir.rstrip('/')}/{REALTIME_TABLE}.parque[t]"


def stream_snapshots_job(spark: SparkSession, source_dir: str, source_path: str | None = None) -> DataFrame:
    """Accepted snapshots appended to a log as documents land; rejects go to a side table."""
    rt = Realtime.of(spark, source_dir)
    source = source_path or _source(source_dir)
    log = _folder(rt, source, "snapshot_log")
    streams.accept_snapshots(streams.snapshot_stream(spark, source), log, _folder(rt, source, "snapshot_rejects"),
                             _folder(rt, source, "checkpoints/snapshots"))
    return spark.read.schema("snapshot_id long, received_at timestamp, header_time timestamp").parquet(log)


def stream_latest_snapshot_job(spark: SparkSession, source_dir: str, source_path: str | None = None) -> DataFrame:
    """A state table holding only the newest accepted snapshot, replaced whole by newer ones."""
    rt = Realtime.of(spark, source_dir)
    source = source_path or _source(source_dir)
    root = _folder(rt, source, "latest_snapshot")

    def build(chosen: DataFrame, parsed: DataFrame) -> DataFrame:
        return realtime.snapshot_sizes(chosen).join(chosen, "snapshot_id").select(
            "snapshot_id", "received_at", "header_time", "trip_updates")

    streams.replace_on_newer(streams.snapshot_stream(spark, source), root,
                             _folder(rt, source, "checkpoints/latest_snapshot"), build)
    return streams.read_version(spark, root)


def stream_updates_job(spark: SparkSession, source_dir: str, source_path: str | None = None) -> DataFrame:
    """Distinct delay reports appended as snapshots arrive, repeats dropped within a watermark."""
    rt = Realtime.of(spark, source_dir)
    source = source_path or _source(source_dir)
    sink = _folder(rt, source, "updates")
    streams.stream_updates(streams.snapshot_stream(spark, source), rt.route_lookup(), sink,
                           _folder(rt, source, "updates_state"), _folder(rt, source, "checkpoints/updates"))
    return streams.distinct_updates(spark, sink)


def stream_departure_board_job(spark: SparkSession, source_dir: str, source_path: str | None = None) -> DataFrame:
    """The all-stop live board, replaced each time a newer accepted snapshot arrives."""
    rt = Realtime.of(spark, source_dir)
    tt = rt.tt
    source = source_path or _source(source_dir)
    root = _folder(rt, source, "departure_board")
    stop_times, trips, routes = tt.stop_times(), tt.trips(), tt.routes()

    def build(chosen: DataFrame, parsed: DataFrame) -> DataFrame:
        header = chosen.select(F.unix_timestamp("header_time")).first()[0]
        instant = local_wall_clock(header)
        day = instant.date().isoformat()
        b = board.departure_board(stop_times, trips, routes, tt.active(day, day), instant)
        tu = realtime.latest_trip_updates(chosen).drop("snapshot_id", "header_time")
        live = realtime.overlay_delays(b, tu)
        return live.select(F.to_timestamp(F.lit(instant.isoformat(sep=" "))).alias("as_of"), *live.columns)

    streams.replace_on_newer(streams.snapshot_stream(spark, source), root,
                             _folder(rt, source, "checkpoints/departure_board"), build)
    return streams.read_version(spark, root)
