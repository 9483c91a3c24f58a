"""Streaming jobs agree with the batch jobs across batches and a restart.

Snapshot rows are landed as several Parquet files in a scratch folder.
"""

import os
import tempfile

from pyspark.sql import functions as F

from tramline.operators import realtime
from tramline.plans import realtime as batch
from tramline.plans import streams


def land(spark, src, folder, lo, hi):
    rows = spark.read.parquet(f"{src}/rt_snapshots.parquet").where(
        (F.col("snapshot_id") >= lo) & (F.col("snapshot_id") < hi))
    rows.coalesce(1).write.mode("append").parquet(folder)


def test_stream_log_and_updates_match_batch_across_restart(spark, sf_tiny):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = sorted(r.snapshot_id for r in spark.read.parquet(f"{sf_tiny}/rt_snapshots.parquet").collect())
    middle = ids[len(ids) // 2]
    land(spark, sf_tiny, landing, ids[0], middle)
    first = streams.stream_snapshots_job(spark, sf_tiny, landing).count()
    streams.stream_updates_job(spark, sf_tiny, landing)
    land(spark, sf_tiny, landing, middle, ids[-1] + 1)
    log = streams.stream_snapshots_job(spark, sf_tiny, landing)
    ok = batch.snapshot_ingest_job(spark, sf_tiny).where(F.col("status") == "ok")
    assert sorted(r.snapshot_id for r in log.collect()) == sorted(r.snapshot_id for r in ok.collect())
    assert first <= log.count()
    updates = streams.stream_updates_job(spark, sf_tiny, landing)
    key = realtime.UPDATE_KEY
    got = sorted(map(lambda r: tuple(str(x) for x in r), updates.select(*key).collect()))
    want = sorted(map(lambda r: tuple(str(x) for x in r),
                      batch.realtime_update_extract_job(spark, sf_tiny).select(*key).collect()))
    assert got == want


def test_stream_latest_snapshot_keeps_highest_id(spark, sf_tiny):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land(spark, sf_tiny, landing, 0, 10 ** 12)
    state = streams.stream_latest_snapshot_job(spark, sf_tiny, landing).collect()
    ok = batch.snapshot_ingest_job(spark, sf_tiny).where(F.col("status") == "ok")
    assert [r.snapshot_id for r in state] == [ok.agg(F.max("snapshot_id")).first()[0]]
    assert os.path.isdir(landing)


def test_stream_board_equals_batch_live_board(spark, sf_tiny):
    landing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ids = sorted(r.snapshot_id for r in spark.read.parquet(f"{sf_tiny}/rt_snapshots.parquet").collect())
    land(spark, sf_tiny, landing, ids[0], ids[len(ids) // 2])
    streams.stream_departure_board_job(spark, sf_tiny, landing)
    land(spark, sf_tiny, landing, ids[len(ids) // 2], ids[-1] + 1)
    board = streams.stream_departure_board_job(spark, sf_tiny, landing)
    live = batch.live_departure_board_job(spark, sf_tiny)
    cols = live.columns
    got = sorted(tuple(str(x) for x in r) for r in board.select(*cols).collect())
    want = sorted(tuple(str(x) for x in r) for r in live.collect())
    assert got == want and len({r.as_of for r in board.collect()}) == 1
