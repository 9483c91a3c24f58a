"""Tables that change between runs, values that cannot be read, and splits under other partitionings.

All realtime documents and rows are made up for the tests.
"""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from tramline.functions.times import service_seconds
from tramline.ml.splits import sample_and_split
from tramline.operators.feeds import filter_tables
from tramline.operators.realtime import flatten_updates, parse_snapshots, route_prefix_lookup, snapshot_sizes
from tramline.operators.traffic import site_hours
from tramline.plans.realtime import snapshot_ingest_job
from tramline.plans.streams import stream_updates_job
from tramline.plans.workspace import Workspace, read_written, write_parquet
from tramline.streaming.snapshots import distinct_updates, snapshot_stream, stream_updates

from feeds_fixture import FEED, bundle


def document(header, *entities):
    return json.dumps({"header": {"timestamp": header}, "entity": list(entities)})


def trip(name, delay=60):
    return {"id": name, "trip_update": {"trip": {"trip_id": name, "route_id": "1-2-b12-4", "start_date": "20240304"},
                                        "stop_time_update": [{"stop_sequence": 1, "stop_id": "s", "arrival": {"delay": delay}}]}}


def snapshots(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, data string").select(
        "snapshot_id", F.timestamp_seconds(F.lit(1709550000)).alias("received_at"), "data")


def test_an_odd_entity_costs_only_itself(spark):
    odd = {"id": "x", "trip_update": {"trip": "none", "stop_time_update": 5}}
    parsed = parse_snapshots(snapshots(spark, [(1, document(1709550000, trip("a"), odd, trip("b")))]))
    assert sorted(r.trip_id for r in flatten_updates(parsed).collect()) == ["a", "b"]
    assert snapshot_sizes(parsed).first()["entities"] == 3


def test_impossible_values_affect_only_their_row(spark):
    rows = [(1, document(1709550000000000000, trip("a"))), (2, document("1709550000", trip("b")))]
    assert {r.snapshot_id: r.status for r in parse_snapshots(snapshots(spark, rows)).collect()} == {1: "invalid", 2: "ok"}
    times = spark.createDataFrame([("999999999999999999:00:00",), ("24:10:00",)], "t string")
    assert [r[0] for r in times.select(service_seconds("t")).collect()] == [None, 87000]
    volumes = spark.createDataFrame([("2024-03-04 05:00:00", 1, 5, 5), ("2024-03-04 05:00:00.000", 1, 7, 7)],
                                    "end_time string, site int, sum_volume int, avg_volume int")
    sites = spark.createDataFrame([(1, "Junction", "R", 53.3, -6.2)],
                                  "site_id int, site_description_lower string, region string, lat double, lon double")
    assert sorted((r.sum_vol, r.hour) for r in site_hours(volumes, sites).collect()) == [(5, None), (7, 5)]


def test_staged_tables_follow_their_source(spark):
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    land = lambda k: snapshots(spark, [(k, document(1709550000 + k, trip("a")))]).write.mode("append").parquet(
        f"{source}/rt_snapshots.parquet")
    land(1)
    first = Workspace(spark, source).stage_dir
    assert snapshot_ingest_job(spark, source).count() == 1
    assert Workspace(spark, source).stage_dir == first
    land(2)
    assert snapshot_ingest_job(spark, source).count() == 2


def test_empty_and_numeric_looking_partitions_read_back(spark):
    rows = spark.createDataFrame([("007", "a")], "feed_path string, stop_id string")
    for name, df in (("full", rows), ("empty", rows.limit(0))):
        path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/{name}"
        write_parquet(df, path, ("feed_path",))
        assert read_written(spark, path).collect() == df.collect()


def test_split_ignores_partitioning_and_computed_columns(spark):
    rows = spark.range(200).withColumn("mean", F.rand(1))
    split = lambda df: {r.id: r.split for r in sample_and_split(df, ignore=("mean",)).collect()}
    assert split(rows) == split(rows.withColumn("mean", F.rand(2)).repartition(7))


def test_stream_keeps_one_report_per_key_for_good(spark):
    source, landing = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    spark.createDataFrame([("f", 1, "1-2-b12-4")], "feed_path string, row_num long, route_id string").write.parquet(
        f"{source}/gtfs_routes.parquet")
    for batch in ([(3, 3), (2, 2)], [(4, 30000)], [(5, 54000)]):
        snapshots(spark, [(k, document(1709550000 + later, trip("a"))) for k, later in batch]).coalesce(1).write.mode(
            "append").parquet(landing)
        reports = stream_updates_job(spark, source, landing).select(F.unix_timestamp("timestamp")).collect()
        assert [r[0] for r in reports] == [1709550002]


def test_stream_drops_late_reports_and_forgets_old_ones(spark):
    """Reports are late six hours behind the newest document; the state keeps no older ones."""
    hour, start = 3600, 1709550000
    landing, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    lookup = route_prefix_lookup(spark.createDataFrame(
        [("f", 1, "1-2-b12-4")], "feed_path string, row_num long, route_id string"))
    batches = [
        [(1, 0, "first"), (3, 7 * hour, "second"), (4, hour - 1, "late"), (5, hour, "just in time"), (2, -20 * hour, "late too")],
        [(6, 0, "late in the next batch"), (7, 14 * hour, "third"), (8, 14 * hour, "just in time")]]
    for batch in batches:
        snapshots(spark, [(k, document(start + after, trip(name))) for k, after, name in batch]).coalesce(1).write.mode(
            "append").parquet(landing)
        stream_updates(snapshot_stream(spark, landing), lookup, f"{out}/sink", f"{out}/state", f"{out}/checkpoint")
    found = {r.trip_id: r.timestamp for r in distinct_updates(spark, f"{out}/sink").select(
        "trip_id", F.unix_timestamp("timestamp").alias("timestamp")).collect()}
    assert found == {"first": start, "second": start + 7 * hour, "just in time": start + hour, "third": start + 14 * hour}
    assert {r.trip_id for r in spark.read.parquet(f"{out}/state/1/reports").collect()} == {"third", "just in time"}


def test_tables_filtered_by_feed_and_values(spark):
    raw = bundle(spark)
    some = {file: raw[file] for file in ("agency", "stops", "stop_times", "calendar_dates")}
    found = filter_tables(some, F.col("feed_path") == FEED, {
        "agency": {"agency_name": "COACH"}, "stops": {"stop_name": "oak", "location_type": 0},
        "stop_times": {"stop_sequence": 2, "trip_id": "t2"}, "calendar_dates": {"date": dt.date(1999, 1, 1)}})
    assert sorted((r.file, r.row_num) for r in found.collect()) == [
        ("agency", 2), ("stop_times", 6), ("stop_times", 7), ("stop_times", 8), ("stops", 1)]
