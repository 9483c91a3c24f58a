"""Fares, headways, stored feeds and daily loads, with expected rows written by hand.

All feed files, fares and realtime documents are made up for the tests.
"""

import datetime as dt
import io
import json
import tempfile
import zipfile

from pyspark.sql import functions as F
from tramline.operators.realtime import route_prefix_lookup
from tramline.plans.daily_loads import DailyLoads, daily_archive_loads_job


def reasons(df, column):
    return {(r[column], r.row_num): r.reject_reason for r in df.collect()}


def test_daily_loads_add_only_new_reports(spark):
    def document(*delays):
        return json.dumps({"header": {"timestamp": "1709550000"}, "entity": [
            {"id": "e", "trip_update": {"trip": {"trip_id": "t", "route_id": "1-2-b12-4", "start_date": "20240304"},
                                        "stop_time_update": [{"stop_id": "s", "arrival": {"delay": d}} for d in delays]}}]})

    rows = [(1, "2024-03-30 23:30:00", document(10, 20)), (4, "2024-03-30 12:00:00", document(20)),
            (2, "2024-03-31 22:30:00", document(20, 30)), (3, "2024-03-31 23:30:00", "{")]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, at string, data string").select(
        "snapshot_id", F.col("at").cast("timestamp").alias("received_at"), "data")
    lookup = route_prefix_lookup(spark.createDataFrame([("f", 1, "1-2-b12-4")], "feed_path string, row_num long, route_id string"))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for day in ("2024-03-30", "2024-03-31", "2024-03-31", "2024-04-01", "2024-03-30"):
        DailyLoads(spark, folder).load(day, snapshots, lookup)
    loads = DailyLoads(spark, folder)
    assert [(str(r[0]), *r[1:]) for r in loads.report().orderBy("load_date").collect()] == [
        ("2024-03-30", 2, 2, 2, 2, 4), ("2024-03-31", 1, 1, 1, 3, 4), ("2024-04-01", 1, 0, 0, 3, 4)]
    assert loads.current_snapshot().first().snapshot_id == 4


def test_nightly_loads_wait_for_the_end_of_a_day_and_add_late_documents(spark, tmp_path):
    def document(*delays):
        return json.dumps({"header": {"timestamp": "1709550000"}, "entity": [
            {"id": "e", "trip_update": {"trip": {"trip_id": "t", "route_id": "1-2-b12-4", "start_date": "20240304"},
                                        "stop_time_update": [{"stop_id": "s", "arrival": {"delay": d}} for d in delays]}}]})

    def run(name, rows, **options):
        spark.createDataFrame(rows, "snapshot_id long, at string, data string").select(
            "snapshot_id", F.col("at").cast("timestamp").alias("received_at"), "data").write.parquet(
            f"{tmp_path}/{name}/rt_snapshots.parquet")
        spark.createDataFrame([("f", 1, "1-2-b12-4")], "feed_path string, row_num long, route_id string").write.parquet(
            f"{tmp_path}/{name}/gtfs_routes.parquet")
        report = daily_archive_loads_job(spark, f"{tmp_path}/{name}", f"{tmp_path}/loads", **options)
        return [(str(r[0]), *r[1:]) for r in report.orderBy("load_date").collect()]

    rows = [(1, "2024-03-29 12:00:00", document(10)), (2, "2024-03-30 12:00:00", document(10, 20, 30)),
            (3, "2999-03-01 00:05:00", document(40))]
    first = [("2024-03-29", 1, 1, 1, 1, 1), ("2024-03-30", 1, 1, 2, 3, 2)]
    assert run("a", rows) == first
    rows += [(4, "2024-03-29 13:00:00", document(10, 20, 50)), (5, "2999-03-01 12:00:00", document(40, 50, 60))]
    second = [("2024-03-29", 2, 2, 3, 3, 4), ("2024-03-30", 1, 1, 1, 4, 4)]
    assert run("b", rows) == second
    assert run("c", rows) == second
    assert run("d", rows, today=dt.date(2999, 3, 2)) == second + [("2999-03-01", 2, 2, 2, 6, 5)]
