"""Realtime parsing, flattening, id matching and the delay overlay.

All documents here are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tramline.operators import realtime

SNAKE = {"header": {"gtfs_realtime_version": "2.0", "timestamp": "1710000000"}, "entity": [
    {"id": "1", "trip_update": {"trip": {"trip_id": "1.y2.60-9-b12-10.4.I", "route_id": "60-9-d12-1",
                                         "start_time": "08:00:00", "start_date": "20240309"},
                                "stop_time_update": [
                                    {"stop_sequence": 2, "stop_id": "S2", "arrival": {"delay": 60},
                                     "departure": {"delay": 90}},
                                    {"stop_id": "S0", "arrival": {"delay": 30}},
                                    {"stop_sequence": 4, "stop_id": "S4", "arrival": {}},
                                    {"stop_sequence": 9, "stop_id": "S9", "arrival": {"delay": 900}}]}},
    {"id": "v", "vehicle": {"position": {"latitude": 0}}},
    {"id": "2", "trip_update": {"trip": {"trip_id": "T2"}}},
    {"id": "3", "trip_update": {"trip": {"trip_id": "T3"}, "stop_time_update": [
        {"stop_sequence": 1, "departure": {"delay": 5}}]}},
    {"id": "4", "trip_update": {"trip": {"trip_id": "T3"}, "stop_time_update": [
        {"stop_sequence": 1, "departure": {"delay": 7}}]}}]}
CAMEL = {"header": {"gtfsRealtimeVersion": "2.0", "timestamp": 1710000030}, "entity": [
    {"id": "1", "tripUpdate": {"trip": {"tripId": "X", "routeId": "60-9-ga2-1", "startTime": "25:00:00",
                                        "startDate": "20240309"},
                               "stopTimeUpdate": [{"stopSequence": 3, "stopId": "S3",
                                                   "arrival": {"delay": -20}, "departure": {"delay": -10}}]}}]}


@pytest.fixture(scope="module")
def parsed(spark):
    docs = [(1, json.dumps(SNAKE)), (2, json.dumps(CAMEL)), (3, '{"statusCode": 429, "message": "slow down"}'),
            (4, '{"header": {"timestamp": "17100'), (5, "[1, 2]"), (6, '{"header": {"timestamp": "soon"}}'),
            (7, '{"entity": []}'), (8, json.dumps(SNAKE)),
            (9, '{"header": {"timestamp": 1710000060}, "entity": {"not": "a list"}}'),
            (10, '{"header": 5}')]
    rows = [(i, dt.datetime(2024, 3, 9, 12, 0, i), d) for i, d in docs]
    snaps = spark.createDataFrame(rows, "snapshot_id long, received_at timestamp, data string")
    return realtime.parse_snapshots(snaps).cache()


def test_classification(parsed):
    got = {r.snapshot_id: (r.status, r.header_time) for r in parsed.collect()}
    assert got[1] == ("ok", dt.datetime(2024, 3, 9, 16, 0, 0))
    assert got[2] == ("ok", dt.datetime(2024, 3, 9, 16, 0, 30))
    assert got[3] == ("rate_limited", None)
    assert {got[i][0] for i in (4, 5, 6, 7, 10)} == {"invalid"}
    assert got[8][0] == "ok"
    assert got[9] == ("ok", dt.datetime(2024, 3, 9, 16, 1, 0))


def test_sizes(parsed):
    got = {r.snapshot_id: (r.entities, r.trip_updates, r.stop_updates, r.size)
           for r in realtime.snapshot_sizes(parsed).collect()}
    assert got[1] == (5, 4, 6, 11)
    assert got[2] == (1, 1, 1, 2)


def test_flatten_defaults_and_positions(parsed):
    rows = realtime.flatten_updates(parsed).where(F.col("snapshot_id") == 1).orderBy(
        "entity_index", "update_index").collect()
    got = [(r.entity_index, r.update_index, r.stop_sequence, r.stop_id, r.arrival, r.departure) for r in rows]
    assert got == [(0, 0, 2, "S2", 60, 90), (0, 1, 0, "S0", 30, 0), (0, 2, 4, "S4", 0, 0), (0, 3, 9, "S9", 900, 0),
                   (3, 0, 1, None, 0, 5), (4, 0, 1, None, 0, 7)]
    camel = realtime.flatten_updates(parsed).where(F.col("snapshot_id") == 2).first()
    assert (camel.trip_id, camel.route_id, camel.start_time, camel.arrival) == ("X", "60-9-ga2-1", "25:00:00", -20)


def test_overlay_as_of(spark, parsed):
    board = spark.createDataFrame(
        [("1.y2.60-9-b12-10.4.I", 1), ("1.y2.60-9-b12-10.4.I", 3), ("1.y2.60-9-b12-10.4.I", 4),
         ("1.y2.60-9-b12-10.4.I", 10), ("T2", 1), ("T3", 1), ("gone", 1)], "trip_id string, stop_sequence int")
    updates = realtime.latest_trip_updates(parsed.where(F.col("snapshot_id") == 1))
    got = {(r.trip_id, r.stop_sequence): (r.arrival_delay, r.departure_delay)
           for r in realtime.overlay_delays(board, updates).collect()}
    assert got[("1.y2.60-9-b12-10.4.I", 1)] == (30, 0)
    assert got[("1.y2.60-9-b12-10.4.I", 3)] == (30, 90)
    assert got[("1.y2.60-9-b12-10.4.I", 4)] == (0, 90)
    assert got[("1.y2.60-9-b12-10.4.I", 10)] == (900, 90)
    assert got[("T2", 1)] == (0, 0)
    assert got[("T3", 1)] == (0, 7)
    assert got[("gone", 1)] == (None, None)


def test_route_prefix_matching(spark):
    routes = spark.createDataFrame(
        [("f", 1, "60-9-b12-10"), ("f", 2, "60-9-b12-1"), ("f", 3, "60-9-gad-1"), ("g", 1, "60-9-d12-1")],
        "feed_path string, row_num long, route_id string")
    lookup = realtime.route_prefix_lookup(routes)
    rt = spark.createDataFrame([("60-9-d12-1",), ("60-9-ga2-1",), ("60-9-b12-10",), ("60-9-b12",), ("7-1-x-1",)],
                               "route_id string")
    got = {(r.realtime_route_id, r.feed_path, r.route_id) for r in realtime.route_id_matches(rt, lookup).collect()}
    assert got == {("60-9-d12-1", "f", "60-9-b12-10"), ("60-9-ga2-1", "f", "60-9-gad-1"),
                   ("60-9-b12-10", "f", "60-9-b12-10")}


def brute_route_matches(routes, realtime_ids):
    aliases = {"b12": "d12", "d12": "b12", "gad": "ga2", "ga2": "gad"}
    out = {}
    for rid in realtime_ids:
        parts = rid.split("-")
        if len(parts) != 4:
            continue
        alt = "-".join(parts[:2] + [aliases.get(parts[2], parts[2])] + parts[3:])
        cands = sorted((f, n, r) for f, n, r in routes if r.startswith(rid) or r.startswith(alt))
        if cands:
            out[rid] = (cands[0][0], cands[0][2])
    return out


def test_route_matching_against_brute_force(spark):
    import random
    rnd = random.Random(7)
    codes = ["b12", "d12", "gad", "ga2", "x"]
    routes = [("f" + str(rnd.randint(0, 1)), i, f"{rnd.randint(1, 3)}-{rnd.randint(1, 2)}-{rnd.choice(codes)}-"
               f"{rnd.randint(1, 12)}") for i in range(80)]
    ids = list({f"{rnd.randint(1, 3)}-{rnd.randint(1, 2)}-{rnd.choice(codes)}-{rnd.randint(0, 13)}"
                for _ in range(60)}) + ["1-1", "1-1-b12-1-2", ""]
    lookup = realtime.route_prefix_lookup(spark.createDataFrame(routes, "feed_path string, row_num long, route_id string"))
    got = {r.realtime_route_id: (r.feed_path, r.route_id) for r in realtime.route_id_matches(
        spark.createDataFrame([(i,) for i in ids], "route_id string"), lookup).collect()}
    assert got == brute_route_matches(routes, ids)


def test_trip_id_matching(spark):
    trips = spark.createDataFrame(
        [("f", 1, "1.y7.60-9-b12-1.11.I"), ("f", 2, "1.y7.60-9-b12-1.12.I"), ("f", 3, "2.b3.60-9-gad-1.5.O"),
         ("f", 4, "3.b9.60-9-b12-1.5.I")], "feed_path string, row_num long, trip_id string")
    rt = spark.createDataFrame([("1.y7.60-9-d12-1.99.I",), ("2.b3.60-9-ga2-1.1.O",), ("9.y1.60-9-b12-1.1.I",),
                                ("bad",)], "trip_id string")
    strict = {r.realtime_trip_id: r.trip_id for r in realtime.trip_id_matches(rt, trips).collect()}
    assert strict == {"1.y7.60-9-d12-1.99.I": "1.y7.60-9-b12-1.11.I", "2.b3.60-9-ga2-1.1.O": "2.b3.60-9-gad-1.5.O"}
    loose = {r.realtime_trip_id: r.trip_id for r in realtime.trip_id_matches(rt, trips, loose=True).collect()}
    assert loose["9.y1.60-9-b12-1.1.I"] == "1.y7.60-9-b12-1.11.I"


def test_update_history_keeps_earliest(spark, parsed):
    routes = spark.createDataFrame([("f", 1, "60-9-b12-10")], "feed_path string, row_num long, route_id string")
    hist = realtime.update_history(realtime.flatten_updates(parsed), realtime.route_prefix_lookup(routes))
    rows = hist.collect()
    assert len(rows) == 4
    assert {r.route_id for r in rows} == {"60-9-b12-10"}
    assert {r.timestamp for r in rows} == {dt.datetime(2024, 3, 9, 16, 0, 0)}


def test_read_landed_files(spark):
    import tempfile
    from tramline.sources.snapshot_files import read_snapshot_files
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/120.json", "w") as f:
        f.write(json.dumps(CAMEL))
    with open(f"{folder}/latest.json", "w") as f:
        f.write(json.dumps(SNAKE))
    rows = {r.snapshot_id: r for r in read_snapshot_files(spark, f"{folder}/*.json").collect()}
    assert 120 in rows and json.loads(rows[120].data) == CAMEL
    assert len(rows) == 2 and all(r.received_at is not None for r in rows.values())


def test_month_export_uses_local_month(spark):
    from tramline.plans.realtime import snapshot_month_export
    # Dublin is UTC+1 after 2024-03-31 01:00 UTC and UTC+0 before.
    times = [dt.datetime(2024, 2, 29, 23, 30), dt.datetime(2024, 3, 1, 0, 30), dt.datetime(2024, 3, 31, 22, 59),
             dt.datetime(2024, 3, 31, 23, 30)]
    rows = [(i * 10 + 5, t, f"doc{i}") for i, t in enumerate(times)] + [(100 + i, dt.datetime(2024, 3, 10, 12, i), "x")
                                                                     for i in range(20)]
    snaps = spark.createDataFrame(rows, "snapshot_id long, received_at timestamp, data string")
    got = [(r.member_name, r.snapshot_id) for r in
           snapshot_month_export(snaps, 2024, 3, 10).orderBy("snapshot_id").collect()]
    assert got == [("0.json", 15), ("10.json", 108), ("20.json", 118)]
    assert snapshot_month_export(snaps, 2024, 5, 10).count() == 0
