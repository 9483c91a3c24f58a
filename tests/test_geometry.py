"""Lines of shapes, trips and routes, and the incremental refresh against a full recompute."""

import pytest
from pyspark.sql import functions as F

from tramline.operators import geometry, timetable

from feeds_fixture import FEED, bundle


@pytest.fixture(scope="module")
def parts(spark):
    raw = bundle(spark)
    stops = timetable.typed_stops(timetable.classify_stops(raw["stops"])).cache()
    trips = timetable.typed_trips(timetable.classify_trips(raw["trips"], raw["routes"]), keep_row_num=True).cache()
    st = timetable.typed_stop_times(timetable.classify_stop_times(raw["stop_times"], trips, stops)).cache()
    points = geometry.counted_shape_points(raw["shapes"]).cache()
    return {"stops": stops, "trips": trips, "st": st, "points": points, "routes": timetable.first_routes(raw["routes"])}


def test_shape_lines_order_and_short_shapes(parts):
    lines = {r.shape_id: r for r in geometry.shape_lines(parts["points"]).collect()}
    assert lines["sh1"].n_points == 3
    assert [(p.lon, p.lat) for p in lines["sh1"].line] == [(-6.1, 53.1), (-6.0, 53.0), (-6.2, 53.2)]
    assert lines["sh2"].n_points == 1 and lines["sh2"].line is None


def test_trip_and_route_lines(parts):
    sl = geometry.shape_lines(parts["points"])
    stl = geometry.stop_lines(parts["st"], parts["stops"], parts["trips"])
    tl = {r.trip_id: r for r in geometry.trip_lines(parts["trips"], sl, stl).collect()}
    assert tl["t1"].from_shape and len(tl["t1"].line) == 3
    assert tl["t3"].from_shape and tl["t3"].line is None
    assert not tl["t2"].from_shape and [(p.lon, p.lat) for p in tl["t2"].line] == [(-6.0, 53.0), (-6.1, 53.1)]
    assert tl["t5"].line is None
    rl = {r.route_id: r for r in geometry.route_lines(parts["routes"], parts["trips"], sl, stl).collect()}
    assert rl["r1"].n_lines == 2 and len(rl["r1"].lines[0]) == 3
    assert rl["r2"].n_lines == 0 and rl["r2"].lines == []
    assert rl["r9"].n_lines == 0


def _all_lines(parts, stops, points):
    sl = geometry.shape_lines(points)
    stl = geometry.stop_lines(parts["st"], stops, parts["trips"])
    return (sl, geometry.trip_lines(parts["trips"], sl, stl),
            geometry.route_lines(parts["routes"], parts["trips"], sl, stl))


def _as_map(df, key, value):
    return {(r.feed_path, r[key]): (None if r[value] is None else repr(r[value])) for r in df.collect()}


def test_refresh_matches_full_recompute(parts):
    stops2 = parts["stops"].withColumn(
        "stop_lat", F.when(F.col("stop_id").endswith("2"), F.col("stop_lat") + 0.001).otherwise(F.col("stop_lat")))
    points2 = parts["points"].withColumn(
        "lon", F.when(F.col("shape_pt_sequence") == 20, F.col("lon") + 0.001).otherwise(F.col("lon")))
    got = {(r.kind, r.feed_path, r.entity_id) for r in geometry.refresh_lines(
        parts["trips"], parts["routes"], parts["st"], parts["stops"], stops2, parts["points"], points2).collect()}
    before = _all_lines(parts, parts["stops"], parts["points"])
    after = _all_lines(parts, stops2, points2)
    want = set()
    for kind, b, a, key, value in (("shape", before[0], after[0], "shape_id", "line"),
                                   ("trip", before[1], after[1], "trip_id", "line"),
                                   ("route", before[2], after[2], "route_id", "lines")):
        mb, ma = _as_map(b, key, value), _as_map(a, key, value)
        want |= {(kind,) + k for k in set(mb) | set(ma) if mb.get(k) != ma.get(k)}
    assert got == want
    assert ("trip", FEED, "t2") in got and ("shape", FEED, "sh1") in got and ("route", FEED, "r1") in got
