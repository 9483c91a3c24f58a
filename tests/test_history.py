"""Delay history operators on small rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from tramline.operators import history
from tramline.operators.ranking import global_positions
from tramline.ml.splits import sample_and_split
from tramline.plans.delays import Delays


def test_arrival_rolls_over_midnight(spark):
    obs = spark.createDataFrame([("t", 1, "20240317", "00:44:10", "23:15:00", 0, 0),
                                 ("t", 2, "20240317", "23:30:00", "23:15:00", 0, 0),
                                 ("t", 3, "20240317", None, "23:15:00", 0, 0)],
                                "trip_id string, stop_sequence int, start_date string, arrival_time string, "
                                "start_time string, arrival int, departure int")
    got = {r.stop_sequence: (r.arr_dow, r.arr_hour, r.arr_minute, r.arr_second)
           for r in history.arrival_parts(obs).collect()}
    assert got == {1: (0, 0, 44, 10), 2: (6, 23, 30, 0)}


def test_limits_are_inclusive(spark):
    df = spark.createDataFrame([(1200, -1200), (1201, 0), (0, -1201), (5, 5)], "arrival int, departure int")
    assert sorted(r.arrival for r in history.within_limits(df).collect()) == [5, 1200]


def test_histogram_bins_floor(spark):
    df = spark.createDataFrame([(-1, 0), (0, 59), (60, 61), (-60, -61)], "arrival int, departure int")
    got = {(r.measure, r.bin_start): r.rows for r in history.delay_histogram(df, 60).collect()}
    assert got == {("arrival", -60): 2, ("arrival", 0): 1, ("arrival", 60): 1, ("departure", 0): 2,
                   ("departure", 60): 1, ("departure", -120): 1}


def test_quantiles_within_rank_tolerance(spark):
    import math
    values = [((i * 37) % 1001) - 500 for i in range(3000)]
    df = spark.createDataFrame([("r", v) for v in values], "route_id string, arrival int")
    row = history.delay_quantiles(df).first()
    s = sorted(values)
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * len(s))
        ranks = [i + 1 for i, v in enumerate(s) if v == got]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(s))
    assert row.reports == 3000


def test_global_positions_match_sorted_order(spark):
    ids = [(i * 7919) % 10007 for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "snapshot_id long")
    got = {r.snapshot_id: r.position for r in global_positions(df, ["snapshot_id"], partitions=5).collect()}
    assert got == {v: i for i, v in enumerate(sorted(ids))}


def test_split_is_reproducible_and_partition_free(spark):
    rows = [(f"r{i % 7}", i % 13, float(i)) for i in range(2000)] + [("r0", 0, 0.0)] * 3
    df = spark.createDataFrame(rows, "route_id string, stop_sequence int, arrival double")
    a = sample_and_split(df.repartition(3), 1.0, 0.2)
    b = sample_and_split(df.repartition(11), 1.0, 0.2)
    key = ["route_id", "stop_sequence", "arrival", "split"]
    assert sorted(map(tuple, a.select(*key).collect())) == sorted(map(tuple, b.select(*key).collect()))
    assert a.count() == len(rows)
    test = a.where(F.col("split") == "test").count()
    assert abs(test - 0.2 * len(rows)) <= 3 * len(rows) ** 0.5
    sides = {r.split for r in a.where((F.col("route_id") == "r0") & (F.col("arrival") == 0.0)).collect()}
    assert len(sides) == 1
    half = sample_and_split(df, 0.5, 0.2).count()
    assert abs(half - 0.5 * len(rows)) <= 3 * len(rows) ** 0.5


def test_schedule_profile_distances_and_bearing(spark):
    st = spark.createDataFrame([("f", "t", 1, "A", 0, 0, 0.0), ("f", "t", 2, "B", 60, 60, None),
                                ("f", "t", 3, "C", 120, 120, 50.0), ("f", "t", 4, "D", 180, 180, 80.0)],
                               "feed_path string, trip_id string, stop_sequence int, stop_id string, "
                               "arrival_secs int, departure_secs int, shape_dist_traveled double")
    trips = spark.createDataFrame([("f", "t", "r", "s", "1")],
                                  "feed_path string, trip_id string, route_id string, service_id string, "
                                  "direction_id string")
    stops = spark.createDataFrame([("f", "A", 53.0, -6.0), ("f", "B", 53.5, -6.0), ("f", "C", 54.0, -6.0),
                                   ("f", "D", 54.0, -5.0)], "feed_path string, stop_id string, stop_lat double, "
                                                            "stop_lon double")
    routes = spark.createDataFrame([("f", "r")], "feed_path string, route_id string")
    services = spark.createDataFrame([("f", "s") + (True,) * 7],
                                     "feed_path string, service_id string, monday boolean, tuesday boolean, "
                                     "wednesday boolean, thursday boolean, friday boolean, saturday boolean, "
                                     "sunday boolean")
    prof = {r.stop_sequence: r for r in history.schedule_profile(st, trips, stops, routes, services).collect()}
    assert [prof[i].shape_dist_between for i in (1, 2, 3, 4)] == [0.0, 0.0, 0.0, 30.0]
    assert prof[2].shape_dist_traveled == 0.0
    assert prof[1].direction == 1 and prof[4].start_time == "00:00:00"
    assert abs(prof[1].direction_angle - 45.0) < 1e-9


def test_profile_deals_stop_times_anew_only_by_stop_and_by_trip(spark, capsys):
    days = ", ".join(f"true AS {d}" for d in ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"))
    one = spark.range(3)
    tables = [one.selectExpr(*columns.split(", ")) for columns in (
        "string(id % 1) AS feed_path, string(id % 2) AS trip_id, int(id) AS stop_sequence, string(id) AS stop_id, int(id) AS arrival_secs, "
        "0 AS departure_secs, double(id) AS shape_dist_traveled",
        "string(id % 1) AS feed_path, string(id) AS trip_id, string(id) AS route_id, string(id) AS service_id, '1' AS direction_id",
        "string(id % 1) AS feed_path, string(id) AS stop_id, 53.0D AS stop_lat, -6.0D AS stop_lon",
        "string(id % 1) AS feed_path, string(id) AS route_id", f"string(id % 1) AS feed_path, string(id) AS service_id, {days}")]
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        history.schedule_profile(*tables).explain("formatted")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert len([part for part in exchanges if "arrival_secs" in part]) == 2


def test_observations_are_grouped_where_reports_met_their_stops(spark, capsys):
    updates = spark.range(3).selectExpr(
        "'1.2.60-1-b12-1.3.I' AS trip_id", "'r' AS route_id", "'20240318' AS start_date", "'08:00:00' AS start_time", "int(id) AS stop_sequence",
        "int(id) AS departure", "int(id) AS arrival", "'s' AS stop_id", "timestamp'2024-03-18 08:00:00' AS timestamp")
    profile = spark.range(6).selectExpr(
        "string(id) AS trip_id", "'r' AS route_id", "'s' AS stop_id", "id % 3 AS stop_sequence", "bigint(1) AS direction",
        "'08:00:00' AS start_time", "'08:10:00' AS arrival_time", "'08:10:00' AS departure_time", "0.0D AS shape_dist_traveled",
        "0.0D AS shape_dist_between", "53.0D AS lat", "-6.0D AS lon", "0.0D AS direction_angle",
        "array_repeat(true, 7) AS service_days")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = history.delay_observations(updates, profile)
        found.explain()
        assert sorted((r.trip_id, r.stop_sequence) for r in found.collect()) == [("0", 0), ("1", 1), ("2", 2)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_slice_and_combine(spark):
    from tramline.operators.feeds import combine_batches
    a = spark.createDataFrame([("1.y.r.1.I", "20240301", 5)], "trip_id string, start_date string, arrival int")
    b = spark.createDataFrame([("2.x.r.1.O", 7)], "trip_id string, arrival int")
    both = combine_batches([a, b])
    assert both.count() == 2 and both.where(F.col("start_date").isNull()).count() == 1
    assert history.slice_observations(both, trip_token=".y.").count() == 1
    assert history.slice_observations(both, trip_id="2.x.r.1.O", start_date="20240301").count() == 0


def test_trip_stop_means_join_back(spark):
    rows = [("t", "s", 0, 60, 0), ("t", "s", 0, 120, 0), ("t", "s", 0, 5000, 0), ("u", "s", 1, -60, 0)]
    cal = spark.createDataFrame(rows, "trip_id string, stop_id string, arr_dow int, arrival int, departure int")
    means = history.trip_stop_means(cal)
    got = {(r.trip_id, r.arr_dow): (r.arrival_mean, r.n_obs) for r in means.collect()}
    assert got == {("t", 0): (1.5, 2), ("u", 1): (-1.0, 1)}
    joined = history.with_trip_stop_means(cal, means).collect()
    assert len(joined) == 4 and {r.arrival_mean for r in joined} == {1.5, -1.0}


def test_profile_is_written_as_its_trips_were_dealt(spark, tmp_path, monkeypatch):
    delays = Delays.of(spark, str(tmp_path))
    monkeypatch.setattr(delays.ws, "staged", lambda name, build, **how: how)
    assert delays.profile() == {}
