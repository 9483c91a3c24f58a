"""Typed tables, calendar and timetable queries on a hand-built feed."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tramline.operators import board, feeds, timetable
from tramline.operators.dedupe import first_rows

from feeds_fixture import FEED, RAIL, bundle


@pytest.fixture(scope="module")
def tt(spark):
    raw = bundle(spark)
    stops_c = timetable.classify_stops(raw["stops"]).cache()
    stops = timetable.typed_stops(stops_c)
    trips_c = timetable.classify_trips(raw["trips"], raw["routes"]).cache()
    trips = timetable.typed_trips(trips_c)
    st_c = timetable.classify_stop_times(raw["stop_times"], trips, stops).cache()
    cal_c = timetable.classify_calendar(raw["calendar"])
    services = timetable.service_calendar(cal_c, raw["calendar_dates"], raw["trips"]).cache()
    return {"raw": raw, "stops_c": stops_c, "stops": stops, "trips_c": trips_c, "trips": trips, "st_c": st_c,
            "stop_times": timetable.typed_stop_times(st_c), "services": services,
            "routes": timetable.first_routes(raw["routes"]), "cal_c": cal_c}


def keyed(df, *cols):
    return {tuple(r[c] for c in cols): r for r in df.collect()}


def test_typed_stops(tt):
    s = keyed(tt["stops"], "feed_path", "stop_id")
    assert set(s) == {(FEED, "P1"), (FEED, "S1"), (FEED, "B2"), (FEED, "B7"), (RAIL, "R1")}
    p1 = s[(FEED, "P1")]
    assert (p1.stop_lat, p1.stop_lon, p1.parent_station, p1.zone_id) == (53.0, -6.0, "S1", "Z1")
    assert s[(FEED, "S1")].parent_station is None and s[(FEED, "S1")].location_type == 1
    assert s[(FEED, "B2")].zone_id is None and s[(FEED, "B2")].wheelchair_boarding == 0
    assert s[(FEED, "B2")].stop_name == "Sráid Mhór"
    reasons = keyed(tt["stops_c"].where(F.col("reject_reason").isNotNull()), "stop_id")
    assert set(reasons) == {("B3",)}


def test_typed_trips(tt):
    t = keyed(tt["trips"], "feed_path", "trip_id")
    assert set(t) == {(FEED, "t1"), (FEED, "t2"), (FEED, "t3"), (FEED, "t5"), (RAIL, "rt1")}
    assert t[(FEED, "t1")].service_id == "WK"
    assert (t[(FEED, "t2")].trip_headsign, t[(FEED, "t2")].direction_id, t[(FEED, "t2")].shape_id) == ("", "0", None)
    assert t[(FEED, "t3")].direction_id is None


def test_typed_stop_times(tt):
    st = keyed(tt["stop_times"], "feed_path", "trip_id", "stop_sequence")
    assert set(st) == {(FEED, "t1", 1), (FEED, "t1", 2), (FEED, "t1", 3), (FEED, "t2", 1), (FEED, "t2", 2),
                       (FEED, "t3", 1), (FEED, "t3", 2), (FEED, "t3", 3), (RAIL, "rt1", 1)}
    assert st[(FEED, "t1", 1)].arrival_secs == 28200
    assert st[(FEED, "t1", 2)].departure_secs is None and st[(FEED, "t1", 2)].departure_text is None
    assert st[(FEED, "t2", 2)].departure_secs == 32400
    assert st[(FEED, "t3", 1)].departure_text == "24:10:00"
    assert st[(FEED, "t1", 3)].shape_dist_traveled == 5.5
    reasons = {r.row_num: r.reject_reason for r in tt["st_c"].where(F.col("reject_reason").isNotNull()).collect()}
    assert reasons == {6: "bad arrival_time", 8: "repeated typed key", 12: "unknown trip", 13: "unknown stop",
                       14: "unknown stop", 15: "bad stop_sequence"}


def test_service_calendar_and_active(tt):
    s = keyed(tt["services"], "feed_path", "service_id")
    assert set(s) == {(FEED, "WK"), (FEED, "SUN"), (FEED, "BAD"), (FEED, "EXTRA"), (RAIL, "RWK")}
    assert s[(FEED, "EXTRA")].from_calendar is False and s[(FEED, "EXTRA")].monday is True
    assert s[(FEED, "BAD")].start_date is None
    active = timetable.active_services(tt["services"], tt["raw"]["calendar_dates"], "2024-03-13", "2024-03-14")
    got = {(r.service_date.isoformat(), r.feed_path, r.service_id) for r in active.collect()}
    assert got == {("2024-03-13", FEED, "WK"), ("2024-03-13", RAIL, "RWK"), ("2024-03-14", RAIL, "RWK")}


def _active(tt, day):
    return timetable.active_services(tt["services"], tt["raw"]["calendar_dates"], day, day)


def test_departure_board_bounds_and_wrap(tt):
    b = board.departure_board(tt["stop_times"], tt["trips"], tt["routes"], _active(tt, "2024-03-13"),
                              "2024-03-13 08:00:00")
    got = {(r.trip_id, r.stop_sequence, r.departure_time, r.route_short_name) for r in b.collect()}
    assert got == {("t1", 1, "07:50:00", "127"), ("t1", 3, "09:00:00", "127"), ("t2", 1, "07:45:00", "127"),
                   ("t2", 2, "09:00:00", "127"), ("rt1", 1, "08:00:00", "R")}
    night = board.departure_board(tt["stop_times"], tt["trips"], tt["routes"], _active(tt, "2024-03-13"),
                                  "2024-03-13 00:05:00")
    assert {(r.trip_id, r.stop_sequence) for r in night.collect()} == {("t3", 1), ("t3", 2), ("t3", 3)}


def test_hourly_board_sizes_match_boards(tt):
    active = _active(tt, "2024-03-13")
    sizes = board.hourly_board_sizes(tt["stop_times"], tt["trips"], tt["routes"], active, "2024-03-13")
    got = {(r.board_hour, r.feed_path, r.stop_id): (r.departures, r.trips) for r in sizes.collect()}
    expected = {}
    for h in range(24):
        b = board.departure_board(tt["stop_times"], tt["trips"], tt["routes"], active,
                                  dt.datetime(2024, 3, 13, h))
        for r in b.groupBy("feed_path", "stop_id").agg(F.count(F.lit(1)).alias("n"),
                                                       F.count_distinct("trip_id").alias("t")).collect():
            expected[(h, r.feed_path, r.stop_id)] = (r.n, r.t)
    assert got == expected
    assert got[(0, FEED, "P1")] == (2, 1)


def test_next_trip(tt):
    early = board.next_trip(tt["stop_times"], tt["trips"], _active(tt, "2024-03-13"), "2024-03-13 07:00:00")
    got = {(r.feed_path, r.route_id): (r.trip_id, r.first_departure) for r in early.collect()}
    assert got == {(FEED, "r1"): ("t2", "07:45:00"), (RAIL, "rr"): ("rt1", "08:00:00")}
    late = board.next_trip(tt["stop_times"], tt["trips"], _active(tt, "2024-03-13"), "2024-03-13 08:00:00")
    assert {r.trip_id for r in late.collect()} == {"rt1"}


def test_routes_running(tt):
    r = board.routes_running(tt["routes"], tt["trips"], _active(tt, "2024-03-13"), "2024-03-13", "27")
    assert {(x.route_id, x.route_short_name) for x in r.collect()} == {("r1", "127"), ("r2", "27A")}


def test_stop_search_accents_and_case(tt):
    assert {r.stop_id for r in board.stop_search(tt["stops"], "OAK").collect()} == {"P1", "S1"}
    assert board.stop_search(tt["stops"], "sraid").count() == 0
    assert board.stop_search(tt["stops"], "sráid").count() == 1
    assert board.stop_search(tt["stops"], "", location_type=1).count() == 1


def test_station_links_any_order(tt):
    links = board.station_links(tt["stops"]).collect()
    assert [(r.stop_id, r.station_id, r.station_name) for r in links] == [("P1", "S1", "Oak Station")]


def test_table_page(tt):
    page = board.table_page(tt["trips"], ["feed_path", "trip_id"], 2, 2).collect()
    assert [(r.position, r.trip_id, r.total) for r in page] == [(3, "t3", 5), (4, "t5", 5)]
    assert board.table_page(tt["trips"], ["feed_path", "trip_id"], 9, 2).count() == 0


def test_import_report_and_repeats(spark, tt):
    raw = tt["raw"]
    transfers = feeds.classify_transfers(first_rows(raw["transfers"], ("from_stop_id", "to_stop_id")), tt["stops"])
    rejected = {"stops": tt["stops_c"], "trips": tt["trips_c"], "stop_times": tt["st_c"], "calendar": tt["cal_c"],
                "transfers": transfers}
    report = keyed(feeds.import_report(raw, rejected), "feed_path", "file")
    st = report[(FEED, "stop_times")]
    assert (st.rows_read, st.rows_duplicate, st.rows_rejected, st.rows_kept) == (15, 1, 6, 8)
    assert report[(FEED, "transfers")].rows_rejected == 1
    assert report[(FEED, "stops")].rows_kept == 4
    reps = {(r.file, r.row_num, r.key_text, r.winner_row_num) for r in feeds.duplicate_feed_rows(raw).collect()}
    assert reps == {("stops", 5, "P1", 1), ("routes", 3, "r1", 1), ("trips", 3, "t1", 1),
                    ("stop_times", 4, "t1|3", 3), ("calendar_dates", 3, "WK|20240314", 1),
                    ("shapes", 5, "sh1|10", 2)}


def test_placeholders_and_extras(tt):
    raw = tt["raw"]
    got = {(r.feed_path, r.kind, r.ref_id): r.referencing_rows for r in feeds.placeholder_parents(raw).collect()}
    assert got[(FEED, "service", "EXTRA")] == 2
    assert got[(FEED, "shape", "shX")] == 1
    assert got[(FEED, "block", "b1")] == 1
    assert got[(FEED, "zone", "Z1")] == 1
    assert (FEED, "agency", "A") not in got
    extras = {(r.file, r.column_name): r.rows_with_value for r in feeds.extra_column_catalog(raw).collect()}
    assert extras == {("trips", "note"): 2}


def test_prune_is_idempotent(tt):
    raw = tt["raw"]
    kept = {"agency": first_rows(raw["agency"], ("agency_id",)), "stops": tt["stops"], "routes": tt["routes"],
            "calendar": tt["cal_c"].where(F.col("reject_reason").isNull()),
            "calendar_dates": first_rows(raw["calendar_dates"], ("service_id", "date")),
            "shapes": first_rows(raw["shapes"], ("shape_id", "shape_pt_sequence")), "trips": tt["trips"],
            "stop_times": tt["stop_times"], "transfers": raw["transfers"]}
    once = feeds.prune_orphans(kept)
    twice = feeds.prune_orphans(once)
    files = ["stops", "routes", "calendar", "calendar_dates", "shapes", "trips", "stop_times", "transfers"]
    a = {(r.feed_path, r.file): r.rows_after for r in feeds.rows_after(once, files).collect()}
    b = {(r.feed_path, r.file): r.rows_after for r in feeds.rows_after(twice, files).collect()}
    assert a == b
    assert {r.route_id for r in once["routes"].collect()} == {"r1", "r2", "rr"}
    assert {r.stop_id for r in once["stops"].where(F.col("feed_path") == FEED).collect()} == {"P1", "S1", "B2", "B7"}
    assert {r.service_id for r in once["calendar"].collect()} == {"WK", "RWK"}
    removed = feeds.remove_agency(kept, ["AX"])
    assert {r.route_id for r in removed["routes"].collect()} == {"r1", "rr"}
    assert "t3" not in {r.trip_id for r in removed["stop_times"].collect()}


def test_deep_pages_match_top_k(tt):
    a = board.table_page(tt["trips"], ["feed_path", "trip_id"], 2, 2).collect()
    b = board.table_page(tt["trips"], ["feed_path", "trip_id"], 2, 2, top_k_limit=0).collect()
    assert [(r.position, r.trip_id, r.total) for r in a] == [(r.position, r.trip_id, r.total) for r in b]


def test_honor_added_and_cross_midnight(spark, tt):
    added = timetable.active_services(tt["services"], tt["raw"]["calendar_dates"], "2024-03-13", "2024-03-14",
                                      honor_added=True)
    got = {(r.service_date.isoformat(), r.service_id) for r in added.collect()}
    assert ("2024-03-13", "EXTRA") in got and ("2024-03-14", "WK") not in got
    active = timetable.active_services(tt["services"], tt["raw"]["calendar_dates"], "2024-03-12", "2024-03-13")
    night = board.departure_board(tt["stop_times"], tt["trips"], tt["routes"], active, "2024-03-13 00:05:00",
                                  cross_midnight=True)
    assert {(r.trip_id, r.stop_sequence, r.departure_time) for r in night.collect()} == {
        ("t3", 1, "00:10:00"), ("t3", 2, "00:20:00"), ("t3", 3, "00:30:00")}
    late = board.departure_board(tt["stop_times"], tt["trips"], tt["routes"], active, "2024-03-12 23:55:00",
                                 cross_midnight=True)
    assert {r.trip_id for r in late.collect()} == {"t3"}


def test_stop_times_are_dealt_once_by_trip(spark):
    raw = bundle(spark)
    stops = F.broadcast(timetable.typed_stops(timetable.classify_stops(raw["stops"])).localCheckpoint())
    trips = F.broadcast(timetable.typed_trips(timetable.classify_trips(raw["trips"], raw["routes"])).localCheckpoint())
    typed = timetable.classify_stop_times(raw["stop_times"], trips, stops)
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
