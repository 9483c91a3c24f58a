"""Requested boards, boards matched with realtime trips, and held-out accuracy, on small made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from feeds_fixture import bundle
from tramline.operators import board, timetable
from tramline.plans.requests import requested_boards


@pytest.fixture(scope="module")
def tables(spark):
    raw = bundle(spark)
    stops = timetable.typed_stops(timetable.classify_stops(raw["stops"]))
    trips = timetable.typed_trips(timetable.classify_trips(raw["trips"], raw["routes"]))
    times = timetable.typed_stop_times(timetable.classify_stop_times(raw["stop_times"], trips, stops))
    services = timetable.service_calendar(timetable.classify_calendar(raw["calendar"]), raw["calendar_dates"], raw["trips"])
    return [df.cache() for df in (times, trips, timetable.first_routes(raw["routes"]), services, raw["calendar_dates"])]


def test_requested_boards_equal_single_boards(spark, tables):
    times, trips, routes, services, exceptions = tables
    rnd = random.Random(1)
    asked = [("P1", dt.datetime(2024, 3, 13, 8)), ("P1", dt.datetime(2024, 3, 13, 0, 20)), ("B2", dt.datetime(2024, 3, 14, 8)),
             ("P1", dt.datetime(1970, 1, 1)), ("nowhere", dt.datetime(2024, 3, 13, 8)), (None, dt.datetime(2024, 3, 13, 8)), ("B2", None)]
    asked += [(rnd.choice(("P1", "B2", "B7", "R1")), dt.datetime(2024, 3, rnd.randrange(1, 31), rnd.choice((0, 7, 8, 9, 23)),
                                                              rnd.randrange(60))) for _ in range(12)]
    requests = spark.createDataFrame(asked * 2, "stop_id string, requested_at timestamp")
    found = requested_boards(requests, times, trips, routes, services, exceptions, zone="UTC").collect()
    expected = set()
    for stop, at in set(asked):
        if stop and at:
            day = at.date().isoformat()
            active = timetable.active_services(services, exceptions, day, day)
            rows = board.departure_board(times, trips, routes, active, at).where(F.col("stop_id") == stop)
            expected |= {(at, *r) for r in rows.collect()}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 5


def test_requests_use_local_wall_clock_time(spark, tables):
    times, trips, routes, services, exceptions = tables
    summer = spark.createDataFrame([("P1", dt.datetime(2024, 3, 31, 7, 0))], "stop_id string, requested_at timestamp")
    later = services.withColumns({"end_date": F.lit("2024-04-30").cast("date"), "sunday": F.lit(True)})
    found = requested_boards(summer, times, trips, routes, later, exceptions).collect()
    assert {r.trip_id for r in found} == {"t1", "t2"}


def entity(index, trip_id, *updates):
    return (index, trip_id, "20240313", "08:00:00", dt.datetime(2024, 3, 13, 8), [
        {"stop_sequence": s, "stop_id": None, "has_arrival": a is not None, "arrival_delay": a,
         "has_departure": d is not None, "departure_delay": d} for s, a, d in updates])


def observations(spark, test_delay):
    rows = []
    for minute in range(20):
        start = f"08:{minute:02d}:00"
        held = (2 + 0 + 2 + 4 + 0 + 3 + 1 + 3 + 8 + minute // 10 + minute % 10) % 5 == 0
        rows.append(("r", "s", "20240313", start, start, dt.datetime(2024, 3, 13, 8), 1, 0, 2, 8,
                     test_delay if held else 60 * minute, 0, 1.0, 1.0, 53.0, -6.0, 10.0, float(minute)))
    return spark.createDataFrame(rows, (
        "route_id string, stop_id string, start_date string, start_time string, arrival_time string, timestamp timestamp, "
        "stop_sequence int, direction int, arr_dow int, arr_hour int, arrival int, departure int, shape_dist_traveled double, "
        "shape_dist_between double, lat double, lon double, direction_angle double, p_avg_vol double"))
