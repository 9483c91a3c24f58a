"""Service reports and the accuracy of announced delays, on realtime documents made up for the test."""

import datetime as dt
import json
import random
from collections import defaultdict

from tramline.operators import punctuality, realtime


def parsed(spark, documents):
    rows = [(i, dt.datetime(2024, 3, 13), json.dumps({"header": {"timestamp": at}, "entity": [
        {"id": str(n), "trip_update": e} for n, e in enumerate(entities)]})) for i, at, entities in documents]
    return realtime.parse_snapshots(spark.createDataFrame(rows, "snapshot_id long, received_at timestamp, data string"))


def trip(trip_id, day="20240313", delays=(), **more):
    return {"trip": {"trip_id": trip_id, "start_date": day, **more},
            "stop_time_update": [{"stop_sequence": i, **({} if d is None else {"arrival": {"delay": d}})}
                                 for i, d in enumerate(delays, 1)]}


def test_runs_by_route_and_day(spark):
    names = [f"{n}.y.60-1-b12-1.1.I" for n in range(8)]
    raw = spark.createDataFrame([("f", i, n) for i, n in enumerate(names)], "feed_path string, row_num long, trip_id string")
    trips = spark.createDataFrame([("f", n, "A" if i < 6 else "B", "s") for i, n in enumerate(names)],
                                  "feed_path string, trip_id string, route_id string, service_id string")
    times = spark.createDataFrame([("f", n) for n in names[:7] * 2], "feed_path string, trip_id string")
    active = spark.createDataFrame([(dt.date(2024, 3, d), "f", "s") for d in (13, 14)],
                                   "service_date date, feed_path string, service_id string")
    other = "0.y.60-1-d12-1.9.I"
    documents = [
        (5, 1000, [trip(names[0], delays=(9, 0, None)), trip(names[1], schedule_relationship="CANCELED"), trip(names[2], delays=(5,))]),
        (4, 1000, [trip(other, delays=(70,)), trip(names[3], delays=(None,)), trip(names[7], delays=(1,))]),
        (3, 1001, [trip(names[2], scheduleRelationship="CANCELED"), trip(names[2], delays=(-5,)), trip(names[4], "20240315")]),
        (2, 900, [trip(names[1], delays=(3,)), trip(names[4], "20240314", (4,)), trip("unknown"), trip(None), trip(names[4], None)])]
    found = punctuality.daily_service_report(trips, times, active, punctuality.last_reports(parsed(spark, documents), raw))
    assert {(r.service_date.day, r.route_id): tuple(r[3:]) for r in found.collect()} == {
        (13, "A"): (6, 1, 3, 2, 0, 1, 1), (14, "A"): (6, 0, 1, 5, 1, 0, 0), (13, "B"): (1, 0, 0, 1, 0, 0, 0),
        (14, "B"): (1, 0, 0, 1, 0, 0, 0)}
    assert found.where("scheduled != cancelled + tracked + unreported").count() == 0


def compared(documents):
    """(minutes ahead, error) of all announced delays, one visit after the other."""
    entities = [(at, i, n, (e["trip"]["trip_id"], e["trip"].get("start_time")),
                 [u for u in e["stop_time_update"] if "stop_sequence" in u])
                for i, at, own in documents for n, e in enumerate(own)]
    visits = defaultdict(dict)
    for at, i, n, run, updates in sorted(entities, key=lambda e: e[:3]):
        for u in updates:
            if "arrival" in u:
                visits[run, u["stop_sequence"], u.get("stop_id")][at] = u["arrival"]["delay"]
    out = []
    for (run, seq, _), reports in visits.items():
        last = max(reports)
        if any(e[3] == run and e[0] > last and e[4] and all(u["stop_sequence"] > seq for u in e[4]) for e in entities):
            out += [((last - at) // 60, d - reports[last]) for at, d in reports.items() if at < last]
    return out


def test_announced_delays_against_the_last_one(spark):
    rnd = random.Random(2)

    def entity():
        first = rnd.randrange(6)
        updates = [{"stop_sequence": s, "stop_id": rnd.choice("ab"), "arrival": {"delay": rnd.randrange(-99, 99)}}
                   for s in range(first, min(6, first + rnd.randrange(4)))]
        for u in updates:
            if rnd.random() < .2:
                del u[rnd.choice(("stop_sequence", "stop_id", "arrival"))]
        return {"trip": {"trip_id": rnd.choice(("x", "y", None)), **rnd.choice(({}, {"start_time": "08:00:00"}))},
                "stop_time_update": updates}

    documents = [(i, 1000 + rnd.randrange(40) * 25, [entity() for _ in range(4)]) for i in range(60)]
    rows = punctuality.announced_and_true_delays(parsed(spark, documents)).collect()
    expected = compared(documents)
    assert sorted(map(tuple, rows)) == sorted(expected) and len(expected) > 50
    summary = {r.minutes_ahead: r for r in punctuality.reported_delay_accuracy(parsed(spark, documents)).collect()}
    for ahead, r in summary.items():
        errors = [e for m, e in expected if m == ahead]
        assert r.reports == len(errors) and abs(r.mean_error - sum(errors) / len(errors)) < 1e-9
        assert abs(r.mean_absolute_error - sum(map(abs, errors)) / len(errors)) < 1e-9
