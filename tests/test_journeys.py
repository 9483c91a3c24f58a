"""Earliest arrivals against a search by number of rides, on random timetables made up for the test."""

import random

from tramline.operators import journeys

START = 100
CALLS = "feed_path string, trip_id string, stop_id string, stop_sequence int, arrival_secs int, departure_secs int"


def by_rides(calls, ways, origin):
    """Earliest arrival and fewest rides per stop: best times with 0, 1, 2, ... rides."""
    def walk(best):
        moved = True
        while moved:
            moved = False
            for a, b, secs in ways:
                if a in best and best[a] + secs < best.get(b, 1 << 40):
                    best[b], moved = best[a] + secs, True
        return best

    rounds = [walk({origin: START})]
    while len(rounds) < 2 or rounds[-1] != rounds[-2]:
        best = dict(rounds[-1])
        for trip, stop, seq, _, dep in calls:
            if dep is None or stop not in rounds[-1] or dep < rounds[-1][stop]:
                continue
            for other, to, later, arr, _ in calls:
                if other == trip and later > seq and arr is not None and arr >= dep and arr < best.get(to, 1 << 40):
                    best[to] = arr
        rounds.append(walk(best))
    last = rounds[-1]
    return {stop: (t, next(k for k, r in enumerate(rounds) if r.get(stop) == t)) for stop, t in last.items()}


def test_arrivals_equal_a_search_by_rides(spark):
    rnd = random.Random(4)
    calls, ways, expected = [], [], {}
    for feed in map(str, range(25)):
        own = []
        for trip in range(8):
            t = rnd.randrange(60, 300)
            for seq in range(rnd.randrange(2, 6)):
                t += rnd.randrange(-5, 60)
                own.append((f"t{trip}", f"s{rnd.randrange(10)}", seq * 2, None if rnd.random() < .1 else t,
                            None if rnd.random() < .1 else t + rnd.randrange(0, 5)))
        feet = list({(a, b): (a, b, rnd.choice((0, 5, 40))) for a, b in
                     ((f"s{rnd.randrange(10)}", f"s{rnd.randrange(10)}") for _ in range(5))}.values())
        calls += [(feed, *c) for c in own]
        ways += [(feed, *w) for w in feet]
        expected |= {(feed, "s0", stop): found for stop, found in by_rides(own, feet, "s0").items()}
    found = journeys.earliest_arrivals(
        spark.createDataFrame([(str(f), "s0") for f in range(25)], "feed_path string, stop_id string"), START,
        spark.createDataFrame(calls, CALLS),
        spark.createDataFrame(ways, "feed_path string, stop_id string, to_stop_id string, walk_secs int")).collect()
    assert {tuple(r[:3]): (r.arrival_secs, r.rides) for r in found} == expected
    assert len(found) == len(expected) and max(r.rides for r in found) >= 3


def test_walks_follow_transfers_one_way_and_stations_both_ways(spark):
    stops = spark.createDataFrame([("f", "P", "R"), ("f", "R", None)], "feed_path string, stop_id string, parent_station string")
    given = [("P", "A", "2", " 90 "), ("A", "P", "3", "10"), ("P", "B", None, "soon"), ("P", "C", "", "-5"), ("P", "D", "2", "9" * 12)]
    transfers = spark.createDataFrame([("f", *g) for g in given],
                                      "feed_path string, from_stop_id string, to_stop_id string, transfer_type string, min_transfer_time string")
    found = {tuple(r[1:]) for r in journeys.walks(stops, transfers).collect()}
    assert found == {("P", "A", 90), ("P", "B", 0), ("P", "C", 0), ("P", "R", 0), ("R", "P", 0)}


def test_busiest_stop_of_each_feed(spark):
    calls = spark.createDataFrame([("f", "b"), ("f", "a"), ("g", "x"), ("g", "y"), ("g", "y")], "feed_path string, stop_id string")
    assert sorted(map(tuple, journeys.busiest_stops(calls).collect())) == [("f", "a"), ("g", "y")]
    nowhere = journeys.earliest_arrivals(journeys.busiest_stops(calls.limit(0)), START, spark.createDataFrame([], CALLS),
                                         spark.createDataFrame([], "feed_path string, stop_id string, to_stop_id string, walk_secs int"))
    assert nowhere.count() == 0
