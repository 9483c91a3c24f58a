"""Departure boards and the other timetable questions, for a whole network.

Each operator answers for every stop, route or trip at once.  Instants are
local wall-clock times; service times are wrapped onto the same date (a
24:10:00 departure counts as 00:10 of the board's date), so a window never
crosses midnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramline.functions.times import DAY_SECONDS, clock_hms
from tramline.operators.ranking import global_positions

FEED = "feed_path"
WINDOW_BEFORE = 15 * 60
WINDOW_AFTER = 60 * 60
BOARD_COLUMNS = ["feed_path", "stop_id", "departure_time", "route_id", "route_short_name",
                 "stop_sequence", "trip_id", "trip_headsign", "direction_id"]


def parse_instant(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(str(as_of))


def day_seconds(instant: dt.datetime) -> int:
    return instant.hour * 3600 + instant.minute * 60 + instant.second


def trips_running(trips: DataFrame, active: DataFrame, day: dt.date) -> DataFrame:
    """Trips whose service is active on ``day``."""
    services = active.where(F.col("service_date") == F.lit(day)).select(FEED, "service_id")
    return trips.join(services, [FEED, "service_id"], "left_semi")


def departure_board(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                    active: DataFrame, as_of: str | dt.datetime,
                    before: int = WINDOW_BEFORE, after: int = WINDOW_AFTER,
                    cross_midnight: bool = False) -> DataFrame:
    """Departures of every stop from ``before`` seconds before to ``after`` after ``as_of``.

    ``stop_times`` and ``trips`` are typed tables, ``routes`` the first row per
    route, ``active`` the output of ``active_services`` (it must cover the
    previous day too when ``cross_midnight`` is set).  Both window ends are
    inclusive.  A loop trip gives one row per visit.  By default service
    times wrap onto the board's date (24:10 counts as 00:10 of the same date).
    With ``cross_midnight`` each time is anchored to its own service day
    instead: a board just after midnight also shows yesterday's trips running
    past 24:00, and a board late at night shows none of today's early trips.
    """
    instant = parse_instant(as_of)
    n = day_seconds(instant)
    rt = routes.select(FEED, "route_id", "route_short_name")
    base = (stop_times.where(F.col("departure_secs").isNotNull())
            .select(FEED, "trip_id", "stop_id", "stop_sequence", "departure_secs"))

    def window(day: dt.date, shift: int, wrap: bool):
        secs = F.col("departure_secs") - F.lit(shift)
        clock = F.pmod(F.col("departure_secs"), F.lit(DAY_SECONDS)) if wrap else secs
        st = base.where(clock.between(n - before, n + after)).withColumn("_clock", clock)
        tr = trips_running(trips, active, day).select(FEED, "trip_id", "route_id", "trip_headsign", "direction_id")
        return st.join(tr, [FEED, "trip_id"])

    if cross_midnight:
        rows = window(instant.date(), 0, False).unionByName(
            window(instant.date() - dt.timedelta(days=1), DAY_SECONDS, False))
    else:
        rows = window(instant.date(), 0, True)
    return (rows.join(rt, [FEED, "route_id"])
            .select(FEED, "stop_id", clock_hms("_clock").alias("departure_time"),
                    "route_id", F.coalesce("route_short_name", F.lit("")).alias("route_short_name"),
                    "stop_sequence", "trip_id", "trip_headsign", "direction_id"))


def hourly_board_sizes(stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                       active: DataFrame, day: str | dt.date,
                       before: int = WINDOW_BEFORE, after: int = WINDOW_AFTER) -> DataFrame:
    """Board sizes for every stop at every full hour of ``day``.

    Instead of computing 24 boards, each departure is sent to the (at most
    two) hourly boards whose window holds it: hour h holds clock time c when
    h*3600 - before <= c <= h*3600 + after.
    """
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    clock = F.pmod(F.col("departure_secs"), F.lit(DAY_SECONDS))
    first_hour = F.greatest(F.lit(0), F.ceil((clock - after) / 3600).cast("int"))
    last_hour = F.least(F.lit(23), F.floor((clock + before) / 3600).cast("int"))
    st = (stop_times.where(F.col("departure_secs").isNotNull())
          .select(FEED, "trip_id", "stop_id", first_hour.alias("_h0"), last_hour.alias("_h1"))
          .where(F.col("_h0") <= F.col("_h1")))
    tr = trips_running(trips, active, day).select(FEED, "trip_id", "route_id")
    rt = routes.select(FEED, "route_id")
    boards = (st.join(tr, [FEED, "trip_id"]).join(rt, [FEED, "route_id"])
              .select(F.explode(F.sequence("_h0", "_h1")).alias("board_hour"), FEED, "stop_id", "trip_id"))
    return (boards.groupBy("board_hour", FEED, "stop_id")
            .agg(F.count(F.lit(1)).alias("departures"), F.count_distinct("trip_id").alias("trips")))


def next_trip(stop_times: DataFrame, trips: DataFrame, active: DataFrame,
              as_of: str | dt.datetime, direction: str = "0") -> DataFrame:
    """Per route, the first trip in ``direction`` leaving its first stop at or after ``as_of``.

    The first stop is the row with stop_sequence exactly 1; its departure is
    compared wrapped at 24 hours.  Ties go to the smallest trip id.  One
    aggregate, with map-side partial minima, picks the winner of every route.
    """
    instant = parse_instant(as_of)
    n = day_seconds(instant)
    clock = F.pmod(F.col("departure_secs"), F.lit(DAY_SECONDS))
    firsts = (stop_times.where((F.col("stop_sequence") == 1) & F.col("departure_secs").isNotNull())
              .where(clock >= n).select(FEED, "trip_id", "departure_secs"))
    tr = (trips_running(trips, active, instant.date())
          .where(F.col("direction_id") == F.lit(direction))
          .select(FEED, "trip_id", "route_id", "direction_id", "service_id", "trip_headsign", "shape_id"))
    cand = firsts.join(tr, [FEED, "trip_id"])
    best = cand.groupBy(FEED, "route_id").agg(
        F.min(F.struct("departure_secs", "trip_id", "direction_id", "service_id", "trip_headsign",
                       "shape_id")).alias("b"))
    return best.select(FEED, "route_id", "b.direction_id", "b.trip_id", "b.service_id",
                       "b.trip_headsign", "b.shape_id",
                       clock_hms(F.col("b.departure_secs")).alias("first_departure"))


def routes_running(routes: DataFrame, trips: DataFrame, active: DataFrame,
                   day: str | dt.date, text: str) -> DataFrame:
    """Routes whose short name contains ``text`` (ignoring case) with a trip running on ``day``."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    named = routes.where(F.lower(F.col("route_short_name")).contains(text.lower()))
    running = trips_running(trips, active, day).select(FEED, "route_id")
    return (named.join(running, [FEED, "route_id"], "left_semi")
            .select(FEED, "route_id", "route_short_name", "route_long_name"))


def trip_stops(stop_times: DataFrame, stops: DataFrame, ordered: bool = True) -> DataFrame:
    """Every stop time with its stop's name and position, in trip order."""
    out = (stop_times.select(FEED, "trip_id", "stop_sequence", "stop_id")
           .join(stops.select(FEED, "stop_id", "stop_name", "stop_lat", "stop_lon"), [FEED, "stop_id"])
           .select(FEED, "trip_id", "stop_sequence", "stop_id", "stop_name", "stop_lat", "stop_lon"))
    return out.orderBy(FEED, "trip_id", "stop_sequence") if ordered else out


def stop_search(stops: DataFrame, name: str | None = "oak", zone_id: str | None = None,
                location_type: int | None = None) -> DataFrame:
    """Stops whose name contains ``name`` ignoring case, with exact zone and type filters."""
    out = stops
    if name is not None:
        out = out.where(F.lower(F.col("stop_name")).contains(name.lower()))
    if zone_id is not None:
        out = out.where(F.col("zone_id") == F.lit(zone_id))
    if location_type is not None:
        out = out.where(F.col("location_type") == F.lit(int(location_type)))
    return out.select(FEED, "stop_id", "stop_name", "zone_id", "location_type")


def table_page(df: DataFrame, order: list[str], page: int = 1, size: int = 25,
               top_k_limit: int = 100_000) -> DataFrame:
    """Page ``page`` (1-based) of ``df`` sorted by ``order`` (nulls last), with positions and the total.

    Early pages are a top-k with an offset: each partition keeps only its
    first page*size rows.  Deeper pages number all rows with the distributed
    global numbering and keep one range of positions, so no task ever holds
    more than its own partition.  The total is a scalar subquery.
    """
    start = (page - 1) * size
    keys = [F.col(c).asc_nulls_last() for c in order]
    total = df.select(F.count(F.lit(1)).alias("total")).scalar()
    if start + size <= top_k_limit:
        rows = df.orderBy(*keys).offset(start).limit(size)
        numbered = rows.withColumn(
            "position", (F.row_number().over(Window.orderBy(*keys)) + F.lit(start)).cast("long"))
    else:
        ranked = global_positions(df.select(*df.columns, *[F.isnull(c).alias(f"_null_{c}") for c in order]),
                                  [x for c in order for x in (f"_null_{c}", c)], "_pos")
        numbered = (ranked.where(F.col("_pos").between(start, start + size - 1))
                    .withColumn("position", F.col("_pos") + 1)
                    .drop("_pos", *[f"_null_{c}" for c in order]))
    return numbered.withColumn("total", total)


def newest_row(raw: DataFrame, file: str, first_column: str) -> DataFrame:
    """The last loaded row: greatest feed_path, then greatest row_num."""
    best = raw.select(F.max(F.struct(FEED, "row_num", F.col(first_column).alias("v"))).alias("b"))
    return best.where(F.col("b").isNotNull()).select(
        F.lit(file).alias("file"), "b.feed_path", "b.row_num", F.col("b.v").alias("first_value"))


def station_links(stops: DataFrame) -> DataFrame:
    """Stops (location_type 0) linked to their parent station (location_type 1)."""
    child = stops.where(F.col("location_type") == 0).select(FEED, "stop_id", "parent_station")
    parent = stops.where(F.col("location_type") == 1).select(
        F.col(FEED).alias("_pf"), F.col("stop_id").alias("station_id"), F.col("stop_name").alias("station_name"))
    return (child.join(parent, (child[FEED] == parent["_pf"]) & (child["parent_station"] == parent["station_id"]))
            .select(FEED, "stop_id", "station_id", "station_name"))
