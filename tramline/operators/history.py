"""Delay history: the schedule profile, matched observations and their summaries.

Realtime reports are matched to the timetable on route, stop, sequence, trip
start time and direction (the realtime trip id is not trusted).  All steps are
joins and grouped aggregates keyed on high-cardinality columns; the only
windows run per trip, a bounded entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramline.functions import ids
from tramline.functions.geo import laea_europe, planar_bearing, planar_distance
from tramline.functions.text import parse_gtfs_date
from tramline.functions.times import clock_hms, service_seconds
from tramline.sources.catalog import WEEKDAYS

FEED = "feed_path"
MATCH_KEYS = ["route_id", "stop_sequence", "stop_id", "start_time", "direction"]
DELAY_LIMIT = 1200


def schedule_profile(stop_times: DataFrame, trips: DataFrame, stops: DataFrame, routes: DataFrame,
                     services: DataFrame) -> DataFrame:
    """Every scheduled stop with route, direction, position, weekday flags, clock
    times, trip start, distance since the previous stop and the trip's bearing.

    Routes and services join the trips, which are few beside their stops, and
    stop times meet both the window and the trips by trip: however large the
    tables are, they are dealt anew once for their stops and once by trip.
    """
    tr = (trips.select(FEED, "trip_id", "route_id", "service_id",
                       F.when(F.col("direction_id").isin("0", "1"), F.col("direction_id").cast("bigint"))
                       .alias("direction"))
          .join(routes.select(FEED, "route_id"), [FEED, "route_id"], "left_semi")
          .join(services.select(FEED, "service_id", F.array(*[F.col(d) for d in WEEKDAYS]).alias("service_days")),
                [FEED, "service_id"]))
    base = (stop_times.select(FEED, "trip_id", "stop_id", "stop_sequence", "arrival_secs", "departure_secs",
                              "shape_dist_traveled")
            .join(stops.select(FEED, "stop_id", F.col("stop_lat").alias("lat"), F.col("stop_lon").alias("lon")),
                  [FEED, "stop_id"])
            .join(tr, [FEED, "trip_id"]))
    w = Window.partitionBy(FEED, "trip_id").orderBy("stop_sequence")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("shape_dist_traveled").over(w)
    return base.select(
        FEED, "trip_id", "route_id", "stop_id", F.col("stop_sequence").cast("bigint").alias("stop_sequence"),
        "direction", clock_hms("arrival_secs").alias("arrival_time"),
        clock_hms("departure_secs").alias("departure_time"),
        clock_hms(F.first("arrival_secs").over(whole)).alias("start_time"),
        "service_days",
        F.coalesce("shape_dist_traveled", F.lit(0.0)).alias("shape_dist_traveled"),
        F.coalesce(F.col("shape_dist_traveled") - prev, F.lit(0.0)).alias("shape_dist_between"),
        "lat", "lon",
        planar_bearing(F.first("lat").over(whole), F.first("lon").over(whole),
                       F.last("lat").over(whole), F.last("lon").over(whole)).alias("direction_angle"))


def with_direction(updates: DataFrame) -> DataFrame:
    """Reports with a five-part trip id, with the direction it encodes."""
    return (updates.where(ids.has_five_parts(F.col("trip_id")))
            .withColumn("direction", ids.direction_from_trip_id(F.col("trip_id"))))


def _match_condition(rep: DataFrame, prof: DataFrame) -> list[Column]:
    return [rep["route_id"] == prof["p_route_id"], rep["stop_sequence"].cast("bigint") == prof["p_stop_sequence"],
            rep["stop_id"] == prof["p_stop_id"], rep["start_time"] == prof["p_start_time"],
            rep["direction"].cast("bigint") == prof["p_direction"]]


def _profile_side(profile: DataFrame) -> DataFrame:
    return profile.select(*[F.col(c).alias(f"p_{c}") for c in profile.columns])


OBSERVATION_COLUMNS = ["trip_id", "route_id", "stop_id", "stop_sequence", "direction", "start_date", "start_time",
                       "arrival", "departure", "timestamp", "arrival_time", "departure_time", "shape_dist_traveled",
                       "shape_dist_between", "lat", "lon", "direction_angle"]


def delay_observations(updates: DataFrame, profile: DataFrame) -> DataFrame:
    """Reports matched to their scheduled stops, on services running that weekday.

    A report may match several timetable trips; rows that then differ only in
    the timetable trip id collapse into one with the smallest id.  They are
    grouped by the columns that they were joined on, among others, so a join that
    shuffled them leaves equal rows in one task and they are not shuffled again.
    """
    rep = with_direction(updates).drop("trip_id").withColumns(
        {c: F.col(c).cast("bigint") for c in ("stop_sequence", "direction")})
    prof = _profile_side(profile)
    j = rep.join(prof, _match_condition(rep, prof), "inner")
    day = parse_gtfs_date(F.col("start_date"))
    runs = F.coalesce(F.get(F.col("p_service_days"), F.weekday(day)), F.lit(False))
    kept = j.where(day.isNotNull() & runs)
    cols = {
        "route_id": F.col("route_id"), "stop_id": F.col("stop_id"),
        "stop_sequence": F.col("stop_sequence"), "direction": F.col("direction"),
        "start_date": F.col("start_date"), "start_time": F.col("start_time"), "arrival": F.col("arrival"),
        "departure": F.col("departure"), "timestamp": F.col("timestamp"),
        "arrival_time": F.col("p_arrival_time"), "departure_time": F.col("p_departure_time"),
        "shape_dist_traveled": F.col("p_shape_dist_traveled"), "shape_dist_between": F.col("p_shape_dist_between"),
        "lat": F.col("p_lat"), "lon": F.col("p_lon"), "direction_angle": F.col("p_direction_angle")}
    flat = kept.select(F.col("p_trip_id").alias("trip_id"), *[v.alias(k) for k, v in cols.items()])
    return (flat.groupBy(*cols.keys()).agg(F.min("trip_id").alias("trip_id"))
            .withColumns({c: F.col(c).cast("int") for c in ("stop_sequence", "direction")})
            .select(*OBSERVATION_COLUMNS))


def unmatched_updates(updates: DataFrame, profile: DataFrame) -> DataFrame:
    """Reports with a five-part trip id that match no scheduled stop."""
    rep = with_direction(updates)
    prof = _profile_side(profile.select(*MATCH_KEYS))
    return rep.join(prof, _match_condition(rep, prof), "left_anti").drop("direction")


def arrival_parts(obs: DataFrame) -> DataFrame:
    """Observations with a scheduled arrival and start, plus the arrival's weekday and time.

    The arrival's day is the start date, or the next day when the arrival
    clock time is before the trip's start (the trip ran past midnight).
    """
    a = service_seconds(F.col("arrival_time"))
    s = service_seconds(F.col("start_time"))
    day = F.date_add(parse_gtfs_date(F.col("start_date")), (s > a).cast("int"))
    return (obs.where(F.col("arrival_time").isNotNull() & F.col("start_time").isNotNull())
            .withColumn("_a", a)
            .withColumn("arr_dow", F.weekday(day))
            .withColumn("arr_hour", F.floor(F.col("_a") / 3600).cast("int"))
            .withColumn("arr_minute", F.floor(F.pmod(F.col("_a"), F.lit(3600)) / 60).cast("int"))
            .withColumn("arr_second", F.pmod(F.col("_a"), F.lit(60)).cast("int"))
            .drop("_a"))


def arrival_calendar(calendared: DataFrame) -> DataFrame:
    return calendared.select("trip_id", "stop_sequence", "start_date", "timestamp", "arrival", "departure",
                             "arr_dow", "arr_hour", "arr_minute", "arr_second")


def classify_delay(obs: DataFrame) -> DataFrame:
    """Late 1, on time 0, early -1, from the arrival delay."""
    return obs.select("trip_id", "stop_sequence", "start_date", "timestamp", "arrival", "departure",
                      F.signum("arrival").cast("int").alias("delay_class"))


def within_limits(df: DataFrame, limit: int = DELAY_LIMIT) -> DataFrame:
    """Rows whose arrival and departure delays both lie within ±limit seconds, inclusive."""
    return df.where(F.col("arrival").between(-limit, limit) & F.col("departure").between(-limit, limit))


HISTORY_KEYS = ["route_id", "stop_id", "arr_dow", "arr_hour", "direction", "stop_sequence"]


def delay_history_means(calendared: DataFrame, limit: int = DELAY_LIMIT) -> DataFrame:
    """Mean arrival delay in minutes per route, stop, weekday, hour, direction and sequence."""
    return (within_limits(calendared, limit).groupBy(*HISTORY_KEYS)
            .agg(F.avg(F.col("arrival") / 60.0).alias("arrival_mean"), F.count(F.lit(1)).alias("n_obs")))


def trip_stop_means(calendared: DataFrame, limit: int = DELAY_LIMIT) -> DataFrame:
    """Mean arrival delay in minutes per timetable trip, stop and weekday."""
    return (within_limits(calendared, limit).groupBy("trip_id", "stop_id", "arr_dow")
            .agg(F.avg(F.col("arrival") / 60.0).alias("arrival_mean"), F.count(F.lit(1)).alias("n_obs")))


def with_trip_stop_means(calendared: DataFrame, means: DataFrame) -> DataFrame:
    """Each observation with the mean of its trip, stop and weekday (null outside the limits)."""
    return calendared.join(means.select("trip_id", "stop_id", "arr_dow", "arrival_mean"),
                           ["trip_id", "stop_id", "arr_dow"], "left")


def trip_run_summary(updates: DataFrame) -> DataFrame:
    """One row per trip run and stop: smallest value of each column and the report count."""
    return updates.groupBy("trip_id", "start_date", "start_time", "stop_sequence").agg(
        F.min("route_id").alias("route_id"), F.min("stop_id").alias("stop_id"),
        F.min("arrival").alias("arrival"), F.min("departure").alias("departure"),
        F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("reports"))


def delay_along_trip(updates: DataFrame) -> DataFrame:
    """Summed arrival delay and mean departure delay by trip, start time and stop sequence."""
    return updates.groupBy("trip_id", "start_time", "stop_sequence").agg(
        F.sum("arrival").cast("bigint").alias("arrival_sum"), F.avg("departure").alias("departure_mean"),
        F.count(F.lit(1)).alias("reports"))


def delay_histogram(updates: DataFrame, width: int = 60) -> DataFrame:
    """Row counts per measure and delay bin of ``width`` seconds (bin floor(value / width))."""
    pairs = updates.select(F.explode(F.array(
        F.struct(F.lit("arrival").alias("measure"), F.col("arrival").alias("v")),
        F.struct(F.lit("departure").alias("measure"), F.col("departure").alias("v")))).alias("p"))
    binned = pairs.where(F.col("p.v").isNotNull()).select(
        F.col("p.measure").alias("measure"),
        (F.floor(F.col("p.v") / F.lit(width)) * F.lit(width)).cast("bigint").alias("bin_start"))
    return binned.groupBy("measure", "bin_start").agg(F.count(F.lit(1)).alias("rows"))


def delay_quantiles(updates: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay per route, with the exact report count."""
    q = F.percentile_approx("arrival", [0.5, 0.9, 0.99], accuracy)
    out = updates.groupBy("route_id").agg(F.count(F.lit(1)).alias("reports"), q.alias("q"))
    return out.select("route_id", "reports", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def trip_coverage(profile: DataFrame, obs: DataFrame) -> DataFrame:
    """Observations per scheduled trip id, and whether any exist."""
    counts = obs.groupBy("trip_id").agg(F.count(F.lit(1)).alias("observations"))
    trips = profile.select("trip_id").distinct()
    return (trips.join(counts, "trip_id", "left")
            .select("trip_id", F.coalesce("observations", F.lit(0)).cast("bigint").alias("observations"))
            .withColumn("seen", F.col("observations") > 0))


def trip_id_audit(raw_trips: DataFrame) -> DataFrame:
    """Counts of timetable trip ids by number of parts, direction code and route code."""
    parts = ids.trip_parts(F.col("trip_id"))
    third = ids.part(parts, 3)
    route_code = ids.part(ids.route_parts(third), 3)
    return (raw_trips.where(F.col("trip_id").isNotNull())
            .select(F.size(parts).alias("parts"),
                    F.when(F.size(parts) == 5, ids.part(parts, 5)).alias("variant"),
                    F.when(third.isNotNull(), route_code).alias("route_code"))
            .groupBy("parts", "variant", "route_code").agg(F.count(F.lit(1)).alias("rows")))


def stop_spacing(profile: DataFrame) -> DataFrame:
    """Metres from the previous stop on the European equal-area grid, and the trip's span in degrees."""
    x, y = laea_europe(F.col("lat"), F.col("lon"))
    w = Window.partitionBy(FEED, "trip_id").orderBy("stop_sequence")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    projected = profile.select(FEED, "trip_id", "stop_sequence", "lat", "lon", x.alias("x"), y.alias("y"))
    dx = F.col("x") - F.lag("x").over(w)
    dy = F.col("y") - F.lag("y").over(w)
    return projected.select(
        FEED, "trip_id", "stop_sequence",
        F.coalesce(F.sqrt(dx * dx + dy * dy), F.lit(0.0)).alias("spacing_m"),
        planar_distance(F.first("lat").over(whole), F.first("lon").over(whole),
                        F.last("lat").over(whole), F.last("lon").over(whole)).alias("trip_span_deg"))


def locate_updates(updates: DataFrame, stops: DataFrame) -> DataFrame:
    """Reports with the coordinates of every typed stop sharing their stop id."""
    s = stops.select(F.col("stop_id").alias("_sid"), FEED, F.col("stop_lat").alias("lat"),
                     F.col("stop_lon").alias("lon"))
    return (updates.join(s, updates["stop_id"] == s["_sid"])
            .select("trip_id", "route_id", "start_date", "start_time", "stop_sequence", "departure", "arrival",
                    "stop_id", "timestamp", FEED, "lat", "lon"))


def slice_observations(obs: DataFrame, trip_id: str | None = None, start_date: str | None = None,
                       start_time: str | None = None, timestamp=None, trip_token: str | None = None) -> DataFrame:
    """Observations of one trip run, one snapshot time, or trips whose id contains a token.

    Every given criterion must hold; the filters reach the Parquet scan of a
    staged observations table.
    """
    out = obs
    if trip_id is not None:
        out = out.where(F.col("trip_id") == trip_id)
    if start_date is not None:
        out = out.where(F.col("start_date") == start_date)
    if start_time is not None:
        out = out.where(F.col("start_time") == start_time)
    if timestamp is not None:
        out = out.where(F.col("timestamp") == F.lit(timestamp).cast("timestamp"))
    if trip_token is not None:
        out = out.where(F.col("trip_id").contains(trip_token))
    return out
