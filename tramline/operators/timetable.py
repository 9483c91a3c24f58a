"""Typed timetable tables from raw GTFS rows.

Each ``classify_*`` operator deduplicates a raw file (first row wins on the raw
key), types its cells and marks every surviving row with ``reject_reason``
(null when kept).  The ``typed_*`` operators keep the accepted rows.  Ids stay
raw text and are scoped by ``feed_path``: every join includes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramline.functions.text import (gtfs_flag, is_blank, null_if_blank, parse_coordinate,
                                     parse_gtfs_date, parse_int_or, parse_number_or_null,
                                     trimmed_or_null)
from tramline.functions.times import hms, service_seconds, service_time_invalid
from tramline.operators.dedupe import first_rows
from tramline.sources.catalog import FILES, WEEKDAYS

FEED = "feed_path"


def first_routes(raw_routes: DataFrame) -> DataFrame:
    """Routes: the first row per feed and route id (routes reject nothing)."""
    return first_rows(raw_routes, FILES["routes"].key)


def classify_stops(raw_stops: DataFrame) -> DataFrame:
    """Deduplicated stops with parsed coordinates and a reject reason.

    Coordinates must parse as numbers after trimming and dropping one leading
    '+'.  ``parent_station`` is resolved against the kept stops of the same
    feed, whatever their order in the file.
    """
    s = first_rows(raw_stops, FILES["stops"].key)
    typed = s.select(
        FEED, "row_num", "stop_id",
        F.coalesce(F.col("stop_name"), F.lit("")).alias("stop_name"),
        parse_coordinate("stop_lat").alias("stop_lat"),
        parse_coordinate("stop_lon").alias("stop_lon"),
        parse_int_or("location_type", 0).alias("location_type"),
        trimmed_or_null("parent_station").alias("parent_ref"),
        null_if_blank("zone_id").alias("zone_id"),
        parse_int_or("wheelchair_boarding", 0).alias("wheelchair_boarding"),
    ).withColumn(
        "reject_reason",
        F.when(F.col("stop_lat").isNull(), F.lit("bad stop_lat"))
        .when(F.col("stop_lon").isNull(), F.lit("bad stop_lon")))
    kept_ids = typed.where(F.col("reject_reason").isNull()).select(
        F.col(FEED).alias("_pf"), F.col("stop_id").alias("_pid"))
    linked = typed.join(kept_ids, (typed[FEED] == kept_ids["_pf"])
                        & (typed["parent_ref"] == kept_ids["_pid"]), "left")
    return linked.select(
        FEED, "row_num", "stop_id", "stop_name", "stop_lat", "stop_lon", "location_type",
        F.col("_pid").alias("parent_station"), "zone_id", "wheelchair_boarding", "reject_reason")


STOP_COLUMNS = ["feed_path", "stop_id", "stop_name", "stop_lat", "stop_lon", "location_type",
                "parent_station", "zone_id", "wheelchair_boarding"]


def typed_stops(classified_stops: DataFrame) -> DataFrame:
    return classified_stops.where(F.col("reject_reason").isNull()).select(*STOP_COLUMNS)


def classify_trips(raw_trips: DataFrame, raw_routes: DataFrame) -> DataFrame:
    """Deduplicated trips; a trip whose route no routes row of the feed names is rejected."""
    t = first_rows(raw_trips.select(
        FEED, "row_num", "trip_id", "route_id", "service_id", "trip_headsign", "direction_id", "block_id",
        "shape_id"), FILES["trips"].key)
    route_keys = raw_routes.select(F.col(FEED).alias("_rf"), F.col("route_id").alias("_rid")).distinct()
    joined = t.join(route_keys, (t[FEED] == route_keys["_rf"]) & (t["route_id"] == route_keys["_rid"]),
                    "left")
    return joined.select(
        FEED, "row_num", "trip_id", "route_id",
        null_if_blank("service_id").alias("service_id"),
        F.coalesce(F.col("trip_headsign"), F.lit("")).alias("trip_headsign"),
        trimmed_or_null("direction_id").alias("direction_id"),
        null_if_blank("block_id").alias("block_id"),
        null_if_blank("shape_id").alias("shape_id"),
        F.when(F.col("_rid").isNull(), F.lit("unknown route")).alias("reject_reason"))


TRIP_COLUMNS = ["feed_path", "trip_id", "route_id", "service_id", "trip_headsign", "direction_id",
                "block_id", "shape_id"]


def typed_trips(classified_trips: DataFrame, keep_row_num: bool = False) -> DataFrame:
    cols = TRIP_COLUMNS + (["row_num"] if keep_row_num else [])
    return classified_trips.where(F.col("reject_reason").isNull()).select(*cols)


def classify_stop_times(raw_stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Deduplicated stop times with service times in seconds and a reject reason.

    ``trips`` and ``stops`` are the typed tables of the same feeds.  When two
    accepted rows type to the same (trip, integer sequence), the lower line wins
    and the other is rejected.
    """
    seq_text = F.trim(F.col("stop_sequence"))
    parsed = raw_stop_times.select(
        FEED, "row_num", "trip_id", "stop_id", "stop_sequence",
        F.when(seq_text.rlike(r"^[0-9]+$"), seq_text.try_cast("int")).alias("seq"),
        service_seconds("arrival_time").alias("arrival_secs"),
        service_seconds("departure_time").alias("departure_secs"),
        parse_number_or_null("shape_dist_traveled").alias("shape_dist_traveled"),
        F.when(service_time_invalid("arrival_time"), F.lit("bad arrival_time"))
        .when(service_time_invalid("departure_time"), F.lit("bad departure_time")).alias("_bad_time"),
    )
    trip_keys = trips.select(F.col(FEED).alias("_tf"), F.col("trip_id").alias("_tid"))
    stop_keys = stops.select(F.col(FEED).alias("_sf"), F.col("stop_id").alias("_sid"))
    located = parsed.join(
        stop_keys, (parsed[FEED] == stop_keys["_sf"]) & (parsed["stop_id"] == stop_keys["_sid"]), "left").select(
        *parsed.columns, F.col("_sid").isNotNull().alias("_known_stop"))
    # Dealt by trip once, already typed: the first-row rule, the trips and the
    # window below all find a trip's rows in one place.
    st = first_rows(located.repartition(FEED, "trip_id"), FILES["stop_times"].key)
    j = st.join(trip_keys, (st[FEED] == trip_keys["_tf"]) & (st["trip_id"] == trip_keys["_tid"]), "left")
    reason = (F.when(F.col("_bad_time").isNotNull(), F.col("_bad_time"))
              .when(F.col("seq").isNull(), F.lit("bad stop_sequence"))
              .when(F.col("_tid").isNull(), F.lit("unknown trip"))
              .when(~F.col("_known_stop"), F.lit("unknown stop")))
    marked = j.select(FEED, "row_num", "trip_id", F.col("seq").alias("stop_sequence"), "stop_id",
                      "arrival_secs", "departure_secs", "shape_dist_traveled",
                      reason.alias("reject_reason"))
    # After first-row-wins on the raw key, a typed key holds only the few textual
    # spellings of one sequence number ('2', '02', ' 2'), so this window's
    # partitions are bounded.
    accepted = F.col("reject_reason").isNull()
    w = Window.partitionBy(FEED, "trip_id", "stop_sequence", accepted).orderBy("row_num")
    return marked.select(
        FEED, "row_num", "trip_id", "stop_sequence", "stop_id", "arrival_secs", "departure_secs",
        hms(F.col("departure_secs")).alias("departure_text"), "shape_dist_traveled",
        F.when(~accepted, F.col("reject_reason"))
        .when(F.row_number().over(w) > 1, F.lit("repeated typed key")).alias("reject_reason"))


STOP_TIME_COLUMNS = ["feed_path", "trip_id", "stop_sequence", "stop_id", "arrival_secs",
                     "departure_secs", "departure_text", "shape_dist_traveled"]


def typed_stop_times(classified_stop_times: DataFrame) -> DataFrame:
    return classified_stop_times.where(F.col("reject_reason").isNull()).select(*STOP_TIME_COLUMNS)


def classify_calendar(raw_calendar: DataFrame) -> DataFrame:
    """Deduplicated calendar rows, typed; a blank service id is rejected."""
    c = first_rows(raw_calendar, FILES["calendar"].key)
    return c.select(
        FEED, "row_num", "service_id",
        *[gtfs_flag(d).alias(d) for d in WEEKDAYS],
        parse_gtfs_date("start_date").alias("start_date"),
        parse_gtfs_date("end_date").alias("end_date"),
        F.when(is_blank("service_id"), F.lit("blank service_id")).alias("reject_reason"))


SERVICE_COLUMNS = ["feed_path", "service_id", *WEEKDAYS, "start_date", "end_date", "from_calendar"]


def service_calendar(classified_calendar: DataFrame, raw_calendar_dates: DataFrame,
                     raw_trips: DataFrame) -> DataFrame:
    """Services of each feed, including placeholders.

    A service that only calendar_dates or trips mention runs on every weekday
    but has no dates, so it is never active by date range.
    """
    cal = (classified_calendar.where(F.col("reject_reason").isNull())
           .select(FEED, "service_id", *WEEKDAYS, "start_date", "end_date",
                   F.lit(True).alias("from_calendar")))
    mentioned = (raw_calendar_dates.select(FEED, "service_id")
                 .unionByName(raw_trips.select(FEED, "service_id"))
                 .where(~is_blank("service_id")).distinct())
    placeholders = (mentioned.join(cal.select(FEED, "service_id"), [FEED, "service_id"], "left_anti")
                    .select(FEED, "service_id", *[F.lit(True).alias(d) for d in WEEKDAYS],
                            F.lit(None).cast("date").alias("start_date"),
                            F.lit(None).cast("date").alias("end_date"),
                            F.lit(False).alias("from_calendar")))
    return cal.unionByName(placeholders)


def weekday_flag(day) -> Column:
    """The service's weekday flag for a date column (Monday first)."""
    flags = F.array(*[F.col(d) for d in WEEKDAYS])
    return F.get(flags, F.weekday(day))


def active_services(services: DataFrame, raw_calendar_dates: DataFrame,
                    start: str, end: str, honor_added: bool = False) -> DataFrame:
    """(service_date, feed_path, service_id) for each date a service runs.

    A service runs on date D when its weekday flag for D is set and D lies in
    its inclusive date range.  By default any calendar_dates row for the
    service and D removes it, whatever its exception type.  With
    ``honor_added`` the declared meaning applies instead: type '2' removes the
    service and type '1' adds it on that date, even outside its range; when
    a date has both, removal wins.  Dates
    are generated per service from its own range, so no join against a
    calendar of dates is needed.
    """
    lo, hi = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    first = F.greatest(F.col("start_date"), lo)
    last = F.least(F.col("end_date"), hi)
    days = (services.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                           & (first <= last))
            .select(FEED, "service_id", *WEEKDAYS,
                    F.explode(F.sequence(first, last)).alias("service_date")))
    running = days.where(weekday_flag(F.col("service_date"))).select(
        "service_date", FEED, "service_id",
        F.date_format("service_date", "yyyyMMdd").alias("_day"))
    exceptions = raw_calendar_dates.select(F.col(FEED).alias("_ef"), F.col("service_id").alias("_es"),
                                           F.col("date").alias("_ed"), F.col("exception_type").alias("_et"))
    if honor_added:
        exceptions = exceptions.where(F.trim(F.col("_et")) == "2")
    kept = (running.join(exceptions, (running[FEED] == exceptions["_ef"])
                         & (running["service_id"] == exceptions["_es"])
                         & (running["_day"] == exceptions["_ed"]), "left_anti")
            .select("service_date", FEED, "service_id"))
    if not honor_added:
        return kept
    removed = exceptions.select(F.col("_ef").alias(FEED), F.col("_es").alias("service_id"),
                                F.col("_ed").alias("date"))
    added = (raw_calendar_dates.where(F.trim(F.col("exception_type")) == "1")
             .join(removed, [FEED, "service_id", "date"], "left_anti")
             .select(parse_gtfs_date("date").alias("service_date"), FEED, "service_id")
             .where(F.col("service_date").between(lo, hi) & ~is_blank("service_id")))
    return kept.unionByName(added).distinct()
