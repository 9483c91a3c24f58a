"""Departure boards for a table of requests, each for its own stop and instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.functions.times import DAY_SECONDS, clock_hms
from tramline.operators.board import BOARD_COLUMNS, FEED, WINDOW_AFTER, WINDOW_BEFORE
from tramline.operators.timetable import weekday_flag
from tramline.plans.realtime import LOCAL_ZONE
from tramline.plans.timetable import Timetable

HOUR = 3600


def requested_boards(requests: DataFrame, stop_times: DataFrame, trips: DataFrame, routes: DataFrame,
                     services: DataFrame, calendar_dates: DataFrame, zone: str = LOCAL_ZONE,
                     before: int = WINDOW_BEFORE, after: int = WINDOW_AFTER) -> DataFrame:
    """The rows of ``departure_board`` for each different request (stop_id, requested_at).

    A request looks for departures in the two or three clock hours that its
    window touches, so requests meet only departures of their stop and hours.
    Whether a service runs is decided for the dates that were asked for,
    whatever they are.  Null stops and instants have no board.
    """
    local = F.from_utc_timestamp("requested_at", zone)
    second = F.hour(local) * HOUR + F.minute(local) * 60 + F.second(local)
    asked = (requests.select("stop_id", "requested_at").distinct()
             .select("stop_id", "requested_at", F.to_date(local).alias("day"), second.alias("at"))
             .withColumn("hour", F.explode(F.sequence(
                 F.greatest(F.lit(0), F.floor((F.col("at") - before) / HOUR)).cast("int"),
                 F.least(F.lit(23), F.floor((F.col("at") + after) / HOUR)).cast("int")))))
    clock = F.pmod("departure_secs", F.lit(DAY_SECONDS))
    departures = (stop_times.where(F.col("departure_secs").isNotNull())
                  .select(FEED, "trip_id", "stop_id", "stop_sequence", clock.alias("clock"),
                          F.floor(clock / HOUR).cast("int").alias("hour")))
    rows = (asked.join(departures, ["stop_id", "hour"])
            .where(F.col("clock").between(F.col("at") - before, F.col("at") + after))
            .join(trips.select(FEED, "trip_id", "route_id", "service_id", "trip_headsign", "direction_id"), [FEED, "trip_id"])
            .join(services, [FEED, "service_id"])
            .where(weekday_flag(F.col("day")) & F.col("day").between(F.col("start_date"), F.col("end_date")))
            .withColumn("date", F.date_format("day", "yyyyMMdd"))
            .join(calendar_dates.select(FEED, "service_id", "date").distinct(), [FEED, "service_id", "date"], "left_anti")
            .join(routes.select(FEED, "route_id", "route_short_name"), [FEED, "route_id"]))
    return rows.withColumns({"departure_time": clock_hms("clock"),
                             "route_short_name": F.coalesce("route_short_name", F.lit(""))}).select(
        "requested_at", *BOARD_COLUMNS)


def requested_boards_job(spark: SparkSession, source_dir: str, requests: DataFrame) -> DataFrame:
    """Answer a log of board requests (stop_id, requested_at) from the timetables in ``source_dir``."""
    tt = Timetable.of(spark, source_dir)
    return requested_boards(requests, tt.stop_times(), tt.trips(), tt.routes(), tt.services(), tt.raw("calendar_dates"))
