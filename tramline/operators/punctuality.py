"""How the announced service was run: cancelled and late trips, and how good the announced delays are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramline.operators.realtime import trip_id_matches, trip_update_entities
from tramline.operators.timetable import FEED

RUN = ["trip_id", "start_date", "start_time"]
ROUTE_DAY = ["service_date", FEED, "route_id"]


def last_reports(parsed: DataFrame, raw_trips: DataFrame) -> DataFrame:
    """The last report on each timetable trip and day (feed_path, trip_id, start_date, cancelled, delay).

    Realtime trips are matched to the timetable by id.  Reports shrink to one
    row per realtime id and day before they are matched.  ``delay`` is the last
    arrival delay that the report gives, null without one.
    """
    reports = trip_update_entities(parsed)
    arrivals = F.filter("updates", lambda u: u["arrival_delay"].isNotNull())
    report = F.struct("header_time", "snapshot_id", "entity_index",
                      F.coalesce(F.col("schedule_relationship") == "CANCELED", F.lit(False)).alias("cancelled"),
                      F.try_element_at(arrivals, F.lit(-1))["arrival_delay"].alias("delay"))
    latest = (reports.where(F.col("trip_id").isNotNull() & F.col("start_date").isNotNull())
              .groupBy(F.col("trip_id").alias("realtime_trip_id"), "start_date").agg(F.max(report).alias("last")))
    matches = trip_id_matches(latest.select(F.col("realtime_trip_id").alias("trip_id")), raw_trips)
    return (latest.join(matches, "realtime_trip_id").groupBy(FEED, "trip_id", "start_date")
            .agg(F.max("last").alias("last"))
            .select(FEED, "trip_id", "start_date", "last.cancelled", "last.delay"))


def daily_service_report(trips: DataFrame, stop_times: DataFrame, active: DataFrame, last: DataFrame) -> DataFrame:
    """Scheduled, cancelled, tracked and unreported runs of every route and day, and how many were late.

    ``active`` holds the days of each service and ``last`` the outcome of
    ``last_reports``.  Trips are counted by route and service before they meet
    the days, so the timetable is never written out day by day.
    """
    running = trips.join(stop_times.select(FEED, "trip_id").distinct(), [FEED, "trip_id"], "left_semi")
    scheduled = (running.groupBy(FEED, "route_id", "service_id").agg(F.count(F.lit(1)).alias("n"))
                 .join(active, [FEED, "service_id"]).groupBy(*ROUTE_DAY).agg(F.sum("n").alias("scheduled")))
    tracked, delay = ~F.col("cancelled"), F.col("delay")
    reported = (last.join(running.select(FEED, "trip_id", "route_id", "service_id"), [FEED, "trip_id"])
                .join(active.withColumn("start_date", F.date_format("service_date", "yyyyMMdd")),
                      [FEED, "service_id", "start_date"])
                .groupBy(*ROUTE_DAY).agg(
                    F.count_if("cancelled").alias("cancelled"), F.count_if(tracked).alias("tracked"),
                    F.count_if(tracked & (delay > 0)).alias("late"), F.count_if(tracked & (delay == 0)).alias("on_time"),
                    F.count_if(tracked & (delay < 0)).alias("early")))
    counted = scheduled.join(reported, ROUTE_DAY, "left").na.fill(0)
    return counted.select(*ROUTE_DAY, "scheduled", "cancelled", "tracked",
                          (F.col("scheduled") - F.col("cancelled") - F.col("tracked")).alias("unreported"),
                          "late", "on_time", "early")


def announced_and_true_delays(parsed: DataFrame) -> DataFrame:
    """Every announced arrival delay of a finished stop visit beside the last one (minutes_ahead, error).

    A visit is finished when a later report on the same run only speaks of
    stops further on.  ``error`` is the announced minus the true delay in
    seconds.  Everything is keyed by run, so the reports are shuffled once; both
    windows read their rows in order and keep a running value.
    """
    entities = trip_update_entities(parsed).withColumn(
        "updates", F.filter("updates", lambda u: u["stop_sequence"].isNotNull()))
    next_stop = F.array_min(F.transform("updates", lambda u: u["stop_sequence"]))
    earlier_last = Window.partitionBy(*RUN).orderBy(F.col("before")).rangeBetween(Window.unboundedPreceding, -1)
    followed = (entities.select(*RUN, F.unix_timestamp("header_time").alias("at"), "snapshot_id", "entity_index",
                                "updates", next_stop.alias("next_stop"))
                .withColumn("before", -F.col("at")).withColumn("gone_to", F.max("next_stop").over(earlier_last)))
    updates = followed.select(*RUN, "at", "snapshot_id", "entity_index", "gone_to",
                              F.posexplode("updates").alias("update_index", "u"))
    visit = [*RUN, "stop_sequence", "stop_id"]
    reports = (updates.select(*RUN, "u.stop_sequence", "u.stop_id", "at", "gone_to", F.col("u.arrival_delay").alias("delay"),
                              F.struct("snapshot_id", "entity_index", "update_index").alias("place"))
               .where(F.col("delay").isNotNull())
               .groupBy(*visit, "at").agg(F.max_by("delay", "place").alias("delay"), F.max("gone_to").alias("gone_to")))
    last = F.max(F.struct("at", "delay", "gone_to")).over(Window.partitionBy(*visit))
    return (reports.withColumn("last", last)
            .where((F.col("at") < F.col("last.at")) & (F.col("last.gone_to") > F.col("stop_sequence")))
            .select(F.floor((F.col("last.at") - F.col("at")) / 60).alias("minutes_ahead"),
                    (F.col("delay") - F.col("last.delay")).alias("error")))


def reported_delay_accuracy(parsed: DataFrame) -> DataFrame:
    """Mean and mean absolute error of announced arrival delays, by whole minutes ahead."""
    return announced_and_true_delays(parsed).groupBy("minutes_ahead").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("error").alias("mean_error"),
        F.avg(F.abs("error")).alias("mean_absolute_error"))
