"""Earliest arrivals: how soon every stop can be reached by timetable.

A label says that a stop is reached at some time with some number of rides.
Each step extends the labels that are new by one ride or one walk and keeps,
per stop, those that no other label beats on both counts.  It ends when no
label is new.  The state is a table with a few rows per origin and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tramline.operators.timetable import FEED

PLACE = [FEED, "origin_stop_id", "stop_id"]


def busiest_stops(stop_times: DataFrame) -> DataFrame:
    """Each feed's stop with most stop times (feed_path, stop_id); of equals the first in byte order."""
    counts = stop_times.groupBy(FEED, "stop_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(FEED).agg(F.min(F.struct(-F.col("n"), "stop_id")).alias("m")).select(FEED, "m.stop_id")


def walks(stops: DataFrame, transfers: DataFrame) -> DataFrame:
    """Ways on foot (feed_path, stop_id, to_stop_id, walk_secs): kept transfers, and stops to their station and back.

    A transfer without a time in whole seconds takes none; one of more than 2^31 seconds leads nowhere.
    """
    seconds = F.trim("min_transfer_time")
    given = transfers.where(F.coalesce(F.trim("transfer_type"), F.lit("")) != "3").select(
        FEED, F.col("from_stop_id").alias("stop_id"), "to_stop_id",
        F.when(seconds.rlike("^[0-9]+$"), seconds.try_cast("int")).otherwise(0).alias("walk_secs")).where("walk_secs IS NOT NULL")
    linked = stops.where(F.col("parent_station").isNotNull())
    up = linked.select(FEED, "stop_id", F.col("parent_station").alias("to_stop_id"), F.lit(0).alias("walk_secs"))
    down = linked.select(FEED, F.col("parent_station").alias("stop_id"), F.col("stop_id").alias("to_stop_id"),
                         F.lit(0).alias("walk_secs"))
    return given.unionByName(up).unionByName(down).groupBy(FEED, "stop_id", "to_stop_id").agg(
        F.min("walk_secs").alias("walk_secs"))


def ridden(labels: DataFrame, calls: DataFrame) -> DataFrame:
    """Labels one ride after ``labels``.

    A trip can be left at a call when some earlier call could be boarded and
    departs no later than the arrival there.  The calls boarded are gathered
    per trip, which bounds them by the trip's length.
    """
    boarded = (labels.join(calls, [FEED, "stop_id"]).where(F.col("departure_secs") >= F.col("arrival"))
               .groupBy(FEED, "origin_stop_id", "trip_id", "rides")
               .agg(F.collect_set(F.struct("stop_sequence", "departure_secs")).alias("boardings")))
    later = calls.select(FEED, "trip_id", "stop_id", "stop_sequence", "arrival_secs")
    fits = F.exists("boardings", lambda b: (b["stop_sequence"] < F.col("stop_sequence"))
                    & (b["departure_secs"] <= F.col("arrival_secs")))
    return boarded.join(later, [FEED, "trip_id"]).where(fits).select(
        *PLACE, (F.col("rides") + 1).alias("rides"), F.col("arrival_secs").alias("arrival"))


def walked(labels: DataFrame, ways: DataFrame) -> DataFrame:
    """Labels one walk after ``labels``."""
    return labels.join(ways, [FEED, "stop_id"]).select(
        FEED, "origin_stop_id", F.col("to_stop_id").alias("stop_id"), "rides",
        F.try_add("arrival", "walk_secs").alias("arrival")).where(F.col("arrival").isNotNull())


def earliest_arrivals(origins: DataFrame, start_secs: int, calls: DataFrame, ways: DataFrame) -> DataFrame:
    """Earliest arrival at every stop reachable from each origin, and the fewest rides that achieve it.

    ``origins`` has feed_path and stop_id, ``calls`` the stop times of trips
    that run on the day, and ``ways`` comes from ``walks``.  Journeys start at
    ``start_secs`` and stay within a feed.  Every step is checkpointed, so the
    plan does not grow and a lost executor repeats one step only.
    """
    labels = origins.distinct().select(FEED, F.col("stop_id").alias("origin_stop_id"), "stop_id", F.lit(0).alias("rides"),
                                       F.lit(start_secs).alias("arrival"), F.lit(1).alias("new")).checkpoint()
    fewer_rides = Window.partitionBy(*PLACE).orderBy("rides").rowsBetween(Window.unboundedPreceding, -1)
    fresh = labels
    while not fresh.isEmpty():
        found = ridden(fresh, calls).unionByName(walked(fresh, ways)).withColumn("new", F.lit(1))
        labels = (labels.withColumn("new", F.lit(0)).unionByName(found)
                  .groupBy(*PLACE, "rides").agg(F.min(F.struct("arrival", "new")).alias("best"))
                  .select(*PLACE, "rides", "best.arrival", "best.new")
                  .withColumn("sooner", F.min("arrival").over(fewer_rides))
                  .where(F.col("sooner").isNull() | (F.col("arrival") < F.col("sooner")))
                  .drop("sooner").checkpoint())
        fresh = labels.where(F.col("new") == 1)
    return labels.groupBy(*PLACE).agg(F.min(F.struct("arrival", "rides")).alias("best")).select(
        *PLACE, F.col("best.arrival").alias("arrival_secs"), "best.rides")
