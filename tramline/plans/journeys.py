"""How soon every stop can be reached from a given one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import journeys
from tramline.operators.board import FEED, day_seconds, parse_instant
from tramline.plans.timetable import DEFAULT_AS_OF, Timetable


def earliest_arrivals_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                          origins: DataFrame | None = None) -> DataFrame:
    """Earliest arrival at every stop from ``origins`` (feed_path, stop_id), by default each feed's busiest stop."""
    tt = Timetable.of(spark, source_dir)
    instant = parse_instant(as_of)
    day = instant.date().isoformat()
    running = tt.trips().join(tt.active(day, day), [FEED, "service_id"], "left_semi").select(FEED, "trip_id")
    calls = tt.ws.staged(f"journeys/calls-{day}", lambda: tt.stop_times().join(running, [FEED, "trip_id"], "left_semi").select(
        FEED, "trip_id", "stop_id", "stop_sequence", "arrival_secs", "departure_secs"))
    transfers = tt.classified_transfers().where(F.col("reject_reason").isNull())
    ways = tt.ws.staged("journeys/walks", lambda: journeys.walks(tt.stops(), transfers))
    return journeys.earliest_arrivals(origins if origins is not None else journeys.busiest_stops(tt.stop_times()),
                                      day_seconds(instant), calls, ways)
