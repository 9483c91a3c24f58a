"""Service reports and the accuracy of announced delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.operators import punctuality
from tramline.plans.realtime import Realtime
from tramline.plans.timetable import DEFAULT_RANGE


def daily_service_report_job(spark: SparkSession, source_dir: str,
                             start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """For every route and day: trips scheduled, cancelled, tracked and never reported, and how many ran late."""
    rt = Realtime.of(spark, source_dir)
    return punctuality.daily_service_report(rt.tt.trips(), rt.tt.stop_times(), rt.tt.active(start, end),
                                            punctuality.last_reports(rt.parsed(), rt.tt.raw("trips")))


def reported_delay_accuracy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far announced arrival delays are from the true ones, by minutes ahead: a yardstick for delay models."""
    return punctuality.reported_delay_accuracy(Realtime.of(spark, source_dir).parsed())
