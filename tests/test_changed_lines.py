"""Stored lines with the changes of an edit laid over them equal lines drawn anew from the edited tables."""

from pyspark.sql import functions as F

from tramline.operators import geometry
from tramline.plans.timetable import Timetable


def test_changes_over_stored_lines_equal_a_full_redraw(spark, sf_tiny):
    tt = Timetable.of(spark, sf_tiny)
    stops = tt.stops().withColumn("stop_lat", F.when(F.col("stop_id").endswith("3"), F.col("stop_lat") + 1).otherwise(F.col("stop_lat")))
    points = tt.points().withColumn("lon", F.when(F.col("shape_id").endswith("1"), F.col("lon") + 1).otherwise(F.col("lon")))
    trips, routes, times = tt.trips(keep_row_num=True), tt.routes(), tt.stop_times()
    changed = geometry.refresh_lines(trips, routes, times, tt.stops(), stops, tt.points(), points).cache()
    shapes, by_stops = geometry.shape_lines(points), geometry.stop_lines(times, stops, tt.trips())
    redrawn = {"shape": shapes, "trip": geometry.trip_lines(tt.trips(), shapes, by_stops),
               "route": geometry.route_lines(routes, trips, shapes, by_stops)}
    for kind, stored in (("shape", tt.shape_lines()), ("trip", tt.trip_lines()), ("route", tt.route_lines())):
        rows = [sorted(map(str, df.select(*stored.columns).collect())) for df in
                (geometry.with_changes(stored, changed, kind), redrawn[kind])]
        assert rows[0] == rows[1] and changed.where(F.col("kind") == kind).count() > 0
