"""Route geometry: shape, trip and route lines, and their incremental refresh.

A line is ``array<struct<lon, lat>>`` in travel order.  Lines are built with
one grouped, sorted collect per shape or shapeless trip (a bounded entity), and
route lines deduplicate by shape before touching the vertices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tramline.functions.text import parse_coordinate, parse_number_or_null
from tramline.operators.board import trip_stops

FEED = "feed_path"
LINE_TYPE = "array<struct<lon:double,lat:double>>"


def counted_shape_points(raw_shapes: DataFrame) -> DataFrame:
    """Shape points that count: integer sequence and numeric coordinates.

    Per feed, shape and integer sequence the lowest row_num wins.
    """
    seq_text = F.trim(F.col("shape_pt_sequence"))
    typed = raw_shapes.select(
        FEED, "row_num", "shape_id",
        F.when(seq_text.rlike(r"^[+-]?[0-9]+$"), seq_text.try_cast("int")).alias("shape_pt_sequence"),
        parse_coordinate("shape_pt_lat").alias("lat"),
        parse_coordinate("shape_pt_lon").alias("lon"),
        parse_number_or_null("shape_dist_traveled").alias("shape_dist_traveled"),
    ).where(F.col("shape_pt_sequence").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    best = typed.groupBy(FEED, "shape_id", "shape_pt_sequence").agg(
        F.min_by(F.struct("lat", "lon", "shape_dist_traveled"), "row_num").alias("p"))
    return best.select(FEED, "shape_id", "shape_pt_sequence", "p.lat", "p.lon", "p.shape_dist_traveled")


def ordered_line(order_col: str, lon: str = "lon", lat: str = "lat"):
    """Aggregate: the (lon, lat) points of a group in ascending ``order_col``."""
    pts = F.sort_array(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(lon).cast("double").alias("lon"),
                                               F.col(lat).cast("double").alias("lat"))))
    return F.transform(pts, lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))


def shape_lines(points: DataFrame) -> DataFrame:
    """One line per shape with at least one point; null below two points."""
    agg = points.groupBy(FEED, "shape_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_points"), ordered_line("shape_pt_sequence").alias("_line"))
    return agg.select(FEED, "shape_id", "n_points",
                      F.when(F.col("n_points") >= 2, F.col("_line")).alias("line"))


def stop_lines(stop_times: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Lines through the stops of shapeless trips (repeat visits included)."""
    shapeless = trips.where(F.col("shape_id").isNull()).select(FEED, "trip_id")
    visits = trip_stops(stop_times.join(shapeless, [FEED, "trip_id"], "left_semi"), stops, ordered=False)
    agg = visits.groupBy(FEED, "trip_id").agg(
        F.count(F.lit(1)).alias("_n"), ordered_line("stop_sequence", "stop_lon", "stop_lat").alias("_line"))
    return agg.select(FEED, "trip_id", F.when(F.col("_n") >= 2, F.col("_line")).alias("line"))


def trip_lines(trips: DataFrame, shapes: DataFrame, stop_line: DataFrame) -> DataFrame:
    """Line of every trip: its shape's line when it names a shape (even when that
    line is null), otherwise the line through its stops."""
    shaped = (trips.where(F.col("shape_id").isNotNull()).select(FEED, "trip_id", "shape_id")
              .join(shapes.select(FEED, "shape_id", "line"), [FEED, "shape_id"], "left")
              .select(FEED, "trip_id", F.lit(True).alias("from_shape"), "line"))
    shapeless = (trips.where(F.col("shape_id").isNull()).select(FEED, "trip_id")
                 .join(stop_line, [FEED, "trip_id"], "left")
                 .select(FEED, "trip_id", F.lit(False).alias("from_shape"), "line"))
    return shaped.unionByName(shapeless)


def route_lines(routes: DataFrame, trips: DataFrame, shapes: DataFrame, stop_line: DataFrame) -> DataFrame:
    """Distinct non-null trip lines of every route, ordered by the first trip row carrying them.

    ``trips`` must carry ``row_num``.  Shaped trips are first collapsed to one
    row per route and shape, so each shape's vertices are joined once.
    """
    shaped = (trips.where(F.col("shape_id").isNotNull())
              .groupBy(FEED, "route_id", "shape_id").agg(F.min("row_num").alias("r"))
              .join(shapes.select(FEED, "shape_id", "line"), [FEED, "shape_id"])
              .select(FEED, "route_id", "line", "r"))
    shapeless = (trips.where(F.col("shape_id").isNull()).select(FEED, "route_id", "trip_id", F.col("row_num").alias("r"))
                 .join(stop_line, [FEED, "trip_id"]).select(FEED, "route_id", "line", "r"))
    lines = (shaped.unionByName(shapeless).where(F.col("line").isNotNull())
             .groupBy(FEED, "route_id", "line").agg(F.min("r").alias("r")))
    per_route = lines.groupBy(FEED, "route_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("r", "line"))), lambda x: x["line"]).alias("lines"))
    out = routes.select(FEED, "route_id").join(per_route, [FEED, "route_id"], "left")
    lines_col = F.coalesce(F.col("lines"), F.array().cast(f"array<{LINE_TYPE}>"))
    return out.select(FEED, "route_id", F.size(lines_col).alias("n_lines"), lines_col.alias("lines"))


def changed_keys(before: DataFrame, after: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Keys whose value columns differ (null-safe) or that exist on one side only."""
    b = before.select(*keys, F.struct(*values).alias("_b"))
    a = after.select(*keys, F.struct(*values).alias("_a"))
    j = b.join(a, keys, "full")
    return j.where(~F.col("_b").eqNullSafe(F.col("_a"))).select(*keys).distinct()


def refresh_lines(trips: DataFrame, routes: DataFrame, stop_times: DataFrame,
                  stops_before: DataFrame, stops_after: DataFrame,
                  points_before: DataFrame, points_after: DataFrame) -> DataFrame:
    """Lines that change after edits to stops or shape points: (kind, feed_path, entity_id, lines).

    ``lines`` holds the new lines (one for a shape or trip), or null where none is left.

    Only entities downstream of an edit are recomputed: edited shape points
    reach their shape, its trips and their routes; edited stops reach only
    shapeless trips that visit them, and their routes.  ``trips`` carries
    ``row_num``.  Each affected set is checkpointed (to the session's
    checkpoint folder) so the before and after computations share small,
    materialised inputs instead of re-planning the whole chain.
    """
    def keep(df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True)

    shapes_hit = keep(changed_keys(points_before, points_after, [FEED, "shape_id", "shape_pt_sequence"],
                                   ["lat", "lon"]).select(FEED, "shape_id").distinct())
    stops_hit = keep(changed_keys(stops_before, stops_after, [FEED, "stop_id"], ["stop_lat", "stop_lon"]))
    shapeless = trips.where(F.col("shape_id").isNull()).select(FEED, "trip_id")
    trips_via_stops = (stop_times.join(stops_hit, [FEED, "stop_id"], "left_semi").select(FEED, "trip_id")
                       .distinct().join(shapeless, [FEED, "trip_id"], "left_semi"))
    trips_via_shapes = trips.join(shapes_hit, [FEED, "shape_id"], "left_semi").select(FEED, "trip_id")
    trips_hit = keep(trips_via_stops.unionByName(trips_via_shapes).distinct())
    routes_hit = keep(trips.join(trips_hit, [FEED, "trip_id"], "left_semi").select(FEED, "route_id").distinct())
    route_trips = keep(trips.join(routes_hit, [FEED, "route_id"], "left_semi"))
    affected_trips = keep(route_trips.join(trips_hit, [FEED, "trip_id"], "left_semi"))
    affected_routes = keep(routes.join(routes_hit, [FEED, "route_id"], "left_semi"))
    st_hit = keep(stop_times.join(route_trips.where(F.col("shape_id").isNull()).select(FEED, "trip_id"),
                                  [FEED, "trip_id"], "left_semi"))
    shape_ids = keep(route_trips.select(FEED, "shape_id").where(F.col("shape_id").isNotNull())
                     .unionByName(shapes_hit).distinct())

    def lines(stops, points):
        sl = keep(shape_lines(points.join(shape_ids, [FEED, "shape_id"], "left_semi")))
        stl = keep(stop_lines(st_hit, stops, route_trips))
        return (sl, keep(trip_lines(affected_trips, sl, stl)), keep(route_lines(affected_routes, route_trips, sl, stl)))

    s0, t0, r0 = lines(stops_before, points_before)
    s1, t1, r1 = lines(stops_after, points_after)

    def diff(kind, before, after, key, value):
        j = before.select(FEED, F.col(key).alias("entity_id"), F.col(value).alias("_b")).join(
            after.select(FEED, F.col(key).alias("entity_id"), F.col(value).alias("_a")), [FEED, "entity_id"], "full")
        new = F.col("_a") if kind == "route" else F.when(F.col("_a").isNotNull(), F.array("_a"))
        return j.where(~F.col("_b").eqNullSafe(F.col("_a"))).select(
            F.lit(kind).alias("kind"), FEED, "entity_id", new.alias("lines"))

    return (diff("shape", s0.join(shapes_hit, [FEED, "shape_id"], "left_semi"),
                 s1.join(shapes_hit, [FEED, "shape_id"], "left_semi"), "shape_id", "line")
            .unionByName(diff("trip", t0, t1, "trip_id", "line"))
            .unionByName(diff("route", r0, r1, "route_id", "lines")))


def with_changes(stored: DataFrame, changed: DataFrame, kind: str) -> DataFrame:
    """Stored shape, trip or route lines with the changed ones of ``refresh_lines`` laid over them."""
    key, value = f"{kind}_id", "lines" if kind == "route" else "line"
    new = changed.where(F.col("kind") == kind).select(
        FEED, F.col("entity_id").alias(key), F.lit(True).alias("_changed"), F.col("lines").alias("_new"))
    after = F.col("_new") if kind == "route" else F.get("_new", F.lit(0))
    return stored.join(new, [FEED, key], "left").withColumn(
        value, F.when(F.col("_changed"), after).otherwise(F.col(value))).select(*stored.columns)


def trip_shape_points(trips: DataFrame, points: DataFrame) -> DataFrame:
    """Counted shape vertices of every trip that names a shape."""
    return (trips.where(F.col("shape_id").isNotNull()).select(FEED, "trip_id", "shape_id")
            .join(points, [FEED, "shape_id"])
            .select(FEED, "trip_id", "shape_id", "shape_pt_sequence", "lat", "lon", "shape_dist_traveled"))


def geojson_lines(lines: DataFrame, key: list[str], line_col: str = "line") -> DataFrame:
    """GeoJSON LineString text of each non-null line."""
    geometry = F.to_json(F.struct(
        F.lit("LineString").alias("type"),
        F.transform(F.col(line_col), lambda p: F.array(p["lon"], p["lat"])).alias("coordinates")))
    return lines.where(F.col(line_col).isNotNull()).select(*key, geometry.alias("geometry"))


def geojson_points(df: DataFrame, key: list[str], lat: str, lon: str) -> DataFrame:
    """GeoJSON Point text of each row with both coordinates."""
    geometry = F.to_json(F.struct(F.lit("Point").alias("type"),
                                  F.array(F.col(lon), F.col(lat)).alias("coordinates")))
    return df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(*key, geometry.alias("geometry"))
