"""A small two-feed timetable built row by row, with odd rows on purpose."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

FEED = "f/bus.zip"
RAIL = "f/rail/"


def _df(spark, columns, rows, extra=False):
    fields = [T.StructField("feed_path", T.StringType()), T.StructField("row_num", T.LongType())]
    fields += [T.StructField(c, T.StringType()) for c in columns]
    if extra:
        fields.append(T.StructField("extra_columns", T.MapType(T.StringType(), T.StringType())))
    return spark.createDataFrame(rows, T.StructType(fields))


def bundle(spark):
    agency = _df(spark, ["agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang", "agency_phone",
                         "agency_fare_url"],
                 [(FEED, 1, "A", "City Bus", "u", "Europe/Dublin", "", "", None),
                  (FEED, 2, "AX", "Coaches", "u", "Europe/Dublin", "", "", None),
                  (RAIL, 1, "R", "Rail", "u", "Europe/Dublin", "", "", None)])
    stops = _df(spark, ["stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
                        "stop_url", "location_type", "parent_station", "stop_timezone", "wheelchair_boarding"],
                [(FEED, 1, "P1", "", "Oak Platform", "", "+53.0", " -6.0", "Z1", "", "0", "S1", "", ""),
                 (FEED, 2, "S1", "", "Oak Station", "", "53.0", "-6.0", "", "", "1", " ", "", "1"),
                 (FEED, 3, "B2", "", "Sráid Mhór", "", "53.1", "-6.1", " ", "", "", "", "", "x"),
                 (FEED, 4, "B3", "", None, "", "", "-6.2", "", "", "", "", "", ""),
                 (FEED, 5, "P1", "", "Duplicate", "", "1", "1", "", "", "0", "", "", ""),
                 (FEED, 6, "B7", "", "Far", "", "53.2", "-6.3", "", "", "0", "", "", ""),
                 (RAIL, 1, "R1", "", "Rail One", "", "53.3", "-6.3", "", "", "", "", "", "")], extra=False)
    stops = stops.withColumn("extra_columns", F.create_map(F.lit("level_id"), F.lit("")))
    routes = _df(spark, ["route_id", "agency_id", "route_short_name", "route_long_name", "route_desc", "route_type",
                         "route_url", "route_color", "route_text_color"],
                 [(FEED, 1, "r1", "A", "127", "One", "", "3", "", "", ""),
                  (FEED, 2, "r2", "AX", "27A", "Two", "", "3", "", "", ""),
                  (FEED, 3, "r1", "A", "999", "Dup", "", "3", "", "", ""),
                  (FEED, 4, "r9", "A", None, "Unused", "", "3", "", "", ""),
                  (RAIL, 1, "rr", "R", "R", "Rail", "", "2", "", "", "")])
    calendar = _df(spark, ["service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
                           "sunday", "start_date", "end_date"],
                   [(FEED, 1, "WK", "1", "1", "1", "1", "1", "0", "0", "20240301", "20240331"),
                    (FEED, 2, "SUN", "0", "0", "0", "0", "0", "0", "1", "20240301", "20240331"),
                    (FEED, 3, "BAD", "1", "1", "1", "1", "1", "1", "1", "", "20240331"),
                    (RAIL, 1, "RWK", "1", "1", "1", "1", "1", "1", "1", "20240301", "20240331")])
    calendar_dates = _df(spark, ["service_id", "date", "exception_type"],
                         [(FEED, 1, "WK", "20240314", "1"), (FEED, 2, "EXTRA", "20240313", "1"),
                          (FEED, 3, "WK", "20240314", "2")])
    shapes = _df(spark, ["shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"],
                 [(FEED, 1, "sh1", "53.0", "-6.0", "20", "10"), (FEED, 2, "sh1", "53.1", "-6.1", "10", "0"),
                  (FEED, 3, "sh1", "53.2", "-6.2", "30", ""), (FEED, 4, "sh2", "53.0", "-6.0", "1", ""),
                  (FEED, 5, "sh1", "1", "1", "10", "")])
    trips = _df(spark, ["route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name", "direction_id",
                        "block_id", "shape_id", "wheelchair_accessible", "bikes_allowed"],
                [(FEED, 1, "r1", "WK", "t1", "Town", "", "0", "b1", "sh1", "", ""),
                 (FEED, 2, "r1", "WK", "t2", None, "", " 0 ", "", "", "", ""),
                 (FEED, 3, "r1", "SUN", "t1", "Other", "", "1", "", "", "", ""),
                 (FEED, 4, "r2", "WK", "t3", "Loop", "", "", "", "sh2", "", ""),
                 (FEED, 5, "zz", "WK", "t4", "", "", "0", "", "", "", ""),
                 (FEED, 6, "r1", "EXTRA", "t5", "", "", "1", "", "shX", "", ""),
                 (RAIL, 1, "rr", "RWK", "rt1", "", "", "0", "", "", "", "")])
    trips = trips.withColumn("extra_columns", F.when(F.col("trip_id") == "t1", F.create_map(
        F.lit("note"), F.lit("x"))).otherwise(F.create_map(F.lit("note"), F.lit(""))))
    stop_times = _df(spark, ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence", "stop_headsign",
                             "pickup_type", "drop_off_type", "shape_dist_traveled"],
                     [(FEED, 1, "t1", "7:50:00", "7:50:00", "P1", "1", "", "", "", "0"),
                      (FEED, 2, "t1", "", "", "B2", "2", "", "", "", ""),
                      (FEED, 3, "t1", "9:00:00", "9:00:00", "B7", "3", "", "", "", "5.5"),
                      (FEED, 4, "t1", "9:00:00", "9:00:00", "B7", "3", "", "", "", "5.5"),
                      (FEED, 5, "t2", "07:45:00", "07:45:00", "P1", "1", "", "", "", ""),
                      (FEED, 6, "t2", "1:2:3:4", "08:00:00", "B2", "2", "", "", "", ""),
                      (FEED, 7, "t2", "09:00:00", "09:00:00", "B2", "02", "", "", "", ""),
                      (FEED, 8, "t2", "09:01:00", "09:01:00", "B2", " 2", "", "", "", ""),
                      (FEED, 9, "t3", "24:10:00", "24:10:00", "P1", "1", "", "", "", ""),
                      (FEED, 10, "t3", "24:20:00", "24:20:00", "B2", "2", "", "", "", ""),
                      (FEED, 11, "t3", "24:30:00", "24:30:00", "P1", "3", "", "", "", ""),
                      (FEED, 12, "t9", "08:00:00", "08:00:00", "P1", "1", "", "", "", ""),
                      (FEED, 13, "t1", "09:10:00", "09:10:00", "NOPE", "4", "", "", "", ""),
                      (FEED, 14, "t5", "08:15:00", "08:15:00", "B3", "1", "", "", "", ""),
                      (FEED, 15, "t5", "08:15:00", "08:15:00", "P1", "x", "", "", "", ""),
                      (RAIL, 1, "rt1", "08:00:00", "08:00:00", "R1", "1", "", "", "", "")])
    transfers = _df(spark, ["from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time"],
                    [(FEED, 1, "P1", "B2", "0", ""), (FEED, 2, "P1", "B3", "0", ""), (FEED, 3, "S1", "B7", "2", "60")])
    return {"agency": agency, "stops": stops, "routes": routes, "calendar": calendar,
            "calendar_dates": calendar_dates, "shapes": shapes, "trips": trips, "stop_times": stop_times,
            "transfers": transfers}
