"""Catalogue of the raw timetable files.

Each raw table holds one row per data line of one GTFS file of one feed:
``feed_path`` (the zip or folder the file came from), ``row_num`` (1-based
line position, which decides "first row wins") and the file's own columns as
raw text.  The catalogue gives each file's duplicate key and its optional
columns, which drive deduplication, reporting and export.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FileSpec:
    file: str                      # file name without '.txt'
    table: str                     # raw table name
    key: tuple[str, ...]           # duplicate key, compared as raw text
    columns: tuple[str, ...]       # standard columns in file order
    optional: tuple[str, ...] = field(default=())


FILES: dict[str, FileSpec] = {spec.file: spec for spec in (
    FileSpec("agency", "gtfs_agency", ("agency_id",),
             ("agency_id", "agency_name", "agency_url", "agency_timezone", "agency_lang",
              "agency_phone", "agency_fare_url"),
             ("agency_id", "agency_url", "agency_lang", "agency_phone", "agency_fare_url")),
    FileSpec("stops", "gtfs_stops", ("stop_id",),
             ("stop_id", "stop_code", "stop_name", "stop_desc", "stop_lat", "stop_lon", "zone_id",
              "stop_url", "location_type", "parent_station", "stop_timezone", "wheelchair_boarding"),
             ("stop_code", "stop_desc", "zone_id", "stop_url", "location_type", "parent_station",
              "stop_timezone", "wheelchair_boarding")),
    FileSpec("routes", "gtfs_routes", ("route_id",),
             ("route_id", "agency_id", "route_short_name", "route_long_name", "route_desc",
              "route_type", "route_url", "route_color", "route_text_color"),
             ("agency_id", "route_desc", "route_url", "route_color", "route_text_color")),
    FileSpec("calendar", "gtfs_calendar", ("service_id",),
             ("service_id", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday",
              "sunday", "start_date", "end_date")),
    FileSpec("calendar_dates", "gtfs_calendar_dates", ("service_id", "date"),
             ("service_id", "date", "exception_type")),
    FileSpec("shapes", "gtfs_shapes", ("shape_id", "shape_pt_sequence"),
             ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_pt_sequence", "shape_dist_traveled"),
             ("shape_dist_traveled",)),
    FileSpec("trips", "gtfs_trips", ("trip_id",),
             ("route_id", "service_id", "trip_id", "trip_headsign", "trip_short_name",
              "direction_id", "block_id", "shape_id", "wheelchair_accessible", "bikes_allowed"),
             ("service_id", "trip_headsign", "trip_short_name", "direction_id", "block_id",
              "shape_id", "wheelchair_accessible", "bikes_allowed")),
    FileSpec("stop_times", "gtfs_stop_times", ("trip_id", "stop_sequence"),
             ("trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence",
              "stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled"),
             ("stop_headsign", "pickup_type", "drop_off_type", "shape_dist_traveled")),
    FileSpec("transfers", "gtfs_transfers", ("from_stop_id", "to_stop_id"),
             ("from_stop_id", "to_stop_id", "transfer_type", "min_transfer_time"),
             ("min_transfer_time",)),
)}

# Files of fares and headways; they refer to routes and trips and are imported after them.
FARE_FILES: dict[str, FileSpec] = {spec.file: spec for spec in (
    FileSpec("fare_attributes", "gtfs_fare_attributes", ("fare_id",),
             ("fare_id", "price", "currency_type", "payment_method", "transfers", "transfer_duration"),
             ("transfer_duration",)),
    FileSpec("fare_rules", "gtfs_fare_rules", ("fare_id", "route_id", "origin_id", "destination_id", "contains_id"),
             ("fare_id", "route_id", "origin_id", "destination_id", "contains_id"),
             ("route_id", "origin_id", "destination_id", "contains_id")),
    FileSpec("frequencies", "gtfs_frequencies", ("trip_id", "start_time"),
             ("trip_id", "start_time", "end_time", "headway_secs", "exact_times"),
             ("exact_times",)),
)}

# What a feed says about itself; nothing refers to it, and folders of raw tables may lack it.
INFO_FILE = FileSpec("feed_info", "gtfs_feed_info", ("feed_publisher_name",),
                     ("feed_publisher_name", "feed_publisher_url", "feed_lang", "feed_start_date", "feed_end_date",
                      "feed_version"),
                     ("feed_start_date", "feed_end_date", "feed_version"))

ALL_FILES: dict[str, FileSpec] = {**FILES, **FARE_FILES, INFO_FILE.file: INFO_FILE}

WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")

ARCHIVE_TABLE = "gtfs_archives"
REALTIME_TABLE = "rt_snapshots"
VOLUME_TABLE = "scats_volumes"
SITE_TABLE = "scats_sites"


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw table stored as Parquet under ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
