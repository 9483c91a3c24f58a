"""Feed import, maintenance and geometry jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import feeds, geometry
from tramline.plans.timetable import Timetable
from tramline.plans.versions import FeedVersions
from tramline.plans.workspace import Workspace, run_concurrently
from tramline.sources.catalog import ARCHIVE_TABLE, FILES
from tramline.sources.gtfs_files import archive_cells, archive_records

PRUNE_FILES = ("stops", "routes", "calendar", "calendar_dates", "shapes", "trips", "stop_times", "transfers")
AGENCY_FILES = ("agency",) + PRUNE_FILES


def _rejects(tt: Timetable) -> DataFrame:
    return feeds.union_all(
        df.where(F.col("reject_reason").isNotNull())
        .select("feed_path", F.lit(file).alias("file"), "row_num", "reject_reason")
        for file, df in tt.rejected().items())


def feed_import_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import every raw feed and report rows read, repeated, rejected and kept per file.

    Writes, under the staging folder: typed tables partitioned by feed,
    rejected rows with their reason, dropped repeats with the winning line,
    the extra-column catalogue, placeholder parents, shape, trip and route
    lines, feed names and the report itself.  Every write replaces what an
    interrupted earlier run left, so a rerun never duplicates a feed.
    """
    tt = Timetable.of(spark, source_dir)
    ws = tt.ws
    raw = tt.raw_bundle()
    # Waves of independent writes; each wave only reads tables staged by earlier ones.
    run_concurrently([tt.classified_stops, tt.classified_trips, tt.classified_calendar, tt.routes, tt.points])
    run_concurrently([tt.classified_stop_times, tt.services, tt.classified_transfers, tt.shape_lines])
    run_concurrently([
        lambda: ws.staged("import/rejects", lambda: _rejects(tt), ("feed_path",)),
        lambda: ws.staged("import/repeats", lambda: feeds.duplicate_feed_rows(raw), ("feed_path",)),
        lambda: ws.staged("import/extra_columns", lambda: feeds.extra_column_catalog(raw)),
        lambda: ws.staged("import/placeholders", lambda: feeds.placeholder_parents(raw)),
        lambda: ws.staged("import/feed_names", lambda: feeds.feed_names(tt.raw("agency"), tt.raw("calendar"))),
        lambda: ws.staged("typed/agency", lambda: tt.deduped("agency"), ("feed_path",)),
        lambda: ws.staged("typed/calendar_dates", lambda: tt.deduped("calendar_dates"), ("feed_path",)),
        tt.stop_lines])
    run_concurrently([tt.trip_lines, tt.route_lines])
    return ws.staged("import/report", lambda: feeds.import_report(raw, tt.rejected()))


def duplicate_feed_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows dropped because an earlier row of the same feed and file has the same key."""
    return feeds.duplicate_feed_rows(Timetable.of(spark, source_dir).raw_bundle())


def extra_column_catalog_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-standard columns each feed uses, per file."""
    return feeds.extra_column_catalog(Timetable.of(spark, source_dir).raw_bundle())


def placeholder_parents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parent ids referenced but not defined, which import creates as placeholders."""
    return feeds.placeholder_parents(Timetable.of(spark, source_dir).raw_bundle())


def feed_names_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default display name of each feed."""
    tt = Timetable.of(spark, source_dir)
    return feeds.feed_names(tt.raw("agency"), tt.raw("calendar"))


def export_columns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Optional columns an export writes, per feed and file."""
    tt = Timetable.of(spark, source_dir)
    return feeds.export_columns({file: tt.deduped(file) for file in FILES})


def _kept_after(tt: Timetable, edit: Callable[[dict[str, DataFrame]], dict[str, DataFrame]],
                files: tuple[str, ...]) -> DataFrame:
    """Save the imported feeds without the rows that ``edit`` removes as a new version, and count what is left."""
    versions = FeedVersions(tt.ws.spark, tt.ws.path("versions/kept"), tt.kept_bundle())
    left = versions.manifest(versions.remove(edit))
    return left.where(F.col("file").isin(*files) & (F.col("rows_after") > 0)).select("feed_path", "file", "rows_after")


def drop_feeds_job(spark: SparkSession, source_dir: str, feed_paths: list[str] | None = None) -> DataFrame:
    """Remove whole feeds (default: every rail feed) and count the raw rows that remain."""
    tt = Timetable.of(spark, source_dir)
    pred = F.col("feed_path").endswith("/rail/") if feed_paths is None else F.col("feed_path").isin(feed_paths)
    versions = FeedVersions(spark, tt.ws.path("versions/raw"), tt.raw_bundle())
    remaining = versions.manifest(versions.remove(lambda bundle: feeds.drop_feeds(bundle, pred)))
    return remaining.where("rows_after > 0").select("file", "feed_path", F.col("rows_after").alias("rows"))


def prune_orphans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prune rows nothing uses and count what each file keeps."""
    return _kept_after(Timetable.of(spark, source_dir), feeds.prune_orphans, PRUNE_FILES)


def remove_agency_job(spark: SparkSession, source_dir: str, agency_ids: list[str] | None = None) -> DataFrame:
    """Remove agencies (default: ids ending in 'X') with their routes, trips and stop times, then prune."""
    pred = F.col("agency_id").endswith("X") if agency_ids is None else F.col("agency_id").isin(agency_ids)
    return _kept_after(Timetable.of(spark, source_dir), lambda bundle: feeds.remove_agency(bundle, pred), AGENCY_FILES)


def shape_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shape as a line through its points in sequence order."""
    return Timetable.of(spark, source_dir).shape_lines()


def trip_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's line: its shape's, or else the line through its stops."""
    return Timetable.of(spark, source_dir).trip_lines()


def route_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct trip lines of each route."""
    return Timetable.of(spark, source_dir).route_lines()


def trip_shape_points_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shape vertices of every trip."""
    tt = Timetable.of(spark, source_dir)
    return geometry.trip_shape_points(tt.trips(), tt.points())


def trip_geojson_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trip's line as a GeoJSON LineString."""
    return geometry.geojson_lines(Timetable.of(spark, source_dir).trip_lines(), ["feed_path", "trip_id"])


def refresh_lines_for_edits(spark: SparkSession, source_dir: str, stops_after: DataFrame,
                            points_after: DataFrame) -> DataFrame:
    """Which lines edited stops and shape points change; the new lines are saved, to be laid over the stored ones."""
    tt = Timetable.of(spark, source_dir)
    changed = geometry.refresh_lines(tt.trips(keep_row_num=True), tt.routes(), tt.stop_times(),
                                     tt.stops(), stops_after, tt.points(), points_after)
    return tt.ws.staged("lines/changed", lambda: changed, reuse=False).select("kind", "feed_path", "entity_id")


def kept_raw_rows(tt: Timetable) -> dict[str, DataFrame]:
    """Raw text rows an import keeps: first row per key, rejected rows left out."""
    out = {}
    rejected = tt.rejected()
    for file in FILES:
        rows = tt.deduped(file)
        if file in rejected:
            bad = rejected[file].where(F.col("reject_reason").isNotNull()).select("feed_path", "row_num")
            rows = rows.join(bad, ["feed_path", "row_num"], "left_anti")
        out[file] = rows
    return out


BROWSED = {
    "agency": {"agency_name": "coach"}, "stops": {"stop_name": "oak", "location_type": 0},
    "routes": {"route_short_name": "1", "route_type": 3}, "calendar": {"monday": True},
    "calendar_dates": {"date": dt.date(2024, 3, 18)}, "shapes": {"shape_pt_sequence": 10},
    "trips": {"trip_headsign": "park", "direction_id": "0"}, "stop_times": {"stop_sequence": 1},
    "transfers": {"transfer_type": 2}}


def filter_tables_job(spark: SparkSession, source_dir: str, feed_paths: list[str] | None = None,
                      criteria: dict[str, dict[str, object]] | None = None) -> DataFrame:
    """Rows of every timetable file that match column values, in a set of feeds (default: bus feeds)."""
    tt = Timetable.of(spark, source_dir)
    in_feed = F.col("feed_path").endswith("_bus.zip") if feed_paths is None else F.col("feed_path").isin(feed_paths)
    return feeds.filter_tables(kept_raw_rows(tt), in_feed, BROWSED if criteria is None else criteria)


def published_records(ws: Workspace) -> DataFrame:
    """Header and cells of every record in the published feeds; feeds that could not be opened are listed as well."""
    records = ws.staged("archives/records", lambda: archive_records(ws.raw(ARCHIVE_TABLE)))
    ws.staged("archives/unopened", lambda: records.where(F.col("file").isNull()).select("feed_path"))
    return records


def archive_scan_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cell of every timetable file in the published feeds, zips and folders alike.

    Cells are written as one raw table per file name; feeds that could not be
    opened are listed in a table of their own.
    """
    ws = Timetable.of(spark, source_dir).ws
    records = published_records(ws)
    cells = ws.staged("archives/cells", lambda: archive_cells(records), ("file",),
                      cluster_by=("file", "feed_path", "row_num"))
    return cells.select("feed_path", "file", "row_num", "column_name", "value")
