"""Timetable jobs: typed tables and the network-wide timetable queries.

Every job takes a session and the folder of raw tables.  Typed tables are
staged once per folder (see :class:`Workspace`) and shared by later jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.operators import board, feeds, geometry, timetable
from tramline.operators.dedupe import first_rows
from tramline.plans.workspace import Workspace, run_concurrently
from tramline.sources.catalog import FILES

DEFAULT_AS_OF = "2024-03-13 08:00:00"
DEFAULT_DAY = "2024-03-13"
DEFAULT_RANGE = ("2024-03-04", "2024-03-31")


class Timetable:
    """Typed timetable tables of one folder of raw feeds, staged on first use."""

    def __init__(self, ws: Workspace):
        self.ws = ws

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "Timetable":
        return cls(Workspace(spark, source_dir))

    def raw(self, file: str) -> DataFrame:
        return self.ws.raw(FILES[file].table)

    def classified_stops(self) -> DataFrame:
        return self.ws.staged("typed/stops", lambda: timetable.classify_stops(self.raw("stops")),
                              ("feed_path",))

    def classified_trips(self) -> DataFrame:
        return self.ws.staged("typed/trips", lambda: timetable.classify_trips(
            self.raw("trips"), self.raw("routes")), ("feed_path",), cluster_by=("feed_path", "trip_id"))

    def classified_stop_times(self) -> DataFrame:
        def build() -> DataFrame:
            run_concurrently([self.classified_trips, self.classified_stops])
            return timetable.classify_stop_times(self.raw("stop_times"), self.trips(), self.stops())
        return self.ws.staged("typed/stop_times", build, ("feed_path",),
                              cluster_by=("feed_path", "trip_id", "stop_sequence"))

    def classified_calendar(self) -> DataFrame:
        return self.ws.staged("typed/calendar", lambda: timetable.classify_calendar(self.raw("calendar")),
                              ("feed_path",))

    def stops(self) -> DataFrame:
        return timetable.typed_stops(self.classified_stops())

    def trips(self, keep_row_num: bool = False) -> DataFrame:
        return timetable.typed_trips(self.classified_trips(), keep_row_num)

    def stop_times(self) -> DataFrame:
        return timetable.typed_stop_times(self.classified_stop_times())

    def routes(self) -> DataFrame:
        return self.ws.staged("typed/routes", lambda: timetable.first_routes(self.raw("routes")),
                              ("feed_path",))

    def services(self) -> DataFrame:
        return self.ws.staged("typed/services", lambda: timetable.service_calendar(
            self.classified_calendar(), self.raw("calendar_dates"), self.raw("trips")), ("feed_path",))

    def active(self, start: str, end: str, honor_added: bool = False) -> DataFrame:
        return timetable.active_services(self.services(), self.raw("calendar_dates"), start, end, honor_added)

    def deduped(self, file: str) -> DataFrame:
        """Raw rows of a file after first-row-wins on its key."""
        return first_rows(self.raw(file), FILES[file].key)

    def points(self) -> DataFrame:
        return self.ws.staged("typed/shape_points",
                              lambda: geometry.counted_shape_points(self.raw("shapes")), ("feed_path",),
                              cluster_by=("feed_path", "shape_id", "shape_pt_sequence"))

    def shape_lines(self) -> DataFrame:
        return self.ws.staged("lines/shapes", lambda: geometry.shape_lines(self.points()))

    def stop_lines(self) -> DataFrame:
        return self.ws.staged("lines/stop_lines", lambda: geometry.stop_lines(
            self.stop_times(), self.stops(), self.trips()))

    def trip_lines(self) -> DataFrame:
        return self.ws.staged("lines/trips", lambda: geometry.trip_lines(
            self.trips(), self.shape_lines(), self.stop_lines()))

    def route_lines(self) -> DataFrame:
        return self.ws.staged("lines/routes", lambda: geometry.route_lines(
            self.routes(), self.trips(keep_row_num=True), self.shape_lines(), self.stop_lines()))

    def classified_transfers(self) -> DataFrame:
        return self.ws.staged("typed/transfers", lambda: feeds.classify_transfers(
            self.deduped("transfers"), self.stops()), ("feed_path",))

    def raw_bundle(self) -> dict[str, DataFrame]:
        return {file: self.raw(file) for file in FILES}

    def kept_bundle(self) -> dict[str, DataFrame]:
        """Kept rows of every file, as an import leaves them."""
        return {
            "agency": self.deduped("agency"),
            "stops": self.stops(),
            "routes": self.routes(),
            "calendar": self.classified_calendar().where(F.col("reject_reason").isNull()),
            "calendar_dates": self.deduped("calendar_dates"),
            "shapes": self.deduped("shapes"),
            "trips": self.trips(),
            "stop_times": self.stop_times(),
            "transfers": self.classified_transfers().where(F.col("reject_reason").isNull()),
        }

    def rejected(self) -> dict[str, DataFrame]:
        """Deduplicated rows of the files that can refuse rows, with ``reject_reason``."""
        return {"stops": self.classified_stops(), "trips": self.classified_trips(),
                "stop_times": self.classified_stop_times(), "calendar": self.classified_calendar(),
                "transfers": self.classified_transfers()}


def typed_stops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stops: first row per feed and stop id, coordinates parsed, parents resolved."""
    return Timetable.of(spark, source_dir).stops()


def typed_trips_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed trips: first row per feed and trip id, route checked, blank references null."""
    return Timetable.of(spark, source_dir).trips()


def typed_stop_times_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stop times with service times in seconds past the service day's start."""
    return Timetable.of(spark, source_dir).stop_times()


def service_calendar_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed services, including placeholders only calendar_dates or trips mention."""
    return Timetable.of(spark, source_dir).services().select(*timetable.SERVICE_COLUMNS)


def active_services_job(spark: SparkSession, source_dir: str,
                        start: str = DEFAULT_RANGE[0], end: str = DEFAULT_RANGE[1]) -> DataFrame:
    """Services running on each date of a range, exceptions removing them."""
    return Timetable.of(spark, source_dir).active(start, end)


def board_services(tt: "Timetable", as_of: str, honor_added: bool, cross_midnight: bool) -> DataFrame:
    """Services active on the board's date, and on the day before when times cross midnight."""
    day = dt.date.fromisoformat(as_of[:10])
    first = day - dt.timedelta(days=1) if cross_midnight else day
    return tt.active(first.isoformat(), day.isoformat(), honor_added)


def departure_board_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                        honor_added: bool = False, cross_midnight: bool = False) -> DataFrame:
    """Departure boards of all stops at one local instant."""
    tt = Timetable.of(spark, source_dir)
    return board.departure_board(tt.stop_times(), tt.trips(), tt.routes(),
                                 board_services(tt, as_of, honor_added, cross_midnight), as_of,
                                 cross_midnight=cross_midnight)


def hourly_board_sizes_job(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Sizes of every stop's board at every full hour of one day."""
    tt = Timetable.of(spark, source_dir)
    return board.hourly_board_sizes(tt.stop_times(), tt.trips(), tt.routes(), tt.active(day, day), day)


def next_trip_job(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF,
                  direction: str = "0") -> DataFrame:
    """Next trip of every route in one direction from its first stop."""
    tt = Timetable.of(spark, source_dir)
    day = as_of[:10]
    return board.next_trip(tt.stop_times(), tt.trips(), tt.active(day, day), as_of, direction)


def routes_running_job(spark: SparkSession, source_dir: str, day: str = DEFAULT_DAY,
                       text: str = "1") -> DataFrame:
    """Routes whose short name contains a text and that run on a day."""
    tt = Timetable.of(spark, source_dir)
    return board.routes_running(tt.routes(), tt.trips(), tt.active(day, day), day, text)


def trip_stops_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops of every trip in sequence order."""
    tt = Timetable.of(spark, source_dir)
    return board.trip_stops(tt.stop_times(), tt.stops())


def stop_search_job(spark: SparkSession, source_dir: str, name: str | None = "oak",
                    zone_id: str | None = None, location_type: int | None = None) -> DataFrame:
    """Stops filtered by name substring and exact zone and type."""
    return board.stop_search(Timetable.of(spark, source_dir).stops(), name, zone_id, location_type)


def table_page_job(spark: SparkSession, source_dir: str, page: int = 3, size: int = 25) -> DataFrame:
    """One page of typed trips sorted by feed and trip id, with the total."""
    trips = Timetable.of(spark, source_dir).trips()
    return board.table_page(trips, ["feed_path", "trip_id"], page, size).select(
        "position", "feed_path", "trip_id", "route_id", "service_id", "total")


def newest_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently loaded row of each timetable file."""
    ws = Workspace(spark, source_dir)
    parts = []
    for file, spec in FILES.items():
        raw = ws.raw(spec.table)
        parts.append(board.newest_row(raw, file, raw.columns[2]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def station_links_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stops linked to their parent stations."""
    return board.station_links(Timetable.of(spark, source_dir).stops())

