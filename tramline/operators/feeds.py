"""Feed-level import reports and maintenance: repeats, placeholders, names,
export columns, pruning, agency removal and dropping whole feeds.

A "feed bundle" is a dict from file name (``stops``, ``trips``...) to the
DataFrame of that file's rows; every table carries ``feed_path``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tramline.functions.text import gtfs_flag, is_blank, parse_gtfs_date, parse_int_or
from tramline.operators.dedupe import first_rows, repeated_rows
from tramline.sources.catalog import FILES, INFO_FILE, FileSpec

FEED = "feed_path"


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_and_unique(raw: DataFrame, key: tuple[str, ...], file: str) -> DataFrame:
    """Rows read and rows left after first-row-wins, per feed, in one aggregate over the keys."""
    per_key = raw.groupBy(FEED, *key).agg(F.count(F.lit(1)).alias("_c"))
    return (per_key.groupBy(FEED).agg(F.sum("_c").alias("rows_read"), F.count(F.lit(1)).alias("rows_unique"))
            .withColumn("file", F.lit(file)))


def classify_transfers(deduped_transfers: DataFrame, stops: DataFrame) -> DataFrame:
    """Transfers marked rejected when either stop is not a kept stop of the feed."""
    keys = stops.select(F.col(FEED).alias("_sf"), F.col("stop_id").alias("_sid"))
    a = keys.select(F.col("_sf").alias("_af"), F.col("_sid").alias("_aid"))
    b = keys.select(F.col("_sf").alias("_bf"), F.col("_sid").alias("_bid"))
    t = deduped_transfers
    j = (t.join(a, (t[FEED] == a["_af"]) & (t["from_stop_id"] == a["_aid"]), "left")
         .join(b, (t[FEED] == b["_bf"]) & (t["to_stop_id"] == b["_bid"]), "left"))
    reason = (F.when(F.col("_aid").isNull(), F.lit("unknown from_stop_id"))
              .when(F.col("_bid").isNull(), F.lit("unknown to_stop_id")))
    return j.select(*t.columns, reason.alias("reject_reason"))


def import_report(raw: dict[str, DataFrame], rejected: dict[str, DataFrame],
                  files: dict[str, FileSpec] = FILES) -> DataFrame:
    """Rows read, dropped as repeats, rejected and kept per feed and file.

    ``raw`` maps each file to its raw rows; ``rejected`` maps files that can
    reject rows to their deduplicated rows carrying ``reject_reason``.
    """
    parts = []
    for file, spec in files.items():
        counts = read_and_unique(raw[file], spec.key, file)
        if file in rejected:
            rej = (rejected[file].where(F.col("reject_reason").isNotNull())
                   .groupBy(FEED).agg(F.count(F.lit(1)).alias("rows_rejected"))
                   .withColumn("file", F.lit(file)))
            counts = counts.join(rej, [FEED, "file"], "left")
        else:
            counts = counts.withColumn("rows_rejected", F.lit(0).cast("long"))
        parts.append(counts.select(
            FEED, "file", F.col("rows_read").cast("long").alias("rows_read"),
            (F.col("rows_read") - F.col("rows_unique")).alias("rows_duplicate"),
            F.coalesce("rows_rejected", F.lit(0)).cast("long").alias("rows_rejected")))
    out = union_all(parts)
    return out.withColumn("rows_kept", F.col("rows_read") - F.col("rows_duplicate") - F.col("rows_rejected"))


def duplicate_feed_rows(raw: dict[str, DataFrame]) -> DataFrame:
    """Every raw row dropped because an earlier row of its feed and file has the same key."""
    return union_all(repeated_rows(raw[file], spec.key, file) for file, spec in FILES.items())


def extra_column_catalog(raw: dict[str, DataFrame], files: tuple[str, ...] = ("stops", "trips")) -> DataFrame:
    """Non-standard columns with a non-empty value, per feed and file, with row counts."""
    parts = []
    for file in files:
        cells = raw[file].select(FEED, F.explode("extra_columns").alias("column_name", "value"))
        parts.append(cells.where(F.col("value").isNotNull() & (F.col("value") != ""))
                     .groupBy(FEED, "column_name").agg(F.count(F.lit(1)).alias("rows_with_value"))
                     .select(FEED, F.lit(file).alias("file"), "column_name", "rows_with_value"))
    return union_all(parts)


def _references(df: DataFrame, column: str, kind: str) -> DataFrame:
    return df.where(~is_blank(column)).select(FEED, F.lit(kind).alias("kind"), F.col(column).alias("ref_id"))


def _undefined(refs: DataFrame, defined: DataFrame, column: str) -> DataFrame:
    keys = defined.select(F.col(FEED).alias("_df"), F.col(column).alias("_did"))
    return refs.join(keys, (refs[FEED] == keys["_df"]) & (refs["ref_id"] == keys["_did"]), "left_anti")


def placeholder_parents(raw: dict[str, DataFrame]) -> DataFrame:
    """Parent ids referenced but defined by no file, with the rows referencing them.

    Agencies, services and shapes are checked against their files; blocks and
    zones have no file, so every referenced id is a placeholder.
    """
    agency = _undefined(_references(raw["routes"], "agency_id", "agency"), raw["agency"], "agency_id")
    service_refs = _references(raw["trips"], "service_id", "service").unionByName(
        _references(raw["calendar_dates"], "service_id", "service"))
    service = _undefined(service_refs, raw["calendar"], "service_id")
    shape = _undefined(_references(raw["trips"], "shape_id", "shape"), raw["shapes"], "shape_id")
    block = _references(raw["trips"], "block_id", "block")
    zone = _references(raw["stops"], "zone_id", "zone")
    refs = union_all([agency, service, shape, block, zone])
    return refs.groupBy(FEED, "kind", "ref_id").agg(F.count(F.lit(1)).alias("referencing_rows"))


def classify_feed_info(raw_info: DataFrame) -> DataFrame:
    """Deduplicated feed information; a date that is given must be one."""
    rows = first_rows(raw_info, INFO_FILE.key)

    def bad(column: str) -> Column:
        return ~is_blank(column) & parse_gtfs_date(F.trim(column)).isNull()

    return rows.withColumn("reject_reason", F.coalesce(*[
        F.when(bad(c), F.lit(f"bad {c}")) for c in ("feed_start_date", "feed_end_date")]))


def feed_names(raw_agency: DataFrame, raw_calendar: DataFrame) -> DataFrame:
    """Default feed name: first agency's name and the first service's start date."""
    agency = raw_agency.groupBy(FEED).agg(F.min_by("agency_name", "row_num").alias("agency_name"))
    first_service = raw_calendar.groupBy(FEED).agg(F.min_by("start_date", "row_num").alias("start_date"))
    start = parse_gtfs_date("start_date")
    return (agency.join(first_service, FEED, "left")
            .select(FEED, F.when(start.isNotNull(),
                                 F.concat(F.col("agency_name"), F.lit(" starting "),
                                          F.date_format(start, "yyyy-MM-dd"))).alias("feed_name")))


def export_columns(deduped: dict[str, DataFrame]) -> DataFrame:
    """Per feed, file and optional column, whether an export writes it.

    A column is dropped only when it is blank (null or empty after trimming)
    in every kept row.  One aggregate per file, then an unpivot.
    """
    parts = []
    for file, spec in FILES.items():
        if not spec.optional:
            continue
        aggs = [F.max(~is_blank(c)).alias(c) for c in spec.optional]
        per_feed = deduped[file].groupBy(FEED).agg(*aggs)
        parts.append(per_feed.unpivot([FEED], list(spec.optional), "column_name", "exported")
                     .select(FEED, F.lit(file).alias("file"), "column_name",
                             F.col("exported").cast("boolean").alias("exported")))
    return union_all(parts)


def _semi(df: DataFrame, keys: DataFrame, left: str, right: str) -> DataFrame:
    k = keys.select(F.col(FEED).alias("_kf"), F.col(right).alias("_kv")).where(F.col("_kv").isNotNull()).distinct()
    return df.join(k, (df[FEED] == k["_kf"]) & (df[left] == k["_kv"]), "left_semi")


def prune_orphans(feed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Remove rows nothing uses, in dependency order, across all agencies of each feed.

    Removes routes without trips; stops without stop times, except stations
    that are the parent of a surviving stop; shape points of shapes no trip
    names; services (calendar rows and their calendar_dates rows) no trip
    names; and transfers whose either stop is gone.  Trips and stop times are
    kept.  Every step is a semi-join on (feed_path, id), so the job is a few
    shuffles whatever the number of feeds.
    """
    trips, stop_times = feed["trips"], feed["stop_times"]
    out = dict(feed)
    out["routes"] = _semi(feed["routes"], trips, "route_id", "route_id")
    used = _semi(feed["stops"], stop_times, "stop_id", "stop_id")
    stations = _semi(feed["stops"], used, "stop_id", "parent_station")
    keep = used.select(FEED, "stop_id").unionByName(stations.select(FEED, "stop_id"))
    out["stops"] = _semi(feed["stops"], keep, "stop_id", "stop_id")
    out["shapes"] = _semi(feed["shapes"], trips, "shape_id", "shape_id")
    out["calendar"] = _semi(feed["calendar"], trips, "service_id", "service_id")
    out["calendar_dates"] = _semi(feed["calendar_dates"], trips, "service_id", "service_id")
    stops = out["stops"]
    out["transfers"] = _semi(_semi(feed["transfers"], stops, "from_stop_id", "stop_id"),
                             stops, "to_stop_id", "stop_id")
    return out


def remove_agency(feed: dict[str, DataFrame], agency_ids: Column | list[str]) -> dict[str, DataFrame]:
    """Remove agencies, their routes, those routes' trips and the trips' stop times, then prune.

    ``agency_ids`` is a list of ids or a predicate on the ``agency_id`` column.
    """
    pred = F.col("agency_id").isin(list(agency_ids)) if isinstance(agency_ids, list) else agency_ids
    out = dict(feed)
    out["agency"] = feed["agency"].where(~F.coalesce(pred, F.lit(False)))
    gone = feed["routes"].where(F.coalesce(pred, F.lit(False))).select(FEED, "route_id")
    out["routes"] = feed["routes"].join(gone, [FEED, "route_id"], "left_anti")
    out["trips"] = feed["trips"].join(gone, [FEED, "route_id"], "left_anti")
    out["stop_times"] = _semi(feed["stop_times"], out["trips"], "trip_id", "trip_id")
    return prune_orphans(out)


def drop_feeds(feed: dict[str, DataFrame], feed_paths: Column | list[str]) -> dict[str, DataFrame]:
    """Remove whole feeds from every table (``feed_paths`` is a list or a predicate on feed_path)."""
    pred = F.col(FEED).isin(list(feed_paths)) if isinstance(feed_paths, list) else feed_paths
    return {file: df.where(~pred) for file, df in feed.items()}


def rows_after(feed: dict[str, DataFrame], files: Iterable[str]) -> DataFrame:
    """Row count per feed and file of a bundle."""
    return union_all(feed[f].groupBy(FEED).agg(F.count(F.lit(1)).alias("rows_after"))
                     .select(FEED, F.lit(f).alias("file"), "rows_after") for f in files)


def combine_batches(frames: Iterable[DataFrame]) -> DataFrame:
    """Bag union of extract chunks or files whose columns may differ (missing ones become null)."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _matches(file: str, column: str, value: object) -> Column:
    """Whether a raw cell matches ``value``, whose type says how the cell is read."""
    if isinstance(value, str):
        return F.lower(F.col(column)).contains(value.lower())
    if isinstance(value, bool):
        return gtfs_flag(column) == F.lit(value)
    if isinstance(value, dt.date):
        return parse_gtfs_date(column) == F.lit(value)
    if file == "stops":
        return parse_int_or(column, 0) == F.lit(value)
    return F.trim(F.col(column)).try_cast("int") == F.lit(value)


def filter_tables(kept: dict[str, DataFrame], in_feed: Column, criteria: dict[str, dict[str, object]]) -> DataFrame:
    """Rows (feed_path, file, row_num) of all files in the chosen feeds that match every given column.

    ``criteria`` maps files to column values.  Text matches when the cell
    contains it, ignoring case; numbers, dates and flags match when equal.  A
    file without criteria returns all its rows of those feeds.
    """
    parts = []
    for file, rows in kept.items():
        rows = rows.where(in_feed)
        for column, value in criteria.get(file, {}).items():
            rows = rows.where(_matches(file, column, value))
        parts.append(rows.select(FEED, F.lit(file).alias("file"), "row_num"))
    return union_all(parts)
