"""GTFS-Realtime documents: parsing, flattening, id matching and the update history.

Documents are protobuf-style JSON whose field names are snake_case or
lowerCamelCase and whose 64-bit integers may be quoted.  Both spellings are
declared and coalesced, integers are read as text and cast, and unknown fields
are ignored.  Parsing is one ``from_json`` per document on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tramline.functions import ids
from tramline.operators.dedupe import first_rows

S = T.StringType()


def _both(snake: str, camel: str, dtype) -> list[T.StructField]:
    return [T.StructField(snake, dtype), T.StructField(camel, dtype)] if snake != camel else [T.StructField(snake, dtype)]


_DELAY = T.StructType([T.StructField("delay", S)])
_UPDATE = T.StructType(
    _both("stop_sequence", "stopSequence", S) + _both("stop_id", "stopId", S)
    + [T.StructField("arrival", _DELAY), T.StructField("departure", _DELAY)])
_TRIP = T.StructType(_both("trip_id", "tripId", S) + _both("route_id", "routeId", S)
                     + _both("start_time", "startTime", S) + _both("start_date", "startDate", S)
                     + _both("schedule_relationship", "scheduleRelationship", S))
_TRIP_UPDATE = T.StructType([T.StructField("trip", _TRIP)]
                            + _both("stop_time_update", "stopTimeUpdate", T.ArrayType(_UPDATE)))
_ENTITY = T.StructType([T.StructField("id", S)] + _both("trip_update", "tripUpdate", _TRIP_UPDATE))
CORRUPT = "_corrupt_record"
FEED_MESSAGE = T.StructType([
    T.StructField("header", T.StructType([T.StructField("timestamp", S)])),
    T.StructField("statusCode", S),
    T.StructField("entity", T.ArrayType(_ENTITY)),
    T.StructField(CORRUPT, S),
])

HEADER_ONLY = T.StructType([
    T.StructField("header", T.StructType([T.StructField("timestamp", S)])),
    T.StructField("statusCode", S),
    T.StructField("entity", S),
    T.StructField(CORRUPT, S),
])
LAST_SECOND = 253402300799

NORMAL_UPDATE = ("struct<stop_sequence:int,stop_id:string,has_arrival:boolean,arrival_delay:int,"
                 "has_departure:boolean,departure_delay:int>")


def _normal_update(u: Column) -> Column:
    return F.struct(
        F.coalesce(u["stop_sequence"], u["stopSequence"]).try_cast("int").alias("stop_sequence"),
        F.coalesce(u["stop_id"], u["stopId"]).alias("stop_id"),
        u["arrival"].isNotNull().alias("has_arrival"),
        u["arrival"]["delay"].try_cast("int").alias("arrival_delay"),
        u["departure"].isNotNull().alias("has_departure"),
        u["departure"]["delay"].try_cast("int").alias("departure_delay"))


def _normal_entity(e: Column) -> Column:
    tu = F.coalesce(e["trip_update"], e["tripUpdate"])
    trip = tu["trip"]
    updates = F.coalesce(tu["stop_time_update"], tu["stopTimeUpdate"])
    trip_update = F.when(tu.isNotNull(), F.struct(
        F.coalesce(trip["trip_id"], trip["tripId"]).alias("trip_id"),
        F.coalesce(trip["route_id"], trip["routeId"]).alias("route_id"),
        F.coalesce(trip["start_time"], trip["startTime"]).alias("start_time"),
        F.coalesce(trip["start_date"], trip["startDate"]).alias("start_date"),
        F.coalesce(trip["schedule_relationship"], trip["scheduleRelationship"]).alias("schedule_relationship"),
        F.transform(updates, _normal_update).alias("updates")))
    return F.struct(e["id"].alias("id"), trip_update.alias("trip_update"))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Classify and parse each stored document.

    Columns: snapshot_id, received_at, status ('ok', 'rate_limited' or
    'invalid'), header_time (UTC, 'ok' rows only) and entities, the document's
    entities with one spelling of every field.

    Validity depends only on the document being a JSON object with a header
    object and an integer header timestamp up to the year 9999.  A document the
    full parse rejects is parsed again, header first and then entity by
    entity, so an entity of unexpected shape costs only what cannot be read
    in it.  The second parse runs only for rejected documents.
    """
    full = F.from_json("data", FEED_MESSAGE, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})
    parsed = snapshots.select("snapshot_id", "received_at", "data", full.alias("j"))
    full_ok = F.col("j").isNotNull() & F.col(f"j.{CORRUPT}").isNull()
    head = F.when(~full_ok, F.from_json("data", HEADER_ONLY, {"columnNameOfCorruptRecord": CORRUPT,
                                                              "mode": "PERMISSIVE"}))
    parsed = parsed.select("snapshot_id", "received_at", "j", full_ok.alias("_full_ok"), head.alias("h"))
    head_ok = F.col("h").isNotNull() & F.col(f"h.{CORRUPT}").isNull()
    is_object = F.col("_full_ok") | head_ok
    header = F.when(F.col("_full_ok"), F.col("j.header")).otherwise(F.col("h.header"))
    code = F.when(F.col("_full_ok"), F.col("j.statusCode")).otherwise(F.col("h.statusCode"))
    ts = header["timestamp"]
    possible = F.coalesce(F.trim(ts).try_cast("long").between(-LAST_SECOND, LAST_SECOND), F.lit(False))
    valid = is_object & header.isNotNull() & F.trim(ts).rlike(r"^-?[0-9]+$") & possible
    one_by_one = F.transform(F.from_json("h.entity", T.ArrayType(S)), lambda e: F.from_json(e, _ENTITY))
    status = (F.when(is_object & (F.trim(code) == "429"), F.lit("rate_limited"))
              .when(valid, F.lit("ok")).otherwise(F.lit("invalid")))
    return parsed.select(
        "snapshot_id", "received_at", status.alias("status"),
        F.when(status == "ok", F.timestamp_seconds(F.trim(ts).try_cast("long"))).alias("header_time"),
        F.when(status == "ok", F.transform(
            F.when(F.col("_full_ok"), F.col("j.entity")).otherwise(one_by_one), _normal_entity)).alias("entities"))


def snapshot_ingest(parsed: DataFrame) -> DataFrame:
    return parsed.select("snapshot_id", "received_at", "status", "header_time")


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok")


def snapshot_sizes(parsed: DataFrame) -> DataFrame:
    """Entities, trip updates and stop updates of each accepted snapshot."""
    ents = F.coalesce(F.col("entities"), F.array())
    trip_ents = F.filter(ents, lambda e: e["trip_update"].isNotNull())
    stop_updates = F.aggregate(trip_ents, F.lit(0),
                               lambda acc, e: acc + F.coalesce(F.size(e["trip_update"]["updates"]), F.lit(0)))
    out = accepted(parsed).select(
        "snapshot_id", F.size(ents).alias("entities"), F.size(trip_ents).alias("trip_updates"),
        stop_updates.alias("stop_updates"))
    return out.withColumn("size", F.col("entities") + F.col("stop_updates"))


def trip_update_entities(parsed: DataFrame) -> DataFrame:
    """One row per trip-update entity: snapshot_id, header_time, entity_index, trip fields, updates."""
    ents = accepted(parsed).select("snapshot_id", "header_time",
                                   F.posexplode("entities").alias("entity_index", "e"))
    return ents.where(F.col("e.trip_update").isNotNull()).select(
        "snapshot_id", "header_time", F.col("entity_index").cast("int").alias("entity_index"),
        F.col("e.trip_update.trip_id").alias("trip_id"), F.col("e.trip_update.route_id").alias("route_id"),
        F.col("e.trip_update.start_date").alias("start_date"),
        F.col("e.trip_update.start_time").alias("start_time"),
        F.col("e.trip_update.schedule_relationship").alias("schedule_relationship"),
        F.col("e.trip_update.updates").alias("updates"))


def flatten_updates(parsed: DataFrame) -> DataFrame:
    """One row per stop time update of every trip update of every accepted snapshot.

    A missing stop_sequence reads 0; a missing arrival, departure or delay reads 0.
    """
    tu = trip_update_entities(parsed)
    rows = tu.select("snapshot_id", "header_time", "entity_index", "trip_id", "route_id", "start_date",
                     "start_time", F.posexplode("updates").alias("update_index", "u"))
    return rows.select(
        "snapshot_id", "entity_index", F.col("update_index").cast("int").alias("update_index"),
        "trip_id", "route_id", "start_date", "start_time",
        F.coalesce(F.col("u.stop_sequence"), F.lit(0)).alias("stop_sequence"),
        F.col("u.stop_id").alias("stop_id"),
        F.coalesce(F.col("u.arrival_delay"), F.lit(0)).alias("arrival"),
        F.coalesce(F.col("u.departure_delay"), F.lit(0)).alias("departure"),
        F.col("header_time").alias("timestamp"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The stored row with the highest snapshot id (not the latest receive time)."""
    return snapshots.orderBy(F.col("snapshot_id").desc()).limit(1)


def route_prefix_lookup(routes: DataFrame) -> DataFrame:
    """Timetable routes keyed for prefix matching of four-part realtime route ids.

    A realtime id p1-p2-p3-p4 matches timetable id T when T starts with it, or
    with it after p3 is replaced by its alias.  That holds exactly when T's
    first three '-' parts are p1, p2 and p3 up to the alias and the rest of T
    starts with p4.  Each candidate is therefore listed under every prefix of
    its rest (a handful per id), and each key keeps only its first candidate
    by (feed_path, row_num): one row per key, fit for an equi-join or a
    stream-static join.
    """
    parts = F.split(F.col("route_id"), "-", 4)
    cand = routes.select(
        "feed_path", "row_num", "route_id",
        ids.part(parts, 1).alias("p1"), ids.part(parts, 2).alias("p2"),
        ids.canonical_route_code(ids.part(parts, 3)).alias("p3"), ids.part(parts, 4).alias("rest"),
    ).where(F.col("rest").isNotNull())
    prefixes = cand.select(
        "feed_path", "row_num", "route_id", "p1", "p2", "p3",
        F.explode(F.transform(F.sequence(F.lit(0), F.length("rest")),
                              lambda n: F.substring(F.col("rest"), 1, n))).alias("p4"))
    best = prefixes.groupBy("p1", "p2", "p3", "p4").agg(
        F.min(F.struct("feed_path", "row_num", "route_id")).alias("m"))
    return best.select("p1", "p2", "p3", "p4", F.col("m.feed_path").alias("feed_path"),
                       F.col("m.route_id").alias("matched_route_id"))


def realtime_route_key(route_id: Column) -> list[Column]:
    """The lookup key of a realtime route id; null parts when it has not exactly four parts."""
    parts = ids.route_parts(route_id)
    four = F.size(parts) == 4
    return [F.when(four, ids.part(parts, i)).alias(n) if i != 3 else
            F.when(four, ids.canonical_route_code(ids.part(parts, 3))).alias(n)
            for i, n in ((1, "p1"), (2, "p2"), (3, "p3"), (4, "p4"))]


def match_route_ids(df: DataFrame, lookup: DataFrame, column: str = "route_id") -> DataFrame:
    """Inner-join rows to the lookup on their realtime route id; adds the lookup columns."""
    keyed = df.select("*", *[c.alias(f"_k{i}") for i, c in enumerate(realtime_route_key(F.col(column)))])
    cond = [keyed[f"_k{i}"] == lookup[n] for i, n in enumerate(("p1", "p2", "p3", "p4"))]
    return keyed.join(lookup, cond, "inner").drop("_k0", "_k1", "_k2", "_k3", "p1", "p2", "p3", "p4")


def route_id_matches(updates: DataFrame, lookup: DataFrame) -> DataFrame:
    """Each distinct realtime route id with its first matching timetable route."""
    rt = updates.select(F.col("route_id").alias("realtime_route_id")).where(
        F.col("realtime_route_id").isNotNull()).distinct()
    return match_route_ids(rt, lookup, "realtime_route_id").select(
        "realtime_route_id", "feed_path", F.col("matched_route_id").alias("route_id"))


def trip_match_key(trip_id: Column, loose: Column | bool = False) -> Column:
    """Canonical key of a five-part trip id: parts 1, 2, 5 and the canonical route id.

    Part four is ignored.  When ``loose`` holds, parts one and two are left out.
    """
    parts = ids.trip_parts(trip_id)
    route = ids.canonical_route_id(ids.part(parts, 3))
    strict = F.concat_ws("\u0001", ids.part(parts, 1), ids.part(parts, 2), route, ids.part(parts, 5))
    relaxed = F.concat_ws("\u0001", F.lit("*"), F.lit("*"), route, ids.part(parts, 5))
    key = F.when(F.lit(loose) if isinstance(loose, bool) else loose, relaxed).otherwise(strict)
    return F.when(F.size(parts) == 5, key)


def trip_id_matches(updates: DataFrame, raw_trips: DataFrame, loose: bool = False) -> DataFrame:
    """Each distinct realtime trip id with its first matching timetable trip.

    Candidates are reduced to their first trip per key before the join, so a
    busy route never pairs every realtime id with every trip.
    """
    trips = first_rows(raw_trips.select("feed_path", "row_num", "trip_id"), ("trip_id",))
    strict_keys = trips.select(trip_match_key(F.col("trip_id")).alias("k"), "feed_path", "row_num", "trip_id")
    keys = strict_keys
    if loose:
        keys = keys.unionByName(
            trips.select(trip_match_key(F.col("trip_id"), True).alias("k"), "feed_path", "row_num", "trip_id"))
    first = (keys.where(F.col("k").isNotNull()).groupBy("k")
             .agg(F.min(F.struct("feed_path", "row_num", "trip_id")).alias("m")))
    rt = (updates.select(F.col("trip_id").alias("realtime_trip_id"))
          .where(F.col("realtime_trip_id").isNotNull()).distinct())
    if loose:
        part2 = ids.part(ids.trip_parts(F.col("realtime_trip_id")), 2)
        relax = F.coalesce(part2.contains("y"), F.lit(False))
    else:
        relax = F.lit(False)
    rt = rt.select("realtime_trip_id", trip_match_key(F.col("realtime_trip_id"), relax).alias("k"))
    return (rt.join(first, "k").select("realtime_trip_id", F.col("m.feed_path").alias("feed_path"),
                                       F.col("m.trip_id").alias("trip_id")))


UPDATE_KEY = ["trip_id", "route_id", "start_date", "start_time", "stop_sequence", "departure", "arrival", "stop_id"]


def update_history(updates: DataFrame, lookup: DataFrame, keep: str = "first") -> DataFrame:
    """Distinct delay reports per trip run and stop, with timetable route ids.

    Route ids are replaced by their timetable match (unmatched rows are
    dropped); repeated reports keep the earliest header time, or the latest
    with ``keep='last'``.  The distinct is an aggregate, so repeated snapshots
    collapse map-side.
    """
    matched = match_route_ids(updates, lookup).withColumn("route_id", F.col("matched_route_id"))
    pick = F.min if keep == "first" else F.max
    return (matched.groupBy(*UPDATE_KEY).agg(pick("timestamp").alias("timestamp"))
            .select(*UPDATE_KEY, "timestamp"))


def derive_direction(updates: DataFrame) -> DataFrame:
    """Direction of each distinct five-part realtime trip id."""
    return (updates.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
            .where(ids.has_five_parts(F.col("trip_id")))
            .select("trip_id", ids.direction_from_trip_id(F.col("trip_id")).alias("direction")))


def latest_entities(parsed: DataFrame) -> DataFrame:
    """Trip-update entities of the accepted snapshot with the highest id."""
    ok = accepted(parsed)
    # A scalar subquery: the newest id becomes a literal filter at run time, so
    # Parquet statistics of an id-clustered log skip all other files.
    newest = ok.select(F.max("snapshot_id")).scalar()
    return trip_update_entities(ok.where(F.col("snapshot_id") == newest))


def latest_trip_updates(parsed: DataFrame) -> DataFrame:
    """Trip updates of the accepted snapshot with the highest id, last entity per trip id.

    Columns: snapshot_id, header_time, trip_id, updates.
    """
    return latest_entities(parsed).groupBy("snapshot_id", "header_time", "trip_id").agg(
        F.max_by("updates", "entity_index").alias("updates"))


def delay_at(updates: Column, stop_sequence: Column, event: str) -> Column:
    """The delay that updates announce for a stop: that of the last update at or before it.

    ``event`` is 'arrival' or 'departure'.  Updates without that event do not
    count; without any, or without a delay, the result is 0.
    """
    hits = F.filter(updates, lambda u: (F.coalesce(u["stop_sequence"], F.lit(0)) <= stop_sequence) & u[f"has_{event}"])
    return F.coalesce(F.try_element_at(hits, F.lit(-1))[f"{event}_delay"], F.lit(0))


def overlay_delays(board: DataFrame, trip_updates: DataFrame) -> DataFrame:
    """Lay realtime delays over board rows (an as-of join on stop sequence).

    Rows whose trip is not in the snapshot get null delays.
    """
    tu = trip_updates.select(F.col("trip_id").alias("_rt_trip"), F.col("updates").alias("_updates"),
                             F.lit(True).alias("_seen"))
    j = board.join(tu, board["trip_id"] == tu["_rt_trip"], "left")
    return j.select(*board.columns, *[
        F.when(F.col("_seen"), delay_at(F.col("_updates"), F.col("stop_sequence"), event)).alias(f"{event}_delay")
        for event in ("arrival", "departure")])
