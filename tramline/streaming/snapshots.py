"""Streaming ingest of realtime documents.

Landed documents (rows of ``snapshot_id, received_at, data``) arrive as a
file stream.  Parsing is the batch parser, applied per micro-batch.  Sinks are
checkpointed Parquet folders, so a restart resumes where it stopped without
losing or repeating rows.  State tables that are replaced whole are published
as numbered versions: a new version is complete before readers can pick it,
which makes the replacement atomic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tramline.operators import realtime
from tramline.plans.workspace import path_exists

WATERMARK_SECONDS = 6 * 3600
TEXT, NUMBER = T.StringType(), T.IntegerType()
UPDATE_TYPES = (TEXT, TEXT, TEXT, TEXT, NUMBER, NUMBER, NUMBER, TEXT)

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
])


def snapshot_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed snapshot rows from Parquet files under ``path``."""
    reader = spark.readStream.schema(SNAPSHOT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_to_end(writer) -> None:
    """Start a query that processes everything available now, and wait for it."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def accept_snapshots(stream: DataFrame, log_path: str, rejects_path: str, checkpoint: str) -> None:
    """Append accepted snapshots to the log and rejected documents to a side table."""
    parsed = realtime.parse_snapshots(stream)
    ok = parsed.where(F.col("status") == "ok").select("snapshot_id", "received_at", "header_time")
    rejected = (parsed.where(F.col("status") != "ok").select("snapshot_id", "received_at", "status"))
    run_to_end(ok.writeStream.format("parquet").option("path", log_path)
               .option("checkpointLocation", f"{checkpoint}/log").outputMode("append"))
    run_to_end(rejected.writeStream.format("parquet").option("path", rejects_path)
               .option("checkpointLocation", f"{checkpoint}/rejects").outputMode("append"))


def with_watermark(documents: DataFrame, newest: int | None, delay: int) -> DataFrame:
    """Accepted documents (snapshot_id, header_time) that are not late when they arrive in the order of their ids.

    A document is late when its header time lies more than ``delay`` seconds
    before the greatest one of earlier documents, ``newest`` included.  The
    running maximum is taken over blocks of ids first, then within each block.
    """
    timed = documents.select("snapshot_id", F.unix_timestamp("header_time").alias("time"),
                             F.floor(F.col("snapshot_id") / 1000).alias("block"))
    blocks = timed.groupBy("block").agg(F.max("time").alias("time")).select(
        "block", F.max("time").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    within = F.max("time").over(Window.partitionBy("block").orderBy("snapshot_id").rowsBetween(
        Window.unboundedPreceding, -1))
    greatest = F.greatest(F.lit(newest).cast("long"), F.col("before"), F.col("within"))
    return (timed.withColumn("within", within).join(blocks, "block")
            .where(greatest.isNull() | (F.col("time") >= greatest - delay)).select("snapshot_id"))


def stream_updates(stream: DataFrame, route_lookup: DataFrame, sink_path: str, state_path: str, checkpoint: str,
                   delay: int = WATERMARK_SECONDS) -> None:
    """Append distinct delay reports; each keeps the timestamp of its first snapshot.

    Documents count in the order of their ids.  Those whose header time lies
    more than ``delay`` seconds behind the greatest one seen are dropped.  The
    state holds the reports seen within that time, so it does not grow with the
    history.  A report that returns after its state has expired is written
    again; ``distinct_updates`` keeps the first.

    A batch writes a folder of its own, and its state beside that of the batch
    before, so a failed attempt can be repeated.
    """
    key = realtime.UPDATE_KEY
    spark = stream.sparkSession
    state_schema = T.StructType([*[T.StructField(c, t) for c, t in zip(key, UPDATE_TYPES)], T.StructField("seen", T.LongType())])

    def append(batch: DataFrame, batch_id: int) -> None:
        before, after = (f"{state_path}/{k % 2}" for k in (batch_id - 1, batch_id))
        parsed = realtime.parse_snapshots(batch).persist()
        known = spark.read.schema(state_schema).parquet(f"{before}/reports") if batch_id else spark.createDataFrame([], state_schema)
        newest = spark.read.parquet(f"{before}/newest").first()[0] if batch_id else None
        documents = realtime.accepted(parsed)
        on_time = documents.join(with_watermark(documents, newest, delay), "snapshot_id", "left_semi")
        matched = realtime.match_route_ids(realtime.flatten_updates(on_time), route_lookup).withColumn(
            "route_id", F.col("matched_route_id"))
        reports = matched.groupBy(*key).agg(
            F.min(F.struct("snapshot_id", "timestamp"))["timestamp"].alias("timestamp"),
            F.max(F.unix_timestamp("timestamp")).alias("seen")).persist()
        old = known.select(*[F.col(c).alias(f"_{c}") for c in key])
        new = reports.drop("seen").join(old, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], "left_anti")
        new.write.mode("overwrite").parquet(f"{sink_path}/batch={batch_id}")
        latest = max((t for t in (newest, documents.agg(F.max(F.unix_timestamp("header_time"))).first()[0])
                      if t is not None), default=None)
        spark.createDataFrame([(latest,)], "newest long").write.mode("overwrite").parquet(f"{after}/newest")
        (known.unionByName(reports.select(*key, "seen")).groupBy(*key).agg(F.max("seen").alias("seen"))
         .where(F.col("seen") >= F.lit(latest).cast("long") - delay).write.mode("overwrite").parquet(f"{after}/reports"))
        reports.unpersist()
        parsed.unpersist()

    run_to_end(stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint))


def distinct_updates(spark: SparkSession, sink_path: str) -> DataFrame:
    """The reports that ``stream_updates`` has written, each once, as first processed."""
    written = spark.read.parquet(sink_path)
    return written.groupBy(*realtime.UPDATE_KEY).agg(F.min_by("timestamp", "batch").alias("timestamp"))


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest complete version number under a versioned table root."""
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    best = None
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/_SUCCESS")):
            v = int(name[2:])
            best = v if best is None or v > best else best
    return best


def publish_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/v={version}")


def read_version(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/v={v}")


def replace_on_newer(stream: DataFrame, root: str, checkpoint: str,
                     build: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Publish ``build(newest_snapshot_row, parsed_batch)`` whenever a batch brings a
    newer accepted snapshot id than the published version.

    Lower ids (back-filled rows arriving late) change nothing.
    """
    spark = stream.sparkSession

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = realtime.parse_snapshots(batch)
        newest = (parsed.where(F.col("status") == "ok").orderBy(F.col("snapshot_id").desc()).limit(1).collect())
        if not newest:
            return
        sid = int(newest[0]["snapshot_id"])
        current = latest_version(spark, root)
        if current is not None and current >= sid:
            return
        chosen = parsed.where(F.col("snapshot_id") == sid)
        publish_version(build(chosen, parsed), root, sid)

    run_to_end(stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint))
