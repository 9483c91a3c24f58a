"""Session settings and the shared staging folder.

Staged tables (typed timetable tables, the realtime update history, the
schedule profile, fitted models, streaming checkpoints) live under the folder
the cluster names in ``spark.checkpoint.dir``: a shared file system that
survives the loss of an executor.  The library never invents a machine-local
folder; callers that run without a cluster (tests, a laptop) set the option
themselves before building the session.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "tramline",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the library is tuned for.

    Adaptive execution stays on so joins are re-planned from real sizes,
    small shuffle outputs are coalesced and skewed partitions are split.
    ``shuffle_partitions`` is Spark's own setting unless given.
    Time is computed in UTC; local zones are passed to operators explicitly.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the option is unset: staging to a node-local folder would
    lose data with the node.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a shared folder for staged tables")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def code_version() -> str:
    """Digest of the library's source, so tables staged by other code are never reused."""
    h = hashlib.sha1()
    for path in sorted(Path(__file__).parent.rglob("*.py")):
        h.update(path.read_bytes())
    return h.hexdigest()[:10]


def source_version(spark: SparkSession, source_dir: str, tables: list[str]) -> str:
    """Digest of the name, size and modification time of every file of the given tables."""
    jvm = spark.sparkContext._jvm
    h = hashlib.sha1()
    for table in sorted(tables):
        path = jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{table}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(path):
            continue
        found, files = fs.listFiles(path, True), []
        while found.hasNext():
            f = found.next()
            files.append(f"{table} {f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
        h.update("\n".join(sorted(files)).encode())
    return h.hexdigest()[:12]


def stage_root(spark: SparkSession, source_dir: str, tables: list[str]) -> str:
    """Folder for tables staged by this code from the files that ``source_dir`` holds now.

    New, changed or removed files lead to a new folder, so staged tables are
    reused for unchanged input and never outlive it.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    version = source_version(spark, source_dir, tables)
    return f"{checkpoint_root(spark)}/tramline-stage/{digest}-{version}-{code_version()}"
