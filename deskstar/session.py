"""Session settings and scratch locations shared by every job.

Jobs never pick a machine-local folder on their own: written intermediate tables and streaming
checkpoints live under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Default run time of the registered queries: just after the data span of the sample tables.
DEFAULT_AS_OF = "2024-07-01 00:00:00"


def build_session(master: str = "local[*]", app: str = "deskstar", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the library expects (UTC clock, adaptive execution, UI off)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .getOrCreate()
    )
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Put a caller's session on UTC and adaptive execution.

    Every day, month and window boundary in the library is a UTC boundary; adaptive execution turns
    joins against small dimensions into broadcast joins only after measuring them at run time, and
    splits skewed join partitions (one product or customer may hold a large share of the tickets).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared scratch folder (``spark.checkpoint.dir``).

    When the setting is absent on a local master (tests, a laptop) a fresh folder is created and
    registered; on a cluster its absence is an error, since a node-local folder would lose data.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="deskstar-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job, under the shared scratch folder.

    Each run gets its own folder, so nothing ever has to be deleted to start clean.
    """
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/deskstar/{name}/{stamp}-{uuid.uuid4().hex[:10]}"


def local_path(path: str) -> str | None:
    """The filesystem path behind a ``file:`` URI or plain path, else None (remote storage)."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop filesystem."""
    lp = local_path(path)
    if lp is not None:
        return os.path.exists(lp)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def materialize(df, name: str = "table"):
    """Compute ``df`` once and cut its lineage: write it as Parquet to a new folder in the shared
    scratch folder and read it back.

    The stored copy survives lost executors (unlike a cache or a local checkpoint), and later
    jobs reading it get column pruning and filter pushdown instead of recomputing the plan.
    """
    path = run_dir(df.sparkSession, f"materialized/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
