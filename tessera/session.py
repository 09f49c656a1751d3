"""Session settings and the shared work folder used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Every job reads and reports times in UTC (epoch seconds, calendar days,
    hours).  Time-zone aware expressions take the zone when the plan is
    analysed, so this is called before a plan is built.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def build_session(master: str | None = "local[*]", app: str = "tessera", **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution on.

    ``master=None`` leaves the master to the launcher (e.g. spark-submit).
    """
    builder = SparkSession.builder
    if master:
        builder = builder.master(master)
    builder = (
        builder.appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage, set by the deployment; a job
    refuses to run without it rather than write to one machine's disk.  In
    local mode (a single machine, as in tests) an unset folder is replaced
    by a fresh temporary one, registered so that ``DataFrame.checkpoint``
    also works.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="tessera-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder that every call gives again."""
    return "/".join([checkpoint_root(spark), "tessera", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def stored(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` to a new path below the shared folder and read it back.

    Later steps read the written rows: nothing before them runs twice, and a
    lost executor repeats a read.
    """
    path = fresh_path(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_dir(path: str) -> str | None:
    """The local file-system folder behind ``path``, or None if it is remote."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return path
    if "://" in path:
        return None
    return os.path.abspath(path)
