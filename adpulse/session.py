"""Session helpers: time zone, shared work folders."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def use_utc(spark: SparkSession) -> None:
    """All event times are UTC; pin the session zone so dates and hours agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """The session's setting ``key`` is ``value`` inside the block."""
    prior = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, prior)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` or, without that setting, from the
    folder given to ``setCheckpointDir``.  Only a local-mode session with neither
    gets a private folder, so a cluster job never writes to one machine's disk.
    """
    context = spark.sparkContext
    root = (context.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
            or context.getCheckpointDir() or _LOCAL_ROOTS.get(context.applicationId))
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="adpulse-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed now and kept in the shared folder, so that lost executors don't repeat its work."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def brought_together(frame: DataFrame, *keys: str) -> DataFrame:
    """``frame`` with equal ``keys`` in one task, over all shuffle partitions.

    For steps that keep most of a task's rows in memory: adaptive execution would merge
    partitions by their compressed size, which says little about that.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/adpulse/{name}/{stamp}-{uuid.uuid4().hex[:10]}"
