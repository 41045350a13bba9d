"""Session settings and storage locations shared by every job."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession

# Settings every job relies on. Trip times are wall-clock values with no zone,
# so the session zone is pinned to UTC to keep them unchanged on read and write.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession, initial_partitions: int | None = None) -> SparkSession:
    """Apply the job settings to a session and return it.

    ``initial_partitions`` sets how many partitions a shuffle starts with before
    adaptive execution merges small ones; on large inputs set it high enough
    that each starts near the advisory partition size (64 MB by default), e.g.
    a few thousand for tens of terabytes. Without it the session's
    ``spark.sql.shuffle.partitions`` is used.
    """
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)
    if initial_partitions:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(initial_partitions))
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    Jobs keep their tables, lake folders and checkpoints below it, so every
    machine of the cluster must see it. The setting is fixed when a session is
    built; without it this raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError('set spark.checkpoint.dir to a folder that the cluster shares: SparkSession.builder.config("spark.checkpoint.dir", ...)')
    return root.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the storage root for one run of a job."""
    return f"{storage_root(spark)}/farebox/{name}/{uuid.uuid4().hex}"


def unique_name(prefix: str) -> str:
    """A catalog table name that no other run uses."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Set session settings for the duration of a block, then restore them."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
