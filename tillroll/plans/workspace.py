"""Where jobs keep intermediate and published tables.

Jobs that write (quarantine, stored sales, report tables, stream checkpoints)
write under the shared folder named by the session's ``spark.checkpoint.dir``,
so every executor sees the same files and a lost executor can be replaced
without losing finished work. A session without that setting is an error.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints and job output."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return posixpath.join(shared_dir(spark), "tillroll", job, uuid.uuid4().hex)


def output_dir(spark: SparkSession, job: str, tables: str) -> str:
    """The folder under the shared one where ``job`` publishes what it makes of the input folder ``tables``."""
    return posixpath.join(shared_dir(spark), "tillroll", job, hashlib.sha256(tables.rstrip("/").encode()).hexdigest()[:16])


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once under a fresh run folder and read it back.

    Used where a plan reads the same intermediate result several times (for
    example a quantile pass followed by the main pass), so the upstream scan
    and shuffles run once and the lineage after this point is short.
    """
    path = posixpath.join(run_dir(df.sparkSession, job), "table")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
