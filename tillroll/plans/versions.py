"""Published output that a rerun replaces and a stopped run leaves as it was.

Every run writes a folder of its own; only when it is complete does a line in the
output's ledger make it the current version. Readers of an earlier version keep
their files, which stay until someone removes them.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

LEDGER = "number LONG, folder STRING"


def _last(spark: SparkSession, out: str) -> tuple[int, str | None]:
    """Number and folder of the current version of ``out``; 0 and None before the first one."""
    try:
        entry = spark.read.schema(LEDGER).parquet(posixpath.join(out, "ledger")).orderBy(F.desc("number"), F.desc("folder")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        entry = None
    return (entry["number"], entry["folder"]) if entry else (0, None)


def publish(spark: SparkSession, out: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new folder under ``out``, then make it the current version; returns that folder."""
    folder = posixpath.join(out, "versions", uuid.uuid4().hex)
    write(folder)
    number = _last(spark, out)[0] + 1
    spark.createDataFrame([(number, folder)], LEDGER).coalesce(1).write.mode("append").parquet(posixpath.join(out, "ledger"))
    return folder


def current(spark: SparkSession, out: str) -> str:
    """The folder of the current version of ``out``."""
    folder = _last(spark, out)[1]
    if folder is None:
        raise FileNotFoundError(f"nothing has been published under {out}")
    return folder
