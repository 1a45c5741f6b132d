"""Commit records for folders written in versions.

Spark's file listing hides names starting with '_' or '.', so a reader cannot see
``_SUCCESS`` markers.  Instead, once a version's data is written, a one-row JSON
record naming it is written by a second Spark job under ``<folder>/commits``.  A
Spark write becomes visible only when its job commits, so a record exists only
for data that was completely written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_SCHEMA = "version long, path string"
_WIDTH = 15


def record_commit(spark: SparkSession, folder: str, version: int, data_path: str) -> None:
    target = f"{folder.rstrip('/')}/commits/{version:0{_WIDTH}d}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(version, data_path)], _SCHEMA).coalesce(1).write.mode("errorifexists").json(target)


def committed(spark: SparkSession, folder: str) -> dict[int, str]:
    """Committed versions of ``folder``: version -> data path (one per version)."""
    try:
        rows = (spark.read.schema(_SCHEMA).json(f"{folder.rstrip('/')}/commits/*")
                .groupBy("version").agg(F.min("path").alias("path")).collect())
    except AnalysisException:
        return {}
    return {r.version: r.path for r in rows if r.version is not None}


def new_data_path(folder: str, version: int) -> str:
    return f"{folder.rstrip('/')}/data/v={version:0{_WIDTH}d}-{uuid.uuid4().hex[:12]}"
