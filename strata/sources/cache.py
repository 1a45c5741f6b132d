"""Read-through cache of query results.

A saved copy is identified by its source and its query together, so two queries
on one source never share a copy.  Each save goes to a new folder and counts only
once its commit record is written, so an interrupted save is never read.  Refreshing writes a newer version, which then
shadows the older ones; nothing already saved is deleted.
"""

from __future__ import annotations

import hashlib
import re
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.sources.commits import committed, new_data_path, record_commit
from strata.sources.sql import sql_source


def cache_key_path(location: str, source: str, query: str) -> str:
    """Folder holding every saved version for this source and query."""
    slug = re.sub(r"[^A-Za-z0-9_.-]+", "_", source).strip("_") or "source"
    digest = hashlib.sha256(f"{source}\n{query.strip()}".encode()).hexdigest()[:24]
    return f"{location.rstrip('/')}/{slug}/{digest}"


def latest_complete_version(spark: SparkSession, key_path: str) -> str | None:
    """The newest completely saved copy under ``key_path``, if any."""
    done = committed(spark, key_path)
    return done[max(done)] if done else None


def save_version(df: DataFrame, key_path: str) -> str:
    """Write ``df`` as a new copy; copies are numbered by save time."""
    version = int(time.time() * 1000)
    path = new_data_path(key_path, version)
    df.write.mode("errorifexists").parquet(path)
    record_commit(df.sparkSession, key_path, version, path)
    return path


def cached_source(spark: SparkSession, location: str, source: str, query: str,
                  compute: Callable[[], DataFrame] | None = None, refresh: bool = False,
                  url: str | None = None, properties: dict | None = None,
                  partitioning: dict | None = None) -> DataFrame:
    """Return the rows of ``query`` on ``source``, from the saved copy when a complete
    one exists, else computed (by ``compute``, or by running the query against the
    SQL source), saved and read back.  ``refresh`` ignores any saved copy.
    ``partitioning`` holds the partition column, bounds and number for ``sql_source``, so
    that a large database table arrives over several connections."""
    key_path = cache_key_path(location, source, query)
    if not refresh:
        existing = latest_complete_version(spark, key_path)
        if existing is not None:
            return spark.read.parquet(existing)
    df = compute() if compute is not None else sql_source(
        spark, query, url=url, properties=properties, **(partitioning or {}))
    return spark.read.parquet(save_version(df, key_path))


def cache_refresh(spark: SparkSession, location: str, source: str, query: str,
                  compute: Callable[[], DataFrame] | None = None, url: str | None = None,
                  properties: dict | None = None, partitioning: dict | None = None) -> DataFrame:
    """Recompute the rows from the source and make them the saved copy."""
    return cached_source(spark, location, source, query, compute=compute, refresh=True,
                         url=url, properties=properties, partitioning=partitioning)
