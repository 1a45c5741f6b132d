"""The transaction feed read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import run_folder
from strata.streaming.latest import latest_table, run_latest_stream


def stream_latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the latest-per-parcel stream over the transaction files of ``tables_dir``
    into a new target table and return that table."""
    folder = run_folder(spark, "latest_stream")
    # A pattern, though for one name only, lets the table be one file as well as a folder of part files.
    run_latest_stream(spark, f"{tables_dir.rstrip('/')}/predictions_2017.parque[t]", f"{folder}/target",
                      f"{folder}/checkpoint")
    return latest_table(spark, f"{folder}/target")
