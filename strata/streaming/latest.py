"""Keep the latest transaction per parcel while transactions arrive as a stream.

Files are read with a declared schema by Structured Streaming.  Each micro-batch is upserted into a
target table (see ``strata.sources.latest``), so a row arriving late still replaces the stored one
whenever it wins, however late.  After a stop, the query resumes from its checkpoint; a batch
replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.latest import DEFAULT_BUCKETS, merge_latest, read_latest

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("parcelid", T.LongType()),
    T.StructField("logerror", T.DoubleType()),
    T.StructField("transactiondate", T.DateType()),
])


def run_latest_stream(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                      schema: T.StructType = TRANSACTION_SCHEMA,
                      keys=("parcelid",), order_col: str = "transactiondate",
                      max_files_per_trigger: int | None = None, buckets: int = DEFAULT_BUCKETS) -> None:
    """Process every file now in ``source_dir`` (a folder, or a pattern for several) and
    stop; run again later to pick up new files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)

    def upsert(batch: DataFrame, _: int) -> None:
        merge_latest(target, batch, keys, order_col, buckets)

    query = (stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def latest_table(spark: SparkSession, target: str, schema: T.StructType = TRANSACTION_SCHEMA,
                 keys=("parcelid",), order_col: str = "transactiondate") -> DataFrame:
    """The current contents of the target table."""
    return read_latest(spark, target, schema, keys, order_col)
