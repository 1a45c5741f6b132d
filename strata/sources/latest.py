"""Tables of the latest row per key that only ever grow by rows that win.

An upsert appends those rows of a batch that beat what is stored under their key; reading
reduces the table to one row per key.  Nothing is rewritten or deleted, so readers never meet a
half-replaced table, and a batch applied twice finds itself stored and appends nothing.  Rows lie
in partitions by a hash of their key, so a merge reads only the partitions its batch falls into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col
from strata.operators.relational import latest_per_key
from strata.session import materialize

DEFAULT_BUCKETS = 64
_BUCKET = "key_bucket"


def _stored(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """Every row ever appended; none if the table doesn't exist yet."""
    schema = T.StructType([*schema.fields, T.StructField(_BUCKET, T.IntegerType())])
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merge_latest(table: str, batch: DataFrame, keys: Sequence[str], order_col: str,
                 buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert ``batch``: afterwards the table holds, per key, the latest row over its old contents and
    the batch (a missing ``order_col`` counting as latest; ties broken by the whole row).

    ``buckets`` sets how many partitions the keys are hashed into.  Another number for a later
    merge costs some rows appended in vain, but no wrong result."""
    bucket = F.pmod(F.xxhash64(*[col(k) for k in keys]), F.lit(buckets)).cast("int")
    winners = materialize(latest_per_key(batch, keys, order_col).withColumn(_BUCKET, bucket))
    touched = [r[0] for r in winners.select(_BUCKET).distinct().collect()]
    old = _stored(batch.sparkSession, table, batch.schema).where(F.col(_BUCKET).isin(touched))
    latest = latest_per_key(old.unionByName(winners), [*keys, _BUCKET], order_col)
    # Staged first, since the table is read for it.
    new = materialize(latest.exceptAll(old.distinct()))
    new.write.mode("append").partitionBy(_BUCKET).parquet(table)


def read_latest(spark: SparkSession, table: str, schema: T.StructType, keys: Sequence[str], order_col: str) -> DataFrame:
    """The current contents: one row per key."""
    return latest_per_key(_stored(spark, table, schema).drop(_BUCKET), keys, order_col)
