"""CSV files with a header, written and read back without loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.columns import col

# Spark's default CSV timestamp pattern drops microseconds; these keep them.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"


def _options(extra: dict | None) -> dict:
    opts = {
        "header": "true",
        "timestampFormat": TIMESTAMP_FORMAT + "XXX",
        "timestampNTZFormat": TIMESTAMP_FORMAT,
        "dateFormat": DATE_FORMAT,
        # NULL is written as \N, the usual marker, so it stays apart from an empty string.
        "nullValue": "\\N",
        "escape": '"',
        "multiLine": "true",
        # The writer trims white space by default; values must come back as they were.
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    opts.update(extra or {})
    return opts


def _strings(df: DataFrame, change) -> DataFrame:
    return df.select(*[change(col(name)).alias(name) if kind == "string" else col(name) for name, kind in df.dtypes])


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists", options: dict | None = None) -> None:
    """Write ``df`` as header CSV files.  NULL is written as ``\\N`` and an empty
    string as a quoted empty field, so the two stay distinct on read.  A text that
    starts with a backslash gets a second one in front, so it can't be taken for NULL."""
    df = _strings(df, lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c))
    writer = df.write.mode(mode)
    for key, value in {**_options(options), "emptyValue": '""'}.items():
        writer = writer.option(key, value)
    writer.csv(path)


def csv_source(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               options: dict | None = None, index_column: str | None = None, from_sink: bool = False) -> DataFrame:
    """Read header CSV files.  Give ``schema`` for an exact round trip; without it the
    types are inferred, which costs an extra pass over the data.  ``index_column``
    names a leading row-label column to drop after reading.  ``from_sink`` reads files of
    ``csv_sink``: the backslash that it put in front of some texts is taken off."""
    reader = spark.read
    opts = _options(options)
    if schema is None:
        opts["inferSchema"] = "true"
    else:
        reader = reader.schema(schema)
    for key, value in opts.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    if from_sink:
        df = _strings(df, lambda c: F.when(c.startswith("\\"), F.substring(c, 2, 2**31 - 1)).otherwise(c))
    return df.drop(index_column) if index_column else df
