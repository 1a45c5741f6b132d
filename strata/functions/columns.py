"""Column-level helpers: quoting, NaN handling and type families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)


def col(name: str) -> Column:
    """A column reference that tolerates dots and other special characters in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def is_float(dtype: T.DataType) -> bool:
    return isinstance(dtype, FLOAT_TYPES)


def is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def missing(name: str, dtype: T.DataType) -> Column:
    """True where the value is missing: NULL, or NaN for floating-point columns."""
    c = col(name)
    return (c.isNull() | F.isnan(c)) if is_float(dtype) else c.isNull()


def clean_value(name: str, dtype: T.DataType) -> Column:
    """The value with NaN turned into NULL, so that NaN is never counted or compared."""
    c = col(name)
    return F.nanvl(c, F.lit(None).cast(dtype)) if is_float(dtype) else c


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column; other columns pass through."""
    fields = df.schema.fields
    if not any(is_float(f.dataType) for f in fields):
        return df
    return df.select(*[clean_value(f.name, f.dataType).alias(f.name) for f in fields])


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if is_string(f.dataType) and f.name not in exclude]


def type_name(dtype: T.DataType) -> str:
    """Spark SQL's name for a type, such as bigint, double, string or date."""
    return dtype.simpleString()
