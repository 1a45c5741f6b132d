"""Shape, schema, null profiles, summaries and value counts.

Each profile is one aggregate job whatever the number of columns: the columns
are reshaped into a long (feature, value) table, or aggregated side by side in a
single ``agg``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import (clean_value, col, is_numeric, missing, numeric_columns,
                                      string_columns, type_name)
from strata.operators.ranking import quantile_table

QUARTILES = (0.25, 0.5, 0.75)


def _long_values(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    """(feature, value) rows for the non-null values of ``columns``, cast to one type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"),
                               clean_value(c, types[c]).cast(cast).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def shape(df: DataFrame, split_col: str | None = None) -> DataFrame:
    """Row and column counts, overall and (with ``split_col``) per split value.
    The column count excludes ``split_col``."""
    ncols = len([c for c in df.columns if c != split_col])
    total = df.agg(F.lit("all").alias("split"), F.count(F.lit(1)).alias("rows"))
    if split_col:
        per = df.groupBy(col(split_col).alias("split")).agg(F.count(F.lit(1)).alias("rows"))
        total = per.unionByName(total)
    return total.withColumn("columns", F.lit(ncols).cast("long"))


def _one_row(df: DataFrame, aggs) -> dict:
    """Run one aggregate over the whole frame and return its single row as a dict."""
    return df.agg(*aggs).first().asDict()


def column_nulls(df: DataFrame) -> DataFrame:
    """Per column: missing count (NaN counts as missing) and fraction of rows.
    One aggregate job; its single row (one value per column) is reshaped on the
    driver, since it is bounded by the number of columns."""
    fields = df.schema.fields
    row = _one_row(df, [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(missing(f.name, f.dataType)).alias(f"_m{i}") for i, f in enumerate(fields)])
    rows = row["_rows"]
    out = [(f.name, row[f"_m{i}"], (row[f"_m{i}"] / rows) if rows else None) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(out, "feature string, null_count bigint, null_fraction double")


def row_nulls(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Per row: the ``keep`` columns, the number of missing columns and their fraction."""
    fields = df.schema.fields
    count = sum((missing(f.name, f.dataType).cast("int") for f in fields), F.lit(0))
    return df.select(*[col(k) for k in keep], count.alias("null_count"),
                     (count / F.lit(float(len(fields)))).alias("null_fraction"))


def sparse_column_share(df: DataFrame, thresholds: Sequence[float] = (0.30, 0.50, 0.60, 0.98)) -> DataFrame:
    """For each threshold, how many columns (and what share) are missing in strictly
    more than that fraction of rows."""
    fractions = [r.null_fraction for r in column_nulls(df).collect()]
    total = len(fractions)
    out = []
    for t in thresholds:
        above = sum(1 for f in fractions if f is not None and f > t)
        out.append((float(t), above, above / total if total else None))
    return df.sparkSession.createDataFrame(out, "threshold double, columns_above bigint, share double")


def remaining_nulls(df: DataFrame) -> DataFrame:
    """The column null profile restricted to columns that still have gaps."""
    return column_nulls(df).where(F.col("null_count") > 0)


def schema_info(df: DataFrame) -> DataFrame:
    """Per column: name, Spark type name and non-null count (NaN counts as null)."""
    fields = df.schema.fields
    row = _one_row(df, [F.count_if(~missing(f.name, f.dataType)).alias(f"_c{i}") for i, f in enumerate(fields)])
    out = [(f.name, type_name(f.dataType), row[f"_c{i}"]) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(out, "feature string, data_type string, non_null_count bigint")


def _feature_list(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "feature string, _pos int")


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column.
    A column without values has count 0 and NULL elsewhere."""
    columns = list(columns) if columns is not None else numeric_columns(df)
    long = _long_values(df, columns, "double")
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = quantile_table(long, "value", QUARTILES, ["q25", "q50", "q75"], ["feature"])
    out = _feature_list(df, columns).join(moments, "feature", "left").join(quart, "feature", "left")
    return out.select("feature", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                      "min", "q25", "q50", "q75", "max", "_pos").orderBy("_pos").drop("_pos")


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(feature, value, count) for every non-null value of the given string columns."""
    columns = list(columns) if columns is not None else string_columns(df)
    return _long_values(df, columns, "string").groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("count"))


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, distinct count, most frequent value (smallest on ties) and its frequency
    per string column.  Built on value counts, so no column's values meet in one task."""
    columns = list(columns) if columns is not None else string_columns(df)
    counts = value_counts(df, columns)
    summary = counts.groupBy("feature").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("value").alias("value"))).alias("_top"))
    out = _feature_list(df, columns).join(summary, "feature", "left")
    return out.select("feature", F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("unique", F.lit(0)).cast("long").alias("unique"),
                      F.col("_top.value").alias("top"), (-F.col("_top.neg")).cast("long").alias("freq"),
                      "_pos").orderBy("_pos").drop("_pos")


def frequency_summary(df: DataFrame, column: str) -> DataFrame:
    """Describe the distribution of per-category row counts of ``column``."""
    counts = df.where(col(column).isNotNull()).groupBy(col(column)).agg(F.count(F.lit(1)).alias("n"))
    stats = counts.agg(F.count(F.lit(1)).alias("categories"), F.avg("n").alias("mean"),
                       F.stddev_samp("n").alias("std"), F.min("n").cast("double").alias("min"),
                       F.max("n").cast("double").alias("max"), F.lit(1).alias("_k"))
    quart = quantile_table(counts.withColumn("_k", F.lit(1)), "n", QUARTILES, ["q25", "q50", "q75"], ["_k"])
    return stats.join(quart, "_k", "left").select(
        F.col("categories").cast("long"), "mean", "std", "min", "q25", "q50", "q75", "max")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included as its own value."""
    return df.select(col(column)).distinct()


def distinct_counts(df: DataFrame, columns: Sequence[str], null_counts_as_value: bool = True) -> DataFrame:
    """Exact distinct count per column, optionally counting NULL as one more value.
    Columns are reshaped into (feature, value) pairs, numbers as doubles (so -0.0
    and 0.0 are one value) and everything else as text, and deduplicated by one
    shuffle of distinct pairs."""
    types = {f.name: f.dataType for f in df.schema.fields}
    families: dict[str, list[str]] = {}
    for c in columns:
        families.setdefault("double" if is_numeric(types[c]) else "string", []).append(c)
    out = None
    for fam, cols in families.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("feature"), clean_value(c, types[c]).cast(fam).alias("value"))
                          for c in cols])
        long = df.select(F.inline(pairs)).distinct()
        extra = F.max(F.col("value").isNull().cast("long")) if null_counts_as_value else F.lit(0)
        part = long.groupBy("feature").agg((F.count("value") + extra).cast("long").alias("distinct_values"))
        out = part if out is None else out.unionByName(part)
    return out


def quantitative_columns(df: DataFrame, min_distinct: int = 10, exclude: Sequence[str] = (),
                         name_excludes: Sequence[str] = ("regionid", "census")) -> DataFrame:
    """Numeric columns with more than ``min_distinct`` distinct values (NULL counting as
    one), whose names contain none of ``name_excludes``."""
    candidates = [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude
                  and not any(p in f.name for p in name_excludes)]
    if not candidates:
        return df.sparkSession.createDataFrame([], "feature string, distinct_values bigint")
    counts = distinct_counts(df, candidates)
    return counts.where(F.col("distinct_values") > min_distinct)


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-null values per column.

    Columns are reshaped into (feature, 64-bit hash of the value) rows and counted
    per feature, so each task keeps one fixed-size sketch per column whatever the
    data size, and the columns need not share a type."""
    fields = df.schema.fields
    pairs = F.array(*[F.struct(F.lit(f.name).alias("feature"),
                               F.when(~missing(f.name, f.dataType), F.xxhash64(col(f.name))).alias("h"))
                      for f in fields])
    counts = {r.feature: r.d for r in df.select(F.inline(pairs)).groupBy("feature").agg(
        F.approx_count_distinct("h", rsd).alias("d")).collect()}
    out = [(f.name, int(counts.get(f.name) or 0)) for f in fields]
    return df.sparkSession.createDataFrame(out, "feature string, approx_distinct bigint")


def group_vs_overall_mean(df: DataFrame, value: str, group: str) -> DataFrame:
    """Each group's mean beside the mean of all rows."""
    overall = df.agg(F.avg(col(value))).first()[0]
    return df.where(col(value).isNotNull()).groupBy(col(group)).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col(value)).alias("group_mean")).withColumn(
        "overall_mean", F.lit(overall).cast("double"))

