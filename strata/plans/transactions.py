"""Jobs on the raw transaction feed: quality checks, quantiles, ordering, repeat sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators.ranking import approx_quantile_table, exact_quantiles, quantile_table
from strata.operators.relational import broadcast_if_small, head, join_null_safe, latest_per_key, skew_join
from strata.plans.property import properties, transactions
from strata.session import keep_table, materialize, run_folder


QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)
# The quality checks, in report order.
CHECKS = ("repeated_row", "conflicting_id", "null_date", "outside_2017", "unknown_parcel")
YEAR_START = "2017-01-01"
YEAR_END = "2017-12-31"


_PROBS = ", ".join(str(p) for p in QUANTILE_PROBS)
# Reference SQL: exact log-error quantiles.
LOGERROR_QUANTILES_SQL = (f"WITH q AS (SELECT quantile_cont(logerror, [{_PROBS}]) AS v FROM predictions_2017)\n"
                          f"SELECT CAST(unnest([{_PROBS}]) AS DOUBLE) AS p, unnest(v) AS value FROM q")

# Reference SQL: the five earliest transactions.
EARLIEST_SQL = ("SELECT CAST(row_number() OVER (ORDER BY transactiondate ASC NULLS LAST, id ASC) AS INTEGER) AS rank,\n"
                "       id, parcelid, logerror, transactiondate FROM predictions_2017\n"
                "ORDER BY transactiondate ASC NULLS LAST, id ASC LIMIT 5")

# Reference SQL: rows flagged by each quality check.
QUALITY_SQL = """WITH c AS (SELECT id, parcelid, logerror, transactiondate, count(*) AS n
           FROM predictions_2017 GROUP BY ALL),
checks AS (
  SELECT 'repeated_row' AS "check", 0 AS pos, coalesce(sum(n - 1), 0) AS n FROM c WHERE n > 1
  UNION ALL SELECT 'conflicting_id', 1, coalesce(sum(n), 0) FROM c
    WHERE id IN (SELECT id FROM c GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'null_date', 2, count(*) FROM predictions_2017 WHERE transactiondate IS NULL
  UNION ALL SELECT 'outside_2017', 3, count(*) FROM predictions_2017
    WHERE transactiondate < DATE '2017-01-01' OR transactiondate > DATE '2017-12-31'
  UNION ALL SELECT 'unknown_parcel', 4, count(*) FROM predictions_2017
    WHERE parcelid NOT IN (SELECT parcelid FROM properties_2017))
SELECT "check", CAST(n AS BIGINT) AS rows FROM checks ORDER BY pos"""


# Reference SQL: every repeat sale of a parcel beside the parcel's first sale.
RESALES_SQL = """WITH sales AS (SELECT DISTINCT id, parcelid, transactiondate, logerror FROM predictions_2017),
ordered AS (SELECT *, row_number() OVER w AS n, first_value(id) OVER w AS first_id,
                   first_value(logerror) OVER w AS first_logerror
            FROM sales WINDOW w AS (PARTITION BY parcelid ORDER BY transactiondate ASC NULLS LAST, id))
SELECT id, parcelid, transactiondate, logerror, first_id, first_logerror, logerror - first_logerror AS difference
FROM ordered WHERE n > 1"""


def logerror_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles of log error over every transaction, repeats counted."""
    return exact_quantiles(transactions(spark, tables_dir), "logerror", QUANTILE_PROBS)


def approx_logerror_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantiles of log error from a bounded sketch, within 0.001·n ranks."""
    q = approx_quantile_table(transactions(spark, tables_dir), "logerror", QUANTILE_PROBS,
                              [f"_p{i}" for i in range(len(QUANTILE_PROBS))], rank_error=0.001)
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"_p{i}").alias("value"))
                      for i, p in enumerate(QUANTILE_PROBS)])
    return q.select(F.inline(pairs))


def earliest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five earliest transactions (dated ones first, then by id), ranked 1 to 5."""
    df = transactions(spark, tables_dir)
    return head(df, [col("transactiondate").asc_nulls_last(), col("id").asc_nulls_last()], n=5)


def logerror_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month (NULL for undated sales): count, mean and exact quartiles of
    log error, to see valuation drift through the year."""
    df = transactions(spark, tables_dir).select(
        F.date_trunc("month", col("transactiondate")).cast("date").alias("month"), "logerror")
    moments = df.groupBy("month").agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean"))
    q = quantile_table(df, "logerror", [0.25, 0.5, 0.75], ["q25", "median", "q75"], ["month"])
    return join_null_safe(moments, q, ["month"], "left").select("month", "n", "mean", "q25", "median", "q75")


def resales(sales: DataFrame) -> DataFrame:
    """Every repeat sale of a parcel, with the log error of the parcel's first sale and
    the difference from it.  The first sale has the earliest date (a missing date counts
    as latest), then the smallest id; rows with the same id are one sale."""
    once = sales.select("id", "parcelid", "transactiondate", "logerror").dropDuplicates(["id"])
    order = F.struct(col("transactiondate").isNull(), "transactiondate", "id", "logerror")
    first = (once.groupBy("parcelid").agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_sales"))
             .where(F.col("_sales") > 1)
             .select("parcelid", F.col("_first.id").alias("first_id"), F.col("_first.logerror").alias("first_logerror")))
    return skew_join(once, first, "parcelid").where("id <> first_id").select(
        "id", "parcelid", "transactiondate", "logerror", "first_id", "first_logerror",
        (F.col("logerror") - F.col("first_logerror")).alias("difference"))


def resale_summary(repeats: DataFrame) -> DataFrame:
    """One row: the number of re-sold homes and their mean difference from the first
    sale, each home counting equally however often it was sold."""
    homes = repeats.groupBy("parcelid").agg(F.avg("difference").alias("_mean"))
    return homes.agg(F.count(F.lit(1)).alias("homes"), F.avg("_mean").alias("mean_difference"))


def resale_logerror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log error of repeat sales against the first sale of the same parcel, to see whether
    re-sold homes are valued differently; the summary over homes is kept as table
    ``resale_summary``."""
    repeats = materialize(resales(transactions(spark, tables_dir)))
    keep_table(resale_summary(repeats), "resale_summary")
    return repeats


def flag_transactions(pred: DataFrame, props: DataFrame) -> DataFrame:
    """Every transaction row failing a check, with the check's name; a row failing
    several checks appears once per check.

    Identical rows are collapsed to (row, copies) first, so the repeat and id checks
    shuffle distinct rows only, and the unknown-parcel check compares distinct
    parcel ids (a parcel holding many rows is one row there)."""
    cols = pred.columns
    copies = pred.groupBy(*[col(c) for c in cols]).agg(F.count(F.lit(1)).alias("_copies"))

    def rows(df: DataFrame, check: str, times) -> DataFrame:
        return df.select(*[col(c) for c in cols], F.explode(F.sequence(F.lit(1), times)).alias("_i")).select(
            *[col(c) for c in cols], F.lit(check).alias("check"))

    repeated = rows(copies.where(F.col("_copies") > 1), "repeated_row", F.col("_copies") - 1)
    versions = copies.groupBy(col("id")).agg(F.count(F.lit(1)).alias("_versions")).where(F.col("_versions") > 1)
    conflicting = rows(copies.join(broadcast_if_small(versions.select("id")), "id", "left_semi"),
                       "conflicting_id", F.col("_copies"))
    null_date = pred.where(col("transactiondate").isNull()).withColumn("check", F.lit("null_date"))
    outside = pred.where((col("transactiondate") < F.to_date(F.lit(YEAR_START)))
                         | (col("transactiondate") > F.to_date(F.lit(YEAR_END)))).withColumn(
        "check", F.lit("outside_2017"))
    known = props.select("parcelid").distinct()
    unknown = copies.select("parcelid").distinct().join(known, "parcelid", "left_anti")
    unknown_rows = rows(copies.join(broadcast_if_small(unknown), "parcelid", "left_semi"),
                        "unknown_parcel", F.col("_copies"))
    return repeated.unionByName(conflicting).unionByName(null_date).unionByName(outside).unionByName(unknown_rows)


def quality_report(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Write failing rows with their check name to a quarantine table, and count
    them per check (all five checks, zero when nothing fails)."""
    quarantine = quarantine or run_folder(spark, "quarantine")
    flag_transactions(transactions(spark, tables_dir), properties(spark, tables_dir)).write.mode(
        "errorifexists").parquet(quarantine)
    counts = spark.read.parquet(quarantine).groupBy("check").agg(F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(CHECKS)], "check string, _pos int")
    return (names.join(counts, "check", "left")
            .select("check", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "_pos")
            .orderBy("_pos").drop("_pos"))
