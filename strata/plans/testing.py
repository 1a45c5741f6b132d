"""Hypothesis tests on the valuation log error: by county, by amenity, by zip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators import stat_tests
from strata.operators.distributions import box_stats, histogram_auto
from strata.operators.ranking import quantile_table
from strata.operators.split import three_way_split
from strata.session import materialize
from strata.plans.property import EXPLORATION_SEED, exploration_splits, prepared_features, with_zip_and_logerror

ALPHA = 0.05
AMENITIES = ("has_garage", "has_pool", "hashottuborspa", "has_fireplace")


def _county_sql(select: str, tail: str = "") -> str:
    from strata.plans.acquire import JOINED_TRANSACTIONS_SQL
    from strata.plans.property import prepared_sql

    return (f"WITH prepared AS ({prepared_sql(JOINED_TRANSACTIONS_SQL)}),\n"
            "r AS (SELECT fips, logerror FROM prepared WHERE fips IS NOT NULL AND logerror IS NOT NULL)\n"
            + select + tail)


# Reference SQL: log-error summary per county.
COUNTY_SUMMARY_SQL = _county_sql(
    "SELECT fips, count(*) AS n, avg(logerror) AS mean, stddev_samp(logerror) AS std, min(logerror) AS min,\n"
    "       quantile_cont(logerror, 0.25) AS q25, quantile_cont(logerror, 0.5) AS median,\n"
    "       quantile_cont(logerror, 0.75) AS q75, max(logerror) AS max FROM r GROUP BY fips")

# Reference SQL: box-plot figures of log error per county.
COUNTY_BOX_SQL = _county_sql(
    ", q AS (SELECT fips, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median,\n"
    "       quantile_cont(logerror, 0.75) AS q3 FROM r GROUP BY fips)\n"
    "SELECT fips, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,\n"
    "       min(logerror) FILTER (WHERE logerror >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,\n"
    "       max(logerror) FILTER (WHERE logerror <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,\n"
    "       CAST(count(*) FILTER (WHERE logerror < q1 - 1.5 * (q3 - q1) OR logerror > q3 + 1.5 * (q3 - q1))\n"
    "            AS BIGINT) AS outliers\n"
    "FROM r JOIN q USING (fips) GROUP BY fips")


def _county_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County and log error of the prepared rows, staged since every test reads them more than once."""
    rows = prepared_features(spark, tables_dir).select("fips", "logerror")
    return materialize(rows.where(col("fips").isNotNull() & col("logerror").isNotNull()))


def county_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county: n, mean, sample std, min, exact quartiles and max of log error."""
    df = _county_rows(spark, tables_dir)
    moments = df.groupBy("fips").agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("mean"),
                                     F.stddev_samp("logerror").alias("std"), F.min("logerror").alias("min"),
                                     F.max("logerror").alias("max"))
    q = quantile_table(df, "logerror", [0.25, 0.5, 0.75], ["q25", "median", "q75"], ["fips"])
    return moments.join(q, "fips").select("fips", "n", "mean", F.when(F.col("n") >= 2, F.col("std")).alias("std"),
                                          "min", "q25", "median", "q75", "max")


def county_histogram_auto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return histogram_auto(_county_rows(spark, tables_dir), "logerror", "fips")


def county_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return box_stats(_county_rows(spark, tables_dir), "logerror", "fips")


def county_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-way ANOVA and the median-centred Levene test of log error across counties."""
    df = _county_rows(spark, tables_dir)
    anova = stat_tests.anova_oneway(df, "logerror", "fips").select(F.lit("anova").alias("test"), "*")
    lev = stat_tests.levene(df, "logerror", "fips").select(F.lit("levene").alias("test"), "*")
    both = anova.unionByName(lev)
    return both.withColumn("reject", F.coalesce(F.col("p_value") < ALPHA, F.lit(False)))


def amenity_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each amenity flag: Levene first, then the pooled t test when variances look
    equal, else Mann-Whitney; on the train split of the exploration data.  The four
    flags are stacked into (feature, logerror, flag) rows and tested together."""
    train = exploration_splits(spark, tables_dir).where(col("split") == "train")
    stacked = train.select("logerror", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.when(col(f) == 1, True).when(col(f) == 0, False).alias("flag"))
        for f in AMENITIES])))
    out = stat_tests.compare_groups_by(materialize(stacked), "logerror", F.col("flag"), "feature", ALPHA)
    order = spark.createDataFrame([(f, i) for i, f in enumerate(AMENITIES)], "feature string, _pos int")
    return order.join(out, "feature", "left").orderBy("_pos").drop("_pos")


def garage_ttest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled two-sample t test of log error, homes with a garage against without."""
    df = prepared_features(spark, tables_dir)
    flag = F.when(col("has_garage") == 1, True).when(col("has_garage") == 0, False)
    return stat_tests.ttest_pooled(df, "logerror", flag)


def hottub_mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mann-Whitney test of log error, homes with a hot tub or spa against without."""
    df = prepared_features(spark, tables_dir)
    flag = F.when(col("hashottuborspa") == 1, True).when(col("hashottuborspa") == 0, False)
    return stat_tests.mann_whitney(df, "logerror", flag)


def zip_vs_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each zip's mean log error against the overall mean, one-sample t test per zip."""
    df = with_zip_and_logerror(spark, tables_dir)
    overall = df.agg(F.avg("logerror")).first()[0]
    t = stat_tests.ttest_one_sample_by_group(df, "logerror", "regionidzip", overall)
    return t.select(F.col("regionidzip").cast("bigint").alias("regionidzip"), "n",
                    F.col("mean").alias("zip_mean"), F.lit(overall).cast("double").alias("overall_mean"),
                    "t", "df", "p_value", F.coalesce(F.col("p_value") < ALPHA, F.lit(False)).alias("significant"))


def zip_false_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zips whose log error truly differs from the overall mean when all of them are tested at once:
    the expected share of false finds stays below 5%."""
    tests = stat_tests.false_discovery(materialize(zip_vs_overall(spark, tables_dir)))
    return tests.select("regionidzip", "n", "zip_mean", "overall_mean", "p_value", "adjusted_p",
                        F.coalesce(F.col("adjusted_p") < ALPHA, F.lit(False)).alias("differs"))


ZIP_MIN_SALES = 30


def zip_levene_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does the spread of the log error differ between zips?  One median-centred
    Levene test over every zip with at least 30 sales: zips, sales, F statistic,
    degrees of freedom, p-value and whether p < 0.05.  Each zip's exact median is
    taken with the bounded-buffer quantiles, so a zip holding a large share of the
    sales is ranked in buckets rather than in one task."""
    df = with_zip_and_logerror(spark, tables_dir)
    lev = stat_tests.levene(df, "logerror", "regionidzip", min_group_size=ZIP_MIN_SALES)
    return lev.select(
        (F.col("df1") + 1).alias("zips"), (F.col("df2") + F.col("df1") + 1).alias("sales"),
        "statistic", "df1", "df2", "p_value",
        F.coalesce(F.col("p_value") < ALPHA, F.lit(False)).alias("significant"))


def zip_ttests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zips (seen in train) whose log error differs from the train mean at p < 0.05."""
    df = three_way_split(with_zip_and_logerror(spark, tables_dir), ["id"], seed=EXPLORATION_SEED)
    df = materialize(df)
    mu = df.where(col("split") == "train").agg(F.avg("logerror")).first()[0]
    t = stat_tests.ttest_one_sample_by_group(df, "logerror", "regionidzip", mu,
                                             only_if=col("split") == "train")
    return t.where(F.col("p_value") < ALPHA).select(
        F.col("regionidzip").cast("bigint").alias("regionidzip"), "n", "mean", "t", "p_value")
