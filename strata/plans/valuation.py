"""What drives the valuation log error: correlations, linear models, and local bias."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import col
from strata.functions.distributions import t_two_sided_p
from strata.operators.columns import filter_in
from strata.operators.correlation import correlations
from strata.operators.linear import CrossProducts, cross_products
from strata.operators.nearest import nearest_rows
from strata.operators.profile import quantitative_columns
from strata.operators.relational import broadcast_if_small, skew_join
from strata.operators.split import SPLITS
from strata.plans.property import (HOME_TYPES, clean_impute_splits, latest_transactions, prepared_features, properties,
                                   transactions)
from strata.session import keep_table, materialize, run_folder
from strata.sources.tables import read_table

# Features of the log-error model, in alphabetical order.
MODEL_FEATURES = ("bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet",
                  "structuretaxvaluedollarcnt", "taxvaluedollarcnt")
AMENITIES = ("has_garage", "has_pool", "hashottuborspa", "has_fireplace")
NEIGHBOURS = 10
ALPHA = 0.05
# Errors closer than this, relatively, are equal but for rounding.
TIE = 1e-9

# Reference SQL: every sale beside the earlier sales in its zip.
EARLIER_SALES_SQL = """WITH homes AS (SELECT parcelid, CAST(regionidzip AS BIGINT) AS regionidzip FROM properties_2017
  WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
    AND regionidzip IS NOT NULL AND NOT isnan(regionidzip)),
sales AS (SELECT DISTINCT id, parcelid, transactiondate, logerror FROM predictions_2017 WHERE NOT isnan(logerror)),
placed AS (SELECT s.*, h.regionidzip FROM sales s JOIN homes h USING (parcelid))
SELECT id, parcelid, transactiondate, logerror, regionidzip, count(earlier) AS earlier_sales, avg(earlier) AS earlier_mean
FROM (SELECT p.*, e.logerror AS earlier FROM placed p
      LEFT JOIN placed e ON e.regionidzip = p.regionidzip AND e.transactiondate < p.transactiondate)
GROUP BY ALL"""


def feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear and rank correlation of log error with every quantitative feature of the prepared
    transactions, to find what drives valuation error."""
    df = materialize(prepared_features(spark, tables_dir))
    features = [r.feature for r in quantitative_columns(df, exclude=["id"]).collect() if r.feature != "logerror"]
    return correlations(df, features, "logerror")


def _modelled_homes(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, CrossProducts]:
    """Every home of the modelled types with its split and log error (null if it wasn't sold or was
    cleaned away) and its features, gaps filled with train means; and the cross-products per split."""
    cleaned = clean_impute_splits(spark, tables_dir).groupBy("parcelid").agg(
        F.min(F.struct("split", "logerror")).alias("sold")).select("parcelid", "sold.*")
    kinds = filter_in(read_table(spark, tables_dir, "propertylandusetype"), "propertylandusedesc", HOME_TYPES)
    homes = properties(spark, tables_dir).join(kinds.select("propertylandusetypeid"), "propertylandusetypeid", "left_semi")
    homes = materialize(homes.select("id", "parcelid", *MODEL_FEATURES).join(cleaned, "parcelid", "left"))
    means = homes.where(col("split") == "train").agg(*[F.avg(f).alias(f) for f in MODEL_FEATURES]).first()
    filled = homes.select("id", "parcelid", "split", "logerror",
                          *[F.coalesce(col(f), F.lit(float(means[f] or 0.0))).alias(f) for f in MODEL_FEATURES])
    return filled, cross_products(filled.where(col("split").isNotNull()), MODEL_FEATURES, "logerror", "split")


def logerror_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log error expected of every home, sold or not, from a linear model of the sold homes'
    features, fitted on train.

    A feature that the others determine on train is left out; without any train rows the
    prediction is 0.  The error per split, beside that of always predicting the train mean, is
    kept as table ``logerror_prediction_errors``."""
    homes, sums = _modelled_homes(spark, tables_dir)
    chosen: list[str] = []
    for feature in MODEL_FEATURES:
        if sums.fit([*chosen, feature], "train"):
            chosen.append(feature)
    model = sums.fit(chosen, "train")
    ours, plain = (sums.errors(features, "train", SPLITS) for features in (chosen, []))
    keep_table(spark.createDataFrame([(s, ours[s], plain[s]) for s in SPLITS],
                                     "split string, rmse double, train_mean_rmse double"), "logerror_prediction_errors")
    guess = model.predict() if model else F.lit(0.0)
    return homes.select("id", "parcelid", "split", "logerror", guess.alias("predicted_logerror"))


def logerror_model_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every subset of the model's features, fitted on train and compared on validate; the best one
    and the empty one are judged on test.  All fits come from the same cross-products."""
    _, sums = _modelled_homes(spark, tables_dir)
    found = []
    for size in range(len(MODEL_FEATURES) + 1):
        for features in combinations(MODEL_FEATURES, size):
            errors = sums.errors(features, "train", SPLITS)
            found.append((",".join(features), size, errors["train"], errors["validate"], errors["test"]))
    judged = [row for row in found if row[3] is not None]
    lowest = min((row[3] for row in judged), default=0.0)
    best = min((row for row in judged if row[3] <= lowest * (1 + TIE)), key=lambda row: (row[1], row[0]), default=None)
    rows = [(features, size, train, validate, (features, size) == (best or ())[:2],
             test if not size or (features, size) == (best or ())[:2] else None)
            for features, size, train, validate, test in found]
    return spark.createDataFrame(rows, "features string, size int, train_rmse double, validate_rmse double, "
                                       "chosen boolean, test_rmse double")


def amenity_joint_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How garage, pool, hot tub, fireplace and county each shift log error while the others are held
    fixed: least squares with one indicator for each county but the first."""
    df = materialize(prepared_features(spark, tables_dir).where(col("fips").isNotNull() & col("logerror").isNotNull())
                     .select("logerror", "fips", *AMENITIES))
    counties = sorted(r.fips for r in df.select("fips").distinct().collect())[1:]
    named = {f"fips_{int(c)}": (col("fips") == c).cast("int") for c in counties}
    terms = [*AMENITIES, *named]
    sums = cross_products(df.withColumns(named) if named else df, terms, "logerror")
    model = sums.fit()
    free = int(sums.products[""][0, 0]) - len(terms) - 1 if model else 0
    fitted = [(model.intercept, model.std_errors[0]), *zip(model.coefficients, model.std_errors[1:])] if free > 0 else \
        [(None, None)] * (len(terms) + 1)
    rows = [(name, effect, error, effect / error if error else None, free)
            for name, (effect, error) in zip(["intercept", *terms], fitted)]
    table = spark.createDataFrame(rows, "term string, effect double, std_error double, t double, free int")
    judged = table.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("free"))).drop("free")
    return judged.withColumn("reject", F.coalesce(F.col("p_value") < ALPHA, F.lit(False)))


def nearby_sales_logerror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sold home's log error beside the mean of its ten nearest sold homes, whatever zip or county
    they lie in."""
    sold = materialize(latest_transactions(spark, tables_dir).select("parcelid", "logerror", "longitude", "latitude"))
    near = nearest_rows(sold, sold, NEIGHBOURS + 1, "longitude", "latitude", "parcelid", "logerror")
    others = near.withColumn("near", F.slice(F.filter("nearest", lambda n: n["id"] != F.col("parcelid")), 1, NEIGHBOURS))
    errors = F.filter(F.col("near.value"), lambda v: v.isNotNull())
    total = F.aggregate(errors, F.lit(0.0), lambda a, v: a + v)
    return others.select("parcelid", "logerror", F.size("near").alias("neighbours"),
                         F.array_max("near.distance").alias("radius"),
                         F.try_divide(total, F.size(errors)).alias("neighbour_logerror"))


def region_codes_from_nearest(spark: SparkSession, tables_dir: str, filled_table: str | None = None) -> DataFrame:
    """Missing zip and city codes of properties, taken from the nearest property that has one.  A copy
    of all properties with these codes filled in is written to the new folder ``filled_table`` (by
    default one under the storage root)."""
    homes = properties(spark, tables_dir)
    places = materialize(homes.select("id", "parcelid", "longitude", "latitude", "regionidzip", "regionidcity"))
    parts = []
    for feature in ("regionidzip", "regionidcity"):
        gaps = places.where(col(feature).isNull()).select("id", "parcelid", "longitude", "latitude")
        found = nearest_rows(gaps, places.where(col(feature).isNotNull()), 1, "longitude", "latitude", "id", feature)
        donor = F.get("nearest", F.lit(0))
        parts.append(found.select("id", "parcelid", F.lit(feature).alias("feature"), donor["value"].alias("value"),
                                  donor["id"].alias("donor_id"), donor["distance"].alias("distance")))
    filled = materialize(parts[0].unionByName(parts[1]))
    codes = filled.groupBy("id").agg(*[F.max(F.when(F.col("feature") == f, F.col("value"))).alias(f"_{f}")
                                       for f in ("regionidzip", "regionidcity")])
    whole = homes.join(codes, "id", "left").select(
        *[F.coalesce(col(c), col(f"_{c}")).alias(c) if c in ("regionidzip", "regionidcity") else col(c)
          for c in homes.columns])
    whole.write.mode("errorifexists").parquet(filled_table or run_folder(spark, "properties_with_regions"))
    return filled


def zip_earlier_logerror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sale with the number and mean log error of earlier sales in its zip, so that a model can
    use local bias without seeing the future.  Sales are summed up by zip and day before the running
    totals, so no zip's sales are sorted."""
    homes = properties(spark, tables_dir).where(
        col("latitude").isNotNull() & col("longitude").isNotNull() & col("regionidzip").isNotNull()).groupBy(
        "parcelid").agg(F.min("regionidzip").cast("bigint").alias("regionidzip"))
    sales = transactions(spark, tables_dir).where(col("logerror").isNotNull()).dropDuplicates(["id"])
    placed = materialize(skew_join(sales, homes, "parcelid"))
    daily = placed.where(col("transactiondate").isNotNull()).groupBy("regionidzip", "transactiondate").agg(
        F.count(F.lit(1)).alias("n"), F.sum("logerror").alias("total"))
    before = Window.partitionBy("regionidzip").orderBy("transactiondate").rowsBetween(Window.unboundedPreceding, -1)
    running = daily.select("regionidzip", "transactiondate", F.sum("n").over(before).alias("n"),
                           F.sum("total").over(before).alias("total"))
    return placed.join(broadcast_if_small(running), ["regionidzip", "transactiondate"], "left").select(
        "id", "parcelid", "transactiondate", "logerror", "regionidzip",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("earlier_sales"), (F.col("total") / F.col("n")).alias("earlier_mean"))
