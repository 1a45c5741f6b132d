"""Property valuation jobs: acquisition, latest sale per parcel, cleaning, splits.

The transactions table is joined to the property records on ``parcelid``, then to
seven small type lookups.  One parcel can hold a large share of all sales, so the
join keeps hot parcels out of a single task, and the latest-sale reduction runs
before the join (an aggregate that combines map-side) so the hot parcel shrinks
to one row before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import col, nan_to_null
from strata.operators.columns import dedupe_columns, drop_by_pattern, drop_columns, filter_equals, filter_in
from strata.operators.features import fill_constant, indicator_flags
from strata.operators.missing import drop_sparse_columns, drop_sparse_rows, fit_mean, fit_mode
from strata.operators.outliers import iqr_fences, remove_outliers_fitted, remove_outliers_sequential
from strata.operators.profile import quantitative_columns
from strata.operators.relational import latest_per_key, left_join_lookups, skew_join
from strata.operators.split import three_way_split
from strata.session import materialize
from strata.sources.tables import read_table

# The seven type lookups of the property records: (table, key column, description column).
LOOKUPS = (
    ("airconditioningtype", "airconditioningtypeid", "airconditioningdesc"),
    ("architecturalstyletype", "architecturalstyletypeid", "architecturalstyledesc"),
    ("buildingclasstype", "buildingclasstypeid", "buildingclassdesc"),
    ("heatingorsystemtype", "heatingorsystemtypeid", "heatingorsystemdesc"),
    ("propertylandusetype", "propertylandusetypeid", "propertylandusedesc"),
    ("storytype", "storytypeid", "storydesc"),
    ("typeconstructiontype", "typeconstructiontypeid", "typeconstructiondesc"),
)

# Home types kept by the cleaning job, and the one kept for hypothesis testing.
HOME_TYPES = ("Single Family Residential", "Mobile Home", "Manufactured, Modular, Prefabricated Homes")
SINGLE_FAMILY = "Single Family Residential"

# Cleaning: size columns trimmed in this order, columns dropped by hand after the
# sparse-column step, and the fill strategy of each imputed column.
TRIM_COLUMNS = ("calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt")
HAND_DROPPED = ("heatingorsystemtypeid", "buildingqualitytypeid", "propertyzoningdesc", "unitcnt",
                "heatingorsystemdesc")
MODE_FILLED = ("calculatedbathnbr", "fullbathcnt", "regionidcity", "regionidzip", "yearbuilt",
               "censustractandblock")

# Feature preparation for testing: redundant columns, amenity counts read as
# "none recorded" when missing, and the 0/1 flags derived from them.
REDUNDANT = ("calculatedbathnbr", "finishedfloor1squarefeet", "finishedsquarefeet12", "regionidcity",
             "landtaxvaluedollarcnt", "taxamount", "rawcensustractandblock")
ZERO_FILLED = ("fireplacecnt", "garagecarcnt", "garagetotalsqft", "hashottuborspa", "poolcnt",
               "threequarterbathnbr", "taxdelinquencyflag")
FLAGS = {"has_garage": "garagecarcnt", "has_pool": "poolcnt", "has_fireplace": "fireplacecnt"}

def star_columns() -> list[str]:
    """Column names of the joined transactions, in order."""
    from strata.plans.sqltext import columns

    pred = [n for n, _ in columns("predictions_2017")]
    props = [n for n, _ in columns("properties_2017") if n not in ("id", "parcelid")]
    return pred + props + [d for _, _, d in LOOKUPS]


def prepared_sql(star_sql: str) -> str:
    """Reference SQL for the prepared features, over the joined transactions."""
    kept = [c for c in star_columns() if c != "parcelid" and "typeid" not in c and c not in REDUNDANT]
    items = []
    for c in kept:
        if c == "taxdelinquencyflag":
            items.append(f"coalesce({c}, '0') AS {c}")
        elif c in ZERO_FILLED:
            items.append(f"coalesce({c}, 0) AS {c}")
        else:
            items.append(c)
    items += [f"CAST(CASE WHEN {src} > 0 THEN 1 ELSE 0 END AS INTEGER) AS {new}" for new, src in FLAGS.items()]
    return (f"WITH star AS ({star_sql})\nSELECT {', '.join(items)}\nFROM star\n"
            f"WHERE propertylandusedesc = '{SINGLE_FAMILY}'")


CLEAN_SEED = 123
EXPLORATION_SEED = 42


def _lookups(spark: SparkSession, tables_dir: str):
    return [(read_table(spark, tables_dir, t), key, desc) for t, key, desc in LOOKUPS]


def property_star(spark: SparkSession, tables_dir: str, latest: bool = False,
                  land_uses: Sequence[str] | None = None) -> DataFrame:
    """Transactions joined to their property record (which must have both
    coordinates) and to the seven type descriptions.  Columns: the transaction's,
    then the property's (its own ``id`` left out), then the descriptions.

    With ``latest`` only each parcel's latest transaction is kept (a missing date
    counts as latest).  With ``land_uses`` only properties of those land-use
    descriptions are kept: their type ids are joined to the properties before the
    transactions are."""
    pred = read_table(spark, tables_dir, "predictions_2017")
    # The coordinate filter goes on the raw columns, so the scan can push it down;
    # NaN becomes NULL afterwards.
    raw = read_table(spark, tables_dir, "properties_2017", clean_nan=False).drop("id")
    keep = (col("latitude").isNotNull() & ~F.isnan("latitude")
            & col("longitude").isNotNull() & ~F.isnan("longitude"))
    if land_uses is not None:
        kept = filter_in(read_table(spark, tables_dir, "propertylandusetype"), "propertylandusedesc", land_uses)
        raw = raw.join(kept.select("propertylandusetypeid"), "propertylandusetypeid", "left_semi").select(*raw.columns)
    props = nan_to_null(raw.where(keep))
    if latest:
        # Every transaction of a parcel shares its property row, so reducing first
        # gives the same rows as reducing after the join, on far fewer rows.
        joined = latest_per_key(pred, ["parcelid"], "transactiondate").join(props, "parcelid")
    else:
        joined = skew_join(pred, props, "parcelid")
    joined = left_join_lookups(joined, _lookups(spark, tables_dir))
    order = pred.columns + [c for c in props.columns if c != "parcelid"] + [d for _, _, d in LOOKUPS]
    return joined.select(*[col(c) for c in order])


def star_acquire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All joined transactions (repeats kept)."""
    return property_star(spark, tables_dir)


def latest_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest joined transaction of each parcel, with unique column names."""
    return dedupe_columns(property_star(spark, tables_dir, latest=True))


def home_type_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning steps 1-2: keep three home types, then trim the size columns one
    after another with fences refitted on the survivors."""
    latest = dedupe_columns(property_star(spark, tables_dir, latest=True, land_uses=HOME_TYPES))
    df = materialize(filter_in(latest, "propertylandusedesc", HOME_TYPES))
    return remove_outliers_sequential(df, TRIM_COLUMNS, k=1.5)


def sparse_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning steps 1-4: also drop sparse columns and rows (50% each, the row
    threshold from the surviving columns) and the hand-picked columns."""
    df = home_type_trimmed(spark, tables_dir)
    df = drop_sparse_rows(drop_sparse_columns(df, 0.5), 0.5)
    return drop_columns(df, [c for c in HAND_DROPPED if c in df.columns], strict=False)


def clean_impute_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned latest transactions labelled train / validate / test (seed 123), with
    gaps filled from train: modes for codes and counts, means for all other measures."""
    # Saved without the sparse columns; the split labels rows in place, so it needs no copy of its own.
    df = three_way_split(materialize(sparse_removed(spark, tables_dir)), ["parcelid"], seed=CLEAN_SEED)
    train = df.where(col("split") == "train")
    modes = fit_mode(train, [c for c in MODE_FILLED if c in df.columns])
    means = fit_mean(train, [c for c, kind in df.dtypes if kind == "double" and c not in MODE_FILLED])
    return means.transform(modes.transform(df))


def prepared_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-family transactions ready for testing: id-like and redundant columns
    dropped (the transaction id stays as row key), amenity gaps read as 0, and
    garage, pool and fireplace flags added.  Repeated transactions stay."""
    df = filter_equals(property_star(spark, tables_dir, land_uses=[SINGLE_FAMILY]), "propertylandusedesc",
                       SINGLE_FAMILY)
    df = drop_by_pattern(df, contains=["typeid"], exact=["parcelid"])
    df = drop_columns(df, REDUNDANT)
    df = fill_constant(df, ZERO_FILLED, 0)
    return indicator_flags(df, FLAGS)


def exploration_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature columns of the prepared rows, split (seed 42), then rows
    outside interquartile fences fitted on the untrimmed train split removed from
    every split."""
    df = drop_sparse_columns(materialize(prepared_features(spark, tables_dir)), 1.0)
    df = materialize(three_way_split(df, ["id"], seed=EXPLORATION_SEED))
    quantitative = [r.feature for r in quantitative_columns(df.drop("split"), exclude=["id"]).collect()]
    quantitative = [c for c in df.columns if c in set(quantitative)]
    fences = iqr_fences(df.where(col("split") == "train"), quantitative, k=1.5)
    return remove_outliers_fitted(df, fences)


def transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "predictions_2017")


def properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "properties_2017")


def with_zip_and_logerror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined transactions that have both a zip region and a log error."""
    return property_star(spark, tables_dir).where(col("regionidzip").isNotNull() & col("logerror").isNotNull())

