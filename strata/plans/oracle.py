"""Reference SQL for the jobs whose result the data fully determines.

Each statement is DuckDB SQL over the tables registered as views under their own
names, written next to its job; tests run both and compare.  Jobs whose result
depends on a free choice (ties kept arbitrarily, random splits, k-means starts)
or on distribution functions DuckDB lacks have no statement.
"""

from __future__ import annotations


def reference_sql() -> dict[str, str]:
    from strata.plans import acquire, cleaning, iris, mall, profiling, testing, transactions, valuation
    from strata.plans.property import prepared_sql

    return {
        "property_star_acquire": acquire.JOINED_TRANSACTIONS_SQL,
        "property_csv_export": acquire.JOINED_TRANSACTIONS_SQL,
        "property_cached_acquire": acquire.JOINED_TRANSACTIONS_SQL,
        "property_cache_refresh": acquire.JOINED_TRANSACTIONS_SQL,
        "property_prepare_features": prepared_sql(acquire.JOINED_TRANSACTIONS_SQL),
        "property_column_nulls": profiling.COLUMN_NULLS_SQL,
        "property_row_nulls": profiling.ROW_NULLS_SQL,
        "quantitative_columns": profiling.QUANTITATIVE_SQL,
        "iqr_fences": cleaning.PROPERTY_FENCES_SQL,
        "property_outlier_report": cleaning.PROPERTY_OUTLIERS_SQL,
        "drop_sparse_rows": cleaning.SPARSE_ROWS_SQL,
        "impute_median": cleaning.LOT_SIZE_MEDIAN_SQL,
        "unitcnt_recode": cleaning.UNIT_COUNT_SQL,
        "mall_cached_acquire": mall.ALL_CUSTOMERS_SQL,
        "mall_outlier_report": mall.MALL_OUTLIERS_SQL,
        "mall_remove_outliers": mall.MALL_TRIMMED_SQL,
        "iris_cached_acquire": iris.MEASUREMENTS_WITH_SPECIES_SQL,
        "minmax_scale_table": iris.SCALED_MEASUREMENTS_SQL,
        "logerror_quantiles": transactions.LOGERROR_QUANTILES_SQL,
        "transactions_sorted_head": transactions.EARLIEST_SQL,
        "transactions_quality_report": transactions.QUALITY_SQL,
        "parcel_resale_logerror": transactions.RESALES_SQL,
        "zip_earlier_logerror": valuation.EARLIER_SALES_SQL,
        "county_logerror_summary": testing.COUNTY_SUMMARY_SQL,
        "county_logerror_box_stats": testing.COUNTY_BOX_SQL,
    }
