import datetime
import tempfile

import pytest

from pyspark.sql import functions as F

from strata.sources.cache import cached_source, cache_refresh
from strata.sources.files import csv_sink, csv_source
from strata.sources.sql import sql_source
from strata.sources.tables import register_tables


def test_csv_round_trip_keeps_every_value(spark):
    rows = [(1, "Manufactured, Modular, Prefabricated Homes", None, datetime.date(2017, 1, 2),
             datetime.datetime(2017, 3, 4, 5, 6, 7, 123456), 1.5),
            (2, ' 0100', "", None, None, None),
            (3, 'say "hi"\nnext line', "x", datetime.date(2017, 12, 31), None, -0.25)]
    schema = "id long, s string, e string, d date, t timestamp_ntz, v double"
    df = spark.createDataFrame(rows, schema)
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    csv_sink(df, f"{folder}/out")
    back = csv_source(spark, f"{folder}/out", schema=df.schema, from_sink=True)
    assert sorted(back.collect()) == sorted(df.collect())


def test_cache_reads_copy_keyed_by_source_and_query(spark):
    location = tempfile.mkdtemp(prefix="cache-", dir="/tmp")
    calls = []

    def compute(v):
        def run():
            calls.append(v)
            return spark.createDataFrame([(v,)], "v int")
        return run

    assert cached_source(spark, location, "db", "q1", compute(1)).first().v == 1
    assert cached_source(spark, location, "db", "q1", compute(2)).first().v == 1
    assert cached_source(spark, location, "db", "q2", compute(3)).first().v == 3
    assert cache_refresh(spark, location, "db", "q1", compute(4)).first().v == 4
    assert cached_source(spark, location, "db", "q1", compute(5)).first().v == 4
    assert calls == [1, 3, 4]


def test_incomplete_copy_is_not_read(spark):
    location = tempfile.mkdtemp(prefix="cache-", dir="/tmp")
    from strata.sources.cache import cache_key_path
    # A data folder without its commit record, as a crashed save leaves it.
    spark.createDataFrame([(9,)], "v int").write.parquet(f"{cache_key_path(location, 'db', 'q')}/data/v=1-partial")
    assert cached_source(spark, location, "db", "q", lambda: spark.createDataFrame([(1,)], "v int")).first().v == 1


def test_replayed_and_losing_rows_are_not_stored(spark, tmp_path):
    from strata.sources.latest import merge_latest, read_latest

    table = str(tmp_path / "table")
    schema = "k long, day int, v string"

    def merge(*rows):
        merge_latest(table, spark.createDataFrame(rows, schema), ["k"], "day", buckets=4)
        return spark.read.parquet(table).count()

    assert merge((1, 5, "a"), (2, 5, "b"), (2, 5, "b"), (None, 1, "n")) == 3
    assert merge((1, 5, "a"), (2, 5, "b"), (None, 1, "n")) == 3
    assert merge((1, 4, "late"), (2, 6, "won"), (3, None, None)) == 5
    now = read_latest(spark, table, spark.createDataFrame([], schema).schema, ["k"], "day").collect()
    assert sorted(map(tuple, now), key=str) == [(1, 5, "a"), (2, 6, "won"), (3, None, None), (None, 1, "n")]


def test_sql_source_reads_catalog_tables(spark, sf0001):
    register_tables(spark, sf0001, ["species"])
    assert sql_source(spark, "species").count() == 3
    out = sql_source(spark, "SELECT species_id FROM species WHERE species_id > 1")
    assert out.agg(F.min("species_id")).first()[0] == 2


def test_csv_keeps_texts_that_look_like_null(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    df = spark.createDataFrame([(1, "\\N"), (2, None), (3, ""), (4, "\\\\x"), (5, "a\\N")], "k int, v string")
    csv_sink(df, f"{folder}/out")
    back = csv_source(spark, f"{folder}/out", schema=df.schema, from_sink=True)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("buckets", [8, 64, 256])
def test_upserts_equal_the_latest_of_all_rows(spark, sf0001, buckets):
    from strata.operators.relational import latest_per_key
    from strata.sources.latest import merge_latest, read_latest
    from strata.sources.tables import read_table

    sales = read_table(spark, sf0001, "predictions_2017")
    table = tempfile.mkdtemp(prefix="upsert-", dir="/tmp") + "/target"
    for part in range(3):
        merge_latest(table, sales.where(sales["id"] % 3 == part), ["parcelid"], "transactiondate", buckets)
    want = latest_per_key(sales, ["parcelid"], "transactiondate")
    got = read_latest(spark, table, sales.schema, ["parcelid"], "transactiondate").select(*want.columns)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_cached_source_passes_partition_bounds(spark, tmp_path, monkeypatch):
    from strata.sources import cache

    bounds = {"partition_column": "id", "lower_bound": 0, "upper_bound": 100, "num_partitions": 4}
    seen = {}

    def read(session, query, **options):
        seen.update(options)
        return session.range(3)

    monkeypatch.setattr(cache, "sql_source", read)
    assert cache.cached_source(spark, str(tmp_path), "db", "sales", url="jdbc:none", partitioning=bounds).count() == 3
    assert bounds.items() <= seen.items()
