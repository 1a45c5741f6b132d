import datetime

import pytest
from pyspark.sql import functions as F

from strata.operators.columns import dedupe_columns, drop_columns, drop_by_pattern, normalize_names
from strata.operators.relational import (append_rows, head, latest_per_key, left_join_lookups, skew_join,
                                         sort_rows)

D = datetime.date


def test_latest_per_key_null_date_wins_and_copies_collapse(spark):
    rows = [(1, 10, 0.1, D(2017, 1, 1)), (2, 10, 0.2, None), (3, 11, 0.3, D(2017, 5, 1)),
            (3, 11, 0.3, D(2017, 5, 1)), (4, 11, 0.4, D(2017, 2, 1)), (5, 12, 0.5, D(2017, 3, 3)),
            (6, 12, 0.6, D(2017, 3, 3))]
    df = spark.createDataFrame(rows, "id long, parcelid long, logerror double, transactiondate date")
    out = {r.parcelid: r for r in latest_per_key(df, ["parcelid"], "transactiondate").collect()}
    assert out[10].id == 2 and out[10].transactiondate is None
    assert out[11].id == 3
    assert out[12].id in (5, 6) and out[12].logerror == {5: 0.5, 6: 0.6}[out[12].id]
    assert latest_per_key(df, ["parcelid"], "transactiondate").count() == 3


def test_skew_join_equals_plain_join(spark):
    left = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(300)] + [(None, -1)], "k long, v long")
    right = spark.createDataFrame([(k, f"r{k}") for k in range(0, 300, 2)], "k long, name string")
    for how in ("inner", "left"):
        got = skew_join(left, right, "k", how, min_share=0.1)
        want = left.join(right, "k", how)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_lookup_join_keeps_unmatched_rows(spark):
    df = spark.createDataFrame([(1, 10), (2, 99), (3, None)], "id long, t long")
    lk = spark.createDataFrame([(10, "ten")], "t long, desc string")
    out = {r.id: r.desc for r in left_join_lookups(df, [(lk, "t", "desc")]).collect()}
    assert out == {1: "ten", 2: None, 3: None}


def test_head_ranks_in_order(spark):
    df = spark.createDataFrame([(i, None if i == 2 else D(2017, 1, 10 - i)) for i in range(6)],
                               "id long, d date")
    out = head(df, [F.col("d").asc_nulls_last(), F.col("id")], n=5).collect()
    assert [r["rank"] for r in out] == [1, 2, 3, 4, 5]
    assert [r.id for r in out] == [5, 4, 3, 1, 0]


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("x", "x", "y")
    assert dedupe_columns(df).columns == ["x", "y"]
    assert dedupe_columns(df).first() == (1, 3)
    dotted = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Sepal.Length", "Petal.Width")
    assert normalize_names(dotted).columns == ["sepal_length", "petal_width"]
    clash = spark.createDataFrame([(1, 2)], "a int, b int").toDF("A.b", "a_B")
    with pytest.raises(ValueError):
        normalize_names(clash)
    with pytest.raises(ValueError):
        drop_columns(dotted, ["nope"])
    wide = spark.createDataFrame([(1, 2, 3, 4)], "id int, parcelid int, storytypeid int, z int")
    assert drop_by_pattern(wide, ["typeid"], ["id", "parcelid"]).columns == ["z"]
    assert sort_rows(spark.createDataFrame([(2,), (None,), (1,)], "v int"), ["v"]).collect()[-1].v is None
    assert append_rows(wide.select("id"), wide.select("z")).count() == 2
