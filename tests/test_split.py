import pytest

from strata.operators.split import feature_target_split, split_sizes, three_way_split


@pytest.mark.parametrize("n,sizes", [(10, (5, 3, 2)), (150, (84, 36, 30)), (200, (112, 48, 40)),
                                     (10000, (5600, 2400, 2000))])
def test_split_sizes(n, sizes):
    assert split_sizes(n) == sizes


def test_split_is_exact_disjoint_and_stable(spark):
    df = spark.range(1000).withColumnRenamed("id", "key")
    a = {r.key: r.split for r in three_way_split(df, ["key"], seed=123).collect()}
    b = {r.key: r.split for r in three_way_split(df.repartition(7).orderBy("key"), ["key"], seed=123).collect()}
    assert a == b
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "validate", "test")}
    assert counts == {"train": 560, "validate": 240, "test": 200}
    c = {r.key: r.split for r in three_way_split(df, ["key"], seed=42).collect()}
    assert c != a


def test_split_with_repeated_rows_keeps_sizes(spark):
    rows = [(i // 2,) for i in range(150)]
    out = three_way_split(spark.createDataFrame(rows, "key long"), ["key"], seed=42)
    sizes = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert sizes == {"train": 84, "validate": 36, "test": 30}


def test_feature_target_parts_rebuild_input(spark):
    df = three_way_split(spark.createDataFrame([(i, float(i), i * 2) for i in range(50)],
                                               "parcelid long, logerror double, f long"), ["parcelid"])
    features, target = feature_target_split(df, "logerror", ["parcelid"])
    assert "logerror" not in features.columns and target.columns == ["parcelid", "split", "logerror"]
    rebuilt = features.join(target.drop("split"), "parcelid").select(*df.columns)
    assert rebuilt.exceptAll(df).count() == 0 and df.exceptAll(rebuilt).count() == 0


def test_hash_split_is_stable_and_near_proportions(spark):
    from strata.operators.split import hash_split

    df = spark.range(20000).withColumnRenamed("id", "key")
    a = {r.key: r.split for r in hash_split(df, ["key"]).collect()}
    b = {r.key: r.split for r in hash_split(df.repartition(5), ["key"]).collect()}
    assert a == b
    share = {s: sum(1 for v in a.values() if v == s) / 20000 for s in ("train", "validate", "test")}
    assert abs(share["test"] - 0.2) < 0.02 and abs(share["validate"] - 0.24) < 0.02


@pytest.mark.parametrize("counted", [50_000, 1])
def test_members_are_the_first_by_hash(spark, monkeypatch, counted):
    import hashlib

    monkeypatch.setattr("strata.operators.split.COUNTED_HASHES", counted)
    monkeypatch.setattr("strata.operators.split.PREFIX_DIGITS", 1)
    got = {r.key: r.split for r in three_way_split(spark.range(500).toDF("key"), ["key"], seed=7).collect()}
    order = sorted(range(500), key=lambda k: hashlib.md5(f"7:{k}".encode()).hexdigest())
    assert [got[k] for k in order] == ["test"] * 100 + ["validate"] * 120 + ["train"] * 280


def test_rows_stay_where_they_are(spark):
    df = three_way_split(spark.range(300).toDF("key"), ["key"])
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("n, copies", [(0, 0), (1, 0), (10, 90), (3, 1000)])
def test_a_key_with_most_rows_keeps_sizes_exact(spark, n, copies):
    df = spark.createDataFrame([(i,) for i in range(n)] + [(0,)] * copies, "key long")
    found = {r.split: r["count"] for r in three_way_split(df, ["key"]).groupBy("split").count().collect()}
    assert [found.get(s, 0) for s in ("train", "validate", "test")] == list(split_sizes(n + copies))
