"""Property tests: results must not depend on partitioning, and re-applying an
idempotent step must change nothing."""

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.features import minmax_scale_splits
from strata.operators.ranking import exact_quantiles
from strata.operators.relational import latest_per_key
from strata.operators.split import three_way_split

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=60)


@SETTINGS
@given(xs=values, parts=st.integers(1, 5))
def test_quantiles_do_not_depend_on_partitioning(spark, xs, parts):
    df = spark.createDataFrame([(i % 3, x) for i, x in enumerate(xs)], "g int, x double").repartition(parts)
    got = {(r.g, r.p): r.value for r in exact_quantiles(df, "x", [0.1, 0.5, 0.9], ["g"]).collect()}
    pdf = pd.DataFrame([(i % 3, x) for i, x in enumerate(xs)], columns=["g", "x"])
    for (g, p), v in got.items():
        assert np.isclose(v, pdf[pdf.g == g].x.quantile(p))


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.integers(0, 9))), min_size=1, max_size=40))
def test_latest_per_key_is_idempotent(spark, rows):
    df = spark.createDataFrame([(i, k, d) for i, (k, d) in enumerate(rows)], "id long, k long, d long")
    once = latest_per_key(df, ["k"], "d")
    twice = latest_per_key(once, ["k"], "d")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == len({k for k, _ in rows})


@SETTINGS
@given(n=st.integers(1, 300), parts=st.integers(1, 6))
def test_split_membership_ignores_partitioning(spark, n, parts):
    df = spark.range(n).withColumnRenamed("id", "key")
    a = sorted(three_way_split(df, ["key"]).collect())
    b = sorted(three_way_split(df.repartition(parts), ["key"]).collect())
    assert a == b


@SETTINGS
@given(xs=st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=2, max_size=40))
def test_train_values_scale_into_unit_interval(spark, xs):
    rows = [(x, "train" if i % 2 == 0 else "test") for i, x in enumerate(xs)]
    out = minmax_scale_splits(spark.createDataFrame(rows, "x double, split string"), ["x"])
    scaled = [r.x_scaled for r in out.where("split = 'train'").collect()]
    assert all(-1e-12 <= v <= 1 + 1e-12 for v in scaled)
