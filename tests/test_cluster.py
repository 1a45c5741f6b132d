import os
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from strata.operators.cluster import (cluster_vs_label, fit_many, kmeans_elbow, kmeans_fit, kmeans_fixed_start,
                                      nearest_centroid, silhouettes)


def _is_local_optimum(points: np.ndarray, centroids: np.ndarray) -> bool:
    d = ((points[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    labels = d.argmin(axis=1)
    for j in range(len(centroids)):
        members = points[labels == j]
        if len(members) and not np.allclose(members.mean(axis=0), centroids[j], rtol=1e-9, atol=1e-9):
            return False
    return True


def test_four_points_two_clusters(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    model = kmeans_fit(df, ["x", "y"], 2, seed=1)
    assert [tuple(c) for c in model.centroids] == [(0.0, 1.0), (10.0, 1.0)]
    assert model.cost == pytest.approx(4.0)
    assert kmeans_elbow(df, ["x", "y"], [2])[0] == (2, pytest.approx(4.0))


def test_blobs_reach_a_local_optimum_and_label_every_row(spark):
    rng = np.random.default_rng(7)
    centres = np.array([[0, 0], [8, 8], [0, 9]], dtype=float)
    pts = np.vstack([c + rng.normal(size=(200, 2)) for c in centres])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)] + [(999, None, 1.0)]
    df = spark.createDataFrame(rows, "id int, x double, y double")
    model = kmeans_fit(df, ["x", "y"], 3, seed=0, restarts=2)
    got = np.array(model.centroids)
    assert _is_local_optimum(pts, got)
    assert list(got[:, 0]) == sorted(got[:, 0])
    labelled = {r.id: r.cluster for r in model.assign(df).collect()}
    assert labelled[999] is None
    assert set(v for k, v in labelled.items() if k != 999) == {0, 1, 2}
    d = ((pts[:, None, :] - got[None]) ** 2).sum(axis=2)
    assert model.cost == pytest.approx(d.min(axis=1).sum(), rel=1e-9)
    counts = cluster_vs_label(model.assign(df), "cluster", "id").count()
    assert counts == len(rows)


def test_fixed_start_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    pts = rng.integers(0, 100, size=(300, 2)).astype(float)
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double")
    start = np.array([[20, 20], [20, 80], [55, 50], [90, 20], [90, 80]], dtype=float)
    c = start.copy()
    for _ in range(10):
        labels = ((pts[:, None, :] - c[None]) ** 2).sum(axis=2).argmin(axis=1)
        prev = c
        c = np.array([pts[labels == j].mean(axis=0) if (labels == j).any() else c[j] for j in range(5)])
    labels = ((pts[:, None, :] - prev[None]) ** 2).sum(axis=2).argmin(axis=1)
    result, per_cluster = kmeans_fixed_start(df, ["a", "b"], start, 10)
    assert np.allclose(np.array(result.centroids), c)
    for j, n, sse in per_cluster:
        assert n == (labels == j).sum()
        assert sse == pytest.approx(((pts[labels == j] - c[j]) ** 2).sum())


def test_nearest_centroid_ties_go_to_lowest(spark):
    df = spark.createDataFrame([(5.0,)], "x double")
    assert df.select(nearest_centroid(["x"], [[0.0], [10.0]]).alias("c")).first().c == 0


def test_large_fit_is_a_local_optimum_whatever_the_partitions(spark):
    from pyspark.sql import functions as F

    from strata.operators.cluster import kmeans_fit

    df = spark.range(150_000).select(
        ((F.xxhash64("id") % 1000) / 1000 + F.col("id") % 5).alias("x"), ((F.xxhash64("id", "id") % 1000) / 700).alias("y"))
    model = kmeans_fit(df, ["x", "y"], 6, seed=1)
    means = model.assign(df).groupBy("cluster").agg(F.avg("x"), F.avg("y")).orderBy("cluster").collect()
    assert [c for m in means for c in m[1:]] == pytest.approx([v for c in model.centroids for v in c], rel=1e-9)
    again = kmeans_fit(df.repartition(13, "y"), ["x", "y"], 6, seed=1)
    assert [v for c in again.centroids for v in c] == pytest.approx([v for c in model.centroids for v in c], rel=1e-9)


def test_one_extreme_row_does_not_merge_groups(spark):
    rng = np.random.default_rng(3)
    groups = [rng.normal(centre, 1, (200, 2)) for centre in ((0, 0), (100, 0), (0, 100), (100, 100))]
    rows = [tuple(map(float, p)) for p in np.concatenate(groups)] + [(1e11, 1e11)]
    model = kmeans_fit(spark.createDataFrame(rows, "x double, y double"), ["x", "y"], 5)
    want = sorted(tuple(g.mean(axis=0)) for g in groups) + [(1e11, 1e11)]
    assert np.allclose(model.centroids, want)


def test_no_cluster_is_empty(spark):
    df = spark.createDataFrame([(float(i % 6),) for i in range(60)], "x double")
    for k in range(2, 7):
        model = kmeans_fit(df, ["x"], k, seed=k)
        assert model.assign(df).select("cluster").distinct().count() == k


def test_silhouettes_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    x = np.concatenate([rng.integers(0, 9, (40, 2)), rng.integers(20, 29, (30, 2)), [[90, 90]]]).astype(float)
    df = spark.createDataFrame([tuple(map(float, p)) for p in x], "x double, y double")
    models = [kmeans_fit(df, ["x", "y"], k) for k in (2, 3, 5)]
    for model, (score, sizes) in zip(models, silhouettes(df, models)):
        apart = ((x[:, None] - x[None]) ** 2).sum(axis=2)
        own = ((x[:, None] - np.array(model.centroids)[None]) ** 2).sum(axis=2).argmin(axis=1)
        assert sizes == np.bincount(own).tolist()
        each = []
        for i, c in enumerate(own):
            a = apart[i, own == c].sum() / max(1, sizes[c] - 1)
            b = min(apart[i, own == o].mean() for o in set(own) - {c})
            each.append((b - a) / max(a, b) if sizes[c] > 1 else 0)
        assert score == pytest.approx(np.mean(each), rel=1e-9)


def test_steps_between_passes_read_only_points_near_borders(spark, monkeypatch):
    monkeypatch.setattr("strata.operators.cluster.REFINING_POINTS", 1_000)
    points = np.random.default_rng(4).random((20_000, 2)) * 1_000
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    model = kmeans_fit(df, ["x", "y"], 7)
    assert _is_local_optimum(points, np.array(model.centroids))
    assert model.steps <= 8


def test_restarts_share_few_passes(spark, monkeypatch):
    monkeypatch.setattr("strata.operators.cluster.REFINING_POINTS", 1_000)
    points = np.random.default_rng(8).random((20_000, 2)) * 1_000
    df = spark.createDataFrame(points.tolist(), "x double, y double")
    models = fit_many(df, ["x", "y"], [(4, seed) for seed in range(3)])
    assert all(_is_local_optimum(points, np.array(m.centroids)) and m.steps <= 8 for m in models)


def test_tasks_need_no_import_of_the_package(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[1])!r})
from strata.operators import cluster
from strata.session import build_session
cluster.REFINING_POINTS = 500
spark = build_session("local[2]", 2)
df = spark.range(5_000).selectExpr("id * 7919 % 5003 / 1.0 AS x", "id * 104729 % 4999 / 1.0 AS y")
assert len(cluster.kmeans_fit(df, ["x", "y"], 5).centroids) == 5
"""
    # Tasks find modules in the folder they start in and on PYTHONPATH: here the package is in neither.
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
