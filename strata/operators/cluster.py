"""Euclidean k-means: fitting, labelling, elbow sweeps and fixed-start Lloyd steps.

Rows with equal features are first collapsed into one weighted point.  Starting centroids
come from k-means|| sampling over the whole table: in a few passes, points are drawn with a
chance that grows with their distance from those drawn before, so that no far group or row
is overlooked.  What is nearest to each drawn point is summed up, k-means++ on these sums
gives the start, and Lloyd steps on a bounded sample refine it.  Then exact Lloyd steps run on the whole table until no
centroid moves, so the result is a true local optimum: every row is at its nearest centroid
and every centroid is the mean of its rows.  Between two such passes, steps read only the points
near the borders between clusters, as long as no centroid has moved so far that another point
could change its cluster; these steps are exact too.  Several models (the k's of an elbow sweep, or
seeded restarts) advance together, one Spark job per step for all of them, and only their
centroids come back.  No draw depends on how rows are partitioned.  Clusters are numbered by
ascending centroid, comparing the features in the order given.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.session import materialize

# Passes of the sampling for starts, and points drawn in each.
SAMPLING_ROUNDS = 3
DRAWN_POINTS = 100
# Points, at most about, on which starts are refined before the whole table is read for them.
REFINING_POINTS = 100_000
# Points near borders, at most about, that steps between two passes read: in all, and as a share of the table.
BORDER_POINTS = 1_000_000
BORDER_SHARE = 0.1
# Centroids keep so many significant digits: sums that Spark adds up in another order
# then give the same centroid, and rounding can't keep rows moving to and fro.
CENTROID_DIGITS = 13


def _rounded(value: float) -> float:
    return float(f"{value:.{CENTROID_DIGITS}g}")


def _centroid_table(centroids: Sequence[Sequence[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centroids])


def squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    """Squared Euclidean distance to one centroid: plain arithmetic, compiled by
    whole-stage code generation."""
    return sum(((col(f).cast("double") - F.lit(float(v))) ** 2 for f, v in zip(features, centroid)), F.lit(0.0))


def _argmin(distances: Sequence[Column]) -> Column:
    """0-based index of the smallest distance; the lowest index wins ties."""
    if len(distances) == 1:
        return F.lit(0)
    return (F.array_position(F.array(*distances), F.least(*distances)) - 1).cast("int")


def _complete(features: Sequence[str]) -> Column:
    cond = F.lit(True)
    for f in features:
        cond = cond & col(f).isNotNull()
    return cond


def nearest_centroid(features: Sequence[str], centroids: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centroid (ties to the lowest index); NULL when a feature is
    missing."""
    return F.when(_complete(features),
                  _argmin([squared_distance(features, c) for c in centroids])).cast("int")


@dataclass(frozen=True)
class KMeansResult:
    """Fitted centroids (index = cluster number), the cost (sum of squared distances
    to the assigned centroid) and the number of whole-table Lloyd steps taken."""

    features: tuple
    centroids: tuple
    cost: float | None
    steps: int

    def assign(self, df: DataFrame, output_col: str = "cluster") -> DataFrame:
        return df.withColumn(output_col, nearest_centroid(self.features, self.centroids))

    def relabelled(self) -> KMeansResult:
        order = sorted(range(len(self.centroids)), key=lambda j: tuple(self.centroids[j]))
        return KMeansResult(self.features, tuple(self.centroids[j] for j in order), self.cost, self.steps)


def weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """The distinct points (feature columns as double) of rows where none is missing, each with
    its number of rows ``_w``."""
    points = df.where(_complete(features)).select(*[col(f).cast("double").alias(f) for f in features])
    return materialize(points.groupBy(*[col(f) for f in features]).agg(F.count(F.lit(1)).alias("_w")))


def _multi_step(points: DataFrame, features: Sequence[str], models: list) -> dict:
    """One Lloyd step for several models at once.  For each model m, points go to their nearest
    centroid; per (m, cluster) come back the rows, their squared distance to the centroid,
    the feature means and the farthest point.

    The distance arithmetic runs vectorized in the tasks (``mapInPandas``) and
    only per-batch partial sums are shuffled: the centroids change every step, and
    as SQL expressions they would force a fresh code compilation each time."""
    features = list(features)
    models = [np.array(m, dtype=float) for m in models]

    # Defined here so that it travels to the tasks by value, with no import of this package.
    def partial_sums(batches):
        import pandas as pd

        for pdf in batches:
            x, w = pdf[features].to_numpy(dtype=float), pdf["_w"].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            out = []
            for m, centroids in enumerate(models):
                d = sum((x[:, i, None] - centroids[None, :, i]) ** 2 for i in range(len(features)))
                c, k = d.argmin(axis=1), len(centroids)
                near = d[np.arange(len(x)), c]
                order = near.argsort(kind="stable")
                far = np.zeros(k, dtype=int)
                far[c[order]] = order
                part = {"_m": np.full(k, m, dtype=np.int32), "_c": np.arange(k, dtype=np.int32),
                        "_n": np.bincount(c, w, k).astype(np.int64), "_sse": np.bincount(c, w * near, k),
                        "_far": near[far]}
                for i in range(len(features)):
                    part[f"_s{i}"] = np.bincount(c, w * x[:, i], k)
                    part[f"_p{i}"] = x[far, i]
                out.append(pd.DataFrame(part)[lambda p: p["_n"] > 0])
            yield pd.concat(out, ignore_index=True)

    n = range(len(features))
    schema = "_m int, _c int, _n long, _sse double, _far double, " + ", ".join(f"_s{i} double, _p{i} double" for i in n)
    partial = points.select(*[col(f) for f in features], "_w").mapInPandas(partial_sums, schema)
    rows = partial.groupBy("_m", "_c").agg(
        F.sum("_n").alias("_n"), F.sum("_sse").alias("_sse"),
        F.max(F.struct("_far", *[f"_p{i}" for i in n])).alias("_far"),
        *[(F.sum(f"_s{i}") / F.sum("_n")).alias(f"_a{i}") for i in n]).collect()
    out: dict = {}
    for r in rows:
        out.setdefault(r["_m"], {})[r["_c"]] = r
    return out


def _means(row, features: Sequence[str]) -> tuple:
    return tuple(_rounded(row[f"_a{i}"]) for i in range(len(features)))


def _border_steps(points: DataFrame, features: Sequence[str], models: list, sample: np.ndarray, share: float) -> list:
    """Centroids after further exact Lloyd steps, which read only the ``share`` of points nearest to a border.

    While no centroid is farther than a model's reach from where it is now, a point whose next centroid
    is more than twice the reach farther away than its own stays in its cluster.  Such points are summed
    up once.  A model stops when it is stable, a centroid leaves the reach or a cluster is empty.  If far
    more points than in the ``sample`` are near borders, no step is taken."""
    features, n = list(features), len(features)
    starts = [np.array(m, dtype=float) for m in models]

    # Defined here so that it travels to the tasks by value, with no import of this package.
    def leads(x, centroids):
        """For each point its nearest centroid, the distance to it, and how much farther the next one is."""
        d = sum((x[:, i, None] - centroids[None, :, i]) ** 2 for i in range(n))
        c, at = d.argmin(axis=1), np.arange(len(x))
        near = np.sqrt(d[at, c])
        d[at, c] = np.inf
        return c, near, np.sqrt(d.min(axis=1)) - near

    reach = [float(np.quantile(leads(sample, m)[2], share)) / 2 if len(m) > 1 and len(sample) else 0.0 for m in starts]

    def split(batches):
        import pandas as pd

        for pdf in batches:
            x, w = pdf[features].to_numpy(dtype=float), pdf["_w"].to_numpy(dtype=np.int64)
            out = []
            for m, centroids in enumerate(starts):
                c, near, lead = leads(x, centroids)
                # A little more than twice the reach, since distances are rounded.
                border, k = lead <= 2 * reach[m] + 1e-9 * near, len(centroids)
                inner = c[~border]
                sums = {f: np.bincount(inner, (w * x[:, i])[~border], k) for i, f in enumerate(features)}
                out.append(pdf.loc[border, [*features, "_w"]].assign(_m=m, _c=-1))
                out.append(pd.DataFrame({**sums, "_w": np.bincount(inner, w[~border], k).astype(np.int64), "_m": m,
                                         "_c": np.arange(k)})[lambda p: p["_w"] > 0])
            yield pd.concat(out, ignore_index=True)

    schema = ", ".join(f"`{f}` double" for f in features) + ", _w long, _m int, _c int"
    parts = materialize(points.select(*[col(f) for f in features], "_w").mapInPandas(split, schema))
    border = parts.where(F.col("_c") < 0)
    inner = [np.zeros((len(m), n + 1)) for m in starts]
    for r in parts.where(F.col("_c") >= 0).groupBy("_m", "_c").agg(F.sum("_w"), *[F.sum(col(f)) for f in features]).collect():
        inner[r[0]][r[1]] = r[2:]
    if border.count() > 2 * BORDER_POINTS:
        return models
    near, found = border.orderBy("_m", *[col(f) for f in features]).toArrow().to_pandas(), []
    for m, centroids in enumerate(models):
        own = near[near["_m"] == m]
        x, w = own[features].to_numpy(dtype=float), own["_w"].to_numpy(dtype=float)
        while True:
            c, k = leads(x, np.array(centroids))[0], len(centroids)
            sums = inner[m] + np.stack([np.bincount(c, w * v, k) for v in (np.ones(len(x)), *x.T)], axis=1)
            if not sums[:, 0].all():
                break
            before, centroids = centroids, tuple(tuple(_rounded(v) for v in c) for c in sums[:, 1:] / sums[:, :1])
            if centroids == before or np.sqrt(((np.array(centroids) - starts[m]) ** 2).sum(axis=1)).max() > reach[m]:
                break
        found.append(centroids)
    return found


def lloyd_until_stable(points: DataFrame, features: Sequence[str], starts: Sequence[Sequence[Sequence[float]]],
                       sample: np.ndarray, n: int) -> list[KMeansResult]:
    """Exact Lloyd steps on the weighted ``points`` for each start, all models in one job per
    step.  A model stops once its centroids are the means of their own rows (a local
    optimum).  A cluster that loses all rows starts again at the point farthest from its centroid.
    A ``sample`` of the ``n`` points shows how many lie near the borders."""
    features = tuple(features)
    current = [tuple(tuple(float(v) for v in c) for c in s) for s in starts]
    done: dict[int, KMeansResult] = {}
    for step in itertools.count(1):
        active = [m for m in range(len(current)) if m not in done]
        if not active:
            break
        stats, unstable = _multi_step(points, features, [current[m] for m in active]), []
        for i, m in enumerate(active):
            rows = stats.get(i, {})
            moved = [_means(rows[j], features) if j in rows else None for j in range(len(current[m]))]
            far = sorted((r["_far"] for r in rows.values()), reverse=True)
            for j, spare in zip([j for j, c in enumerate(moved) if c is None], far):
                moved[j] = tuple(spare[1:]) if spare[0] > 0 else None
            moved = tuple(c or before for c, before in zip(moved, current[m]))
            if moved == current[m]:
                done[m] = KMeansResult(features, moved, float(sum(r["_sse"] for r in rows.values())), step)
            # What has moved by no more than rounding needs only another pass.
            if not np.allclose(moved, current[m], rtol=1e-11, atol=0):
                unstable.append(m)
            current[m] = moved
        if unstable:
            share = min(BORDER_SHARE, BORDER_POINTS / (n * len(unstable)))
            for m, found in zip(unstable, _border_steps(points, features, [current[m] for m in unstable], sample, share)):
                current[m] = found
    return [done[m] for m in range(len(current))]


def _drawn(points: DataFrame, features: Sequence[str], chosen: np.ndarray, draw: int) -> np.ndarray:
    """Up to ``DRAWN_POINTS`` further points, drawn without replacement with a chance in proportion
    to rows times squared distance from the nearest point of ``chosen``."""
    features, count = list(features), DRAWN_POINTS

    def lots(batches):
        import pandas as pd

        for pdf in batches:
            x = pdf[features].to_numpy(dtype=float)
            if len(x) == 0:
                continue
            d = np.full(len(x), np.inf)
            for centre in chosen:
                np.minimum(d, ((x - centre) ** 2).sum(axis=1), out=d)
            # A hash of the point and the draw, spread evenly between 0 and 1.
            mixed = pd.util.hash_pandas_object(pdf[features], index=False).to_numpy() ^ np.uint64(draw * 0x9E3779B9 + 1)
            mixed = pd.util.hash_array(mixed)
            unit = ((mixed >> np.uint64(11)) + 0.5) / float(1 << 53)
            far = d > 0
            lot = -np.log(unit[far]) / (d[far] * pdf["_w"].to_numpy(dtype=float)[far])
            yield pdf.loc[far, features].assign(_lot=lot).nsmallest(count, "_lot")

    schema = ", ".join(f"`{f}` double" for f in features) + ", _lot double"
    rows = points.select(*[col(f) for f in features], "_w").mapInPandas(lots, schema).orderBy(
        "_lot", *[col(f) for f in features]).limit(count).collect()
    return np.array([r[:-1] for r in rows], dtype=float).reshape(-1, len(features))


def _sampled(points: DataFrame, features: Sequence[str], seed: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The whole table as a bounded number of weighted means, sampled by k-means||, and the number of
    distinct points."""
    order = F.struct(F.xxhash64(F.lit(seed), *[col(f) for f in features]).alias("h"), *[col(f) for f in features])
    first, n = points.agg(F.min(order), F.count(F.lit(1))).first()
    if first is None:
        return np.empty((0, len(features))), np.empty(0), 0
    chosen = np.array([first[1:]], dtype=float)
    for number in range(SAMPLING_ROUNDS):
        chosen = np.concatenate([chosen, _drawn(points, features, chosen, seed * SAMPLING_ROUNDS + number)])
    sums = _multi_step(points, features, [chosen]).get(0, {})
    return (np.array([_means(r, features) for _, r in sorted(sums.items())]),
            np.array([r["_n"] for _, r in sorted(sums.items())], dtype=float), n)


def _seed_centroids(means: np.ndarray, weights: np.ndarray, k: int, seed: int) -> np.ndarray:
    """k-means++ seeding on weighted means, refined by Lloyd steps on them."""
    rng = np.random.default_rng(seed)
    n = len(means)
    centres = [means[rng.choice(n, p=weights / weights.sum())]]
    d2 = ((means - centres[0]) ** 2).sum(axis=1)
    for _ in range(1, k):
        chance = d2 * weights
        centres.append(means[rng.choice(n, p=chance / chance.sum()) if chance.sum() > 0 else rng.integers(n)])
        d2 = np.minimum(d2, ((means - centres[-1]) ** 2).sum(axis=1))
    return _refined(means, weights, np.array(centres, dtype=float))


def _refined(x: np.ndarray, weights: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Lloyd steps on a few points until none changes its centre; a centre without points stays."""
    labels = None
    while len(x):
        d = sum((x[:, i, None] - centres[None, :, i]) ** 2 for i in range(x.shape[1]))
        before, labels = labels, d.argmin(axis=1)
        if before is not None and np.array_equal(before, labels):
            break
        counts = np.bincount(labels, weights, len(centres))
        sums = np.stack([np.bincount(labels, weights * v, len(centres)) for v in x.T], axis=1)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def fit_many(df: DataFrame, features: Sequence[str], specs: Sequence[tuple[int, int]]) -> list[KMeansResult]:
    """Fit one model per (k, seed) on the rows complete in ``features``."""
    features = tuple(features)
    points = weighted_points(df, features)
    means, weights, n = _sampled(points, features, min((seed for _, seed in specs), default=0))
    if len(means) == 0:
        return [KMeansResult(features, (), None, 0) for _ in specs]
    drawn = F.shiftrightunsigned(F.xxhash64(*[col(f) for f in features]), 11) / float(1 << 53)
    few = np.array(points.where(drawn < REFINING_POINTS / n).select(
        *[col(f) for f in features], "_w").orderBy(*[col(f) for f in features]).toPandas(), dtype=float)
    starts = [_refined(few[:, :-1], few[:, -1], _seed_centroids(means, weights, k, seed)) for k, seed in specs]
    return [r.relabelled() for r in lloyd_until_stable(points, features, starts, few[:, :-1], n)]


def kmeans_fit(df: DataFrame, features: Sequence[str], k: int, seed: int = 0, restarts: int = 1) -> KMeansResult:
    """The lowest-cost of ``restarts`` seeded fits, relabelled by ascending centroid."""
    results = fit_many(df, features, [(k, seed + r) for r in range(restarts)])
    return min(results, key=lambda r: float("inf") if r.cost is None else r.cost)


def kmeans_elbow(df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 0) -> list[tuple[int, float]]:
    """(k, inertia) for each k, each from a converged fit; all k's share each pass."""
    ks = list(ks)
    return [(k, r.cost) for k, r in zip(ks, fit_many(df, features, [(k, seed) for k in ks]))]


def kmeans_fixed_start(df: DataFrame, features: Sequence[str], start: Sequence[Sequence[float]],
                       steps: int) -> tuple[KMeansResult, list]:
    """Exactly ``steps`` Lloyd steps from ``start`` (ties to the lowest cluster, an
    empty cluster keeps its centroid).  Returns the final centroids and, per cluster,
    (cluster, rows, sse): the rows of the last assignment and their sum of squared
    distances to the final centroid."""
    features = tuple(features)
    points = weighted_points(df, features)
    current = assigned = tuple(tuple(float(v) for v in c) for c in start)
    for _ in range(steps):
        stats = _multi_step(points, features, [current]).get(0, {})
        assigned = current
        current = tuple(tuple(stats[j][f"_a{i}"] for i in range(len(features))) if j in stats else c
                        for j, c in enumerate(current))
    staged = points.select(*[col(f) for f in features], "_w", nearest_centroid(features, assigned).alias("_c"))
    final = F.element_at(_centroid_table(current), F.col("_c") + 1)
    sse = sum(((col(f) - final[i]) ** 2 for i, f in enumerate(features)), F.lit(0.0))
    rows = (staged.select("_c", "_w", (F.col("_w") * sse).alias("_sse")).groupBy("_c")
            .agg(F.sum("_w").alias("rows"), F.sum("_sse").alias("sse")).collect())
    found = {r["_c"]: (r["rows"], r["sse"]) for r in rows}
    return (KMeansResult(features, current, None, steps),
            [(j, *found.get(j, (0, 0.0))) for j in range(len(start))])


def silhouettes(df: DataFrame, models: Sequence[KMeansResult]) -> list[tuple[float, list[int]]]:
    """For each fitted model the mean silhouette over all rows, by squared distance, and the rows of
    each cluster.

    The mean squared distance from a row to a cluster is that to the centroid plus the cluster's
    variance, so two passes over the distinct points do for all models and no rows are paired."""
    if not models:
        return []
    features = list(models[0].features)
    points = weighted_points(df, features)
    stats = _multi_step(points, features, [m.centroids for m in models])
    known = []
    for m, model in enumerate(models):
        rows = [stats.get(m, {}).get(j) for j in range(len(model.centroids))]
        known.append((np.array(model.centroids, dtype=float), np.array([r["_n"] if r else 0 for r in rows]),
                      np.array([r["_sse"] / r["_n"] if r else np.inf for r in rows])))

    def sums(batches):
        import pandas as pd

        for pdf in batches:
            x, w = pdf[features].to_numpy(dtype=float), pdf["_w"].to_numpy(dtype=float)
            at = np.arange(len(x))
            for m, (centroids, sizes, variances) in enumerate(known):
                d = sum((x[:, i, None] - centroids[None, :, i]) ** 2 for i in range(len(features)))
                own = d.argmin(axis=1)
                d += variances
                others = sizes[own] - 1
                inside = d[at, own] * sizes[own] / np.maximum(others, 1)
                d[at, own] = np.inf
                outside = d.min(axis=1)
                larger = np.maximum(inside, outside)
                defined = (others > 0) & (larger > 0) & np.isfinite(outside)
                score = np.where(defined, (outside - inside) / np.where(defined, larger, 1), 0.0)
                yield pd.DataFrame({"_m": [m], "_s": [float(score @ w)]})

    total = {r["_m"]: r["_s"] for r in points.mapInPandas(sums, "_m int, _s double").groupBy("_m").agg(
        F.sum("_s").alias("_s")).collect()}
    return [(float(total.get(m, 0.0) / max(1, sizes.sum())), sizes.tolist()) for m, (_, sizes, _) in enumerate(known)]


def cluster_vs_label(df: DataFrame, cluster: str, label: str) -> DataFrame:
    """Rows per (cluster, label) pair that occurs, NULL included as a value."""
    return df.groupBy(col(cluster), col(label)).agg(F.count(F.lit(1)).alias("rows"))
