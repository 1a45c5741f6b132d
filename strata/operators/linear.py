"""Ordinary least squares from cross-products that Spark sums up.

One pass takes the means and spreads of all columns, a second the cross-products of the
standardized columns, per split if wanted.  Fits, errors and standard errors of any choice of
features then follow from these few numbers, with no further pass over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col

# Features whose standardized cross-products have an eigenvalue below this determine each other.
SINGULAR = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """Intercept and coefficients; ``std_errors`` belongs to the intercept, then the features."""

    features: tuple[str, ...]
    intercept: float
    coefficients: tuple[float, ...]
    std_errors: tuple[float | None, ...]

    def predict(self) -> Column:
        """The prediction for a row; null if a feature is."""
        return sum((col(f).cast("double") * F.lit(c) for f, c in zip(self.features, self.coefficients)),
                   F.lit(self.intercept))


@dataclass(frozen=True)
class CrossProducts:
    """Row counts and cross-products of 1, the features and the target, per split.  Columns are
    shifted by ``centre`` and divided by ``scale``, which keeps sums of large values exact."""

    features: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray
    products: dict[str, np.ndarray]

    def fit(self, features: Sequence[str] | None = None, split: str = "") -> LinearModel | None:
        """The least-squares fit on the rows of ``split``, or None if it isn't unique."""
        solved = self._solve(self._places(features), split)
        if solved is None:
            return None
        solution, inverse, products = solved
        places = self._places(features)
        slopes = solution[1:] * self.scale[-1] / self.scale[places]
        intercept = self.centre[-1] + solution[0] * self.scale[-1] - slopes @ self.centre[places]
        free = products[0, 0] - len(solution)
        variance = max(0.0, self._squares(places, solution, split)) / free if free > 0 else math.nan
        # Back from standardized columns: the intercept gathers the shifts of all features.
        back = np.diag(np.append(1.0, 1 / self.scale[places]))
        back[0, 1:] = -self.centre[places] / self.scale[places]
        errors = np.sqrt(variance * np.diag(back @ inverse @ back.T)) * self.scale[-1]
        return LinearModel(tuple(self.features[p] for p in places), float(intercept), tuple(map(float, slopes)),
                           tuple(None if math.isnan(e) else float(e) for e in errors))

    def errors(self, features: Sequence[str], fitted_on: str, splits: Sequence[str]) -> dict[str, float | None]:
        """Root mean squared error per split of the fit on ``fitted_on``; None if that isn't unique."""
        places = self._places(features)
        solved = self._solve(places, fitted_on)
        out = {}
        for split in splits:
            rows = self.products[split][0, 0] if split in self.products else 0
            out[split] = None
            if solved is not None and rows:
                squares = max(0.0, self._squares(places, solved[0], split))
                out[split] = float(math.sqrt(squares / rows) * self.scale[-1])
        return out

    def _places(self, features: Sequence[str] | None) -> list[int]:
        return list(range(len(self.features))) if features is None else [self.features.index(f) for f in features]

    def _solve(self, places: list[int], split: str):
        if split not in self.products:
            return None
        chosen = [0, *(p + 1 for p in places)]
        products = self.products[split]
        gram = products[np.ix_(chosen, chosen)]
        # Judged as correlations, so that no feature's spread within the split matters.
        spread = np.sqrt(np.diag(gram))
        if not spread.all():
            return None
        scaled = gram / np.outer(spread, spread)
        if np.linalg.eigvalsh(scaled)[0] < SINGULAR:
            return None
        inverse = np.linalg.inv(scaled) / np.outer(spread, spread)
        solution = inverse @ products[chosen, -1]
        # One correction step removes the rounding error of the inverse.
        return solution + inverse @ (products[chosen, -1] - gram @ solution), inverse, products

    def _squares(self, places: list[int], solution: np.ndarray, split: str) -> float:
        """Sum of squared residuals, in units of the target's scale."""
        weights = np.zeros(len(self.features) + 2)
        weights[[0, *(p + 1 for p in places)]] = -solution
        weights[-1] = 1.0
        return float(weights @ self.products[split] @ weights)


def cross_products(df: DataFrame, features: Sequence[str], target: str, split: str | None = None) -> CrossProducts:
    """Sum up the rows in which no feature and no target is missing, per value of ``split``
    (without it the only split is "")."""
    columns = [*features, target]
    label = F.lit("") if split is None else col(split)
    rows = df.select(label.alias("_split"), *[col(c).cast("double").alias(f"_{i}") for i, c in enumerate(columns)])
    rows = rows.dropna()
    names = [F.col(f"_{i}") for i in range(len(columns))]
    ends = rows.agg(*[f(c) for f in (F.avg, F.stddev_pop) for c in names]).first()
    centre = np.array([v or 0.0 for v in ends[:len(columns)]])
    scale = np.array([v or 1.0 for v in ends[len(columns):]])
    shifted = [F.lit(1.0), *((c - F.lit(float(m))) / F.lit(float(s)) for c, m, s in zip(names, centre, scale))]
    pairs = [(i, j) for i in range(len(shifted)) for j in range(i + 1)]
    sums = rows.groupBy("_split").agg(*[F.sum(shifted[i] * shifted[j]).alias(f"_s{i}_{j}") for i, j in pairs])
    products = {}
    for row in sums.collect():
        matrix = np.empty((len(shifted), len(shifted)))
        for (i, j), value in zip(pairs, row[1:]):
            matrix[i, j] = matrix[j, i] = value
        products[row[0]] = matrix
    return CrossProducts(tuple(features), centre, scale, products)
