"""Reproducible train / validate / test splits with exact sizes.

Rows are ordered by an MD5 hash of the seed and the row key, so membership depends only on the
seed and the key values: never on partitioning, row order or the number of executors.  The first
ceil(test_size · n) rows are test, the next ceil(validate_size · (n - test)) validate, the rest
train.  The hashes at which the splits meet are found by counting rows per hash prefix, and every
row is then labelled by comparing its own hash with them: no row moves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import col
from strata.operators.ranking import global_rank
from strata.session import materialize

SPLITS = ("train", "validate", "test")
# Hashes that may be counted one by one, and hex digits by which prefixes grow until then.
COUNTED_HASHES = 50_000
PREFIX_DIGITS = 3


def split_sizes(n: int, test_size: float = 0.2, validate_size: float = 0.3) -> tuple[int, int, int]:
    """(train, validate, test) row counts; exact rational arithmetic for the ceilings."""
    test = math.ceil(Fraction(str(test_size)) * n)
    validate = math.ceil(Fraction(str(validate_size)) * (n - test))
    return n - test - validate, validate, test


def _hash(seed: int, keys: Sequence[str]) -> Column:
    parts = [F.lit(str(seed))] + [F.coalesce(col(k).cast("string"), F.lit("\u0000")) for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def _boundaries(hashes: DataFrame, ranks: Callable[[int], Sequence[int]]) -> list[tuple[str, int]]:
    """For each rank (from 0, given the number of rows) the hash of the row at it in the order of
    ``_h``, and how many rows with that same hash come before it.  Behind the last row the hash
    is "~", which is greater than all."""

    def counts(prefix: str, digits: int) -> list[tuple[str, int]]:
        rows = hashes.where(F.startswith("_h", F.lit(prefix))) if prefix else hashes
        return sorted((r[0], r[1]) for r in rows.groupBy(F.substring("_h", 1, digits)).count().collect())

    first = counts("", PREFIX_DIGITS)
    found = []
    for rank in ranks(sum(n for _, n in first)):
        groups, digits = first, PREFIX_DIGITS
        while True:
            prefix, size = "~", 0
            for prefix, size in groups:
                if rank < size:
                    break
                rank -= size
            else:
                prefix, rank = "~", 0
            if prefix == "~" or digits == 32:
                break
            digits = 32 if size <= COUNTED_HASHES else min(32, digits + PREFIX_DIGITS)
            groups = counts(prefix, digits)
        found.append((prefix, rank))
    return found


def three_way_split(df: DataFrame, keys: Sequence[str], seed: int = 123, test_size: float = 0.2,
                    validate_size: float = 0.3, split_col: str = "split") -> DataFrame:
    """Add ``split_col`` ('train', 'validate' or 'test').  ``keys`` should identify a
    row; rows that share a key (exact copies) are ordered arbitrarily among
    themselves, which leaves the sizes exact."""
    def ends(n: int) -> tuple[int, int]:
        _, validate, test = split_sizes(n, test_size, validate_size)
        return test, test + validate

    h = _hash(seed, list(keys))
    (first, in_test), (second, in_validate) = _boundaries(df.select(h.alias("_h")), ends)
    label = F.when(h < first, F.lit("test")).when(h < second, F.lit("validate")).otherwise(F.lit("train"))
    columns = [col(c) for c in df.columns]
    if not in_test and not in_validate:
        return df.select(*columns, label.alias(split_col))
    # Copies of one key lie across a boundary: only these rows are numbered.
    shared = h.isin([b for b, inside in ((first, in_test), (second, in_validate)) if inside])
    copies = materialize(df.where(shared).select("*", h.alias("_h"), F.md5(F.monotonically_increasing_id().cast("string")).alias("_u")))
    placed = None
    for boundary in sorted({first, second}):
        prefix = F.conv(F.substring("_u", 1, 3), 16, 10).cast("int")
        ranked = global_rank(copies.where(F.col("_h") == boundary), F.col("_u"), [], prefix, 16 ** 3)
        part = ranked.withColumn("_label", F.when((F.lit(boundary) == first) & (F.col("_rank") < in_test), F.lit("test"))
                                 .when((F.lit(boundary) < second) | (F.col("_rank") < in_validate), F.lit("validate"))
                                 .otherwise(F.lit("train")))
        placed = part if placed is None else placed.unionByName(part)
    return df.where(~shared).select(*columns, label.alias(split_col)).unionByName(
        placed.select(*columns, F.col("_label").alias(split_col)))


def hash_split(df: DataFrame, keys: Sequence[str], seed: int = 123, test_size: float = 0.2,
               validate_size: float = 0.3, split_col: str = "split") -> DataFrame:
    """The same seeded assignment without exact sizes: each row's hash, read as a
    fraction of 2^32, is compared with the cut-offs.  A projection only (no count,
    no shuffle), for tables too large to rank; sizes match the proportions up to
    sampling noise."""
    unit = F.conv(F.substring(_hash(seed, list(keys)), 1, 8), 16, 10).cast("double") / float(16 ** 8)
    cut_test = float(test_size)
    cut_validate = cut_test + float(validate_size) * (1.0 - cut_test)
    label = (F.when(unit < cut_test, F.lit("test")).when(unit < cut_validate, F.lit("validate"))
             .otherwise(F.lit("train")))
    return df.withColumn(split_col, label)


def split_views(df: DataFrame, split_col: str = "split") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(train, validate, test) as filtered views of one split-labelled frame."""
    return tuple(df.where(col(split_col) == s) for s in SPLITS)


def feature_target_split(df: DataFrame, target: str, keys: Sequence[str],
                         split_col: str = "split") -> tuple[DataFrame, DataFrame]:
    """(features, target) parts of a split-labelled frame, both keyed by ``keys``.
    Joining them on the keys rebuilds the input."""
    keys = list(keys)
    features = df.select(*[col(c) for c in df.columns if c != target])
    targets = df.select(*[col(k) for k in keys], col(split_col), col(target))
    return features, targets
