"""Hypothesis tests as distributed aggregates over (value, group) columns.

Samples are never gathered: each test reduces to per-group moments (combined
map-side) or, for the rank test, to counts per distinct value.  Missing values
are skipped; undefined statistics are NULL.  p-values come from the JVM-side
distribution tails in ``strata.functions.distributions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.functions.columns import col
from strata.functions.distributions import f_upper_p, normal_two_sided_p, t_two_sided_p
from strata.operators.ranking import ranked_values, values_and_quantiles
from strata.operators.relational import join_null_safe
from strata.session import materialize

ALPHA = 0.05


def group_moments(df: DataFrame, value: str, group: str, extra: dict | None = None) -> DataFrame:
    """Per group: n, mean and sample variance of the non-null values, plus any
    ``extra`` aggregates by name."""
    return (df.where(col(value).isNotNull() & col(group).isNotNull())
            .groupBy(col(group).alias("_g"))
            .agg(F.count(F.lit(1)).alias("n"), F.avg(col(value)).alias("mean"),
                 F.var_samp(col(value)).alias("var"), *[a.alias(n) for n, a in (extra or {}).items()]))


def anova_by(df: DataFrame, value: str, key: str | None, group: str,
             min_group_size: int | None = None) -> DataFrame:
    """One-way ANOVA F test for every ``key`` at once (None for a single test): per key,
    statistic, df1, df2 and p_value.  With ``min_group_size``, groups with fewer
    non-null values are left out of the test."""
    rows = df.where(col(value).isNotNull() & col(group).isNotNull())
    m = rows.groupBy(*[col(k) for k in ([key] if key else [])], col(group).alias("_g")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(col(value)).alias("mean"), F.var_samp(col(value)).alias("var"))
    return _f_test(m.withColumn("within", F.coalesce((F.col("n") - 1) * F.col("var"), F.lit(0.0))), key, min_group_size)


def _f_test(groups: DataFrame, key: str | None, min_group_size: int | None) -> DataFrame:
    """The F test from one row per (key, group): ``n``, ``mean`` and ``within``, the sum of squared
    distances from the mean.

    F = [Σ n_i (m_i - m)² / (k - 1)] / [Σ within_i / (N - k)].  The grand mean m is an aggregate of
    these rows, joined back to them."""
    if min_group_size is not None:
        groups = groups.where(F.col("n") >= min_group_size)
    name = key or "_test"
    m = materialize(groups if key else groups.withColumn(name, F.lit(0)))
    grand = m.groupBy(col(name)).agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_grand"))
    keys = [col(key)] if key else []
    one = join_null_safe(m, grand, [name]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.sum("n").alias("N"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ssb"), F.sum("within").alias("ssw"))
    df1 = F.col("k") - 1
    df2 = F.col("N") - F.col("k")
    stat = F.when((df1 > 0) & (df2 > 0) & (F.col("ssw") > 0), F.try_divide(F.col("ssb") / df1, F.col("ssw") / df2))
    out = one.select(*keys, stat.alias("statistic"), df1.cast("long").alias("df1"), df2.cast("long").alias("df2"))
    return out.withColumn("p_value", f_upper_p(F.col("statistic"), F.col("df1"), F.col("df2")))


def anova_oneway(df: DataFrame, value: str, group: str) -> DataFrame:
    """One-way ANOVA F test: one row (statistic, df1, df2, p_value)."""
    return anova_by(df, value, None, group)


def levene_by(df: DataFrame, value: str, key: str | None, group: str,
              min_group_size: int | None = None) -> DataFrame:
    """Median-centred Levene (Brown-Forsythe) test per ``key``: ANOVA on absolute
    deviations from each group's median.  Groups smaller than ``min_group_size``
    are dropped after their deviations are formed (a group's median depends only
    on its own rows), so the screen needs no extra pass or join.

    Equal values deviate equally, so deviations are taken once per distinct value and
    weighed by its rows."""
    keys = [key] if key else []
    clean = df.where(col(group).isNotNull()).select(*[col(k) for k in keys], col(group).alias("_g"), col(value).alias("_v"))
    values, medians = values_and_quantiles(clean, "_v", [0.5], ["_median"], keys + ["_g"])
    deviation, rows = F.abs(F.col("_x") - F.col("_median")), F.col("_count")
    moments = join_null_safe(values, medians, keys + ["_g"]).groupBy(*[col(k) for k in keys], "_g").agg(
        F.sum(rows).alias("n"), (F.sum(rows * deviation) / F.sum(rows)).alias("mean"),
        F.sum(rows * deviation * deviation).alias("_squares"), (F.min(deviation) < F.max(deviation)).alias("_varies"))
    within = F.when(F.col("_varies"), F.greatest(F.lit(0.0), F.col("_squares") - F.col("n") * F.col("mean") ** 2)).otherwise(0.0)
    return _f_test(moments.withColumn("within", within).drop("_squares", "_varies"), key, min_group_size)


def levene(df: DataFrame, value: str, group: str, min_group_size: int | None = None) -> DataFrame:
    return levene_by(df, value, None, group, min_group_size)


def _two_groups(df: DataFrame, value: str, flag: Column, key: str | None = None) -> DataFrame:
    keys = [col(key)] if key else []
    return df.select(*keys, col(value).cast("double").alias("_x"), flag.alias("_in")).where(
        F.col("_x").isNotNull() & F.col("_in").isNotNull())


def ttest_pooled_by(df: DataFrame, value: str, flag: Column, key: str | None = None) -> DataFrame:
    """Two-sided Student t test with pooled variance, per ``key``; ``flag`` True marks
    group 1, False group 0.  Columns n_1, n_0, mean_1, mean_0, t, df, p_value."""
    keys = [key] if key else []
    d = _two_groups(df, value, flag, key)
    one = d.groupBy(*[col(k) for k in keys]).agg(
        F.count_if(F.col("_in")).alias("n_1"), F.count_if(~F.col("_in")).alias("n_0"),
        F.avg(F.when(F.col("_in"), F.col("_x"))).alias("mean_1"),
        F.avg(F.when(~F.col("_in"), F.col("_x"))).alias("mean_0"),
        F.var_samp(F.when(F.col("_in"), F.col("_x"))).alias("v_1"),
        F.var_samp(F.when(~F.col("_in"), F.col("_x"))).alias("v_0"))
    dof = F.col("n_1") + F.col("n_0") - 2
    s2 = ((F.col("n_1") - 1) * F.col("v_1") + (F.col("n_0") - 1) * F.col("v_0")) / dof
    se = F.sqrt(s2 * (1.0 / F.col("n_1") + 1.0 / F.col("n_0")))
    t = F.when((F.col("n_1") >= 1) & (F.col("n_0") >= 1) & (dof > 0) & (se > 0),
               (F.col("mean_1") - F.col("mean_0")) / se)
    out = one.select(*[col(k) for k in keys], F.col("n_1").cast("long"), F.col("n_0").cast("long"),
                     "mean_1", "mean_0", t.alias("t"), F.when(dof > 0, dof).cast("long").alias("df"))
    return out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))


def ttest_pooled(df: DataFrame, value: str, flag: Column) -> DataFrame:
    """Two-sided pooled t test of group 1 (``flag`` True) against group 0: one row."""
    return ttest_pooled_by(df, value, flag)


def mann_whitney_by(df: DataFrame, value: str, flag: Column, key: str | None = None) -> DataFrame:
    """Two-sided Mann-Whitney U test of group 1 (``flag`` True) against group 0 per
    ``key``, with mid-ranks for ties, tie correction, continuity correction and the
    normal approximation.  Columns n_1, n_0, u, z, p_value.

    Equal values are collapsed to one row with per-group counts before ranking, so
    the ranking moves distinct values only, and ranks are built without sorting a
    whole key in one task."""
    keys = [key] if key else []
    d = _two_groups(df, value, flag, key).groupBy(*[col(k) for k in keys], "_x").agg(
        F.count_if(F.col("_in")).alias("_c1"), F.count(F.lit(1)).alias("_c"))
    ranked = join_null_safe(ranked_values(d, "_x", keys, weight="_c"), d.drop("_c"), keys + ["_x"])
    mid = F.col("_start") + (F.col("_count") + 1) / 2.0
    one = ranked.groupBy(*[col(k) for k in keys]).agg(
        F.sum("_c1").alias("n_1"), (F.sum("_count") - F.sum("_c1")).alias("n_0"),
        F.sum(F.col("_c1") * mid).alias("r_1"),
        F.sum(F.col("_count").cast("double") ** 3 - F.col("_count").cast("double")).alias("ties"))
    n1 = F.coalesce(F.col("n_1"), F.lit(0)).cast("double")
    n0 = F.coalesce(F.col("n_0"), F.lit(0)).cast("double")
    big_n = n1 + n0
    u = F.when((n1 > 0) & (n0 > 0), F.col("r_1") - n1 * (n1 + 1) / 2.0)
    var = n1 * n0 / 12.0 * (big_n + 1 - F.try_divide(F.col("ties"), big_n * (big_n - 1)))
    z = F.when(var > 0, (F.abs(u - n1 * n0 / 2.0) - 0.5) / F.sqrt(var))
    out = one.select(*[col(k) for k in keys], n1.cast("long").alias("n_1"), n0.cast("long").alias("n_0"),
                     u.alias("u"), z.alias("z"))
    return out.withColumn("p_value", normal_two_sided_p(F.col("z")))


def mann_whitney(df: DataFrame, value: str, flag: Column) -> DataFrame:
    """Two-sided Mann-Whitney U test of group 1 (``flag`` True) against group 0: one row."""
    return mann_whitney_by(df, value, flag)


def ttest_one_sample_by_group(df: DataFrame, value: str, group: str, mu: Column | float,
                              only_if: Column | None = None) -> DataFrame:
    """One-sample t test of each group's values against ``mu``: per group n, mean, t,
    df and two-sided p.  t, df and p are NULL when n < 2 or the variance is 0.
    ``only_if`` (a row condition) keeps only groups with at least one such row,
    decided in the same aggregate."""
    extra = {"_keep": F.max(only_if.cast("int"))} if only_if is not None else None
    m = group_moments(df, value, group, extra)
    if only_if is not None:
        m = m.where(F.col("_keep") == 1)
    mu = mu if isinstance(mu, Column) else F.lit(float(mu))
    ok = (F.col("n") >= 2) & (F.col("var") > 0)
    t = F.when(ok, (F.col("mean") - mu) / F.sqrt(F.col("var") / F.col("n")))
    out = m.select(F.col("_g").alias(group), "n", "mean", "var", t.alias("t"),
                   F.when(ok, F.col("n") - 1).cast("long").alias("df"))
    return out.withColumn("p_value", t_two_sided_p(F.col("t"), F.col("df")))


def compare_groups_by(df: DataFrame, value: str, flag: Column, key: str | None = None,
                      alpha: float = ALPHA) -> DataFrame:
    """Choose the two-group test by a variance check, per ``key``: the median-centred
    Levene test first; equal variances (p ≥ alpha) give the pooled t test, else
    Mann-Whitney.  Columns: key, levene_p, equal_variance, test, statistic,
    p_value, reject.  All keys go through each test in the same passes, and the
    choice is a column expression, so there is no loop on the driver.  Where a group
    is too small for the variance check, equal_variance is null."""
    keys = [key] if key else []
    labelled = _two_groups(df, value, flag, key).select(*[col(k) for k in keys], "_x",
                                                        F.col("_in").cast("int").alias("_grp"))
    lev = levene_by(labelled, "_x", key, "_grp").select(*[col(k) for k in keys], F.col("p_value").alias("levene_p"))
    t = ttest_pooled_by(labelled, "_x", F.col("_grp") == 1, key).select(
        *[col(k) for k in keys], F.col("t").alias("_t"), F.col("p_value").alias("_tp"))
    mw = mann_whitney_by(labelled, "_x", F.col("_grp") == 1, key).select(
        *[col(k) for k in keys], F.col("u").alias("_u"), F.col("p_value").alias("_up"))
    if keys:
        both = join_null_safe(join_null_safe(lev, t, keys, "full"), mw, keys, "full")
    else:
        both = _one_row_join(lev, t, mw)
    equal = F.col("levene_p") >= alpha
    p = F.when(equal, F.col("_tp")).otherwise(F.col("_up"))
    return both.select(*[col(k) for k in keys], "levene_p", equal.alias("equal_variance"),
                       F.when(equal, F.lit("t")).otherwise(F.lit("mann_whitney")).alias("test"),
                       F.when(equal, F.col("_t")).otherwise(F.col("_u")).alias("statistic"),
                       p.alias("p_value"), F.coalesce(p < alpha, F.lit(False)).alias("reject"))


def false_discovery(tests: DataFrame, p_value: str = "p_value", adjusted: str = "adjusted_p") -> DataFrame:
    """Add the Benjamini-Hochberg adjustment of the p-values of many tests, one row for each.  Rejecting
    where it lies below a level keeps the expected share of false finds below that level.  Rows
    without a p-value are no tests and get null.

    Equal p-values are one row while they are ranked; the ranks are built in bounded ranges."""
    ranked = ranked_values(tests, p_value)
    raised = ranked.select(F.col(p_value).alias("_p"), F.least(
        F.lit(1.0), F.col("_n") * F.col(p_value) / (F.col("_start") + F.col("_count"))).alias("_raised"))
    # The smallest over all p-values from here on; there are as many rows as distinct p-values.
    onwards = Window.orderBy("_p").rowsBetween(0, Window.unboundedFollowing)
    lowest = raised.select("_p", F.greatest("_p", F.min("_raised").over(onwards)).alias(adjusted))
    return tests.join(lowest, col(p_value) == F.col("_p"), "left").drop("_p")


def _one_row_join(*frames: DataFrame) -> DataFrame:
    """Side by side, frames that each hold exactly one row (ungrouped aggregates)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(f.withColumn("_one", F.lit(1)), "_one")
    return out.drop("_one")


def compare_groups(df: DataFrame, value: str, flag: Column, alpha: float = ALPHA) -> DataFrame:
    """The test choice of ``compare_groups_by`` for a single pair of groups: one row."""
    return compare_groups_by(df, value, flag, None, alpha)
