"""Upper-tail probabilities of the t, F and normal distributions as column expressions.

They call the regularized incomplete beta and complementary error functions of
Apache Commons Math, which ships with Spark, through ``try_reflect``.  The work
stays inside the JVM: no Python function runs per row.  ``try_reflect`` is
non-deterministic to the optimizer, so project these before any aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BETA = ("org.apache.commons.math3.special.Beta", "regularizedBeta")
_ERF = ("org.apache.commons.math3.special.Erf", "erfc")


def _reflect(target: tuple[str, str], *args: Column) -> Column:
    cls, method = target
    return F.call_function("try_reflect", F.lit(cls), F.lit(method),
                           *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b); NULL when any argument is NULL."""
    return _reflect(_BETA, x, a, b)


def erfc(x: Column) -> Column:
    return _reflect(_ERF, x)


def t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom."""
    d = dof.cast("double")
    return F.when(t.isNull() | d.isNull() | (d <= 0), F.lit(None).cast("double")).otherwise(
        regularized_beta(d / (d + t * t), d / 2.0, F.lit(0.5)))


def f_upper_p(f: Column, d1: Column, d2: Column) -> Column:
    """P(F > f) for the F distribution with (d1, d2) degrees of freedom."""
    a = d1.cast("double")
    b = d2.cast("double")
    return F.when(f.isNull() | (a <= 0) | (b <= 0), F.lit(None).cast("double")).otherwise(
        regularized_beta(b / (b + a * f), b / 2.0, a / 2.0))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided normal p-value of |z|, capped at 1; null where z is."""
    return F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(F.abs(z) / F.sqrt(F.lit(2.0)))))
