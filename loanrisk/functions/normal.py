"""Standard normal distribution as Catalyst expressions.

Spark SQL has no ``erf`` or normal quantile, so both are built from published
rational approximations:

* the cumulative distribution uses Hart's double-precision algorithm 5666 for
  |x| < 4 (Hart et al., *Computer Approximations*, 1968; as popularised by
  G. West, 2005) and Laplace's continued fraction of the Mills ratio beyond;
* the quantile starts from P. J. Acklam's rational approximation and is refined by
  one Halley step against the cumulative distribution, which brings it to full
  double precision.

Arguments are referenced several times, so pass plain column references (stage a
computed argument in its own projection first).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hart (1968) algorithm 5666: numerator and denominator, highest degree first.
_HART_NUM = (3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
             112.079291497871, 221.213596169931, 220.206867912376)
_HART_DEN = (8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
             296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752)

# Acklam's inverse-normal coefficients (a: central numerator, b: central denominator,
# c: tail numerator, d: tail denominator), highest degree first, and the tail split.
_ACKLAM_A = (-3.969683028665376e+01, 2.209460984245205e+02, -2.759285104469687e+02,
             1.383577518672690e+02, -3.066479806614716e+01, 2.506628277459239e+00)
_ACKLAM_B = (-5.447609879822406e+01, 1.615858368580409e+02, -1.556989798598866e+02,
             6.680131188771972e+01, -1.328068155288572e+01, 1.0)
_ACKLAM_C = (-7.784894002430293e-03, -3.223964580411365e-01, -2.400758277161838e+00,
             -2.549671254911057e+00, 4.374664141464968e+00, 2.938163982698783e+00)
_ACKLAM_D = (7.784695709041462e-03, 3.224671290700398e-01, 2.445134137142996e+00,
             3.754408661907416e+00, 1.0)
_ACKLAM_LOW = 0.02425

SQRT_2PI = math.sqrt(2.0 * math.pi)


def _horner(x: Column, coeffs) -> Column:
    acc = F.lit(coeffs[0])
    for c in coeffs[1:]:
        acc = acc * x + F.lit(c)
    return acc


def norm_cdf(x: Column) -> Column:
    """Phi(x), the standard normal cumulative distribution."""
    ax = F.abs(x)
    e = F.exp(-ax * ax / 2.0)
    near = e * _horner(ax, _HART_NUM) / _horner(ax, _HART_DEN)
    # Far tail: Laplace's continued fraction for the Mills ratio, 24 terms deep.
    cf = ax
    for k in range(24, 0, -1):
        cf = ax + F.lit(float(k)) / cf
    far = e / cf / SQRT_2PI
    tail = F.when(ax > 38.5, F.lit(0.0)).when(ax < 4.0, near).otherwise(far)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, 1.0 - tail).otherwise(tail)


def _norm_ppf_initial(p: Column) -> Column:
    q = p - 0.5
    r = q * q
    central = q * _horner(r, _ACKLAM_A) / _horner(r, _ACKLAM_B)
    ql = F.sqrt(-2.0 * F.log(p))
    lower = _horner(ql, _ACKLAM_C) / _horner(ql, _ACKLAM_D)
    qu = F.sqrt(-2.0 * F.log(1.0 - p))
    upper = -_horner(qu, _ACKLAM_C) / _horner(qu, _ACKLAM_D)
    return (F.when((p <= 0) | (p >= 1) | p.isNull(), F.lit(None).cast("double"))
            .when(p < _ACKLAM_LOW, lower)
            .when(p > 1 - _ACKLAM_LOW, upper)
            .otherwise(central))


def with_norm_ppf(df: DataFrame, p_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = Phi^-1(p) for p in (0, 1) (null outside), in staged projections."""
    x0, err = f"_{out_col}_x0", f"_{out_col}_u"
    staged = df.withColumn(x0, _norm_ppf_initial(F.col(p_col)))
    staged = staged.withColumn(
        err, (norm_cdf(F.col(x0)) - F.col(p_col)) * SQRT_2PI * F.exp(F.col(x0) * F.col(x0) / 2.0))
    return staged.withColumn(
        out_col, F.col(x0) - F.col(err) / (1.0 + F.col(x0) * F.col(err) / 2.0)).drop(x0, err)


def norm_ppf_scalar(p: float) -> float:
    """Phi^-1 of a constant, for literals such as the 99.9% confidence quantile."""
    from statistics import NormalDist
    return NormalDist().inv_cdf(p)


def norm_cdf_scalar(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))
