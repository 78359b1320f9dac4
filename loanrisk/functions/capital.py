"""Regulatory capital of a loan under the IRB risk-weight curve.

w = (1 - e^(-50 PD)) / (1 - e^(-50)); R = 0.12 w + 0.24 (1 - w);
b = (0.11852 - 0.05478 ln PD)^2; maturity factor m = (1 + (M - 2.5) b) / (1 - 1.5 b);
K = max(0, LGD * [Phi((Phi^-1(PD) + sqrt(R) Phi^-1(0.999)) / sqrt(1 - R)) - PD] * m);
RWA = 12.5 * K * EAD.

The curve is evaluated as a chain of projections so that each normal-distribution
expression sees a plain column; Catalyst keeps them separate because their results
are referenced more than once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .normal import norm_cdf, norm_ppf_scalar, with_norm_ppf

CONFIDENCE = 0.999
RWA_MULTIPLIER = 12.5


def with_capital(df: DataFrame, pd_col: str = "pd", lgd_col: str = "lgd", ead_col: str | None = "ead",
                 maturity: float = 2.5, k_col: str = "k", rwa_col: str = "rwa",
                 r_col: str = "_r", mf_col: str = "_maturity_factor") -> DataFrame:
    """Add correlation ``r_col``, maturity factor, K and (when ``ead_col``) RWA."""
    pd = F.col(pd_col)
    denom = 1.0 - math.exp(-50.0)
    w = (1.0 - F.exp(-50.0 * pd)) / denom
    b = F.pow(0.11852 - 0.05478 * F.log(pd), 2.0)
    g999 = norm_ppf_scalar(CONFIDENCE)
    out = df.withColumns({
        r_col: 0.12 * w + 0.24 * (1.0 - w),
        mf_col: (1.0 + (maturity - 2.5) * b) / (1.0 - 1.5 * b),
    })
    out = with_norm_ppf(out, pd_col, "_ppf_pd")
    out = out.withColumn("_cap_arg", (F.col("_ppf_pd") + F.sqrt(F.col(r_col)) * g999) / F.sqrt(1.0 - F.col(r_col)))
    out = out.withColumn("_cap_cdf", norm_cdf(F.col("_cap_arg")))
    raw_k = F.col(lgd_col) * (F.col("_cap_cdf") - pd) * F.col(mf_col)
    out = out.withColumn(k_col, F.when(raw_k.isNotNull(), F.greatest(raw_k, F.lit(0.0))))
    if ead_col is not None:
        out = out.withColumn(rwa_col, RWA_MULTIPLIER * F.col(k_col) * F.col(ead_col))
    return out.drop("_ppf_pd", "_cap_arg", "_cap_cdf")


def capital_scalar(pd: float, lgd: float = 1.0, maturity: float = 2.5) -> tuple[float, float, float]:
    """(R, maturity factor, K) of one constant PD, for inputs that are the same for every loan.

    A column that is a literal would let Catalyst inline the staged projections of
    :func:`with_capital` into one another; a constant is evaluated once instead.
    """
    from statistics import NormalDist
    n = NormalDist()
    w = (1.0 - math.exp(-50.0 * pd)) / (1.0 - math.exp(-50.0))
    r = 0.12 * w + 0.24 * (1.0 - w)
    b = (0.11852 - 0.05478 * math.log(pd)) ** 2
    mf = (1.0 + (maturity - 2.5) * b) / (1.0 - 1.5 * b)
    k = max(0.0, lgd * (n.cdf((n.inv_cdf(pd) + math.sqrt(r) * n.inv_cdf(CONFIDENCE)) / math.sqrt(1.0 - r)) - pd) * mf)
    return r, mf, k
