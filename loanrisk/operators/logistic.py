"""Ridge-penalised logistic regression fitted by distributed Newton steps.

Objective per fit: summed (optionally class-weighted) log-loss of a 0/1 label
plus ``||w||^2 / (2 C)``; the intercept is not penalised.

Weight-of-evidence features take few distinct values, so the rows are first
compressed to one row per distinct feature vector (per fold) with positive and
negative weights; the compressed table is checkpointed and every Newton
iteration is one aggregation over it, grouped by fit.  Many fits (a grid of C
values times cross-validation folds) run together in the same passes.  Only
gradients and p x p Hessians reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .partial_sums import logistic_newton_grid

INTERCEPT = "_intercept"


@dataclass
class LogisticFit:
    terms: list          # ["_intercept", *features]
    coefficients: dict   # fit id -> np.ndarray aligned with terms
    iterations: int
    converged: bool


def compress(df: DataFrame, features, label: str, group_cols=(), weight: str | None = None) -> DataFrame:
    """One row per (group, distinct feature vector): summed weights of positives and negatives."""
    w = F.col(weight) if weight else F.lit(1.0)
    return df.groupBy(*group_cols, *features).agg(
        F.sum(F.when(F.col(label) == 1, w).otherwise(0.0)).alias("_pos"),
        F.sum(F.when(F.col(label) == 1, 0.0).otherwise(w)).alias("_neg"))


def _linear(beta: Column, features) -> Column:
    z = F.element_at(beta, 1)
    for k, f in enumerate(features, start=2):
        z = z + F.element_at(beta, k) * F.col(f)
    return z


def fit_many(compressed: DataFrame, features, fits: dict, fit_col: str = "_fit", max_iter: int = 100,
             tol: float = 1e-10) -> LogisticFit:
    """Fit one model per fit id.

    ``compressed`` holds ``fit_col`` (which fit a row belongs to), the feature
    columns, ``_pos`` and ``_neg``; ``fits`` maps fit id -> C.  The compressed rows
    are checkpointed and kept in memory; each Newton iteration of all fits is one
    pass of per-partition NumPy sums.
    """
    data = materialize(compressed.select(fit_col, *features, "_pos", "_neg"), keep_in_memory=True)
    info: dict = {}
    coef = logistic_newton_grid(data, list(features), None, {i: (c, None) for i, c in fits.items()},
                                fit_col=fit_col, weights=("_pos", "_neg"), max_iter=max_iter, tol=tol, info=info)
    return LogisticFit(terms=[INTERCEPT, *features], coefficients=coef, iterations=info["iterations"],
                       converged=info["converged"])


def fit_single(df: DataFrame, features, label: str, c: float = 1.0, weight: str | None = None, **kw) -> LogisticFit:
    comp = compress(df, features, label, weight=weight).withColumn("_fit", F.lit(0))
    return fit_many(comp, features, {0: c}, **kw)


def coefficient_rows(fit: LogisticFit, fit_id=0) -> list[tuple]:
    return [(t, float(b)) for t, b in zip(fit.terms, fit.coefficients[fit_id])]


def score_column(coefs, features) -> Column:
    """Linear predictor (log-odds of the positive label) from a coefficient vector."""
    z = F.lit(float(coefs[0]))
    for b, f in zip(coefs[1:], features):
        z = z + F.lit(float(b)) * F.col(f)
    return z


def wald_statistics(df: DataFrame, features, coefs, drop_constant: bool = True):
    """Standard errors, z statistics and two-sided p-values of fixed coefficients.

    Information I = sum x x' p (1 - p) with the intercept included, from one
    aggregation; the inverse is a pseudo-inverse when I is singular.  Features
    constant over all rows are dropped first and get null statistics.
    """
    stats = df.agg(*[F.struct(F.min(f).alias("lo"), F.max(f).alias("hi")).alias(f"r{k}")
                     for k, f in enumerate(features)]).first()
    keep = [k for k, f in enumerate(features)
            if not drop_constant or (stats[f"r{k}"]["lo"] is not None and stats[f"r{k}"]["lo"] != stats[f"r{k}"]["hi"])]
    used = [features[k] for k in keep]
    beta = [float(coefs[0])] + [float(coefs[k + 1]) for k in keep]
    z = score_column(beta, used)
    x = [F.lit(1.0)] + [F.col(f) for f in used]
    q = len(x)
    pr = df.withColumn("_p", 1.0 / (1.0 + F.exp(-z))).withColumn("_w", F.col("_p") * (1.0 - F.col("_p")))
    row = pr.agg(*[F.sum(F.col("_w") * x[a] * x[b]).alias(f"i{a}_{b}") for a in range(q) for b in range(a, q)]).first()
    info = np.zeros((q, q))
    for a in range(q):
        for b in range(a, q):
            info[a, b] = info[b, a] = float(row[f"i{a}_{b}"] or 0.0)
    if np.linalg.matrix_rank(info) < q:
        cov = np.linalg.pinv(info)
    else:
        cov = np.linalg.inv(info)
    se_used = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    out = {INTERCEPT: (float(coefs[0]), float(se_used[0]))}
    for pos, k in enumerate(keep, start=1):
        out[features[k]] = (float(coefs[k + 1]), float(se_used[pos]))
    result = []
    for t, c in [(INTERCEPT, float(coefs[0]))] + [(f, float(coefs[k + 1])) for k, f in enumerate(features)]:
        if t in out:
            se = out[t][1]
            zs = c / se if se > 0 else None
            pv = math.erfc(abs(zs) / math.sqrt(2.0)) if zs is not None else None
            result.append((t, c, se, zs, pv))
        else:
            result.append((t, c, None, None, None))
    return result
