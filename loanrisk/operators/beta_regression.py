"""Maximum-likelihood beta regression with a logit mean link and one precision.

For y in (0, 1) with mean mu = logistic(x b) and precision phi, the log-likelihood
of a row is

    lgamma(phi) - lgamma(mu phi) - lgamma((1 - mu) phi)
        + (mu phi - 1) ln y + ((1 - mu) phi - 1) ln(1 - y).

Fitting uses Fisher scoring with the expected information of Ferrari and
Cribari-Neto (2004) and step halving on the likelihood.  Each iteration is one
distributed pass: every partition turns its rows into partial sums of the score,
the information matrix and the likelihood with NumPy (``mapInPandas``), Spark
adds those sums up per matrix entry, and only (p + 1)^2 numbers reach the driver.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .partial_sums import NotConvergedError

from ..session import materialize

# Executors run this module's functions inside mapInPandas; ship them by value so the
# job does not depend on the package being installed on every worker.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def lgamma(x: np.ndarray) -> np.ndarray:
    """log Gamma(x) for x > 0: shift to x >= 10, then Stirling's series."""
    x = np.asarray(x, dtype=float)
    shift = np.zeros_like(x)
    z = x.copy()
    for _ in range(10):
        small = z < 10.0
        shift = shift + np.where(small, np.log(np.where(small, z, 1.0)), 0.0)
        z = np.where(small, z + 1.0, z)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1.0 / 12 - inv2 * (1.0 / 360 - inv2 * (1.0 / 1260 - inv2 * (1.0 / 1680 - inv2 / 1188))))
    return (z - 0.5) * np.log(z) - z + _HALF_LOG_2PI + series - shift


def digamma(x: np.ndarray) -> np.ndarray:
    """psi(x) for x > 0: recurrence to x >= 10, then the asymptotic series."""
    x = np.asarray(x, dtype=float)
    acc = np.zeros_like(x)
    z = x.copy()
    for _ in range(10):
        small = z < 10.0
        acc = acc - np.where(small, 1.0 / np.where(small, z, 1.0), 0.0)
        z = np.where(small, z + 1.0, z)
    inv2 = 1.0 / (z * z)
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return acc + np.log(z) - 0.5 / z - series


def trigamma(x: np.ndarray) -> np.ndarray:
    """psi'(x) for x > 0: recurrence to x >= 10, then the asymptotic series."""
    x = np.asarray(x, dtype=float)
    acc = np.zeros_like(x)
    z = x.copy()
    for _ in range(10):
        small = z < 10.0
        acc = acc + np.where(small, 1.0 / np.where(small, z * z, 1.0), 0.0)
        z = np.where(small, z + 1.0, z)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv + inv2 / 2 + inv * inv2 * (1.0 / 6 - inv2 * (1.0 / 30 - inv2 * (1.0 / 42 - inv2 / 30)))
    return acc + series


def row_terms(X: np.ndarray, y: np.ndarray, beta: np.ndarray, phi: float):
    """Score, expected information and log-likelihood summed over rows."""
    eta = X @ beta
    mu = np.clip(1.0 / (1.0 + np.exp(-eta)), 1e-6, 1 - 1e-6)
    a, b = mu * phi, (1.0 - mu) * phi
    ystar = np.log(y) - np.log1p(-y)
    mustar = digamma(a) - digamma(b)
    dmu = mu * (1.0 - mu)
    t1, t2 = trigamma(a), trigamma(b)
    p = X.shape[1]
    score = np.empty(p + 1)
    score[:p] = X.T @ (phi * (ystar - mustar) * dmu)
    score[p] = np.sum(mu * (ystar - mustar) + np.log1p(-y) - digamma(b) + digamma(phi))
    w = phi * (t1 + t2) * dmu * dmu
    c = phi * (t1 * mu - t2 * (1.0 - mu))
    d = t1 * mu * mu + t2 * (1.0 - mu) ** 2 - trigamma(np.full_like(mu, phi))
    info = np.empty((p + 1, p + 1))
    info[:p, :p] = phi * (X * w[:, None]).T @ X
    info[:p, p] = info[p, :p] = X.T @ (dmu * c)
    info[p, p] = np.sum(d)
    ll = np.sum(lgamma(np.full_like(mu, phi)) - lgamma(a) - lgamma(b) + (a - 1.0) * np.log(y)
                + (b - 1.0) * np.log1p(-y))
    return score, info, ll


@dataclass
class BetaFit:
    terms: list
    beta: np.ndarray
    phi: float
    loglik: float
    iterations: int
    converged: bool


def _pass(data: DataFrame, cols, label: str, beta: np.ndarray, phi: float):
    p = len(cols)
    size = (p + 1) + (p + 1) ** 2 + 1

    def partial(batches):
        acc = np.zeros(size)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = pdf[cols].to_numpy(dtype=float)
            y = pdf[label].to_numpy(dtype=float)
            s, i, ll = row_terms(X, y, beta, phi)
            acc += np.concatenate([s, i.ravel(), [ll]])
        yield pd.DataFrame({"k": np.arange(size, dtype=np.int32), "v": acc})

    sums = data.mapInPandas(partial, "k int, v double").groupBy("k").agg(F.sum("v").alias("v")).collect()
    vec = np.zeros(size)
    for r in sums:
        vec[r["k"]] = r["v"]
    return vec[:p + 1], vec[p + 1:p + 1 + (p + 1) ** 2].reshape(p + 1, p + 1), vec[-1]


def fit_beta_regression(design: DataFrame, cols, label: str = "y", max_iter: int = 200,
                        tol: float = 1e-9) -> BetaFit:
    """Fit on ``design`` (an intercept column must be among ``cols``); rows are checkpointed once."""
    data = materialize(design.select(*cols, label), keep_in_memory=True)
    stats = data.agg(F.avg(label).alias("m")).first()
    mean = min(max(float(stats["m"]), 0.01), 0.99)
    beta = np.zeros(len(cols))
    beta[0] = math.log(mean / (1.0 - mean))
    phi = 10.0
    score, info, ll = _pass(data, cols, label, beta, phi)
    converged, it = False, 0
    for it in range(1, max_iter + 1):
        try:
            step = np.linalg.solve(info, score)
        except np.linalg.LinAlgError:
            step = np.linalg.lstsq(info, score, rcond=None)[0]
        scale = 1.0
        while True:
            nb, nphi = beta + scale * step[:-1], phi + scale * step[-1]
            if nphi > 0:
                s2, i2, ll2 = _pass(data, cols, label, nb, nphi)
                if ll2 >= ll - 1e-10 * abs(ll) or scale < 1e-6:
                    break
            scale /= 2.0
        change = float(np.max(np.abs(scale * step)))
        beta, phi, score, info, ll = nb, nphi, s2, i2, ll2
        if change < tol:
            converged = True
            break
    if not converged:
        raise NotConvergedError(f"the beta regression did not converge in {max_iter} passes")
    return BetaFit(terms=list(cols), beta=beta, phi=phi, loglik=ll, iterations=it, converged=converged)
