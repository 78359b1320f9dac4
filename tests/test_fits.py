"""Fitted operators against independent NumPy solutions and brute-force searches."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import beta_regression as BR
from loanrisk.operators import logistic as L
from loanrisk.operators import selection as SEL
from loanrisk.operators.tree_bins import tree_cuts
from loanrisk.plans import models
from loanrisk.plans.common import woe_design


def newton(X, y, w, c=1.0):
    beta = np.zeros(X.shape[1])
    pen = np.eye(X.shape[1]) / c
    pen[0, 0] = 0
    for _ in range(200):
        p = 1 / (1 + np.exp(-X @ beta))
        g = X.T @ (w * (y - p)) - pen @ beta
        h = (X * (w * p * (1 - p))[:, None]).T @ X + pen
        d = np.linalg.solve(h, g)
        beta += d
        if np.abs(d).max() < 1e-13:
            break
    return beta


@pytest.fixture(scope="module")
def design(spark, sf001):
    d, card = woe_design(spark, sf001)
    pdf = d.toPandas()
    X = np.column_stack([np.ones(len(pdf))] + [pdf[f"woe_{n}"].to_numpy() for n in card.names])
    return pdf, X, card


def test_logistic_fit_matches_newton(spark, sf001, design):
    pdf, X, card = design
    got = models.logistic_fit(spark, sf001).collect()
    ref = newton(X, pdf.good_bad.to_numpy(float), np.ones(len(pdf)))
    assert [r.term for r in got] == ["_intercept", *card.names]
    assert np.allclose([r.coefficient for r in got], ref, atol=1e-8)


def test_balanced_logistic_fit_matches_newton(spark, sf001, design):
    pdf, X, _ = design
    y = pdf.good_bad.to_numpy(float)
    n, k1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * k1), n / (2 * (n - k1)))
    got = models.balanced_logistic_fit(spark, sf001).collect()
    assert np.allclose([r.coefficient for r in got], newton(X, y, w), atol=1e-8)


def test_wald_statistics_match_numpy(spark, sf001, design):
    pdf, X, card = design
    beta = np.array([card.intercept] + [f.coefficient for f in card.features])
    keep = [0] + [j for j in range(1, X.shape[1]) if X[:, j].min() != X[:, j].max()]
    Xk = X[:, keep]
    p = 1 / (1 + np.exp(-Xk @ beta[keep]))
    info = (Xk * (p * (1 - p))[:, None]).T @ Xk
    se = np.sqrt(np.diag(np.linalg.pinv(info)))
    got = {r.term: r for r in models.wald_p_values(spark, sf001).collect()}
    names = ["_intercept", *card.names]
    for pos, j in enumerate(keep):
        r = got[names[j]]
        assert r.se == pytest.approx(se[pos], rel=1e-8)
        assert r.p_value == pytest.approx(math.erfc(abs(beta[j] / se[pos]) / math.sqrt(2)), rel=1e-7, abs=1e-300)


def test_out_of_fold_scores_use_other_folds(spark, sf001, design):
    pdf, X, card = design
    got = models.out_of_fold_pd(spark, sf001).toPandas()
    assert got.id.is_unique and len(got) > 0
    merged = got.merge(pdf, on="id")
    Xm = np.column_stack([np.ones(len(merged))] + [merged[f"woe_{n}"].to_numpy() for n in card.names])
    for f in sorted(merged.fold.unique())[:2]:
        train = merged.fold != f
        beta = newton(Xm[train], merged.good_bad[train].to_numpy(float), np.ones(train.sum()))
        p = 1 / (1 + np.exp(-Xm[~train] @ beta))
        assert np.allclose(merged.p_good[~train], p, atol=1e-8)


def test_tune_regularization_choice(spark, sf001):
    rows = models.tune_regularization(spark, sf001).collect()
    assert [r.c for r in rows] == list(models.C_GRID)
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = max(rows, key=lambda r: (r.stability_score, -r.c))
    assert chosen[0].c == best.c
    for r in rows:
        assert r.stability_score == pytest.approx(r.mean_gini - r.std_gini)


def test_tuned_gini_matches_plain_fits(spark, sf001):
    design, feats, _ = models._design(spark, sf001)
    rows = models._fold_rows(spark, sf001, design).toPandas()
    x, good = np.column_stack([np.ones(len(rows)), rows[feats]]), rows["good_bad"].to_numpy(float)
    ginis = []
    for fold in sorted(rows["fold"].unique()):
        held = (rows["fold"] == fold).to_numpy()
        penalty, beta = np.diag([0.0] + [1 / 0.5] * len(feats)), np.zeros(len(feats) + 1)
        for _ in range(50):
            p = 1 / (1 + np.exp(-x[~held] @ beta))
            beta += np.linalg.solve((x[~held] * (p * (1 - p))[:, None]).T @ x[~held] + penalty, x[~held].T @ (good[~held] - p) - penalty @ beta)
        score = (x[held] @ beta).round(12)
        gap = score[good[held] == 1][:, None] - score[good[held] == 0][None]
        ginis.append(2 * ((gap > 0).mean() + (gap == 0).mean() / 2) - 1)
    found = models.tune_regularization(spark, sf001, grid=(0.5,)).first()
    assert found.mean_gini == pytest.approx(np.mean(ginis), abs=1e-6)
    assert found.std_gini == pytest.approx(np.std(ginis), abs=1e-6)


def brute_tree(x, y, max_leaves=8, max_depth=6):
    m = ~np.isnan(x)
    x, y = x[m], y[m]
    n = len(x)
    if n < 60 or len(np.unique(x)) <= 2:
        return []
    ml = max(30, int(np.floor(0.03 * n)))
    leaves, cuts = [(-np.inf, np.inf, 0)], []

    def best(lo, hi, d):
        sel = (x > lo) & (x <= hi)
        xs, ys = x[sel], y[sel]
        nn = len(xs)
        g, b = (ys == 0).sum(), (ys == 1).sum()
        if g == 0 or b == 0 or d >= max_depth or nn < 2 * ml:
            return None
        vals, out = np.unique(xs), None
        for i in range(len(vals) - 1):
            left = xs <= vals[i]
            nl = left.sum()
            nr = nn - nl
            if nl < ml or nr < ml:
                continue
            gl = (ys[left] == 0).sum()
            bl = nl - gl
            sc = g * b / nn - gl * bl / nl - (g - gl) * (b - bl) / nr
            if out is None or sc > out[0]:
                out = (sc, (vals[i] + vals[i + 1]) / 2)
        return out

    while len(leaves) < max_leaves:
        cands = [(bv[0], -lo, k, bv[1]) for k, (lo, hi, d) in enumerate(leaves) if (bv := best(lo, hi, d))]
        if not cands:
            break
        _, _, k, c = max(cands)
        lo, hi, d = leaves[k]
        leaves[k:k + 1] = [(lo, c, d + 1), (c, hi, d + 1)]
        cuts.append(c)
    return sorted(cuts)


def test_tree_cuts_small_edge_cases(spark):
    # 59 rows: no cuts; two distinct values: no cuts; odd rows with nulls and NaN are ignored.
    rows = [(float(i % 5), i % 2) for i in range(59)]
    assert tree_cuts(spark.createDataFrame(rows, "x double, bad int"), ["x"]) == {"x": []}
    rows = [(float(i % 2), i % 3 == 0) for i in range(200)]
    df = spark.createDataFrame([(x, int(b)) for x, b in rows], "x double, bad int")
    assert tree_cuts(df, ["x"]) == {"x": []}
    rng = np.random.default_rng(7)
    xs = rng.integers(0, 40, 400).astype(float)
    ys = (rng.random(400) < 0.1 + 0.02 * xs).astype(int)
    data = [(float(a), int(b)) for a, b in zip(xs, ys)] + [(None, 1), (float("nan"), 0)]
    got = tree_cuts(spark.createDataFrame(data, "x double, bad int"), ["x"])["x"]
    assert np.allclose(got, brute_tree(xs, ys))


def test_vif_uncentred_definition():
    rng = np.random.default_rng(1)
    X = rng.normal(size=(500, 3))
    X[:, 2] = X[:, 0] + 0.01 * rng.normal(size=500)
    kept, vif = SEL.vif_prune(["a", "b", "c"], {"a": 0.3, "b": 0.2, "c": 0.1}, X.T @ X)
    assert kept == {"a": True, "b": True, "c": False}
    for j, name in ((0, "a"), (1, "b")):
        others = X[:, [k for k in (0, 1) if k != j]]
        coef, *_ = np.linalg.lstsq(others, X[:, j], rcond=None)
        resid = X[:, j] - others @ coef
        r2 = 1 - resid @ resid / (X[:, j] @ X[:, j])
        assert vif[name] == pytest.approx(1 / (1 - r2), rel=1e-9)


def test_beta_regression_recovers_parameters(spark):
    rng = np.random.default_rng(3)
    n = 4000
    x = rng.normal(size=n)
    mu = 1 / (1 + np.exp(-(0.4 - 0.8 * x)))
    phi = 6.0
    y = np.clip(rng.beta(mu * phi, (1 - mu) * phi), 1e-4, 1 - 1e-4)
    df = spark.createDataFrame(pd.DataFrame({"one": 1.0, "x": x, "y": y}))
    fit = BR.fit_beta_regression(df, ["one", "x"], "y")
    assert fit.converged
    assert fit.beta == pytest.approx([0.4, -0.8], abs=0.08) and fit.phi == pytest.approx(phi, rel=0.15)
    score, _, ll = BR.row_terms(np.column_stack([np.ones(n), x]), y, fit.beta, fit.phi)
    assert np.abs(score).max() < 1e-5
    h = 1e-6
    for k in range(2):
        b2 = fit.beta.copy()
        b2[k] += h
        assert BR.row_terms(np.column_stack([np.ones(n), x]), y, b2, fit.phi)[2] <= ll + 1e-9


def test_special_functions():
    xs = np.array([1e-3, 0.5, 1.0, 2.5, 9.9, 10.0, 123.4])
    assert np.allclose(BR.lgamma(xs), [math.lgamma(v) for v in xs], rtol=1e-13, atol=1e-13)
    assert BR.digamma(np.array([1.0]))[0] == pytest.approx(-0.5772156649015329, abs=1e-13)
    assert BR.trigamma(np.array([1.0]))[0] == pytest.approx(math.pi ** 2 / 6, abs=1e-12)
