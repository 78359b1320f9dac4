"""Splits, profiling, classing and distribution operators against pandas and NumPy."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import metrics as M
from loanrisk.operators import profile as P
from loanrisk.operators import splits
from loanrisk.plans import profiling, splitting, validation
from loanrisk.plans.common import labelled_loans, loans, scores
from loanrisk.sources.tables import read_table


def test_splits_are_exact_and_reproducible(spark, sf001):
    s = splitting.stratified_split(spark, sf001).toPandas()
    for bad, grp in s.groupby("bad"):
        assert abs((grp.split == "test").sum() - 0.2 * len(grp)) <= 1
    again = splitting.stratified_split(spark, sf001).toPandas()
    assert s.sort_values("id").reset_index(drop=True).equals(again.sort_values("id").reset_index(drop=True))
    r = splitting.random_split(spark, sf001).toPandas()
    assert (r.split == "test").sum() == math.ceil(0.2 * len(r)) and r.id.is_unique
    f = splitting.stratified_folds(spark, sf001).toPandas()
    for _, grp in f.groupby("bad"):
        sizes = grp.fold.value_counts()
        assert set(sizes.index) <= set(range(5)) and sizes.max() - sizes.min() <= 1


def test_split_ignores_partitioning(spark, sf001):
    df = labelled_loans(spark, sf001).select("id", "bad")
    a = splits.stratified_split(df.repartition(1)).toPandas().sort_values("id").reset_index(drop=True)
    b = splits.stratified_split(df.repartition(7, "bad")).toPandas().sort_values("id").reset_index(drop=True)
    assert a.equals(b)


def test_describe_columns_matches_pandas(spark, sf001):
    cur = loans(spark, sf001)
    got = {r.column_name: r for r in profiling.describe_columns(spark, sf001).collect()}
    pdf = cur.drop("snapshot_at", "received_at").toPandas()
    for c in pdf.columns:
        s = pdf[c].dropna()
        r = got[c]
        assert r["count"] == len(s)
        if pd.api.types.is_numeric_dtype(pdf[c]):
            s = s.astype(float)
            assert r["mean"] == pytest.approx(s.mean(), rel=1e-9)
            assert r["std"] == pytest.approx(s.std(ddof=1), rel=1e-7)
            for q, k in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
                assert r[k] == pytest.approx(s.quantile(q), rel=1e-12)
        else:
            vc = s.value_counts()
            top = min(v for v, n in vc.items() if n == vc.max())
            assert r["n_distinct"] == s.nunique() and r["top"] == top and r["top_freq"] == vc.max()


def test_approx_describe_rank_error(spark, sf001):
    cur = loans(spark, sf001).toPandas()
    for r in profiling.approx_describe(spark, sf001).collect():
        s = np.sort(cur[r.column_name].dropna().astype(float).to_numpy())
        assert r["count"] == len(s) and r["min"] == s[0] and r["max"] == s[-1]
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right")
            assert v in s and lo - 0.01 * len(s) - 1 <= q * len(s) <= hi + 0.01 * len(s) + 1


def test_cardinality_screen_agrees_with_exact(spark, sf01):
    approx = {r.column_name: r for r in profiling.approx_cardinality_screen(spark, sf01).collect()}
    exact = {r.column_name: r for r in profiling.drop_high_cardinality(spark, sf01).collect()}
    assert set(approx) == set(exact)
    for c, r in approx.items():
        assert r.dropped == exact[c].dropped
        assert abs(r.n_distinct_approx - exact[c].n_distinct) <= 0.05 * max(exact[c].n_distinct, 1)


def test_psi_and_histogram_match_numpy(spark, sf01):
    s = scores(spark, sf01).toPandas()
    s = s[(s.pd > 0) & (s.pd < 1)]
    s["score"] = np.round(600 + 20 / np.log(2) * np.log((1 - s.pd) / s.pd))
    got = {r.model: r.psi for r in validation.psi(spark, sf01).collect()}
    hist = validation.score_histogram(spark, sf01).toPandas()
    for m, grp in s.groupby("model"):
        tr, te = grp[grp.split == "train"].score, grp[grp.split == "test"].score
        edges = np.linspace(min(tr.min(), te.min()), max(tr.max(), te.max()), 11)
        a = pd.cut(tr, edges).value_counts(sort=False, normalize=True).clip(lower=1e-4)
        b = pd.cut(te, edges).value_counts(sort=False, normalize=True).clip(lower=1e-4)
        assert got[m] == pytest.approx(float(((b - a) * np.log(b / a)).sum()), rel=1e-9)
        e40 = np.linspace(grp.score.min(), grp.score.max(), 40)
        for split, vals in (("train", tr), ("test", te)):
            dens, _ = np.histogram(vals, bins=e40, density=True)
            mine = hist[(hist.model == m) & (hist.split == split)].sort_values("bin_no").density.to_numpy()
            assert np.allclose(mine, dens, rtol=1e-9)


def test_roc_curve_matches_reference_algorithm(spark, sf01):
    s = scores(spark, sf01).toPandas()
    got = validation.roc_curve(spark, sf01).toPandas()
    for (m, sp), grp in s.groupby(["model", "split"]):
        p_good = 1 - grp.pd.to_numpy()
        pos = (grp.is_bad == 0).to_numpy()
        order = np.argsort(-p_good, kind="mergesort")
        ps, yy = p_good[order], pos[order]
        idx = np.r_[np.where(np.diff(ps))[0], len(ps) - 1]
        tps, fps = np.cumsum(yy)[idx], (idx + 1) - np.cumsum(yy)[idx]
        keep = np.where(np.r_[True, np.logical_or(np.diff(fps, 2), np.diff(tps, 2)), True])[0]
        tpr = np.r_[0, tps[keep] / pos.sum()]
        fpr = np.r_[0, fps[keep] / (~pos).sum()]
        mine = got[(got.model == m) & (got.split == sp)].sort_values("point_no")
        assert list(mine.point_no) == list(range(len(tpr)))
        assert np.allclose(mine.tpr, tpr) and np.allclose(mine.fpr, fpr)


def test_auc_invariant_and_ties(spark):
    df = spark.createDataFrame([(i % 7 / 7.0, int(i % 3 == 0)) for i in range(300)], "s double, is_bad int")
    a = M.auc(df.withColumn("g", F.lit(1)), ["g"], score="s").first().auc
    b = M.auc(df.withColumn("g", F.lit(1)).withColumn("s", F.exp(F.col("s") * 3)), ["g"], score="s").first().auc
    assert a == pytest.approx(b)
    flat = spark.createDataFrame([(0.3, i % 2) for i in range(50)], "s double, is_bad int").withColumn("g", F.lit(1))
    assert M.auc(flat, ["g"], score="s").first().auc == pytest.approx(0.5)
    assert M.ks(flat, ["g"], score="s").first().ks == pytest.approx(0.0)


def test_psi_of_sample_against_itself_is_zero(spark):
    rows = [("m", split, float(v)) for v in range(600, 700) for split in ("train", "test")]
    df = spark.createDataFrame(rows, "model string, split string, score double")
    assert M.psi(df, "model").first().psi == pytest.approx(0.0, abs=1e-12)


def test_feature_diagnostics_correlation_and_p_value(spark, sf001):
    got = {r.feature: r for r in profiling.feature_diagnostics(spark, sf001).collect()}
    pdf = labelled_loans(spark, sf001).toPandas()
    for f in profiling.DIAGNOSTIC_FEATURES:
        d = pdf[[f, "bad"]].dropna().astype(float)
        r = np.corrcoef(d[f], d.bad)[0, 1]
        assert got[f].r == pytest.approx(r, rel=1e-9) and got[f].std_pop == pytest.approx(d[f].std(ddof=0), rel=1e-9)
    # Student t, two-sided: t = 2.0 with 10 degrees of freedom has p = 0.07338803.
    assert P.student_t_two_sided_p(2.0, 10) == pytest.approx(0.0733880347, rel=1e-8)


@pytest.mark.parametrize("buckets,descending", [(1, False), (37, False), (37, True), (None, False)])
def test_cumulative_sums_exact_for_any_bucketing(spark, buckets, descending):
    from loanrisk.operators.cumulative import cumulative_sums
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 2000), "x": rng.integers(0, 500, 2000).astype(float)})
    pdf = pdf.groupby(["g", "x"]).size().rename("w").reset_index()
    got = cumulative_sums(spark.createDataFrame(pdf), ["g"], "x", ["w"], descending=descending, buckets=buckets,
                          index_col="idx").toPandas()
    ref = pdf.sort_values(["g", "x"], ascending=[True, not descending])
    ref["cum_w"] = ref.groupby("g").w.cumsum()
    ref["idx"] = ref.groupby("g").cumcount() + 1
    m = got.merge(ref, on=["g", "x"], suffixes=("", "_ref"))
    assert len(m) == len(pdf) and (m.cum_w == m.cum_w_ref).all() and (m.idx == m.idx_ref).all()


def test_merge_monotonic_small_case():
    from loanrisk.operators.selection import merge_monotonic
    bins = {"ordered": [{"lower": None, "upper": 1.0, "g": 90, "b": 10}, {"lower": 1.0, "upper": 2.0, "g": 50, "b": 10},
                        {"lower": 2.0, "upper": 3.0, "g": 70, "b": 10}, {"lower": 3.0, "upper": 4.0, "g": 0, "b": 0},
                        {"lower": 4.0, "upper": None, "g": 20, "b": 30}],
            "missing": {"g": 5, "b": 5}}
    merged, missing = merge_monotonic(bins)
    w = [x["woe"] for x in merged]
    assert all(b <= a for a, b in zip(w, w[1:]))
    assert [(x["lower"], x["upper"]) for x in merged] == [(None, 1.0), (1.0, 3.0), (4.0, None)]
    assert missing["g"] == 5 and sum(x["g"] + x["b"] for x in merged) == 290


def test_rank_lookup_refuses_unbinned_column(spark):
    from loanrisk.operators import selection as SEL
    df = spark.range(0, 30).selectExpr("cast(id as double) as x", "cast(id % 3 as double) as y")
    old = SEL.MAX_RANK_LEVELS
    SEL.MAX_RANK_LEVELS = 10
    try:
        with pytest.raises(ValueError):
            SEL.average_rank_columns(df, ["x", "y"])
        ranks = SEL.average_rank_columns(df.select("y"), ["y"])
        assert ranks["y"] == {0.0: 5.5, 1.0: 15.5, 2.0: 25.5}
    finally:
        SEL.MAX_RANK_LEVELS = old


def test_stratified_split_takes_the_first_hashes_of_each_class(spark):
    """Ranges of hashes give the same test loans as sorting each class; a loan without id counts but has no place."""
    loans = [(k, int(k % 7 == 0)) for k in range(3000)] + [(None, 1)]
    found = splits.stratified_split(spark.createDataFrame(loans, "id long, bad int").repartition(5))
    expected = set()
    for bad, unplaced in ((0, 0), (1, 1)):
        ids = sorted((int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:15], 16), k) for k, b in loans if b == bad and k is not None)
        expected |= {k for _, k in ids[:math.floor((len(ids) + unplaced) * 0.2 + 0.5) - unplaced]}
    rows = found.collect()
    assert found.columns == ["id", "bad", "split"] and len(rows) == 3000
    assert {r["id"] for r in rows if r["split"] == "test"} == expected
