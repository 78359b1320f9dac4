"""Jobs that build matrices, fit models and report on them, against NumPy and pandas."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from loanrisk.plans import  loss, pipelines, scoring, validation
from loanrisk.plans.common import labelled_loans, loans, scores


def _auc(score, bad) -> float:
    score, bad = pd.Series(np.asarray(score)), np.asarray(bad) == 1
    n_bad, n_good = bad.sum(), (~bad).sum()
    return (score.rank()[bad].sum() - n_bad * (n_bad + 1) / 2) / (n_bad * n_good)


def _ks(score, bad) -> float:
    score, bad = np.asarray(score), np.asarray(bad) == 1
    cuts = np.unique(score)
    share = [np.searchsorted(np.sort(score[side]), cuts, side="right") / side.sum() for side in (bad, ~bad)]
    return np.abs(share[0] - share[1]).max()


def test_validation_report_and_gates(spark, sf01):
    test = scores(spark, sf01).where("split = 'test'").toPandas()
    report = validation.pd_validation_report(spark, sf01).toPandas().set_index("model")
    gates = validation.model_gates(spark, sf01).toPandas().set_index(["model", "gate"])
    stability = validation.psi(spark, sf01).toPandas().set_index("model")["psi"]
    recall = validation.operating_threshold(spark, sf01).toPandas().set_index("model")["recall_bad"]
    assert set(report.index) == set(test["model"])
    for model, rows in test.groupby("model"):
        own = report.loc[model]
        auc, ks = _auc(rows["pd"], rows["is_bad"]), _ks(rows["pd"], rows["is_bad"])
        assert (own["n_test"], own["n_bad"]) == (len(rows), rows["is_bad"].sum())
        assert [own["auc"], own["gini"], own["ks"], own["psi"]] == pytest.approx([auc, 2 * auc - 1, ks, stability[model]])
        met = {"auc": auc >= 0.70, "gini": 2 * auc - 1 >= 0.40, "ks": ks >= 0.30, "psi": stability[model] < 0.10,
               "gini_loose": 2 * auc - 1 > 0.30, "ks_loose": ks > 0.20}
        assert own["passed"] == (met["auc"] and met["gini"] and met["ks"] and met["psi"])
        assert {gate: gates.loc[(model, gate), "status"] for gate in met} == {g: "pass" if ok else "fail" for g, ok in met.items()}
        assert gates.loc[(model, "recall"), "value"] == pytest.approx(recall[model])
        assert gates.loc[(model, "recall"), "status"] == (
            "pass" if recall[model] >= 0.75 else "warn" if recall[model] >= 0.60 else "fail")


def test_report_of_a_model_without_bad_loans(spark, tmp_path):
    rows = [(k, "logistic", split, 0.1 * k, 0) for split in ("train", "test") for k in range(1, 6)]
    made_up = spark.createDataFrame([(i, *row[1:]) for i, row in enumerate(rows)], "id long, model string, split string, pd double, is_bad int")
    made_up.withColumns({"scored_at": F.lit("2020-01-01").cast("timestamp"), "fold": F.lit(None).cast("int")}).write.parquet(
        str(tmp_path / "model_scores.parquet"))
    row = validation.pd_validation_report(spark, str(tmp_path)).first()
    assert (row["n_test"], row["n_bad"], row["auc"], row["gini"], row["ks"], row["passed"]) == (5, 0, None, None, None, False)


def test_lgd_model_is_at_the_highest_likelihood(spark, sf001):
    fitted = loss.lgd_model_fit(spark, sf001).toPandas().set_index("term")
    rows = loss.defaulted_loans(loans(spark, sf001)).toPandas()
    columns = {"_intercept": np.ones(len(rows))}
    for name in loss.LGD_NUMERIC:
        x = pd.to_numeric(rows[name].str.strip(" %") if name == "revol_util" else rows[name]).astype(float)
        x = x.fillna(x.median())
        assert fitted.loc[name, ["center", "scale"]].astype(float).tolist() == pytest.approx([x.mean(), max(x.std(), 1e-8)])
        columns[name] = (x - x.mean()) / max(x.std(), 1e-8)
    for name in loss.LGD_CATEGORICAL:
        for level in sorted(rows[name].dropna().unique())[1:]:
            columns[f"{name}={level}"] = (rows[name] == level).astype(float)
    assert set(fitted.index) == {*columns, "_phi"}
    x, y = np.column_stack(list(columns.values())), rows["lgd"].to_numpy()
    log_gamma = np.vectorize(math.lgamma)

    def likelihood(parameters):
        mean, phi = 1 / (1 + np.exp(-x @ parameters[:-1])), parameters[-1]
        return (math.lgamma(phi) - log_gamma(mean * phi) - log_gamma((1 - mean) * phi)
                + (mean * phi - 1) * np.log(y) + ((1 - mean) * phi - 1) * np.log(1 - y)).sum()

    best = fitted.loc[[*columns, "_phi"], "coefficient"].to_numpy(float)
    for k in range(len(best)):
        step = np.zeros(len(best))
        step[k] = 1e-3 * max(1.0, abs(best[k]))
        assert likelihood(best) >= max(likelihood(best + step), likelihood(best - step))


def test_reloaded_models_score_like_the_originals(spark, sf001):
    found = loss.model_artifact_roundtrip(spark, sf001).toPandas().set_index("id").sort_index()
    pds = scoring.predict_pd(spark, sf001).toPandas().set_index("id").sort_index()
    lgds = loss.lgd_scenarios(spark, sf001, ["baseline"]).toPandas().set_index("id").sort_index()
    np.testing.assert_allclose(found["pd"], pds["pd"], rtol=1e-12)
    np.testing.assert_allclose(found["lgd"], lgds["lgd"], rtol=1e-12)


def test_design_of_all_loans_has_the_columns_of_the_defaulted(spark, sf001):
    found = loss.aligned_design_matrix(spark, sf001).toPandas().set_index("id").sort_index()
    everyone = loans(spark, sf001).toPandas().set_index("id").sort_index()
    fitted_on = loss.defaulted_loans(loans(spark, sf001)).toPandas()
    assert found.index.equals(everyone.index) and (found["_intercept"] == 1).all()
    x = fitted_on["dti"].fillna(fitted_on["dti"].median())
    np.testing.assert_allclose(found["dti"], (everyone["dti"].fillna(fitted_on["dti"].median()) - x.mean()) / x.std(), atol=1e-9)
    levels = sorted(fitted_on["grade"].dropna().unique())
    assert [c for c in found.columns if c.startswith("grade=")] == [f"grade={g}" for g in levels[1:]]
    for level in levels[1:]:
        assert (found[f"grade={level}"] == (everyone["grade"] == level)).all()


def test_woe_matrix_matches_pandas(spark, sf001, tmp_path):
    built = str(tmp_path / "woe")
    matrix = pipelines.woe_feature_build(spark, sf001, output=built).toPandas().set_index("id").sort_index()
    everyone = labelled_loans(spark, sf001).toPandas().set_index("id").sort_index()
    assert matrix.index.equals(everyone.index) and (matrix["bad"] == everyone["bad"]).all()
    selection = spark.read.parquet(f"{built}/selection").toPandas()
    kept = selection.loc[selection["status"] == "kept", "feature"].tolist()
    assert sorted(f"woe_{f}" for f in kept) == sorted(c for c in matrix.columns if c.startswith("woe_"))
    train = matrix[matrix["split"] == "train"]
    for feature in {"grade", "term", "home_ownership", "purpose"} & set(kept):
        bins = everyone.loc[train.index, feature].fillna("Missing")
        counts = pd.crosstab(bins, train["bad"])
        share = (counts + 0.2) / (counts.sum() + 0.2 * len(counts))
        woe = np.log(share[0] / share[1]).clip(-4, 4)
        np.testing.assert_allclose(train[f"woe_{feature}"], bins.map(woe), atol=1e-12)
