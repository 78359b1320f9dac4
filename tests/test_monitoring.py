"""Cut-off table and calibration against plain pandas, and splits that rank keys alone."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import splits
from loanrisk.plans import monitoring, scoring
from loanrisk.sources.tables import read_table


def test_cutoffs_count_the_decided_applications(spark, sf01):
    found = monitoring.cutoff_strategy_table(spark, sf01).toPandas().set_index("cutoff")
    amounts = read_table(spark, sf01, "applications").select("application_id", "loan_amnt").distinct()
    apps = scoring.application_decisioning(spark, sf01).join(amounts, "application_id").toPandas()
    assert list(found.sort_index().index) == list(range(480, 701, 5))
    for cutoff, row in found.iterrows():
        approved = apps[apps["score"] >= cutoff + 15]
        assert row["n_approved"] == len(approved)
        assert row["n_declined"] == (apps["score"] < cutoff - 10).sum()
        assert row["n_approved"] + row["n_referred"] + row["n_declined"] == len(apps)
        assert row["approved_amount"] == pytest.approx(approved["loan_amnt"].sum())
        assert row["approved_el"] == pytest.approx(approved["el"].sum())
        if len(approved):
            assert row["approved_pd"] == pytest.approx(approved["pd"].mean())
    at_550 = apps["decision"].value_counts()
    assert found.loc[550, "n_approved"] == at_550.get("Approve", 0)
    assert found.loc[550, "n_referred"] == at_550.get("Refer", 0)


def test_calibrated_scores_have_the_long_run_rate(spark, sf01):
    out = monitoring.through_the_cycle_calibration(spark, sf01).toPandas()
    for _, own in out.groupby("model"):
        assert own["shift"].nunique() == 1
        assert own["pd_calibrated"].mean() == pytest.approx(1 / 9, abs=1e-12)
        inner = own[(own["pd"] > 0) & (own["pd"] < 1)]
        moved = np.log(inner["pd_calibrated"] / (1 - inner["pd_calibrated"])) - np.log(inner["pd"] / (1 - inner["pd"]))
        assert np.allclose(moved, own["shift"].iloc[0], atol=1e-8)


def test_calibration_keeps_certain_scores_and_finds_far_shifts(spark):
    rows = spark.createDataFrame([("far", 1e-200)] * 9 + [("far", 0.0)] + [("done", 1 / 9)] * 3, "model string, pd double")
    shifts = monitoring.calibration_shifts(rows, 1 / 9)
    assert shifts["done"] == pytest.approx(0, abs=1e-12)
    assert 0.9 / (1 + np.exp(-(np.log(1e-200) + shifts["far"]))) == pytest.approx(1 / 9)
    with pytest.raises(ValueError):
        monitoring.calibration_shifts(spark.createDataFrame([("sure", 1.0), ("sure", 0.5)], rows.schema), 1 / 9)


def test_splits_store_keys_and_labels_only(spark, monkeypatch):
    from loanrisk.operators import cumulative
    stored, plain = [], cumulative.materialize
    monkeypatch.setattr(cumulative, "materialize", lambda df: stored.append(df.columns) or plain(df))
    loans = spark.range(1000).select("id", (F.col("id") % 5 == 0).cast("int").alias("bad"), F.lit("long note").alias("note"))
    split = splits.stratified_split(loans).toPandas()
    folds = splits.stratified_folds(loans).toPandas()
    other = splits.random_split(loans).toPandas()
    assert all("note" not in columns for columns in stored)
    assert (split["note"] == "long note").all()
    assert split[split["split"] == "test"].groupby("bad").size().to_dict() == {0: 160, 1: 40}
    assert folds.groupby(["bad", "fold"]).size().groupby("bad").agg(set).to_dict() == {0: {160}, 1: {40}}
    assert (other["split"] == "test").sum() == 200
