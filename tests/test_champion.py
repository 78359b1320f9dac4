"""Comparison of two models on small made-up scores and against pandas."""

import pytest
from pyspark.sql import functions as F

from loanrisk.functions import scoring as S
from loanrisk.plans import champion, monitoring
from loanrisk.sources.loans import latest_scores
from loanrisk.sources.tables import read_table


def test_swap_set_counts_pairs_of_decisions(spark, sf01):
    found = champion.model_swap_set(spark, sf01).toPandas().set_index(["decision_logistic", "decision_challenger"])
    shifted = monitoring.through_the_cycle_calibration(spark, sf01)
    score = S.score_from_pd(F.col("pd_calibrated"))
    decided = shifted.select("id", "model", S.decision(score, S.BATCH_POLICY).alias("decision")).toPandas()
    rows = latest_scores(read_table(spark, sf01, "model_scores")).select("id", "model", "split", "is_bad").toPandas()
    rows = rows[rows["split"] == "test"].merge(decided, on=["id", "model"])
    both = rows[rows["model"] == "logistic"].merge(rows[rows["model"] == "challenger"], on="id")
    want = both.groupby(["decision_x", "decision_y"])["is_bad_x"].agg(["size", "sum"])
    assert len(found) == 9 and found["n_loans"].sum() == len(both)
    for pair, row in found.iterrows():
        n, bad = want.loc[pair] if pair in want.index else (0, 0)
        assert (row["n_loans"], row["n_bad"]) == (n, bad)
        assert row["bad_rate"] == pytest.approx(bad / n) if n else row["bad_rate"] != row["bad_rate"]


def scores_of(spark, rows):
    return spark.createDataFrame([(k, model, "test", pd, bad) for k, (a, b, bad) in enumerate(rows)
                                  for model, pd in (("logistic", a), ("challenger", b))], "id long, model string, split string, pd double, is_bad int")


@pytest.mark.parametrize("rows, better", [
    ([(0.5, k / 40, int(k >= 20)) for k in range(40)], "challenger"), ([(k / 40, 0.5, int(k >= 20)) for k in range(40)], "logistic"),
    ([(k % 7, 2.0 * (k % 7), k % 2) for k in range(30)], "undecided"), ([(0.1, 0.2, 0), (0.1, 0.2, 0), (0.3, 0.4, 1)], None), ([], None)])
def test_better_model(spark, monkeypatch, rows, better):
    table = scores_of(spark, [(float(a), float(b), bad) for a, b, bad in rows])
    monkeypatch.setattr(champion, "scores", lambda *_: table)
    found = champion.champion_challenger_test(spark, "").collect()
    assert len(found) == 1 and found[0]["better_model"] == better and found[0]["n_loans"] == len(rows)
    assert (found[0]["difference"] is None) == (better is None)
