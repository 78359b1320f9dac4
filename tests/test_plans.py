"""Physical-plan checks: scoring stays a projection, filters and column pruning reach the scan."""

import re

from loanrisk.plans import loss, scoring, validation


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_one_shuffle_and_no_python(spark, sf001):
    p = plan(scoring.predict_pd(spark, sf001))
    # The only exchange is the one that picks each loan's latest version.
    assert p.count("Exchange hashpartitioning(id") == 1 and p.count("Exchange") == 1
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p
    assert "BroadcastHashJoin" not in p and "SortMergeJoin" not in p


def test_current_loans_limit_before_shuffle_and_pruned_scan(spark, sf001):
    p = plan(scoring.predict_pd(spark, sf001))
    assert "WindowGroupLimit" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "loan_book" in line][0]
    columns = re.search(r"FileScan parquet \[([^\]]*)\]", scan).group(1)
    read = {c.split("#")[0] for c in columns.split(",")}
    assert read == {"id", "snapshot_at", "grade", "term", "dti", "annual_inc", "inq_last_6mths", "home_ownership",
                    "purpose"}


def test_score_filters_reach_the_scan(spark, sf001):
    p = plan(validation.calibration_table(spark, sf001))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line and "model_scores" in line][0]
    assert "IsNotNull(pd)" in scan


def test_expected_loss_joins_by_key_without_broadcasting_loans(spark, sf001):
    p = plan(loss.expected_losses(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p
