"""Loss, capital and portfolio operators against small frames and direct Python formulas."""

import math
from statistics import NormalDist

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanrisk.operators.lgd_model import LgdModel, scenario_shift
from loanrisk.plans import loss, portfolio, scoring
from loanrisk.sources.tables import read_table


def capital(pd_, lgd, ead):
    n = NormalDist()
    w = (1 - math.exp(-50 * pd_)) / (1 - math.exp(-50))
    r = 0.12 * w + 0.24 * (1 - w)
    b = (0.11852 - 0.05478 * math.log(pd_)) ** 2
    k = max(0.0, lgd * (n.cdf((n.inv_cdf(pd_) + math.sqrt(r) * n.inv_cdf(0.999)) / math.sqrt(1 - r)) - pd_) / (1 - 1.5 * b))
    return k, 12.5 * k * ead


def test_realized_lgd_cases(spark):
    rows = [(1, "Charged Off", 1000.0, 300.0, 50.0), (2, "Default", 1000.0, 0.0, 10.0), (3, "Charged Off", 1000.0, 2000.0, 0.0),
            (4, "Charged Off", 0.0, 10.0, 0.0), (5, "Fully Paid", 1000.0, 0.0, 0.0), (6, "Charged Off", None, 5.0, None),
            (7, "Does not meet the credit policy. Status:Charged Off", 500.0, None, None)]
    df = spark.createDataFrame(rows, "id long, loan_status string, funded_amnt double, recoveries double, "
                                     "collection_recovery_fee double")
    got = {r.id: r.lgd for r in loss.defaulted_loans(df).collect()}
    assert got == pytest.approx({1: 0.75, 2: 0.9999, 3: 0.0001, 7: 0.9999})


def test_lgd_scenario_shift_and_unknown(spark):
    model = LgdModel((("_intercept", 0.0, None, None), ("_phi", 5.0, None, None)))
    df = spark.createDataFrame([(1, " 36 months")], "id long, term string")
    base, stressed = df.select(model.lgd(df, scenario_shift("baseline")).alias("a"),
                               model.lgd(df, scenario_shift("severe_recession")).alias("b")).first()
    assert base == pytest.approx(0.5) and stressed == pytest.approx(0.634136, abs=1e-6)
    with pytest.raises(ValueError):
        scenario_shift("mild_recession")


def test_portfolio_defaults_and_stress(spark):
    # An upload without PD, LGD or EAD columns takes the defaults: EL 540 and RWA 20,614.30.
    up = spark.createDataFrame([(1, "B3"), (2, None)], "Loan_ID long, Sub_Grade string")
    rows = portfolio.portfolio_with_capital(up, lgd_shock=0.02).collect()
    for r in rows:
        assert r.el == pytest.approx(540.0) and round(r.rwa, 2) == pytest.approx(20614.30)
    up = spark.createDataFrame([(1, "0.2 ", 0.99, 1000.0), (2, "n/a", None, -5.0), (3, "1.7", -0.1, None)],
                               "Loan_ID long, Prob_Default string, LGD double, Funded_Amnt double")
    got = {r.key: r for r in portfolio.portfolio_with_capital(up, lgd_shock=0.02).collect()}
    assert got[1].pd == pytest.approx(0.2) and got[1].lgd_stressed == 1.0
    assert got[2].pd == pytest.approx(0.12) and got[2].lgd == pytest.approx(0.45) and got[2].ead == 0.0
    assert got[3].pd == pytest.approx(1 - 1e-6) and got[3].lgd == 0.0 and got[3].ead == 10000.0
    for r in got.values():
        k, rwa = capital(r.pd, r.lgd, r.ead)
        assert r.k == pytest.approx(k, rel=1e-9, abs=1e-12) and r.rwa == pytest.approx(rwa, rel=1e-9, abs=1e-9)


def _resolved_upload(spark, folder):
    pdf = read_table(spark, folder, "portfolio_upload").toPandas()
    out = []
    for _, r in pdf.iterrows():
        txt = r["Prob_Default"]
        try:
            p = float(str(txt).strip()) if txt is not None and str(txt).strip() not in ("", "n/a") else None
        except ValueError:
            p = None
        p = 0.12 if p is None or math.isnan(p) else p
        lgd = 0.45 if pd.isna(r["LGD"]) else r["LGD"]
        ead = 10000.0 if pd.isna(r["Funded_Amnt"]) else r["Funded_Amnt"]
        out.append((int(r["Loan_ID"]), min(max(p, 1e-6), 1 - 1e-6), min(max(lgd, 0.0), 1.0), max(ead, 0.0)))
    return out


def test_prepare_portfolio_and_summary(spark, sf01):
    want = {k: (p, l, e) for k, p, l, e in _resolved_upload(spark, sf01)}
    got = {r.Loan_ID: r for r in portfolio.prepare_portfolio(spark, sf01).collect()}
    assert set(got) == set(want)
    tot_el = tot_rwa = tot_ead = 0.0
    for key, (p, l, e) in want.items():
        k, rwa = capital(p, l, e)
        r = got[key]
        assert (r.pd, r.lgd, r.ead) == pytest.approx((p, l, e))
        assert r.k == pytest.approx(k, rel=1e-9, abs=1e-12) and r.rwa == pytest.approx(rwa, rel=1e-9, abs=1e-7)
        tot_el += p * l * e
        tot_rwa += rwa
        tot_ead += e
    dash = portfolio.portfolio_dashboard(spark, sf01).first()
    assert dash.n_loans == len(want) and dash.total_el == pytest.approx(tot_el) and dash.total_rwa == pytest.approx(tot_rwa)
    assert dash.capital_ratio == pytest.approx(0.08 * tot_ead / max(tot_rwa, 1.0))
    detail = portfolio.portfolio_detail(spark, sf01).collect()
    assert [r.Loan_ID for r in detail] == sorted(want)[:50]
    floor = {r.Loan_ID: r for r in portfolio.capital_with_lgd_floor(spark, sf01).collect()}
    for key, (p, l, e) in list(want.items())[:200]:
        k, rwa = capital(p, max(l, 0.45), e)
        assert floor[key].k == pytest.approx(k, rel=1e-9, abs=1e-12)


def test_application_decisions_match_python(spark, sf001):
    got = {r.application_id: r for r in scoring.application_decisioning(spark, sf001).collect()}
    apps = read_table(spark, sf001, "applications").dropDuplicates(["application_id"]).toPandas()
    grades = {r.grade: r.lgd for r in read_table(spark, sf001, "grade_lgd").collect()}
    assert len(got) == len(apps)
    for _, a in apps.iterrows():
        r = got[a.application_id]
        sg = a.sub_grade if isinstance(a.sub_grade, str) and a.sub_grade != "" else "C"
        lgd = grades.get(sg[0], 0.45)
        assert r.lgd == pytest.approx(lgd)
        k, rwa = capital(r.pd, lgd, a.loan_amnt)
        assert r.rwa == pytest.approx(rwa, rel=1e-9, abs=1e-7)
        assert r.el == pytest.approx(r.pd * lgd * a.loan_amnt)
        assert r.pd_above_10 == (r.pd > 0.10) and r.el_above_5pct == (r.el > 0.05 * a.loan_amnt)


def test_regulatory_capital_matches_python(spark, sf001):
    rows = loss.regulatory_capital(spark, sf001).collect()
    assert rows
    for r in rows[:300]:
        k, rwa = capital(r.pd, r.lgd, r.ead)
        assert r.k == pytest.approx(k, rel=1e-9, abs=1e-12) and r.rwa == pytest.approx(rwa, rel=1e-9, abs=1e-7)


def test_stressed_loss_at_least_baseline(spark, sf001):
    s = loss.expected_loss_summary(spark, sf001).first()
    assert s.total_el_stressed >= s.total_el_baseline and s.mean_lgd_stressed >= s.mean_lgd_baseline


def test_ingest_fails_without_required_column(spark, sf001, tmp_path):
    from loanrisk.plans import cleaning
    from loanrisk.sources.tables import MissingColumnError
    folder = str(tmp_path)
    read_table(spark, sf001, "loan_book").drop("loan_status").write.parquet(f"{folder}/loan_book.parquet")
    with pytest.raises(MissingColumnError):
        cleaning.loan_tape_ingest(spark, folder)


def test_strict_model_comparison_halts_below_gini_gate(spark, sf01):
    from loanrisk.plans import validation
    table = validation.model_comparison(spark, sf01).collect()
    logistic = [r for r in table if r.model == "logistic"][0]
    if logistic.meets_gini:
        validation.model_comparison(spark, sf01, strict=True)
    else:
        with pytest.raises(validation.GateFailure):
            validation.model_comparison(spark, sf01, strict=True)


def test_lgd_stress_matches_formula(spark, sf001):
    want_el = want_rwa = want_el_s = want_rwa_s = 0.0
    for _, p, l, e in _resolved_upload(spark, sf001):
        ls = min(l + 0.02, 1.0)
        want_el += p * l * e
        want_el_s += p * ls * e
        want_rwa += capital(p, l, e)[1]
        want_rwa_s += capital(p, ls, e)[1]
    r = portfolio.lgd_stress(spark, sf001).first()
    assert r.el == pytest.approx(want_el) and r.el_stressed == pytest.approx(want_el_s)
    assert r.rwa == pytest.approx(want_rwa) and r.rwa_stressed == pytest.approx(want_rwa_s)
    assert r.el_change_pct == pytest.approx((want_el_s - want_el) / max(want_el, 1.0))
