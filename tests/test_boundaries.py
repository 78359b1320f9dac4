"""Boundary cases and fixed values of the column functions, on small frames built here."""

import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from loanrisk.functions import cleaning as C
from loanrisk.functions import scoring as S
from loanrisk.functions.capital import with_capital
from loanrisk.functions.labels import bad_flag
from loanrisk.functions.normal import norm_cdf, with_norm_ppf
from loanrisk.operators import woe as W


def test_normal_cdf_and_quantile_match_reference(spark):
    xs = [-12.0, -7.5, -4.0, -3.99, -1.3, 0.0, 0.7, 3.99, 4.0, 9.0]
    got = spark.createDataFrame([(x,) for x in xs], "x double").select(norm_cdf(F.col("x")).alias("c")).collect()
    for x, r in zip(xs, got):
        ref = 0.5 * math.erfc(-x / math.sqrt(2))
        assert math.isclose(r.c, ref, rel_tol=1e-12, abs_tol=1e-300)
    ps = [1e-10, 3e-6, 0.02, 0.3, 0.5, 0.9, 0.999, 1 - 1e-7]
    df = with_norm_ppf(spark.createDataFrame([(p,) for p in ps], "p double"), "p", "q").collect()
    for r in df:
        assert math.isclose(r.q, NormalDist().inv_cdf(r.p), rel_tol=1e-10, abs_tol=1e-12)


# Capital at LGD 0.45, maturity 2.5 and EAD 10,000: (PD, R, maturity factor, K, RWA).
CAPITAL = [
    (0.000001, 0.239994000, -6.697315975, 0.0, 0.0), (0.000003, 0.239982001, 303.804516440, 0.037123709, 4640.46),
    (0.0003, 0.238213433, 1.905675271, 0.011554854, 1444.36), (0.01, 0.192783679, 1.259809501, 0.073853441, 9231.68),
    (0.05, 0.129850200, 1.136126554, 0.119883527, 14985.44), (0.12, 0.120297450, 1.090041376, 0.164914390, 20614.30),
    (0.3, 0.120000037, 1.053791615, 0.199053217, 24881.65), (0.5, 0.120000000, 1.038134806, 0.174295297, 21786.91),
]


def test_capital_fixture_values(spark):
    df = spark.createDataFrame([(p, 0.45, 10000.0) for p, *_ in CAPITAL], "pd double, lgd double, ead double")
    for row, (pd, r, mf, k, rwa) in zip(with_capital(df).collect(), CAPITAL):
        assert round(row._r, 9) == pytest.approx(r, abs=1e-9)
        assert round(row._maturity_factor, 9) == pytest.approx(mf, abs=1e-9)
        assert round(row.k, 9) == pytest.approx(k, abs=1e-9)
        assert round(row.rwa, 2) == pytest.approx(rwa, abs=1e-6)


def test_score_from_pd_fixture(spark):
    pds = [0.0, 0.01, 1 / 17, 1 / 9, 0.15, 0.2, 0.5, 1.0, None]
    want = [850, 693, 640, 620, 610, 600, 560, 361, None]
    got = spark.createDataFrame([(p,) for p in pds], "pd double").select(S.score_from_pd(F.col("pd")).alias("s")).collect()
    assert [r.s for r in got] == want


def test_bands_and_decisions(spark):
    df = spark.createDataFrame([(s,) for s in [486, 487, 603, 604, 613, 614, 850, 851, 539, 540, 564, 565]], "s int")
    out = df.select("s", S.risk_band(F.col("s")).alias("b"), S.decision(F.col("s"), S.BATCH_POLICY).alias("d"),
                    S.decision(F.col("s"), S.application_policy()).alias("a")).collect()
    got = {r.s: (r.b, r.d, r.a) for r in out}
    assert got[486][0] == "Poor" and got[487][0] == "Unfavourable" and got[613][0] == "Average"
    assert got[614][0] == "Favourable" and got[850][0] == "Excellent" and got[851][0] == "Poor"
    assert [got[s][1] for s in (603, 604, 613, 614)] == ["Decline", "Refer", "Refer", "Approve"]
    assert [got[s][2] for s in (539, 540, 564, 565)] == ["Decline", "Refer", "Refer", "Approve"]


def test_scorecard_sign_doubling_odds(spark):
    # Good-to-bad odds of 16:1 score 640 on the 620-at-8:1 scale; doubling the odds adds 20 points.
    df = spark.createDataFrame([(math.log(16.0),), (math.log(32.0),)], "z double")
    got = [r.s for r in df.select(S.score_from_log_odds(F.col("z")).alias("s")).collect()]
    assert got == [640, 660]


def test_text_cleaning(spark):
    rows = [("42.5%", "< 1 year", " 36 months", "Jan-85"), ("junk", "10+ years", "60 months", "Jan-62"),
            (None, "n/a", None, "junk"), (" 7 ", "3 years", "term", " Mar-08"), ("n/a", "11 years", "x 12", "Jan-20")]
    df = spark.createDataFrame(rows, "u string, e string, t string, d string")
    out = df.select(C.number_from_text("u").alias("u"), C.emp_length_years("e").alias("e"),
                    C.term_months("t").alias("t"), C.month_year_date("d").alias("d")).collect()
    assert [r.u for r in out] == [42.5, None, None, 7.0, None]
    assert [r.e for r in out] == [0, 10, 0, 3, None]
    assert [r.t for r in out] == [36, 60, None, None, 12]
    assert [str(r.d) if r.d else None for r in out] == ["1985-01-01", "1962-01-01", None, "2008-03-01", "2020-01-01"]
    ages = df.select(C.months_before(C.month_year_date("d"), __import__("datetime").date(2017, 12, 1)).alias("m")).collect()
    assert ages[0].m == 395 and ages[1].m == 671


def test_bad_flag_is_exact(spark):
    rows = [("Charged Off",), ("charged off",), (None,), ("Late (16-30 days)",),
            ("Does not meet the credit policy. Status:Charged Off",), ("Default",)]
    df = spark.createDataFrame(rows, "loan_status string")
    out = df.select(bad_flag().alias("b"), bad_flag(wide=True).alias("w")).collect()
    assert [r.b for r in out] == [1, 0, 0, 0, 0, 1]
    assert [r.w for r in out] == [1, 0, 0, 0, 1, 1]


def test_smoothed_woe_small_table(spark):
    # Bins with a pure bin and a Missing bin; expected WoE, IV components and total IV 1.081022.
    counts = spark.createDataFrame([("f", "A", 100, 90, 10), ("f", "B", 100, 60, 40), ("f", "C", 20, 20, 0),
                                    ("f", "Missing", 10, 5, 5)], "feature string, bin string, n long, n_good long, n_bad long")
    got = {r.bin: (r.woe, r.iv_component) for r in W.smoothed_woe(counts).collect()}
    want = {"A": (1.032069, 0.340879), "B": (-0.743768, 0.281141), "C": (3.467547, 0.386004), "Missing": (-1.147573, 0.072998)}
    for b, (w, iv) in want.items():
        assert got[b][0] == pytest.approx(w, abs=1e-6) and got[b][1] == pytest.approx(iv, abs=1e-6)
    assert sum(v[1] for v in got.values()) == pytest.approx(1.081022, abs=1e-6)


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (2.0,)], "x double")
    assert [r.c for r in df.select(C.clip(F.col("x"), 0.0, 1.0).alias("c")).collect()] == [None, 0.0, 1.0]


def test_csv_tape_null_tokens_and_types(spark, tmp_path):
    from loanrisk.sources.tables import read_loan_csv
    # A made-up two-loan tape written for the test.
    text = ("id,member_id,loan_amnt,term,home_ownership,revol_util,emp_length,issue_d,earliest_cr_line,loan_status,"
            "snapshot_at,received_at,dti\n"
            "1,10,1000, 36 months,NONE,42.5%,n/a,Jan-15,Mar-99,Current,2020-01-01 00:00:00,2020-01-02 00:00:00,n/a\n"
            "2,11,junk,60 months,None,,< 1 year,Feb-16,Apr-01,NA,2020-01-01 00:00:00,2020-01-02 00:00:00,12.5\n")
    path = tmp_path / "tape.csv"
    path.write_text(text)
    rows = read_loan_csv(spark, str(path)).orderBy("id").collect()
    assert rows[0].term == " 36 months" and rows[0].home_ownership == "NONE" and rows[0].dti is None
    assert rows[0].emp_length is None and rows[1].loan_amnt is None and rows[1].home_ownership is None
    assert rows[1].loan_status is None and rows[1].dti == 12.5 and rows[0].loan_amnt == 1000.0
