"""Uploaded-portfolio jobs: resolution, capital, expected loss, stress and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.capital import capital_scalar, with_capital
from ..operators.metrics import histogram
from ..sources.portfolio import DEFAULT_PD, PD_ALIASES, find_column, resolved_portfolio
from ..sources.tables import read_table

LGD_SHOCK = 0.02
RETAIL_LGD_FLOOR = 0.45
CAPITAL_RATIO = 0.08


def _upload(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "portfolio_upload")


def portfolio_with_capital(upload: DataFrame, lgd_shock: float | None = None) -> DataFrame:
    """Resolved loans with K, RWA and EL; with ``lgd_shock`` also the stressed figures.

    K is linear in LGD, so the stressed K reuses the unit-LGD capital term and the
    normal-distribution expressions are evaluated once.
    """
    res = resolved_portfolio(upload).withColumn("_one", F.lit(1.0))
    cap = _unit_capital(res, upload)
    out = cap.withColumns({"k": F.col("lgd") * F.col("_k1"), "rwa": F.col("lgd") * F.col("_rwa1"),
                           "el": F.col("pd") * F.col("lgd") * F.col("ead")})
    if lgd_shock is not None:
        out = out.withColumn("lgd_stressed", F.least(F.col("lgd") + lgd_shock, F.lit(1.0)))
        out = out.withColumns({"rwa_stressed": F.col("lgd_stressed") * F.col("_rwa1"),
                               "el_stressed": F.col("pd") * F.col("lgd_stressed") * F.col("ead")})
    return out.drop("_one", "_k1", "_rwa1", "_r", "_maturity_factor")


def _unit_capital(res: DataFrame, upload: DataFrame) -> DataFrame:
    """Add ``_k1`` and ``_rwa1``: capital and RWA at unit LGD (PD from the file, or the default for all)."""
    if find_column(upload, *PD_ALIASES) is None:
        _, _, k1 = capital_scalar(DEFAULT_PD)
        return res.withColumns({"_k1": F.lit(k1), "_rwa1": 12.5 * F.lit(k1) * F.col("ead")})
    return with_capital(res, "pd", "_one", "ead", k_col="_k1", rwa_col="_rwa1")


def prepare_portfolio(spark: SparkSession, tables: str) -> DataFrame:
    """Resolved PD, LGD and EAD of each uploaded loan with K, RWA and EL."""
    out = portfolio_with_capital(_upload(spark, tables))
    return out.select(F.col("key").alias("Loan_ID"), "pd", "lgd", "ead", "k", "rwa", "el")


def lgd_stress(spark: SparkSession, tables: str, shock: float = LGD_SHOCK) -> DataFrame:
    """Portfolio EL and RWA before and after raising every LGD by ``shock`` (capped at 1)."""
    out = portfolio_with_capital(_upload(spark, tables), lgd_shock=shock)
    tot = out.agg(F.sum("el").alias("el"), F.sum("el_stressed").alias("el_stressed"),
                  F.sum("rwa").alias("rwa"), F.sum("rwa_stressed").alias("rwa_stressed"))
    return tot.select(
        "el", "el_stressed", (F.col("el_stressed") - F.col("el")).alias("el_change"),
        ((F.col("el_stressed") - F.col("el")) / F.greatest(F.col("el"), F.lit(1.0))).alias("el_change_pct"),
        "rwa", "rwa_stressed", (F.col("rwa_stressed") - F.col("rwa")).alias("rwa_change"),
        ((F.col("rwa_stressed") - F.col("rwa")) / F.greatest(F.col("rwa"), F.lit(1.0))).alias("rwa_change_pct"))


def el_by_grade(spark: SparkSession, tables: str) -> DataFrame:
    """Loans and total expected loss per sub-grade value as uploaded (nulls left out)."""
    upload = _upload(spark, tables)
    res = resolved_portfolio(upload, ).filter(F.col("grade").isNotNull())
    res = res.withColumn("el", F.col("pd") * F.col("lgd") * F.col("ead"))
    return res.groupBy(F.col("grade").alias("sub_grade")).agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("el").alias("total_el"))


def pd_histogram(spark: SparkSession, tables: str, n_bins: int = 40) -> DataFrame:
    """Loan counts in equal-width bins of resolved PD, empty bins included."""
    res = resolved_portfolio(_upload(spark, tables))
    return histogram(res, [], "pd", n_bins).select("bin_no", "lower", "upper", "n")


def portfolio_detail(spark: SparkSession, tables: str, n: int = 50) -> DataFrame:
    """The ``n`` uploaded loans with the smallest ids, with PD, LGD, EAD, EL and RWA (a top-k report)."""
    out = portfolio_with_capital(_upload(spark, tables))
    top = out.orderBy("key").limit(n)
    return top.select(F.col("key").alias("Loan_ID"), "pd", "lgd", "ead", "el", "rwa")


def capital_with_lgd_floor(spark: SparkSession, tables: str, floor: float = RETAIL_LGD_FLOOR) -> DataFrame:
    """Capital and RWA with LGD floored at 45% for unsecured retail."""
    upload = _upload(spark, tables)
    res = resolved_portfolio(upload).withColumns({"lgd_floored": F.greatest(F.col("lgd"), F.lit(floor)),
                                                  "_one": F.lit(1.0)})
    cap = _unit_capital(res, upload).withColumn("k", F.col("lgd_floored") * F.col("_k1"))
    return cap.select(F.col("key").alias("Loan_ID"), "lgd_floored", "k", (12.5 * F.col("k") * F.col("ead")).alias("rwa"))


def portfolio_dashboard(spark: SparkSession, tables: str, shock: float = LGD_SHOCK,
                        capital_ratio: float = CAPITAL_RATIO) -> DataFrame:
    """One-row portfolio summary: exposure, weighted PD and LGD, EL, RWA, capital ratio and stressed totals."""
    out = portfolio_with_capital(_upload(spark, tables), lgd_shock=shock)
    tot = out.agg(F.count(F.lit(1)).alias("n_loans"), F.sum("ead").alias("total_ead"),
                  F.sum(F.col("pd") * F.col("ead")).alias("_wpd"), F.sum(F.col("lgd") * F.col("ead")).alias("_wlgd"),
                  F.sum("el").alias("total_el"), F.sum("rwa").alias("total_rwa"),
                  F.sum("el_stressed").alias("total_el_stressed"), F.sum("rwa_stressed").alias("total_rwa_stressed"))
    denom = F.greatest(F.col("total_ead"), F.lit(1.0))
    return tot.select(
        "n_loans", "total_ead", (F.col("_wpd") / denom).alias("weighted_pd"), (F.col("_wlgd") / denom).alias("weighted_lgd"),
        "total_el", "total_rwa",
        (capital_ratio * F.col("total_ead") / F.greatest(F.col("total_rwa"), F.lit(1.0))).alias("capital_ratio"),
        "total_el_stressed", "total_rwa_stressed")


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------
_RESOLVED_SQL = """WITH r AS (
  SELECT Loan_ID, Sub_Grade,
         greatest(1e-6, least(1 - 1e-6, coalesce(TRY_CAST(CASE WHEN regexp_matches(trim(Prob_Default), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(Prob_Default) END AS DOUBLE), 0.12))) AS pd,
         greatest(0, least(1, coalesce(LGD, 0.45))) AS lgd,
         greatest(0, coalesce(Funded_Amnt, 10000)) AS ead
  FROM portfolio_upload)"""

EL_BY_GRADE_SQL = f"""{_RESOLVED_SQL}
SELECT Sub_Grade AS sub_grade, CAST(count(*) AS BIGINT) AS n_loans, sum(pd * lgd * ead) AS total_el
FROM r WHERE Sub_Grade IS NOT NULL GROUP BY Sub_Grade"""

PD_HISTOGRAM_SQL = f"""{_RESOLVED_SQL},
m AS (SELECT CASE WHEN min(pd) = max(pd) THEN min(pd) - 0.5 ELSE min(pd) END AS lo,
             CASE WHEN min(pd) = max(pd) THEN max(pd) + 0.5 ELSE max(pd) END AS hi FROM r),
e AS (SELECT i, CASE WHEN i = 40 THEN hi ELSE i * ((hi - lo) / 40) + lo END AS edge FROM m, range(41) t(i)),
b AS (SELECT i + 1 AS bin_no, edge AS lower, (SELECT edge FROM e e2 WHERE e2.i = e.i + 1) AS upper FROM e WHERE i < 40),
x AS (SELECT r.pd, 1 + (SELECT count(*) FROM e WHERE e.i BETWEEN 1 AND 39 AND e.edge <= r.pd) AS bin_no FROM r)
SELECT CAST(b.bin_no AS INTEGER) AS bin_no, b.lower, b.upper, CAST(count(x.pd) AS BIGINT) AS n
FROM b LEFT JOIN x USING (bin_no) GROUP BY b.bin_no, b.lower, b.upper"""
