"""Shared inputs of the jobs: current loans, labels, frozen models, stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import bad_flag
from ..operators.scorecard_model import Scorecard
from ..sources.loans import current_loans, latest_scores
from ..sources.tables import read_table


def loans(spark: SparkSession, tables: str) -> DataFrame:
    """Current version of every loan of the loan tape."""
    return current_loans(read_table(spark, tables, "loan_book"))


def labelled_loans(spark: SparkSession, tables: str) -> DataFrame:
    """Current loans with ``bad`` (narrow definition) and ``good_bad``."""
    return loans(spark, tables).withColumn("bad", bad_flag()).withColumn("good_bad", 1 - F.col("bad"))


def scorecard(spark: SparkSession, tables: str) -> Scorecard:
    return Scorecard.from_table(read_table(spark, tables, "pd_scorecard"))


def scores(spark: SparkSession, tables: str, require_pd: bool = True) -> DataFrame:
    """Latest stored score per (id, model)."""
    return latest_scores(read_table(spark, tables, "model_scores"), require_pd=require_pd)


def woe_design(spark: SparkSession, tables: str, by: str = "label") -> tuple[DataFrame, Scorecard]:
    """Current loans with ``bad``, ``good_bad`` and one ``woe_<feature>`` column per scorecard feature."""
    card = scorecard(spark, tables)
    df = labelled_loans(spark, tables)
    df = card.with_woe(df, by=by)
    return df.select("id", "bad", "good_bad", *[f"woe_{n}" for n in card.names]), card


# --- Reference SQL (DuckDB) shared by the jobs' own tests ---------------------------------------

# The current version of every loan.
CURRENT_LOANS_SQL = ("SELECT * FROM loan_book "
                     "QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC) = 1")
# The latest stored score per (id, model), with and without a pd.
LATEST_SCORES_SQL = ("SELECT * FROM model_scores "
                     "QUALIFY row_number() OVER (PARTITION BY id, model ORDER BY scored_at DESC) = 1")
LATEST_PD_SQL = ("SELECT * FROM model_scores WHERE pd IS NOT NULL "
                 "QUALIFY row_number() OVER (PARTITION BY id, model ORDER BY scored_at DESC) = 1")
BAD_SQL = "CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)') THEN 1 ELSE 0 END"

# Frozen-scorecard bins, WoE, contributions and log-odds of every current loan, as CTEs
# (cur, sc, coefs, woes, long, labelled, contrib, pdz).
SCORECARD_CTES_SQL = f"""
cur AS ({CURRENT_LOANS_SQL}),
sc AS (SELECT * FROM pd_scorecard),
coefs AS (SELECT feature, max(coefficient) AS coef, bool_or(lower IS NOT NULL OR upper IS NOT NULL) AS is_num,
                 CASE feature WHEN 'grade' THEN 1 WHEN 'term' THEN 2 WHEN 'dti' THEN 3 WHEN 'annual_inc' THEN 4
                   WHEN 'inq_last_6mths' THEN 5 WHEN 'home_ownership' THEN 6 WHEN 'purpose' THEN 7 END AS ord
          FROM sc WHERE feature <> '_intercept' GROUP BY feature),
woes AS (SELECT feature, bin, max(woe) AS woe FROM sc WHERE bin IS NOT NULL GROUP BY feature, bin),
long AS (
  SELECT id, 'grade' AS feature, grade AS t, NULL::DOUBLE AS x FROM cur UNION ALL
  SELECT id, 'term', term, NULL FROM cur UNION ALL
  SELECT id, 'dti', NULL, dti FROM cur UNION ALL
  SELECT id, 'annual_inc', NULL, annual_inc FROM cur UNION ALL
  SELECT id, 'inq_last_6mths', NULL, inq_last_6mths::DOUBLE FROM cur UNION ALL
  SELECT id, 'home_ownership', home_ownership, NULL FROM cur UNION ALL
  SELECT id, 'purpose', purpose, NULL FROM cur),
cuts AS (SELECT DISTINCT feature, lower FROM sc WHERE lower IS NOT NULL),
labelled AS (
  SELECT l.id, l.feature,
         CASE WHEN c.is_num THEN
                CASE WHEN l.x IS NULL OR isnan(l.x) THEN 'Missing'
                     ELSE CAST((SELECT count(*) FROM cuts k WHERE k.feature = l.feature AND k.lower <= l.x) AS VARCHAR) END
              ELSE coalesce(l.t, 'Missing') END AS bin
  FROM long l JOIN coefs c ON c.feature = l.feature),
contrib AS (
  SELECT b.id, b.feature, b.bin, c.ord, coalesce(w.woe, 0) AS woe, c.coef * coalesce(w.woe, 0) AS contribution
  FROM labelled b JOIN coefs c ON c.feature = b.feature LEFT JOIN woes w ON w.feature = b.feature AND w.bin = b.bin),
pdz AS (
  SELECT id, (SELECT max(coefficient) FROM sc WHERE feature = '_intercept') + sum(contribution) AS z
  FROM contrib GROUP BY id)"""

# 620 points at 8:1 odds, 20 points to double the odds.
SCORE_FACTOR_SQL = "(20 / ln(2))"
SCORE_OFFSET_SQL = "(620 - (20 / ln(2)) * ln(8))"
BAND_SQL = """CASE WHEN {s} BETWEEN 300 AND 486 THEN 'Poor' WHEN {s} BETWEEN 487 AND 526 THEN 'Unfavourable'
  WHEN {s} BETWEEN 527 AND 582 THEN 'Below Average' WHEN {s} BETWEEN 583 AND 613 THEN 'Average'
  WHEN {s} BETWEEN 614 AND 680 THEN 'Favourable' WHEN {s} BETWEEN 681 AND 766 THEN 'Good'
  WHEN {s} BETWEEN 767 AND 850 THEN 'Excellent' ELSE 'Poor' END"""

# Loss given default of the frozen LGD model with a shift of {shift}, over a CTE named {src}.
LGD_SQL = """1 / (1 + exp(-(
  (SELECT coefficient FROM lgd_model WHERE term = '_intercept')
  + coalesce((SELECT coefficient FROM lgd_model WHERE term = 'int_rate') * ({src}.int_rate - (SELECT center FROM lgd_model WHERE term = 'int_rate')) / (SELECT scale FROM lgd_model WHERE term = 'int_rate'), 0)
  + coalesce((SELECT coefficient FROM lgd_model WHERE term = 'dti') * ({src}.dti - (SELECT center FROM lgd_model WHERE term = 'dti')) / (SELECT scale FROM lgd_model WHERE term = 'dti'), 0)
  + CASE WHEN TRY_CAST(regexp_extract(trim({src}.term), '(\\d+)', 1) AS INTEGER) = 60 THEN (SELECT coefficient FROM lgd_model WHERE term = 'term_60') ELSE 0 END
  + {shift})))"""
