"""Profiling, screening and guard-check jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import bad_flag
from ..operators import profile as P
from ..sources.tables import read_table
from .common import BAD_SQL, CURRENT_LOANS_SQL, LATEST_SCORES_SQL, labelled_loans, loans, scorecard, scores

# Main categorical columns of the loan tape.
CATEGORICAL_COLUMNS = ("grade", "sub_grade", "term", "emp_length", "home_ownership", "verification_status",
                       "purpose", "addr_state", "loan_status")
# Text columns coded for the boosted challenger.
ENCODED_COLUMNS = ("term", "grade", "sub_grade", "emp_length", "home_ownership", "verification_status", "purpose",
                   "addr_state", "initial_list_status", "pymnt_plan", "application_type")
# Numeric features checked before fitting.
DIAGNOSTIC_FEATURES = ("loan_amnt", "int_rate", "installment", "annual_inc", "dti", "fico_range_low", "open_acc",
                       "total_acc", "revol_bal", "inq_last_6mths", "pub_rec", "delinq_2yrs")
HIGH_CARDINALITY = 200
MOSTLY_MISSING = 0.6
MIN_BADS_PER_FOLD = 5


def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Row count, type and missing count of every column of the raw tape (repeats included)."""
    return P.column_profile(read_table(spark, tables, "loan_book"))


def describe_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Numeric and text summaries of every non-timestamp column of the current loans."""
    return P.describe_columns(loans(spark, tables))


def value_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and shares of each value of the main categorical columns."""
    return P.value_frequencies(loans(spark, tables), CATEGORICAL_COLUMNS)


def drop_mostly_missing(spark: SparkSession, tables: str, threshold: float = MOSTLY_MISSING) -> DataFrame:
    """Missing share of every column and whether it exceeds the threshold."""
    return P.missing_share(loans(spark, tables), threshold)


def drop_constant(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct non-missing values per column; columns with at most one are dropped."""
    df = loans(spark, tables)
    out = P.distinct_counts(df, df.columns)
    return out.select("column_name", "n_distinct", (F.col("n_distinct") <= 1).alias("dropped"))


def drop_high_cardinality(spark: SparkSession, tables: str, limit: int = HIGH_CARDINALITY) -> DataFrame:
    """Exact distinct counts of text columns; more than ``limit`` levels are dropped."""
    df = loans(spark, tables)
    out = P.distinct_counts(df, P.string_columns(df))
    return out.select("column_name", "n_distinct", (F.col("n_distinct") > limit).alias("dropped"))


def approx_cardinality_screen(spark: SparkSession, tables: str, limit: int = HIGH_CARDINALITY) -> DataFrame:
    """Approximate distinct counts of text columns, decided exactly near the limit."""
    df = loans(spark, tables)
    return P.cardinality_screen(df, P.string_columns(df), limit=limit)


def approx_describe(spark: SparkSession, tables: str) -> DataFrame:
    """Exact count, mean and range with approximate quartiles of the numeric columns."""
    df = loans(spark, tables)
    return P.approx_describe(df, P.numeric_columns(df, exclude=("id", "member_id")))


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, bads, bad rate and class weight per stored model and split."""
    s = scores(spark, tables, require_pd=False)
    agg = s.groupBy("model", "split").agg(F.count(F.lit(1)).alias("n"),
                                          F.count_if(F.col("is_bad") == 1).alias("n_bad"))
    return agg.select("model", "split", "n", "n_bad", (F.col("n_bad") / F.col("n")).alias("bad_rate"),
                      F.when(F.col("n_bad") > 0, F.bround((F.col("n") - F.col("n_bad")) / F.col("n_bad"), 4))
                      .alias("scale_pos_weight"))


def feature_diagnostics(spark: SparkSession, tables: str, features=DIAGNOSTIC_FEATURES) -> DataFrame:
    """Range, population deviation, zero-variance flag and point-biserial correlation (with p-value)."""
    df = labelled_loans(spark, tables)
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    long = df.select("bad", F.inline(pairs)).filter(F.col("x").isNotNull())
    stats = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"), F.max("x").alias("max"),
        F.stddev_pop("x").alias("std_pop"), F.corr("x", F.col("bad").cast("double")).alias("r"))
    rows = []
    for r in stats.collect():  # one row per feature
        corr, n = r["r"], r["n"]
        p = None
        if corr is not None and n is not None and n > 2:
            if abs(corr) >= 1.0:
                p = 0.0
            else:
                t = corr * ((n - 2) / (1.0 - corr * corr)) ** 0.5
                p = P.student_t_two_sided_p(t, n - 2)
        std = r["std_pop"]
        rows.append((r["feature"], n, r["min"], r["max"], std, (std == 0.0) if std is not None else None,
                     corr if corr == corr else None, p))
    found = {r[0] for r in rows}
    rows += [(f, 0, None, None, None, None, None, None) for f in features if f not in found]
    return spark.createDataFrame(rows, "feature string, n bigint, min double, max double, std_pop double, "
                                       "zero_variance boolean, r double, p_value double")


def input_checks(spark: SparkSession, tables: str, folds: int = 5) -> DataFrame:
    """Guard checks: enough bads for the folds, scorecard features present, every score tied to a loan."""
    book = read_table(spark, tables, "loan_book")
    n_bad = loans(spark, tables).agg(F.sum(bad_flag()).cast("long")).scalar()
    card = scorecard(spark, tables)
    absent = len({f for f in card.names if f not in book.columns})
    orphans = (read_table(spark, tables, "model_scores").select("id").distinct()
               .join(book.select("id"), "id", "left_anti").agg(F.count(F.lit(1)).cast("long")).scalar())
    base = spark.range(1).select(
        F.inline(F.array(
            F.struct(F.lit("enough_bads").alias("check"), F.coalesce(n_bad, F.lit(0).cast("long")).alias("observed"),
                     (F.coalesce(n_bad, F.lit(0)) >= folds).alias("passed")),
            F.struct(F.lit("features_present").alias("check"), F.lit(absent).cast("long").alias("observed"),
                     F.lit(absent == 0).alias("passed")),
            F.struct(F.lit("scores_matched").alias("check"), orphans.alias("observed"), (orphans == 0).alias("passed")))))
    return base


def label_encode(spark: SparkSession, tables: str, columns=ENCODED_COLUMNS) -> DataFrame:
    """Integer codes 0..k-1 of each categorical text column in code-point order."""
    df = loans(spark, tables)
    return P.label_codes(df, [c for c in columns if c in df.columns])


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

CLASS_BALANCE_SQL = f"""
WITH s AS ({LATEST_SCORES_SQL})
SELECT model, split, CAST(count(*) AS BIGINT) AS n, CAST(sum(is_bad) AS BIGINT) AS n_bad, sum(is_bad) / count(*) AS bad_rate,
       CASE WHEN sum(is_bad) > 0 THEN round_even((count(*) - sum(is_bad)) / sum(is_bad), 4) END AS scale_pos_weight
FROM s GROUP BY model, split"""

VALUE_FREQUENCIES_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
l AS (UNPIVOT (SELECT grade, sub_grade, term, emp_length, home_ownership, verification_status, purpose, addr_state,
                      loan_status FROM cur)
      ON COLUMNS(*) INTO NAME column_name VALUE value),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY column_name, value)
SELECT column_name, value, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY column_name) AS share FROM c"""

LABEL_ENCODE_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
l AS (UNPIVOT (SELECT term, grade, sub_grade, emp_length, home_ownership, verification_status, purpose, addr_state,
                      initial_list_status, pymnt_plan, application_type FROM cur)
      ON COLUMNS(*) INTO NAME feature VALUE label),
d AS (SELECT DISTINCT feature, label FROM l)
SELECT feature, label, CAST(row_number() OVER (PARTITION BY feature ORDER BY label) - 1 AS INTEGER) AS code FROM d"""

DROP_CONSTANT_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
c AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM cur) ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
SELECT column_name, CAST(n_distinct AS BIGINT) AS n_distinct, n_distinct <= 1 AS dropped FROM c"""

DROP_MOSTLY_MISSING_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
c AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM cur) ON COLUMNS(*) INTO NAME column_name VALUE n_missing)
SELECT column_name, n_missing / (SELECT count(*) FROM cur) AS missing_share,
       n_missing / (SELECT count(*) FROM cur) > 0.6 AS dropped FROM c"""

COLUMN_PROFILE_SQL = """
WITH c AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM loan_book) ON COLUMNS(*) INTO NAME column_name VALUE n_missing),
t AS (SELECT column_name, lower(CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double'
                          WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE data_type END) AS spark_type
      FROM (DESCRIBE loan_book) d(column_name, data_type, a, b, c2, d2))
SELECT c.column_name, t.spark_type, (SELECT CAST(count(*) AS BIGINT) FROM loan_book) AS n_rows, CAST(n_missing AS BIGINT) AS n_missing
FROM c JOIN t USING (column_name)"""

_STRING_COLUMNS = ("term", "grade", "sub_grade", "emp_title", "emp_length", "home_ownership", "verification_status",
                   "issue_d", "loan_status", "pymnt_plan", "purpose", "addr_state", "earliest_cr_line", "revol_util",
                   "initial_list_status", "last_pymnt_d", "application_type", "borrower_note")

DROP_HIGH_CARDINALITY_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
c AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(lambda c: c IN ({", ".join(repr(x) for x in _STRING_COLUMNS)}))) FROM cur)
      ON COLUMNS(*) INTO NAME column_name VALUE n_distinct)
SELECT column_name, CAST(n_distinct AS BIGINT) AS n_distinct, n_distinct > 200 AS dropped FROM c"""

INPUT_CHECKS_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT 'enough_bads' AS "check", CAST(sum({BAD_SQL}) AS BIGINT) AS observed, sum({BAD_SQL}) >= 5 AS passed FROM cur
UNION ALL
SELECT 'features_present', CAST(count(DISTINCT feature) AS BIGINT), count(DISTINCT feature) = 0 FROM pd_scorecard
WHERE feature <> '_intercept' AND feature NOT IN (SELECT column_name FROM (DESCRIBE loan_book))
UNION ALL
SELECT 'scores_matched', CAST(count(DISTINCT id) AS BIGINT), count(DISTINCT id) = 0 FROM model_scores
WHERE id NOT IN (SELECT id FROM loan_book)"""
