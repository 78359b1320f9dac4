"""Cleaning and feature jobs over the current loans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..functions.labels import WIDE_BAD_EXTRA, bad_flag
from ..session import new_output_dir
from ..sources.loans import current_loans
from ..sources.tables import read_loan_csv, read_loan_tape, require_columns, table_path
from .common import BAD_SQL, CURRENT_LOANS_SQL, loans

# The 22 application-time (origination) features.
ORIGINATION_FEATURES = (
    "loan_amnt", "annual_inc", "int_rate", "dti", "revol_util", "open_acc", "pub_rec", "fico_range_low", "term",
    "home_ownership", "purpose", "installment", "revol_bal", "fico_range_high", "delinq_2yrs", "inq_last_6mths",
    "total_acc", "mths_since_last_delinq", "sub_grade", "emp_length", "verification_status", "addr_state",
)

# Post-origination columns that leak the outcome.
LEAKAGE_COLUMNS = (
    "out_prncp", "out_prncp_inv", "total_pymnt", "total_pymnt_inv", "total_rec_prncp", "total_rec_int",
    "total_rec_late_fee", "recoveries", "collection_recovery_fee", "last_pymnt_d", "last_pymnt_amnt",
    "next_pymnt_d", "last_credit_pull_d", "last_fico_range_high", "last_fico_range_low",
    "collections_12_mths_ex_med", "policy_code", "application_type", "annual_inc_joint", "dti_joint",
    "verification_status_joint", "acc_now_delinq", "tot_coll_amt", "tot_cur_bal", "open_acc_6m", "open_il_6m",
    "open_il_12m", "open_il_24m", "mths_since_rcnt_il", "total_bal_il", "il_util", "open_rv_12m", "open_rv_24m",
    "max_bal_bc", "all_util", "total_rev_hi_lim", "inq_fi", "total_cu_tl", "inq_last_12m", "loan_status",
)

# Named groups of levels, reference group first; a group's label joins its members with '|'.
HOME_GROUPS = (("RENT", "OTHER", "NONE", "ANY"), ("OWN",), ("MORTGAGE",))
STATE_GROUPS = (
    ("ND", "NE", "IA", "NV", "FL", "HI", "AL"), ("NM", "VA"), ("NY",), ("OK", "TN", "MO", "LA", "MD", "NC"), ("CA",),
    ("UT", "KY", "AZ", "NJ"), ("AR", "MI", "PA", "OH", "MN"), ("RI", "MA", "DE", "SD", "IN"), ("GA", "WA", "OR"),
    ("WI", "MT"), ("TX",), ("IL", "CT"), ("KS", "SC", "CO", "VT", "AK", "MS"), ("WV", "NH", "WY", "DC", "ME", "ID"),
)
PURPOSE_GROUPS = (
    ("educational", "small_business", "wedding", "renewable_energy", "moving", "house"), ("credit_card",),
    ("debt_consolidation",), ("other", "medical", "vacation"), ("major_purchase", "car", "home_improvement"),
)

# Columns filled with zero when missing.
ZERO_FILL = ("acc_now_delinq", "total_acc", "pub_rec", "open_acc", "inq_last_6mths", "delinq_2yrs")

REFERENCE_DATE = dt.date(2017, 12, 1)
AS_OF = dt.date(2026, 1, 1)


def csv_tape_import(spark: SparkSession, csv: str, output: str | None = None) -> DataFrame:
    """Read a lender's CSV tape into the declared columns and types, write it and return the written tape."""
    target = output or new_output_dir(spark, "imported_tape")
    read_loan_csv(spark, csv).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def default_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Narrow and wide default labels of every current loan."""
    df = loans(spark, tables)
    bad = bad_flag()
    return df.select("id", "loan_status", bad.alias("bad"),
                     F.greatest(bad, F.col("loan_status").isin(*WIDE_BAD_EXTRA).cast("int")).alias("_w"),
                     (1 - bad).alias("good_bad")).select(
        "id", "loan_status", "bad", F.coalesce("_w", F.lit(0)).alias("bad_wide"), "good_bad")


def origination_features(spark: SparkSession, tables: str) -> DataFrame:
    """The key and the application-time features present, in table order."""
    df = loans(spark, tables)
    keep = [c for c in df.columns if c in ORIGINATION_FEATURES]
    return df.select("id", *keep)


def drop_leakage_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Every column except post-origination ones that leak the outcome."""
    df = loans(spark, tables)
    return df.drop(*[c for c in LEAKAGE_COLUMNS if c in df.columns])


def engineered(df: DataFrame) -> DataFrame:
    """Add the four derived ratios (only those whose inputs exist)."""
    cols = set(df.columns)
    util = C.number_from_text("revol_util") if "revol_util" in cols else None
    out = {}
    if {"installment", "annual_inc"} <= cols:
        out["inst_to_inc_ratio"] = C.safe_div(12.0 * F.col("installment"), F.col("annual_inc"))
    if {"dti", "fico_range_low"} <= cols:
        out["dti_x_fico_risk"] = C.safe_div(F.col("dti"), F.col("fico_range_low") + 1.0)
    if util is not None and "inq_last_6mths" in cols:
        out["credit_hunger_index"] = util / 100.0 * (F.col("inq_last_6mths") + 1.0)
    if {"open_acc", "total_acc"} <= cols:
        out["acc_util_ratio"] = C.safe_div(F.col("open_acc").cast("double"), F.col("total_acc") + 1.0)
    return df.withColumns(out)


def engineer_features(spark: SparkSession, tables: str) -> DataFrame:
    """Affordability and credit-usage ratios of every current loan."""
    df = engineered(loans(spark, tables))
    return df.select("id", "inst_to_inc_ratio", "dti_x_fico_risk", "credit_hunger_index", "acc_util_ratio")


def coerce_numeric(spark: SparkSession, tables: str) -> DataFrame:
    """Revolving utilisation percent text as a number."""
    df = loans(spark, tables)
    return df.select("id", F.col("revol_util").alias("revol_util_text"), C.number_from_text("revol_util").alias("revol_util"))


def clean_tenure_and_term(spark: SparkSession, tables: str) -> DataFrame:
    """Employment length in years and term in months."""
    df = loans(spark, tables)
    return df.select("id", C.emp_length_years("emp_length").alias("emp_length_int"),
                     C.term_months("term").alias("term_int"))


def clean_month_dates(spark: SparkSession, tables: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Issue date and first credit line as dates."""
    df = loans(spark, tables)
    return df.select("id", C.month_year_date("issue_d", as_of).alias("issue_date"),
                     C.month_year_date("earliest_cr_line", as_of).alias("earliest_cr_line_date"))


def with_month_ages(df: DataFrame, ref: dt.date = REFERENCE_DATE, as_of: dt.date = AS_OF) -> DataFrame:
    """Add loan age and credit-line age in months before ``ref``.

    A negative credit-line age is replaced by the column maximum, taken by a
    scalar subquery.
    """
    aged = df.withColumns({
        "mths_since_issue_d": C.months_before(C.month_year_date("issue_d", as_of), ref),
        "_cr_age": C.months_before(C.month_year_date("earliest_cr_line", as_of), ref),
    })
    cr_max = aged.agg(F.max("_cr_age")).scalar()
    return aged.withColumn("mths_since_earliest_cr_line",
                           F.when(F.col("_cr_age") < 0, cr_max).otherwise(F.col("_cr_age"))).drop("_cr_age")


def months_since(spark: SparkSession, tables: str) -> DataFrame:
    """Ages in months of each loan and of its first credit line at the reference date."""
    return with_month_ages(loans(spark, tables)).select("id", "mths_since_issue_d", "mths_since_earliest_cr_line")


def imputed(df: DataFrame) -> DataFrame:
    """Fill: total_rev_hi_lim from funded_amnt, annual_inc by its mean, counts by zero."""
    mean_inc = df.agg(F.avg("annual_inc")).scalar()
    return df.withColumns({
        "total_rev_hi_lim": F.coalesce("total_rev_hi_lim", "funded_amnt"),
        "annual_inc": F.coalesce(F.col("annual_inc"), mean_inc),
        **{c: F.coalesce(F.col(c), F.lit(0)) for c in ZERO_FILL},
    })


def impute_missing(spark: SparkSession, tables: str) -> DataFrame:
    """Current loans with missing values filled by the preset rules."""
    return imputed(loans(spark, tables)).select("id", "total_rev_hi_lim", "annual_inc", *ZERO_FILL)


def group_label(col: str, groups) -> F.Column:
    expr = None
    for members in groups:
        cond = F.col(col).isin(*members)
        label = F.lit("|".join(members))
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def group_categories(spark: SparkSession, tables: str) -> DataFrame:
    """Home-ownership, state and purpose groups of every current loan."""
    df = loans(spark, tables)
    return df.select("id", group_label("home_ownership", HOME_GROUPS).alias("home_group"),
                     group_label("addr_state", STATE_GROUPS).alias("state_group"),
                     group_label("purpose", PURPOSE_GROUPS).alias("purpose_group"))


def clean_loan_table(tape: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Current loans with normalised term, utilisation, tenure and month dates."""
    cur = current_loans(tape)
    return cur.select(
        "id", "member_id", "snapshot_at", "loan_status", "loan_amnt",
        C.term_months("term").alias("term_months"),
        C.number_from_text("revol_util").alias("revol_util_pct"),
        C.emp_length_years("emp_length", lenient=True).alias("emp_length_years"),
        C.month_year_date("issue_d", as_of).alias("issue_month"),
        C.month_year_date("earliest_cr_line", as_of).alias("earliest_cr_month"))


def loan_tape_ingest(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Read the raw tape with the declared schema, keep current loans, clean and write them keyed by id.

    The clean table is written as Parquet (to ``output`` or a fresh folder under the
    shared folder) and the written table is returned.
    """
    tape = read_loan_tape(spark, table_path(tables, "loan_book"))
    clean = clean_loan_table(tape)
    target = output or new_output_dir(spark, "clean_loans")
    clean.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

DEFAULT_FLAG_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, loan_status, {BAD_SQL} AS bad,
       CASE WHEN loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)',
                                 'Does not meet the credit policy. Status:Charged Off') THEN 1 ELSE 0 END AS bad_wide,
       1 - {BAD_SQL} AS good_bad
FROM cur"""

ORIGINATION_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, loan_amnt, term, int_rate, installment, sub_grade, emp_length, home_ownership, annual_inc,
       verification_status, purpose, addr_state, dti, delinq_2yrs, fico_range_low, fico_range_high, inq_last_6mths,
       mths_since_last_delinq, open_acc, pub_rec, revol_bal, revol_util, total_acc
FROM cur"""

DROP_LEAKAGE_COLUMNS_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT * EXCLUDE (out_prncp, total_pymnt, recoveries, collection_recovery_fee, last_pymnt_d, application_type,
                  acc_now_delinq, total_rev_hi_lim, loan_status)
FROM cur"""

REVOL_UTIL_NUMBER_SQL = "TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE)"

ENGINEER_FEATURES_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id,
       CASE WHEN annual_inc = 0 THEN NULL ELSE 12 * installment / annual_inc END AS inst_to_inc_ratio,
       CASE WHEN fico_range_low + 1 = 0 THEN NULL ELSE dti / (fico_range_low + 1) END AS dti_x_fico_risk,
       {REVOL_UTIL_NUMBER_SQL} / 100 * (inq_last_6mths + 1) AS credit_hunger_index,
       CASE WHEN total_acc + 1 = 0 THEN NULL ELSE open_acc / (total_acc + 1) END AS acc_util_ratio
FROM cur"""

COERCE_NUMERIC_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, revol_util AS revol_util_text, {REVOL_UTIL_NUMBER_SQL} AS revol_util FROM cur"""

EMP_LENGTH_SQL = """CASE WHEN emp_length IN ('< 1 year', 'n/a') THEN 0 WHEN emp_length = '10+ years' THEN 10
  WHEN emp_length = '1 year' THEN 1
  WHEN regexp_matches(emp_length, '^[2-9] years$') THEN CAST(substr(emp_length, 1, 1) AS INTEGER) END"""
TERM_SQL = "TRY_CAST(regexp_extract(trim(term), '(\\d+)', 1) AS INTEGER)"

CLEAN_TENURE_AND_TERM_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, {EMP_LENGTH_SQL} AS emp_length_int, {TERM_SQL} AS term_int FROM cur"""


def _month_date_sql(col: str) -> str:
    m = (f"(strpos('JanFebMarAprMayJunJulAugSepOctNovDec', regexp_extract(trim({col}), '^([A-Z][a-z]{{2}})-([0-9]{{2}})$', 1)) + 2) / 3")
    y = f"2000 + TRY_CAST(regexp_extract(trim({col}), '^([A-Z][a-z]{{2}})-([0-9]{{2}})$', 2) AS INTEGER)"
    ok = (f"regexp_matches(trim({col}), '^([A-Z][a-z]{{2}})-([0-9]{{2}})$') AND "
          f"strpos('JanFebMarAprMayJunJulAugSepOctNovDec', regexp_extract(trim({col}), '^([A-Z][a-z]{{2}})-', 1)) % 3 = 1")
    d = f"make_date(CAST({y} AS BIGINT), CAST({m} AS BIGINT), 1)"
    return f"CASE WHEN {ok} THEN (CASE WHEN {d} > DATE '2026-01-01' THEN {d} - INTERVAL 100 YEAR ELSE {d} END)::DATE END"


CLEAN_MONTH_DATES_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, {_month_date_sql('issue_d')} AS issue_date, {_month_date_sql('earliest_cr_line')} AS earliest_cr_line_date
FROM cur"""

MONTHS_SINCE_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
d AS (SELECT id, {_month_date_sql('issue_d')} AS di, {_month_date_sql('earliest_cr_line')} AS dc FROM cur),
a AS (SELECT id, CAST(12 * (2017 - year(di)) + (12 - month(di)) AS INTEGER) AS mi,
             CAST(12 * (2017 - year(dc)) + (12 - month(dc)) AS INTEGER) AS mc FROM d)
SELECT id, mi AS mths_since_issue_d,
       CASE WHEN mc < 0 THEN (SELECT max(mc) FROM a) ELSE mc END AS mths_since_earliest_cr_line
FROM a"""

IMPUTE_MISSING_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, coalesce(total_rev_hi_lim, funded_amnt) AS total_rev_hi_lim,
       coalesce(annual_inc, (SELECT avg(annual_inc) FROM cur)) AS annual_inc,
       coalesce(acc_now_delinq, 0) AS acc_now_delinq, coalesce(total_acc, 0) AS total_acc,
       coalesce(pub_rec, 0) AS pub_rec, coalesce(open_acc, 0) AS open_acc,
       coalesce(inq_last_6mths, 0) AS inq_last_6mths, coalesce(delinq_2yrs, 0) AS delinq_2yrs
FROM cur"""


def _group_sql(col: str, groups) -> str:
    whens = " ".join(f"WHEN {col} IN ({', '.join(repr(m) for m in g)}) THEN '{'|'.join(g)}'" for g in groups)
    return f"CASE {whens} END"


GROUP_CATEGORIES_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, {_group_sql('home_ownership', HOME_GROUPS)} AS home_group, {_group_sql('addr_state', STATE_GROUPS)} AS state_group,
       {_group_sql('purpose', PURPOSE_GROUPS)} AS purpose_group
FROM cur"""

LOAN_TAPE_INGEST_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, member_id, snapshot_at, loan_status, loan_amnt, {TERM_SQL} AS term_months,
       {REVOL_UTIL_NUMBER_SQL} AS revol_util_pct,
       CASE WHEN emp_length IN ('< 1 year', 'n/a') THEN 0 WHEN emp_length = '10+ years' THEN 10
            WHEN regexp_matches(emp_length, '^[0-9]+ years?$') THEN CAST(regexp_extract(emp_length, '^([0-9]+)', 1) AS INTEGER) END
         AS emp_length_years,
       {_month_date_sql('issue_d')} AS issue_month, {_month_date_sql('earliest_cr_line')} AS earliest_cr_month
FROM cur"""
