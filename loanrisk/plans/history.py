"""What the versions of the loan tape tell about time: when loans default, and how late deliveries change past reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import month_year_date
from ..functions.labels import bad_flag
from ..sources.tables import read_table
from .cleaning import _month_date_sql
from .common import BAD_SQL, CURRENT_LOANS_SQL, loans

# Amounts are summed exactly to this many digits, so that what leaves a month again leaves no remainder.
_MONEY = "decimal(28,6)"


def default_timing_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Default hazard and cumulative default probability per grade and month on book.

    A loan is watched from its issue month to its last payment.  Loans that end without default
    count as at risk up to then, so young loans do not lower the curve (a Kaplan-Meier estimate).
    """
    issued, last = month_year_date("issue_d"), month_year_date("last_pymnt_d")
    duration = 12 * (F.year(last) - F.year(issued)) + F.month(last) - F.month(issued)
    ended = (loans(spark, tables).select("grade", duration.alias("month_on_book"), bad_flag().alias("bad"))
             .where("month_on_book >= 0").groupBy("grade", "month_on_book")
             .agg(F.count(F.lit(1)).alias("n_ended"), F.sum("bad").cast("long").alias("n_defaults")))
    # From here on one row per grade and month.
    by_grade = Window.partitionBy("grade")
    at_risk = F.sum("n_ended").over(by_grade.orderBy(F.col("month_on_book").desc()))
    hazard = F.col("n_defaults") / F.col("n_at_risk")
    survived = F.product(1 - F.col("hazard")).over(by_grade.orderBy("month_on_book"))
    return (ended.withColumn("n_at_risk", at_risk).withColumn("hazard", hazard).withColumn("cumulative_pd", 1 - survived)
            .select("grade", "month_on_book", "n_at_risk", "n_defaults", "hazard", "cumulative_pd"))


def _month_number(time: Column) -> Column:
    """Months since year 0 of a timestamp's UTC month, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(time) / 86_400_000_000).cast("int"))
    return 12 * F.year(day) + F.month(day) - 1


def month_end_restatement(spark: SparkSession, tables: str) -> DataFrame:
    """Loans, defaults and outstanding principal at each month's end, as reported then and as known now.

    A version of a loan enters a book in one month and leaves it when a newer one enters.
    Only these two changes are counted, so the work grows with the versions delivered, not with loans times months.
    """
    tape = read_table(spark, tables, "loan_book")
    versions = (tape.groupBy("id", "snapshot_at")
                .agg(F.min(F.struct("received_at", "loan_status", "out_prncp")).alias("row"))
                .select("id", "snapshot_at", bad_flag("row.loan_status").cast("long").alias("bad"),
                        F.coalesce(F.col("row.out_prncp").cast(_MONEY), F.lit(0).cast(_MONEY)).alias("outstanding"),
                        _month_number(F.col("snapshot_at")).alias("described"),
                        F.greatest(_month_number(F.col("snapshot_at")), _month_number(F.col("row.received_at"))).alias("known")))
    by_age = Window.partitionBy("id").orderBy("snapshot_at")
    newer = by_age.rowsBetween(1, Window.unboundedFollowing)
    versions = versions.withColumns({"next_described": F.lead("described").over(by_age), "next_known": F.min("known").over(newer)})

    def stay(book: str, start: str, end: str) -> list[Column]:
        """The version's entry into a book and its exit, or nothing if it never is the newest at a month's end."""
        stays = F.col(end).isNull() | (F.col(start) < F.col(end))
        return [F.when(stays & F.col(month).isNotNull(), F.struct(F.lit(book).alias("book"), F.col(month).alias("month"), F.lit(sign).alias("sign")))
                for month, sign in ((start, 1), (end, -1))]

    # "same" counts the loans whose reported version is also the restated one.
    moves = F.array_compact(F.array(*stay("restated", "described", "next_described"), *stay("reported", "known", "next_known"),
                                    *stay("same", "known", "next_described")))
    changes = versions.select("bad", "outstanding", F.inline(moves))
    books = {name: F.col("book") == name for name in ("reported", "restated", "same")}
    sums = {f"{what}_{name}": F.sum(F.when(is_book, F.col("sign") * value).otherwise(0))
            for name, is_book in books.items() for what, value in (("n_loans", F.lit(1)), ("n_bad", F.col("bad")), ("outstanding", F.col("outstanding")))}
    monthly = changes.groupBy("month").agg(*[value.alias(name) for name, value in sums.items()])
    months = versions.agg(F.min("described").alias("first"), F.max("described").alias("last")).where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("month"))
    # One row per month.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    totals = months.join(monthly, "month", "left").select("month", *[
        F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("double" if name.startswith("outstanding") else "long").alias(name) for name in sums])
    return totals.select(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"),
                         "n_loans_reported", "n_bad_reported", "outstanding_reported", "n_loans_restated", "n_bad_restated",
                         "outstanding_restated", (F.col("n_loans_restated") - F.col("n_loans_same")).alias("n_changed"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

DEFAULT_TIMING_CURVE_SQL = f"""
WITH dated AS (SELECT grade, {BAD_SQL} AS bad, {_month_date_sql('issue_d')} AS issued, {_month_date_sql('last_pymnt_d')} AS last_paid
               FROM ({CURRENT_LOANS_SQL})),
watched AS (SELECT coalesce(grade, '') AS g, grade, bad, datediff('month', issued, last_paid) AS duration FROM dated
            WHERE last_paid >= issued),
points AS (SELECT DISTINCT g, grade, duration FROM watched),
risk AS (SELECT p.grade, p.g, p.duration, count(*) AS n_at_risk, count_if(w.duration = p.duration AND bad = 1) AS n_defaults
         FROM points p JOIN watched w ON w.g = p.g AND w.duration >= p.duration GROUP BY ALL)
SELECT grade, CAST(duration AS INTEGER) AS month_on_book, n_at_risk, n_defaults, n_defaults / n_at_risk AS hazard,
       1 - product(1 - n_defaults / n_at_risk) OVER (PARTITION BY g ORDER BY duration) AS cumulative_pd
FROM risk"""

_BOOK_SQL = f"""SELECT m.month, id, snapshot_at, {BAD_SQL} AS bad, coalesce(out_prncp, 0) AS outstanding
FROM months m JOIN loan_book l ON l.snapshot_at < m.month + INTERVAL 1 MONTH {{known}}
QUALIFY row_number() OVER (PARTITION BY m.month, id ORDER BY snapshot_at DESC) = 1"""

MONTH_END_RESTATEMENT_SQL = f"""
WITH months AS (SELECT unnest(generate_series(date_trunc('month', min(snapshot_at)), date_trunc('month', max(snapshot_at)), INTERVAL 1 MONTH)) AS month
                FROM loan_book),
restated AS ({_BOOK_SQL.format(known='')}),
reported AS ({_BOOK_SQL.format(known='AND l.received_at < m.month + INTERVAL 1 MONTH')})
SELECT CAST(a.month AS DATE) AS month, count(b.id) AS n_loans_reported, CAST(coalesce(sum(b.bad), 0) AS BIGINT) AS n_bad_reported,
       coalesce(sum(b.outstanding), 0) AS outstanding_reported, count(*) AS n_loans_restated, CAST(sum(a.bad) AS BIGINT) AS n_bad_restated,
       sum(a.outstanding) AS outstanding_restated, count_if(b.snapshot_at IS DISTINCT FROM a.snapshot_at) AS n_changed
FROM restated a LEFT JOIN reported b ON a.month = b.month AND a.id = b.id GROUP BY a.month"""
