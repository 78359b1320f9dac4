"""How the loan book and its models develop.

Losses by origination month, moves between payment statuses, drift of applicants away
from the book, loss predictions against outcomes, calibration to the long-run default
rate, and what other approval cut-offs would do.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cleaning import month_year_date
from ..functions.labels import WIDE_BAD_STATUSES, bad_flag
from ..operators.lgd_model import scenario_shift
from ..operators.metrics import psi_status
from ..operators.partial_sums import NotConvergedError
from ..operators.scorecard_model import Scorecard
from ..operators.woe import assign_bins
from ..session import materialize
from ..sources.loans import latest_scores
from ..sources.tables import read_table
from .cleaning import _month_date_sql
from .common import CURRENT_LOANS_SQL, SCORECARD_CTES_SQL, loans, scorecard
from .loss import LGD_SCENARIOS_SQL, REALIZED_LGD_SQL, defaulted_loans, lgd_model
from .scoring import decide_applications

# Shares below this count as this much in a stability index.
LEAST_SHARE = 1e-4
CUTOFFS = range(480, 701, 5)
# An application is approved from so many points above the cut-off and referred from so many below it.
APPROVE_ABOVE, REFER_BELOW = 15, 10
# One bad loan to eight good ones.
LONG_RUN_DEFAULT_RATE = 1 / 9
# The log-odds of any number strictly between 0 and 1 lie within these limits.
_SHIFT_LIMIT = 800.0


def vintage_loss_report(spark: SparkSession, tables: str) -> DataFrame:
    """Loans, bad rate, funded amount and net loss of every issue month; loans without a month form a row of their own."""
    current = loans(spark, tables).withColumn("issue_month", month_year_date("issue_d"))
    book = current.groupBy("issue_month").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum(bad_flag(wide=True)).cast("long").alias("n_bad"),
        F.sum(F.coalesce("funded_amnt", F.lit(0.0))).alias("funded"))
    losses = defaulted_loans(current).groupBy(F.col("issue_month").alias("month")).agg(F.sum(F.col("ead") * F.col("lgd")).alias("lost"))
    return (book.join(losses, F.col("issue_month").eqNullSafe(F.col("month")), "left")
            .withColumn("net_loss", F.coalesce("lost", F.lit(0.0)))
            .select("issue_month", "n_loans", "n_bad", (F.col("n_bad") / F.col("n_loans")).alias("bad_rate"), "funded", "net_loss",
                    F.try_divide("net_loss", "funded").alias("loss_rate")))


def status_roll_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Transitions between the loan statuses of neighbouring tape versions, with their share of all that leave a status."""
    versions = read_table(spark, tables, "loan_book").groupBy("id", "snapshot_at").agg(F.first("loan_status").alias("to_status"))
    in_order = Window.partitionBy("id").orderBy("snapshot_at")
    moves = (versions.withColumn("version", F.row_number().over(in_order))
             .withColumn("from_status", F.lag("to_status").over(in_order)).where("version > 1")
             .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions")))
    leaving = F.sum("n_transitions").over(Window.partitionBy("from_status"))
    return moves.select("from_status", "to_status", "n_transitions", (F.col("n_transitions") / leaving).alias("share"))


def applicant_drift_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stability index of each scorecard feature between a month's applicants and the current loans.

    Both sides are counted per bin first; only these counts are compared.
    """
    applicants = read_table(spark, tables, "applications").dropDuplicates(["application_id"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("submitted_at") / 86400).cast("int"))
    applicants = applicants.withColumn("month", F.trunc(day, "month").cast("date"))
    card = scorecard(spark, tables)
    shared = Scorecard(card.intercept, tuple(f for f in card.features if f.name in applicants.columns))
    new = (assign_bins(applicants, shared, key="month").groupBy("month", "feature", "bin")
           .agg(F.count(F.lit(1)).alias("n_new")))
    book = assign_bins(loans(spark, tables), shared).groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_book"))
    new_totals = new.groupBy("month", "feature").agg(F.sum("n_new").alias("n_applicants"))
    # Every month is compared on the bins of the book as well as on its own.
    expected = new_totals.join(book, "feature").select("month", "feature", "bin", F.lit(0).cast("long").alias("n_new"), "n_book")
    both = (new.withColumn("n_book", F.lit(0).cast("long")).unionByName(expected)
            .groupBy("month", "feature", "bin").agg(F.sum("n_new").alias("n_new"), F.sum("n_book").alias("n_book")))
    totals = both.groupBy("month", "feature").agg(F.sum("n_new").alias("n_applicants"), F.sum("n_book").alias("n_loans"))

    def share(count: str, total: str) -> F.Column:
        return F.greatest(F.coalesce(F.try_divide(F.col(count), F.col(total)), F.lit(0.0)), F.lit(LEAST_SHARE))

    a, b = share("n_new", "n_applicants"), share("n_book", "n_loans")
    return (both.join(totals, ["month", "feature"]).groupBy("month", "feature", "n_applicants")
            .agg(F.sum((a - b) * F.log(a / b)).alias("psi"))
            .select("month", "feature", "n_applicants", "psi", psi_status(F.col("psi")).alias("psi_status")))


def lgd_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted against realised loss given default of the defaulted loans, per grade."""
    defaulted = defaulted_loans(loans(spark, tables))
    log_odds = lgd_model(spark, tables).linear_predictor(defaulted) + scenario_shift("baseline")
    compared = defaulted.select("grade", "ead", "lgd", (1.0 / (1.0 + F.exp(-log_odds))).alias("predicted"))
    return compared.groupBy("grade").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("ead").alias("total_ead"),
        F.avg("lgd").alias("mean_realized"), F.avg("predicted").alias("mean_predicted"),
        (F.avg("predicted") - F.avg("lgd")).alias("bias"), F.avg(F.abs(F.col("predicted") - F.col("lgd"))).alias("mean_abs_error"),
        F.sum(F.col("ead") * F.col("lgd")).alias("realized_loss"), F.sum(F.col("ead") * F.col("predicted")).alias("predicted_loss"))


def cutoff_strategy_table(spark: SparkSession, tables: str, cutoffs=CUTOFFS) -> DataFrame:
    """Decisions, approved volume, default rate and expected loss of all applications at each approval cut-off.

    Applications are summed per score first, and there are at most 551 scores.
    """
    applications = read_table(spark, tables, "applications").dropDuplicates(["application_id"])
    decided = decide_applications(applications, scorecard(spark, tables), read_table(spark, tables, "grade_lgd"), keep=["loan_amnt"])
    per_score = decided.groupBy("score").agg(F.count(F.lit(1)).alias("n"), F.sum("loan_amnt").alias("amount"),
                                             F.sum("el").alias("el"), F.sum("pd").alias("pd"))
    approved = F.col("score") >= F.col("cutoff") + APPROVE_ABOVE
    referred = ~approved & (F.col("score") >= F.col("cutoff") - REFER_BELOW)

    def total(value: str, where: F.Column) -> F.Column:
        return F.sum(F.when(where, F.col(value)))

    sums = (per_score.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).groupBy("cutoff").agg(
        total("n", approved).alias("n_approved"), total("n", referred).alias("n_referred"),
        total("n", ~approved & ~referred).alias("n_declined"), total("amount", approved).alias("approved_amount"),
        total("el", approved).alias("approved_el"), total("pd", approved).alias("approved_pd")))
    listed = spark.createDataFrame([(c,) for c in cutoffs], "cutoff int")
    return (listed.join(sums, "cutoff", "left")
            .withColumn("approved_pd", F.try_divide("approved_pd", "n_approved"))
            .fillna(0, ["n_approved", "n_referred", "n_declined", "approved_amount", "approved_el"])
            .select("cutoff", "n_approved", "n_referred", "n_declined", "approved_amount", "approved_el", "approved_pd"))


def _shifted(pd: F.Column, shift: F.Column) -> F.Column:
    """``pd`` with its log-odds moved by ``shift``; 0 and 1 stay."""
    return F.when((pd <= 0) | (pd >= 1), pd).otherwise(1.0 / (1.0 + F.exp(-(F.log(pd / (1.0 - pd)) + shift))))


def calibration_shifts(scores: DataFrame, target: float, max_iter: int = 200) -> dict[str, float]:
    """For each ``model`` the shift of all log-odds that brings the mean ``pd`` to ``target``.

    Newton steps, halving the interval wherever a step would leave it.  All models share
    one pass over the distinct values per step.
    """
    values = materialize(scores.groupBy("model", "pd").agg(F.count(F.lit(1)).alias("n")))
    models = [r["model"] for r in values.select("model").distinct().collect()]
    shift, low, high = dict.fromkeys(models, 0.0), dict.fromkeys(models, -_SHIFT_LIMIT), dict.fromkeys(models, _SHIFT_LIMIT)
    open_models = set(models)
    for _ in range(max_iter):
        if not open_models:
            return shift
        tried = F.create_map(*[v for m in open_models for v in (F.lit(m), F.lit(shift[m]))])
        moved = values.where(F.col("model").isin(*open_models)).withColumn("p", _shifted(F.col("pd"), F.element_at(tried, F.col("model"))))
        inner = (F.col("pd") > 0) & (F.col("pd") < 1)
        for r in moved.groupBy("model").agg(
                (F.sum(F.col("n") * F.col("p")) / F.sum("n")).alias("mean"),
                (F.sum(F.when(inner, F.col("n") * F.col("p") * (1 - F.col("p"))).otherwise(0.0)) / F.sum("n")).alias("slope"),
                (F.sum(F.when(F.col("pd") >= 1, F.col("n")).otherwise(0)) / F.sum("n")).alias("least"),
                (F.sum(F.when(F.col("pd") > 0, F.col("n")).otherwise(0)) / F.sum("n")).alias("most")).collect():
            model, gap = r["model"], r["mean"] - target
            if abs(gap) < 1e-15:
                open_models.discard(model)
                continue
            if not r["least"] < target < r["most"]:
                raise ValueError(f"no shift brings the mean default probability of model {model} to {target}")
            (high if gap > 0 else low)[model] = shift[model]
            step = shift[model] - gap / r["slope"] if r["slope"] > 0 else math.inf
            new = step if low[model] < step < high[model] else (low[model] + high[model]) / 2
            if abs(new - shift[model]) <= 1e-13 * max(1.0, abs(new)):
                open_models.discard(model)
            shift[model] = new
    raise NotConvergedError(f"calibration did not settle for {sorted(open_models)}")


def calibrated_scores(spark: SparkSession, tables: str, target: float = LONG_RUN_DEFAULT_RATE) -> DataFrame:
    """Latest stored scores with ``pd_calibrated``: each model's log-odds moved so that its mean is ``target``."""
    stored = read_table(spark, tables, "model_scores").where(F.col("pd").between(0.0, 1.0))
    scores = latest_scores(stored).select("id", "model", "split", "is_bad", "pd")
    # One row per model.
    shifts = spark.createDataFrame(list(calibration_shifts(scores.select("model", "pd"), target).items()), "model string, shift double")
    return scores.join(F.broadcast(shifts), "model").withColumn("pd_calibrated", _shifted(F.col("pd"), F.col("shift")))


def through_the_cycle_calibration(spark: SparkSession, tables: str, target: float = LONG_RUN_DEFAULT_RATE) -> DataFrame:
    """Stored default probabilities with the log-odds of each model moved so that their mean is the long-run default rate."""
    return calibrated_scores(spark, tables, target).select("id", "model", "pd", "shift", "pd_calibrated")


_CURRENT_SQL = "SELECT * FROM loan_book QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_at DESC) = 1"

VINTAGE_LOSS_REPORT_SQL = f"""
WITH book AS (SELECT id, loan_status, coalesce(funded_amnt, 0) AS funded, {_month_date_sql('issue_d')} AS issue_month
              FROM ({_CURRENT_SQL})),
losses AS ({REALIZED_LGD_SQL})
SELECT issue_month, count(*) AS n_loans, count_if(book.loan_status IN {WIDE_BAD_STATUSES}) AS n_bad,
       count_if(book.loan_status IN {WIDE_BAD_STATUSES}) / count(*) AS bad_rate, sum(funded) AS funded,
       coalesce(sum(ead * lgd), 0) AS net_loss, coalesce(sum(ead * lgd), 0) / nullif(sum(funded), 0) AS loss_rate
FROM book LEFT JOIN losses USING (id) GROUP BY issue_month"""

STATUS_ROLL_RATES_SQL = """
WITH versions AS (SELECT DISTINCT id, snapshot_at, loan_status FROM loan_book),
moves AS (SELECT lag(loan_status) OVER w AS from_status, loan_status AS to_status, row_number() OVER w AS version
          FROM versions WINDOW w AS (PARTITION BY id ORDER BY snapshot_at)),
counted AS (SELECT from_status, to_status, count(*) AS n_transitions FROM moves WHERE version > 1 GROUP BY ALL)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_status) AS share FROM counted"""

_APPLICANTS_SQL = ("SELECT DISTINCT ON (application_id) application_id AS id, NULL::VARCHAR AS grade, * EXCLUDE (application_id) "
                   "FROM applications")

APPLICANT_DRIFT_REPORT_SQL = f"""
WITH book AS (WITH {SCORECARD_CTES_SQL} SELECT feature, bin, count(*) AS n FROM labelled WHERE feature <> 'grade' GROUP BY ALL),
new AS (WITH {SCORECARD_CTES_SQL.replace(CURRENT_LOANS_SQL, _APPLICANTS_SQL)}
        SELECT CAST(date_trunc('month', submitted_at) AS DATE) AS month, feature, bin, count(*) AS n
        FROM labelled JOIN cur USING (id) WHERE feature <> 'grade' GROUP BY ALL),
months AS (SELECT month, feature, sum(n) AS n_applicants FROM new GROUP BY ALL),
bins AS (SELECT month, feature, bin FROM new UNION SELECT month, feature, bin FROM months JOIN book USING (feature)),
shares AS (SELECT month, feature, n_applicants, greatest(coalesce(new.n, 0) / n_applicants, 1e-4) AS a,
                  greatest(coalesce(book.n, 0) / (SELECT sum(n) FROM book k WHERE k.feature = bins.feature), 1e-4) AS b
           FROM bins JOIN months USING (month, feature) LEFT JOIN new USING (month, feature, bin) LEFT JOIN book USING (feature, bin)),
psi AS (SELECT month, feature, CAST(n_applicants AS BIGINT) AS n_applicants, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL)
SELECT *, CASE WHEN psi < 0.10 THEN 'Stable' WHEN psi < 0.25 THEN 'Monitor' ELSE 'Unstable — retrain' END AS psi_status FROM psi"""

LGD_BACKTEST_SQL = f"""
WITH realized AS ({REALIZED_LGD_SQL}), scenarios AS ({LGD_SCENARIOS_SQL}), book AS ({_CURRENT_SQL}),
compared AS (SELECT grade, ead, realized.lgd AS r, scenarios.lgd AS p
             FROM realized JOIN scenarios USING (id) JOIN book USING (id) WHERE scenario = 'baseline')
SELECT grade, count(*) AS n_loans, sum(ead) AS total_ead, avg(r) AS mean_realized, avg(p) AS mean_predicted,
       avg(p) - avg(r) AS bias, avg(abs(p - r)) AS mean_abs_error, sum(ead * r) AS realized_loss, sum(ead * p) AS predicted_loss
FROM compared GROUP BY grade"""
