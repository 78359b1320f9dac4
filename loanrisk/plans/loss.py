"""Loss-given-default, expected-loss and capital jobs over current loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.capital import with_capital
from ..functions.cleaning import clip, number_from_text
from ..functions.labels import bad_flag
from ..operators.lgd_model import LgdModel, scenario_shift
from ..operators.profile import exact_quantiles
from ..session import new_output_dir
from ..sources.tables import read_table
from .common import CURRENT_LOANS_SQL, LGD_SQL, SCORECARD_CTES_SQL, loans, scorecard, scores
from .scoring import grade_lgd_map

LGD_BOUNDS = (1e-4, 1 - 1e-4)
# Numeric covariates of the loss-given-default model.
LGD_NUMERIC = ("int_rate", "dti", "annual_inc", "loan_amnt", "revol_util", "open_acc", "pub_rec", "fico_range_low")
# Categorical covariates of the loss-given-default model.
LGD_CATEGORICAL = ("grade", "term", "home_ownership", "purpose")


def defaulted_loans(df: DataFrame) -> DataFrame:
    """Wide-bad loans with positive funded amount, with ``ead``, ``recovery_rate`` and realised ``lgd``."""
    funded = F.coalesce(F.col("funded_amnt"), F.lit(0.0))
    out = df.filter((bad_flag(wide=True) == 1) & (funded > 0)).withColumn("ead", F.col("funded_amnt"))
    net = F.coalesce(F.col("recoveries"), F.lit(0.0)) - F.coalesce(F.col("collection_recovery_fee"), F.lit(0.0))
    out = out.withColumn("recovery_rate", clip(net / F.col("ead"), 0.0, 1.0))
    return out.withColumn("lgd", clip(1.0 - F.col("recovery_rate"), *LGD_BOUNDS))


def realized_lgd(spark: SparkSession, tables: str) -> DataFrame:
    """Realised LGD of each defaulted current loan from recoveries net of collection fees."""
    return defaulted_loans(loans(spark, tables)).select("id", "loan_status", "ead", "recovery_rate", "lgd")


def lgd_model(spark: SparkSession, tables: str) -> LgdModel:
    return LgdModel.from_table(read_table(spark, tables, "lgd_model"))


def lgd_scenarios(spark: SparkSession, tables: str, scenarios=("baseline", "severe_recession")) -> DataFrame:
    """LGD of every current loan under each named scenario (unknown names are rejected)."""
    model = lgd_model(spark, tables)
    df = loans(spark, tables)
    shifts = [(name, scenario_shift(name)) for name in scenarios]
    z = model.linear_predictor(df)
    out = df.select("id", z.alias("_z"))
    per = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(s).alias("_s")) for n, s in shifts])
    out = out.select("id", "_z", F.inline(per))
    return out.select("id", "scenario", (1.0 / (1.0 + F.exp(-(F.col("_z") + F.col("_s"))))).alias("lgd"))


def lgd_by_grade(spark: SparkSession, tables: str, default_lgd: float = 0.45) -> DataFrame:
    """LGD of each uploaded loan by the first letter of its sub-grade ('C' when empty), else the default."""
    upload = read_table(spark, tables, "portfolio_upload")
    lookup = grade_lgd_map(read_table(spark, tables, "grade_lgd"))
    sub = F.col("Sub_Grade")
    letter = F.when(sub.isNull() | (sub == ""), F.lit("C")).otherwise(F.substring(sub, 1, 1))
    lgd = F.coalesce(F.try_element_at(lookup, letter), F.lit(default_lgd)) if lookup is not None else F.lit(default_lgd)
    return upload.select("Loan_ID", letter.alias("grade"), lgd.alias("lgd"))


def attach_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Exposure at default of each current loan, attached by key (inner join)."""
    exp = read_table(spark, tables, "exposures").select("id", "ead")
    return loans(spark, tables).select("id", "loan_amnt").join(exp, "id")


def expected_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Per current loan with a non-null exposure: PD, baseline and stressed LGD and EL."""
    card = scorecard(spark, tables)
    model = lgd_model(spark, tables)
    cur = loans(spark, tables)
    exp = read_table(spark, tables, "exposures").filter(F.col("ead").isNotNull()).select("id", "ead")
    df = cur.join(exp, "id")
    df = card.with_pd(df)
    z = model.linear_predictor(df)
    df = df.withColumn("_z", z).withColumns({
        "lgd_baseline": 1.0 / (1.0 + F.exp(-(F.col("_z") + scenario_shift("baseline")))),
        "lgd_stressed": 1.0 / (1.0 + F.exp(-(F.col("_z") + scenario_shift("severe_recession"))))})
    df = df.withColumns({"el_baseline": F.col("pd") * F.col("lgd_baseline") * F.col("ead"),
                         "el_stressed": F.col("pd") * F.col("lgd_stressed") * F.col("ead")})
    return df.select("id", "ead", "pd", "lgd_baseline", "lgd_stressed", "el_baseline", "el_stressed")


def summarise_losses(per_loan: DataFrame) -> DataFrame:
    tot = per_loan.agg(F.count(F.lit(1)).alias("n_loans"), F.sum("el_baseline").alias("total_el_baseline"),
                       F.sum("el_stressed").alias("total_el_stressed"),
                       F.avg("lgd_baseline").alias("mean_lgd_baseline"), F.avg("lgd_stressed").alias("mean_lgd_stressed"))
    uplift = F.when(F.col("total_el_baseline") != 0, F.col("total_el_stressed") / F.col("total_el_baseline") - 1.0)
    return tot.select("n_loans", "total_el_baseline", "total_el_stressed", uplift.alias("uplift"),
                      "mean_lgd_baseline", "mean_lgd_stressed")


def expected_loss_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Portfolio totals of baseline and stressed EL, the uplift, and mean LGD per scenario."""
    return summarise_losses(expected_losses(spark, tables))


def expected_loss_run(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write per-loan losses and their one-row totals; return the written per-loan table."""
    target = output or new_output_dir(spark, "expected_loss")
    expected_losses(spark, tables).write.mode("errorifexists").parquet(f"{target}/loans")
    written = spark.read.parquet(f"{target}/loans")
    summarise_losses(written).write.mode("errorifexists").parquet(f"{target}/totals")
    return written


def regulatory_capital(spark: SparkSession, tables: str, default_lgd: float = 0.45) -> DataFrame:
    """K and RWA of each current loan with an exposure, from its latest logistic PD and its grade LGD."""
    cur = loans(spark, tables).select("id", "grade")
    exp = read_table(spark, tables, "exposures").filter(F.col("ead").isNotNull()).select("id", "ead")
    pd = scores(spark, tables).filter(F.col("model") == "logistic").select(
        "id", F.least(F.greatest(F.col("pd"), F.lit(1e-6)), F.lit(1 - 1e-6)).alias("pd"))
    lookup = grade_lgd_map(read_table(spark, tables, "grade_lgd"))
    df = cur.join(exp, "id").join(pd, "id")
    lgd = F.coalesce(F.try_element_at(lookup, F.col("grade")), F.lit(default_lgd)) if lookup is not None else F.lit(default_lgd)
    df = with_capital(df.withColumn("lgd", lgd), "pd", "lgd", "ead", r_col="r", mf_col="maturity_factor")
    return df.select("id", "pd", "lgd", "ead", "r", "maturity_factor", "k", "rwa")


def lgd_covariates(df: DataFrame) -> DataFrame:
    """The numeric LGD covariates as doubles (utilisation text read as a number)."""
    return df.withColumns({c: (number_from_text(c) if dict(df.dtypes).get(c) == "string" else F.col(c).cast("double"))
                           for c in LGD_NUMERIC})


def standardization(defaulted: DataFrame, columns=LGD_NUMERIC, floor: float = 1e-8) -> DataFrame:
    """Per covariate: exact median, then mean and sample deviation (floored) of the median-filled values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).alias("x")) for c in columns])
    long = defaulted.select(F.inline(pairs))
    med = exact_quantiles(long.filter(F.col("x").isNotNull()), "covariate", "x", [0.5]).select(
        "covariate", F.col("value").alias("median"))
    names = defaulted.sparkSession.createDataFrame([(c,) for c in columns], "covariate string")
    med = names.join(med, "covariate", "left")
    filled = long.join(F.broadcast(med), "covariate").withColumn("x", F.coalesce("x", "median"))
    stats = filled.groupBy("covariate").agg(F.avg("x").alias("mean"), F.stddev_samp("x").alias("_sd"))
    return med.join(stats, "covariate", "left").select(
        "covariate", "median", "mean", F.greatest(F.coalesce("_sd", F.lit(0.0)), F.lit(floor)).alias("std"))


def standardize(spark: SparkSession, tables: str) -> DataFrame:
    """Z-score scaling of the numeric LGD covariates fitted on defaulted loans."""
    d = lgd_covariates(defaulted_loans(loans(spark, tables)))
    return standardization(d).select("covariate", "mean", "std")


def lgd_design(defaulted: DataFrame):
    """Design of the LGD beta regression: intercept, z-scored covariates, first-level-dropped indicators.

    Returns (design DataFrame with ``y``, term columns, scaling rows, indicator terms).
    """
    d = lgd_covariates(defaulted)
    scaling = standardization(d).collect()  # one row per covariate
    cols = {"_intercept": F.lit(1.0)}
    for r in scaling:
        x = F.coalesce(F.col(r["covariate"]), F.lit(r["median"]))
        cols[r["covariate"]] = (x - F.lit(r["mean"])) / F.lit(r["std"]) if r["mean"] is not None else F.lit(0.0)
    levels = d.select(F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v"))
                                         for c in LGD_CATEGORICAL]))).filter(F.col("v").isNotNull()).distinct().collect()
    per: dict = {}
    for r in levels:
        per.setdefault(r["c"], []).append(r["v"])
    indicator_terms = []
    for c in LGD_CATEGORICAL:
        for level in sorted(per.get(c, []))[1:]:
            term = f"{c}={level}"
            indicator_terms.append(term)
            cols[term] = F.coalesce((F.col(c) == level).cast("double"), F.lit(0.0))
    design = d.select(*[v.alias(k) for k, v in cols.items()], F.col("lgd").alias("y"))
    return design, list(cols), scaling, indicator_terms


def fit_lgd_model(defaulted: DataFrame) -> DataFrame:
    """Fitted LGD model table: (term, coefficient, center, scale), with ``_phi`` last."""
    from ..operators.beta_regression import fit_beta_regression
    design, terms, scaling, _ = lgd_design(defaulted)
    fit = fit_beta_regression(design, terms, "y")
    scale = {r["covariate"]: (r["mean"], r["std"]) for r in scaling}
    rows = [(t, float(b), *(scale.get(t, (None, None)))) for t, b in zip(terms, fit.beta)]
    rows.append(("_phi", float(fit.phi), None, None))
    return defaulted.sparkSession.createDataFrame(rows, "term string, coefficient double, center double, scale double")


def lgd_model_fit(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Fit the beta regression of realised LGD on defaulted current loans and save the model table."""
    from ..sources.model_store import load_model_table, save_model_table
    table = fit_lgd_model(defaulted_loans(loans(spark, tables)))
    store = output or new_output_dir(spark, "models")
    save_model_table(table, store, "lgd_model")
    return load_model_table(spark, store, "lgd_model")


def model_artifact_roundtrip(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Save the frozen PD and LGD tables to a model store, reload them and score current loans with the copies."""
    from ..operators.scorecard_model import Scorecard
    from ..sources.model_store import load_model_table, save_model_table
    target = store or new_output_dir(spark, "model_store")
    save_model_table(read_table(spark, tables, "pd_scorecard"), target, "pd_scorecard")
    save_model_table(read_table(spark, tables, "lgd_model"), target, "lgd_model")
    card = Scorecard.from_table(load_model_table(spark, target, "pd_scorecard"))
    model = LgdModel.from_table(load_model_table(spark, target, "lgd_model"))
    df = card.with_pd(loans(spark, tables))
    return df.select("id", "pd", model.lgd(df).alias("lgd"))


def aligned_lgd_design(df: DataFrame, terms, scaling, key: str = "id") -> DataFrame:
    """Score-time LGD design of ``df`` in the training column order.

    Covariates are median-filled and z-scored with the training statistics;
    indicator terms ``column=level`` are 1 on that level and 0 otherwise, so a level
    unseen in training gives all zeros and a training level absent now is a zero column.
    """
    d = lgd_covariates(df)
    stats = {r["covariate"]: r for r in scaling}
    cols = []
    for t in terms:
        if t == "_intercept":
            cols.append(F.lit(1.0).alias(t))
        elif t in stats:
            r = stats[t]
            x = F.coalesce(F.col(t), F.lit(r["median"]))
            cols.append(((x - F.lit(r["mean"])) / F.lit(r["std"])).alias(t) if r["mean"] is not None else F.lit(0.0).alias(t))
        else:
            column, level = t.split("=", 1)
            cols.append(F.coalesce((F.col(column) == level).cast("double"), F.lit(0.0)).alias(t))
    return d.select(key, *cols)


def aligned_design_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """The LGD design of every current loan, aligned to the columns fitted on defaulted loans."""
    cur = loans(spark, tables)
    _, terms, scaling, _ = lgd_design(defaulted_loans(cur))
    return aligned_lgd_design(cur, terms, scaling)


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------
_WIDE_BAD_SQL = ("loan_status IN ('Charged Off', 'Default', 'Late (31-120 days)', "
                 "'Does not meet the credit policy. Status:Charged Off')")

REALIZED_LGD_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
d AS (SELECT id, loan_status, funded_amnt AS ead,
             greatest(0, least(1, (coalesce(recoveries, 0) - coalesce(collection_recovery_fee, 0)) / funded_amnt)) AS recovery_rate
      FROM cur WHERE {_WIDE_BAD_SQL} AND coalesce(funded_amnt, 0) > 0)
SELECT id, loan_status, ead, recovery_rate, greatest(1e-4, least(1 - 1e-4, 1 - recovery_rate)) AS lgd FROM d"""

STANDARDIZE_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL}),
d AS (SELECT int_rate, dti, annual_inc, loan_amnt, TRY_CAST(regexp_replace(trim(revol_util), '%$', '') AS DOUBLE) AS revol_util,
             open_acc::DOUBLE AS open_acc, pub_rec::DOUBLE AS pub_rec, fico_range_low::DOUBLE AS fico_range_low
      FROM cur WHERE {_WIDE_BAD_SQL} AND funded_amnt > 0),
l AS (UNPIVOT d ON int_rate, dti, annual_inc, loan_amnt, revol_util, open_acc, pub_rec, fico_range_low
      INTO NAME covariate VALUE x),
names AS (SELECT * FROM (VALUES ('int_rate'), ('dti'), ('annual_inc'), ('loan_amnt'), ('revol_util'), ('open_acc'),
                                ('pub_rec'), ('fico_range_low')) t(covariate)),
med AS (SELECT covariate, quantile_cont(x, 0.5) AS median FROM l GROUP BY covariate),
n AS (SELECT count(*) AS rows FROM d),
filled AS (SELECT m.covariate, coalesce(v.x, m.median) AS x FROM med m,
           LATERAL (SELECT CASE m.covariate WHEN 'int_rate' THEN int_rate WHEN 'dti' THEN dti WHEN 'annual_inc' THEN annual_inc
                     WHEN 'loan_amnt' THEN loan_amnt WHEN 'revol_util' THEN revol_util WHEN 'open_acc' THEN open_acc
                     WHEN 'pub_rec' THEN pub_rec ELSE fico_range_low END AS x FROM d) v)
SELECT covariate, avg(x) AS mean, greatest(coalesce(stddev_samp(x), 0), 1e-8) AS std FROM filled GROUP BY covariate"""

LGD_SCENARIOS_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT id, 'baseline' AS scenario, {LGD_SQL.format(src='cur', shift='0')} AS lgd FROM cur
UNION ALL
SELECT id, 'severe_recession', {LGD_SQL.format(src='cur', shift='0.55')} FROM cur"""

LGD_BY_GRADE_SQL = """
SELECT p.Loan_ID, g.grade, coalesce(l.lgd, 0.45) AS lgd
FROM portfolio_upload p,
     LATERAL (SELECT CASE WHEN p.Sub_Grade IS NULL OR p.Sub_Grade = '' THEN 'C' ELSE substr(p.Sub_Grade, 1, 1) END AS grade) g
     LEFT JOIN grade_lgd l ON l.grade = g.grade"""

ATTACH_EXPOSURE_SQL = f"""
WITH cur AS ({CURRENT_LOANS_SQL})
SELECT cur.id, cur.loan_amnt, e.ead FROM cur JOIN exposures e USING (id)"""

_LOSSES_SQL = f"""WITH {SCORECARD_CTES_SQL},
x AS (SELECT c.id, c.int_rate, c.dti, c.term, e.ead, 1 / (1 + exp(p.z)) AS pd
      FROM cur c JOIN exposures e USING (id) JOIN pdz p USING (id) WHERE e.ead IS NOT NULL),
y AS (SELECT id, ead, pd, {LGD_SQL.format(src='x', shift='0')} AS lgd_baseline,
             {LGD_SQL.format(src='x', shift='0.55')} AS lgd_stressed FROM x),
per AS (SELECT id, ead, pd, lgd_baseline, lgd_stressed, pd * lgd_baseline * ead AS el_baseline,
               pd * lgd_stressed * ead AS el_stressed FROM y)"""

EXPECTED_LOSS_RUN_SQL = f"""{_LOSSES_SQL}
SELECT * FROM per"""

EXPECTED_LOSS_SUMMARY_SQL = f"""{_LOSSES_SQL}
SELECT CAST(count(*) AS BIGINT) AS n_loans, sum(el_baseline) AS total_el_baseline, sum(el_stressed) AS total_el_stressed,
       CASE WHEN sum(el_baseline) <> 0 THEN sum(el_stressed) / sum(el_baseline) - 1 END AS uplift,
       avg(lgd_baseline) AS mean_lgd_baseline, avg(lgd_stressed) AS mean_lgd_stressed
FROM per"""
