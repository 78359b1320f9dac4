"""Scorecard jobs: PD, scores, bands, decisions, contributions and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import scoring as S
from ..functions.capital import with_capital
from ..functions.labels import bad_flag
from ..operators.scorecard_model import Scorecard
from ..session import new_output_dir
from ..sources.tables import read_table
from .common import (BAD_SQL, BAND_SQL, LATEST_SCORES_SQL, SCORE_FACTOR_SQL, SCORE_OFFSET_SQL,
                     SCORECARD_CTES_SQL, loans, scorecard, scores)

MAX_REASONS = 6


def _feature_columns(df: DataFrame, card: Scorecard) -> DataFrame:
    return df.select("id", *[c for c in card.names if c in df.columns])


def scored_loans(spark: SparkSession, tables: str, keep=()) -> tuple[DataFrame, Scorecard]:
    """Current loans with log-odds of good, PD, raw and final score, band and batch decision."""
    card = scorecard(spark, tables)
    lb = loans(spark, tables)
    df = lb.select("id", *keep, *[c for c in card.names if c in lb.columns])
    df = card.with_pd(df)
    df = df.withColumn("raw_score", S.raw_score_from_log_odds(F.col("log_odds")))
    df = df.withColumn("score", S.score_from_log_odds(F.col("log_odds")))
    df = df.withColumns({"risk_band": S.risk_band(F.col("score")),
                         "decision": S.decision(F.col("score"), S.BATCH_POLICY)})
    return df, card


def predict_pd(spark: SparkSession, tables: str) -> DataFrame:
    """Log-odds of good, P(good) and PD of every current loan under the frozen scorecard."""
    card = scorecard(spark, tables)
    df = card.with_pd(_feature_columns(loans(spark, tables), card))
    return df.select("id", "log_odds", (1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("p_good"),
                     (1.0 - 1.0 / (1.0 + F.exp(-F.col("log_odds")))).alias("pd"))


def scorecard_points(spark: SparkSession, tables: str, scale: S.ScoreScale = S.SCORECARD_SCALE) -> DataFrame:
    """Points per unit of WoE (positive sign: the model predicts good) and base points."""
    card = scorecard(spark, tables)
    rows = [(f.name, f.coefficient, f.coefficient * scale.factor) for f in card.features]
    ranked = sorted(rows, key=lambda r: (-abs(r[2]), r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(ranked)}
    out = [(name, c, p, rank[name]) for name, c, p in rows]
    out.append(("_intercept", card.intercept, scale.offset + scale.factor * card.intercept, None))
    return spark.createDataFrame(out, "feature string, coefficient double, raw_points double, rank_abs int")


def credit_score(spark: SparkSession, tables: str) -> DataFrame:
    """Raw (unclipped) and final 300-850 score of every current loan."""
    df, _ = scored_loans(spark, tables)
    return df.select("id", "raw_score", "score",
                     ((F.col("raw_score") < 300) | (F.col("raw_score") > 850)).alias("clipped"))


def validation_score(spark: SparkSession, tables: str) -> DataFrame:
    """Unclipped validation score (600 at even odds) of each latest stored score."""
    s = scores(spark, tables, require_pd=False)
    return s.select("id", "model", S.validation_score(F.col("pd")).alias("score"))


def score_from_pd(spark: SparkSession, tables: str) -> DataFrame:
    """300-850 score of each latest stored PD."""
    s = scores(spark, tables, require_pd=False)
    return s.select("id", "model", "pd", S.score_from_pd(F.col("pd")).alias("score"))


def risk_band(spark: SparkSession, tables: str) -> DataFrame:
    """Risk band of each latest stored score."""
    s = scores(spark, tables, require_pd=False).select("id", "model", S.score_from_pd(F.col("pd")).alias("score"))
    return s.withColumn("risk_band", S.risk_band(F.col("score")))


def approval_decision(spark: SparkSession, tables: str) -> DataFrame:
    """Batch-policy and application-policy decisions of each latest stored score."""
    s = scores(spark, tables, require_pd=False).select("id", "model", S.score_from_pd(F.col("pd")).alias("score"))
    return s.withColumns({"decision_batch": S.decision(F.col("score"), S.BATCH_POLICY),
                          "decision_application": S.decision(F.col("score"), S.application_policy())})


def _contributions(card: Scorecard, df: DataFrame) -> DataFrame:
    """Per loan an array of (order, feature, woe, contribution) structs, in scorecard feature order."""
    df = card.with_woe(df, by="label")
    items = [F.struct(F.lit(i).alias("order"), F.lit(f.name).alias("feature"), F.col(f"woe_{f.name}").alias("woe"),
                      (F.lit(f.coefficient) * F.col(f"woe_{f.name}")).alias("contribution"))
             for i, f in enumerate(card.features)]
    return df.withColumn("_items", F.array(*items))


def top_contributions(spark: SparkSession, tables: str, k: int = MAX_REASONS) -> DataFrame:
    """The ``k`` features with the largest absolute contribution to each loan's log-odds.

    Sorting a per-loan array keeps the work inside the row: no shuffle.
    """
    card = scorecard(spark, tables)
    df = _contributions(card, _feature_columns(loans(spark, tables), card))
    ranked = F.slice(F.sort_array(F.transform("_items", lambda s: F.struct(
        (-F.abs(s["contribution"])).alias("k1"), s["order"].alias("k2"), s.alias("item")))), 1, k)
    out = df.select("id", F.posexplode(ranked).alias("pos", "e"))
    return out.select("id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("e.item.feature").alias("feature"),
                      F.col("e.item.woe").alias("woe"), F.col("e.item.contribution").alias("contribution"),
                      F.when(F.col("e.item.contribution") > 0, "favourable").otherwise("adverse").alias("direction"))


def adverse_action_reasons(spark: SparkSession, tables: str, k: int = MAX_REASONS) -> DataFrame:
    """For loans not approved, up to ``k`` features that lowered the score most (negative contributions)."""
    card = scorecard(spark, tables)
    df = _feature_columns(loans(spark, tables), card)
    df = card.with_pd(df, by="label")
    df = df.withColumn("decision", S.decision(S.score_from_log_odds(F.col("log_odds")), S.BATCH_POLICY))
    df = _contributions(card, df.filter(F.col("decision") != "Approve"))
    negative = F.filter("_items", lambda s: s["contribution"] < 0)
    ranked = F.slice(F.sort_array(F.transform(negative, lambda s: F.struct(
        s["contribution"].alias("k1"), s["order"].alias("k2"), s.alias("item")))), 1, k)
    out = df.select("id", "decision", F.posexplode(ranked).alias("pos", "e"))
    return out.select("id", (F.col("pos") + 1).cast("int").alias("rank"), "decision",
                      F.col("e.item.feature").alias("feature"), F.col("e.item.contribution").alias("contribution"))


def _band_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(name, i) for i, (name, _, _) in enumerate(S.RISK_BANDS, start=1)],
                                 "band string, band_order int")


def band_and_decision_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Count and share of current loans per risk band (all bands) and per batch decision.

    Loans are aggregated once to (band, decision) counts; the band rows, decision
    rows and the total come from that small table.
    """
    df, _ = scored_loans(spark, tables)
    cells = df.groupBy("risk_band", "decision").agg(F.count(F.lit(1)).alias("n"))
    total = cells.agg(F.sum("n")).scalar()
    bands = _band_table(spark).join(cells.groupBy(F.col("risk_band").alias("band")).agg(F.sum("n").alias("n")),
                                    "band", "left").fillna(0, ["n"])
    band_rows = bands.select(F.lit("band").alias("kind"), F.col("band").alias("label"), F.col("n").cast("long"))
    dec_rows = cells.groupBy(F.col("decision").alias("label")).agg(F.sum("n").cast("long").alias("n")).select(
        F.lit("decision").alias("kind"), "label", "n")
    out = band_rows.unionByName(dec_rows)
    return out.withColumn("pct", F.bround(100.0 * F.col("n") / total, 1))


def band_default_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Observed default rate of current loans in each risk band, empty bands listed."""
    df, _ = scored_loans(spark, tables, keep=("loan_status",))
    counts = df.groupBy(F.col("risk_band").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(bad_flag()).cast("long").alias("n_bad"))
    out = _band_table(spark).join(counts, "band", "left").fillna(0, ["n", "n_bad"])
    return out.withColumn("bad_rate", F.try_divide(F.col("n_bad"), F.col("n").cast("double")))


def score_pd_correlation(spark: SparkSession, tables: str) -> DataFrame:
    """Pearson correlation of score and PD over current loans (must be negative)."""
    df, _ = scored_loans(spark, tables)
    out = df.agg(F.count(F.lit(1)).alias("n"), F.corr(F.col("score").cast("double"), "pd").alias("correlation"))
    return out.withColumn("is_negative", F.col("correlation") < 0)


def scorecard_scoring_run(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Score every current loan, write the scored table and band/decision counts, return the scored loans."""
    df, _ = scored_loans(spark, tables)
    target = output or new_output_dir(spark, "scored_loans")
    scored = df.select("id", "pd", "score", "risk_band", "decision")
    scored.write.mode("errorifexists").parquet(f"{target}/loans")
    written = spark.read.parquet(f"{target}/loans")
    # One scan to (band, decision) pairs; both count tables come from those few rows.
    mix = written.groupBy("risk_band", "decision").agg(F.count(F.lit(1)).alias("n"))
    counts = (mix.groupBy(F.lit("band").alias("kind"), F.col("risk_band").alias("label")).agg(F.sum("n").alias("count"))
              .unionByName(mix.groupBy(F.lit("decision").alias("kind"), F.col("decision").alias("label"))
                           .agg(F.sum("n").alias("count"))))
    counts.write.mode("errorifexists").parquet(f"{target}/counts")
    return written


def decide_applications(apps: DataFrame, card: Scorecard, grade_lgd: DataFrame,
                        policy: S.DecisionPolicy | None = None, keep=()) -> DataFrame:
    """PD, score, band, decision, grade LGD, capital, EL and flags of each application (a projection).

    Columns of ``apps`` named in ``keep`` stay too.

    The grade LGD table has one row per grade, so it is compiled into a literal
    lookup by the caller-side collect in :func:`grade_lgd_map`.
    """
    policy = policy or S.application_policy()
    lgd_map = grade_lgd_map(grade_lgd)
    df = card.with_pd(apps)
    df = df.withColumn("score", S.score_from_pd(F.col("pd")))
    letter = F.when(F.col("sub_grade").isNull() | (F.col("sub_grade") == ""), F.lit("C")).otherwise(
        F.substring("sub_grade", 1, 1))
    df = df.withColumns({
        "risk_band": S.risk_band(F.col("score")), "decision": S.decision(F.col("score"), policy),
        "lgd": F.coalesce(F.try_element_at(lgd_map, letter), F.lit(0.45)) if lgd_map is not None else F.lit(0.45),
        "ead": F.col("loan_amnt"),
    })
    df = with_capital(df, "pd", "lgd", "ead")
    df = df.withColumn("el", F.col("pd") * F.col("lgd") * F.col("ead"))
    return df.select("application_id", *keep, "pd", "score", "risk_band", "decision", "lgd", "rwa", "el",
                     (F.col("pd") > 0.10).alias("pd_above_10"), (F.col("pd") > 0.20).alias("pd_above_20"),
                     (F.col("el") > 0.05 * F.col("loan_amnt")).alias("el_above_5pct"))


MAX_GRADE_ROWS = 10_000


def grade_lgd_map(grade_lgd: DataFrame):
    """The grade LGD lookup as a literal map (refusing a table beyond ``MAX_GRADE_ROWS``)."""
    rows = grade_lgd.select("grade", "lgd").limit(MAX_GRADE_ROWS + 1).collect()
    if len(rows) > MAX_GRADE_ROWS:
        raise ValueError("grade LGD table is too large to compile into a lookup")
    if not rows:
        return None
    seen = {}
    for r in rows:
        seen.setdefault(r["grade"], float(r["lgd"]))
    return F.create_map(*[v for g, l in seen.items() for v in (F.lit(g), F.lit(l))])


def application_decisioning(spark: SparkSession, tables: str) -> DataFrame:
    """Decide every new application (exact resubmissions count once)."""
    apps = read_table(spark, tables, "applications").dropDuplicates(["application_id"])
    return decide_applications(apps, scorecard(spark, tables), read_table(spark, tables, "grade_lgd"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------
SCORE_FROM_PD_SQL_EXPR = ("CASE WHEN pd IS NULL THEN NULL ELSE CAST(greatest(300, least(850, round_even(560 + (20 / ln(2)) * "
                          "ln(greatest((1 - pd) / greatest(pd, 1e-9), 0.001)), 0))) AS INTEGER) END")
SCORE_FROM_LOG_ODDS_SQL = f"CAST(greatest(300, least(850, round_even({SCORE_OFFSET_SQL} + {SCORE_FACTOR_SQL} * z, 0))) AS INTEGER)"
BATCH_DECISION_SQL = "CASE WHEN {s} >= 614 THEN 'Approve' WHEN {s} >= 604 THEN 'Refer' ELSE 'Decline' END"

PREDICT_PD_SQL = f"""
WITH {SCORECARD_CTES_SQL}
SELECT id, z AS log_odds, 1 / (1 + exp(-z)) AS p_good, 1 - 1 / (1 + exp(-z)) AS pd FROM pdz"""

CREDIT_SCORE_SQL = f"""
WITH {SCORECARD_CTES_SQL}
SELECT id, {SCORE_OFFSET_SQL} + {SCORE_FACTOR_SQL} * z AS raw_score, {SCORE_FROM_LOG_ODDS_SQL} AS score,
       ({SCORE_OFFSET_SQL} + {SCORE_FACTOR_SQL} * z) NOT BETWEEN 300 AND 850 AS clipped
FROM pdz"""

SCORECARD_SCORING_RUN_SQL = f"""
WITH {SCORECARD_CTES_SQL},
s AS (SELECT id, 1 / (1 + exp(z)) AS pd, {SCORE_FROM_LOG_ODDS_SQL} AS score FROM pdz)
SELECT id, pd, score, {BAND_SQL.format(s='score')} AS risk_band, {BATCH_DECISION_SQL.format(s='score')} AS decision FROM s"""

BAND_DEFAULT_RATES_SQL = f"""
WITH {SCORECARD_CTES_SQL},
s AS (SELECT p.id, {SCORE_FROM_LOG_ODDS_SQL} AS score, {BAD_SQL} AS bad FROM pdz p JOIN cur USING (id)),
b AS (SELECT {BAND_SQL.format(s='score')} AS band, bad FROM s),
bands AS (SELECT * FROM (VALUES ('Poor', 1), ('Unfavourable', 2), ('Below Average', 3), ('Average', 4),
                                ('Favourable', 5), ('Good', 6), ('Excellent', 7)) t(band, band_order))
SELECT bands.band, bands.band_order, CAST(count(b.band) AS BIGINT) AS n, CAST(coalesce(sum(b.bad), 0) AS BIGINT) AS n_bad,
       CASE WHEN count(b.band) > 0 THEN sum(b.bad) / count(b.band) END AS bad_rate
FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY bands.band, bands.band_order"""

BAND_AND_DECISION_MIX_SQL = f"""
WITH {SCORECARD_CTES_SQL},
s AS (SELECT {SCORE_FROM_LOG_ODDS_SQL} AS score FROM pdz),
b AS (SELECT {BAND_SQL.format(s='score')} AS band, {BATCH_DECISION_SQL.format(s='score')} AS decision FROM s),
bands AS (SELECT * FROM (VALUES ('Poor'), ('Unfavourable'), ('Below Average'), ('Average'), ('Favourable'),
                                ('Good'), ('Excellent')) t(band)),
rows AS (SELECT 'band' AS kind, bands.band AS label, CAST(count(b.band) AS BIGINT) AS n
         FROM bands LEFT JOIN b ON b.band = bands.band GROUP BY bands.band
         UNION ALL SELECT 'decision', decision, CAST(count(*) AS BIGINT) FROM b GROUP BY decision)
SELECT kind, label, n, round_even(100.0 * n / (SELECT count(*) FROM b), 1) AS pct FROM rows"""

SCORE_PD_CORRELATION_SQL = f"""
WITH {SCORECARD_CTES_SQL},
s AS (SELECT {SCORE_FROM_LOG_ODDS_SQL}::DOUBLE AS score, 1 / (1 + exp(z)) AS pd FROM pdz)
SELECT CAST(count(*) AS BIGINT) AS n, corr(score, pd) AS correlation, corr(score, pd) < 0 AS is_negative FROM s"""

TOP_CONTRIBUTIONS_SQL = f"""
WITH {SCORECARD_CTES_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, ord) AS rk FROM contrib)
SELECT id, CAST(rk AS INTEGER) AS rank, feature, woe, contribution,
       CASE WHEN contribution > 0 THEN 'favourable' ELSE 'adverse' END AS direction
FROM r WHERE rk <= 6"""

ADVERSE_ACTION_REASONS_SQL = f"""
WITH {SCORECARD_CTES_SQL},
d AS (SELECT id, {BATCH_DECISION_SQL.format(s=SCORE_FROM_LOG_ODDS_SQL)} AS decision FROM pdz),
r AS (SELECT c.id, d.decision, c.feature, c.contribution,
             row_number() OVER (PARTITION BY c.id ORDER BY c.contribution, c.ord) AS rk
      FROM contrib c JOIN d USING (id) WHERE d.decision <> 'Approve' AND c.contribution < 0)
SELECT id, CAST(rk AS INTEGER) AS rank, decision, feature, contribution FROM r WHERE rk <= 6"""

SCORECARD_POINTS_SQL = f"""
WITH c AS (SELECT feature, max(coefficient) AS coefficient FROM pd_scorecard GROUP BY feature),
p AS (SELECT feature, coefficient,
             CASE WHEN feature = '_intercept' THEN {SCORE_OFFSET_SQL} + {SCORE_FACTOR_SQL} * coefficient
                  ELSE coefficient * {SCORE_FACTOR_SQL} END AS raw_points FROM c)
SELECT feature, coefficient, raw_points,
       CASE WHEN feature <> '_intercept' THEN CAST(row_number() OVER (PARTITION BY feature = '_intercept'
            ORDER BY abs(raw_points) DESC, feature) AS INTEGER) END AS rank_abs
FROM p"""

SCORE_FROM_PD_SQL = f"""
WITH s AS ({LATEST_SCORES_SQL})
SELECT id, model, pd, {SCORE_FROM_PD_SQL_EXPR} AS score FROM s"""

VALIDATION_SCORE_SQL = f"""
WITH s AS ({LATEST_SCORES_SQL})
SELECT id, model, CASE WHEN pd > 0 AND pd < 1 THEN CAST(round_even(600 + (20 / ln(2)) * ln((1 - pd) / pd), 0) AS INTEGER) END AS score
FROM s"""

RISK_BAND_SQL = f"""
WITH s AS (SELECT id, model, {SCORE_FROM_PD_SQL_EXPR} AS score FROM ({LATEST_SCORES_SQL}))
SELECT id, model, score, CASE WHEN score IS NULL THEN NULL ELSE {BAND_SQL.format(s='score')} END AS risk_band FROM s"""

APPROVAL_DECISION_SQL = f"""
WITH s AS (SELECT id, model, {SCORE_FROM_PD_SQL_EXPR} AS score FROM ({LATEST_SCORES_SQL}))
SELECT id, model, score,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 614 THEN 'Approve' WHEN score >= 604 THEN 'Refer' ELSE 'Decline' END AS decision_batch,
       CASE WHEN score IS NULL THEN NULL WHEN score >= 565 THEN 'Approve' WHEN score >= 540 THEN 'Refer' ELSE 'Decline' END AS decision_application
FROM s"""
