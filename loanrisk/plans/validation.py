"""Validation and monitoring jobs over stored model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scoring as S
from ..operators import metrics as M
from ..session import new_output_dir
from .common import LATEST_PD_SQL, scores

KEYS = ["model", "split"]

# Gates: (gate, metric, comparison, bound).
GATES = (
    ("auc", "auc", ">=", 0.70), ("gini", "gini", ">=", 0.40), ("ks", "ks", ">=", 0.30), ("psi", "psi", "<", 0.10),
    ("gini_loose", "gini", ">", 0.30), ("ks_loose", "ks", ">", 0.20),
)
RECALL_PASS, RECALL_WARN = 0.75, 0.60
GINI_GATE = 0.40


class GateFailure(RuntimeError):
    """A strict validation run found a model below its gate."""


def _scores(spark, tables):
    return scores(spark, tables).select("id", "model", "split", "fold", "pd", "is_bad")


def auc_gini(spark: SparkSession, tables: str) -> DataFrame:
    """Exact AUC (ties half) and Gini per stored model and split."""
    return M.auc(_scores(spark, tables), KEYS)


def ks_statistic(spark: SparkSession, tables: str) -> DataFrame:
    """KS separation (absolute and signed) per stored model and split."""
    return M.ks(_scores(spark, tables), KEYS)


def ks_curve(spark: SparkSession, tables: str) -> DataFrame:
    """KS curve points per stored model and split, first largest gap marked."""
    return M.ks_curve(_scores(spark, tables), KEYS)


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """ROC points with good as the positive class per stored model and split."""
    s = _scores(spark, tables).withColumns({"p_good": 1.0 - F.col("pd"), "is_good": 1 - F.col("is_bad")})
    return M.roc_curve(s, KEYS, score="p_good", positive="is_good")


def precision_recall_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Bad-class precision, recall and F1 at every pd threshold per stored model and split."""
    return M.precision_recall_curve(_scores(spark, tables), KEYS)


def _test(spark, tables):
    return _scores(spark, tables).filter(F.col("split") == "test")


def threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Recall sweep on test scores, up to the first threshold reaching 75% bad recall."""
    out = M.threshold_sweep(_test(spark, tables), ["model"])
    return out.select("model", "threshold", "tp", "fp", "fn", "tn", "recall_bad", "precision_bad", "f1_bad")


def operating_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Each model's operating threshold from the recall sweep."""
    out = M.operating_threshold(_test(spark, tables), ["model"])
    return out.select("model", "threshold", "recall_bad", "precision_bad", "f1_bad", "tp", "fn", "fp")


def optimal_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """P(good) thresholds maximising F1 and accuracy on out-of-fold training scores."""
    s = _scores(spark, tables).filter((F.col("split") == "train") & F.col("fold").isNotNull())
    s = s.withColumns({"p_good": 1.0 - F.col("pd"), "is_good": 1 - F.col("is_bad")})
    return M.optimal_threshold(s, ["model"])


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Actual against predicted class counts per stored model and split."""
    return M.confusion_counts(_scores(spark, tables), KEYS)


def classification_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with averages per stored model and split."""
    return M.classification_report(_scores(spark, tables), KEYS)


def calibration_table(spark: SparkSession, tables: str) -> DataFrame:
    """Mean PD against observed bad rate in ten probability bins per model (test split)."""
    return M.calibration_table(_test(spark, tables), ["model"])


def _validation_scores(spark, tables):
    s = _scores(spark, tables)
    return s.withColumn("score", S.validation_score(F.col("pd")).cast("double")).filter(F.col("score").isNotNull())


def psi(spark: SparkSession, tables: str) -> DataFrame:
    """Population stability of validation scores between train and test per model."""
    out = M.psi(_validation_scores(spark, tables), "model")
    return out.withColumn("psi_status", M.psi_status(F.col("psi")))


def score_histogram(spark: SparkSession, tables: str, n_bins: int = 39) -> DataFrame:
    """Train and test validation-score densities on shared edges per model."""
    s = _validation_scores(spark, tables).filter(F.col("split").isin("train", "test"))
    h = M.histogram(s, ["model", "split"], "score", n_bins, pooled_by="model")
    rows = s.groupBy("model", "split").agg(F.count(F.lit(1)).alias("_rows"))
    h = h.join(rows, ["model", "split"])
    return h.select("model", "split", "bin_no", "lower", "upper",
                    (F.col("n") / (F.col("_rows") * (F.col("upper") - F.col("lower")))).alias("density"))


def test_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Per model on its test split: n_test, n_bad, AUC, Gini, KS; plus train/test PSI."""
    t = _test(spark, tables)
    a = M.auc(t, ["model"])
    k = M.ks(t, ["model"]).select("model", "ks")
    p = M.psi(_validation_scores(spark, tables), "model")
    return a.join(k, "model").join(p, "model", "left").select(
        "model", F.col("n").alias("n_test"), "n_bad", "auc", "gini", "ks", "psi")


def model_gates(spark: SparkSession, tables: str) -> DataFrame:
    """Pass/fail of each model's test metrics against the gates, and graded recall."""
    m = test_metrics(spark, tables)
    op = M.operating_threshold(_test(spark, tables), ["model"]).select("model", F.col("recall_bad").alias("recall"))
    m = m.join(op, "model", "left")
    rows = []
    for gate, metric, cmp, bound in GATES:
        v = F.col(metric)
        ok = {">=": v >= bound, ">": v > bound, "<": v < bound}[cmp]
        rows.append(F.struct(F.lit(gate).alias("gate"), v.alias("value"),
                             F.when(ok, "pass").otherwise("fail").alias("status")))
    r = F.col("recall")
    rows.append(F.struct(F.lit("recall").alias("gate"), r.alias("value"),
                         F.when(r >= RECALL_PASS, "pass").when(r >= RECALL_WARN, "warn").otherwise("fail").alias("status")))
    return m.select("model", F.inline(F.array(*rows)))


def model_comparison(spark: SparkSession, tables: str, strict: bool = False, main_model: str = "logistic",
                     output: str | None = None) -> DataFrame:
    """Test AUC, Gini and KS of every model side by side; a strict run fails when the main model misses Gini 0.40."""
    t = _test(spark, tables)
    out = M.auc(t, ["model"]).join(M.ks(t, ["model"]), "model").select(
        "model", "auc", "gini", "ks", (F.col("gini") >= GINI_GATE).alias("meets_gini"))
    target = output or new_output_dir(spark, "model_comparison")
    out.write.mode("errorifexists").parquet(target)
    written = out.sparkSession.read.parquet(target)
    if strict:
        main = written.filter(F.col("model") == main_model).select("meets_gini").collect()
        if not main or not main[0]["meets_gini"]:
            raise GateFailure(f"model {main_model!r} misses the Gini gate of {GINI_GATE}")
    return written


def pd_validation_report(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Metrics table (written) with the pass/fail verdict per model; the threshold sweep is written beside it."""
    m = test_metrics(spark, tables)
    passed = (F.coalesce((F.col("auc") >= 0.70) & (F.col("gini") >= 0.40) & (F.col("ks") >= 0.30)
                         & (F.col("psi") < 0.10), F.lit(False)))
    report = m.withColumn("passed", passed)
    target = output or new_output_dir(spark, "pd_validation")
    report.write.mode("errorifexists").parquet(f"{target}/metrics")
    threshold_sweep(spark, tables).write.mode("errorifexists").parquet(f"{target}/threshold_sweep")
    return spark.read.parquet(f"{target}/metrics")


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------
_SCORES = f"s AS ({LATEST_PD_SQL})"

AUC_GINI_SQL = f"""
WITH {_SCORES},
pairs AS (SELECT a.model, a.split, count(*) FILTER (WHERE a.pd > b.pd) + 0.5 * count(*) FILTER (WHERE a.pd = b.pd) AS wins
          FROM s a JOIN s b ON a.model = b.model AND a.split = b.split AND a.is_bad = 1 AND b.is_bad = 0
          GROUP BY a.model, a.split),
n AS (SELECT model, split, count(*) AS n, sum(is_bad) AS n_bad FROM s GROUP BY model, split)
SELECT n.model, n.split, CAST(n.n AS BIGINT) AS n, CAST(n.n_bad AS BIGINT) AS n_bad,
       CASE WHEN n.n_bad > 0 AND n.n_bad < n.n THEN coalesce(p.wins, 0) / (n.n_bad * (n.n - n.n_bad)) END AS auc,
       CASE WHEN n.n_bad > 0 AND n.n_bad < n.n THEN 2 * coalesce(p.wins, 0) / (n.n_bad * (n.n - n.n_bad)) - 1 END AS gini
FROM n LEFT JOIN pairs p USING (model, split)"""

_CUM = f"""WITH {_SCORES},
d AS (SELECT model, split, pd, count(*) AS k, sum(1 - is_bad) AS g, sum(is_bad) AS b FROM s GROUP BY model, split, pd),
c AS (SELECT *, sum(k) OVER w AS ck, sum(g) OVER w AS cg, sum(b) OVER w AS cb,
             sum(k) OVER p AS nt, sum(g) OVER p AS gt, sum(b) OVER p AS bt
      FROM d WINDOW w AS (PARTITION BY model, split ORDER BY pd), p AS (PARTITION BY model, split))"""

KS_STATISTIC_SQL = f"""{_CUM}
SELECT model, split, CASE WHEN min(gt) > 0 AND min(bt) > 0 THEN max(abs(cg / gt - cb / bt)) END AS ks,
       CASE WHEN min(gt) > 0 AND min(bt) > 0 THEN max(cg / gt - cb / bt) END AS ks_signed
FROM c GROUP BY model, split"""

KS_CURVE_SQL = f"""{_CUM},
v AS (SELECT model, split, pd, ck / nt AS pop_share, cg / gt AS cum_good, cb / bt AS cum_bad, cg / gt - cb / bt AS gap
      FROM c WHERE gt > 0 AND bt > 0),
m AS (SELECT model, split, max(abs(gap)) AS mg FROM v GROUP BY model, split),
f AS (SELECT v.model, v.split, min(v.pd) AS first_pd FROM v JOIN m USING (model, split) WHERE abs(v.gap) = m.mg GROUP BY v.model, v.split)
SELECT v.model, v.split, v.pd, pop_share, cum_good, cum_bad, gap, v.pd = f.first_pd AS is_max FROM v JOIN f USING (model, split)"""

PRECISION_RECALL_CURVE_SQL = f"""WITH {_SCORES},
d AS (SELECT model, split, pd, count(*) AS k, sum(is_bad) AS b FROM s GROUP BY model, split, pd),
c AS (SELECT *, sum(k) OVER w AS ck, sum(b) OVER w AS cb, sum(b) OVER p AS bt
      FROM d WINDOW w AS (PARTITION BY model, split ORDER BY pd DESC), p AS (PARTITION BY model, split)),
v AS (SELECT model, split, pd AS threshold, cb / ck AS precision, cb / bt AS recall FROM c WHERE bt > 0)
SELECT model, split, threshold, precision, recall, 2 * precision * recall / greatest(precision + recall, 1e-9) AS f1 FROM v
UNION ALL
SELECT model, split, NULL, 1.0, 0.0, 0.0 FROM s GROUP BY model, split HAVING sum(is_bad) > 0"""

CONFUSION_MATRIX_SQL = f"""WITH {_SCORES},
g AS (SELECT DISTINCT model, split FROM s),
cells AS (SELECT * FROM (VALUES ('good', 'good'), ('good', 'bad'), ('bad', 'good'), ('bad', 'bad')) t(actual, predicted)),
l AS (SELECT model, split, CASE WHEN is_bad = 1 THEN 'bad' ELSE 'good' END AS actual,
             CASE WHEN 1 - pd >= 0.5 THEN 'good' ELSE 'bad' END AS predicted FROM s)
SELECT g.model, g.split, cells.actual, cells.predicted, CAST(count(l.model) AS BIGINT) AS n
FROM g CROSS JOIN cells LEFT JOIN l ON l.model = g.model AND l.split = g.split AND l.actual = cells.actual
     AND l.predicted = cells.predicted
GROUP BY g.model, g.split, cells.actual, cells.predicted"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_SCORES},
x AS (SELECT model, split,
             count(*) FILTER (WHERE is_bad = 0 AND 1 - pd >= 0.5) AS gg, count(*) FILTER (WHERE is_bad = 0 AND 1 - pd < 0.5) AS gb,
             count(*) FILTER (WHERE is_bad = 1 AND 1 - pd >= 0.5) AS bg, count(*) FILTER (WHERE is_bad = 1 AND 1 - pd < 0.5) AS bb,
             count(*) AS n FROM s GROUP BY model, split),
m AS (SELECT *, CASE WHEN gg + bg > 0 THEN gg / (gg + bg) ELSE 0 END AS gp, CASE WHEN gg + gb > 0 THEN gg / (gg + gb) ELSE 0 END AS gr,
             CASE WHEN bb + gb > 0 THEN bb / (bb + gb) ELSE 0 END AS bp, CASE WHEN bb + bg > 0 THEN bb / (bb + bg) ELSE 0 END AS br
      FROM x),
f AS (SELECT *, CASE WHEN gp + gr > 0 THEN 2 * gp * gr / (gp + gr) ELSE 0 END AS gf,
             CASE WHEN bp + br > 0 THEN 2 * bp * br / (bp + br) ELSE 0 END AS bf FROM m)
SELECT model, split, 'good' AS label, gp AS precision, gr AS recall, gf AS f1, CAST(gg + gb AS BIGINT) AS support FROM f
UNION ALL SELECT model, split, 'bad', bp, br, bf, CAST(bb + bg AS BIGINT) FROM f
UNION ALL SELECT model, split, 'macro avg', (gp + bp) / 2, (gr + br) / 2, (gf + bf) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model, split, 'weighted avg', (gp * (gg + gb) + bp * (bb + bg)) / n, (gr * (gg + gb) + br * (bb + bg)) / n,
                 (gf * (gg + gb) + bf * (bb + bg)) / n, CAST(n AS BIGINT) FROM f
UNION ALL SELECT model, split, 'accuracy', NULL, NULL, (gg + bb) / n, CAST(n AS BIGINT) FROM f"""

CALIBRATION_TABLE_SQL = f"""WITH {_SCORES},
t AS (SELECT model, pd, is_bad, CAST(1 + (SELECT count(*) FROM (SELECT unnest([0.1, 0.2, 0.30000000000000004, 0.4, 0.5,
         0.6000000000000001, 0.7000000000000001, 0.8, 0.9]) AS e) q WHERE q.e < s.pd) AS INTEGER) AS bin_no
      FROM s WHERE split = 'test' AND pd >= 0 AND pd <= 1)
SELECT model, bin_no, CAST(count(*) AS BIGINT) AS n, avg(pd) AS mean_pd, avg(is_bad) AS bad_rate FROM t GROUP BY model, bin_no"""

_SWEEP = f"""WITH {_SCORES},
t AS (SELECT * FROM (VALUES (0.3, 0), (0.4, 1), (0.5, 2), (0.6, 3), (0.7, 4), (0.8, 5)) v(threshold, step)),
c AS (SELECT s.model, t.threshold, t.step,
             count(*) FILTER (WHERE pd >= 1 - t.threshold::DOUBLE AND is_bad = 1) AS tp,
             count(*) FILTER (WHERE pd >= 1 - t.threshold::DOUBLE AND is_bad = 0) AS fp,
             count(*) FILTER (WHERE pd < 1 - t.threshold::DOUBLE AND is_bad = 1) AS fn,
             count(*) FILTER (WHERE pd < 1 - t.threshold::DOUBLE AND is_bad = 0) AS tn
      FROM s JOIN t ON true WHERE s.split = 'test' GROUP BY s.model, t.threshold, t.step HAVING count(*) FILTER (WHERE is_bad = 1) > 0),
r AS (SELECT *, tp / (tp + fn) AS r0, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p0 FROM c),
m AS (SELECT model, threshold::DOUBLE AS threshold, step, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
             CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn, round_even(r0, 4) AS recall_bad, round_even(p0, 4) AS precision_bad,
             round_even(CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END, 4) AS f1_bad FROM r)"""

THRESHOLD_SWEEP_SQL = f"""{_SWEEP},
stop AS (SELECT model, min(step) AS st FROM m WHERE recall_bad >= 0.75 GROUP BY model)
SELECT m.model, threshold, tp, fp, fn, tn, recall_bad, precision_bad, f1_bad
FROM m LEFT JOIN stop USING (model) WHERE stop.st IS NULL OR m.step <= stop.st"""

OPERATING_THRESHOLD_SQL = f"""{_SWEEP},
o AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY (recall_bad >= 0.75) DESC,
        CASE WHEN recall_bad >= 0.75 THEN step END, recall_bad DESC, step) AS rk FROM m)
SELECT model, threshold, recall_bad, precision_bad, f1_bad, tp, fn, fp FROM o WHERE rk = 1"""

OPTIMAL_THRESHOLD_SQL = f"""WITH {_SCORES},
t AS (SELECT 0.1::DOUBLE + i * (0.1::DOUBLE + 0.05::DOUBLE - 0.1::DOUBLE) AS th FROM range(16) r(i)),
c AS (SELECT s.model, t.th, count(*) AS n,
             count(*) FILTER (WHERE 1 - pd > t.th AND is_bad = 0) AS tp, count(*) FILTER (WHERE 1 - pd > t.th AND is_bad = 1) AS fp,
             count(*) FILTER (WHERE 1 - pd <= t.th AND is_bad = 0) AS fn, count(*) FILTER (WHERE 1 - pd <= t.th AND is_bad = 1) AS tn
      FROM s JOIN t ON true WHERE split = 'train' AND fold IS NOT NULL GROUP BY s.model, t.th),
m AS (SELECT *, CASE WHEN tp + fp = 0 OR fn + tn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END AS f1,
             (tp + tn) / n AS acc FROM c)
SELECT model, arg_max(th, (f1, -th)) AS f1_threshold, max(f1) AS best_f1,
       arg_max(th, (acc, -th)) AS accuracy_threshold, max(acc) AS best_accuracy FROM m GROUP BY model"""

MODEL_COMPARISON_SQL = f"""WITH {_SCORES},
t AS (SELECT * FROM s WHERE split = 'test'),
pairs AS (SELECT a.model, count(*) FILTER (WHERE a.pd > b.pd) + 0.5 * count(*) FILTER (WHERE a.pd = b.pd) AS wins
          FROM t a JOIN t b ON a.model = b.model AND a.is_bad = 1 AND b.is_bad = 0 GROUP BY a.model),
n AS (SELECT model, count(*) AS n, sum(is_bad) AS nb FROM t GROUP BY model),
d AS (SELECT model, pd, sum(1 - is_bad) AS g, sum(is_bad) AS b FROM t GROUP BY model, pd),
c AS (SELECT model, sum(g) OVER w / sum(g) OVER p AS fg, sum(b) OVER w / sum(b) OVER p AS fb
      FROM d WINDOW w AS (PARTITION BY model ORDER BY pd), p AS (PARTITION BY model)),
k AS (SELECT model, max(abs(fg - fb)) AS ks FROM c GROUP BY model),
a AS (SELECT n.model, CASE WHEN nb > 0 AND nb < n THEN coalesce(wins, 0) / (nb * (n - nb)) END AS auc FROM n LEFT JOIN pairs USING (model))
SELECT a.model, auc, 2 * auc - 1 AS gini, ks, 2 * auc - 1 >= 0.40 AS meets_gini FROM a JOIN k USING (model)"""
