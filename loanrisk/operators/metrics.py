"""Discrimination, calibration and stability metrics of scored loans.

Every metric works on a scored table with group columns (for example model and
split), a score column and a 0/1 ``is_bad`` label, so that all models, splits and
folds are evaluated in one job.  Scores are first aggregated to one row per
distinct value (ties move together, and a hot value costs one row), then running
totals come from the bucketed :func:`cumulative_sums`.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .cumulative import cumulative_sums

LABEL = "is_bad"


def score_counts(df: DataFrame, keys, score: str, label: str = LABEL) -> DataFrame:
    """One row per (keys, distinct score): rows, bads and goods."""
    return df.groupBy(*keys, score).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(label)).cast("long").alias("n_bad"),
        F.sum(1 - F.col(label)).cast("long").alias("n_good"))


def _with_totals(df: DataFrame, keys) -> DataFrame:
    totals = df.groupBy(*keys).agg(F.sum("n").alias("_tot_n"), F.sum("n_bad").alias("_tot_bad"),
                                   F.sum("n_good").alias("_tot_good"))
    return df.join(F.broadcast(totals), list(keys))


def auc(df: DataFrame, keys, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Exact AUC of ``score`` for the bad class (ties count one half) and Gini = 2 AUC - 1."""
    return auc_from_counts(score_counts(df, keys, score, label), keys, score)


def auc_from_counts(counts: DataFrame, keys, score: str) -> DataFrame:
    """:func:`auc` from rows already carrying ``n_bad`` and ``n_good`` (one score may repeat).

    Lets a table of weighted rows, such as a compressed design, be evaluated
    without expanding it back to one row per loan.
    """
    counts = counts.groupBy(*keys, score).agg(
        F.sum("n_bad").cast("long").alias("n_bad"), F.sum("n_good").cast("long").alias("n_good"))
    counts = counts.withColumn("n", F.col("n_bad") + F.col("n_good"))
    counts = cumulative_sums(counts, keys, score, ["n_good"])
    contrib = counts.withColumn("_c", F.col("n_bad") * (F.col("cum_n_good") - F.col("n_good") / 2.0))
    agg = contrib.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n"), F.sum("n_bad").cast("long").alias("n_bad"),
        F.sum("n_good").alias("_g"), F.sum("_c").alias("_s"))
    both = (F.col("n_bad") > 0) & (F.col("_g") > 0)
    out = agg.withColumn("auc", F.when(both, F.col("_s") / (F.col("n_bad").cast("double") * F.col("_g"))))
    return out.withColumn("gini", 2.0 * F.col("auc") - 1.0).drop("_g", "_s")


def ks_points(df: DataFrame, keys, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Per (keys, distinct score ascending): population, good and bad cumulative shares."""
    counts = cumulative_sums(score_counts(df, keys, score, label), keys, score, ["n", "n_good", "n_bad"])
    counts = _with_totals(counts, keys)
    return counts.select(
        *keys, score,
        (F.col("cum_n") / F.col("_tot_n")).alias("pop_share"),
        F.try_divide(F.col("cum_n_good"), F.col("_tot_good").cast("double")).alias("cum_good"),
        F.try_divide(F.col("cum_n_bad"), F.col("_tot_bad").cast("double")).alias("cum_bad"),
        "_tot_good", "_tot_bad")


def ks(df: DataFrame, keys, score: str = "pd", label: str = LABEL) -> DataFrame:
    """KS = max |F_good - F_bad| and the signed max of F_good - F_bad over distinct scores."""
    pts = ks_points(df, keys, score, label).withColumn("_gap", F.col("cum_good") - F.col("cum_bad"))
    agg = pts.groupBy(*keys).agg(F.max(F.abs("_gap")).alias("ks"), F.max("_gap").alias("ks_signed"),
                                 F.min("_tot_good").alias("_G"), F.min("_tot_bad").alias("_B"))
    both = (F.col("_G") > 0) & (F.col("_B") > 0)
    return agg.select(*keys, F.when(both, F.col("ks")).alias("ks"),
                      F.when(both, F.col("ks_signed")).alias("ks_signed"))


def ks_curve(df: DataFrame, keys, score: str = "pd", label: str = LABEL) -> DataFrame:
    """KS curve points with the first point of largest absolute gap marked."""
    pts = (ks_points(df, keys, score, label)
           .filter((F.col("_tot_good") > 0) & (F.col("_tot_bad") > 0))
           .withColumn("gap", F.col("cum_good") - F.col("cum_bad")))
    best = pts.groupBy(*keys).agg(F.max(F.abs("gap")).alias("_m"))
    first = (pts.join(best, list(keys)).filter(F.abs("gap") == F.col("_m"))
             .groupBy(*keys).agg(F.min(score).alias("_t")))
    out = pts.join(first, list(keys))
    return out.select(*keys, score, "pop_share", "cum_good", "cum_bad", "gap",
                      (F.col(score) == F.col("_t")).alias("is_max"))


def roc_curve(df: DataFrame, keys, score: str = "p_good", positive: str = "is_good") -> DataFrame:
    """ROC points with ``positive`` as the positive class over descending ``score`` thresholds.

    The origin comes first (point 0); interior points collinear with both
    neighbours are dropped before numbering; the first and last thresholds stay.
    """
    counts = df.groupBy(*keys, score).agg(F.sum(F.col(positive)).cast("long").alias("_pos"),
                                          F.sum(1 - F.col(positive)).cast("long").alias("_neg"))
    cum = cumulative_sums(counts, keys, score, ["_pos", "_neg"], descending=True, index_col="_idx")
    totals = counts.groupBy(*keys).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"),
                                       F.count(F.lit(1)).alias("_m"))
    cum = cum.join(F.broadcast(totals), list(keys)).filter((F.col("_P") > 0) & (F.col("_N") > 0))
    nxt = cum.select(*keys, (F.col("_idx") - 1).alias("_idx"), F.col("_pos").alias("_pos_next"),
                     F.col("_neg").alias("_neg_next"))
    joined = cum.join(nxt, list(keys) + ["_idx"], "left")
    interior = (F.col("_idx") > 1) & (F.col("_idx") < F.col("_m"))
    collinear = (F.col("_pos_next") == F.col("_pos")) & (F.col("_neg_next") == F.col("_neg"))
    kept = joined.filter(~(interior & F.coalesce(collinear, F.lit(False))))
    numbered = cumulative_sums(kept.withColumn("_k", F.lit(1)).select(*keys, "_idx", "_k", score, "cum__pos",
                                                                      "cum__neg", "_P", "_N"),
                               keys, "_idx", ["_k"], prefix="pt")
    points = numbered.select(*keys, F.col("pt_k").cast("int").alias("point_no"), F.col(score).alias("threshold"),
                             (F.col("cum__neg") / F.col("_N")).alias("fpr"),
                             (F.col("cum__pos") / F.col("_P")).alias("tpr"))
    origin = totals.filter((F.col("_P") > 0) & (F.col("_N") > 0)).select(
        *keys, F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return points.unionByName(origin)


def precision_recall_curve(df: DataFrame, keys, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Bad-class precision, recall and F1 for flagging score >= t at every distinct t, plus the end point."""
    cum = cumulative_sums(score_counts(df, keys, score, label), keys, score, ["n", "n_bad"], descending=True)
    cum = _with_totals(cum, keys).filter(F.col("_tot_bad") > 0)
    p = F.col("cum_n_bad") / F.col("cum_n")
    r = F.col("cum_n_bad") / F.col("_tot_bad")
    pts = cum.select(*keys, F.col(score).alias("threshold"), p.alias("precision"), r.alias("recall"))
    pts = pts.withColumn("f1", 2 * F.col("precision") * F.col("recall")
                         / F.greatest(F.col("precision") + F.col("recall"), F.lit(1e-9)))
    ends = (df.groupBy(*keys).agg(F.sum(label).alias("_b")).filter(F.col("_b") > 0)
            .select(*keys, F.lit(None).cast("double").alias("threshold"), F.lit(1.0).alias("precision"),
                    F.lit(0.0).alias("recall"), F.lit(0.0).alias("f1")))
    return pts.unionByName(ends)


# --- threshold sweeps ------------------------------------------------------------------------

# Approval thresholds of the recall sweep; a loan is flagged bad when pd >= 1 - t.
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7, 0.8)
RECALL_TARGET = 0.75


def _stack(cols_per_row, names, keys) -> F.Column:
    return F.inline(F.array(*[F.struct(*[c.alias(n) for c, n in zip(row, names)]) for row in cols_per_row]))


def threshold_grid(df: DataFrame, keys, thresholds=SWEEP_THRESHOLDS, score: str = "pd",
                   label: str = LABEL) -> DataFrame:
    """Confusion counts and rounded bad-class metrics at each threshold, in one pass (no join)."""
    aggs = []
    for i, t in enumerate(thresholds):
        cut = 1.0 - t
        flagged = F.col(score) >= F.lit(cut)
        bad = F.col(label) == 1
        aggs += [F.count_if(flagged & bad).alias(f"tp{i}"), F.count_if(flagged & ~bad).alias(f"fp{i}"),
                 F.count_if(~flagged & bad).alias(f"fn{i}"), F.count_if(~flagged & ~bad).alias(f"tn{i}")]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = [[F.lit(float(t)), F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}"), F.col(f"tn{i}"), F.lit(i)]
            for i, t in enumerate(thresholds)]
    long = wide.select(*keys, _stack(rows, ["threshold", "tp", "fp", "fn", "tn", "step"], keys))
    recall = F.try_divide(F.col("tp"), (F.col("tp") + F.col("fn")).cast("double"))
    precision = F.coalesce(F.try_divide(F.col("tp"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    long = long.withColumns({"_r": recall, "_p": precision})
    f1 = F.coalesce(F.try_divide(2 * F.col("_p") * F.col("_r"), F.col("_p") + F.col("_r")), F.lit(0.0))
    return long.select(*keys, "threshold", "step", "tp", "fp", "fn", "tn",
                       F.bround(F.col("_r"), 4).alias("recall_bad"), F.bround(F.col("_p"), 4).alias("precision_bad"),
                       F.bround(f1, 4).alias("f1_bad"))


def threshold_sweep(df: DataFrame, keys, target: float = RECALL_TARGET, **kw) -> DataFrame:
    """Sweep rows in threshold order up to and including the first reaching ``target`` recall."""
    grid = threshold_grid(df, keys, **kw).filter((F.col("tp") + F.col("fn")) > 0)
    first = grid.filter(F.col("recall_bad") >= target).groupBy(*keys).agg(F.min("step").alias("_stop"))
    out = grid.join(first, list(keys), "left").filter(F.col("_stop").isNull() | (F.col("step") <= F.col("_stop")))
    return out.drop("_stop")


def operating_threshold(df: DataFrame, keys, target: float = RECALL_TARGET, **kw) -> DataFrame:
    """The first threshold whose rounded recall meets ``target``, else the first with the highest recall."""
    grid = threshold_grid(df, keys, **kw).filter((F.col("tp") + F.col("fn")) > 0)
    meets = (F.col("recall_bad") >= target).cast("int")
    key = F.struct(meets.alias("m"), F.when(meets == 1, -F.col("step")).otherwise(F.lit(0)).alias("s"),
                   F.col("recall_bad").alias("r"), (-F.col("step")).alias("s2"))
    best = grid.groupBy(*keys).agg(F.max_by(F.struct(*grid.columns), key).alias("b"))
    return best.select("b.*").drop("step")


def optimal_threshold(df: DataFrame, keys, thresholds=None, score: str = "p_good", positive: str = "is_good") -> DataFrame:
    """Thresholds on P(good) maximising good-class F1 and accuracy (predict good when p > t)."""
    if thresholds is None:
        thresholds = np.arange(0.1, 0.9, 0.05).tolist()  # floating steps: the second is 0.15000000000000002
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, t in enumerate(thresholds):
        pred = F.col(score) > F.lit(float(t))
        pos = F.col(positive) == 1
        aggs += [F.count_if(pred & pos).alias(f"tp{i}"), F.count_if(pred & ~pos).alias(f"fp{i}"),
                 F.count_if(~pred & pos).alias(f"fn{i}"), F.count_if(~pred & ~pos).alias(f"tn{i}")]
    wide = df.groupBy(*keys).agg(*aggs)
    rows = [[F.lit(float(t)), F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}"), F.col(f"tn{i}")]
            for i, t in enumerate(thresholds)]
    long = wide.select(*keys, "n", _stack(rows, ["t", "tp", "fp", "fn", "tn"], keys))
    one_class = ((F.col("tp") + F.col("fp")) == 0) | ((F.col("fn") + F.col("tn")) == 0)
    p = F.coalesce(F.try_divide(F.col("tp"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("tp"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0))
    long = long.withColumns({"_p": p, "_r": r})
    f1 = F.coalesce(F.try_divide(2 * F.col("_p") * F.col("_r"), F.col("_p") + F.col("_r")), F.lit(0.0))
    long = long.withColumns({"f1": F.when(one_class, F.lit(0.0)).otherwise(f1),
                             "acc": (F.col("tp") + F.col("tn")) / F.col("n")})
    agg = long.groupBy(*keys).agg(
        F.max_by(F.struct("t", "f1"), F.struct("f1", -F.col("t"))).alias("bf"),
        F.max_by(F.struct("t", "acc"), F.struct("acc", -F.col("t"))).alias("ba"))
    return agg.select(*keys, F.col("bf.t").alias("f1_threshold"), F.col("bf.f1").alias("best_f1"),
                      F.col("ba.t").alias("accuracy_threshold"), F.col("ba.acc").alias("best_accuracy"))


def confusion_counts(df: DataFrame, keys, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Actual x predicted counts (predict good when 1 - pd >= 0.5); all four cells present."""
    pred_good = (1.0 - F.col(score)) >= 0.5
    bad = F.col(label) == 1
    cells = [("good", "good", ~bad & pred_good), ("good", "bad", ~bad & ~pred_good),
             ("bad", "good", bad & pred_good), ("bad", "bad", bad & ~pred_good)]
    wide = df.groupBy(*keys).agg(*[F.count_if(c).alias(f"c{i}") for i, (_, _, c) in enumerate(cells)])
    rows = [[F.lit(a), F.lit(p), F.col(f"c{i}")] for i, (a, p, _) in enumerate(cells)]
    return wide.select(*keys, _stack(rows, ["actual", "predicted", "n"], keys))


def classification_report(df: DataFrame, keys, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted averages."""
    cm = confusion_counts(df, keys, score, label)
    wide = cm.groupBy(*keys).agg(*[
        F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("n"))).alias(f"{a}_{p}")
        for a in ("good", "bad") for p in ("good", "bad")])
    n = F.col("good_good") + F.col("good_bad") + F.col("bad_good") + F.col("bad_bad")

    def cls(c, o):
        correct = F.col(f"{c}_{c}")
        predicted = correct + F.col(f"{o}_{c}")
        support = correct + F.col(f"{c}_{o}")
        p = F.coalesce(F.try_divide(correct, predicted.cast("double")), F.lit(0.0))
        r = F.coalesce(F.try_divide(correct, support.cast("double")), F.lit(0.0))
        f = F.coalesce(F.try_divide(2 * p * r, p + r), F.lit(0.0))
        return p, r, f, support

    gp, gr, gf, gs = cls("good", "bad")
    bp, br, bf, bs = cls("bad", "good")
    wide = wide.withColumns({"gp": gp, "gr": gr, "gf": gf, "gs": gs, "bp": bp, "br": br, "bf": bf, "bs": bs,
                             "nn": n})
    wt = lambda g, b: (F.col(g) * F.col("gs") + F.col(b) * F.col("bs")) / F.col("nn")
    acc = (F.col("good_good") + F.col("bad_bad")) / F.col("nn")
    rows = [
        [F.lit("good"), F.col("gp"), F.col("gr"), F.col("gf"), F.col("gs")],
        [F.lit("bad"), F.col("bp"), F.col("br"), F.col("bf"), F.col("bs")],
        [F.lit("macro avg"), (F.col("gp") + F.col("bp")) / 2, (F.col("gr") + F.col("br")) / 2,
         (F.col("gf") + F.col("bf")) / 2, F.col("nn")],
        [F.lit("weighted avg"), wt("gp", "bp"), wt("gr", "br"), wt("gf", "bf"), F.col("nn")],
        [F.lit("accuracy"), F.lit(None).cast("double"), F.lit(None).cast("double"), acc, F.col("nn")],
    ]
    out = wide.select(*keys, _stack(rows, ["label", "precision", "recall", "f1", "support"], keys))
    return out.withColumn("support", F.col("support").cast("long"))


def calibration_table(df: DataFrame, keys, n_bins: int = 10, score: str = "pd", label: str = LABEL) -> DataFrame:
    """Mean score against observed bad rate in equal-width right-closed bins of [0, 1]; empty bins omitted."""
    edges = np.linspace(0.0, 1.0, n_bins + 1)
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]])
    s = F.col(score)
    binned = (df.filter((s >= 0) & (s <= 1))
              .withColumn("bin_no", (F.size(F.filter(inner, lambda e: e < s)) + 1).cast("int")))
    return binned.groupBy(*keys, "bin_no").agg(F.count(F.lit(1)).alias("n"), F.avg(score).alias("mean_pd"),
                                               F.avg(F.col(label).cast("double")).alias("bad_rate"))


# --- score distributions --------------------------------------------------------------------

def _edge_table(spark: SparkSession, ranges: dict, n_edges: int, equal_pad: float | None):
    """Per group key, numpy.linspace edges over (min, max), as a small DataFrame."""
    out = []
    for key, (mn, mx) in ranges.items():
        lo, hi = (mn - equal_pad, mx + equal_pad) if (equal_pad is not None and mn == mx) else (mn, mx)
        out.append((key, [float(e) for e in np.linspace(lo, hi, n_edges)]))
    return out


def psi(df: DataFrame, group: str, split_col: str = "split", score: str = "score", n_bins: int = 10,
        floor: float = 1e-4, base: str = "train", compare: str = "test") -> DataFrame:
    """Population stability index of ``compare`` against ``base`` per ``group`` that has scores in both.

    Bins are right-closed over numpy.linspace(pooled min, pooled max, n_bins + 1);
    values equal to the pooled minimum fall in no bin and leave both denominators;
    shares are floored (not renormalised).
    """
    spark = df.sparkSession
    both = df.filter(F.col(split_col).isin(base, compare) & F.col(score).isNotNull())
    ranges = {r[group]: (float(r["mn"]), float(r["mx"])) for r in both.groupBy(group).agg(
        F.min(score).alias("mn"), F.max(score).alias("mx"), F.count_distinct(split_col).alias("splits")).collect()
        if r["splits"] == 2}
    rows = _edge_table(spark, ranges, n_bins + 1, None)
    if not rows:
        return spark.createDataFrame([], f"{group} string, psi double")
    edges = spark.createDataFrame(rows, f"{group} string, _edges array<double>")
    s = F.col(score).cast("double")
    binned = (both.join(F.broadcast(edges), group)
              .withColumn("_bin", F.size(F.filter(F.slice("_edges", 2, n_bins - 1), lambda e: e < s)) + 1)
              .filter(s > F.element_at("_edges", 1)))
    counts = binned.groupBy(group, "_bin").agg(F.count_if(F.col(split_col) == base).alias("_nb"),
                                               F.count_if(F.col(split_col) == compare).alias("_nc"))
    totals = counts.groupBy(group).agg(F.sum("_nb").alias("_tot_b"), F.sum("_nc").alias("_tot_c"))
    grid = edges.select(group, F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("_bin"))
    full = grid.join(counts, [group, "_bin"], "left").join(totals, group).fillna(0, ["_nb", "_nc"])
    sb = F.greatest(F.try_divide(F.col("_nb"), F.col("_tot_b").cast("double")), F.lit(floor))
    sc = F.greatest(F.try_divide(F.col("_nc"), F.col("_tot_c").cast("double")), F.lit(floor))
    return full.groupBy(group).agg(F.sum((sc - sb) * F.log(sc / sb)).alias("psi"))


def psi_status(p: F.Column) -> F.Column:
    return (F.when(p < 0.10, F.lit("Stable")).when(p < 0.25, F.lit("Monitor"))
            .otherwise(F.lit("Unstable — retrain")))


def histogram(df: DataFrame, group_cols, value: str, n_bins: int, pooled_by: str | None = None,
              equal_pad: float = 0.5) -> DataFrame:
    """Counts in ``n_bins`` equal-width bins (left-closed, the last also right-closed).

    Edges are numpy.linspace(min, max, n_bins + 1) over the pooled range per
    ``pooled_by`` group (the whole table when None); equal min and max widen by
    ``equal_pad`` on both sides.  Empty bins are included.
    """
    spark = df.sparkSession
    key = pooled_by or "_all"
    data = df if pooled_by else df.withColumn("_all", F.lit("all"))
    data = data.filter(F.col(value).isNotNull())
    ranges = {r[key]: (float(r["mn"]), float(r["mx"])) for r in data.groupBy(key).agg(
        F.min(value).alias("mn"), F.max(value).alias("mx")).collect()}
    rows = _edge_table(spark, ranges, n_bins + 1, equal_pad)
    edges = spark.createDataFrame(rows, f"{key} string, _edges array<double>")
    v = F.col(value).cast("double")
    binned = (data.join(F.broadcast(edges), key)
              .withColumn("bin_no", (F.size(F.filter(F.slice("_edges", 2, n_bins - 1), lambda e: e <= v)) + 1)
                          .cast("int")))
    counts = binned.groupBy(*group_cols, "bin_no").agg(F.count(F.lit(1)).alias("n"))
    groups = data.select(*group_cols).distinct() if group_cols else None
    grid = edges.select(key, F.posexplode(F.arrays_zip(F.slice("_edges", 1, n_bins).alias("lower"),
                                                      F.slice("_edges", 2, n_bins).alias("upper"))))
    grid = grid.select(key, (F.col("pos") + 1).cast("int").alias("bin_no"), F.col("col.lower").alias("lower"),
                       F.col("col.upper").alias("upper"))
    if groups is not None:
        if pooled_by and pooled_by in group_cols:
            grid = groups.join(grid, pooled_by)
        else:
            grid = groups.crossJoin(grid)
    out = grid.join(counts, list(group_cols) + ["bin_no"], "left").fillna(0, ["n"])
    return out.drop("_all") if not pooled_by else out
