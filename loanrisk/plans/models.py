"""Default-model fitting jobs on the frozen weight-of-evidence design."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import logistic as L
from ..operators import metrics as M
from ..operators.partial_sums import logistic_newton_grid
from ..session import materialize
from ..sources.loans import latest_scores
from ..sources.tables import read_table
from .common import woe_design

# Ridge strengths searched by cross-validation.
C_GRID = (0.001, 0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 5.0, 10.0)


def _design(spark, tables):
    design, card = woe_design(spark, tables)
    return design, [f"woe_{n}" for n in card.names], card.names


def _table(spark, fit, names, fit_id=0) -> DataFrame:
    rows = [(L.INTERCEPT, float(fit.coefficients[fit_id][0]))]
    rows += [(n, float(b)) for n, b in zip(names, fit.coefficients[fit_id][1:])]
    return spark.createDataFrame(rows, "term string, coefficient double")


def logistic_fit(spark: SparkSession, tables: str, c: float = 1.0) -> DataFrame:
    """Ridge logistic regression of good on the WoE features of the current loans."""
    design, feats, names = _design(spark, tables)
    return _table(spark, L.fit_single(design, feats, "good_bad", c=c), names)


def balanced_logistic_fit(spark: SparkSession, tables: str, c: float = 1.0) -> DataFrame:
    """The ridge logistic model with balanced class weights n / (2 x class size)."""
    design, feats, names = _design(spark, tables)
    sizes = design.groupBy("good_bad").agg(F.count(F.lit(1)).alias("_k"))
    total = design.agg(F.count(F.lit(1))).scalar()
    weighted = design.join(F.broadcast(sizes), "good_bad").withColumn("_w", total / (2.0 * F.col("_k")))
    return _table(spark, L.fit_single(weighted, feats, "good_bad", c=c, weight="_w"), names)


def _fold_rows(spark, tables, design):
    folds = (latest_scores(read_table(spark, tables, "model_scores"), require_pd=False)
             .filter((F.col("model") == "logistic") & (F.col("split") == "train") & F.col("fold").isNotNull())
             .select("id", "fold"))
    return design.join(folds, "id")


def compressed_folds(rows: DataFrame, feats) -> tuple[DataFrame, list]:
    """Training rows compressed to (fold, distinct WoE vector) with good (``_pos``) and bad (``_neg``) counts.

    The compressed table is checkpointed: the fits and the held-out scoring both read it.
    """
    comp = materialize(L.compress(rows, feats, "good_bad", group_cols=["fold"]))
    folds = sorted(r["fold"] for r in comp.select("fold").distinct().collect())
    return comp, folds


def cross_validated_fits(comp: DataFrame, feats, grid, folds) -> dict:
    """Coefficients of every (C, held-out fold) model under ids 'i:f', from shared Newton passes.

    ``comp`` is the output of :func:`compressed_folds`; its rows are kept in memory during the
    fits, and each enters every fit but those that hold its fold out.
    """
    comp = comp.persist()
    try:
        return logistic_newton_grid(comp, feats, None, {f"{i}:{f}": (c, f) for i, c in enumerate(grid) for f in folds},
                                    fold_col="fold", weights=("_pos", "_neg"))
    finally:
        comp.unpersist()


def out_of_fold_pd(spark: SparkSession, tables: str, c: float = 1.0) -> DataFrame:
    """P(good) of each training loan from the model fitted without its fold."""
    design, feats, _ = _design(spark, tables)
    rows = _fold_rows(spark, tables, design)
    comp, folds = compressed_folds(rows, feats)
    fits = cross_validated_fits(comp, feats, [c], folds)
    beta = F.create_map(*[v for f in folds for v in (F.lit(f), F.array(*[F.lit(float(b)) for b in fits[f"0:{f}"]]))])
    z = L._linear(F.element_at(beta, F.col("fold")), feats)
    return rows.select("id", F.col("fold").cast("int"), (1.0 / (1.0 + F.exp(-z))).alias("p_good"))


def tune_regularization(spark: SparkSession, tables: str, grid=C_GRID) -> DataFrame:
    """Five-fold Gini per ridge strength, its population deviation and the most stable choice.

    Each held-out fold is scored on the compressed design: a distinct WoE vector
    has one score per model, so its good and bad counts enter the AUC as they are.
    """
    design, feats, _ = _design(spark, tables)
    rows = _fold_rows(spark, tables, design)
    comp, folds = compressed_folds(rows, feats)
    fits = cross_validated_fits(comp, feats, grid, folds)
    held = F.array(*[F.lit(f"{i}") for i in range(len(grid))])
    beta = F.create_map(*[v for k in fits for v in (F.lit(k), F.array(*[F.lit(float(b)) for b in fits[k]]))])
    scored = comp.withColumn("_ci", F.explode(held)).withColumn("_k", F.concat("_ci", F.lit(":"), F.col("fold").cast("string")))
    scored = scored.select("_ci", "fold", (-L._linear(F.element_at(beta, F.col("_k")), feats)).alias("_risk"),
                           F.col("_neg").alias("n_bad"), F.col("_pos").alias("n_good"))
    gini = M.auc_from_counts(scored, ["_ci", "fold"], "_risk").select("_ci", "fold", "gini")
    per_c = gini.groupBy("_ci").agg(F.avg("gini").alias("mean_gini"), F.stddev_pop("gini").alias("std_gini")).collect()
    stats = {int(r["_ci"]): (r["mean_gini"], r["std_gini"]) for r in per_c}
    out = []
    for i, c in enumerate(grid):
        m, s = stats.get(i, (None, None))
        out.append((float(c), m, s, (m - s) if m is not None else None))
    valid = [r for r in out if r[3] is not None]
    best = max(valid, key=lambda r: (r[3], -r[0]))[0] if valid else None
    return spark.createDataFrame([(c, m, s, st, c == best) for c, m, s, st in out],
                                 "c double, mean_gini double, std_gini double, stability_score double, chosen boolean")


def wald_p_values(spark: SparkSession, tables: str) -> DataFrame:
    """Standard errors, z statistics and Wald p-values of the frozen scorecard coefficients."""
    design, card = woe_design(spark, tables)
    feats = [f"woe_{n}" for n in card.names]
    coefs = [card.intercept] + [f.coefficient for f in card.features]
    comp = L.compress(design, feats, "good_bad").withColumn("_n", F.col("_pos") + F.col("_neg"))
    stats = _weighted_wald(comp, feats, coefs)
    rows = [(card.names[k - 1] if k else L.INTERCEPT, *v) for k, v in enumerate(stats)]
    return spark.createDataFrame([(t, c, se, z, p) for t, (_, c, se, z, p) in zip([r[0] for r in rows], stats)],
                                 "term string, coefficient double, se double, z_stat double, p_value double")


def _weighted_wald(comp: DataFrame, feats, coefs):
    """Wald statistics over a compressed design (row weight ``_n``)."""
    import math
    stats = comp.agg(*[F.struct(F.min(f).alias("lo"), F.max(f).alias("hi")).alias(f"r{k}")
                       for k, f in enumerate(feats)]).first()
    keep = [k for k in range(len(feats)) if stats[f"r{k}"]["lo"] is not None and stats[f"r{k}"]["lo"] != stats[f"r{k}"]["hi"]]
    used = [feats[k] for k in keep]
    beta = [float(coefs[0])] + [float(coefs[k + 1]) for k in keep]
    z = L.score_column(beta, used)
    x = [F.lit(1.0)] + [F.col(f) for f in used]
    q = len(x)
    pr = comp.withColumn("_p", 1.0 / (1.0 + F.exp(-z))).withColumn("_w", F.col("_n") * F.col("_p") * (1.0 - F.col("_p")))
    row = pr.agg(*[F.sum(F.col("_w") * x[a] * x[b]).alias(f"i{a}_{b}") for a in range(q) for b in range(a, q)]).first()
    info = np.zeros((q, q))
    for a in range(q):
        for b in range(a, q):
            info[a, b] = info[b, a] = float(row[f"i{a}_{b}"] or 0.0)
    cov = np.linalg.pinv(info) if np.linalg.matrix_rank(info) < q else np.linalg.inv(info)
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    by_index = {0: se[0]}
    for pos, k in enumerate(keep, start=1):
        by_index[k + 1] = se[pos]
    out = []
    for idx, c in enumerate(coefs):
        if idx in by_index and by_index[idx] > 0:
            zs = float(c) / float(by_index[idx])
            out.append((idx, float(c), float(by_index[idx]), zs, math.erfc(abs(zs) / math.sqrt(2.0))))
        else:
            out.append((idx, float(c), None, None, None))
    return out
