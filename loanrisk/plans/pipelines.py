"""End-to-end pipelines: the weight-of-evidence build and PD model training from the raw tape."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.cleaning import number_from_text
from ..operators import logistic as L
from ..operators import metrics as M
from ..operators import selection as SEL
from ..operators import splits
from ..operators import woe as W
from ..operators.scorecard_model import FeatureBins, Scorecard
from ..operators.partial_sums import logistic_newton_grid
from ..operators.tree_bins import tree_cuts
from ..session import materialize, new_output_dir
from .cleaning import ORIGINATION_FEATURES, engineered
from .common import labelled_loans
from .models import C_GRID

log = logging.getLogger(__name__)

DERIVED_FEATURES = ("inst_to_inc_ratio", "dti_x_fico_risk", "credit_hunger_index", "acc_util_ratio")

# Text features with more bins than this are encoded by a join, not by an expression that lists their bins.
MOST_LISTED_BINS = 20_000


def prepared_features(spark: SparkSession, tables: str) -> tuple[DataFrame, list[str]]:
    """Current loans with label, stratified split, derived ratios and utilisation coerced to a number."""
    df = labelled_loans(spark, tables)
    df = df.withColumn("revol_util", number_from_text("revol_util"))
    df = engineered(df)
    df = splits.stratified_split(df, label="bad", seed=42)
    feats = [c for c in df.columns if c in ORIGINATION_FEATURES] + [c for c in DERIVED_FEATURES if c in df.columns]
    return df.select("id", "split", "bad", "good_bad", *feats), feats


def fit_woe_bins(train: DataFrame, features, label: str = "bad", most_listed: int = MOST_LISTED_BINS) -> tuple[Scorecard, DataFrame]:
    """Tree cuts for numeric features, raw values for text, and smoothed WoE per bin, fitted on ``train``.

    Returns the binning as a scorecard (coefficients 1, intercept 0) and the WoE table.  Features
    with more than ``most_listed`` bins have them in the table only; ``encode_woe`` knows both.
    """
    numeric = [f for f in features if not isinstance(train.schema[f].dataType, T.StringType)]
    cuts = tree_cuts(train, numeric, label=label) if numeric else {}
    bins = [FeatureBins(name=f, coefficient=1.0, numeric=f in numeric, cuts=tuple(cuts.get(f, ())))
            for f in features]
    binned = W.assign_bins(train, Scorecard(0.0, tuple(bins)), extra=[label])
    table = materialize(W.smoothed_woe(W.bin_counts(binned, label)))
    sizes = {r["feature"]: r["count"] for r in table.groupBy("feature").count().collect()}
    listed = [f for f, size in sizes.items() if size <= most_listed]
    rows = table.where(F.col("feature").isin(listed)).select("feature", "bin", "woe").collect()
    woe: dict = {f: {} for f in sizes}
    for r in rows:
        woe[r["feature"]][r["bin"]] = float(r["woe"])
    fitted = []
    for b in bins:
        if b.name not in woe:
            log.warning("feature %s could not be binned and is skipped", b.name)
            continue
        fitted.append(FeatureBins(name=b.name, coefficient=1.0, numeric=b.numeric, cuts=b.cuts, woe_by_bin=woe[b.name]))
    return Scorecard(0.0, tuple(fitted)), table


def encode_woe(df: DataFrame, binning: Scorecard, table: DataFrame) -> DataFrame:
    """Add ``woe_<feature>`` for every feature of a binning fitted by ``fit_woe_bins``."""
    encoded = binning.with_woe(df, by="label")
    for feature in binning.features:
        if not feature.woe_by_bin:
            encoded = W.join_woe(encoded, feature.name, table)
    return encoded


def select_features(train_woe: DataFrame, names, iv: dict) -> dict:
    """IV filter, then correlation and VIF pruning on the training WoE matrix; {feature: stage reached}."""
    passed = [n for n in names if iv.get(n, 0.0) >= SEL.IV_MIN]
    if not passed:
        return {n: "kept" for n in names}
    status = {n: ("kept" if n in passed else "low_iv") for n in names}
    n, s, xx = SEL.moments(train_woe, [f"woe_{x}" for x in passed])
    corr_kept = SEL.greedy_prune(passed, iv, SEL.pearson_matrix(n, s, xx), SEL.CORRELATION_MAX)
    remaining = [x for x in passed if corr_kept[x]]
    for x in passed:
        if not corr_kept[x]:
            status[x] = "correlated"
    idx = [passed.index(x) for x in remaining]
    kept, _ = SEL.vif_prune(remaining, iv, xx[sorted(idx)][:, sorted(idx)] if idx else xx[:0, :0])
    for x in remaining:
        if not kept[x]:
            status[x] = "collinear"
    return status


def build_woe_features(spark: SparkSession, tables: str):
    df, feats = prepared_features(spark, tables)
    df = materialize(df)
    train = df.filter(F.col("split") == "train")
    card, table = fit_woe_bins(train, feats)
    iv = {r["feature"]: float(r["iv"]) for r in W.information_value(table).collect()}
    woe = encode_woe(df, card, table)
    names = card.names
    status = select_features(woe.filter(F.col("split") == "train"), names, iv)
    selected = [x for x in names if status[x] == "kept"]
    matrix = woe.select("id", "split", "bad", "good_bad", *[f"woe_{x}" for x in selected])
    summary = spark.createDataFrame([(x, iv.get(x), status[x]) for x in names],
                                    "feature string, iv double, status string")
    return matrix, table, summary, selected


def woe_feature_build(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Label, split, derive, bin, encode and select; write WoE matrices per split, bins and selection."""
    matrix, table, summary, _ = build_woe_features(spark, tables)
    target = output or new_output_dir(spark, "woe_features")
    matrix.write.mode("errorifexists").partitionBy("split").parquet(f"{target}/matrix")
    table.write.mode("errorifexists").parquet(f"{target}/bins")
    summary.write.mode("errorifexists").parquet(f"{target}/selection")
    return spark.read.parquet(f"{target}/matrix")


def tune_and_fit(train: DataFrame, feats, grid=C_GRID, n_folds: int = 5, seed: int = 42):
    """Five-fold Gini per C, the most stable C, and the refit on all rows.

    All (C, fold) fits and the final fits for every C run in shared NumPy Newton
    passes over the (checkpointed) training rows.
    """
    folded = materialize(splits.stratified_folds(train, label="bad", n_folds=n_folds, seed=seed)
                         .select("id", "bad", "good_bad", "fold", *feats), keep_in_memory=True)
    fits = {f"{i}:{f}": (c, f) for i, c in enumerate(grid) for f in range(n_folds)}
    fits.update({f"{i}:all": (c, None) for i, c in enumerate(grid)})
    coef = logistic_newton_grid(folded, feats, "good_bad", fits, fold_col="fold")
    beta = F.create_map(*[v for k in fits if not k.endswith(":all")
                          for v in (F.lit(k), F.array(*[F.lit(float(b)) for b in coef[k]]))])
    scored = folded.withColumn("_ci", F.explode(F.array(*[F.lit(str(i)) for i in range(len(grid))])))
    scored = scored.withColumn("_k", F.concat("_ci", F.lit(":"), F.col("fold").cast("string")))
    scored = scored.withColumn("_risk", -L._linear(F.element_at(beta, F.col("_k")), feats)).withColumn("is_bad", F.col("bad"))
    gini = M.auc(scored.select("_ci", "fold", "_risk", "is_bad"), ["_ci", "fold"], score="_risk")
    per_c = {int(r["_ci"]): (r["m"], r["s"]) for r in gini.groupBy("_ci").agg(
        F.avg("gini").alias("m"), F.stddev_pop("gini").alias("s")).collect()}
    rows = [(float(c), *per_c.get(i, (None, None))) for i, c in enumerate(grid)]
    rows = [(c, m, s, (m - s) if m is not None else None) for c, m, s in rows]
    best_i, best = max(((i, r[0]) for i, r in enumerate(rows) if r[3] is not None),
                       key=lambda t: (rows[t[0]][3], -t[1]))
    final = L.LogisticFit(terms=[L.INTERCEPT, *feats], coefficients={0: coef[f"{best_i}:all"]}, iterations=0,
                          converged=True)
    return rows, best, final


def pd_model_training(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Tune the ridge strength by five-fold Gini, refit on all training rows and save the coefficient table."""
    matrix, _, _, selected = build_woe_features(spark, tables)
    train = materialize(matrix.filter(F.col("split") == "train"))
    feats = [f"woe_{x}" for x in selected]
    rows, best, final = tune_and_fit(train, feats)
    coefs = spark.createDataFrame([(t if t == L.INTERCEPT else t[len("woe_"):], float(b), float(best))
                                   for t, b in zip(final.terms, final.coefficients[0])],
                                  "term string, coefficient double, c double")
    target = output or new_output_dir(spark, "pd_model")
    coefs.write.mode("errorifexists").parquet(f"{target}/coefficients")
    spark.createDataFrame([(c, m, s, st, c == best) for c, m, s, st in rows],
                          "c double, mean_gini double, std_gini double, stability_score double, chosen boolean"
                          ).write.parquet(f"{target}/tuning")
    return spark.read.parquet(f"{target}/coefficients")
