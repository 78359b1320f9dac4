"""Supervised bin edges: a best-first Gini tree per numeric feature.

All features grow together.  Loans are aggregated once to good and bad counts
per (feature, distinct value), with running totals from bucketed running sums;
that table is checkpointed.  Each round is then a single job: every legal cut of
every splittable leaf of every feature is scored with

    decrease = g b / n - g_l b_l / n_l - g_r b_r / n_r

(twice the count-weighted Gini decrease), and only the best cut per leaf (ties
to the lowest cut) reaches the driver, which splits the best leaf of each
feature.  A cut lies midway between adjacent distinct values; values at or
below it go left.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .cumulative import cumulative_sums

MAX_LEAVES = 8
MAX_DEPTH = 6
MIN_LEAF = 30
MIN_LEAF_SHARE = 0.03
MIN_ROWS = 60


def _cumulative_table(df: DataFrame, features, label: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features])
    long = df.select(label, F.inline(pairs)).filter(F.col("x").isNotNull() & ~F.isnan("x"))
    counts = long.groupBy("feature", "x").agg(F.count_if(F.col(label) == 0).alias("g"),
                                              F.count_if(F.col(label) == 1).alias("b"))
    cum = cumulative_sums(counts, ["feature"], "x", ["g", "b"], index_col="idx")
    nxt = cum.select("feature", (F.col("idx") - 1).alias("idx"), F.col("x").alias("x_next"))
    return materialize(cum.join(nxt, ["feature", "idx"], "left"), keep_in_memory=True)


def tree_cuts(df: DataFrame, features, label: str = "bad", max_leaves: int = MAX_LEAVES,
              max_depth: int = MAX_DEPTH, min_leaf: int = MIN_LEAF, min_leaf_share: float = MIN_LEAF_SHARE,
              min_rows: int = MIN_ROWS) -> dict:
    """{feature: ascending cut list}."""
    spark = df.sparkSession
    cum = _cumulative_table(df, features, label)
    summary = {r["feature"]: r for r in cum.groupBy("feature").agg(
        F.sum(F.col("g") + F.col("b")).alias("n"), F.sum("g").alias("g"), F.sum("b").alias("b"),
        F.count(F.lit(1)).alias("distinct")).collect()}
    leaves: dict = {}
    limits: dict = {}
    for f in features:
        s = summary.get(f)
        if s is None or s["n"] < min_rows or s["distinct"] <= 2:
            continue
        limits[f] = max(min_leaf, math.floor(min_leaf_share * s["n"]))
        leaves[f] = [dict(lo=None, hi=None, depth=0, g=int(s["g"]), b=int(s["b"]), bg=0, bb=0)]
    cuts: dict = {f: [] for f in features}
    while True:
        frontier = []
        for f, ls in leaves.items():
            if len(ls) >= max_leaves:
                continue
            for k, leaf in enumerate(ls):
                n = leaf["g"] + leaf["b"]
                if leaf["g"] > 0 and leaf["b"] > 0 and leaf["depth"] < max_depth and n >= 2 * limits[f]:
                    frontier.append((f, k, leaf["lo"], leaf["hi"], leaf["bg"], leaf["bb"], leaf["g"], leaf["b"],
                                     limits[f]))
        if not frontier:
            break
        leaf_df = spark.createDataFrame(frontier, "feature string, leaf int, lo double, hi double, bg long, bb long, "
                                                  "lg long, lb long, m long")
        cand = cum.join(F.broadcast(leaf_df), "feature").filter(
            (F.col("lo").isNull() | (F.col("x") > F.col("lo"))) & F.col("x_next").isNotNull()
            & (F.col("hi").isNull() | (F.col("x_next") < F.col("hi"))))
        gl, bl = F.col("cum_g") - F.col("bg"), F.col("cum_b") - F.col("bb")
        cand = cand.withColumns({"gl": gl, "bl": bl}).withColumns(
            {"gr": F.col("lg") - F.col("gl"), "br": F.col("lb") - F.col("bl")})
        nl, nr = F.col("gl") + F.col("bl"), F.col("gr") + F.col("br")
        cand = cand.filter((nl >= F.col("m")) & (nr >= F.col("m")))
        score = (F.col("lg") * F.col("lb") / (F.col("lg") + F.col("lb"))
                 - F.col("gl") * F.col("bl") / nl - F.col("gr") * F.col("br") / nr)
        cand = cand.withColumn("score", score)
        best = cand.groupBy("feature", "leaf").agg(F.max_by(
            F.struct("score", "x", "x_next", "gl", "bl"), F.struct("score", (-F.col("x")).alias("nx"))).alias("c"))
        chosen: dict = {}
        for r in best.collect():
            c = r["c"]
            prev = chosen.get(r["feature"])
            lo = leaves[r["feature"]][r["leaf"]]["lo"]
            key = (c["score"], -(lo if lo is not None else -math.inf))
            if prev is None or key > prev[0]:
                chosen[r["feature"]] = (key, r["leaf"], c)
        if not chosen:
            break
        for f, (_, k, c) in chosen.items():
            leaf = leaves[f][k]
            cut = (c["x"] + c["x_next"]) / 2.0
            left = dict(lo=leaf["lo"], hi=cut, depth=leaf["depth"] + 1, g=int(c["gl"]), b=int(c["bl"]),
                        bg=leaf["bg"], bb=leaf["bb"])
            right = dict(lo=cut, hi=leaf["hi"], depth=leaf["depth"] + 1, g=leaf["g"] - int(c["gl"]),
                         b=leaf["b"] - int(c["bl"]), bg=leaf["bg"] + int(c["gl"]), bb=leaf["bb"] + int(c["bl"]))
            leaves[f][k:k + 1] = [left, right]
            cuts[f].append(cut)
    return {f: sorted(v) for f, v in cuts.items()}
