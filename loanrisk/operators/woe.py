"""Weight of evidence and information value.

Loans are unpivoted once into ``(feature, bin)`` rows and aggregated with partial
(map-side) aggregation, so one scan serves every feature and only per-bin counts
are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .scorecard_model import MISSING, Scorecard

SMOOTHING = 0.2
WOE_CLIP = 4.0
# Of a feature encoded by a join, so many of the most frequent levels go to every task.
FREQUENT_LEVELS = 10_000


def assign_bins(loans: DataFrame, scorecard: Scorecard, key: str = "id", extra=()) -> DataFrame:
    """One row per (loan, scorecard feature) with the loan's bin key."""
    feats = [f for f in scorecard.features]
    pairs = F.array(*[F.struct(F.lit(f.name).alias("feature"),
                               (f.bin_label(F.col(f.name)) if f.name in loans.columns
                                else F.lit("Missing")).alias("bin")) for f in feats])
    return loans.select(key, *extra, F.inline(pairs))


def bin_counts(binned: DataFrame, label: str = "bad") -> DataFrame:
    """Per (feature, bin): loans, goods and bads."""
    return binned.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(1 - F.col(label)).cast("long").alias("n_good"),
        F.sum(F.col(label)).cast("long").alias("n_bad"))


def smoothed_woe(counts: DataFrame, smoothing: float = SMOOTHING, clip: float = WOE_CLIP) -> DataFrame:
    """Smoothed, clipped WoE and IV component of each observed bin.

    pg = (g + s) / (G + s k), pb = (b + s) / (B + s k) with k observed bins per
    feature; WoE = clip(ln(pg / pb)); IV component = (pg - pb) * clipped WoE.
    The per-feature window runs over a handful of bin rows.
    """
    w = Window.partitionBy("feature")
    t = counts.withColumns({"_G": F.sum("n_good").over(w), "_B": F.sum("n_bad").over(w),
                            "_k": F.count(F.lit(1)).over(w)})
    pg = (F.col("n_good") + smoothing) / (F.col("_G") + smoothing * F.col("_k"))
    pb = (F.col("n_bad") + smoothing) / (F.col("_B") + smoothing * F.col("_k"))
    t = t.withColumns({"_pg": pg, "_pb": pb})
    woe = F.least(F.greatest(F.log(F.col("_pg") / F.col("_pb")), F.lit(-clip)), F.lit(clip))
    t = t.withColumn("woe", woe)
    return t.withColumn("iv_component", (F.col("_pg") - F.col("_pb")) * F.col("woe")).drop(
        "_G", "_B", "_k", "_pg", "_pb")


def join_woe(loans: DataFrame, feature: str, woe_table: DataFrame, key: str = "id", frequent: int = FREQUENT_LEVELS) -> DataFrame:
    """Set ``woe_<feature>`` of a text feature by a join with its bins; levels without a bin give 0.

    Frequent levels are looked up in place.  Only the others meet their bins in a shuffle, so
    none of its keys is hot; loans that need no second look are spread by ``key``.
    """
    level = F.coalesce(F.col(feature), F.lit(MISSING))
    bins = woe_table.where(F.col("feature") == feature)
    top = bins.orderBy(F.col("n").desc(), "bin").limit(frequent).select(F.col("bin").alias("_level"), F.col("woe").alias("_frequent"))
    rare = bins.select(F.lit(False).alias("_known"), F.col("bin").alias("_level"), F.col("woe").alias("_rare"))
    looked_up = loans.withColumn("_level", level).join(F.broadcast(top), "_level", "left")
    known = F.col("_frequent").isNotNull()
    spread = looked_up.withColumns({"_known": known, "_level": F.when(known, F.xxhash64(key).cast("string")).otherwise(F.col("_level"))})
    return (spread.join(rare, ["_known", "_level"], "left")
            .withColumn(f"woe_{feature}", F.coalesce("_frequent", "_rare", F.lit(0.0)))
            .drop("_known", "_level", "_frequent", "_rare"))


def information_value(woe_table: DataFrame) -> DataFrame:
    """IV per feature: the sum of its IV components."""
    return woe_table.groupBy("feature").agg(F.sum("iv_component").alias("iv"))


def iv_rank(iv: DataFrame) -> DataFrame:
    """Rank 1 = highest IV, ties by feature name (a handful of rows)."""
    return iv.withColumn("rank", F.row_number().over(Window.orderBy(F.col("iv").desc(), F.col("feature"))))


def scorecard_iv(loans: DataFrame, scorecard: Scorecard, label: str = "bad") -> DataFrame:
    """IV of every scorecard feature over ``loans`` (with a 0/1 ``label``)."""
    binned = assign_bins(loans, scorecard, extra=[label])
    return information_value(smoothed_woe(bin_counts(binned, label)))


def unsmoothed_report(df: DataFrame, features, label: str = "bad") -> DataFrame:
    """Per (feature, non-null value): counts, shares, unsmoothed WoE (+-inf allowed) and feature IV.

    Rows are ordered by (woe, value) within each feature; ``diff_good_rate`` and
    ``diff_woe`` are absolute steps from the previous row.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features])
    long = df.select(label, F.inline(pairs)).filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.sum(1 - F.col(label)).cast("long").alias("n_good"),
        F.sum(F.col(label)).cast("long").alias("n_bad"))
    return _unsmoothed_stats(counts, "value")


def _signed_log_ratio(a: F.Column, b: F.Column) -> F.Column:
    inf = F.lit(float("inf"))
    return (F.when((a > 0) & (b > 0), F.log(a / b))
            .when((a > 0) & (b == 0), inf)
            .when((a == 0) & (b > 0), -inf))


def _unsmoothed_stats(counts: DataFrame, order_col: str) -> DataFrame:
    w = Window.partitionBy("feature")
    t = counts.withColumns({"_N": F.sum("n").over(w), "_G": F.sum("n_good").over(w), "_B": F.sum("n_bad").over(w)})
    t = t.withColumns({
        "good_rate": F.try_divide(F.col("n_good"), F.col("n").cast("double")),
        "share": F.try_divide(F.col("n"), F.col("_N").cast("double")),
        "share_good": F.try_divide(F.col("n_good"), F.col("_G").cast("double")),
        "share_bad": F.try_divide(F.col("n_bad"), F.col("_B").cast("double")),
    })
    t = t.withColumn("woe", _signed_log_ratio(F.col("share_good"), F.col("share_bad")))
    t = t.withColumn("iv", F.sum((F.col("share_good") - F.col("share_bad")) * F.col("woe")).over(w))
    ordered = Window.partitionBy("feature").orderBy(F.col("woe").asc_nulls_last(), F.col(order_col))
    t = t.withColumns({
        "diff_good_rate": F.abs(F.col("good_rate") - F.lag("good_rate").over(ordered)),
        "diff_woe": F.abs(F.col("woe") - F.lag("woe").over(ordered)),
    })
    return t.drop("_N", "_G", "_B")
