"""Reproducible train/test splits and cross-validation folds.

Membership depends only on a seeded hash of the loan key, never on row order or
partitioning: loans are ordered by the first 15 hex digits of
``md5('<seed>:<id>')`` (then by id) and cut by exact counts, taken from counts per
range of hashes or from bucketed running sums, so no single-task window is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .cumulative import cumulative_sums

# Hashes have 60 bits; the upper 14 name the range that a hash lies in.
RANGE_SHIFT = 46


def seeded_hash(key: str, seed: int, salt: str = "") -> Column:
    text = F.concat(F.lit(f"{seed}:{salt}"), F.col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def _positions(df: DataFrame, key: str, strata, seed: int, salt: str) -> DataFrame:
    """``key``, the strata and each row's place ``_pos``; no other column is stored or ranked."""
    ranked = df.select(key, *strata, seeded_hash(key, seed, salt).alias("_h"))
    return cumulative_sums(ranked, list(strata), "_h", [], tiebreak=[key], index_col="_pos")


def stratified_split(df: DataFrame, label: str = "bad", key: str = "id", test_share: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Add ``split`` ('train' / 'test'); each class sends round(share x class size) loans to test.  Keys must be unique.

    Only the last test loan of each class is looked up; every other loan is compared with it where it lies.
    """
    place = seeded_hash(key, seed)
    in_range = F.coalesce(F.shiftright("_h", RANGE_SHIFT), F.lit(-1)).alias("_range")
    hashed = materialize(df.filter(F.col(label).isNotNull()).select(key, label, place.alias("_h"))).select("*", in_range)
    of_class = Window.partitionBy(label)
    ranges = hashed.groupBy(label, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        label, "_range", "_n", F.sum("_n").over(of_class.orderBy("_range")).alias("_upto"),
        F.floor(F.sum("_n").over(of_class) * test_share + 0.5).alias("_k"))
    border = ranges.filter((F.col("_k") > F.col("_upto") - F.col("_n")) & (F.col("_k") <= F.col("_upto"))).select(
        label, "_range", (F.col("_k") - F.col("_upto") + F.col("_n")).alias("_left"))
    last = (hashed.join(F.broadcast(border), [label, "_range"])
            .withColumn("_pos", F.row_number().over(of_class.orderBy("_h", key))).filter(F.col("_pos") == F.col("_left")))
    in_test = F.lit(False)
    for r in last.select(label, "_h", key).collect():
        upto = (place < r["_h"]) | ((place == r["_h"]) & (F.col(key) <= r[key]))
        in_test = in_test | ((F.col(label) == r[label]) & upto)
    return df.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        key, *[c for c in df.columns if c != key], F.when(in_test, "test").otherwise("train").alias("split"))


def random_split(df: DataFrame, key: str = "id", test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``; exactly ceil(share x n) loans go to test.  Keys must be unique."""
    pos = _positions(df.select(key, F.lit(1).alias("_k")), key, ["_k"], seed, "")
    n = pos.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    in_test = F.col("_pos") <= F.ceil(F.col("_n") * test_share)
    return df.join(pos.join(F.broadcast(n), "_k").select(key, F.when(in_test, "test").otherwise("train").alias("split")), key)


def stratified_folds(df: DataFrame, label: str = "bad", key: str = "id", n_folds: int = 5,
                     seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..n_folds-1; fold sizes within each class differ by at most one.  Keys must be unique."""
    pos = _positions(df, key, [label], seed, "fold:")
    return df.join(pos.select(key, F.pmod(F.col("_pos") - 1, F.lit(n_folds)).cast("int").alias("fold")), key)
