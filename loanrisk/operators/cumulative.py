"""Exact running sums without a single-partition window.

A window ordered over a whole group runs in one task.  Instead the rows of each
group (already aggregated to one row per distinct order value where possible)
are cut into range buckets at approximate quantiles; the running sum is taken
inside each bucket by a window partitioned by ``(group, bucket)``, and the totals
of earlier buckets are added as offsets.  The result is exact whatever the bucket
edges are: the edges only spread the work.

The number of buckets grows with the input (about ``rows_per_bucket`` rows per
bucket), and a row finds its bucket by binary search over the group's edges, so
neither a bucket nor the per-row lookup grows with the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 8
MAX_BUCKETS = 16_384


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    return int(min(MAX_BUCKETS, max(MIN_BUCKETS, math.ceil(rows / rows_per_bucket))))


def _binary_bucket(df: DataFrame, edges: str, value, size: int, out: str) -> DataFrame:
    """Add ``out`` = number of edges strictly below ``value`` (edges sorted, ``size`` of them).

    One projection per halving step keeps every expression small.
    """
    df = df.withColumn(out, F.lit(0))
    step = 1 << max(0, (size - 1).bit_length())
    while step >= 1:
        probe = F.col(out) + step
        df = df.withColumn(out, F.when((probe <= size) & (F.element_at(edges, probe) < value), probe)
                           .otherwise(F.col(out)))
        step >>= 1
    return df


def cumulative_sums(df: DataFrame, keys, order_col: str, value_cols, descending: bool = False,
                    buckets: int | None = None, prefix: str = "cum_", index_col: str | None = None,
                    tiebreak=()) -> DataFrame:
    """Add ``prefix + v`` = running sum of ``v`` within ``keys`` in ``order_col`` order.

    ``df`` must hold one row per ``(keys, order_col, *tiebreak)`` with a non-null
    numeric ``order_col``.  With ``index_col`` the 1-based position of each row is
    added too.  The input is checkpointed first, so it is computed once.
    """
    keys = list(keys)
    values = list(value_cols)
    work = materialize(df)
    if index_col:
        work = work.withColumn("_one", F.lit(1))
        values = values + ["_one"]
    if not keys:
        work = work.withColumn("_grp", F.lit(0))
        group = ["_grp"]
    else:
        group = keys
    if buckets is None:
        buckets = bucket_count(work.count())
    o = F.col(order_col).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    # One row of bucket edges per group: groups are models, splits, folds or features, a bounded set.
    edges = work.groupBy(*group).agg(F.percentile_approx(o, probs, 10_000).alias("_edges"))
    work = work.join(F.broadcast(edges), group)
    work = _binary_bucket(work, "_edges", o, len(probs), "_bkt").drop("_edges")
    ordering = [F.col(c).desc() if descending else F.col(c).asc() for c in [order_col, *tiebreak]]
    within = Window.partitionBy(*group, "_bkt").orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
    totals = work.groupBy(*group, "_bkt").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    bkt_order = F.col("_bkt").desc() if descending else F.col("_bkt").asc()
    before = Window.partitionBy(*group).orderBy(bkt_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_bkt", *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    # groups x buckets rows: bounded, so broadcast.
    work = work.join(F.broadcast(offsets), group + ["_bkt"])
    work = work.withColumns({f"{prefix}{v}": F.col(f"_o_{v}") + F.sum(v).over(within) for v in values})
    if index_col:
        work = work.withColumnRenamed(f"{prefix}_one", index_col).drop("_one")
    drop = ["_bkt"] + [f"_o_{v}" for v in values] + (["_grp"] if not keys else [])
    return work.drop(*drop)
