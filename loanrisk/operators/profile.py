"""Profiling and column screening of loan tables.

Columns are unpivoted into ``(column_name, value)`` rows once and aggregated with
partial aggregation, so a wide table is profiled in a single scan and only
per-value counts are shuffled.  Quantiles are exact: they are read off running
counts of distinct values (:func:`exact_quantiles`), never by buffering a whole
column in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .cumulative import cumulative_sums

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
FLOATING = (T.FloatType, T.DoubleType)


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def string_columns(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _is_missing(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if isinstance(dtype, FLOATING) else c.isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """Row count, Spark type and missing count (null, or NaN for floating columns) per column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(_is_missing(df, c)).alias(f"m{i}")
                                                  for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("spark_type"),
                              F.col("_rows").alias("n_rows"), F.col(f"m{i}").alias("n_missing"))
                     for i, f in enumerate(df.schema.fields)])
    return wide.select(F.inline(rows))


def missing_share(df: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Share of missing values per column and whether it exceeds ``threshold``."""
    prof = column_profile(df)
    share = F.try_divide(F.col("n_missing"), F.col("n_rows").cast("double"))
    return prof.select("column_name", share.alias("missing_share"), (share > threshold).alias("dropped"))


def _long_values(df: DataFrame, columns, whole_as_text: bool = False) -> DataFrame:
    """(column_name, num, txt) rows of the non-missing values of ``columns``.

    ``whole_as_text`` keeps whole numbers and decimals apart that are equal as doubles.
    """
    structs = []
    for c in columns:
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType) if whole_as_text else NUMERIC):
            num, txt = F.col(c).cast("double"), F.lit(None).cast("string")
        elif isinstance(dtype, T.StringType):
            num, txt = F.lit(None).cast("double"), F.col(c)
        else:
            num, txt = F.lit(None).cast("double"), F.col(c).cast("string")
        structs.append(F.struct(F.lit(c).alias("column_name"), num.alias("num"), txt.alias("txt")))
    long = df.select(F.inline(F.array(*structs)))
    return long.filter((F.col("num").isNotNull() & ~F.isnan("num")) | F.col("txt").isNotNull())


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Per (column_name, distinct non-missing value): its count."""
    return _long_values(df, columns).groupBy("column_name", "num", "txt").agg(F.count(F.lit(1)).alias("cnt"))


def distinct_counts(df: DataFrame, columns) -> DataFrame:
    """Exact number of distinct non-missing values per column (0 for an all-missing column)."""
    counts = (_long_values(df, columns, whole_as_text=True).distinct()
              .groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct")))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").fillna(0, ["n_distinct"])


def exact_quantiles(values: DataFrame, key: str, value: str, probs, weight: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation at position q * (n - 1), per ``key``.

    ``values`` holds one row per (key, distinct value) with an optional count
    column ``weight``; the result has one row per (key, q).
    """
    counts = values if weight else values.groupBy(key, value).agg(F.count(F.lit(1)).alias("_w"))
    w = weight or "_w"
    cum = cumulative_sums(counts.select(key, value, w), [key], value, [w])
    cum = cum.withColumn("_lo_rank", F.col(f"cum_{w}") - F.col(w))  # 0-based rank of the first copy
    totals = counts.groupBy(key).agg(F.sum(w).alias("_n"))
    qs = F.array(*[F.lit(float(q)) for q in probs])
    targets = totals.select(key, F.explode(qs).alias("q"), "_n").withColumn(
        "_pos", F.col("q") * (F.col("_n") - 1))
    targets = targets.withColumns({"_r0": F.floor("_pos"), "_r1": F.ceil("_pos")})

    def value_at(rank_col: str, out: str) -> DataFrame:
        t = targets.select(key, "q", rank_col)
        j = cum.join(F.broadcast(t), key).filter(
            (F.col(rank_col) >= F.col("_lo_rank")) & (F.col(rank_col) < F.col(f"cum_{w}")))
        return j.select(key, "q", F.col(value).alias(out))

    lo = value_at("_r0", "_v0")
    hi = value_at("_r1", "_v1")
    out = targets.join(lo, [key, "q"]).join(hi, [key, "q"])
    frac = F.col("_pos") - F.col("_r0")
    return out.select(key, "q", (F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))).alias("value"))


def describe_columns(df: DataFrame, exclude_types=(T.TimestampType, T.TimestampNTZType, T.DateType)) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of numbers; distinct count and mode of text."""
    cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, exclude_types)]
    nums = [c for c in cols if isinstance(df.schema[c].dataType, NUMERIC)]
    txts = [c for c in cols if c not in nums]
    spark = df.sparkSession
    counts = materialize(value_counts(df, cols))
    num_counts = counts.filter(F.col("num").isNotNull())
    moments = num_counts.groupBy("column_name").agg(
        F.sum("cnt").alias("count"),
        (F.sum(F.col("num") * F.col("cnt")) / F.sum("cnt")).alias("_mean"),
        F.min("num").alias("min"), F.max("num").alias("max"))
    # Second pass for a numerically stable deviation: sum of squared deviations from the mean.
    dev = num_counts.join(moments.select("column_name", "_mean", "count"), "column_name").groupBy("column_name").agg(
        F.sum(F.col("cnt") * F.pow(F.col("num") - F.col("_mean"), 2)).alias("_ss"), F.min("count").alias("_n"))
    quart = exact_quantiles(num_counts.select("column_name", "num", "cnt"), "column_name", "num",
                            [0.25, 0.5, 0.75], weight="cnt")
    qwide = quart.groupBy("column_name").agg(*[F.max(F.when(F.col("q") == q, F.col("value"))).alias(n)
                                               for q, n in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))])
    num_part = (moments.join(dev, "column_name").join(qwide, "column_name")
                .select("column_name", F.col("count").cast("long").alias("count"), F.col("_mean").alias("mean"),
                        F.when(F.col("_n") > 1, F.sqrt(F.col("_ss") / (F.col("_n") - 1))).alias("std"),
                        "min", "p25", "p50", "p75", "max"))
    txt_counts = counts.filter(F.col("txt").isNotNull())
    top = txt_counts.groupBy("column_name").agg(
        F.sum("cnt").cast("long").alias("count"), F.count(F.lit(1)).cast("long").alias("n_distinct"),
        F.max("cnt").alias("top_freq"))
    top_val = (txt_counts.join(top.select("column_name", "top_freq"), "column_name")
               .filter(F.col("cnt") == F.col("top_freq")).groupBy("column_name").agg(F.min("txt").alias("top")))
    txt_part = top.join(top_val, "column_name").select(
        "column_name", "count", "n_distinct", "top", F.col("top_freq").cast("long").alias("top_freq"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, _ord int")
    nulls = {c: F.lit(None).cast("double") for c in ("mean", "std", "min", "p25", "p50", "p75", "max")}
    num_full = num_part.withColumns({"n_distinct": F.lit(None).cast("long"), "top": F.lit(None).cast("string"),
                                     "top_freq": F.lit(None).cast("long")})
    txt_full = txt_part.withColumns(nulls)
    cols_out = ["column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max", "n_distinct", "top",
                "top_freq"]
    stats = num_full.select(cols_out).unionByName(txt_full.select(cols_out))
    out = names.join(stats, "column_name", "left")
    is_num = F.col("column_name").isin(*nums) if nums else F.lit(False)
    out = out.withColumn("count", F.coalesce(F.col("count"), F.lit(0).cast("long")))
    out = out.withColumn("n_distinct", F.when(~is_num, F.coalesce(F.col("n_distinct"), F.lit(0).cast("long"))))
    return out.select(cols_out)


def approx_describe(df: DataFrame, columns, accuracy: int = 10_000) -> DataFrame:
    """Exact count, mean, min, max and approximate quartiles (rank error about 1/accuracy)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"a{i}"), F.min(x).alias(f"lo{i}"),
                 F.max(x).alias(f"hi{i}"), F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                              F.col(f"a{i}").alias("mean"), F.col(f"lo{i}").alias("min"),
                              F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
                              F.col(f"q{i}")[2].alias("p75"), F.col(f"hi{i}").alias("max"))
                     for i, c in enumerate(columns)])
    return wide.select(F.inline(rows))


def cardinality_screen(df: DataFrame, columns, limit: int = 200, rsd: float = 0.02, band: float = 0.10) -> DataFrame:
    """Approximate distinct counts (HyperLogLog++) and the exact drop rule near ``limit``.

    Columns whose estimate lies within ``band`` of ``limit`` are counted exactly in
    a second, narrower job; the others are decided from the estimate.
    """
    approx = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    est = {c: int(approx[f"c{i}"]) for i, c in enumerate(columns)}
    near = [c for c, v in est.items() if abs(v - limit) <= band * limit]
    exact = {}
    if near:
        exact = {r["column_name"]: int(r["n_distinct"]) for r in distinct_counts(df, near).collect()}
    rows = [(c, est[c], (exact[c] if c in exact else est[c]) > limit) for c in columns]
    return df.sparkSession.createDataFrame(rows, "column_name string, n_distinct_approx bigint, dropped boolean")


def value_frequencies(df: DataFrame, columns) -> DataFrame:
    """Count and share of non-missing rows of each distinct value of ``columns``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    long = df.select(F.inline(pairs)).filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("column_name").agg(F.sum("n").alias("_t"))
    return counts.join(F.broadcast(totals), "column_name").select(
        "column_name", "value", "n", (F.col("n") / F.col("_t")).alias("share"))


def label_codes(df: DataFrame, columns) -> DataFrame:
    """Codes 0..k-1 per column for its distinct non-null text values in code-point order."""
    from pyspark.sql import Window
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("label")) for c in columns])
    levels = df.select(F.inline(pairs)).filter(F.col("label").isNotNull()).distinct()
    # Levels of a categorical column are few; the window runs over one column's levels.
    w = Window.partitionBy("feature").orderBy("label")
    return levels.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


# --- Student t distribution for point-biserial p-values (driver side, a few scalars) -----------

def _betacf(a: float, b: float, x: float) -> float:
    tiny, eps = 1e-300, 3e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10_000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) by its continued fraction (Lentz's method)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))
