"""Feature selection over weight-of-evidence columns.

One aggregation pass over the loans produces the sums and cross products of the
WoE columns (p + p(p+1)/2 numbers); correlations, rank correlations and the Gram
matrix of variance inflation all come from such p x p summaries, and the greedy
pruning walks run on the driver over those few numbers.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IV_MIN = 0.005
CORRELATION_MAX = 0.90
SPEARMAN_MAX = 0.70
VIF_MAX = 15.0
VIF_ROUNDS = 50


def moments(df: DataFrame, cols) -> tuple[float, np.ndarray, np.ndarray]:
    """n, column sums and the cross-product matrix of ``cols`` in one aggregation."""
    p = len(cols)
    aggs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c)).alias(f"s{i}") for i, c in enumerate(cols)]
    aggs += [F.struct(F.min(c).alias("least"), F.max(c).alias("most")).alias(f"r{i}") for i, c in enumerate(cols)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"x{i}_{j}") for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = df.agg(*aggs).first()
    n = float(row["n"])
    s = np.array([float(row[f"s{i}"] or 0.0) for i in range(p)])
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = float(row[f"x{i}_{j}"] or 0.0)
    for i in range(p):  # rounding in long sums must not give a constant column a variance
        least, most = row[f"r{i}"]
        if least is not None and least == most:
            s[i], xx[i, i] = n * float(least), n * float(least) ** 2
    return n, s, xx


def pearson_matrix(n: float, s: np.ndarray, xx: np.ndarray) -> np.ndarray:
    """Pearson correlations from moments; NaN where a column is constant."""
    mean = s / n
    cov = xx / n - np.outer(mean, mean)
    var = np.clip(np.diag(cov), 0.0, None)
    with np.errstate(divide="ignore", invalid="ignore"):
        r = cov / np.sqrt(np.outer(var, var))
    tiny = var <= 1e-15 * np.maximum(1.0, np.abs(mean) ** 2)
    r[tiny, :] = np.nan
    r[:, tiny] = np.nan
    return r


def greedy_prune(names, iv: dict, r: np.ndarray, limit: float) -> dict:
    """Visit by IV descending (ties by name); drop the lower-IV of any pair above ``limit`` (earlier on ties)."""
    order = sorted(range(len(names)), key=lambda k: (-iv[names[k]], names[k]))
    dropped = set()
    for pos, j in enumerate(order):
        for i in order[:pos]:
            if i in dropped or j in dropped:
                continue
            rij = r[i, j]
            if rij is None or math.isnan(rij) or abs(rij) <= limit:
                continue
            if iv[names[i]] > iv[names[j]]:
                dropped.add(j)
            else:
                dropped.add(i)
    return {names[k]: k not in dropped for k in range(len(names))}


# Most distinct values per column that the rank lookup accepts; WoE columns have one per bin.
MAX_RANK_LEVELS = 10_000


def average_rank_columns(df: DataFrame, cols) -> dict:
    """Per column a map from each distinct value to its average rank (ties share the mean rank).

    Meant for binned columns such as WoE values, which take one value per bin:
    only the distinct values of each column and their counts reach the driver,
    and a column with more than ``MAX_RANK_LEVELS`` values is refused.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v")) for c in cols])
    bound = MAX_RANK_LEVELS * len(cols)
    counts = (df.select(F.inline(pairs)).groupBy("c", "v").agg(F.count(F.lit(1)).alias("k"))
              .limit(bound + 1).collect())
    if len(counts) > bound:
        raise ValueError(f"rank columns take more than {MAX_RANK_LEVELS} distinct values each on average; bin them first")
    per: dict = {c: [] for c in cols}
    for r in counts:
        per[r["c"]].append((r["v"], r["k"]))
    wide = [c for c, vals in per.items() if len(vals) > MAX_RANK_LEVELS]
    if wide:
        raise ValueError(f"rank columns {wide} take more than {MAX_RANK_LEVELS} distinct values; bin them first")
    out = {}
    for c, vals in per.items():
        vals.sort()
        below = 0
        ranks = {}
        for v, k in vals:
            ranks[v] = below + (k + 1) / 2.0
            below += k
        out[c] = ranks
    return out


def with_ranks(df: DataFrame, cols, ranks: dict, prefix: str = "rank_") -> DataFrame:
    def lookup(c):
        m = F.create_map(*[x for v, rk in ranks[c].items() for x in (F.lit(float(v)), F.lit(float(rk)))])
        return F.try_element_at(m, F.col(c).cast("double"))
    return df.withColumns({prefix + c: lookup(c) for c in cols})


def vif_prune(names, iv: dict, gram: np.ndarray, limit: float = VIF_MAX, rounds: int = VIF_ROUNDS):
    """Uncentred VIF pruning; returns ({feature: kept}, {feature: final vif or None})."""
    active = list(range(len(names)))
    vifs: dict = {}
    for _ in range(rounds):
        sub = gram[np.ix_(active, active)]
        if len(active) == 0 or np.linalg.matrix_rank(sub) < len(active):
            vifs = {}
            break
        inv = np.linalg.inv(sub)
        vifs = {active[k]: float(sub[k, k] * inv[k, k]) for k in range(len(active))}
        over = [i for i in active if vifs[i] > limit]
        if not over or len(active) <= 1:
            break
        worst = min(over, key=lambda i: (iv[names[i]], names[i]))
        active.remove(worst)
    else:
        sub = gram[np.ix_(active, active)]
        if np.linalg.matrix_rank(sub) == len(active):
            inv = np.linalg.inv(sub)
            vifs = {active[k]: float(sub[k, k] * inv[k, k]) for k in range(len(active))}
    kept = {names[i]: i in active for i in range(len(names))}
    final = {names[i]: vifs.get(i) if i in active else None for i in range(len(names))}
    return kept, final


def merge_monotonic(bins, smoothing: float = 0.2, clip: float = 4.0):
    """Merge adjacent bins until smoothed WoE is monotonic.

    ``bins`` is a list of dicts with ``lower``, ``upper``, ``g``, ``b`` in ascending
    order plus an optional ``missing`` dict that takes part in the totals and in
    the bin count but is never merged.  Returns (bins, missing) with ``woe`` set.
    """
    ordered = [dict(x) for x in bins["ordered"] if x["g"] + x["b"] > 0]
    missing = dict(bins["missing"]) if bins.get("missing") and bins["missing"]["g"] + bins["missing"]["b"] > 0 else None
    G = sum(x["g"] for x in ordered) + (missing["g"] if missing else 0)
    B = sum(x["b"] for x in ordered) + (missing["b"] if missing else 0)

    def woe_all():
        k = len(ordered) + (1 if missing else 0)
        for x in ordered + ([missing] if missing else []):
            pg = (x["g"] + smoothing) / (G + smoothing * k)
            pb = (x["b"] + smoothing) / (B + smoothing * k)
            x["woe"] = max(-clip, min(clip, math.log(pg / pb)))

    woe_all()
    # The direction is set once, by the first and last bins before any merge.
    decreasing = bool(ordered) and ordered[0]["woe"] > ordered[-1]["woe"]
    while len(ordered) > 1:
        bad = None
        for i in range(len(ordered) - 1):
            a, b = ordered[i]["woe"], ordered[i + 1]["woe"]
            if (decreasing and b > a) or (not decreasing and b < a):
                bad = i
                break
        if bad is None:
            break
        left, right = ordered[bad], ordered[bad + 1]
        ordered[bad:bad + 2] = [{"lower": left["lower"], "upper": right["upper"], "g": left["g"] + right["g"],
                                 "b": left["b"] + right["b"]}]
        woe_all()
    return ordered, missing
