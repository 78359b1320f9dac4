"""A frozen weight-of-evidence scorecard compiled into column expressions.

The scorecard table has one row per (feature, bin) with the bin's weight of
evidence and the feature's coefficient, plus an ``_intercept`` row.  It is model
state of bounded size, so it is collected once (behind a row-count guard) and
compiled into literal ``CASE`` chains and map lookups: scoring a loan is then a
pure projection inside whole-stage code generation, with no join and no shuffle.

Bins
----
* numeric feature (a row with a lower or upper bound): the cuts are the distinct
  non-null lower bounds; the bin label is the number of cuts <= x, so bins are
  ``[lower, upper)``;
* text feature: the value itself, compared exactly;
* null (or NaN) -> ``Missing``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "_intercept"
MISSING = "Missing"
# Order of the scorecard's features in reports and WoE matrices; other features follow in table order.
FEATURE_ORDER = ("grade", "term", "dti", "annual_inc", "inq_last_6mths", "home_ownership", "purpose")
MAX_SCORECARD_ROWS = 100_000


def _num(v):
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


@dataclass(frozen=True)
class FeatureBins:
    name: str
    coefficient: float
    numeric: bool
    cuts: tuple = ()
    woe_by_bin: dict = field(default_factory=dict)
    intervals: tuple = ()  # (lower | None, upper | None, woe) of bounded numeric rows

    def _missing(self, x: Column) -> Column:
        return (x.isNull() | F.isnan(x)) if self.numeric else x.isNull()

    def bin_label(self, x: Column) -> Column:
        """The bin key of value ``x``."""
        if not self.numeric:
            return F.when(x.isNull(), F.lit(MISSING)).otherwise(x)
        expr = F.when(self._missing(x), F.lit(MISSING))
        for i, cut in enumerate(self.cuts):
            expr = expr.when(x < F.lit(cut), F.lit(str(i)))
        return expr.otherwise(F.lit(str(len(self.cuts))))

    def woe_by_label(self, x: Column) -> Column:
        """WoE of the bin whose key is ``bin_label(x)``; 0 when the table has no such bin."""
        if not self.woe_by_bin:
            return F.lit(0.0)
        mapping = F.create_map(*[v for k, w in self.woe_by_bin.items() for v in (F.lit(k), F.lit(float(w)))])
        return F.coalesce(F.try_element_at(mapping, self.bin_label(x)), F.lit(0.0))

    def woe_by_interval(self, x: Column) -> Column:
        """WoE of the row with lower <= x < upper (null bound open); 0 when none matches."""
        if not self.numeric:
            return self.woe_by_label(x)
        expr = F.when(self._missing(x), F.lit(float(self.woe_by_bin.get(MISSING, 0.0))))
        for lower, upper, woe in self.intervals:
            cond = F.lit(True)
            if lower is not None:
                cond = cond & (x >= F.lit(lower))
            if upper is not None:
                cond = cond & (x < F.lit(upper))
            expr = expr.when(cond, F.lit(float(woe)))
        return expr.otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Scorecard:
    intercept: float
    features: tuple

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    def feature(self, name: str) -> FeatureBins:
        for f in self.features:
            if f.name == name:
                return f
        raise KeyError(name)

    @classmethod
    def from_table(cls, table: DataFrame, max_rows: int = MAX_SCORECARD_ROWS) -> "Scorecard":
        """Collect a scorecard table (refusing one larger than ``max_rows``)."""
        limited = table.limit(max_rows + 1).withColumn("_pos", F.monotonically_increasing_id())
        rows = sorted(limited.collect(), key=lambda r: r["_pos"])
        if len(rows) > max_rows:
            raise ValueError(f"scorecard table exceeds {max_rows} rows; it is not a frozen model table")
        return cls.from_rows([r.asDict() for r in rows])

    @classmethod
    def from_rows(cls, rows: list[dict]) -> "Scorecard":
        intercept = 0.0
        order: list[str] = []
        per: dict[str, list[dict]] = {}
        for r in rows:
            if r["feature"] == INTERCEPT:
                intercept = float(r["coefficient"])
                continue
            if r["feature"] not in per:
                order.append(r["feature"])
                per[r["feature"]] = []
            per[r["feature"]].append(r)
        rank = {name: i for i, name in enumerate(FEATURE_ORDER)}
        order = sorted(order, key=lambda n: (rank.get(n, len(rank)), order.index(n)))
        feats = []
        for name in order:
            rs = per[name]
            numeric = any(_num(r.get("lower")) is not None or _num(r.get("upper")) is not None for r in rs)
            woe: dict[str, float] = {}
            for r in rs:
                if r.get("bin") is not None and r["bin"] not in woe:
                    woe[r["bin"]] = _num(r.get("woe")) or 0.0
            cuts = tuple(sorted({_num(r.get("lower")) for r in rs if _num(r.get("lower")) is not None}))
            seen = set()
            intervals = []
            for r in rs:
                lo, hi = _num(r.get("lower")), _num(r.get("upper"))
                if (lo is None and hi is None) or (lo, hi) in seen:
                    continue
                seen.add((lo, hi))
                intervals.append((lo, hi, _num(r.get("woe")) or 0.0))
            feats.append(FeatureBins(name=name, coefficient=float(rs[0]["coefficient"]), numeric=numeric,
                                     cuts=cuts, woe_by_bin=woe, intervals=tuple(intervals)))
        return cls(intercept=intercept, features=tuple(feats))

    # --- scoring -------------------------------------------------------------------------
    def woe_columns(self, df: DataFrame, by: str = "interval", prefix: str = "woe_") -> dict:
        """``{prefix+feature: woe column}``; a feature absent from ``df`` gives 0."""
        out = {}
        for f in self.features:
            if f.name not in df.columns:
                out[prefix + f.name] = F.lit(0.0)
            elif by == "interval":
                out[prefix + f.name] = f.woe_by_interval(F.col(f.name))
            else:
                out[prefix + f.name] = f.woe_by_label(F.col(f.name))
        return out

    def with_woe(self, df: DataFrame, by: str = "interval", prefix: str = "woe_") -> DataFrame:
        return df.withColumns(self.woe_columns(df, by, prefix))

    def log_odds(self, prefix: str = "woe_") -> Column:
        """Log-odds of good from the woe columns: intercept + sum coefficient * woe."""
        z = F.lit(self.intercept)
        for f in self.features:
            z = z + F.lit(f.coefficient) * F.col(prefix + f.name)
        return z

    def with_pd(self, df: DataFrame, z_col: str = "log_odds", pd_col: str = "pd", by: str = "interval",
                keep_woe: bool = False) -> DataFrame:
        """Add log-odds of good and PD = 1 / (1 + e^z)."""
        scored = self.with_woe(df, by=by)
        scored = scored.withColumn(z_col, self.log_odds())
        scored = scored.withColumn(pd_col, 1.0 / (1.0 + F.exp(F.col(z_col))))
        if not keep_woe:
            scored = scored.drop(*[f"woe_{n}" for n in self.names])
        return scored


def load_scorecard(table: DataFrame) -> Scorecard:
    return Scorecard.from_table(table)
