"""A frozen loss-given-default model compiled into column expressions.

The model table has one row per term: ``_intercept``; z-scored covariates (with
``center`` and ``scale``); ``term_60`` (1 for a 60-month term); indicator terms
written ``column=level``; and ``_phi``, the beta precision, which the mean does
not use.  LGD = logistic(intercept + sum of terms + scenario shift).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning import number_from_text, term_months

# Shift of the linear predictor per stress scenario.
SCENARIO_SHIFTS = {"baseline": 0.0, "severe_recession": 0.55}
MAX_MODEL_ROWS = 10_000


def _num(v):
    if v is None:
        return None
    v = float(v)
    return None if math.isnan(v) else v


@dataclass(frozen=True)
class LgdModel:
    terms: tuple  # (term, coefficient, center, scale)

    @classmethod
    def from_table(cls, table: DataFrame) -> "LgdModel":
        rows = table.limit(MAX_MODEL_ROWS + 1).collect()
        if len(rows) > MAX_MODEL_ROWS:
            raise ValueError("LGD model table is too large to be a frozen model")
        return cls(tuple((r["term"], float(r["coefficient"]), _num(r["center"]), _num(r["scale"])) for r in rows))

    def coefficient(self, term: str, default: float = 0.0) -> float:
        for t, c, _, _ in self.terms:
            if t == term:
                return c
        return default

    def linear_predictor(self, df: DataFrame) -> Column:
        z = F.lit(0.0)
        for term, coef, center, scale in self.terms:
            if term == "_phi":
                continue
            if term == "_intercept":
                z = z + F.lit(coef)
            elif term == "term_60":
                z = z + F.lit(coef) * F.coalesce((term_months("term") == 60).cast("double"), F.lit(0.0))
            elif "=" in term:
                column, level = term.split("=", 1)
                if column in df.columns:
                    z = z + F.lit(coef) * F.coalesce((F.col(column) == level).cast("double"), F.lit(0.0))
            elif term in df.columns:
                x = F.col(term)
                if dict(df.dtypes)[term] == "string":
                    x = number_from_text(term)
                zx = (x - F.lit(center if center is not None else 0.0)) / F.lit(scale if scale else 1.0)
                z = z + F.lit(coef) * F.coalesce(zx, F.lit(0.0))
        return z

    def lgd(self, df: DataFrame, shift: float = 0.0) -> Column:
        return 1.0 / (1.0 + F.exp(-(self.linear_predictor(df) + F.lit(shift))))


def scenario_shift(name: str) -> float:
    if name not in SCENARIO_SHIFTS:
        raise ValueError(f"unknown stress scenario {name!r}; known: {', '.join(SCENARIO_SHIFTS)}")
    return SCENARIO_SHIFTS[name]
