"""Scores, risk bands and lending decisions.

A score is ``offset + factor * ln(odds of good)`` with ``factor = PDO / ln 2`` and
``offset = base_score - factor * ln(base_odds)``.  Rounding is half to even.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ScoreScale:
    pdo: float = 20.0
    base_score: float = 620.0
    base_odds: float = 8.0
    min_score: int | None = 300
    max_score: int | None = 850

    @property
    def factor(self) -> float:
        return self.pdo / math.log(2.0)

    @property
    def offset(self) -> float:
        return self.base_score - self.factor * math.log(self.base_odds)


# Scorecard scale: 620 points at 8:1 good:bad odds, 20 points to double, clipped to 300-850.
SCORECARD_SCALE = ScoreScale()
# Validation scale: 600 points at even odds, 20 points to double, never clipped.
VALIDATION_SCALE = ScoreScale(base_score=600.0, base_odds=1.0, min_score=None, max_score=None)

# Named risk bands by integer score (inclusive ranges); any other score is "Poor".
RISK_BANDS = (
    ("Poor", 300, 486),
    ("Unfavourable", 487, 526),
    ("Below Average", 527, 582),
    ("Average", 583, 613),
    ("Favourable", 614, 680),
    ("Good", 681, 766),
    ("Excellent", 767, 850),
)


@dataclass(frozen=True)
class DecisionPolicy:
    approve_from: int
    refer_from: int


# Batch policy of the scoring run: approve from 614, refer from 604.
BATCH_POLICY = DecisionPolicy(approve_from=614, refer_from=604)


def application_policy(cutoff: int = 550, approve_margin: int = 15, refer_margin: int = 10) -> DecisionPolicy:
    """Application policy: approve from cutoff + 15, refer from cutoff - 10."""
    return DecisionPolicy(approve_from=cutoff + approve_margin, refer_from=cutoff - refer_margin)


def _clip_round(raw: Column, scale: ScoreScale) -> Column:
    s = F.bround(raw, 0)
    if scale.min_score is not None:
        s = F.greatest(s, F.lit(float(scale.min_score)))
    if scale.max_score is not None:
        s = F.least(s, F.lit(float(scale.max_score)))
    return F.when(raw.isNotNull(), s.cast("int"))


def raw_score_from_log_odds(z: Column, scale: ScoreScale = SCORECARD_SCALE) -> Column:
    return F.lit(scale.offset) + F.lit(scale.factor) * z


def score_from_log_odds(z: Column, scale: ScoreScale = SCORECARD_SCALE) -> Column:
    """Rounded (half to even) and clipped score from log-odds of good."""
    return _clip_round(raw_score_from_log_odds(z, scale), scale)


def score_from_pd(pd: Column, scale: ScoreScale = SCORECARD_SCALE,
                  pd_floor: float = 1e-9, odds_floor: float = 0.001) -> Column:
    """Score from a probability of default, with floored pd and odds; null pd gives null."""
    odds = F.greatest((1.0 - pd) / F.greatest(pd, F.lit(pd_floor)), F.lit(odds_floor))
    return F.when(pd.isNotNull(), _clip_round(F.lit(scale.offset) + F.lit(scale.factor) * F.log(odds), scale))


def validation_score(pd: Column, scale: ScoreScale = VALIDATION_SCALE) -> Column:
    """Unclipped score from pd in (0, 1); null outside."""
    raw = F.lit(scale.offset) + F.lit(scale.factor) * F.log((1.0 - pd) / pd)
    return F.when((pd > 0) & (pd < 1), _clip_round(raw, scale))


def risk_band(score: Column, bands=RISK_BANDS, other: str = "Poor") -> Column:
    expr = None
    for name, lo, hi in bands:
        cond = (score >= lo) & (score <= hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(score.isNotNull(), expr.otherwise(F.lit(other)))


def band_order(band: Column, bands=RISK_BANDS) -> Column:
    expr = None
    for i, (name, _, _) in enumerate(bands, start=1):
        expr = F.when(band == name, F.lit(i)) if expr is None else expr.when(band == name, F.lit(i))
    return expr


def decision(score: Column, policy: DecisionPolicy) -> Column:
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= policy.approve_from, F.lit("Approve"))
            .when(score >= policy.refer_from, F.lit("Refer"))
            .otherwise(F.lit("Decline")))
