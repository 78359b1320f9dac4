"""Default labels from loan status text.

Matching is exact: case and spaces matter, and a missing status is good.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that make a loan bad (narrow definition used for probability of default).
BAD_STATUSES = ("Charged Off", "Default", "Late (31-120 days)")
# Extra status counted as bad under the wide definition used for loss given default.
WIDE_BAD_EXTRA = ("Does not meet the credit policy. Status:Charged Off",)
WIDE_BAD_STATUSES = BAD_STATUSES + WIDE_BAD_EXTRA


def bad_flag(status: Column | str = "loan_status", wide: bool = False) -> Column:
    """1 when the status is a bad status, else 0 (null status is good)."""
    col = F.col(status) if isinstance(status, str) else status
    statuses = WIDE_BAD_STATUSES if wide else BAD_STATUSES
    return F.coalesce(col.isin(*statuses), F.lit(False)).cast("int")
