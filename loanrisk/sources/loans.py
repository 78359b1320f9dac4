"""Current versions of loans and latest stored scores.

A loan tape carries re-deliveries (exact copies) and older versions of a loan that
may arrive after newer ones.  The current loan is the row with the latest
``snapshot_at`` per ``id``.  The same rule picks the latest stored score per
``(id, model)`` by ``scored_at``.

``row_number() == 1`` over a window partitioned by the key lets Spark plan a
partial per-key limit before the shuffle, and column pruning passes through the
window, so a job that needs three columns shuffles only those three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (copies collapse)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_loans(loan_book: DataFrame) -> DataFrame:
    """Latest version of every loan."""
    return latest_by_key(loan_book, ["id"], "snapshot_at")


def latest_scores(model_scores: DataFrame, require_pd: bool = True) -> DataFrame:
    """Latest stored score per ``(id, model)``; optionally only rows that carry a pd."""
    scores = model_scores.filter(F.col("pd").isNotNull()) if require_pd else model_scores
    return latest_by_key(scores, ["id", "model"], "scored_at")
