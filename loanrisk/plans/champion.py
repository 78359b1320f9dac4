"""Should the challenger replace the main model?  How much better it ranks loans, and whose decisions would change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import scoring as S
from ..operators.cumulative import cumulative_sums
from ..session import materialize
from .common import LATEST_PD_SQL, scores
from .monitoring import calibrated_scores

CHAMPION, CHALLENGER = "logistic", "challenger"
DECISIONS = ("Approve", "Refer", "Decline")
# 95 % of a normal distribution lies within so many standard errors.
_INTERVAL = 1.96


def _scored_by_both(scored: DataFrame, value: str) -> DataFrame:
    """Test loans with a score of both models: ``champion`` and ``challenger`` hold ``value``, ``is_bad`` is the champion's."""
    def of(model: str, column: str) -> F.Column:
        return F.max(F.when(F.col("model") == model, F.col(column)))

    return (scored.where((F.col("split") == "test") & F.col("model").isin(CHAMPION, CHALLENGER)).groupBy("id")
            .agg(of(CHAMPION, value).alias("champion"), of(CHALLENGER, value).alias("challenger"), of(CHAMPION, "is_bad").alias("is_bad"))
            .where("champion is not null and challenger is not null").drop("id"))


def champion_challenger_test(spark: SparkSession, tables: str) -> DataFrame:
    """Difference of both models' AUCs on the same test loans, with its confidence interval (DeLong's method).

    A loan's placement is the share of loans of the other class that a model ranks on the right
    side of it.  Loans are first counted by their pair of scores, and placements found per
    distinct score, so ties cost one row.
    """
    pairs = materialize(_scored_by_both(scores(spark, tables), "pd").groupBy("champion", "challenger")
                        .agg(F.sum("is_bad").cast("long").alias("n_bad"), F.sum(1 - F.col("is_bad")).cast("long").alias("n_good")))
    totals = pairs.agg(F.coalesce(F.sum("n_bad"), F.lit(0)).alias("bads"), F.coalesce(F.sum("n_good"), F.lit(0)).alias("goods"))
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("pd")) for side in ("champion", "challenger")])
    counts = (pairs.select("n_bad", "n_good", F.inline(sides)).groupBy("side", "pd")
              .agg(F.sum("n_bad").alias("n_bad"), F.sum("n_good").alias("n_good")))
    ranked = materialize(cumulative_sums(counts, ["side"], "pd", ["n_bad", "n_good"]).join(F.broadcast(totals)).select(
        "side", "pd", F.try_divide(F.col("cum_n_good") - F.col("n_good") / 2, F.col("goods")).alias("as_bad"),
        F.try_divide(F.col("bads") - F.col("cum_n_bad") + F.col("n_bad") / 2, F.col("bads")).alias("as_good")))

    placed = pairs
    for side in ("champion", "challenger"):
        own = ranked.where(F.col("side") == side).select(F.col("pd").alias(side), F.col("as_bad").alias(f"{side}_as_bad"), F.col("as_good").alias(f"{side}_as_good"))
        placed = placed.join(own, side)

    def moments(label: str) -> list[F.Column]:
        """Sums of the placements' difference and of its square over one class."""
        step = F.col(f"challenger_as_{label}") - F.col(f"champion_as_{label}")
        return [F.sum(F.col(f"n_{label}") * step).alias(f"sum_{label}"), F.sum(F.col(f"n_{label}") * step * step).alias(f"squares_{label}")]

    sums = placed.agg(*moments("bad"), *moments("good"), F.sum(F.col("n_bad") * F.col("champion_as_bad")).alias("champion"),
                      F.sum(F.col("n_bad") * F.col("challenger_as_bad")).alias("challenger")).join(F.broadcast(totals))

    def error(label: str, n: F.Column) -> F.Column:
        return F.greatest(F.col(f"squares_{label}") - F.col(f"sum_{label}") * F.col(f"sum_{label}") / n, F.lit(0.0)) / (n - 1) / n

    enough = (F.col("bads") >= 2) & (F.col("goods") >= 2)
    found = sums.select(
        (F.col("bads") + F.col("goods")).alias("n_loans"), F.col("bads").alias("n_bad"),
        F.when(enough, F.col("champion") / F.col("bads")).alias("auc_logistic"),
        F.when(enough, F.col("challenger") / F.col("bads")).alias("auc_challenger"),
        F.when(enough, F.col("sum_bad") / F.col("bads")).alias("difference"),
        F.when(enough, F.sqrt(error("bad", F.col("bads")) + error("good", F.col("goods")))).alias("std_error"))
    found = found.withColumns({"ci_lower": F.col("difference") - _INTERVAL * F.col("std_error"),
                               "ci_upper": F.col("difference") + _INTERVAL * F.col("std_error")})
    return found.withColumn("better_model", F.when(F.col("ci_lower") > 0, CHALLENGER).when(F.col("ci_upper") < 0, CHAMPION)
                            .when(F.col("difference").isNotNull(), "undecided"))


def model_swap_set(spark: SparkSession, tables: str) -> DataFrame:
    """Loans and default rate of every pair of decisions by both models, their scores first moved to the same default rate."""
    scored = calibrated_scores(spark, tables).withColumn("decision", S.decision(S.score_from_pd(F.col("pd_calibrated")), S.BATCH_POLICY))
    counted = (_scored_by_both(scored, "decision").groupBy("champion", "challenger")
               .agg(F.count(F.lit(1)).alias("n_loans"), F.sum("is_bad").cast("long").alias("n_bad")))
    grid = spark.createDataFrame([(a, b) for a in DECISIONS for b in DECISIONS], "champion string, challenger string")
    filled = grid.join(counted, ["champion", "challenger"], "left").fillna(0, ["n_loans", "n_bad"])
    return filled.select(F.col("champion").alias("decision_logistic"), F.col("challenger").alias("decision_challenger"), "n_loans", "n_bad",
                         F.try_divide("n_bad", "n_loans").alias("bad_rate"))


# --- Reference SQL (DuckDB) ---------------------------------------------------------------------

CHAMPION_CHALLENGER_TEST_SQL = f"""
WITH scored AS ({LATEST_PD_SQL}),
both_models AS (SELECT l.is_bad, l.pd AS l, c.pd AS c FROM scored l JOIN scored c USING (id)
                WHERE l.model = 'logistic' AND c.model = 'challenger' AND l.split = 'test' AND c.split = 'test'),
steps AS (SELECT b.is_bad, b.rowid AS loan, avg(CASE WHEN b.l > g.l THEN 1 WHEN b.l = g.l THEN 0.5 ELSE 0 END) AS l,
                 avg(CASE WHEN b.c > g.c THEN 1 WHEN b.c = g.c THEN 0.5 ELSE 0 END) AS c
          FROM (SELECT row_number() OVER () AS rowid, * FROM both_models) b JOIN both_models g ON b.is_bad <> g.is_bad GROUP BY ALL),
stats AS (SELECT avg(l) FILTER (is_bad = 1) AS l, avg(c) FILTER (is_bad = 1) AS c,
                 sqrt(var_samp(c - l) FILTER (is_bad = 1) / count_if(is_bad = 1) + var_samp(c - l) FILTER (is_bad = 0) / count_if(is_bad = 0)) AS e
          FROM steps)
SELECT (SELECT count(*) FROM both_models) AS n_loans, (SELECT count_if(is_bad = 1) FROM both_models) AS n_bad, l AS auc_logistic,
       c AS auc_challenger, c - l AS difference, e AS std_error, c - l - 1.96 * e AS ci_lower, c - l + 1.96 * e AS ci_upper,
       CASE WHEN c - l - 1.96 * e > 0 THEN 'challenger' WHEN c - l + 1.96 * e < 0 THEN 'logistic' ELSE 'undecided' END AS better_model
FROM stats"""
