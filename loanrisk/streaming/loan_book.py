"""Streaming jobs over loan-tape deliveries: the current-loan table and expected loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lgd_model import LgdModel, scenario_shift
from ..operators.scorecard_model import Scorecard
from ..session import materialize
from ..sources.loans import latest_by_key
from ..sources.tables import LOAN_TAPE_SCHEMA
from . import keyed_table as KT
from .landing import read_landed

CURRENT_COLUMNS = ("member_id", "loan_status", "snapshot_at", "received_at", "recoveries", "total_pymnt")


def read_deliveries(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Loan-tape delivery files as a stream, oldest file first."""
    return read_landed(spark, landing, LOAN_TAPE_SCHEMA, files_per_batch)


def latest_per_loan(deliveries: DataFrame, columns) -> DataFrame:
    """Streaming aggregation: per id the row with the latest snapshot and the set of snapshot times seen.

    The state store keeps one small row per loan, so a micro-batch costs the size of
    its delivery, not of the table; a late older version leaves ``max_by`` unchanged
    and exact repeats add nothing to the set.
    """
    return deliveries.groupBy("id").agg(
        F.max_by(F.struct(*columns), F.col("snapshot_at")).alias("_row"),
        F.collect_set("snapshot_at").alias("versions"))


def current_loan_upsert(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        files_per_batch: int | None = 1):
    """Start the upsert stream (available-now trigger) and return the query handle.

    Each micro-batch emits, in update mode, the current row of every loan its
    deliveries touched and appends them to ``table`` as one committed batch
    folder; the current table is the newest entry per id (``current_loan_table``).
    A replayed batch recomputes the same rows from the same state version and
    overwrites its own folder.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        KT.write_version(batch.select("id", "_row.*", "versions"), table, batch_id)

    latest = latest_per_loan(read_deliveries(spark, landing, files_per_batch), CURRENT_COLUMNS)
    return (latest.writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_loan_table(spark: SparkSession, table: str) -> DataFrame:
    """The current-loan table with the number of distinct versions seen per loan.

    The newest committed entry of each id in the upsert log is its current row;
    ``row_number() = 1`` per id lets Spark limit each partition to one row per id
    before the shuffle.
    """
    log = KT.read_log(spark, table)
    cur = latest_by_key(log, ["id"], KT.BATCH_COLUMN)
    return cur.select("id", *CURRENT_COLUMNS, F.size("versions").cast("long").alias("n_versions"))


def compact_current_loans(spark: SparkSession, table: str) -> int | None:
    """Compact the upsert log to its current rows (a maintenance job, safe beside the stream)."""
    return KT.compact_log(spark, table, ["id"])


SCORED = ("ead", "pd", "lgd_baseline", "lgd_stressed", "el_baseline", "el_stressed")


def score_losses(df: DataFrame, card: Scorecard, model: LgdModel, exposures: DataFrame) -> DataFrame:
    """Attach exposure (static table) and compute PD, scenario LGDs and expected losses per loan."""
    scored = card.with_pd(df.join(exposures, "id", "left"))
    z = model.linear_predictor(scored)
    scored = scored.withColumn("_z", z).withColumns({
        "lgd_baseline": 1.0 / (1.0 + F.exp(-(F.col("_z") + scenario_shift("baseline")))),
        "lgd_stressed": 1.0 / (1.0 + F.exp(-(F.col("_z") + scenario_shift("severe_recession"))))})
    return scored.withColumns({"el_baseline": F.col("pd") * F.col("lgd_baseline") * F.col("ead"),
                               "el_stressed": F.col("pd") * F.col("lgd_stressed") * F.col("ead")})


def _share_changes(scored: DataFrame, before: DataFrame) -> DataFrame:
    """What each scored row makes of its loan's share in the totals.

    ``scored`` has at most one row per loan and ``delivery_date``; ``before`` the newest earlier
    row of each loan.  A row that is not newer than all before it changes nothing.  ``is_last``
    marks a loan's newest row if it is newer than ``before``.
    """
    columns = ["id", "snapshot_at", *SCORED]
    known = before.join(scored.select("id"), "id", "left_semi").select(*columns, F.lit(None).cast("date").alias("delivery_date"))
    rows = scored.select(*columns, "delivery_date").unionByName(known)
    share = F.struct(F.col("ead").isNotNull().cast("long").alias("loans"), F.coalesce("el_baseline", F.lit(0.0)).alias("baseline"),
                     F.coalesce("el_stressed", F.lit(0.0)).alias("stressed"))
    in_order = Window.partitionBy("id").orderBy(F.col("delivery_date").asc_nulls_first())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({
        "old": F.max_by(share, "snapshot_at").over(earlier), "new": share,
        "is_newer": F.col("snapshot_at") > F.coalesce(F.max("snapshot_at").over(earlier), F.lit("0001-01-01").cast("timestamp")),
        "newest": F.max("snapshot_at").over(Window.partitionBy("id"))})
    change = {f"d_{k}": F.when(F.col("is_newer"), F.col("new")[k] - F.coalesce(F.col("old")[k], F.lit(0))).otherwise(0)
              for k in ("loans", "baseline", "stressed")}
    return (rows.filter(F.col("delivery_date").isNotNull()).withColumns(change)
            .withColumn("is_last", F.col("is_newer") & (F.col("snapshot_at") == F.col("newest"))).drop("old", "new", "newest"))


def expected_loss_stream(spark: SparkSession, landing: str, output: str, checkpoint: str, card: Scorecard,
                         model: LgdModel, exposures: DataFrame, files_per_batch: int | None = 1):
    """Score deliveries as they arrive; append per-loan losses and keep a ledger of what each delivery changes.

    A delivery is what was received on one UTC date.  Each micro-batch reduces its rows to the
    newest per loan and date, scores them, and compares them with the loan's last committed row:
    the totals move by the new share less the old one.  Loans that received a newer version are
    appended to ``<output>/changes``, the changes per date to ``<output>/ledger``.  Both are
    committed batch folders; a replay reads earlier batches only and so writes the same rows.
    """
    needed = sorted({"snapshot_at", "term", "int_rate", "dti", *card.names,
                     *[t for t, _, _, _ in model.terms if t in LOAN_TAPE_SCHEMA.fieldNames()]})
    exposed = exposures.filter(F.col("ead").isNotNull()).select("id", "ead")
    # The date in UTC, whatever the session's time zone.
    date = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))

    def process(batch: DataFrame, batch_id: int) -> None:
        newest = (batch.groupBy("id", date.alias("delivery_date"))
                  .agg(F.max_by(F.struct(*needed), "snapshot_at").alias("row")).select("id", "delivery_date", "row.*"))
        scored = score_losses(newest, card, model, exposed)
        if KT.latest_version_before(spark, f"{output}/changes", batch_id) is None:
            before = scored.filter("false")
        else:
            before = latest_by_key(KT.read_log(spark, f"{output}/changes", upto=batch_id - 1), ["id"], KT.BATCH_COLUMN)
        changes = materialize(_share_changes(scored, before))
        KT.write_version(changes.filter("is_last").select("id", "snapshot_at", *SCORED), f"{output}/changes", batch_id)
        KT.write_version(changes.groupBy("delivery_date").agg(*[F.sum(c).alias(c) for c in ("d_loans", "d_baseline", "d_stressed")]),
                         f"{output}/ledger", batch_id)

    return (read_deliveries(spark, landing, files_per_batch).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def expected_loss_table(spark: SparkSession, output: str) -> DataFrame:
    """Current losses of every loan with an exposure: the newest logged row per id."""
    cur = latest_by_key(KT.read_log(spark, f"{output}/changes"), ["id"], KT.BATCH_COLUMN)
    return cur.filter(F.col("ead").isNotNull()).select("id", *SCORED)


def compact_expected_losses(spark: SparkSession, output: str) -> int | None:
    """Compact the per-loan loss log to its newest rows (a maintenance job, safe beside the stream)."""
    return KT.compact_log(spark, f"{output}/changes", ["id"])


def expected_loss_by_delivery(spark: SparkSession, output: str) -> DataFrame:
    """Totals as they stood after each delivery: one row per date, also for dates that changed nothing.

    The ledger holds a few rows per date, so one task adds them up in order.
    """
    per_date = KT.read_log(spark, f"{output}/ledger").groupBy("delivery_date").agg(
        *[F.sum(c).alias(c) for c in ("d_loans", "d_baseline", "d_stressed")])
    so_far = Window.orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_date.select("delivery_date", F.sum("d_loans").over(so_far).alias("n_loans"),
                           F.sum("d_baseline").over(so_far).alias("total_el_baseline"),
                           F.sum("d_stressed").over(so_far).alias("total_el_stressed"))


def expected_loss_totals(spark: SparkSession, output: str) -> DataFrame:
    """The running totals after all committed micro-batches, in one row."""
    return KT.read_log(spark, f"{output}/ledger").agg(
        F.sum("d_loans").alias("n_loans"), F.sum("d_baseline").alias("total_el_baseline"), F.sum("d_stressed").alias("total_el_stressed"))
