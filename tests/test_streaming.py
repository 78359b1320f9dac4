"""Streaming jobs on small hand-built deliveries, with a stop and restart between them."""

import datetime as dt

from pyspark.sql import functions as F

from loanrisk.session import new_output_dir
from loanrisk.sources.tables import LOAN_TAPE_SCHEMA
from loanrisk.streaming import loan_book as LB


def _deliver(spark, path, rows):
    """Write one delivery file of loan-tape rows; columns not given are null."""
    names = LOAN_TAPE_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    spark.createDataFrame(full, LOAN_TAPE_SCHEMA).coalesce(1).write.parquet(path)


def _row(i, snap, status, received):
    return {"id": i, "member_id": 100 + i, "loan_status": status, "snapshot_at": dt.datetime(2017, 1, snap),
            "received_at": dt.datetime(2017, 2, received), "recoveries": float(snap), "total_pymnt": 1.0}


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_upsert_keeps_newest_version_across_restart(spark):
    root = new_output_dir(spark, "test_small_upsert")
    args = (spark, f"{root}/landing", f"{root}/table", f"{root}/cp")
    _deliver(spark, f"{root}/landing/d0", [_row(1, 10, "Current", 1), _row(2, 3, "Current", 1)])
    _run(LB.current_loan_upsert(*args))
    # A late older version of loan 1, an exact repeat of loan 2, a newer loan 2 and a new loan 3.
    _deliver(spark, f"{root}/landing/d1", [_row(1, 5, "Late (31-120 days)", 2), _row(2, 3, "Current", 2),
                                           _row(3, 1, "Fully Paid", 2)])
    _deliver(spark, f"{root}/landing/d2", [_row(2, 8, "Charged Off", 3)])
    _run(LB.current_loan_upsert(*args))
    got = {r["id"]: (r["loan_status"], r["snapshot_at"].day, r["n_versions"], r["received_at"].day)
           for r in LB.current_loan_table(spark, f"{root}/table").collect()}
    assert got == {1: ("Current", 10, 2, 1), 2: ("Charged Off", 8, 2, 3), 3: ("Fully Paid", 1, 1, 2)}


def test_upsert_rerun_without_new_deliveries_changes_nothing(spark):
    root = new_output_dir(spark, "test_idle_upsert")
    args = (spark, f"{root}/landing", f"{root}/table", f"{root}/cp")
    _deliver(spark, f"{root}/landing/d0", [_row(1, 10, "Current", 1), _row(1, 10, "Current", 1)])
    _run(LB.current_loan_upsert(*args))
    before = LB.current_loan_table(spark, f"{root}/table").collect()
    _run(LB.current_loan_upsert(*args))
    after = LB.current_loan_table(spark, f"{root}/table")
    assert after.collect() == before and after.filter(F.col("n_versions") == 1).count() == 1


def test_compacted_upsert_log_reads_the_same_table(spark):
    from loanrisk.streaming import keyed_table as KT
    root = new_output_dir(spark, "test_compacted_upsert")
    args = (spark, f"{root}/landing", f"{root}/table", f"{root}/cp")
    _deliver(spark, f"{root}/landing/d0", [_row(1, 10, "Current", 1), _row(2, 3, "Current", 1)])
    _run(LB.current_loan_upsert(*args))
    first = LB.compact_current_loans(spark, f"{root}/table")
    assert LB.compact_current_loans(spark, f"{root}/table") == first
    _deliver(spark, f"{root}/landing/d1", [_row(1, 5, "Late (31-120 days)", 2), _row(2, 3, "Current", 2),
                                           _row(3, 1, "Fully Paid", 2)])
    _deliver(spark, f"{root}/landing/d2", [_row(2, 8, "Charged Off", 3)])
    _run(LB.current_loan_upsert(*args))
    want = {1: ("Current", 10, 2, 1), 2: ("Charged Off", 8, 2, 3), 3: ("Fully Paid", 1, 1, 2)}

    def table():
        return {r["id"]: (r["loan_status"], r["snapshot_at"].day, r["n_versions"], r["received_at"].day)
                for r in LB.current_loan_table(spark, f"{root}/table").collect()}

    assert table() == want
    full = KT.read_log(spark, f"{root}/table").count()
    last = LB.compact_current_loans(spark, f"{root}/table")
    assert last > first
    assert table() == want
    # The base holds one row per loan, so a read no longer touches the older batches.
    assert KT.read_log(spark, f"{root}/table").count() == 3 < full


def test_expected_loss_stream_totals_follow_newest_versions(spark, sf001):
    from loanrisk.operators.lgd_model import LgdModel
    from loanrisk.operators.scorecard_model import Scorecard
    from loanrisk.sources.tables import read_table
    card = Scorecard.from_table(read_table(spark, sf001, "pd_scorecard"))
    model = LgdModel.from_table(read_table(spark, sf001, "lgd_model"))
    exposures = spark.createDataFrame([(1, 1000.0), (2, 500.0), (3, None)], "id bigint, ead double")
    root = new_output_dir(spark, "test_small_el_stream")
    args = (spark, f"{root}/landing", f"{root}/out", f"{root}/cp", card, model, exposures)

    def row(i, snap, rate, received):
        r = _row(i, snap, "Current", received)
        r.update(int_rate=rate, dti=10.0, term=" 36 months")
        return r

    _deliver(spark, f"{root}/landing/d0", [row(1, 10, 12.0, 1), row(2, 3, 8.0, 1), row(3, 3, 9.0, 1)])
    _run(LB.expected_loss_stream(*args))
    assert LB.compact_expected_losses(spark, f"{root}/out") is not None
    # A late older version of loan 1, an exact repeat of loan 3 and a newer loan 2.
    _deliver(spark, f"{root}/landing/d1", [row(1, 5, 25.0, 2), row(3, 3, 9.0, 2)])
    _deliver(spark, f"{root}/landing/d2", [row(2, 8, 20.0, 3)])
    _run(LB.expected_loss_stream(*args))
    got = {r["id"]: r for r in LB.expected_loss_table(spark, f"{root}/out").collect()}
    final = [row(1, 10, 12.0, 1), row(2, 8, 20.0, 3)]
    ref = LB.score_losses(_frame(spark, final), card, model, exposures.filter(F.col("ead").isNotNull()))
    want = {r["id"]: r for r in ref.collect()}
    assert set(got) == {1, 2}
    for i in (1, 2):
        for c in LB.SCORED:
            assert got[i][c] == want[i][c]
    tot = LB.expected_loss_totals(spark, f"{root}/out").first()
    assert tot["n_loans"] == 2
    assert abs(tot["total_el_baseline"] - sum(w["el_baseline"] for w in want.values())) < 1e-9
    assert abs(tot["total_el_stressed"] - sum(w["el_stressed"] for w in want.values())) < 1e-9
    # The second delivery changes nothing and still has its row.
    days = [tuple(r) for r in LB.expected_loss_by_delivery(spark, f"{root}/out").orderBy("delivery_date").collect()]
    assert [(d[0].day, d[1]) for d in days] == [(1, 2), (2, 2), (3, 2)]
    assert days[0][2:] == days[1][2:] and days[1][2] < days[2][2] == tot["total_el_baseline"]


def test_delivery_totals_equal_a_replay_of_the_tape(spark, sf001):
    """Stopped and restarted midway, the ledger gives what recomputing every date from the whole tape gives."""
    from loanrisk.operators.lgd_model import LgdModel
    from loanrisk.operators.scorecard_model import Scorecard
    from loanrisk.sources.tables import read_loan_tape, read_table, table_path
    card = Scorecard.from_table(read_table(spark, sf001, "pd_scorecard"))
    model = LgdModel.from_table(read_table(spark, sf001, "lgd_model"))
    exposures = read_table(spark, sf001, "exposures")
    tape = read_loan_tape(spark, table_path(sf001, "loan_book")).withColumn("day", F.to_date("received_at"))
    days = [r["day"] for r in tape.select("day").distinct().orderBy("day").collect()]
    # Deliveries end within a day, so that one date spans two of them.
    cuts = [None, *[dt.datetime.combine(days[len(days) * k // 3], dt.time(12)) for k in (1, 2)], None]
    root = new_output_dir(spark, "test_delivery_totals")
    for k, (start, end) in enumerate(zip(cuts, cuts[1:])):
        part = tape.filter((F.lit(start is None) | (F.col("received_at") > F.lit(start)))
                           & (F.lit(end is None) | (F.col("received_at") <= F.lit(end))))
        part.drop("day").coalesce(1).write.parquet(f"{root}/landing/d{k}")
        if k != 1:
            _run(LB.expected_loss_stream(spark, f"{root}/landing", f"{root}/out", f"{root}/cp", card, model, exposures))
    got = {r["delivery_date"]: r for r in LB.expected_loss_by_delivery(spark, f"{root}/out").collect()}
    scored = LB.score_losses(tape, card, model, exposures.filter(F.col("ead").isNotNull()).select("id", "ead"))
    scored = scored.select("id", "day", "snapshot_at", *LB.SCORED).toPandas().sort_values("day")
    assert sorted(got) == days
    for day in days[:: max(1, len(days) // 12)] + days[-1:]:
        newest = scored[scored["day"] <= day].sort_values("snapshot_at").drop_duplicates("id", keep="last").dropna(subset="ead")
        assert got[day]["n_loans"] == len(newest)
        assert abs(got[day]["total_el_baseline"] - newest["el_baseline"].sum()) < 1e-6
        assert abs(got[day]["total_el_stressed"] - newest["el_stressed"].sum()) < 1e-6


def _frame(spark, rows):
    names = LOAN_TAPE_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOAN_TAPE_SCHEMA)
