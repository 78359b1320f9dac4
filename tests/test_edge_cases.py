"""Unusual inputs, made up for these tests, that jobs must still answer rightly."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.functions.cleaning import number_from_text
from loanrisk.operators import woe as W
from loanrisk.operators.metrics import psi
from loanrisk.operators.profile import distinct_counts
from loanrisk.operators.selection import moments, pearson_matrix
from loanrisk.plans import pipelines
from loanrisk.sources.portfolio import find_column
from loanrisk.sources.tables import MissingColumnError, read_loan_csv


def test_constant_columns_have_no_correlation(spark):
    df = spark.range(150_000).select(F.lit(0.1).alias("a"), F.lit(-1.7).alias("b"), F.rand(1).alias("c"))
    r = pearson_matrix(*moments(df, ["a", "b", "c"]))
    assert np.isnan(r[:2]).all() and r[2, 2] == pytest.approx(1)


def test_psi_needs_both_splits(spark):
    rows = [("m", s, float(k)) for s in ("train", "test") for k in range(20)] + [("lone", "train", float(k)) for k in range(20)]
    assert [r["model"] for r in psi(spark.createDataFrame(rows, "model string, split string, score double"), "model").collect()] == ["m"]


def test_alias_order_goes_before_exact_names(spark):
    df = spark.createDataFrame([(0.1, 0.2)], "prob_default double, PD double")
    assert find_column(df, "pd", "prob_default") == "PD"


def test_large_whole_numbers_stay_apart(spark):
    df = spark.createDataFrame([(2**53,), (2**53 + 1,), (None,)], "n long")
    assert distinct_counts(df, ["n"]).first()["n_distinct"] == 2


def test_numbers_between_tabs(spark):
    df = spark.createDataFrame([("\t12.5%\n",)], "x string")
    assert df.select(number_from_text("x").alias("x")).first()["x"] == 12.5


def test_every_level_gets_a_bin(spark):
    levels = 10_500
    df = spark.range(2 * levels).select("id", (F.col("id") % levels).cast("string").alias("town"), (F.col("id") % 5 == 0).cast("int").alias("bad"),
                                        F.rand(3).alias("x"))
    fitted, _ = pipelines.fit_woe_bins(df, ["town", "x"])
    assert len(next(f for f in fitted.features if f.name == "town").woe_by_bin) == levels


def test_features_with_many_levels_are_encoded_by_a_join(spark):
    town = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 11 > 0, (F.col("id") % 500).cast("string"))
    df = spark.range(4000).select("id", town.alias("town"), (F.col("id") % 7).cast("string").alias("size"),
                                  (F.col("id") % 5 == 0).cast("int").alias("bad"))
    later = df.unionByName(spark.createDataFrame([(-1, "new town", "1", 0), (-2, None, None, 0)], df.schema))
    encoded = []
    for most_listed in (20_000, 50):
        binning, table = pipelines.fit_woe_bins(df, ["town", "size"], most_listed=most_listed)
        rows = pipelines.encode_woe(later, binning, table).select("id", "town", "woe_town", "woe_size").collect()
        encoded.append({r["id"]: tuple(r) for r in rows})
        assert len(rows) == 4002
    # Few frequent levels: most loans meet their bin in the shuffle.
    few = W.join_woe(later, "town", table, frequent=3).select("id", "woe_town").collect()
    assert {r["id"]: r["woe_town"] for r in few} == {k: row[2] for k, row in encoded[0].items()}
    assert not binning.feature("town").woe_by_bin and binning.feature("size").woe_by_bin
    assert encoded[0] == encoded[1] and encoded[1][-1][2] == 0.0 and encoded[1][-2][2] != 0.0


def test_csv_text_with_quotes_and_line_breaks(spark, tmp_path):
    note = 'said ""yes"",\nthen left'
    columns = "id,member_id,snapshot_at,received_at,loan_status,loan_amnt,term,revol_util,emp_length,issue_d,earliest_cr_line,borrower_note"
    (tmp_path / "tape.csv").write_text(f'{columns}\n1,2,2024-01-01,2024-01-02,Current,5, 36 months,1%,1 year,Jan-20,Jan-90,"{note}"\n')
    row = read_loan_csv(spark, str(tmp_path / "tape.csv")).collect()
    assert len(row) == 1 and row[0]["borrower_note"] == note.replace('""', '"') and row[0]["term"] == " 36 months"


def test_csv_headers_by_alias_and_without_case(spark, tmp_path):
    columns = "member_id, ID ,snapshot_at,received_at, Status,loan_amnt,term,revol_util,emp_length,issue_d,earliest_cr_line"
    row = "2,1,2024-01-01,2024-01-02,Current,5, 36 months,n/a,#N/A N/A,Jan-20,Jan-90"
    (tmp_path / "tape.csv").write_text(f"{columns}\n{row}\n")
    found = read_loan_csv(spark, str(tmp_path / "tape.csv")).first()
    assert (found["id"], found["member_id"], found["loan_status"], found["term"]) == (1, 2, "Current", " 36 months")
    assert found["revol_util"] is None and found["emp_length"] is None
    (tmp_path / "none.csv").write_text(f"{columns.replace('Status', 'state')}\n{row}\n")
    with pytest.raises(MissingColumnError):
        read_loan_csv(spark, str(tmp_path / "none.csv"))
