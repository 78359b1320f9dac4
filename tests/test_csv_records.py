"""Large CSV files read by several tasks each, against Python's own reader."""

import csv
import random

import numpy as np
import pytest

from loanrisk.sources.csv_records import csv_records, open_after
from loanrisk.sources.tables import read_loan_csv

COLUMNS = ("id,member_id,snapshot_at,received_at,loan_status,loan_amnt,term,revol_util,emp_length,issue_d,"
           "earliest_cr_line,borrower_note").split(",")


@pytest.fixture
def small_blocks(spark):
    """Blocks of a few hundred bytes, so that records and quotes cross many of them."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(name) for name in names]
    spark.conf.set(names[0], "700b")
    spark.conf.set(names[1], "1b")
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def write_tape(path, rng, first, n, quoting, line_end="\n"):
    """A made-up tape whose notes hold quotes, commas and line breaks."""
    rows = []
    for k in range(first, first + n):
        note = "".join(rng.choices(['"', ",", "\n", "\n\n", "a", "é", " ", "word"], k=rng.randrange(12)))
        note = note * rng.choice([1, 1, 1, 30])
        rows.append([k, k % 7, "2024-01-01", "2024-01-02", rng.choice(["Current", 'so-called "Default"']), rng.randrange(9999),
                     " 36 months", "1%", "1 year", "Jan-20", "Jan-90", note])
    with open(path, "w", newline="", encoding="utf-8") as f:
        writer = csv.writer(f, quoting=quoting, lineterminator=line_end)
        writer.writerow(COLUMNS)
        writer.writerows(rows)
    return rows


def test_large_files_equal_plain_reading(spark, tmp_path, small_blocks):
    rng = random.Random(4)
    rows = write_tape(tmp_path / "a.csv", rng, 0, 300, csv.QUOTE_MINIMAL)
    rows += write_tape(tmp_path / "b.csv", rng, 1000, 200, csv.QUOTE_ALL)
    rows += write_tape(tmp_path / "c.csv", rng, 2000, 100, csv.QUOTE_MINIMAL, "\r\n")
    rows += write_tape(tmp_path / "d.csv", rng, 3000, 0, csv.QUOTE_ALL)
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    large = read_loan_csv(spark, str(tmp_path), large_file=0)
    got = {r["id"]: (r["loan_status"], r["loan_amnt"], r["term"], r["borrower_note"]) for r in large.collect()}
    assert got == {r[0]: (r[4], float(r[5]), r[6], r[11] or None) for r in rows}
    assert large.count() == len(rows)


def test_stray_quotes_and_empty_lines(spark, tmp_path, small_blocks):
    # Quotes inside unquoted text do not open a field.
    (tmp_path / "t.csv").write_text('a,b\n\n5" pipe,x\n"1,\n\n2",y"\n"open ""\n",z\n' + "n,m\n" * 400)
    got = sorted(r["record"] for r in csv_records(spark, str(tmp_path)).collect())
    assert got == sorted(['5" pipe,x', '"1,\n\n2",y"', '"open ""\n",z'] + ["n,m"] * 400)


def test_state_after_lines_equals_a_plain_loop():
    rng = np.random.default_rng(2)
    for _ in range(200):
        outside, inside = rng.random((2, 12)) < 0.5
        for is_open in (False, True):
            state, want = is_open, []
            for o, i in zip(outside, inside):
                state = bool(i if state else o)
                want.append(state)
            assert open_after(outside, inside, is_open).tolist() == want
