"""Records of large CSV files whose quoted text holds line breaks, read by many tasks per file.

A line alone does not tell whether it starts a record: that depends on a quote left open
before it.  So each line first says how it would end after either start, outside or inside
quotes.  These answers chain within a block of a file, then over its blocks (one small row
each), and give every line its record.  Only records of several lines are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, new_output_dir

# A block has at least some megabytes unless files are small; up to this many rows of them go to every task.
MAX_BROADCAST_BLOCKS = 1_000_000

_QUOTED = r'[^"]*+(?:""[^"]*+)*+'
_OPEN_FIELD = rf'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED}'
_ENDS_OPEN_FROM_OUTSIDE = rf"\A{_OPEN_FIELD}\z"
_ENDS_OPEN_FROM_INSIDE = rf'\A{_QUOTED}(?:"[^,]*+,{_OPEN_FIELD})?+\z'

_PLACED = ("value string, file string, block long, line long, "
           "record_0 long, whole_0 boolean, open_0 boolean, record_1 long, whole_1 boolean, open_1 boolean")


def open_after(from_outside: np.ndarray, from_inside: np.ndarray, is_open: bool) -> np.ndarray:
    """Whether a quote is open after each line, if ``is_open`` says so before the first.

    A line may end alike after both starts; otherwise it keeps or flips the state.
    """
    decided = from_outside == from_inside
    flips = np.cumsum(~decided & from_outside)
    last = np.maximum.accumulate(np.where(decided, np.arange(len(decided)), -1))
    known = np.where(last >= 0, from_outside[last], is_open)
    since = flips - np.where(last >= 0, flips[last], 0)
    return known ^ (since % 2 == 1)


def _place_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number lines and records within each block, once for either state that the block may start in."""
    at, line, records, is_open = None, 0, [0, 0], [False, True]
    for batch in batches:
        files, blocks = batch.column("file"), np.asarray(batch.column("block"))
        names = files.to_numpy(zero_copy_only=False)
        edges = np.flatnonzero((blocks[1:] != blocks[:-1]) | (names[1:] != names[:-1])) + 1 if len(blocks) else []
        for start, end in zip([0, *edges], [*edges, len(blocks)]):
            if start == end:
                continue
            if at != (names[start], blocks[start]):
                at, line, records, is_open = (names[start], blocks[start]), 0, [0, 0], [False, True]
            part = batch.slice(start, end - start)
            outside, inside, filled = (part.column(name).to_numpy(zero_copy_only=False) for name in ("outside", "inside", "filled"))
            columns = [part.column("value"), part.column("file"), part.column("block"), pa.array(np.arange(line, line + end - start))]
            for k in (0, 1):
                after = open_after(outside, inside, is_open[k])
                before = np.concatenate([[is_open[k]], after[:-1]])
                numbers = records[k] + np.cumsum(~before & filled)
                columns += [pa.array(numbers), pa.array(~before & ~after), pa.array(after)]
                records[k], is_open[k] = int(numbers[-1]), bool(after[-1])
            line += end - start
            yield pa.RecordBatch.from_arrays(columns, names=[field.split()[0] for field in _PLACED.split(", ")])


def _chain_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """State and number of records before each block of one file."""
    before, is_open, records = [], False, 0
    for row in blocks.sort_values("block").itertuples():
        before.append((row.file, row.block, is_open, records))
        records += row.record_1 if is_open else row.record_0
        is_open = row.open_1 if is_open else row.open_0
    return pd.DataFrame(before, columns=["file", "block", "starts_open", "records_before"])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the CSV files under ``path``, headers left out: its text in ``record``.

    Fields are separated by commas and quoted by ``"``, doubled within text.  Empty lines
    between records are skipped.  A quote that is never closed takes the rest of its file.
    """
    has_quote = F.col("value").contains('"')
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     (has_quote & F.col("value").rlike(_ENDS_OPEN_FROM_OUTSIDE)).alias("outside"),
                     (~has_quote | F.col("value").rlike(_ENDS_OPEN_FROM_INSIDE)).alias("inside"),
                     (~F.col("value").isin("", "\r")).alias("filled")))
    # Written once: where blocks begin may differ between two readings of the files.
    stored = new_output_dir(spark, "csv_lines")
    lines.mapInArrow(_place_lines, _PLACED).write.parquet(stored)
    placed = spark.read.parquet(stored)
    last = F.max_by(F.struct("record_0", "open_0", "record_1", "open_1"), "line").alias("last")
    blocks = materialize(placed.groupBy("file", "block").agg(last).select("file", "block", "last.*").groupBy("file").applyInPandas(
        _chain_blocks, "file string, block long, starts_open boolean, records_before long"))
    if blocks.count() <= MAX_BROADCAST_BLOCKS:
        blocks = F.broadcast(blocks)
    record = F.col("records_before") + F.when(F.col("starts_open"), F.col("record_1")).otherwise(F.col("record_0"))
    known = placed.join(blocks, ["file", "block"]).select(
        "file", "block", "line", "value", record.alias("number"),
        F.when(F.col("starts_open"), F.col("whole_1")).otherwise(F.col("whole_0")).alias("whole"))
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    joined = (known.where("not whole and number > 1").groupBy("file", "number")
              .agg(F.array_join(F.transform(parts, lambda part: part["value"]), "\n").alias("value")))
    whole = known.where(F.col("whole") & (F.col("number") > 1) & ~F.col("value").isin("", "\r"))
    return whole.select("value").unionByName(joined.select("value")).select(F.regexp_replace("value", r"\r\z", "").alias("record"))
