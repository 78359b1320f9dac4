"""Committed micro-batch folders of a streaming table.

Each micro-batch writes its rows to ``<table>/batch=<id>`` and then a commit
marker; readers see only marked folders, so a batch that failed midway is
invisible until its replay rewrites the folder.  Used two ways: as a change log
(every committed folder, the newest entry per key wins) and as full versions
(the newest committed folder is the table).

A change log can be compacted: the newest entry per key up to some batch is
written once as a committed base, and later reads take that base plus only the
batches after it.  A read then costs the current table plus the recent
micro-batches instead of every micro-batch ever written.  Compaction leaves the
folders it covered in place; removing them is a retention decision for the
table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.loans import latest_by_key

MARKER = "_COMMITTED"
BATCH_COLUMN = "batch"
BASE_FOLDER = "_compacted"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _committed(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    fs, root, jvm = _fs(spark, folder)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(prefix) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    return _committed(spark, table, "batch=")


def committed_bases(spark: SparkSession, table: str) -> list[int]:
    """Batch numbers up to which committed compacted bases exist."""
    return _committed(spark, f"{table}/{BASE_FOLDER}", "upto=")


def latest_version_before(spark: SparkSession, table: str, batch_id: int) -> int | None:
    earlier = [v for v in committed_versions(spark, table) if v < batch_id]
    return earlier[-1] if earlier else None


def read_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{table}/batch={version}")


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    path = f"{table}/batch={batch_id}"
    df.write.mode("overwrite").parquet(path)
    fs, _, jvm = _fs(df.sparkSession, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, MARKER), True).close()


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    versions = committed_versions(spark, table)
    return read_version(spark, table, versions[-1]) if versions else None


def read_log(spark: SparkSession, table: str, upto: int | None = None) -> DataFrame:
    """The log up to batch ``upto`` (default: all), with its micro-batch number in ``batch``.

    Starts from the newest committed base at or before ``upto`` and adds the
    committed folders after it; the newest entry per key is the same as over
    every folder.
    """
    bases = [b for b in committed_bases(spark, table) if upto is None or b <= upto]
    base = bases[-1] if bases else None
    later = [v for v in committed_versions(spark, table)
             if (base is None or v > base) and (upto is None or v <= upto)]
    parts = []
    if base is not None:
        parts.append(spark.read.parquet(f"{table}/{BASE_FOLDER}/upto={base}"))
    if later:
        parts.append(spark.read.option("basePath", table).parquet(*[f"{table}/{BATCH_COLUMN}={v}" for v in later]))
    if not parts:
        raise FileNotFoundError(f"no committed micro-batch under {table}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_log(spark: SparkSession, table: str, keys) -> int | None:
    """Write the newest entry per key of the committed log as a base; return the batch it reaches.

    Safe beside a running stream: only committed folders are read, and a later
    micro-batch lands after the base.  Returns None when nothing is committed.
    """
    versions = committed_versions(spark, table)
    if not versions:
        return None
    upto = versions[-1]
    if upto in committed_bases(spark, table):
        return upto
    newest = latest_by_key(read_log(spark, table, upto=upto), list(keys), BATCH_COLUMN)
    path = f"{table}/{BASE_FOLDER}/upto={upto}"
    newest.write.mode("overwrite").parquet(path)
    fs, _, jvm = _fs(spark, path)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, MARKER), True).close()
    return upto
