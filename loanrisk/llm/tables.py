"""What the corpus operators share: white space, stored intermediate tables, words and stable document splits."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.session import new_output_dir

# Space and the control characters tab to carriage return; ``bytes.split()`` splits at the same ones.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
# Bloom filters are cut to this many 64-bit words, as every executor gets a copy.
MAX_FILTER_WORDS = 1 << 20
# Whether a finished query removes its shuffle files at once, not when Spark's driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it back.

    Later steps then read only the columns they need, and a lost executor repeats
    one task of a later step instead of everything before it.  The shuffle files of
    the step are removed as soon as it is written, so that those of several steps do
    not fill the disks together.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system at the end of a Python task.

    Python workers are used again, also by later stages, and would keep what their largest batch took.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def id_remainder(doc_id: Column, modulus: int) -> Column:
    """A stable split of documents: CRC-32 of the id's decimal text, modulo ``modulus``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % modulus


def with_group(rows: DataFrame, key: str, id_col: str, parts: int = 64) -> DataFrame:
    """Add ``first_id`` and ``group_size``, the smallest id and the number of rows with the same ``key``.

    Groups are summed and joined in ``parts`` parts each, so that a group with a large
    share of all rows is spread over that many tasks.
    """
    parted = rows.withColumn("part", F.pmod(F.xxhash64(id_col, F.lit(3)), F.lit(parts)).cast("int"))
    sums = parted.groupBy(key, "part").agg(F.min(id_col).alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    totals = sums.groupBy(key).agg(F.min("first_id").alias("first_id"), F.sum("group_size").alias("group_size"))
    return parted.join(sums.select(key, "part").join(totals, key), [key, "part"]).drop("part")


def new_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name = f"_{name}"
    return name


def may_be_listed(rows: DataFrame, id_col: str, listed: DataFrame, flag: str = "may_match") -> DataFrame:
    """Add ``flag``: false only for rows whose id is certainly not in ``listed`` (a stored table with that column).

    The ids are sent to every task as a Bloom filter of at most ``MAX_FILTER_WORDS`` words,
    so that wide rows need not be shuffled only to find no match.  A filter that is too
    full lets more rows through.
    """
    words = min(MAX_FILTER_WORDS, 1 + listed.count() // 4)

    def bits(column: Column) -> tuple[Column, Column]:
        mixed = F.xxhash64(column, F.lit(11))
        first, second = mixed.bitwiseAND(63).cast("int"), F.shiftright(mixed, 6).bitwiseAND(63).cast("int")
        one = F.lit(1).cast("long")
        return F.shiftrightunsigned(mixed, 12) % words, F.call_function("shiftleft", one, first).bitwiseOR(
            F.call_function("shiftleft", one, second))

    word, own = bits(F.col(id_col))
    place, bits_there = new_name(rows, "filter_word"), new_name(rows, "filter_bits")
    table = listed.select(word.alias(place), own.alias(bits_there)).groupBy(place).agg(F.bit_or(bits_there).alias(bits_there))
    return (rows.withColumn(place, word).join(F.broadcast(table), place, "left")
            .select(*[rows[c] for c in rows.columns], F.coalesce(F.col(bits_there).bitwiseAND(own) == own, F.lit(False)).alias(flag)))


def without_listed(rows: DataFrame, id_col: str, listed: DataFrame) -> DataFrame:
    """The rows whose id is not in ``listed`` (a stored table with that column); only possible matches are shuffled."""
    flag = new_name(rows, "may_match")
    tested = may_be_listed(rows, id_col, listed, flag)
    return tested.where(~F.col(flag)).drop(flag).unionByName(tested.where(flag).drop(flag).join(listed, id_col, "left_anti"))
