"""Exact duplicates, found by a Bloom filter of hashes that may repeat.

Texts are equal when they agree after every run of white space became one space.
The first pass sets, for each text, two bits in one 64-bit word of a filter and
keeps the bits that were set more than once.  The second pass tests every text:
one whose two bits are not both repeated is unique for certain and passes
straight through; only the others are grouped by their SHA-256 digest.

The filter has at most ``MAX_FILTER_WORDS`` words, so it can be sent to every
executor.  On very large corpora it fills up: more rows are then grouped, and the
result stays the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.tables import MAX_FILTER_WORDS, WHITE_SPACE, stored, with_group
from loanrisk.sources.tables import read_table

BITS_PER_TEXT = 16


def _repeated_bits(digests: DataFrame, words: int) -> DataFrame:
    """``word, bits``: the bits of each filter word that two or more texts have set."""
    return (digests.select((F.col("hash") % words).alias("word"), F.explode(F.array_distinct(F.array("bit_a", "bit_b"))).alias("bit"))
            .groupBy("word", "bit").agg(F.count(F.lit(1)).alias("times"))
            .where("times > 1")
            .groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``keep_id`` of the document that stays, ``group_size``, ``kept``, ``text_sha256``.

    A null text equals an empty one.  Of equal texts the smallest id stays; rows that
    repeat an id count one by one and share its ``kept``.  A row without an id joins
    its group and stays only if no member has an id.  An empty table gives an empty result.
    """
    normal = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    digest = F.unhex(F.sha2(normal.cast("binary"), 256))
    digests = stored(documents.select(F.col(id_col).alias("id"), digest.alias("digest")), "text_digests")
    filter_words = min(MAX_FILTER_WORDS, 1 + digests.count() * BITS_PER_TEXT // 64)
    mixed = F.xxhash64("digest")
    digests = digests.select("id", "digest", F.shiftrightunsigned(mixed, 12).alias("hash"),
                             mixed.bitwiseAND(63).cast("int").alias("bit_a"),
                             F.shiftright(mixed, 6).bitwiseAND(63).cast("int").alias("bit_b"))

    own_bits = F.expr("shiftleft(1L, bit_a) | shiftleft(1L, bit_b)")
    tested = (digests.withColumn("word", F.col("hash") % filter_words)
              .join(F.broadcast(_repeated_bits(digests, filter_words)), "word", "left")
              .select("id", "digest", (F.coalesce("bits", F.lit(0)).bitwiseAND(own_bits) == own_bits).alias("may_repeat")))
    unique = tested.where("not may_repeat").select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    suspects = tested.where("may_repeat").select("id", "digest")
    grouped = with_group(suspects, "digest", "id").withColumnRenamed("first_id", "keep_id")
    return unique.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts, over all documents."""
    return exact_duplicates(read_table(spark, tables, "documents"))


DOCUMENT_COPIES_SQL = r"""
with texts as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
)
select doc_id, min(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = min(doc_id) over same as kept, text_sha256
from texts
window same as (partition by text_sha256)
"""
