"""Mixing sources to target weights: water-filling under a repetition limit, then seeded sampling.

Each source gets a share of the corpus by its weight, but never more than
``max_epochs`` times what it holds; what it cannot take is shared again by weight.
Every document is taken a whole number of times, and documents in a seeded random
order once more until their source reaches its target.  The document at which it
does so is taken in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.tables import WORD, stored
from loanrisk.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3
SEED = 17
# Documents of a source fall into this many buckets of the random order, so that no
# source is summed or sorted in one task.
ORDER_BITS = 12
_SOURCE = ["no_source", "source_name"]


def water_filling(source_sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size``; sources take the weights in turn, in name order.

    With sources ordered by limit over weight, those before the k-th being held at
    their limits gives water level k; the true level is the highest of these.
    """
    by_name = Window.orderBy("no_source", "source_name")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    fullest_first = Window.orderBy(F.col("limit") / F.col("weight"), "no_source", "source_name")
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = F.coalesce(F.sum("limit").over(fullest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fullest_first.rowsBetween(0, Window.unboundedFollowing))
    return (source_sizes
            .withColumn("weight", weight)
            .withColumn("limit", (F.col("source_size") * max_epochs).cast("double"))
            .withColumn("total", F.sum("source_size").over(everything))
            .withColumn("level", (F.col("total") - before) / weight_left)
            .withColumn("target", F.least(F.col("limit"), F.max("level").over(everything) * F.col("weight")))
            .drop("weight", "limit", "total", "level"))


def mix_sources(documents: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
                seed: int = SEED, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: id, ``source``, ``size`` in words, ``source_size``, ``target``, ``taken`` words and ``times``.

    ``target`` is what the mix takes of the document's source, ``taken`` what it takes of the
    document, repeats counted, and ``times`` how often a mix of whole documents repeats it.

    A null or empty text has size 0 and is taken as often as its source's whole
    repetitions say; documents without a source form a source of their own, the last.
    The order depends only on the seed, the id and the size, so reruns agree.  An
    empty table gives an empty result.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    sizes = stored(documents.select(
        F.col(id_col).alias("id"), F.col(source_col).isNull().alias("no_source"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source_name"), size.alias("size"), draw.alias("draw"),
        F.shiftrightunsigned(draw, 64 - ORDER_BITS).cast("int").alias("bucket")), "document_sizes")

    buckets = sizes.groupBy(*_SOURCE, "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy(*_SOURCE).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    targets = water_filling(buckets.groupBy(*_SOURCE).agg(F.sum("bucket_size").alias("source_size")), weights, max_epochs)
    plan = (buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
            .join(targets, _SOURCE)
            .withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
            .withColumn("once_more", F.col("target") - F.col("whole") * F.col("source_size"))
            .drop("bucket_size"))

    in_bucket = Window.partitionBy(*_SOURCE, "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("bucket_start") + F.col("running") - F.col("size")
    more = F.greatest(F.lit(0), F.least(F.col("size"), F.floor("once_more") - before))
    return (sizes.withColumn("running", F.sum("size").over(in_bucket))
            .join(plan, [*_SOURCE, "bucket"])
            .withColumn("more", more.cast("long"))
            .select(F.col("id").alias(id_col), F.when(~F.col("no_source"), F.col("source_name")).alias("source"), "size",
                    "source_size", "target", (F.col("whole") * F.col("size") + F.col("more")).cast("long").alias("taken"),
                    (F.col("whole") + F.when((F.col("more") > 0) & (2 * F.col("more") >= F.col("size")), 1).otherwise(0))
                    .cast("long").alias("times")))


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mix_sources(read_table(spark, tables, "documents"))
