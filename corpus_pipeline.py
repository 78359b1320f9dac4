"""From raw documents to packed training sequences.

Each stage works on all documents that the one before has kept, and is written to the
shared folder before the next one starts, so that a lost executor costs one task of one
stage.

Deliveries may repeat ``doc_id`` or lack it, so the first stage gives each row a key of
its own, by which the next ones keep one row of a group and repeat rows.  Documents may
have any further columns but ``ROW``, which is replaced; they are kept up to the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.exact_duplicates import exact_duplicates
from loanrisk.llm.mixing import mix_sources
from loanrisk.llm.near_duplicates import near_duplicates
from loanrisk.llm.packing import pack_documents
from loanrisk.llm.quality import drop_poor_documents
from loanrisk.llm.tables import stored, without_listed
from loanrisk.sources.tables import read_table


ROW = "corpus_pipeline_row"


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the labelled ones make likelier poor than good."""
    return drop_poor_documents(docs.withColumn(ROW, F.monotonically_increasing_id()), read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return without_listed(docs, ROW, stored(exact_duplicates(docs, ROW).where("not kept").select(ROW), "copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    return without_listed(docs, ROW, stored(near_duplicates(docs, id_col=ROW).where("not kept").select(ROW), "near_copies"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents, so that each source comes near its share of the words."""
    copies = mix_sources(docs, id_col=ROW).where("times > 0").select(ROW, F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    return docs.join(copies.select(ROW), ROW).select([docs[c] for c in docs.columns if c != ROW])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut documents into pieces and place them in sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [("keep good texts", keep_good_texts), ("drop copies", drop_copies), ("drop near copies", drop_near_copies),
          ("mix sources", mix), ("pack", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
