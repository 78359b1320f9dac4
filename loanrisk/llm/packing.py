"""Packing documents into training sequences by cutting-stock column generation.

Documents are tokenised and cut into pieces of at most one sequence.  The pieces'
length histogram goes to the driver (at most ``length / UNIT`` numbers), where a
linear program over packing patterns is solved: its dual prices say what a length
is worth, a knapsack programme finds the pattern worth most, and that pattern joins
the program until none improves it.  The pattern counts are rounded down and the
rest is packed greedily.  Pieces are ranked within their length class, and the rank
says which copy of which pattern takes the piece.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.tables import release_memory, shuffle_partitions, stored
from loanrisk.sources.tables import read_table

SEQUENCE_LENGTH = 2048
END_OF_TEXT = 1
# Lengths are rounded up to whole units in the linear program, not in the sequences.
UNIT = 8
# A pattern must promise at least this share of a sequence to join the program.
TOLERANCE = 1e-4
CACHED_WORDS = 200_000
PUNCTUATION = b".,;:!?|%&*$#()"
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


class WordTokens(dict):
    """Little-endian 32-bit ids of words, kept for the words met first (the frequent ones).

    The tokenizer must ignore case, drop white space and never merge across it, so that
    the ids of a text are the ids of its words one after the other.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_file)

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(PUNCTUATION)
        if len(stem) < len(word) and stem and stem.decode()[-1].isalpha():
            packed = self[stem] + self[word[len(stem):]]  # a word's letters and the marks after them never merge
        else:
            ids = self.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            packed = np.array(ids, "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        raw = text.encode()
        if b"<|" not in raw:  # special tokens are told apart by their case
            raw = raw.lower()
        return b"".join(map(self.__getitem__, raw.split()))


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_file: str) -> WordTokens:
    return WordTokens(tokenizer_file)


def cut_documents(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise documents (``doc_id``, ``text``) and cut each into pieces of ``length`` tokens and one shorter rest."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _word_tokens(tokenizer_file)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = tokens.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
        release_memory()

    return documents.mapInPandas(cut, PIECES)


def _best_pattern(sizes: np.ndarray, worth: np.ndarray, room: int) -> np.ndarray:
    """How many of each size fit into ``room`` at the highest total worth."""
    worth_of = np.zeros(room)  # a size that does not occur is wasted room
    worth_of[sizes - 1] = worth
    best = np.zeros(room + 1)
    for r in range(1, room + 1):
        best[r] = (best[r - 1::-1] + worth_of[:r]).max()
    counts, r = np.zeros(room, np.int64), room
    while r > 0:
        size = 1 + int((best[r - 1::-1] + worth_of[:r]).argmax())
        counts[size - 1] += 1
        r -= size
    return counts[sizes - 1]


def cutting_patterns(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) and how often to use each, so that ``demand`` is covered exactly.

    ``sizes`` are distinct, ascending and at most ``room``.
    """
    m = len(sizes)
    if not m:
        return []
    basis = np.diag(room // sizes)
    inverse = np.diag(1 / np.diag(basis))
    amounts = demand / np.diag(basis)
    for _ in range(100 * m):  # enough in practice; any feasible basis packs everything, only less tightly
        prices = inverse.sum(axis=0)
        column = _best_pattern(sizes, prices, room)
        if prices @ column <= 1 + TOLERANCE:
            break
        change = inverse @ column
        ratio = np.full(m, np.inf)
        np.divide(amounts, change, out=ratio, where=change > 1e-9)
        leaves = int(ratio.argmin())
        amounts = np.maximum(amounts - ratio[leaves] * change, 0)
        basis[:, leaves], amounts[leaves] = column, ratio[leaves]
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    patterns, left = [], demand.astype(np.int64).copy()
    for column, amount in sorted(zip(basis.T, amounts), key=lambda x: -x[1]):
        used = column > 0
        times = min(int(amount + 1e-6), int((left[used] // column[used]).min()))
        if times > 0:
            patterns.append((column, times))
            left -= times * column
    while left.any():
        column, space = np.zeros(m, np.int64), room
        for k in range(m - 1, -1, -1):
            column[k] = min(left[k], space // sizes[k])
            space -= column[k] * sizes[k]
        used = column > 0
        times = int((left[used] // column[used]).min())
        patterns.append((column, times))
        left -= times * column
    return patterns


def pack_pieces(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces; the pieces of a sequence lie side by side from offset 0."""
    spark = pieces.sparkSession
    classed = pieces.withColumn("class", F.ceil(F.col("length") / UNIT).cast("int"))
    room = -(-length // UNIT)
    # Ranks within a class come from buckets of it, as one class may hold most pieces.
    buckets = 4 * shuffle_partitions(pieces)
    classed = classed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets)).cast("int"))
    counts = stored(classed.groupBy("class", "bucket").agg(F.count(F.lit(1)).alias("pieces")), "piece_counts")
    histogram = sorted((r["class"], r["pieces"]) for r in counts.groupBy("class").agg(F.sum("pieces").alias("pieces")).collect())
    sizes = np.array([c for c, _ in histogram], np.int64)
    demand = np.array([n for _, n in histogram], np.int64)

    slots, sequence, ranked = [], 0, np.zeros(len(sizes), np.int64)
    for column, times in cutting_patterns(sizes, demand, room):
        for k in np.flatnonzero(column):
            slots.append((int(sizes[k]), int(ranked[k]), int(ranked[k] + times * column[k]), int(column[k]), sequence))
            ranked[k] += times * column[k]
        sequence += times
    slots = spark.createDataFrame(slots, "class int, first_rank long, end_rank long, per_sequence long, first_sequence long")

    earlier = Window.partitionBy("class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("class", "bucket", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("bucket_rank"))
    in_bucket = Window.partitionBy("class", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranks = (classed.withColumn("row", F.row_number().over(in_bucket))
             .join(starts, ["class", "bucket"])
             .withColumn("rank", F.col("bucket_rank") + F.col("row") - 1)
             .drop("bucket", "row", "bucket_rank"))
    # At most a few slots for each of length / UNIT classes.
    in_slot = (ranks["class"] == slots["class"]) & (ranks["rank"] >= slots["first_rank"]) & (ranks["rank"] < slots["end_rank"])
    placed = ranks.join(F.broadcast(slots), in_slot).withColumn(
        "sequence_id", F.col("first_sequence") + F.floor((F.col("rank") - F.col("first_rank")) / F.col("per_sequence")))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start", "rank")
              .rowsBetween(Window.unboundedPreceding, 0))
    return placed.select(*pieces.columns, "sequence_id", (F.sum("length").over(before) - F.col("length")).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_LENGTH,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: document id, ``start`` and ``length`` in tokens, ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset``.

    Every document ends with one end-of-text token, so a null or empty text is a piece
    of length 1.  Repeated rows are packed each by itself.  An empty table gives an
    empty result.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    pieces = stored(cut_documents(texts, tokenizer_file, length), "pieces")
    return pack_pieces(pieces, length).withColumnRenamed("doc_id", id_col)


def packed_documents(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names, unless a file is given.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_file)
