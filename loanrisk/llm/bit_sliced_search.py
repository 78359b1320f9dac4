"""Exact search for the highest inner products with a bit-sliced index.

Vectors are whole numbers.  Within a block of vectors, a slice is a bitmap with one bit
of one attribute for every row.  A query adds the upper slices of its weighted attributes
by carry-save bitmap addition, walks the slices of the sum from the most significant one
down to find the k-th highest value, and marks every row that the slices left out could
still lift above it.  Only those boundary rows are multiplied out.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.llm.tables import stored
from loanrisk.sources.tables import read_table

SCALE = 256
TOP = 5
QUERY_EVERY = 50
BLOCK_ROWS = 8192
QUERY_GROUP = 4096
# Slices of an attribute that the bitmap sum uses; lower bits count in the exact step only.
KEPT_SLICES = 5


class BitSlicedBlock:
    """Bitmaps of a block of whole-number vectors, one per attribute and upper bit."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        shifted = self.vectors - self.vectors.min(initial=0)
        bits = max(int(shifted.max(initial=1)).bit_length(), 1)
        self.dropped = max(bits - KEPT_SLICES, 0)
        upper = shifted >> self.dropped
        self.width = -(-len(ids) // 64) * 8
        slices = np.zeros((vectors.shape[1], bits - self.dropped, self.width), np.uint8)
        for b in range(slices.shape[1]):
            packed = np.packbits((upper.T >> b) & 1, axis=1, bitorder="little")
            slices[:, b, :packed.shape[1]] = packed
        slices = slices.view(np.uint64)
        # A negative weight times x is its size times the complement of x, less a constant.
        self.slices = np.stack([slices, ~slices])
        rows = np.zeros(self.width, np.uint8)
        packed = np.packbits(np.ones(len(ids), np.uint8), bitorder="little")
        rows[:len(packed)] = packed
        self.rows = rows.view(np.uint64)

    def _sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, least significant first, of the weighted sum of attributes."""
        size, side = np.abs(query), (query < 0).astype(int)
        waiting = defaultdict(list)
        for i in range(int(size.max(initial=0)).bit_length()):
            chosen = np.flatnonzero((size >> i) & 1)
            for b in range(self.slices.shape[2]):
                waiting[i + b].append(self.slices[side[chosen], chosen, b])
        total, level = [], 0
        while waiting:
            maps = np.concatenate(waiting.pop(level)) if level in waiting else np.zeros((1, len(self.rows)), np.uint64)
            while len(maps) > 1:
                n = len(maps) // 3
                if n:
                    a, b, c, rest = maps[:n], maps[n:2 * n], maps[2 * n:3 * n], maps[3 * n:]
                    odd = a ^ b
                    carry, maps = (a & b) | (odd & c), np.concatenate([odd ^ c, rest])
                else:
                    carry, maps = maps[:1] & maps[1:], maps[:1] ^ maps[1:]
                waiting[level + 1].append(carry)
            total.append(maps[0])
            level += 1
        return total

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best rows but the query's own; ties go to smaller ids."""
        rows = self.rows.copy()
        own = np.arange(np.searchsorted(self.ids, query_id), np.searchsorted(self.ids, query_id, side="right"))
        for r in own.tolist():
            rows[r // 64] &= ~np.uint64(1 << (r % 64))
        if np.bitwise_count(rows).sum() > k:
            total = self._sum(query)
            kth, sure, open_rows = 0, 0, rows
            for level in range(len(total) - 1, -1, -1):
                ones = open_rows & total[level]
                n = int(np.bitwise_count(ones).sum())
                if sure + n >= k:
                    kth, open_rows = kth | 1 << level, ones
                else:
                    sure, open_rows = sure + n, open_rows & ~total[level]
            # What the dropped bits can add, in units of the kept ones, is less than the sum of weights.
            least = max(kth - int(np.abs(query).sum()), 0)
            above, equal = np.zeros_like(rows), rows
            for level in range(len(total) - 1, -1, -1):
                if least >> level & 1:
                    equal = equal & total[level]
                else:
                    above, equal = above | (equal & total[level]), equal & ~total[level]
            rows = above | equal
        boundary = np.flatnonzero(np.unpackbits(rows.view(np.uint8), bitorder="little"))
        scores = self.vectors[boundary] @ query
        best = np.lexsort((self.ids[boundary], -scores))[:k]
        return self.ids[boundary][best], scores[best]


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, vector in zip(out, column):
        row[:len(vector)] = vector
    return out


def _whole(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def highest_products(vectors: DataFrame, is_query: Column, k: int = TOP, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query row the ``k`` other rows of highest inner product, ties to smaller ids.

    A component x counts as floor(256 x) and must be below 2 ** 15 in size.  Vectors that
    are null or hold a null or non-finite component take no part; missing components of
    shorter vectors are zeros.  Ids must be unique.  An empty table gives an empty result.
    """
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = stored(vectors.where(F.col(vector_col).isNotNull() & finite & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), _whole(F.col(vector_col)).alias("vector"), is_query.alias("is_query")), "whole_vectors")
    counts = rows.agg(F.count(F.lit(1)), F.count_if("is_query"), F.max(F.size("vector"))).first()
    blocks, groups, width = 1 + counts[0] // BLOCK_ROWS, 1 + counts[1] // QUERY_GROUP, counts[2] or 0

    def part(of: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(of)).cast("int")

    def every(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    indexed = rows.select("id", "vector", part(blocks, 1).alias("block"), every(groups).alias("group"))
    asked = rows.where("is_query").select("id", "vector", part(groups, 2).alias("group"), every(blocks).alias("block"))

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(queries):
            index = BitSlicedBlock(block["id"].to_numpy(), _matrix(block["vector"], width))
            for query_id, query in zip(queries["id"], _matrix(queries["vector"], width)):
                ids, scores = index.top(query_id, query, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    best = (indexed.groupBy("block", "group").cogroup(asked.groupBy("block", "group"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return highest_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
