"""Near duplicates by a chosen-path set similarity join.

A document is the set of its word shingles, and its signature the minwise tokens of
that set under ``TOKENS`` hash functions.  Each of several independent trees branches
documents by tokens chosen from the node's path.  A node is compared exhaustively once
it is small; a large one branches on, now and then by two tokens, so that similar
documents keep meeting.  Documents whose signatures agree well enough form families,
and every family is then linked exactly on its full shingle sets.

Documents with equal sets are joined as one beforehand.  Families too large for one
task are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.components import connected_components
from loanrisk.llm.tables import may_be_listed, release_memory, stored, with_group
from loanrisk.sources.tables import read_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
TOKENS = 128
TREES = 12
START_DEPTH = 2
LEAF_DOCUMENTS = 2048
MAX_DEPTH = 24
# A pair at the least similarity agrees in 80 % of its tokens (standard deviation 3.5 points)
# and in 90 % of their parity bits (2.7 points); both limits lie over four deviations below.
MIN_EQUAL_TOKENS = 82
MAX_UNEQUAL_BITS = 28
# Shingles of one family compared in one task.
BLOCK_SHINGLES = 4_000_000
CACHED_WORDS = 150_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, kept for the words met first."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def _word_hashes() -> WordHashes:
    return WordHashes()


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of the whole text if it is shorter; empty without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(_word_hashes().__getitem__, found), np.uint64, len(found))
    width = min(words, len(found))
    mixed = np.full(len(found) - width + 1, width, np.uint64)
    for k in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _MIX + hashes[k:len(hashes) - width + 1 + k]
    return np.unique(mixed)


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """One byte of each of the ``TOKENS`` minwise hashes of a non-empty set."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, shingles[start:start + 1024]).min(axis=1), out=least)
    return (((least ^ (least >> np.uint64(32))) * _MIX) >> np.uint64(56)).astype(np.uint8)


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    def signed(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, digests, tokens = [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), words)
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            tokens.append(minwise_tokens(shingles).tobytes() if len(shingles) else None)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(tokens, pa.binary())],
            names=["doc_id", "n_shingles", "set_hash", "tokens"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield signed(batch)
            del batch  # the next one is read before the loop would let go of it
            release_memory()
        _word_hashes.cache_clear()
        release_memory()

    return texts.mapInArrow(sign, "doc_id long, n_shingles long, set_hash binary, tokens binary")


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of ``key`` is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _groups(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of two or more equal keys."""
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    for k in np.flatnonzero(np.diff(edges) > 1):
        yield int(edges[k]), int(edges[k + 1])


def _bytes_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, width)


def _labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index each of ``n`` nodes is connected to by pairs ``(a, b)``."""
    labels = np.arange(n)
    while True:
        before = labels.copy()
        np.minimum.at(labels, a, before[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _compare_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties documents of a leaf whose signatures agree to the smallest they are connected to."""
    for table in _whole_groups(batches, "node"):
        ids = table.column("doc_id").to_numpy()
        tokens = _bytes_matrix(table.column("tokens"), TOKENS)
        bits = np.packbits(tokens & 1, axis=1).view(np.uint64)
        high, low = [], []
        for start, end in _groups(table.column("node").to_numpy()):
            own = bits[start:end]
            unequal = sum(np.bitwise_count(own[:, None, k] ^ own[None, :, k]) for k in range(own.shape[1]))
            a, b = np.nonzero(np.triu(unequal <= MAX_UNEQUAL_BITS, 1))
            if not len(a):
                continue
            close = np.concatenate([(tokens[start + a[i:i + 4096]] == tokens[start + b[i:i + 4096]]).sum(axis=1) >= MIN_EQUAL_TOKENS
                                    for i in range(0, len(a), 4096)])
            labels = _labels(end - start, a[close], b[close])
            tied = np.flatnonzero(labels != np.arange(end - start))
            high.append(ids[start + tied])
            low.append(ids[start + labels[tied]])
        if high:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(high)), pa.array(np.concatenate(low))], names=["a", "b"])
    release_memory()


def _families(signed: DataFrame) -> DataFrame:
    """``id, component`` of the documents that similar signatures connect."""
    def token(position) -> F.Column:
        return F.substring("tokens", position, 1)

    chosen = np.random.default_rng(7).permuted(np.tile(np.arange(1, TOKENS + 1), (TREES, 1)), axis=1)[:, :START_DEPTH]
    roots = F.array(*[F.xxhash64(F.lit(tree), *[token(F.lit(int(p))) for p in path]) for tree, path in enumerate(chosen)])
    rows = signed.select("doc_id", "tokens", F.explode(roots).alias("node"))
    leaves = None
    for depth in range(START_DEPTH, MAX_DEPTH + 1):
        large = stored(rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first"))
                       .where(F.col("size") > LEAF_DOCUMENTS), "large_nodes")
        if large.isEmpty():
            leaves = rows if leaves is None else leaves.unionByName(rows)
            break
        small = rows.join(large, "node", "left_anti")
        leaves = small if leaves is None else leaves.unionByName(small)
        # One token more at every node, at every fourth two: pairs at 80 % stay together once on average.
        pick = F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(4 * TOKENS)).cast("int")
        first, second = pick % TOKENS + 1, (pick + TOKENS // 2) % TOKENS + 1
        ways = F.when(pick < TOKENS, F.array(first, second)).otherwise(F.array(first))
        rows = stored(rows.join(large, "node").withColumn("way", F.explode(ways))
                      .select("doc_id", "tokens", F.xxhash64("node", "way", token(F.col("way"))).alias("node"), "first"), "branches")
        tied = rows.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
        rows = rows.drop("first")
    else:
        # What so many tokens don't tell apart is one family.
        return connected_components(_leaf_ties(leaves).union(tied))
    return connected_components(_leaf_ties(leaves))


def _leaf_ties(leaves: DataFrame) -> DataFrame:
    return leaves.repartition("node").sortWithinPartitions("node").mapInArrow(_compare_leaves, "a long, b long")


def linked_sets(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set the index of the first one it is connected to by links of enough similarity.

    Each linked set is compared only with those not reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    values, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [flat[e - n:e] for e, n in zip(ends, sizes)]
    labels, mark = np.arange(len(sets)), np.zeros(len(values), bool)
    left = np.arange(len(sets))
    while len(left) > 1:
        root, left = left[0], left[1:]
        queue, rest = [root], np.concatenate([own[k] for k in left])
        while queue and len(left):
            k = queue.pop()
            mark[own[k]] = True
            starts = np.r_[0, np.cumsum(sizes[left])[:-1]]
            common = np.add.reduceat(mark[rest], starts, dtype=np.int64)
            mark[own[k]] = False
            linked = 100 * common >= min_percent * (sizes[k] + sizes[left] - common)
            if linked.any():
                labels[left[linked]] = root
                queue.extend(left[linked])
                left = left[~linked]
                rest = np.concatenate([own[j] for j in left]) if len(left) else rest[:0]
    return labels


def _exact_links(texts: DataFrame, families: DataFrame, words: int, min_percent: int) -> DataFrame:
    """``a, b``: documents of a family tied to the smallest document that links connect them to."""
    sizes = families.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: k != F.col("block"))
    pairs = F.when(F.col("blocks") == 1, F.array(F.xxhash64("component"))).otherwise(
        F.transform(others, lambda k: F.xxhash64("component", F.least(k, F.col("block")), F.greatest(k, F.col("block")))))
    members = (families.join(sizes, "component").withColumn("block", block)
               .select("doc_id", F.explode(pairs).alias("pair")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "pair"):
            ids, column = table.column("doc_id").to_numpy(), table.column("text")
            high, low = [], []
            for start, end in _groups(table.column("pair").to_numpy()):
                labels = linked_sets([shingle_set(column[k].as_py(), words) for k in range(start, end)], min_percent)
                tied = np.flatnonzero(labels != np.arange(end - start))
                high.append(ids[start + tied])
                low.append(ids[start + labels[tied]])
            if high:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(high)), pa.array(np.concatenate(low))], names=["a", "b"])
        _word_hashes.cache_clear()
        release_memory()

    likely = may_be_listed(texts, "doc_id", families.select("doc_id")).where("may_match")
    return (likely.join(members, "doc_id").select("pair", "doc_id", "text")
            .repartition("pair").sortWithinPartitions("pair", "doc_id").mapInArrow(link, "a long, b long"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when their shingle sets share at least ``min_percent`` % of
    their union (80 or more); ``component_id`` is the smallest id that links reach.
    Letters A-Z are compared without case.  A null text or one without words has no
    shingles and is linked with nothing.  Ids must not be null; rows that repeat a row
    get the same component.  An empty table gives an empty result.
    """
    if min_percent < MIN_PERCENT:
        raise ValueError(f"signatures find pairs of {MIN_PERCENT} % similarity or more")
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts, shingle_words), "signatures")
    equal = with_group(signed.where("n_shingles > 0"), "set_hash", "doc_id").select("doc_id", "n_shingles", "first_id", "tokens")
    empty = signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("first_id"), "tokens")
    classes = stored(equal.union(empty), "set_classes")
    firsts = classes.where("doc_id = first_id and n_shingles > 0")
    families = (_families(firsts).withColumnRenamed("id", "doc_id")
                .join(firsts.select("doc_id", "n_shingles").distinct(), "doc_id"))
    links = connected_components(_exact_links(texts, stored(families, "families"), shingle_words, min_percent))
    component = F.coalesce("component", "first_id")
    return (classes.join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
            .select(F.col("doc_id").alias(id_col), "n_shingles", component.alias("component_id"),
                    (F.col("doc_id") == component).alias("kept")))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, over all documents."""
    return near_duplicates(read_table(spark, tables, "documents"), shingle_words=2)
