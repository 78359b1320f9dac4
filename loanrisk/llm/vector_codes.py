"""Short codes for vectors: each of eight parts is replaced by the nearest of sixteen codebook entries.

Codebooks are fitted by Lloyd rounds whose members stay where they are.  The first round deals
every part of every vector to the owner of its entry, a task's share of ``(position, entry, salt)``.
In later rounds an owner adds up the members that stay, and only parts that change their entry go
through the next shuffle, to be written beside the new owner's.  An owner knows which members have
left by trying them against the codebooks since they came, so nothing is rewritten.  The salt
spreads an entry that holds a large share of all parts over many tasks.

All arithmetic is on whole numbers, so results don't depend on order or partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.tables import release_memory, shuffle_partitions, stored
from loanrisk.sources.tables import read_table

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Squared distances of parts within this bound fit 64 bits; larger components are cut to it.
LARGEST = 1 << 27
_MEMBERS = "position int, entry int, salt int, members long, total array<long>, moves boolean"


def _whole(vectors: pa.Array, size: int) -> np.ndarray:
    """Rows of whole numbers, one per vector."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry, the lower of equally near ones, and the squared distance to it."""
    distances = (entries * entries).sum(axis=1) - 2 * (parts @ entries.T)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest] + (parts * parts).sum(axis=1)


def _cuts(size: int) -> list[slice]:
    return [slice(k * size // PARTS, (k + 1) * size // PARTS) for k in range(PARTS)]


def _rows(position, entry, salt, members, total: np.ndarray, moves: bool) -> pa.RecordBatch:
    count = len(total)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(count + 1) * total.shape[1], pa.int32()), pa.array(total.ravel()))
    columns = [np.broadcast_to(np.asarray(c), count) for c in (position, entry, salt, members)]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.int64()))]
        + [lists, pa.array(np.full(count, moves))], ["position", "entry", "salt", "members", "total", "moves"])


def _first_owners(codebooks: list[np.ndarray], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, salt = _whole(batch.column("vector"), size), batch.column("salt").to_numpy()
            for position, cut in enumerate(_cuts(size)):
                yield _rows(position, _nearest(vectors[:, cut], codebooks[position])[0], salt, 1, vectors[:, cut], True)
        release_memory()
    return deal


def _next_owners(since: list[list[np.ndarray]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums of the members that stay, and those that leave in the last of the given codebooks."""
    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], tuple[int, np.ndarray]] = {}
        for batch in batches:
            if not len(batch):
                continue
            positions, homes, salts = (batch.column(c).to_numpy() for c in ("position", "entry", "salt"))
            lists = batch.column("total")
            widths = lists.value_lengths().to_numpy()
            values, ends = lists.flatten().to_numpy(), np.cumsum(widths)
            for position in np.unique(positions).tolist():
                at = np.flatnonzero(positions == position)
                width = int(widths[at[0]])
                parts = values[(ends[at] - width)[:, None] + np.arange(width)]
                for codebooks in since[:-1]:
                    here = _nearest(parts, codebooks[position])[0] == homes[at]
                    at, parts = at[here], parts[here]
                entry = _nearest(parts, since[-1][position])[0]
                stays = entry == homes[at]
                for home in np.unique(entry[stays]).tolist():
                    own = parts[stays & (entry == home)]
                    count, total = sums.get((position, home), (0, 0))
                    sums[position, home] = count + len(own), total + own.sum(axis=0)
                if not stays.all():
                    yield _rows(position, entry[~stays], salts[at[~stays]], 1, parts[~stays], True)
        for (position, entry), (count, total) in sums.items():
            yield _rows(position, entry, 0, count, total[None, :], False)
        release_memory()
    return update


def _means(members: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the rounded-down means of their members; unused entries stay."""
    width = max(book.shape[1] for book in codebooks)
    sums = members.groupBy("position", "entry").agg(
        F.sum("members").alias("members"), *[F.sum(F.get("total", F.lit(k))).alias(f"t{k}") for k in range(width)])
    new = [book.copy() for book in codebooks]
    for row in sums.collect():  # at most PARTS * ENTRIES rows
        book = new[row["position"]]
        book[row["entry"]] = [row[f"t{k}"] // row["members"] for k in range(book.shape[1])]
    return new


def usable_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is present and holds finite numbers only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(vector_col).isNotNull() & finite)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> list[np.ndarray]:
    """One array of entries per part position, fitted on all usable vectors.

    Entries start as the parts of the smallest ids.  Vectors of another length than the first
    one's take no part.  Without usable vectors the list is empty.
    """
    kept = usable_vectors(vectors, vector_col).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return []
    size = len(first[0]["vector"])
    kept = kept.where(F.size("vector") == size)
    starts = [row["vector"] for row in kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()]
    start = _whole(pa.array(starts), size)
    history = [[start[:, cut] for cut in _cuts(size)]]
    salts = 1 + 4 * shuffle_partitions(vectors) // (PARTS * ENTRIES)
    owner = ["position", "entry", "salt"]
    salted = kept.select("vector", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt"))
    arrived = [stored(salted.mapInArrow(_first_owners(history[0], size), _MEMBERS).repartition(*owner), "code_members")]
    history.append(_means(arrived[0], history[0]))
    for _ in range(1, ROUNDS):
        steps = [members.where("moves").select("position", "entry", "salt", "total")
                 .mapInArrow(_next_owners(history[k + 1:]), _MEMBERS) for k, members in enumerate(arrived)]
        arrived.append(stored(reduce(DataFrame.union, steps).repartition(*owner), "code_members"))
        history.append(_means(arrived[-1], history[-1]))
    return history[-1]


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """One row per usable vector: id, label, ``code`` (two hex digits per part) and ``error``, the squared distance."""
    kept = usable_vectors(vectors, vector_col).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    size = sum(book.shape[1] for book in codebooks)
    kept = kept.where(F.size("vector") == size) if codebooks else kept.where("false")
    digits = np.array([f"{k:02x}" for k in range(256)], dtype=object)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _whole(batch.column("vector"), size)
            found = [_nearest(whole[:, cut], book) for cut, book in zip(_cuts(size), codebooks)]
            code = sum((digits[entry] for entry, _ in found[1:]), digits[found[0][0]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(code, pa.string()), pa.array(sum(error for _, error in found))],
                ["id", "label", "code", "error"])
        release_memory()

    types = {f.name: f.dataType.simpleString() for f in kept.schema.fields}
    coded = kept.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error long")
    return coded.withColumnsRenamed({"id": id_col, "label": label_col})


def coded_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The code of every vector, its error, and the error of all vectors with its label."""
    vectors = read_table(spark, tables, "embeddings")
    codebooks = fit_codebooks(vectors)
    numbers = ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
    coded = stored(encode_vectors(vectors, codebooks), "vector_codes")
    errors = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    return (coded.join(errors, F.col("label").eqNullSafe(F.col("same_label")))
            .select("vec_id", "code", "error", "label_error",
                    F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")))
