"""Log-likelihood of whole documents under a recurrent language model trained on the corpus.

Every word of the training documents is counted.  The most frequent ones form the
vocabulary of a small gated recurrent network; any other word costs the network's
probability of a rare word times the word's own share among them, so that every text
has a probability.  The network is trained once on every word of all training documents:
each round takes another part of them, tasks train copies on their share, and the
copies are averaged.

Frequent words' counts go to every executor (a bounded table); counts of the others are
joined by word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm import recurrent_network as network
from loanrisk.llm.tables import id_remainder, stored
from loanrisk.sources.tables import read_table

VOCABULARY = 2048
SENT_WORDS = 200_000
ROUNDS = 2
# Vocabulary places of any rarer word and of the end of a text; the end is counted like a word, which no word is.
RARE, END = 0, 1
END_WORD = b" "
_HELD_COUNTS = 1_000_000
_SUM_PARTS = 32


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _word_id(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def count_words(texts: DataFrame) -> DataFrame:
    """``word_id, word, times`` over all texts; each text also has one end."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(map(_word_id, counts), pa.int64()), pa.array(list(counts), pa.binary()),
                                               pa.array(counts.values(), pa.int64())], names=["word_id", "word", "times"])

        for batch in batches:
            for text in batch.column("text"):
                counts.update(_words(text.as_py()))
                if len(counts) > _HELD_COUNTS:
                    yield rows()
                    counts.clear()
            counts[END_WORD] += batch.num_rows
        yield rows()

    return (texts.select("text").mapInArrow(count, "word_id long, word binary, times long")
            .groupBy("word_id", "word").agg(F.sum("times").alias("times")))


def frequent_words(counts: DataFrame, most: int) -> list[tuple[bytes, int]]:
    """At most ``most`` words, by falling count: all that occur at least as often as some number."""
    per_count = counts.groupBy("times").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("times")).limit(most).collect()
    room, least = most, None
    for r in per_count:
        room -= r["words"]
        if room < 0:
            break
        least = r["times"]
    if least is None:
        return []
    found = counts.where(F.col("times") >= least).select("word", "times").collect()
    return sorted(((bytes(r["word"]), r["times"]) for r in found), key=lambda x: (-x[1], x[0]))


class Vocabulary:
    """Places of the frequent words: RARE, END, then by falling count; those below ``size`` are the network's."""

    def __init__(self, words: list[tuple[bytes, int]], size: int):
        words = [(w, n) for w, n in words if w != END_WORD]
        self.places = {w: k for k, (w, _) in enumerate(words, start=2)}
        self.counts = np.array([0, 0, *[n for _, n in words]], np.int64)
        self.size = size

    def encode(self, words: list[bytes]) -> np.ndarray:
        """Places of a text's words and of its end; -1 for words that are not frequent."""
        out = np.empty(len(words) + 1, np.int64)
        out[:-1] = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        out[-1] = END
        return out

    def network_tokens(self, places: np.ndarray) -> np.ndarray:
        return np.where((places < 0) | (places >= self.size), RARE, places)


def _encoded(texts: DataFrame, vocabulary) -> DataFrame:
    """Each text once as tokens after the one before it (``run``), with what its words cost outside the network.

    ``others`` are the ids of words that are not frequent.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        log_counts = np.log10(known.counts + 1.0)
        for batch in batches:
            runs, rows = [], []
            for text in batch.column("text"):
                found = _words(text.as_py())
                places = known.encode(found)
                tokens = known.network_tokens(places)
                runs.append(np.concatenate([[END], tokens]).astype(np.int32))
                sent = places[places >= 0]
                rows.append((len(places), int((known.counts[sent] > 0).sum()), log_counts[sent].sum(),
                             log_counts[sent[sent >= known.size]].sum(), int((tokens == RARE).sum()),
                             [_word_id(found[k]) for k in np.flatnonzero(places < 0).tolist()]))
            if runs:
                ends = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(runs)))
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.int64(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("training"), tokens, *map(pa.array, zip(*rows), types)],
                    ["doc_id", "training", "run", "n_tokens", "n_known", "log_counts", "log_rare", "n_rare", "others"])

    return texts.mapInArrow(encode, "doc_id long, training boolean, run array<int>, n_tokens long, n_known long, log_counts double, "
                                    "log_rare double, n_rare long, others array<long>")


def train_network(runs: DataFrame, frequencies: np.ndarray, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Train copies of one network on the partitions of ``runs`` and average them by the words they saw.

    Each of the ``rounds`` takes another part of the runs, so that every word is learnt from once.
    """
    weights = network.new_weights(frequencies)
    names = list(weights)
    context = runs.sparkSession.sparkContext

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        total = np.sum([np.frombuffer(v, np.float64) for v in part["value"]], axis=0)
        return pd.DataFrame({"part": part["part"].iloc[:1], "name": part["name"].iloc[:1], "value": [total.tobytes()]})

    schema = "part int, name int, value binary"
    for turn in range(rounds):
        start = context.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            seen, part = 0, 0
            trainer = network.Trainer(start.value, seed=turn)
            for batch in batches:
                if len(batch):
                    part = part or xxhash.xxh3_64_intdigest(np.asarray(batch["run"].iloc[0]).tobytes())
                    trainer.learn(list(batch["run"]))
                    seen += sum(len(run) - 1 for run in batch["run"])
            if seen:
                sums = [seen * trainer.weights[name].astype(np.float64).ravel() for name in names] + [np.array([float(seen)])]
                yield pd.DataFrame({"part": part % _SUM_PARTS, "name": range(len(sums)), "value": [s.tobytes() for s in sums]})

        turns_runs = runs.where(F.pmod(F.xxhash64("run"), F.lit(rounds)) == turn)
        parts = turns_runs.mapInPandas(learn, schema).groupBy("part", "name").applyInPandas(add_up, schema)
        total = {r["name"]: np.frombuffer(r["value"], np.float64) for r in parts.groupBy("name").applyInPandas(add_up, schema).collect()}
        if total:
            weights = {name: (total[k] / total[len(names)][0]).reshape(weights[name].shape).astype(np.float32)
                       for k, name in enumerate(names)}
    return weights


def score_likelihood(documents: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                     vocabulary_size: int = VOCABULARY, rounds: int = ROUNDS) -> DataFrame:
    """One row per document with its tokens and log10 probabilities, learnt from the documents that meet ``training``.

    Columns: id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one word frequencies) and ``score`` (the
    recurrent model).  Letters A-Z count without case.  A null or empty text is its end
    alone.  Ids must be unique.  Without training documents nothing is known and both scores are those
    of unseen words.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                             F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(count_words(texts.where("training")), "word_counts")
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count(F.lit(1))).first()
    words = Vocabulary(frequent_words(counts, SENT_WORDS), vocabulary_size)
    ends = sum(r["times"] for r in counts.where(F.col("word") == F.lit(END_WORD)).collect())
    words.counts[END] = ends

    own = words.counts[:vocabulary_size]
    rare_tokens = train_tokens - int(own.sum())
    rare_mass = rare_tokens + distinct - int((own > 0).sum()) + 1  # each rare word once more, and one for all unseen ones
    frequencies = np.zeros(vocabulary_size)
    frequencies[:len(own)] = own
    frequencies[RARE] = rare_tokens + 1
    frequencies[END] = max(ends, 1)
    vocabulary = spark.sparkContext.broadcast(words)
    encoded = stored(_encoded(texts, vocabulary), "encoded_texts")
    weights = spark.sparkContext.broadcast(train_network(encoded.where("training").select("run"), frequencies, rounds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = batch.column("run")
            values, ends = runs.flatten().to_numpy(), np.cumsum(runs.value_lengths().to_numpy())
            tokens = np.split(values, ends[:-1]) if len(batch) else []
            found = network.score(weights.value, [run[1:] for run in tokens], END) / np.log(10)
            yield batch.drop_columns(["run"]).append_column("network", pa.array(found, pa.float64()))

    kept = ["doc_id", "n_tokens", "n_known", "log_counts", "log_rare", "n_rare", "others"]
    scored = stored(encoded.select(*kept, "run").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, log_counts double, log_rare double, n_rare long, "
               "others array<long>, network double"), "network_scores")
    others = (scored.select("doc_id", F.explode("others").alias("word_id"))
              .join(counts.select("word_id", "times"), "word_id")
              .groupBy("doc_id").agg(F.count(F.lit(1)).alias("others_known"), F.sum(F.log10(F.col("times") + 1.0)).alias("others_log")))
    others_log = F.coalesce("others_log", F.lit(0.0))
    return scored.drop("others").join(others, "doc_id", "left").select(
        F.col("doc_id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("others_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + others_log - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (F.col("network") + F.col("log_rare") + others_log - F.col("n_rare") * float(np.log10(rare_mass))).alias("score"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a language model of six sevenths of them; ``held_out`` marks the last seventh."""
    held_out = id_remainder(F.col("doc_id"), 7) == 2
    scored = score_likelihood(read_table(spark, tables, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
