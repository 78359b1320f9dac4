"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class of labelled documents gets a mean and a covariance of transformed text
statistics.  The covariance is shrunk towards the pooled one and its diagonal and kept
as a Cholesky factor, and a text's score comes from the difference of its two
Gaussian log densities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.tables import id_remainder, release_memory, stored
from loanrisk.sources.tables import read_table

# So many ordinary words are thought added to each text, which keeps the shares of short texts from extremes.
NEUTRAL_WORDS = 10
POOLED_SHARE = 0.05
DIAGONAL_SHARE = 0.05
STATISTICS = ("words", "word_length", "repeated_words", "repeated_neighbours", "repeated_lines", "upper_case", "digits",
              "bars", "exclamations", "symbols", "stops", "commas", "bare_marks", "other_letters", "line_length")
_D = len(STATISTICS)


def _byte_groups() -> np.ndarray:
    """For each byte value the group it is counted in."""
    group = np.zeros(256, np.int64)
    for number, characters in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"|", b"!", b"#$%&*@^~=<>{}[]\\_+", b".?",
                                         b",;:", b" \t\n\v\f\r"), start=1):
        group[list(characters)] = number
    group[128:] = 9
    return group


_GROUPS = _byte_groups()
_LINES = re.compile(rb"[\n\r]+")
_MARKS = {bytes([c]) for c in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"}


def text_statistics(text: str | None) -> list[float]:
    """The transformed statistics of one whole text, all near 0 to 10; those of an empty text are zeros."""
    raw = (text or "").encode()
    words = raw.lower().split()
    if not words:
        return [0.0] * _D
    n, size = len(words), len(raw)
    counts = np.bincount(_GROUPS[np.frombuffer(raw, np.uint8)], minlength=10)
    upper, digits, bars, exclamations, symbols, stops, commas, white, other = counts[1:].tolist()
    lines = _LINES.split(raw)
    same = sum(map(bytes.__eq__, words, words[1:]))
    bare = sum(map(words.count, _MARKS.intersection(words)))
    padded, long = n + NEUTRAL_WORDS, size + 6 * NEUTRAL_WORDS

    def share(part: int, whole: int) -> float:
        return 10 * (min(part, whole) / whole) ** 0.5

    return [np.log(n), np.log((size - white + 6 * NEUTRAL_WORDS) / padded),
            np.log(padded / (len(set(words)) + NEUTRAL_WORDS)), share(same, padded),
            share(len(lines) - len(set(lines)), len(lines) + 2), share(upper, long), share(digits, long), share(bars, padded),
            share(exclamations, padded), share(symbols, padded), share(stops, padded), share(commas, padded), share(bare, padded),
            share(other, long), np.log((size + 60) / (len(lines) + 1))]


def document_statistics(documents: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of documents (``doc_id``, ``text``)."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "statistics": [text_statistics(t) for t in batch["text"]]})
        release_memory()

    return documents.mapInPandas(measure, "doc_id long, statistics array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussian classes: means, Cholesky factors of their covariances, and the log odds of class 1 before any text."""

    means: np.ndarray
    factors: np.ndarray
    log_odds: float

    def log_density_difference(self, x: np.ndarray) -> np.ndarray:
        """Log density under class 1 less that under class 0, for each row."""
        density = []
        for mean, factor in zip(self.means, self.factors):
            distance = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (distance ** 2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return density[1] - density[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability-like score of class 1; the evidence is averaged over statistics, as they are not independent."""
        return 1 / (1 + np.exp(-np.clip((self.log_density_difference(x) + self.log_odds) / x.shape[1], -30, 30)))


def fit_discriminant(labelled: DataFrame, pooled_share: float = POOLED_SHARE, diagonal_share: float = DIAGONAL_SHARE) -> Discriminant:
    """Fit to all rows of ``label`` (0 or 1) and ``statistics``; only sums of products leave the executors.

    A class without rows takes the pooled mean and covariance, so that nothing is then told apart.
    """
    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, (_D + 1) ** 2))
        for batch in batches:
            x = np.array(batch["statistics"].tolist(), float).reshape(-1, _D)
            x = np.hstack([np.ones((len(x), 1)), x])
            for label in (0, 1):
                own = x[batch["label"].to_numpy() == label]
                total[label] += (own.T @ own).ravel()
        yield pd.DataFrame({"label": np.repeat([0, 1], total.shape[1]), "entry": np.tile(np.arange(total.shape[1]), 2),
                            "value": total.ravel()})

    moments = np.zeros((2, (_D + 1) ** 2))
    for r in (labelled.select("label", "statistics").mapInPandas(sums, "label int, entry int, value double")
              .groupBy("label", "entry").agg(F.sum("value").alias("value")).collect()):
        moments[r["label"], r["entry"]] = r["value"]
    moments = moments.reshape(2, _D + 1, _D + 1)

    def gaussian(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(m[0, 0], 1.0)
        mean = m[0, 1:] / n
        return mean, m[1:, 1:] / n - np.outer(mean, mean)

    counts, (all_mean, pooled) = moments[:, 0, 0], gaussian(moments.sum(axis=0))
    spread = np.diag(np.diag(pooled) + 1e-3)
    means, factors = [], []
    for m, n in zip(moments, counts):
        mean, covariance = gaussian(m) if n else (all_mean, pooled)
        means.append(mean)
        factors.append(np.linalg.cholesky((1 - pooled_share - diagonal_share) * covariance + pooled_share * pooled
                                          + diagonal_share * spread))
    return Discriminant(np.array(means), np.array(factors), float(np.log((counts[1] + 1) / (counts[0] + 1))))


def learn_quality(statistics: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id",
                  label_col: str = "quality") -> Discriminant:
    """Fit to the measured documents whose row in ``labels`` meets ``training``; null labels are left out."""
    known = labels.where(training & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(label_col).cast("int").alias("label"))
    return fit_discriminant(statistics.join(known, "doc_id"))


def score_quality(documents: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """One row per document: id, ``score`` from 0 to 1 (higher: likelier good) and ``predicted`` (1 from score 0.5).

    Learns from the labels whose row in ``labels`` meets ``training``.  Scores depend on the
    text alone.  A null text is an empty one and gets a score too.  An empty table gives an
    empty result.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    measured = stored(document_statistics(texts), "text_statistics")
    model = learn_quality(measured, labels, training, id_col, label_col)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = model.score(np.array(batch["statistics"].tolist(), float).reshape(-1, _D))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores, "predicted": (scores >= 0.5).astype("int32")})

    return measured.mapInPandas(score, "doc_id long, score double, predicted int").withColumnRenamed("doc_id", id_col)


def drop_poor_documents(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality") -> DataFrame:
    """The documents, with all their columns, that all labels together make likelier good than poor.

    Texts are measured a second time where they lie instead of being shuffled to their scores.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    model = learn_quality(document_statistics(texts), labels, F.lit(True), id_col, label_col)

    @F.pandas_udf("boolean")
    def is_good(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([text_statistics(t) for t in batch], float).reshape(-1, _D)) >= 0.5)

    return documents.where(is_good(F.col(text_col)))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labels; ``held_out`` marks the documents of the last third."""
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    scored = score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
