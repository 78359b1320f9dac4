"""Spelling variants: frequent words, the words one edit away from each, and the form each belongs to.

Near words are found by exact signatures.  A word's letters are a multiset, that is a binary vector
with one place for each letter and repetition.  One edit changes at most two places, so when the
letters are dealt to ``LETTER_PARTS`` parts, all but two parts agree.  Every choice of the other parts
gives one signature.  One edit also leaves the first or the second half of a word as it is, so each
signature holds one half.  Words that share a signature are then compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.tables import stored
from loanrisk.sources.tables import read_table

MIN_LETTERS = 6
MIN_OCCURRENCES = 5
# A word is a variant of a near word that occurs at least this many times as often.
FORM_RATIO = 5
LETTER_PARTS = 4
# One run in this many loses a letter: mistypings whose right form is known, by which the grouping can be judged.
MISTYPED_ONE_IN = 199

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, run``: the maximal runs of at least ``MIN_LETTERS`` Latin letters of each text, A to Z in lower case."""
    lower = F.translate(F.col(text_col), _CAPITALS, _CAPITALS.lower())
    runs = F.regexp_extract_all(lower, F.lit(rf"[a-zÀ-ÿ]{{{MIN_LETTERS},}}"), F.lit(0))
    return documents.select(F.col(id_col).alias("id"), F.explode(runs).alias("run"))


def with_mistypings(runs: DataFrame) -> DataFrame:
    """``word``: the runs, of which one in ``MISTYPED_ONE_IN`` lacks a letter, chosen by its text and document."""
    chance = F.crc32(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("run")).cast("binary"))
    at = (chance % F.length("run")).cast("int")
    shorter = F.concat(F.substring("run", F.lit(1), at), F.substring("run", at + 2, F.length("run")))
    return runs.select(F.when(chance % MISTYPED_ONE_IN == 0, shorter).otherwise(F.col("run")).alias("word"))


def frequent_words(words: DataFrame) -> DataFrame:
    """``word, n`` of the words that are long and frequent enough to have variants."""
    return (words.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= MIN_OCCURRENCES))


def _signatures(letters: Column, word: Column, shorter_by: int) -> Column:
    """Signatures of a word as one of a pair whose shorter word has ``shorter_by`` letters less than it."""
    length = F.length(word) - shorter_by
    half = F.floor(length / 2).cast("int")
    halves = (F.substring(word, F.lit(1), half), F.substring(word, F.length(word) - half + 1, half))
    kept = [F.array_join(F.filter(letters, lambda c: (F.ascii(c) % LETTER_PARTS).isin(*parts)), "")
            for parts in combinations(range(LETTER_PARTS), LETTER_PARTS - 2)]
    return F.array(*[F.xxhash64(F.lit(which), F.lit(side), length, text, letters_kept)
                     for side, text in enumerate(halves) for which, letters_kept in enumerate(kept)])


def _near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each pair of near words once.

    Spark takes the signatures for as small as the words they were made from, and would send
    all of them through its driver to every executor; the merge hint keeps them in a shuffle.
    """
    spelt = words.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"))
    letters, word = F.col("letters"), F.col("word")
    own = spelt.select("word", "n", F.explode(_signatures(letters, word, 0)).alias("signature"))
    other = spelt.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(
        F.concat(_signatures(letters, word, 0), _signatures(letters, word, 1))).alias("signature"))
    same_or_longer = (F.length("near") > F.length("word")) | (F.col("word") < F.col("near"))
    return (own.join(other.hint("merge"), "signature").where(same_or_longer & (F.levenshtein("word", "near", 1) == 1))
            .select("word", "n", "near", "near_n").distinct())


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: every pair of words that differ by one inserted, deleted or replaced letter, both ways."""
    pairs = stored(_near_pairs(words), "near_words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` of words with a form: the last word reached from form to form.

    Each round doubles the steps taken.  A form is ``FORM_RATIO`` times as frequent as its variant, so few rounds do.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word_roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def word_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each of ``words`` (``word, n``, each word once).

    A word's form is its most frequent near word, if that is ``FORM_RATIO`` times as frequent; the
    smaller word in code-point order wins ties.  ``root`` is the end of the chain of forms, the word
    itself without one.
    """
    near = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                    F.when(-F.col("best.less") >= FORM_RATIO * F.col("n"), F.col("best")).alias("best"))
    found = stored(found.select("word", F.col("best.near").alias("form"), "n", "n_near", (-F.col("best.less")).alias("form_n")),
                   "word_forms")
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_words(spark: SparkSession, tables: str) -> DataFrame:
    """Spelling variants of the words of all documents, with planted mistypings among them."""
    runs = letter_runs(read_table(spark, tables, "documents"))
    return word_variants(stored(frequent_words(with_mistypings(runs)), "frequent_words"))
