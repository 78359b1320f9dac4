"""Repeated passages, spelling variants and vector codes against plain Python versions on small made-up rows."""

import math
import random
import time
from collections import Counter

import numpy as np
import pytest

from loanrisk.llm.repeated_passages import WINDOW, without_repeats
from loanrisk.llm.spelling_variants import _near_pairs, document_words, frequent_words, letter_runs, word_variants
from loanrisk.llm.tables import SHUFFLE_CLEANUP, stored
from loanrisk.llm.vector_codes import encode_vectors, fit_codebooks


def expected_cuts(rows):
    """id -> number of words, number of removed ones, and the rest; windows of earlier ids win."""
    first, found = {}, {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = (text or "").encode().split()
        removed = [False] * len(words)
        for k in range(len(words) - WINDOW + 1):
            if first.setdefault(tuple(words[k:k + WINDOW]), doc_id) < doc_id:
                removed[k:k + WINDOW] = [True] * WINDOW
        found[doc_id] = (len(words), sum(removed), b" ".join(w for w, gone in zip(words, removed) if not gone).decode())
    return found


def passages():
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)] + ["é", "the", "a"]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared, long_one = text(14), text(900)
    rows = [(k, f"{text(rng.randrange(60))} {shared if k % 3 == 0 else text(12)} {text(rng.randrange(40))}") for k in range(60)]
    rows += [(100 + k, long_one) for k in range(5)]
    rows += [(110, long_one.replace("w7 ", "other ")), (111, "\t" + long_one.replace(" ", " \n") + " end"), (112, text(5000) + " " + long_one)]
    rows += [(120, "same " * 40), (121, "same " * 25), (122, "same " * 12), (123, "on off " * 30), (124, "off on " * 20)]
    rows += [(130, None), (131, ""), (132, " \n "), (133, " ".join(long_one.split()[:12])), (134, " ".join(long_one.split()[100:113]))]
    return rows


def test_passages_of_earlier_documents_are_removed(spark):
    rows = passages()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, name string, places int").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in without_repeats(docs).collect()}
    expected = expected_cuts(rows)
    assert got == expected
    assert expected[101] == (900, 900, "") and expected[133][1] == 0 and expected[134][1] == WINDOW


def test_passages_of_rows_that_repeat_or_lack_an_id(spark):
    text = " ".join(f"w{k}" for k in range(30))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in without_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert without_repeats(docs.where("false")).count() == 0


def test_a_stored_step_leaves_no_shuffle_files(spark):
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffle_files():
        files = manager.getAllFiles()
        return {name for name in (files.apply(k).getName() for k in range(files.size())) if name.startswith("shuffle_")}

    before, setting = shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = stored(spark.range(1000).repartition(3, "id"), "cleaned_step")
    deadline = time.time() + 20
    while shuffle_files() - before and time.time() < deadline:  # files are removed in the background
        time.sleep(0.2)
    assert not shuffle_files() - before
    assert rows.count() == 1000 and spark.conf.get(SHUFFLE_CLEANUP) == setting


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[k + (len(a) == len(b)):] == long[k + 1:]


def expected_variants(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        found[word] = (form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None)
    return found


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdeé", k=rng.randrange(6, 10)))
        for _ in range(12):
            k, letter = rng.randrange(len(word)), rng.choice("abcdeé")
            edits = [word[:k] + letter + word[k:], word[:k] + letter + word[k + 1:], word[:k] + word[k + 1:]]
            word = rng.choice(edits if len(word) > 6 else edits[:2])
            counts[word] = rng.choice([5, 6, 25, 30, 125, 150, 3000])
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in word_variants(words).collect()}
    assert got == expected_variants(counts)
    assert any(root != form for form, root, *_ in got.values() if form)
    assert word_variants(words.where("false")).count() == 0


def test_signatures_of_small_word_tables_stay_in_a_shuffle(spark, tmp_path):
    """A stored table of words may be small enough to be sent to every executor; its signatures are many times larger."""
    spark.createDataFrame([("letters", 9), ("letter", 50)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = _near_pairs(spark.read.parquet(f"{tmp_path}/words"))
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert [tuple(r) for r in pairs.collect()] == [("letter", 50, "letters", 9)]


def test_runs_are_whole_and_only_plain_capitals_are_lowered(spark):
    rows = [(1, "Straßen,STRASSEN École-école short x1letters letters2"), (2, None), (3, ""), (None, "letters " * 5)]
    runs = letter_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(r.run for r in runs.collect()) == {"straßen": 1, "strassen": 1, "letters": 7}
    assert [tuple(r) for r in frequent_words(runs.selectExpr("run as word")).collect()] == [("letters", 7)]


def test_planted_mistypings_find_their_form(spark, tmp_path):
    spark.createDataFrame([(k, "government " * 3) for k in range(40_000)], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.word: r for r in document_words(spark, str(tmp_path)).collect()}
    assert len(found) > 5 and all(r.root == "government" for r in found.values())


def expected_codes(vectors):
    """Lloyd rounds over all parts at once; ``vectors`` in order of id."""
    whole = np.array([[math.floor(4096 * x) for x in v] for v in vectors]).reshape(len(vectors), 8, -1).transpose(1, 0, 2)
    books = whole[:, :16].copy()
    for step in range(7):
        distances = ((whole[:, :, None] - books[:, None]) ** 2).sum(axis=-1)
        nearest = distances.argmin(axis=-1)
        for p in range(8):
            for e in set(nearest[p].tolist()) if step < 6 else ():
                members = whole[p][nearest[p] == e]
                books[p, e] = members.sum(axis=0) // len(members)
    return books, ["".join(f"{e:02x}" for e in column) for column in nearest.T], distances.min(axis=-1).sum(axis=0).tolist()


@pytest.mark.parametrize("count", [400, 9])
def test_codes_equal_plain_rounds(spark, count):
    rng = np.random.default_rng(count)
    vectors = (rng.normal(size=(count, 24)) + rng.integers(0, 3, size=(count, 1))).astype(np.float32)
    vectors[count // 2:] = vectors[0]  # a third and more of all rows may be alike
    rows = [(k, v.tolist(), k % 3) for k, v in enumerate(vectors)]
    odd = [(-1, None, 1), (-2, [1.0, None] * 12, 1), (-3, [math.nan] * 24, 1), (-4, [math.inf] * 24, None), (10_000, [1.0] * 8, 2)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").repartition(4)
    books, codes, errors = expected_codes(vectors.astype(float))
    fitted = fit_codebooks(table)
    assert all((a == b).all() for a, b in zip(fitted, books, strict=True))
    got = sorted((r.vec_id, r.code, r.error) for r in encode_vectors(table, fitted).collect())
    assert got == [(k, codes[k], errors[k]) for k in range(count)]


def test_no_usable_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int")
    assert fit_codebooks(table) == [] and encode_vectors(table, []).count() == 0
