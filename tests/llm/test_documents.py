"""Corpus operators against brute force on small documents made up for these tests."""

import hashlib
import itertools
import os
import random
import re
import textwrap
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from loanrisk.llm import near_duplicates as near
from loanrisk.llm import recurrent_network
from loanrisk.llm.components import connected_components
from loanrisk.llm.exact_duplicates import exact_duplicates
from loanrisk.llm.language_model import Vocabulary, _encoded, document_likelihood, score_likelihood
from loanrisk.llm.licences import HEADERS, RESERVED, known_licences, scan_licences
from loanrisk.llm.mixing import mix_sources
from loanrisk.llm.packing import cutting_patterns, pack_documents
from loanrisk.llm.private_terms import private_spans, sanitised
from loanrisk.llm.quality import drop_poor_documents, score_quality
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, size long, word string, bucket int"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: odd ones, exact copies, and copies with a few words changed."""
    rng = random.Random(4)
    found = [None, "", " \t\n", "One", "one", "two words", "Two\n\nwords ", "é ü ß", "x" * 40_000, " ".join(words(rng, 6000))]
    for _ in range(12):
        base = words(rng, rng.randint(20, 120))
        found.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            for k in rng.sample(range(len(copy)), rng.randint(0, len(copy) // 12)):
                copy[k] = "changed"
            found.append("  ".join(copy))
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns that operators use for themselves too."""
    rows = [(k, t, "en", None if k % 7 == 0 else f"s{k % 3}", -1, "word", 5) for k, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(documents, texts, empty):
    normal = {k: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for k, t in texts.items()}
    for r in exact_duplicates(documents).collect():
        same = [k for k, t in normal.items() if t == normal[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
        assert r["text_sha256"] == hashlib.sha256(normal[r["doc_id"]].encode()).hexdigest()
    assert exact_duplicates(empty).count() == 0


def brute_components(texts, width):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        n = min(width, len(w))
        sets[k] = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
    component = {k: k for k in sets}
    changed = True
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(component[a], component[b])
            changed |= component[a] != component[b]
            component[a] = component[b] = least
    return {k: (len(sets[k]), component[k]) for k in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(documents, texts, empty, width):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.near_duplicates(documents, width).collect()}
    assert found == brute_components(texts, width)
    assert near.near_duplicates(empty).count() == 0


def test_near_duplicates_with_large_nodes_and_blocks(documents, texts, monkeypatch):
    monkeypatch.setattr(near, "LEAF_DOCUMENTS", 3)
    monkeypatch.setattr(near, "BLOCK_SHINGLES", 150)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near.near_duplicates(documents, 2).collect()}
    assert found == brute_components(texts, 2)


def test_connected_components_of_a_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(10, 30)] + [(50, 40), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {**{k: 10 for k in range(10, 31)}, 40: 40, 50: 40}


def test_mixing(documents, texts, empty):
    rows = mix_sources(documents, weights=(1.0, 4.0, 1.0, 30.0)).collect()
    assert len(rows) == len(texts) and sorted(r["doc_id"] for r in rows) == sorted(texts)
    sizes, targets, taken = {}, {}, {}
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split()) and 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] = sizes.get(r["source"], 0) + r["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + r["taken"]
        targets[r["source"]] = r["target"]
    weights = dict(zip(["s0", "s1", "s2", None], (1.0, 4.0, 1.0, 30.0)))
    left, capped = dict(weights), {}
    while True:  # share out by weight, hold what is above its limit, start again
        rest = sum(sizes.values()) - sum(capped.values())
        shares = {s: rest * w / sum(left.values()) for s, w in left.items()}
        above = [s for s in left if shares[s] > 3 * sizes[s]]
        if not above:
            break
        for s in above:
            capped[s] = 3.0 * sizes[s]
            del left[s]
    assert targets == pytest.approx({**capped, **shares})
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert mix_sources(empty).count() == 0


def test_packing(documents, texts, empty):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    ids = {k: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for k, t in texts.items()}
    covered, sequences = {k: [] for k in ids}, {}
    for r in pack_documents(documents, file, length=256).collect():
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert (r["ids_crc32"], r["doc_tokens"], r["length"]) == (zlib.crc32(piece.tobytes()), len(ids[r["doc_id"]]), len(piece))
        covered[r["doc_id"]] += range(r["start"], r["start"] + r["length"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert all(sorted(places) == list(range(len(ids[k]))) for k, places in covered.items())
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256
    assert pack_documents(empty, file).count() == 0


def test_cutting_patterns_reach_the_optimum():
    sizes, demand = np.array([3, 5, 7]), np.array([300, 300, 300])
    patterns = cutting_patterns(sizes, demand, 15)
    assert (sum(n * p for p, n in patterns) == demand).all() and all(p @ sizes <= 15 for p, _ in patterns)
    assert sum(n for _, n in patterns) <= 302  # 3 + 5 + 7 fill a sequence exactly


def test_quality_of_held_out_documents(spark, empty):
    rng = random.Random(1)
    good = [" ".join(words(rng, rng.randint(5, 200))) + "." for _ in range(300)]
    poor = [" | ".join(words(rng, rng.randint(5, 200))) for _ in range(100)]
    rows = [(k, t, int(k < 300)) for k, t in enumerate(good + poor)] + [(400, None, 1), (401, "", None)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, quality int")
    scored = {r["doc_id"]: r for r in score_quality(documents, labels, F.col("doc_id") % 2 == 0).collect()}
    assert len(scored) == 402 and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored.values())
    assert np.mean([scored[k]["predicted"] == q for k, _, q in rows[1:400:2]]) > 0.98
    kept = {r["doc_id"] for r in drop_poor_documents(documents, labels).collect()}
    assert len(kept & set(range(300))) > 295 and len(kept & set(range(300, 400))) < 5
    assert score_quality(empty, labels, F.lit(True)).count() == 0


def test_private_spans(spark):
    # Addresses and numbers are made up for this test.
    texts = ["é a@b.cd, 10.0.0.256 10.0.0.25 call +1 (234) 567-8901", "card 4111 1111 1111 1111 or 4111111111111112", None, "none"]
    texts += [f"the secretive bookkeeper me@x.org {k} writes" for k in range(3)] + ["the common words of writes " * 400]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = private_spans(documents, bits=6.0)
    found = {r["doc_id"]: r for r in spans.collect()}
    assert found[0]["spans"] == "email:2:8,ip:21:30,phone:36:53"
    assert found[1]["spans"] == "card:5:24" and found[1]["n_card"] == 1
    assert found[2]["spans"] == "" and found[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[4]["spans"] == "term:4:13,term:14:24,email:25:33"
    assert found[4]["base_sha256"] == hashlib.sha256(b"email:25:33").hexdigest()
    clean = documents.join(spans, "doc_id").select("doc_id", sanitised(F.col("text"), F.col("found")).alias("clean"))
    assert {r["doc_id"]: r["clean"] for r in clean.collect()}[4] == "the   [email] 0 writes"


def test_disclosing_words_are_marked_in_the_whole_document(spark):
    # The address and the name are made up for this test.
    far = f"Ask Kim at me@x.org. {'common words ' * 20}Then KIM left, not Kimberley."
    texts = [far, "Ask Kim at me@x.org. common words", "ask at common words not then left " * 400]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in private_spans(documents, bits=6.0).collect()}
    again = far.index("KIM")
    assert found == {0: f"term:4:7,email:11:19,term:{again}:{again + 3}", 1: "term:4:7,email:11:19", 2: ""}


def test_a_word_at_the_end_of_the_text_can_disclose(spark):
    # The address and the name are made up for this test.
    texts = ["write to me@x.org Miller"] * 2 + ["write to common words " * 400]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert private_spans(documents, bits=6.0).where("doc_id = 0").first()["spans"] == "email:9:17,term:18:24"


def test_likelihood(spark, documents, texts, empty):
    training = F.col("doc_id") % 4 != 0
    counts: dict[bytes, int] = {}
    tokens = {k: [*(t or "").encode().lower().split(), b" "] for k, t in texts.items()}
    for k, own in tokens.items():
        for w in own if k % 4 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in score_likelihood(documents, training, vocabulary_size=64, rounds=1).collect():
        own = tokens[r["doc_id"]]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert score_likelihood(empty, training, vocabulary_size=64).count() == 0


def test_the_network_beats_word_counts_on_held_out_texts(spark, sf01):
    held_out = document_likelihood(spark, sf01).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_the_network_learns_from_every_word(spark, documents, texts, monkeypatch):
    known = Vocabulary([(b"one", 2), (b"words", 1)], 64)
    encoded = _encoded(documents.select("doc_id", "text", F.lit(True).alias("training")), spark.sparkContext.broadcast(known))
    runs = [np.array(r["run"]) for r in encoded.select("run").collect()]
    assert sorted(len(run) - 2 for run in runs) == sorted(len((t or "").encode().split()) for t in texts.values())

    seen, states = [], []
    window_slopes = recurrent_network.window_slopes

    def watched(weights, tokens, hidden):
        seen.extend(tokens[1:][tokens[1:] >= 0].tolist())
        states.append(np.abs(hidden).sum())
        return window_slopes(weights, tokens, hidden)

    monkeypatch.setattr(recurrent_network, "window_slopes", watched)
    monkeypatch.setattr(recurrent_network, "BATCH", 8)
    recurrent_network.Trainer(recurrent_network.new_weights(np.ones(64))).learn(runs)
    assert sorted(seen) == sorted(np.concatenate([run[1:] for run in runs]).tolist())
    assert states[0] == 0 and min(states[1:]) > 0  # the longest text goes on to the end


def test_licences_are_inherited_from_the_nearest_folder(spark):
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    files = [(1, "LICENSE", mit), (2, "a/b.txt", "text"), (3, "a/c/COPYING", gpl), (4, "a/c/d/e.txt", None), (5, None, "x"),
             (6, "a/c/f.txt", f"text\nLicensed under the Apache License, Version 2.0.\n{'long ' * 20_000}")]
    found = {r["doc_id"]: (r["licence"], r["inherited_from"])
             for r in scan_licences(spark.createDataFrame(files, "doc_id long, path string, text string")).collect()}
    assert found == {1: ("MIT", None), 2: ("MIT", ""), 3: ("GPL-3.0", None), 4: ("GPL-3.0", "a/c"), 5: (None, None), 6: ("Apache-2.0", None)}


def test_licences_of_short_notices_headers_and_whole_files(spark):
    # Made-up files around the usual wordings of licences.
    full = {licence: texts[-1] for licence, texts in known_licences().items()}
    apache = "".join(f"# {line}\n" for line in textwrap.wrap(HEADERS["Apache-2.0"][0], 70))
    files = {
        "LICENSE": (full["GPL-3.0"], "GPL-3.0"), "notice.txt": ("Released under the MIT License.", "MIT"),
        "more.txt": (f"Released under the MIT License. {'Then the text goes on about rivers and hills. ' * 50}", "MIT"),
        "head.py": (f"# Copyright 2020 Some Authors\n#\n{apache}import os\n", "Apache-2.0"),
        "bsd.c": ("Redistribution and use in source and binary forms, with or without modification, are permitted.", "BSD-3-Clause"),
        "spdx.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        "either.c": ("/* SPDX-License-Identifier: MIT OR Apache-2.0 */", "MIT OR Apache-2.0"),
        "closed.txt": ("Copyright 2020 Some Firm. All rights reserved.", RESERVED),
        "other.txt": ("Every driver needs a license to drive.", None),
        **{f"{licence}/LICENSE": (full[licence], licence) for licence in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "AGPL-3.0", "MPL-2.0")},
    }
    rows = spark.createDataFrame([(k, path, text) for k, (path, (text, _)) in enumerate(files.items())], "doc_id long, path string, text string")
    found = {r["path"]: r for r in scan_licences(rows).collect()}
    assert {path: r["own_licence"] for path, r in found.items()} == {path: licence for path, (_, licence) in files.items()}
    assert {path for path, r in found.items() if r["inherited_from"] is not None} == {"other.txt"}
