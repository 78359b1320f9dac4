"""Passages that several documents share, found by recompression and taken out of all but the first.

Recompression shortens a sequence of words in rounds.  A round gives each run of one symbol,
or each pair of a "left" and a "right" symbol, a name of its own.  Names are fingerprints of what
they stand for, so all tasks of the cluster name alike without an exchange, and equal passages
carry equal symbols except near their edges.

1. Every window of ``WINDOW`` words is represented by an anchor: one early symbol inside it that
   the words around the window can't change.  Neighbouring windows with one anchor form a block.
   Late symbols stand for long passages.  Spark looks up each name's documents and wordings.
2. Blocks and passages whose name has one wording only repeat the first document with that name.
   Windows stay open where a shared anchor has several wordings, as at the edges of a repeated
   passage; unique text drops out here.
3. The open windows are compared by fingerprints of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.tables import may_be_listed, release_memory, stored
from loanrisk.llm.word_arrays import BASES, RunPrints, TextWords, in_chunks, mixed
from loanrisk.sources.tables import read_table

WINDOW = 13
# After three rounds a symbol holds 2.3 words on average and nearly always fits a window with all it depends on.
ANCHOR_ROUNDS = 3
# Late symbols are used when they first reach this many words, and each further power of four.
PASSAGE_WORDS = 24
ROUNDS = 60
# What a place in a document is: windows known from an earlier one, or windows still open, in the
# first document with their anchor (can only be a source) or in a later one (may be repeats).
KNOWN, SOURCE, OPEN = 0, 1, 2


def _name(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + mixed(second))


def _pairs(names: np.ndarray, edge: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Which symbols are "right" ones in this round, and which start a pair of a left and a right one."""
    right = (mixed(names ^ np.uint64(level * 7919)) >> np.uint64(63)).astype(bool)
    pair = np.zeros(len(names), dtype=bool)
    pair[:-1] = ~right[:-1] & right[1:] & ~edge[:-1] & ~edge[1:]
    return right, pair


def _merged(names: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New names after each pair became one symbol, and which symbols remain."""
    at = np.flatnonzero(pair)
    names = names.copy()
    names[at] = _name(names[at], names[at + 1])
    keep = np.ones(len(names), dtype=bool)
    keep[at + 1] = False
    return names[keep], keep


def _anchors(names: np.ndarray, low: np.ndarray, high: np.ndarray, words: np.ndarray, size: np.ndarray,
             windows: np.ndarray) -> np.ndarray:
    """The anchor of each window: of the symbols that depend on its words alone, the longest, then the largest name.

    ``low, high`` are the words that a symbol depends on; both grow along the sequence, so the
    candidates of a window are neighbours and the best is found from maxima over 1, 2, 4 and 8 of them.
    """
    rank = (np.minimum(size, 15).astype(np.uint64) << np.uint64(60)) | (mixed(names) >> np.uint64(4))
    begin = np.searchsorted(low, windows)
    count = np.searchsorted(high, windows + WINDOW, side="right") - begin
    best = words[windows]
    maxima, step = rank, 1
    while step <= WINDOW:
        chosen = np.flatnonzero((count >= step) & (count < 2 * step))
        if len(chosen):
            at = begin[chosen]
            best[chosen] = np.maximum(maxima[at], maxima[at + count[chosen] - step])
        maxima = np.maximum(maxima[:-step], maxima[step:]) if len(maxima) > step else maxima
        step *= 2
    return best


def _marks(texts: TextWords) -> tuple[np.ndarray, ...]:
    """``name, check, text, start, size`` of all blocks and passages: ``size`` windows from word ``start`` of the text.

    ``check`` is a fingerprint of all their words.
    """
    counts = np.diff(texts.first)
    text = np.repeat(np.arange(len(counts)), counts + 1)  # an edge symbol ends each text
    begin = texts.first[:-1] + np.arange(len(counts))
    edge = np.zeros(len(text), dtype=bool)
    edge[begin + counts] = True
    words = np.zeros(len(text), dtype=np.uint64)
    words[~edge] = texts.prints()
    total = len(words)
    start = np.arange(total)
    low, high, names, wall = start, start + 1, words, edge
    for level in range(ANCHOR_ROUNDS):
        right, pair = _pairs(names, wall, level)
        onward = pair | ~right  # a left symbol depends on the next one, an unpaired right one on the one before
        before = np.concatenate([low[:1], low[:-1]])
        after = np.concatenate([high[1:], high[-1:]])
        low, high = np.where(onward, low, before), np.where(onward, after, high)
        names, keep = _merged(names, pair)
        low, high, start, wall = low[keep], high[keep], start[keep], wall[keep]
    size = np.diff(start, append=total)

    open_to = np.maximum(counts - WINDOW + 1, 0)
    window_text = np.repeat(np.arange(len(counts)), open_to)
    windows = np.arange(open_to.sum()) - np.repeat(np.cumsum(open_to) - open_to, open_to) + begin[window_text]
    anchor = _anchors(names, low, high, words, size, windows)
    new = np.ones(len(windows), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (window_text[1:] != window_text[:-1])
    at = np.flatnonzero(new)
    found = [(anchor[at], windows[at], np.diff(at, append=len(windows)))]

    def classes(size: np.ndarray) -> np.ndarray:
        return np.floor(np.log2(np.maximum(size / PASSAGE_WORDS, 0.25)) / 2).astype(int)

    for level in range(ANCHOR_ROUNDS, ROUNDS):
        inner = classes(size)
        if level % 2:
            run = np.ones(len(names), dtype=bool)
            run[1:] = (names[1:] != names[:-1]) | wall[1:]
            at = np.flatnonzero(run)
            times = np.diff(at, append=len(names))
            names = np.where(times > 1, _name(names[at], times.astype(np.uint64)), names[at])
            inner, start, wall = inner[at], start[at], wall[at]
        else:
            _, pair = _pairs(names, wall, level)
            larger = np.where(pair, np.maximum(inner, np.append(inner[1:], -1)), inner)
            names, keep = _merged(names, pair)
            inner, start, wall = larger[keep], start[keep], wall[keep]
        size = np.diff(start, append=total)
        at = np.flatnonzero(classes(size) > inner)
        found.append((names[at], start[at], size[at] - WINDOW + 1))
    name, place, size = (np.concatenate(part) for part in zip(*found))
    check = RunPrints(words, BASES[1]).of(place, place + size + WINDOW - 1)
    return name, check, text[place], place - begin[text[place]], size


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _check(values: np.ndarray) -> pa.Array:
    """48 bits tell equal names of unlike words apart, and are less to shuffle."""
    return pa.array((values >> np.uint64(16)).view(np.int64))


def _mark_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        name, check, text, start, size = _marks(TextWords(batch.column("text")))
        yield pa.RecordBatch.from_arrays(
            [_long(name), _check(check), batch.column("id").take(pa.array(text)), pa.array(start.astype(np.int32)),
             pa.array(size.astype(np.int32))], ["name", "check", "id", "start", "size"])
    release_memory()


def _covered(first: np.ndarray, counts: np.ndarray, lists: pa.ListArray, kind: int | None = None, longer: int = 0) -> np.ndarray:
    """At which words of the texts a listed window starts; with ``longer`` set, also at so many words behind one."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(int))
    places = lists.flatten()
    start, size = (places.field(k).to_numpy(zero_copy_only=False).astype(int) for k in (0, 1))
    if kind is not None:
        chosen = places.field(2).to_numpy(zero_copy_only=False) == kind
        start, size, owner = start[chosen], size[chosen], owner[chosen]
    total = int(counts.sum())
    # Rows that repeat an id with another text may be given places beyond their end.
    begin = first[owner] + np.minimum(start, counts[owner])
    end = first[owner] + np.minimum(start + size + longer, counts[owner])
    depth = np.bincount(begin, minlength=total + 1) - np.bincount(end, minlength=total + 1)
    return np.cumsum(depth)[:total] > 0


def _open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        texts = TextWords(batch.column("text"))
        first, counts, lists = texts.first[:-1], np.diff(texts.first), batch.column("places")
        known = _covered(first, counts, lists, KNOWN)
        may_repeat = _covered(first, counts, lists, OPEN) & ~known
        wanted = may_repeat | (_covered(first, counts, lists, SOURCE) & ~known)
        text = np.repeat(np.arange(len(counts)), counts)
        at = np.flatnonzero(wanted)
        at = at[at + WINDOW <= (first + counts)[text[at]]]
        words = texts.prints()
        name, check = (RunPrints(words, base).of(at, at + WINDOW) for base in BASES)
        yield pa.RecordBatch.from_arrays(
            [_long(name), _check(check), batch.column("id").take(pa.array(text[at])), pa.array((at - first[text[at]]).astype(np.int32)),
             pa.array(may_repeat[at])], ["name", "check", "id", "start", "may_repeat"])
    release_memory()


def _cut_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_chunks(batches, "text"):
        texts = TextWords(batch.column("text"))
        counts = np.diff(texts.first)
        removed = _covered(texts.first[:-1], counts, batch.column("places"), longer=WINDOW - 1)
        kept = np.flatnonzero(~removed)
        # Each kept word's bytes and one space behind it; the last space of a text is left out below.
        size = texts.end[kept] - texts.start[kept]
        stop = np.cumsum(size + 1)
        source = np.arange(stop[-1] if len(stop) else 0) + np.repeat(texts.start[kept] - (stop - size - 1), size + 1)
        joined = texts.data[np.minimum(source, max(len(texts.data) - 1, 0))]
        joined[stop - 1] = 32
        joined = joined.tobytes()
        bounds = np.concatenate([[0], stop])[np.searchsorted(kept, texts.first)]
        rest = [joined[a:max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[texts.first])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts.astype(np.int64)), pa.array(n_removed.astype(np.int64)), pa.array(rest, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "kept_text"])
    release_memory()


def without_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_words``, ``n_removed`` and ``kept_text``, its other words joined by one space.

    A word is removed when it lies in ``WINDOW`` consecutive words that also occur in a document with
    a smaller id.  A null text has no words.  Shorter texts, and rows without an id, keep every word
    and take nothing from others.  Rows that repeat an id are copies of one document, which lose
    words at the same places.  Other columns are ignored; an empty table gives an empty result.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    marks = stored(docs.where("id is not null").mapInArrow(
        _mark_documents, f"name long, check long, id {id_type}, start int, size int"), "passage_marks")
    shared = (marks.groupBy("name").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"),
                                        (F.min("check") == F.max("check")).alias("one_wording"))
              .where("first_id < last_id").drop("last_id"))
    kind = F.when(F.col("one_wording"), KNOWN).when(F.col("id") == F.col("first_id"), SOURCE).otherwise(OPEN)
    places = stored(marks.drop("check").join(shared, "name").where("id > first_id or not one_wording")
                    .select("id", "start", "size", kind.cast("byte").alias("kind")), "shared_places")
    per_document = places.groupBy("id").agg(F.collect_list(F.struct("start", "size", "kind")).alias("places"))
    undecided = per_document.where(F.exists("places", lambda place: place["kind"] != KNOWN))
    windows = stored(docs.join(undecided, "id").mapInArrow(
        _open_windows, f"name long, check long, id {id_type}, start int, may_repeat boolean"), "open_windows")
    keys = ["name", "check"]
    first = windows.groupBy(keys).agg(F.min("id").alias("first_id"), F.max(F.when(F.col("may_repeat"), F.col("id"))).alias("last_id"))
    repeats = (windows.where("may_repeat").join(first.where("first_id < last_id").drop("last_id"), keys).where("id > first_id")
               .select("id", "start", F.lit(1).alias("size")))
    cuts = stored(repeats.union(places.where(F.col("kind") == KNOWN).select("id", "start", "size"))
                  .groupBy("id").agg(F.collect_list(F.struct("start", "size")).alias("places")), "repeated_places")
    tested = may_be_listed(docs, "id", cuts.select("id"))
    nothing = F.lit(None).cast(cuts.schema["places"].dataType)
    cut = tested.where("may_match").drop("may_match").join(cuts, "id", "left")
    return (tested.where("not may_match").select("id", "text", nothing.alias("places")).unionByName(cut)
            .mapInArrow(_cut_documents, f"id {id_type}, n_words long, n_removed long, kept_text string")
            .withColumnRenamed("id", id_col))


def repeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document repeat an earlier one, with a digest of the rest."""
    kept = without_repeats(read_table(spark, tables, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
