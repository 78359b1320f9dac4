r"""Removal of personal data by what terms disclose about it.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form.
Each such value is a protected entity.  Words that stand near an entity can reveal it as
well: the corpus tells how much more often a word occurs near one entity than anywhere,
and the logarithm of that ratio is the information, in bits, that the word discloses.
Words above the threshold are marked wherever they stand in a document that holds the entity.

All work is done by SQL functions; only texts with digits or an ``@`` are searched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.tables import may_be_listed, stored
from loanrisk.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "term")
# Possessive quantifiers and the look-behinds change no match; they keep long runs of characters cheap.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CONTEXT_CHARACTERS = 60
# Texts are cut into pieces of so many code points to read parts of them.
PIECE = 1024
# A word that occurs near an entity 2 ** 12 times as often as anywhere all but names it.
DISCLOSURE_BITS = 12.0
# Words met beside an entity in one document only are no evidence.
MIN_DOCUMENTS = 2
_TERM = r"\p{L}+"
_SPAN = "array<struct<start:long,kind:int,end:long>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, nines cast out: the sum must end in 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        # Without leading zeros, at most three digits are left to read as a number.
        parts = F.transform(F.split(match, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.concat(F.lit("0"), F.substring(part, 1, 3)).cast("int") <= 255))
    if kind == "card":
        digits = _digits(match)
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(match)).between(10, 15)
    return F.lit(True)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once however often the body names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array under ``combine``, in passes whose reach doubles: n log n steps for n values."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))

    def reach(totals: Column, k: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(totals, lambda total, i: F.when(i >= back, combine(total, F.get(totals, i - back))).otherwise(total))

    return F.aggregate(passes, values, reach)


def _matches(text: Column, pattern: Column | str) -> Column:
    """Each match with its start and end in code points: the texts between matches say where they lie."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)

    def placed(values: Column) -> Column:
        # The split has one text more than there are matches, the one after the last.
        lengths = F.zip_with(values, F.slice(gaps, 1, F.size(values)), lambda value, gap: (F.length(gap) + F.length(value)).cast("long"))
        return F.zip_with(values, _running(lengths, lambda total, before: total + before), lambda value, end: F.struct(
            (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")))

    return _bound(found, placed)


def _pieces(text: Column) -> Column:
    """The text in pieces of ``PIECE`` code points, so that reading a part need not count from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def _part(pieces: Column, start: Column, end: Column) -> Column:
    """The code points ``start`` to ``end`` (exclusive) of a text cut by ``_pieces``."""
    first = F.floor(start / PIECE).cast("int")
    held = F.slice(pieces, first + 1, F.floor(end / PIECE).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), (start - first * PIECE + 1).cast("int"), (end - start).cast("int"))


def protected_entities(documents: DataFrame) -> DataFrame:
    """One row per entity in documents (``doc_id``, ``text``): ``kind``, ``start``, ``end``, ``value`` and the words around it."""
    has_digit = F.col("text").rlike("[0-9]")
    wanted = {"email": F.col("text").contains("@"), "ip": has_digit, "card": has_digit, "phone": F.col("text").contains("+") & has_digit}
    nothing = F.array().cast("array<struct<start:long,end:long,value:string>>")

    def of_kind(number: int, kind: str) -> Column:
        matches = F.when(wanted[kind], _matches(F.col("text"), PATTERNS[kind])).otherwise(nothing)
        return F.transform(F.filter(matches, lambda m: _valid(kind, m["value"])), lambda m: F.struct(
            F.lit(number).alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value")))

    def with_context(pieces: Column, length: Column) -> Column:
        def around(m: Column) -> Column:
            start = F.greatest(m["start"] - CONTEXT_CHARACTERS, F.lit(0))
            end = m["end"] + CONTEXT_CHARACTERS
            return F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"),
                            start.alias("context_start"), (end >= length).alias("context_is_last"),
                            _part(pieces, start, F.least(end, length)).alias("context"))
        return F.transform(F.concat(*[of_kind(number, kind) for number, kind in enumerate(PATTERNS)]), around)

    found = _bound(F.struct(_pieces(F.col("text")).alias("pieces"), F.length("text").cast("long").alias("length")),
                   lambda text: with_context(text["pieces"], text["length"]))
    return documents.where(has_digit | F.col("text").contains("@")).select("doc_id", F.inline(found))


def _context_words(entities: DataFrame) -> DataFrame:
    """Whole words near each entity but outside it, with their place in the document."""
    # A word cut by the edge of the context is left out: the edges must be other characters, or those of the text.
    words = _matches(F.col("context"), _TERM)
    length = F.length("context")
    return (entities.select("doc_id", "kind", "value", F.col("start").alias("from"), F.col("end").alias("to"), "context_start",
                            "context_is_last", length.alias("length"), F.explode(words).alias("word"))
            .where("(word.start > 0 or context_start = 0) and (word.end < length or context_is_last)")
            .select("doc_id", _entity(), F.lower("word.value").alias("word"),
                    (F.col("context_start") + F.col("word.start")).alias("start"),
                    (F.col("context_start") + F.col("word.end")).alias("end"), "from", "to")
            .where("end <= from or start >= to"))


def _entity() -> Column:
    return F.struct("kind", F.lower("value").alias("value")).alias("entity")


def disclosing_words(documents: DataFrame, near: DataFrame, bits: float = DISCLOSURE_BITS) -> DataFrame:
    """``entity, word`` of the words that disclose at least ``bits`` bits of an entity, measured over all documents."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TERM), F.lit(0))
    everywhere = documents.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("everywhere"))
    together = near.groupBy("entity", "word").agg(F.count(F.lit(1)).alias("together"), F.min("doc_id").alias("first"),
                                                  F.max("doc_id").alias("last"))
    entity_words = near.groupBy("entity").agg(F.count(F.lit(1)).alias("near_entity"))
    evidence = together.where("first != last") if MIN_DOCUMENTS > 1 else together
    corpus = everywhere.agg(F.sum("everywhere").alias("corpus"))
    gain = F.log2(F.col("together") * F.col("corpus") / (F.col("near_entity") * F.col("everywhere")))
    # One row with the size of the corpus goes to every task.
    return (evidence.join(entity_words, "entity").join(everywhere, "word").join(F.broadcast(corpus))
            .where(gain >= bits).select("entity", "word"))


def _term_spans(texts: DataFrame, entities: DataFrame, disclosing: DataFrame) -> DataFrame:
    """``doc_id, start, kind, end`` of every place of a disclosing word in the documents that hold its entity."""
    words = stored(entities.select("doc_id", _entity()).distinct().join(disclosing, "entity")
                   .groupBy("doc_id").agg(F.collect_set("word").alias("words")), "disclosing_words")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    return (may_be_listed(texts, "doc_id", words).where("may_match").join(words, "doc_id")
            .select("doc_id", F.explode(_matches(F.col("text"), pattern)).alias("term"))
            .select("doc_id", "term.start", F.lit(KINDS.index("term")).alias("kind"), "term.end"))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _outside_entities(spans: Column) -> Column:
    """Sorted spans without the words inside an entity, which go with it."""
    is_term = KINDS.index("term")
    # Entities that start no later come first; a word inside one of them ends no later than the furthest of their ends.
    ends = _running(F.transform(spans, lambda s: F.when(s["kind"] < is_term, s["end"]).otherwise(F.lit(-1).cast("long"))), F.greatest)
    reached = F.zip_with(spans, ends, lambda span, reach: F.struct(span.alias("span"), reach.alias("reach")))
    return F.transform(F.filter(reached, lambda s: (s["span"]["kind"] < is_term) | (s["reach"] < s["span"]["end"])),
                       lambda s: s["span"])


def private_spans(documents: DataFrame, bits: float = DISCLOSURE_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``found`` (array of start, kind number, end), counts per kind, ``base_sha256`` and ``spans``.

    Positions count code points, the end is exclusive.  ``spans`` lists
    ``kind:start:end`` by start, terms included; ``base_sha256`` is the digest of the same
    list without terms.  A null text is an empty one and has no spans.  Ids must be
    unique; a row without an id keeps its row but gets no spans.  An empty table gives
    an empty result.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    entities = stored(protected_entities(texts), "protected_entities")
    near = stored(_context_words(entities), "context_words")
    terms = _term_spans(texts, entities, disclosing_words(texts, near, bits))
    spans = (entities.select("doc_id", "start", "kind", "end").unionByName(terms)
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "kind", "end")).alias("found")))
    found = F.coalesce(_bound(F.array_sort("found"), _outside_entities), F.array().cast(_SPAN))
    base = F.filter("found", lambda s: s["kind"] < KINDS.index("term"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return (texts.select("doc_id").join(spans, "doc_id", "left").withColumn("found", found)
            .select(F.col("doc_id").alias(id_col), "found",
                    *[count(kind) for kind in PATTERNS],
                    F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans")))


def sanitised(text: Column, found: Column) -> Column:
    """The text with each span of ``found`` replaced by its kind in brackets; terms are removed.

    Of spans that overlap, the one that starts first is replaced up to the end of the last.
    """
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS[:-1]], F.lit(""))
    whole = F.length(text).cast("long")

    def replaced(pieces: Column, spans: Column) -> Column:
        reach = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        steps = F.transform(spans, lambda s, i: F.struct(
            s["start"].alias("start"), s["kind"].alias("kind"),
            F.when(i > 0, F.get(reach, i - 1)).otherwise(F.lit(0).cast("long")).alias("at")))
        kept = F.transform(steps, lambda s: F.when(s["start"] >= s["at"], F.concat(
            _part(pieces, s["at"], s["start"]), F.element_at(names, s["kind"] + 1))).otherwise(""))
        rest = _part(pieces, F.coalesce(F.array_max(reach), F.lit(0).cast("long")), whole)
        return F.concat(F.array_join(kept, ""), rest)

    return _bound(F.struct(_pieces(text).alias("pieces"), F.array_sort(found).alias("spans")),
                  lambda state: replaced(state["pieces"], state["spans"]))


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds personal data, and words that give it away."""
    return private_spans(read_table(spark, tables, "documents")).drop("found")
