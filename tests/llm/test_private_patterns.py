"""Personal data by its form, against Python's own pattern matching on random strings made up for this test."""

import random
import re

from pyspark.sql import functions as F

from loanrisk.llm.private_terms import private_spans, protected_entities, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def is_valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(part or 0) <= 255 for part in match.split(".")) if kind == "ip" else True,
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def expected(text: str) -> str:
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if is_valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_spans_equal_plain_matching(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("0123456789..  @-+ab", k=rng.randrange(5, 120))) for _ in range(3000)]
    texts += [".".join(str(rng.choice([0, 7, 99, 255, 256, 1100, 1234, "007", "0000255"])) for _ in range(4)) for _ in range(300)]
    texts += ["1234.5.6.7", "1.1100.2.3", "4111 1111 1111 1111", "x@y.z é a@b.c", "", "+49 (30) 1234-5678"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["spans"] for r in private_spans(rows, bits=1000.0).select("doc_id", "spans").collect()}
    assert {k: got[k] for k in range(len(texts)) if got[k] != expected(texts[k])} == {}


def test_empty_table(spark):
    assert private_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_with_very_many_addresses(spark):
    # Made-up addresses; characters beyond the basic plane count as one.
    text = "".join(f"\U0001F600 word{k} user{k}@mail.example, " for k in range(20_000))
    rows = spark.createDataFrame([(1, text), (2, None), (3, "no data")], "doc_id long, text string")
    found = {r["doc_id"]: r for r in private_spans(rows).collect()}
    assert found[1]["n_email"] == 20_000 and found[2]["n_email"] == found[3]["n_email"] == 0
    assert found[1]["spans"] == expected(text)


def test_context_of_entities(spark):
    text = "\U0001F600é " * 700 + "ask me@mail.example now " + "x" * 3000 + " 10.0.0.1"
    rows = spark.createDataFrame([(1, text)], "doc_id long, text string")
    got = {r["value"]: r["context"] for r in protected_entities(rows).collect()}
    for value, context in got.items():
        start = text.index(value)
        assert context == text[max(start - 60, 0):start + len(value) + 60]
    assert set(got) == {"me@mail.example", "10.0.0.1"}


def test_replaced_spans(spark):
    rng = random.Random(8)
    cases = []
    for k in range(200):
        text = "".join(rng.choices("ab \U0001F600é", k=rng.randrange(0, 3000)))
        starts = [rng.randrange(len(text)) for _ in range(rng.randrange(6))] if text else []
        cases.append((k, text, sorted((s, rng.randrange(5), min(len(text), s + rng.randrange(1, 900))) for s in starts)))
    rows = spark.createDataFrame(cases, "doc_id long, text string, found array<struct<start:long,kind:int,end:long>>")
    got = {r["doc_id"]: r["clean"] for r in rows.select("doc_id", sanitised(F.col("text"), F.col("found")).alias("clean")).collect()}
    for k, text, spans in cases:
        clean, at = "", 0
        for start, kind, end in spans:
            if start >= at:
                clean += text[at:start] + ["[email]", "[ip]", "[card]", "[phone]", ""][kind]
            at = max(at, end)
        assert got[k] == clean + text[at:]
