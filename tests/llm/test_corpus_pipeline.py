"""The corpus pipeline on small documents made up for this test."""

import random
from collections import Counter

import corpus_pipeline


def test_rows_that_repeat_or_lack_an_id_stay_once(spark, tmp_path):
    rng = random.Random(3)

    def text(joint: str) -> str:
        return joint.join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(rng.randint(30, 90))) + "."

    good, poor = [text(" ") for _ in range(60)], [text(" | ") for _ in range(30)]
    rows = [(k, t, "s") for k, t in enumerate(good + poor)] + [(5, good[5], "s")] * 2 + [(None, text(" "), "s"), (None, text(" "), "s")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Columns that carry the names of the stages' own ones.
    table.selectExpr("*", "1 as times", "2 as copy", "3 as row_id", "'x' as kept", "4 as id", "5 as may_match").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 60)) for k in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect())
    assert pieces[5] == 1 and pieces[None] == 2 and max(n for k, n in pieces.items() if k is not None) == 1
