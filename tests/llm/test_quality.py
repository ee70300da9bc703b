"""The classifier tells made-up noise from made-up prose that it hasn't seen."""

import random

from starmart.llm.quality import quality_scores

SCHEMA = "doc_id long, text string, label string, score int"


def _docs(n):
    rng = random.Random(4)
    words = ["river", "stone", "walked", "under", "the", "bright", "evening", "slowly", "and", "home"]
    return [(i, " ".join(w + (rng.choice(["###", "$$$", "%%"]) if i % 3 == 0 else "")
                         for w in rng.choices(words, k=rng.randrange(5, 90))), "x", 1) for i in range(n)]


def test_held_out_accuracy(spark):
    rows = [*_docs(300), (1000, None, None, None), (1001, "", "x", 1), (None, "the river", "x", 1), (7, "home", "x", 1),
            (1002, "the river " * 20000, "x", 1)]
    labels = [(i, int(i % 3 != 0)) for i in range(0, 150)] + [(None, 1), (3, None), (500, 1), (4, 0), (4, 1)]
    out = quality_scores(spark.createDataFrame(rows, SCHEMA),
                         spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    held = [r for r in out if r.doc_id is not None and 150 <= r.doc_id < 300]
    assert sum((r.score >= 0.5) == (r.doc_id % 3 != 0) for r in held) / len(held) > 0.97


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame(_docs(5), SCHEMA)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_scores(docs, none).collect()} == {0.5}
    assert quality_scores(docs.limit(0), none).count() == 0
