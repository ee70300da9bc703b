"""Repeated lines go as a count over all documents says."""

import pytest

from starmart.llm import line_dedup, queries
from starmart.llm.line_dedup import KEPT_LINES_SQL, LineRuns, without_repeated_lines
from tests.helpers import assert_same_rows, data_dir, duck, rows_of

SCHEMA = "doc_id long, text string, places string, n_lines int, row_number int"


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_equals_sql(spark, scale):
    folder = data_dir(scale)
    expected = duck(folder, ("documents",)).execute(KEPT_LINES_SQL).fetchall()
    assert_same_rows(rows_of(queries.kept_lines(spark, folder)), expected)


def test_lines_by_hand(spark, monkeypatch):
    """Also when only one key counts as frequent, so that others are joined."""
    monkeypatch.setattr(line_dedup, "FREQUENT_KEYS", 1)
    texts = ["Menu\nfirst\n\tmenu \r", "MENU\n\nsecond", "menu", None, "", "first", "first\nfirst", "Ä\nmenu", "ä\n\n", "x y\nx  y"]
    docs = spark.createDataFrame([(i, t, "p", 7, 7) for i, t in enumerate(texts)], SCHEMA)
    out = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in without_repeated_lines(docs, least_documents=3).collect()}
    assert out == {0: ("", 3, 3), 1: ("\nsecond", 3, 1), 2: ("", 1, 1), 3: ("", 1, 0), 4: ("", 1, 0), 5: ("", 1, 1),
                   6: ("", 2, 2), 7: ("Ä", 2, 1), 8: ("ä\n\n", 3, 0), 9: ("x y\nx  y", 2, 0)}
    assert without_repeated_lines(docs.limit(0)).count() == 0
    assert without_repeated_lines(docs, least_documents=2, least_length=5).where("doc_id = 5").first().text == ""


def test_runs_count_over_batches(spark):
    """Keys are counted across batches and merged runs, and no more once they are known to be repeated."""
    runs = LineRuns(least=3)
    for batch in (["a", "b"], ["a"], ["a", "c"], ["a", "b"], ["b", "a"]):
        runs.add(spark.createDataFrame([(k,) for k in batch], "key string"))
    assert [len(level) for level in runs.levels] == [2, 1]
    assert {tuple(r) for r in runs.repeated().collect()} == {("a", 3), ("b", 3)}


def test_long_text(spark):
    text = "\n".join(f"line {i}" for i in range(200_000))
    docs = spark.createDataFrame([(i, text + f"\nown {i}", "p", 7, 7) for i in range(2)], SCHEMA)
    out = without_repeated_lines(docs, least_documents=2).collect()
    assert sorted((r.text, r.n_dropped) for r in out) == [("own 0", 200_000), ("own 1", 200_000)]
