"""The filter audit agrees with a count of every document in every order."""

from starmart.llm import queries
from starmart.llm.filter_audit import FILTER_INTERACTIONS_SQL, filter_interactions
from tests.helpers import assert_same_rows, data_dir, duck, rows_of
from tests.llm.helpers import duck_of

DOCS = "doc_id long, text string, source string, failed int, part string"
LABELS = "doc_id long, quality int, toxic int"


def test_odd_tables(spark):
    folder = data_dir("odd")
    expected = duck(folder, ("documents", "labels")).execute(FILTER_INTERACTIONS_SQL).fetchall()
    assert_same_rows(rows_of(queries.filter_audit(spark, folder)), expected)


def test_odd_texts(spark):
    long = "word " * 150 + "and other things that are said in passing " * 20
    rows = [(1, None, "a"), (2, "", "a"), (3, " \x0b\r", None), (4, long, "a"), (5, long, "b"), (6, "A" * 5 + " " + long, ""),
            (7, "ÄÖ $ x", "b"), (8, long + "#", "b"), (9, " ".join(map(str, range(200))), "b"), (10, "x", "c"), (12, " ", "c")]
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (4, 1, None), (5, 0, 1), (9, None, 1), (99, 1, 1)], LABELS)
    expected = duck_of(documents=docs, labels=labels).execute(FILTER_INTERACTIONS_SQL).fetchall()
    assert_same_rows(rows_of(filter_interactions(docs, labels)), expected)


def test_shares_by_hand(spark):
    """A short text that is a copy too: each filter removes it in half of the orders."""
    docs = spark.createDataFrame([(1, "x", "a", 1, ""), (2, "x", "a", 1, "")], DOCS)
    rows = filter_interactions(docs, spark.createDataFrame([(2, 1, 0)], LABELS)).collect()
    assert {(r.filter, r.shapley) for r in rows} == {("A", 60 + 120), ("B", 0), ("C", 0), ("D", 0), ("E", 60)}
    first = next(r for r in rows if r.filter_order == "AEBCD" and r.step == 2)
    assert (first.kept, first.removed, first.redundant, first.unique_fails, first.good_lost) == (0, 0, 1, 0, 0)


def test_repeated_rows_and_empty_tables(spark):
    none = spark.createDataFrame([], LABELS)
    docs = spark.createDataFrame([(1, "x", "a", 1, ""), (1, "x", "a", 1, ""), (None, "x", "a", 1, "")], DOCS)
    assert {r.removed for r in filter_interactions(docs, none).where("filter_order LIKE 'E%' AND step = 1").collect()} == {2}
    assert filter_interactions(docs.limit(0), none).count() == 0
