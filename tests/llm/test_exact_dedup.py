"""Copies found by chunk recipes equal those found by comparing whole texts."""

import hashlib
import re

from starmart.llm.exact_dedup import copy_groups, without_copies

SCHEMA = "doc_id long, text string, row_number string, recipe int"


def _rows():
    long = "A sentence that ends. Another one! " * 400
    texts = ["a b", "ab", "a  b", "", None, " \n", "AB", "x y.", "xy .", long, long.replace(" ", "\n"),
             long + "z", "日本。" * 3000, "日本。 " * 3000, "é", "é", "n" * 9000, "n" * 9001]
    rows = [(i, t, "r", i) for i, t in enumerate(texts)]
    return [*rows, rows[1], (None, "a  b", None, None), (7, "a b", None, None)]


def _expected(rows):
    groups: dict = {}
    for d, t, *_ in rows:
        groups.setdefault(re.sub(r"[ \t\n\v\f\r]", "", t or ""), []).append((-len(t or ""), d is None, d or 0, d))
    return {(d, min(groups[k])[3], len(groups[k]), hashlib.sha256(k.encode()).hexdigest())
            for d, t, *_ in rows for k in [re.sub(r"[ \t\n\v\f\r]", "", t or "")]}, len(groups)


def test_equals_brute_force(spark):
    rows = _rows()
    out = copy_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    expected, n_groups = _expected(rows)
    assert len(out) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out} == expected
    assert sum(r.kept for r in out) == n_groups
    assert all(r.doc_id == r.keep_id for r in out if r.kept)


def test_keeps_whole_rows(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == _expected(rows)[1]
    assert set(map(tuple, kept.collect())) <= set(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert copy_groups(docs).count() == 0 and without_copies(docs).count() == 0
