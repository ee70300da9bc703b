"""Audit how text filters overlap: what each removes, in every possible order.

Each text is marked with the filters that it fails. Texts with the same marks
fare alike, so they are counted first, and only those counts, at most 32 for
each part of a corpus, are folded over the 120 orders of the filters. Texts are
read once and never shuffled. All steps are SQL expressions.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

FILTERS = {
    "A": "short: under 200 words",
    "B": "repetitive: under half of its words are distinct",
    "C": "shouting: more than 2 % of its characters are capitals A-Z",
    "D": "markup: holds one of # $ % & * |",
    "E": "copy: a text with a smaller id is identical",
}
WHITE_SPACE = " \t\n\x0b\x0c\r"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
_STEP = f"struct<filter_order:string,step:int,{','.join(f'{c}:bigint' for c in COUNTS)}>"


def _failed(text: Column, words: Column) -> Column:
    """The letters of the filters that a text fails by itself, in order."""
    n_words = F.when(words[0] == "", 0).otherwise(F.size(words))
    n_distinct = F.when(words[0] == "", 0).otherwise(F.size(F.array_distinct(words)))
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {"A": n_words < 200, "B": 100 * n_distinct < 50 * n_words,
             "C": 100 * capitals > 2 * F.char_length(text), "D": text.rlike(r"[#$%&*|]")}
    return F.concat(*[F.when(rule, letter).otherwise("") for letter, rule in fails.items()])


def marked_texts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """One small row for each document: ``id``, ``part``, the filters ``failed``
    other than for copies, a digest of the text, and whether it is good or toxic."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        text.alias("text"), F.split(F.btrim(text, F.lit(WHITE_SPACE)), r"[\x20\x09-\x0D]+").alias("words"))
    marks = texts.select("id", "part", _failed(F.col("text"), F.col("words")).alias("failed"),
                         F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).cast("bigint").alias(as_) for c, as_ in (("quality", "good"), ("toxic", "toxic"))])
    return marks.join(known, "id", "left").fillna(0, ["good", "toxic"])


def _cells(marks: DataFrame) -> DataFrame:
    """Documents by part and failed filters. Of equal texts, the one with the
    smallest id is no copy: it is taken out of the total of copies."""
    sums = [F.sum(c).alias(c) for c in ("n", "good", "toxic")]
    of_marks = marks.withColumn("n", F.lit(1).cast("bigint"))
    every = of_marks.groupBy("part", "failed").agg(*sums)
    first = of_marks.groupBy("digest").agg(F.min(F.struct(
        F.col("id").isNull(), "id", "part", "failed", "n", "good", "toxic")).alias("first")).select("first.*") \
        .groupBy("part", "failed").agg(*sums)
    copies = every.unionByName(first.withColumns({c: -F.col(c) for c in ("n", "good", "toxic")})) \
        .groupBy("part", "failed").agg(*sums).withColumn("failed", F.concat("failed", F.lit("E")))
    return first.unionByName(copies).where("n > 0")


def _fold(order: Column) -> Column:
    """What happens to one cell at each step of an order, as an array."""
    def apply_next(state: Column, step: Column) -> Column:
        letter = F.substring(order, step, 1)
        fails = F.contains("failed", letter)
        now = {"kept": state["alive"] & ~fails, "removed": state["alive"] & fails, "redundant": ~state["alive"] & fails,
               "unique_fails": F.col("failed") == letter, "good_lost": state["alive"] & fails, "toxic_lost": state["alive"] & fails}
        weight = {"good_lost": "good", "toxic_lost": "toxic"}
        row = F.struct(order, step, *[F.when(now[c], F.col(weight.get(c, "n"))).otherwise(0) for c in COUNTS])
        return F.struct((state["alive"] & ~fails).alias("alive"), F.concat(state["steps"], F.array(row.cast(_STEP))).alias("steps"))

    start = F.struct(F.lit(True).alias("alive"), F.array().cast(f"array<{_STEP}>").alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(len(FILTERS))), start, apply_next, lambda state: state["steps"])


def filter_interactions(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        part_col: str = "source") -> DataFrame:
    """What every filter does at every step of every order, for each part.

    Columns: ``part``, ``filter_order`` (its letters, see ``FILTERS``), ``step``
    from 1 and that step's ``filter``; then documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (they fail it, but are gone already),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost``
    (removed here though labelled so), and ``shapley``: the filter's removed over
    all orders, so 120 times its fair share.

    ``labels`` has the id, ``quality`` and ``toxic``; 1 means yes, and of repeated
    labels one yes is enough. A null text counts as empty, a null part as the
    part ``''``. Among repeated rows all but one are copies, a null id counts as
    the largest. An empty table gives an empty result; other columns are ignored.
    """
    cells = _cells(materialize(marked_texts(docs, labels, id_col, text_col, part_col), "filter-marks"))
    orders = F.lit(["".join(order) for order in itertools.permutations(FILTERS)])
    steps = cells.select("part", F.explode(F.flatten(F.transform(orders, _fold))).alias("s")).select("part", "s.*")
    sums = steps.groupBy("part", "filter_order", "step").agg(*[F.sum(c).alias(c) for c in COUNTS])
    sums = sums.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    shares = sums.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return sums.join(shares, ["part", "filter"]).select("part", "filter_order", "step", "filter", *COUNTS, "shapley")


#: The same for the tables ``documents`` and ``labels``, in DuckDB's dialect.
FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
marks AS (
    SELECT t.doc_id, part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS is_toxic,
           [len(words) < 200, 100 * len(list_distinct(words)) < 50 * len(words),
            100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text),
            regexp_matches(text, '[#$%&*|]'), t.doc_id > min(t.doc_id) OVER (PARTITION BY text)] AS fails
    FROM texts t LEFT JOIN labels l USING (doc_id)),
letters AS (SELECT unnest([1, 2, 3, 4, 5]) AS n),
orders AS (
    SELECT [a.n, b.n, c.n, d.n, e.n] AS o
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.n, b.n, c.n, d.n, e.n])) = 5),
steps AS (
    SELECT part, array_to_string(list_transform(o, lambda n: substr('ABCDE', n, 1)), '') AS filter_order, s.n AS step,
           substr('ABCDE', o[s.n], 1) AS filter, fails[o[s.n]] AS fails_it, good, is_toxic,
           len(list_filter(fails, lambda f: f)) = 1 AS fails_one,
           len(list_filter(o[:s.n - 1], lambda n: fails[n])) > 0 AS gone
    FROM marks, orders, letters s),
sums AS (
    SELECT part, filter_order, step, filter,
           count(*) FILTER (NOT gone AND NOT fails_it) AS kept,
           count(*) FILTER (NOT gone AND fails_it) AS removed,
           count(*) FILTER (gone AND fails_it) AS redundant,
           count(*) FILTER (fails_it AND fails_one) AS unique_fails,
           count(*) FILTER (NOT gone AND fails_it AND good) AS good_lost,
           count(*) FILTER (NOT gone AND fails_it AND is_toxic) AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley FROM sums"""
