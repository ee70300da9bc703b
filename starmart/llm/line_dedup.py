"""Drop the lines that many documents share.

How many documents hold a line is kept in sorted runs: tables of line keys with
counts. A batch of documents leaves out the keys that the runs already know to
be repeated and adds the others as a run of its own; when a level has several
runs, they are merged into one of the next level. So a corpus that arrives in
batches is never counted anew, and a key is rewritten once for each level.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import free_name, with_row_numbers
from starmart.sources.tables import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Batches that a whole table is taken in, and runs of a level that are merged.
BATCHES, RUNS_PER_LEVEL = 4, 3
#: The most frequent repeated lines, looked up without moving the rows that hold them.
FREQUENT_KEYS = 10_000


def line_keys(text: Column, least_length: int) -> Column:
    """A digest for each line, without white space at its ends and in lower
    case; null for lines that are shorter than ``least_length`` then."""
    lines = F.split(F.translate(text, UPPER, LOWER), "\n")

    def key(line: Column) -> Column:
        bare = F.btrim(line, F.lit(WHITE_SPACE))
        return F.when(F.char_length(bare) >= least_length, F.md5(bare))

    return F.transform(lines, key)


class LineRuns:
    """Counts of documents by line key, in levels of sorted runs.

    A key's count is exact until it reaches ``least``; afterwards the key is
    known to be repeated and further batches don't count it."""

    def __init__(self, least: int):
        self.least = least
        self.levels: list[list[DataFrame]] = []

    def _counts(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, keys: DataFrame) -> None:
        """Count a batch. ``keys`` has a row for each document and distinct key."""
        counts = keys.groupBy("key").agg(F.count("*").alias("documents"))
        if self.levels:
            known = reduce(DataFrame.unionByName, self._counts()).where(F.col("documents") >= self.least)
            counts = counts.join(known.select("key"), "key", "left_anti")
        self._store(counts, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        runs = self.levels[level]
        runs.append(materialize(run.repartition("key").sortWithinPartitions("key"), f"line-run-{level}"))
        if len(runs) == RUNS_PER_LEVEL:
            self.levels[level] = []
            self._store(_merged(runs), level + 1)

    def repeated(self) -> DataFrame:
        """The keys that at least ``least`` documents hold."""
        return _merged(self._counts()).where(F.col("documents") >= self.least)


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy("key").agg(F.sum("documents").alias("documents"))


def _places(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    """Where repeated lines stand: for each row, the sorted-out places. Rows with
    one of the most frequent keys stay where they are; only others are shuffled."""
    frequent = F.broadcast(repeated.orderBy(F.desc("documents"), "key").limit(FREQUENT_KEYS)
                           .select("key", F.lit(True).alias("frequent")))
    places = lines.select("row", F.posexplode("keys").alias("place", "key")).where("key IS NOT NULL") \
        .join(frequent, "key", "left")
    others = places.where("frequent IS NULL").join(repeated.join(frequent, "key", "left_anti"), "key", "left_semi")
    return places.where("frequent").unionByName(others).groupBy("row").agg(F.collect_list("place").alias("places"))


def without_repeated_lines(docs: DataFrame, text_col: str = "text", least_documents: int = 10,
                           least_length: int = 1) -> DataFrame:
    """All rows and columns of ``docs``, with the lines gone from the texts that
    at least ``least_documents`` rows hold, and two more columns: ``n_lines``
    (before) and ``n_dropped``.

    Lines end at line feeds. They are compared without white space at their ends
    and without regard to the case of A-Z; lines of fewer than ``least_length``
    characters always stay. Columns of ``docs`` named like the new ones are replaced. A null or empty text is one empty line, and empty
    afterwards. Repeated rows count each; an empty table gives an empty result.
    """
    stored, row = with_row_numbers(docs, "documents-by-line")
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = materialize(stored.select(F.col(row).alias("row"), line_keys(text, least_length).alias("keys")), "line-keys")
    runs = LineRuns(least_documents)
    for batch in range(BATCHES):
        own = lines.where(F.pmod(F.xxhash64("row"), F.lit(BATCHES)) == batch)
        runs.add(own.select(F.explode(F.array_distinct("keys")).alias("key")).where("key IS NOT NULL"))
    drop = free_name(stored, "places")
    places = _places(lines, materialize(runs.repeated(), "repeated-lines")).toDF(row, drop)
    n_lines, n_dropped = F.size(F.split(text, "\n")), F.coalesce(F.size(F.col(drop)), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col(drop))
    # The lines are the argument of an outer function, so a text is split once, not once for each place.
    rest = F.transform(F.array(F.split(text, "\n")),
                       lambda lines: F.array_join(F.transform(kept, lambda place: F.get(lines, place)), "\n"))[0]
    counts = {"n_lines": n_lines.cast("long"), "n_dropped": n_dropped.cast("long")}
    return stored.join(places, row, "left").select(
        *[F.when(F.col(drop).isNull(), text).otherwise(rest).alias(c) if c == text_col else F.col(c)
          for c in docs.columns if c not in counts],
        *[count.alias(c) for c, count in counts.items()])


#: What each row of ``documents`` keeps, in DuckDB's dialect.
KEPT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
repeated AS (SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(r.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (r.key IS NULL), '')) AS kept_sha256
FROM keyed k LEFT JOIN repeated r ON r.key = k.key GROUP BY doc_id"""
