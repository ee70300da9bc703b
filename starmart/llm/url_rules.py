"""Judge urls by the longest rule that fits, with a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so a rule
covers one interval of the sorted hosts. Urls and rules are sorted together
and swept once, with a stack of the rules whose intervals are open. Sorted
ranges are swept by different tasks; each starts with the rules that are open
at its first host.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, in lower case, and the path up to a
    query or fragment. Both are empty for null and for urls without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.lit(2**31 - 1))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row for each page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all
    subdomains if the url's path starts with the rule's. The rule with the
    longest host wins, then the longest path, then the smallest verdict. Where
    none fits, ``rule`` is null and ``verdict`` is ``default``. Repeated pages are
    judged each, null ids stay, other columns are ignored.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).select(
        _key(F.col("host")).alias("key"), F.lit(1).alias("turn"), F.xxhash64("path", "id").alias("spread"),
        "id", "host", "path", F.lit(None).cast("string").alias("verdict"))
    limits = rules.select(
        _key(F.translate("host", UPPER, LOWER)).alias("key"), F.lit(0).alias("turn"), F.lit(0).cast("long").alias("spread"),
        F.lit(None).cast(urls.schema["id"].dataType).alias("id"), "host", "path", "verdict").dropna(subset=["key", "path", "verdict"])
    # A host with many pages is spread over several ranges; its rules come first.
    ranges = materialize(urls.union(limits).repartitionByRange("key", "turn", "spread").withColumn(
        "part", F.spark_partition_id()), "url-ranges")
    labels = F.split(F.rtrim(F.col("first"), F.lit(".")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda n: F.concat(F.array_join(F.slice(labels, F.lit(1), n), "."), F.lit(".")))
    opened = ranges.groupBy("part").agg(F.min("key").alias("first")).select("part", F.explode(above).alias("key")).join(
        limits, "key").select(*ranges.columns)

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []  # of (key, rules by path)
        for batch in batches:
            rows, rule, verdict = [], [], []
            columns = [batch.column(n).to_pylist() for n in ("part", "key", "turn", "host", "path", "verdict")]
            for row, (own, key, turn, host, path, says) in enumerate(zip(*columns, strict=True)):
                if own != part:
                    part, stack = own, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if turn == 0:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}))
                    known = stack[-1][1].get(path)
                    if known is None or says < known[1]:
                        stack[-1][1][path] = (host + path, says)
                    continue
                fit = next((found for _, paths in reversed(stack) for size in sorted({*map(len, paths)}, reverse=True)
                            if size <= len(path) and (found := paths.get(path[:size]))), (None, default))
                rows.append(row)
                rule.append(fit[0])
                verdict.append(fit[1])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n).take(pa.array(rows, pa.int64())) for n in ("id", "host", "path")),
                 pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=[id_col, "host", "path", "rule", "verdict"])

    kind = urls.schema["id"].dataType.simpleString()
    return ranges.union(opened).repartition("part").sortWithinPartitions("part", "key", "turn").mapInArrow(
        sweep, f"`{id_col}` {kind}, host string, path string, rule string, verdict string")
