"""Approximate nearest neighbours with a permutation index.

A vector is described by the order in which it sees a few pivots, nearest
first, and posted in the inverted files of its nearest pivots. A query reads
the files of its own nearest pivots, ranks what it finds by the footrule
distance between the orders, and compares the best of them exactly. Files are
dealt out in blocks, so their lengths don't limit a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

#: A vector is posted in 8 files of 256 and a query reads 16, so about 6 % of all entries.
PIVOTS = 256
POSTED, READ = 8, 16
#: Share of a file that is compared exactly, and the least number.
RERANKED, LEAST_RERANKED = 0.25, 100
BLOCK_ROWS, BLOCK_QUERIES = 10_000, 2_000


def _usable(vector: Column) -> Column:
    plain = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & plain & F.exists(vector, lambda x: x != 0)


def _best(query: np.ndarray, order: np.ndarray, vectors: np.ndarray, orders: np.ndarray, ids: np.ndarray,
          own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k nearest in one block: footrule first, then cosines; ties to smaller ids."""
    footrule = (np.maximum(orders, order) - np.minimum(orders, order)).sum(axis=1, dtype=np.uint32)
    most = max(LEAST_RERANKED, int(RERANKED * len(ids)))
    limit = np.partition(footrule, most)[most] if most < len(ids) else footrule.max()
    near = np.flatnonzero((footrule <= limit) & (ids != own))
    rough = vectors[near] @ query
    if len(near) > k:
        near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * np.abs(rough).max()]
    score = (vectors[near] * query).sum(axis=1)
    top = np.lexsort((ids[near], -score))[:k]
    return ids[near][top], score[top]


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id",
                       vector_col: str = "embedding", k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine found for each query.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    cosine. Ties go to smaller ids. A row is never its own neighbour, nor are
    rows of the same id. Vectors that are null, zero or hold nulls or numbers
    that aren't finite take no part, nor do null ids. A vector that is shorter than
    the longest counts as if zeros followed. An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.coalesce(is_query, F.lit(False)).alias("asks")).where(F.col("id").isNotNull() & _usable(F.col("v")))
    length = rows.agg(F.max(F.size("v"))).first()[0] or 1
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("v"))))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).collect()
    pivots = np.array([r.v for r in sample]).reshape(len(sample), length)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            own = np.array(batch.column(1).flatten()).reshape(batch.num_rows, -1)
            own = own / np.linalg.norm(own, axis=1, keepdims=True)
            seen = np.argsort(-(own @ pivots.T), axis=1, kind="stable")
            orders = np.argsort(seen, axis=1).astype(np.uint8)
            raw = pa.array([v.tobytes() for v in own], pa.binary()), pa.array([o.tobytes() for o in orders], pa.binary())
            asks = np.array(batch.column(2))
            for files, wanted in ((seen[:, :POSTED], np.ones(len(own), bool)), (seen[:, :READ], asks)):
                row = np.repeat(np.flatnonzero(wanted), files.shape[1])
                at = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(files[wanted].ravel().astype(np.int32)), pa.array(np.full(len(row), wanted is asks)),
                     batch.column(0).take(at), raw[0].take(at), raw[1].take(at)],
                    names=["file", "asks", "id", "vector", "seen"])

    posts = materialize(rows.select("id", "v", "asks").mapInArrow(
        post, "file int, asks boolean, id long, vector binary, seen binary"), "pivot-files")
    sizes = posts.groupBy("file").agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK_ROWS).cast("long").alias("blocks"),
        F.ceil(F.count_if("asks") / BLOCK_QUERIES).cast("long").alias("turns")).where("blocks > 0 AND turns > 0")
    share = F.xxhash64("id", F.lit(1))
    every = [F.explode(F.sequence(F.lit(0).cast("long"), F.col(c) - 1)) for c in ("turns", "blocks")]
    posts = posts.join(F.broadcast(sizes), "file")  # one row for each pivot
    columns = ["file", "block", "turn", "asks", "id", "vector", "seen"]
    dealt = posts.where("NOT asks").withColumn("block", F.pmod(share, F.col("blocks"))).withColumn(
        "turn", every[0]).select(columns).union(
        posts.where("asks").withColumn("turn", F.pmod(share, F.col("turns"))).withColumn(
            "block", every[1]).select(columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            out: list[list] = [[], [], []]
            if held[0] and held[1]:
                ids = np.array([x[0] for x in held[0]])
                own = np.array([np.frombuffer(x[1]) for x in held[0]])
                orders = np.array([np.frombuffer(x[2], np.uint8) for x in held[0]])
                for query, vector, order in held[1]:
                    near, score = _best(np.frombuffer(vector), np.frombuffer(order, np.uint8), own, orders, ids, query, k)
                    out[0] += [query] * len(near)
                    out[1] += near.tolist()
                    out[2] += score.tolist()
            return pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()),
                                               pa.array(out[2], pa.float64())], names=["query_id", "id", "score"])

        current, held = None, ([], [])
        for batch in batches:
            for file, block, turn, asks, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (file, block, turn) != current:
                    yield found()
                    current, held = (file, block, turn), ([], [])
                held[asks].append(row)
        yield found()

    near = dealt.repartition("file", "block", "turn").sortWithinPartitions("file", "block", "turn").mapInArrow(
        search, "query_id long, id long, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
