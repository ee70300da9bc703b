"""Pack documents into training sequences with little padding.

A document's tokens are cut into full sequences and a remainder. Remainders
are counted by length, a cutting-stock program over that histogram finds
patterns of lengths that fill a sequence, and each pattern's places are given
to the documents in the order of their rank within their length class. Only
the histogram reaches the driver: at most ``capacity / LENGTH_STEP`` counts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.cutting_stock import cut
from starmart.llm.tokens import shared_encoder, small_batches, tokenizer_spec
from starmart.sources.tables import materialize

#: Lengths are rounded up to this many tokens in the program, which costs 0.4 % of padding.
LENGTH_STEP = 8
#: Token ids are stored in small row groups, as each task that writes them holds one.
ROW_GROUP_BYTES = 16 << 20


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None, end_id: int = 1, capacity: int = 2048,
                 with_ids: bool = False) -> DataFrame:
    """Each document's tokens with ``end_id`` after them, cut into pieces of at
    most ``capacity``: all but the last are full.

    Columns: the id, ``start``, ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit numbers), ``doc_tokens``, ``ids`` (those bytes) if
    ``with_ids``, and ``part``, ``size_class`` and ``nth``, which together number
    the pieces. A null or empty text has the single token ``end_id``.
    """
    spec, end = tokenizer_spec(tokenizer), np.array([end_id], dtype="<u4").tobytes()
    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens")),
        *([T.StructField("ids", T.BinaryType())] if with_ids else []),
        T.StructField("part", T.IntegerType()), T.StructField("size_class", T.IntegerType()),
        T.StructField("nth", T.LongType()),
    ])

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(spec), TaskContext.get().partitionId()
        seen = np.zeros(capacity // LENGTH_STEP + 2, dtype=np.int64)
        for batch in small_batches(batches):
            rows, row_of = [], []
            for row, ids in enumerate(encoder.encode(batch.column(1).cast(pa.binary()).to_pylist())):
                ids += end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start:start + 4 * capacity]
                    size = -(-len(piece) // (4 * LENGTH_STEP))
                    row_of.append(row)
                    rows.append((start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4,
                                 *([piece] if with_ids else []), part, size, int(seen[size])))
                    seen[size] += 1
            if rows:
                columns = [pa.array(c) for c in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row_of)),
                     *(c.cast(pa.int32()) if n in ("part", "size_class") else c
                       for c, n in zip(columns, schema.names[1:], strict=True))],
                    names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(cut_texts, schema)


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer: str | None = None, end_id: int = 1, capacity: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """Place every token of every document in exactly one sequence.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and
    ``offset``, the piece's place in its sequence, without gaps from 0.
    Repeated rows are packed as often as they occur, null ids stay null, an
    empty table gives an empty result, and other columns are ignored.
    ``capacity`` must be a multiple of ``LENGTH_STEP``.
    """
    pieces = materialize(
        token_pieces(docs, id_col, text_col, tokenizer, end_id, capacity, with_ids), "token-pieces", ROW_GROUP_BYTES)
    counts = pieces.groupBy("size_class", "part").count()
    found = {r.size_class: r.n for r in
             counts.groupBy("size_class").agg(F.sum("count").alias("n")).collect()}
    sizes = np.array(sorted(found), dtype=np.int64)
    plan = cut(sizes, np.array([found[s] for s in sizes.tolist()], dtype=np.int64),
               capacity // LENGTH_STEP)

    # For each length class: the first rank, places in a sequence and first sequence of each pattern.
    places: dict[int, list[tuple[int, int, int]]] = {int(s): [] for s in sizes}
    used, first = np.zeros(len(sizes), dtype=np.int64), 0
    for column, times in plan:
        for i in np.flatnonzero(column).tolist():
            places[int(sizes[i])].append((int(used[i]), int(column[i]), first))
        used, first = used + column * times, first + times
    table = {size: np.array(rows, dtype=np.int64).T for size, rows in places.items()}

    @F.pandas_udf(T.LongType())
    def sequence_of(size_class: pd.Series, rank: pd.Series) -> pd.Series:
        out = np.zeros(len(rank), dtype=np.int64)
        sizes_here, ranks = size_class.to_numpy(), rank.to_numpy()
        for size in np.unique(sizes_here):
            begins, copies, sequences = table[int(size)]
            own = sizes_here == size
            k = np.searchsorted(begins, ranks[own], side="right") - 1
            out[own] = sequences[k] + (ranks[own] - begins[k]) // copies[k]
        return pd.Series(out)

    earlier = Window.partitionBy("size_class").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.select("size_class", "part",
                          F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    before = Window.partitionBy("sequence_id").orderBy(
        F.desc("size_class"), "part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    place = ["size_class", "part", "nth"]
    placed = (
        pieces.drop("ids").join(ranks, ["size_class", "part"])
        .withColumn("sequence_id", sequence_of("size_class", F.col("before") + F.col("nth")))
        .withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))
        .drop("before")
    )
    if with_ids:  # joined last, so the ids move once
        placed = placed.join(pieces.select(*place, "ids"), place)
    return placed.select(*[c for c in pieces.columns if c not in place], "sequence_id", "offset")
