"""Encode documents chunk by chunk, so shared passages are encoded once.

A rolling hash cuts texts where their content says so, hence copied passages
give the same chunks wherever they stand. Documents are dealt out by one of
their chunks, which brings copies and near copies to the same task; each task
encodes every distinct chunk once. A cut may fall inside a word, so each join
is encoded anew, widened on both sides until it ends at a space between two
words. There the tokenizer starts a new token in any text, and the joined ids
agree exactly with those of the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tokens import TextEncoder, shared_encoder, small_batches, tokenizer_spec

#: One cut in so many bytes on average.
CHUNK_BYTES = 1024
#: Bytes of distinct chunks that a task remembers; then it starts afresh.
REMEMBERED_BYTES = 32_000_000
_MIX = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        ^ np.arange(1, 257, dtype=np.uint64) ** np.uint64(5) * np.uint64(0xBF58476D1CE4E5B9))
GEAR = (_MIX >> np.uint64(32)).astype(np.uint32)
SPACE_BETWEEN_WORDS = re.compile(rb"(?<=\S) (?=\S)")


def cuts(text: bytes) -> tuple[np.ndarray, int]:
    """Where the text's chunks end, and the smallest hash at such an end, by
    which similar texts can be brought together. Each hash covers 16 bytes."""
    data = np.frombuffer(text, dtype=np.uint8)
    rolling = GEAR[data]
    for shift in (1, 2, 4, 8):
        rolling[shift:] = rolling[shift:] + (rolling[:-shift] << np.uint32(shift))
    ends = np.flatnonzero(rolling[:-1] < np.uint32(2**32 // CHUNK_BYTES)) + 1
    ends = ends[(data[ends] & 0xC0) != 0x80]  # never inside a character
    key = int(rolling[ends - 1].min()) if len(ends) else int(rolling[-1]) if len(data) else 0
    return np.append(ends, len(data)), key


def _last_space(chunk: bytes, first: int) -> int:
    at = len(chunk) - 1
    while (at := chunk.rfind(b" ", 0, at)) > first:
        if not chunk[at - 1:at].isspace() and not chunk[at + 1:at + 2].isspace():
            return at
    return first


class ChunkEncoder:
    """Joins the ids of remembered chunks to those of whole texts."""

    def __init__(self, encoder: TextEncoder):
        self.encoder = encoder
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}
        self.size = 0

    def _learn(self, chunks: set[bytes]) -> None:
        """Remember each chunk as the text before its first space between
        words, the ids up to its last one, and the text after."""
        inner, ends = [], []
        for chunk in chunks:
            found = SPACE_BETWEEN_WORDS.search(chunk)
            first = found.start() if found else -1
            last = _last_space(chunk, first) if found else -1
            ends.append((chunk, first, last))
            inner.append(chunk[first:last] if found else b"")
        for (chunk, first, last), ids in zip(ends, self.encoder.encode(inner), strict=True):
            self.chunks[chunk] = (chunk, None, b"") if first < 0 else (chunk[:first], ids, chunk[last:])
            self.size += 2 * len(chunk)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        if self.size > REMEMBERED_BYTES:
            self.chunks.clear()
            self.size = 0
        split = []
        for text in texts:
            text, begin, own = text or b"", 0, []
            for end in cuts(text)[0].tolist():
                own.append(text[begin:end])
                begin = end
            split.append(own)
        self._learn(set().union(*split).difference(self.chunks))
        joins, plans = [], []
        for own in split:
            plan, join = [], []
            for chunk in own:
                head, ids, tail = self.chunks[chunk]
                join.append(head)
                if ids is not None:
                    joins.append(b"".join(join))
                    plan.append(ids)
                    join = [tail]
            joins.append(b"".join(join))
            plans.append(plan)
        repaired = iter(self.encoder.encode(joins))
        out = []
        for plan in plans:
            parts = []
            for ids in plan:
                parts += (next(repaired), ids)
            out.append(b"".join([*parts, next(repaired)]))
        return out


def encode_and_decode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      tokenizer: str | None = None) -> DataFrame:
    """Each row's ``ids`` and the text ``decoded`` from them.

    The ids equal the tokenizer's for the whole text without added special
    tokens. Null and empty texts have no ids and decode to an empty text.
    Repeated rows give repeated results, null ids stay, other columns are
    ignored, and an empty table gives an empty result.
    """
    spec = tokenizer_spec(tokenizer)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           T.StructField("ids", T.ArrayType(T.IntegerType(), False)),
                           T.StructField("decoded", T.StringType())])

    @F.pandas_udf(T.LongType())
    def content_key(texts: pd.Series) -> pd.Series:
        return pd.Series([cuts((t or "").encode())[1] for t in texts], dtype="int64")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(shared_encoder(spec))
        decode = encoder.encoder.decode
        for batch in small_batches(batches):
            found = encoder.encode(batch.column(1).cast(pa.binary()).to_pylist())
            ids = np.frombuffer(b"".join(found), dtype="<i4")
            offsets = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                 pa.array([decode(x) for x in found], pa.string())], names=schema.names)

    # "rebalance" deals rows out by the key, yet splits a key that has too many of them.
    together = docs.select(F.col(id_col), F.col(text_col), content_key(text_col).alias("content_key"))
    return together.hint("rebalance", F.col("content_key")).select(id_col, text_col).mapInArrow(
        encode, schema)
