"""Attribute a document's tokens to its sections.

Each document is encoded once, as a whole, so counts add up to what a model
reads. Byte-level tokens lie end to end in the text, which gives every token's
span; spans and sections, both sorted, are joined by interval. A token that
crosses a boundary belongs to the section with most of its bytes, of equal
ones to the first.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.tokens import small_batches

BYTE_RANKS = "byte_bpe_50k.tiktoken"
#: How the tokenizer of that vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the splitting pattern can't take in one step.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of a text. Very long white space is encoded apart, without its last
    character if text follows: the pattern splits it there as well."""
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


@functools.lru_cache(maxsize=1)
def _encoding(ranks: bytes, pattern: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    known = {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(known.values()) + 1, dtype=np.int64)
    for word, rank in known.items():
        lengths[rank] = len(word)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=known, special_tokens={}), lengths


def attribute(ends: np.ndarray, sections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and those of them that cross its boundaries.
    ``ends``: where tokens end; ``sections``: where sections end, both ascending."""
    starts = np.append(0, ends[:-1])
    first = np.searchsorted(sections, starts, side="right")
    last = np.searchsorted(sections, ends, side="left")
    owner = first.copy()
    for i in np.flatnonzero(first != last).tolist():
        edges = np.concatenate(([starts[i]], sections[first[i]:last[i]], [ends[i]]))
        owner[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(owner, minlength=len(sections)), np.bincount(owner[first != last], minlength=len(sections))


def tokens_by_line(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   ranks: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """One row for each line of each document: the id, ``line`` from 0, ``start``
    and ``end`` in characters (a line break belongs to the line before it),
    ``n_tokens``, ``n_crossing`` (those that reach into another line) and
    ``doc_tokens``.

    ``ranks`` is the path of a vocabulary of byte-level ranks and defaults to
    ``BYTE_RANKS`` in the folder that TOKENIZER_DIR names. Null and empty texts
    have one empty line. Repeated rows are counted each, null ids stay, other
    columns are ignored.
    """
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS), "rb") as file:
        vocabulary = file.read()
    counts = ["line", "start", "end", "n_tokens", "n_crossing", "doc_tokens"]
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType),
                           *(T.StructField(c, T.LongType()) for c in counts)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(vocabulary, pattern)
        for batch in small_batches(batches):
            row_of, parts = [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                data = np.frombuffer(text.encode(), dtype=np.uint8)
                ends = np.cumsum(lengths[np.array(encode(encoding, text), dtype=np.int64)])
                lines = np.flatnonzero(data == 10) + 1
                if not len(lines) or lines[-1] < len(data):
                    lines = np.append(lines, len(data))
                characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))[lines]
                own = attribute(ends, lines) if len(ends) else (np.zeros(1, np.int64),) * 2
                parts.append(np.stack([np.arange(len(lines)), np.append(0, characters[:-1]), characters, *own,
                                       np.full(len(lines), len(ends))]))
                row_of.append(np.full(len(lines), row))
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(row_of))),
                     *map(pa.array, np.concatenate(parts, axis=1))], names=schema.names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(count, schema)
