"""Quality scores from a naive Bayes support vector machine.

A text's features are its distinct byte n-grams, hashed. Each is scaled by the
log ratio of its frequency in good and in bad texts, and a linear model with
hinge loss is fitted to the scaled features by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tokens import small_batches

FEATURES = 1 << 18
LONGEST_NGRAM = 4
#: Labelled texts that the model is fitted on at most, chosen by a hash of their ids.
MAX_FIT_ROWS = 4000
PASSES = 15
#: Upper bound of a text's weight in the fit.
COST = 1.0


class NgramReader:
    """Finds the distinct hashed n-grams of a text, in time linear in its length."""

    def __init__(self) -> None:
        self.last = np.zeros(FEATURES, dtype=np.int64)

    def read(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
        found, gram = [], data
        for n in range(1, LONGEST_NGRAM + 1):
            if len(data) < n:
                break
            gram = data if n == 1 else (gram[:-1] << np.uint32(8)) | data[n - 1:]
            found.append(((gram + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(14))
        if not found:
            return np.zeros(0, dtype=np.int64)
        hashed = np.concatenate(found).astype(np.int64)
        order = np.arange(len(hashed))
        self.last[hashed] = order  # the last place of each; others are repeats
        return hashed[self.last[hashed] == order]


def fit(texts: list[np.ndarray], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of the features and the bias. Classes count alike whatever
    their sizes; without texts of both classes all weights are 0."""
    if not len(good) or good.all() or not good.any():
        return np.zeros(FEATURES), 0.0
    counts = [np.ones(FEATURES), np.ones(FEATURES)]
    for own, is_good in zip(texts, good.tolist(), strict=True):
        counts[int(is_good)][own] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scale = 1 / np.sqrt([max(1, len(own)) for own in texts])
    square = np.array([s * s * (ratio[own] @ ratio[own]) + 1 for own, s in zip(texts, scale, strict=True)])
    sign = np.where(good, 1.0, -1.0)
    bound = COST * np.where(good, 0.5 / good.mean(), 0.5 / (1 - good.mean()))
    weights, bias, dual = np.zeros(FEATURES), 0.0, np.zeros(len(texts))
    random = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in random.permutation(len(texts)).tolist():
            row = ratio[texts[i]] * scale[i]
            slope = sign[i] * (weights[texts[i]] @ row + bias) - 1
            new = min(max(dual[i] - slope / square[i], 0.0), bound[i])
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                weights[texts[i]] += step * row
                bias += step
                dual[i] = new
    return weights * ratio, float(bias)


def _fitted(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str):
    """A function that scores a column of texts, fitted on the labelled ones."""
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")).where("label = highest").select(
        "id", "label").orderBy(F.xxhash64("id"), "id").limit(MAX_FIT_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = NgramReader()
        for batch in small_batches(batches, 0):
            found = [reader.read(t).astype("<i4").tobytes() for t in batch.column(0).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], names=["grams", "label"])

    sample = texts.join(F.broadcast(chosen), "id").select("text", F.col("label").cast("int")).mapInArrow(
        read, "grams binary, label int").limit(2 * MAX_FIT_ROWS).toArrow()
    rows = sorted(zip(*(sample.column(c).to_pylist() for c in ("grams", "label")), strict=True))
    del sample
    weights, bias = fit([np.frombuffer(grams, "<i4") for grams, _ in rows], np.array([g for _, g in rows]) == 1)
    shared = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))

    def score(reader: NgramReader, texts: pa.Array) -> np.ndarray:
        margins, (weights, bias) = [], shared.value
        for text in texts.cast(pa.binary()).to_pylist():
            own = reader.read(text or b"")
            margins.append(float(weights[own].sum(dtype=np.float64)) / np.sqrt(max(1, len(own))) + bias)
        return 1 / (1 + np.exp(-np.clip(2 * np.array(margins), -500, 500)))

    return score


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality") -> DataFrame:
    """One row for each input row: its id and ``score``, 0 to 1, higher for
    texts like those labelled 1.

    ``labels`` has ids and labels, 0 or 1; give only those to learn from. Rows
    without id or label are passed over, as are ids with contradicting labels.
    Null and empty texts are scored by the bias alone. If one class has no
    text, every score is 0.5. Repeated rows and null ids are scored like any
    others; other columns are ignored.
    """
    score = _fitted(docs, labels, id_col, text_col, label_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = NgramReader()
        for batch in small_batches(batches, 0):
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(score(reader, batch.column(0)))],
                                             names=[id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(text_col, id_col).mapInArrow(run, f"`{id_col}` {kind}, score double")


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`quality_scores` gives at
    least the score ``least``."""
    score, at = _fitted(docs, labels, id_col, text_col, label_col), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = NgramReader()
        for batch in small_batches(batches, at):
            yield batch.filter(pa.array(score(reader, batch.column(at)) >= least))

    return docs.mapInArrow(run, docs.schema)
