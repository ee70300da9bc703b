"""The operators applied to the tables of a corpus folder.

Each function takes a session and the folder that holds ``documents.parquet``,
``labels.parquet``, ``pages.parquet`` and ``embeddings.parquet``, and returns
its operator's result over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.chunked_bpe import encode_and_decode
from starmart.llm.exact_dedup import copy_groups
from starmart.llm.filter_audit import filter_interactions
from starmart.llm.license_scan import known_licenses, scan_licenses
from starmart.llm.line_dedup import without_repeated_lines
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.packing import pack_documents
from starmart.llm.privacy import PATTERNS, personal_data
from starmart.llm.quality import quality_scores
from starmart.llm.token_counts import tokens_by_line
from starmart.llm.url_rules import judge_urls

#: (host, path, verdict): which sites may be used.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2,048 tokens, one row per piece."""
    return pack_documents(_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return encode_and_decode(_table(spark, folder, "documents")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    return copy_groups(_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data(_table(spark, folder, "documents"))

    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def counted(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(counted, PATTERNS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def _held_out() -> Column:
    """A third of the ids, by checksum, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return _table(spark, folder, "labels").where(~_held_out())


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores, learnt from the labels of two thirds of the ids."""
    return quality_scores(_table(spark, folder, "documents"), training_labels(spark, folder)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document, encoded as a whole."""
    return tokens_by_line(_table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's verdict under the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, folder, "pages"), rules)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a licence text, and those with lines that name one."""
    return scan_licenses(_table(spark, folder, "documents"), known_licenses(spark))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, in all 120 orders."""
    return filter_interactions(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def kept_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the texts without the lines that ten documents share."""
    return without_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
