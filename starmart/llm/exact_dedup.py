"""Find equal documents by comparing lists of chunk identifiers.

Each text, without its white space, is cut into chunks where its sentences
end. Distinct chunks get identifiers: a 64-bit hash, with a number after it
where two different chunks share the hash, which their SHA-256 digests tell.
A document's recipe is the ordered list of its chunks' identifiers, and
documents with equal recipes are copies. Texts are read once and never
shuffled; only hashes and digests move. All steps are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.rows import with_row_numbers
from starmart.sources.tables import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: At least 512 characters up to the end of a sentence, or 4,096 without one.
CHUNK = r"(?s).{512,4096}?[.!?。！？]|.{1,4096}"


def without_white_space(text: Column) -> Column:
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: the id, ``keep_id`` (id of the row of its
    group that stays), ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without white space; a null text
    counts as empty. The row with the longest original text stays, of these
    the one with the smallest id (null ids last), of repeated rows any one.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = docs.select(F.col(id_col).alias("id"), F.char_length(text).alias("n_chars"),
                       without_white_space(text).alias("bare"))
    recipes = _recipes(bare.select(
        F.monotonically_increasing_id().alias("row"), "id", "n_chars",
        F.sha2("bare", 256).alias("text_sha256"), _chunks(F.col("bare")).alias("chunks")))
    return _groups(recipes).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns, that :func:`copy_groups` keeps."""
    numbered, row = with_row_numbers(docs, "documents-to-deduplicate")
    text = F.coalesce(F.col(text_col), F.lit(""))
    bare = numbered.select(F.col(row).alias("row"), F.col(id_col).alias("id"),
                           F.char_length(text).alias("n_chars"),
                           without_white_space(text).alias("bare"))
    recipes = _recipes(bare.select(
        "row", "id", "n_chars", F.sha2("bare", 256).alias("text_sha256"),
        _chunks(F.col("bare")).alias("chunks")))
    kept = _first_rows(recipes).select(F.col("first.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def _chunks(bare: Column) -> Column:
    return F.transform(
        F.regexp_extract_all(bare, F.lit(CHUNK), F.lit(0)),
        lambda c: F.struct(F.xxhash64(c).alias("hash"), F.unhex(F.sha2(c, 256)).alias("digest")))


def _recipes(rows: DataFrame) -> DataFrame:
    """Replace each row's chunks by the ordered list of their identifiers."""
    stored = materialize(rows, "chunk-digests")
    found = stored.select("row", "id", "n_chars", "text_sha256", F.posexplode_outer("chunks"))
    found = found.select("row", "id", "n_chars", "text_sha256", "pos",
                         F.coalesce("col.hash", F.lit(0)).alias("hash"),
                         F.coalesce("col.digest", F.lit(b"")).alias("digest"))
    known = materialize(
        found.groupBy("hash").agg(F.array_sort(F.collect_set("digest")).alias("digests")),
        "chunk-identifiers")
    return (
        found.join(known, "hash")
        .groupBy("row", "id", "n_chars", "text_sha256")
        .agg(F.array_sort(F.collect_list(F.struct(
            "pos", "hash", F.array_position("digests", F.col("digest")).alias("number"))))
            .alias("chunks"))
        .withColumn("recipe", F.transform("chunks", lambda c: F.struct(c["hash"], c["number"])))
        .drop("chunks")
    )


def _first_rows(recipes: DataFrame) -> DataFrame:
    order = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row")
    return recipes.groupBy("recipe").agg(F.min(order).alias("first"), F.count("*").alias("group_size"))


def _groups(recipes: DataFrame) -> DataFrame:
    recipes = materialize(recipes, "document-recipes")
    return recipes.join(materialize(_first_rows(recipes), "first-copies"), "recipe")
