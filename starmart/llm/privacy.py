"""Find and remove personal data and the words that give it away.

Patterns find email addresses, IP addresses, card and phone numbers: the
protected entities. Hiding them isn't enough if a word in the same document,
such as a name, only ever occurs with one of them. How much a word tells about
an entity is their pointwise mutual information over the corpus; its share of
the entity's own information content is the word's disclosure. Words that
disclose much are generalised, words that disclose nearly all are removed,
wherever they stand in the documents that hold the entity. All counts are of
different texts: copies count once, near copies each. All steps are SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

#: Patterns that can't backtrack over long runs; each finds what its plain form in the comment does.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+ with 16 to 19 digits
    "card": r"[0-9](?<![0-9]{2})(?<![0-9][\x20-][0-9])(?:[\x20-]?[0-9]){15,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
WORD = r"(?<![\p{L}\p{M}\p{N}])\p{L}[\p{L}\p{M}]*+(?![\p{L}\p{M}\p{N}])"
#: Different texts that must hold both a word and an entity before they count as
#: evidence, unless a caller says otherwise. In one text alone, every rare word would.
MIN_TEXTS = 3
GENERALISE_FROM, REMOVE_FROM = 0.6, 0.9
SPAN = "array<struct<start:int,end:int,value:string>>"


def _located(text: Column, pattern: Column) -> Column:
    """All matches with their places in characters, from the lengths of the
    matches and of the text between them."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, match: F.struct(
        F.char_length(gap).alias("gap"), match.alias("value")))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(F.filter(pieces, lambda p: p["value"].isNotNull()), empty, lambda done, p: F.struct(
        (done["at"] + p["gap"] + F.char_length(p["value"])).alias("at"),
        F.concat(done["spans"], F.array(F.struct(
            (done["at"] + p["gap"]).alias("start"),
            (done["at"] + p["gap"] + F.char_length(p["value"])).alias("end"),
            p["value"].alias("value")))).alias("spans")), lambda done: done["spans"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        small = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{small}(?:\.{small}){{3}}$")
    if kind == "card":
        doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
            i % 2 == 1, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
        return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0
    return F.char_length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _spans_of(text: Column, number: int, kind: str) -> Column:
    needs = {"email": "@", "ip": ".", "phone": "+"}
    present = F.contains(text, F.lit(needs[kind])) if kind in needs else F.lit(True)
    spans = F.filter(_located(text, F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["value"]))
    spans = F.when(present & text.rlike(PATTERNS[kind]), spans).otherwise(F.array().cast(SPAN))
    return F.transform(spans, lambda s: F.struct(
        F.lit(number).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value")))


def base_spans(text: Column) -> Column:
    """Personal data found by patterns: (kind, start, end, value), by kind and place."""
    return F.concat(*[_spans_of(text, number, kind) for number, kind in enumerate(PATTERNS)])


def _replaced(text: Column, spans: Column) -> Column:
    """The text with ``new`` in place of each span (``start``, ``end``, ``new``)."""
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    # Of a span that begins inside the one before it, the rest goes too.
    return F.aggregate(F.array_sort(spans), begin, lambda done, s: F.when(
        s["end"] <= done["at"], done).otherwise(F.struct(
            s["end"].alias("at"), F.concat(done["text"], F.substring(
                text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0))), s["new"]).alias("text"))),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.lit(2**31 - 1))))


def _words(text: Column, spans: Column) -> Column:
    """The different words outside the spans, in lower case."""
    # The sign and the digit bound the words beside a span as its own ends do.
    rest = F.when(F.size(spans) > 0, _replaced(text, F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit("+0").alias("new"))))).otherwise(text)
    return F.array_distinct(F.transform(F.regexp_extract_all(rest, F.lit(WORD), F.lit(0)), F.lower))


def _disclosing_terms(texts: DataFrame, found: DataFrame, min_texts: int) -> DataFrame:
    """(``text_key``, ``terms``): places of the words that disclose an entity of their text."""
    total = F.lit(float(found.select("text_key").distinct().count()))
    holders = found.where(F.size("spans") > 0).dropDuplicates(["text_key"])
    entities = holders.select("text_key", F.explode("entities").alias("entity"))
    entities = materialize(entities.join(entities.groupBy("entity").agg(F.count("*").alias("n_entity")).where(
        F.col("n_entity") >= min_texts), "entity"), "repeated-personal-data")
    # Joined words take less room than arrays while copies are dropped.
    known = texts.select("text_key", F.concat_ws(" ", _words(F.col("text"), base_spans(F.col("text")))).alias("words"))
    known = known.dropDuplicates(["text_key"]).select(F.explode(F.split("words", " ")).alias("term")).groupBy(
        "term").agg(F.count("*").alias("n_term")).where((F.col("term") != "") & (F.col("n_term") >= min_texts))
    words = holders.join(entities.select("text_key").distinct(), "text_key", "left_semi").select(
        "text_key", F.explode(_words(F.col("text"), F.col("spans"))).alias("term")).join(known, "term")
    entropy = F.log2(total / F.col("n_entity"))
    shared = F.log2(F.col("n_pair") * total / (F.col("n_entity") * F.col("n_term")))
    # A word too common to disclose the entity even if it stood in all its texts needs no count.
    pairs = entities.join(words, "text_key").where(
        F.log2(total / F.col("n_term")) >= GENERALISE_FROM * entropy - 1e-9).groupBy(
        "entity", "term", "n_entity", "n_term").agg(F.count("*").alias("n_pair")).where(F.col("n_pair") >= min_texts)
    disclosing = materialize(pairs.withColumn(
        "disclosure", F.when(entropy > 0, shared / entropy).otherwise(0.0)).where(
        F.col("disclosure") >= GENERALISE_FROM).select("entity", "term", "disclosure"), "disclosing-terms")
    own = entities.join(disclosing, "entity").join(
        words.select("text_key", "term"), ["text_key", "term"]).groupBy("text_key", "term").agg(
        F.max("disclosure").alias("disclosure")).groupBy("text_key").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "disclosure"))).alias("own"))
    spellings = F.filter(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))),
                         lambda w: F.map_contains_key("own", F.lower(w)))
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{M}\p{N}])(?:"), F.array_join("spellings", "|"),
                       F.lit(r")(?![\p{L}\p{M}\p{N}])"))
    places = F.filter(_located(F.col("text"), pattern), lambda w: ~F.exists(
        "spans", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])))
    return holders.join(own, "text_key").withColumn("spellings", spellings).where(F.size("spellings") > 0).select(
        "text_key", F.transform(places, lambda w: F.struct(
            w["start"].alias("start"), w["end"].alias("end"),
            F.element_at("own", F.lower(w["value"])).alias("disclosure"))).alias("terms"))


def _scan(docs: DataFrame, id_col: str, text_col: str, min_texts: int) -> tuple[DataFrame, DataFrame]:
    """The rows' base spans, stored with the texts that have any, and the disclosing terms."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn(
        "text_key", F.md5("text"))
    found = texts.withColumn("spans", base_spans(F.col("text")))
    found = materialize(found.select(
        "id", "text_key", F.transform("spans", lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"),
        F.array_distinct(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["value"]))).alias("entities"),
        F.when(F.size("spans") > 0, F.col("text")).alias("text")), "personal-data")
    return found, materialize(_disclosing_terms(texts, found, min_texts), "disclosing-places")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_texts: int = MIN_TEXTS) -> DataFrame:
    """One row for each input row: the id and ``spans``, an array of (``kind``,
    ``start``, ``end``) by kind in the order of ``KINDS`` and by start. Places
    count characters from 0, ends are exclusive. A word discloses an entity only if
    ``min_texts`` different texts hold both.

    Null and empty texts have no spans, repeated rows give repeated results,
    null ids stay and other columns are ignored.
    """
    found, terms = _scan(docs, id_col, text_col, min_texts)
    names = F.array(*map(F.lit, KINDS))
    extra = F.transform(F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,disclosure:double>>")),
                        lambda t: F.struct(F.lit(len(KINDS) - 1).alias("kind"), t["start"].alias("start"),
                                           t["end"].alias("end")))
    return found.join(terms, "text_key", "left").select(
        F.col("id").alias(id_col), F.transform(F.concat("spans", extra), lambda s: F.struct(
            F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_texts: int = MIN_TEXTS) -> DataFrame:
    """``docs`` with personal data replaced by its kind in brackets, disclosing
    words by ``[term]`` or, from ``REMOVE_FROM`` on, by nothing. Null texts stay
    null; rows and other columns stay as they are."""
    _, terms = _scan(docs, id_col, text_col, min_texts)
    names = F.array(*[F.lit(f"[{kind}]") for kind in KINDS])
    text = F.col("whole." + text_col)
    spans = F.transform(base_spans(text), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.get(names, s["kind"]).alias("new")))
    extra = F.transform(F.coalesce("terms", F.array().cast("array<struct<start:int,end:int,disclosure:double>>")),
                        lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.when(
                            t["disclosure"] >= REMOVE_FROM, "").otherwise("[term]").alias("new")))
    clean = _replaced(text, F.concat(spans, extra))
    whole = docs.select(F.struct(*docs.columns).alias("whole"),
                        F.md5(F.coalesce(F.col(text_col), F.lit(""))).alias("text_key"))
    return whole.join(terms, "text_key", "left").select(*[
        (F.when(text.isNotNull(), clean) if c == text_col else F.col("whole")[c]).alias(c) for c in docs.columns])
