"""Load sale headers from text files whose dates have the day first.

A line holds id, seller, customer, date and total, joined by ``;``. Lines that
can't be read are kept with the rule that they break, so that a load neither
stops at the first of them nor loses any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import parse_dmy
from starmart.sources.feeds import MONEY
from starmart.sources.tables import materialize, replace_table

FIELDS = ["id_sale", "id_seller", "id_customer", "sale_date", "total"]


def parse_sale_lines(lines: DataFrame) -> DataFrame:
    """Each ``line`` with its typed fields and ``rule``, which is null for a good
    line and else its first fault: ``fields`` (not five), ``number`` (the total isn't
    a decimal number with a point, or an id isn't a whole one), ``date`` (no day of
    the calendar when read day first). A damaged line's fields are null; the
    customer of a good one may be empty. Null lines have no fields."""
    parts = F.split("line", ";")
    text = {name: F.get(parts, F.lit(place)) for place, name in enumerate(FIELDS)}
    ids = {name: F.when(text[name].rlike(r"^-?[0-9]+$"), text[name].try_cast("bigint")) for name in FIELDS[:3]}
    total = F.when(text["total"].rlike(r"^-?[0-9]+\.[0-9]+$"), text["total"].try_cast(MONEY))
    day = parse_dmy(text["sale_date"])
    bad_number = total.isNull() | ids["id_sale"].isNull() | ids["id_seller"].isNull() | \
        ((text["id_customer"] != "") & ids["id_customer"].isNull())
    rule = F.when(F.col("line").isNull() | (F.size(parts) != len(FIELDS)), "fields").when(bad_number, "number").when(day.isNull(), "date")
    typed = {**ids, "sale_date": day, "total": total}
    return lines.select("line", rule.alias("rule"), *[typed[name].alias(name) for name in FIELDS]).select(
        "line", *[F.when(F.col("rule").isNull(), F.col(name)).alias(name) for name in FIELDS], "rule")


def load_sale_text(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Load all text files at ``source``: good lines into the typed table
    ``folder/sales``, damaged ones into ``folder/quarantine`` with their rule.
    Returns every line as read."""
    rows = materialize(parse_sale_lines(spark.read.text(source).withColumnRenamed("value", "line")), "sale-lines")
    replace_table(rows.where("rule IS NULL").select(*FIELDS), f"{folder}/sales")
    replace_table(rows.where("rule IS NOT NULL").select("line", "rule"), f"{folder}/quarantine")
    return rows
