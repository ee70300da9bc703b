"""Facts with the time during which they were the known ones.

Sales are corrected, and some are recorded late. A header version is known from
the moment it was recorded until the next version of its sale was. Keeping the
facts of every version lets any report be repeated as it stood on any date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import ntz
from starmart.plans import warehouse as W
from starmart.plans.quality import fact_lines
from starmart.sources.feeds import SalesFeeds
from starmart.sources.tables import replace_table

KNOWN_COLUMNS = [*[c for c in W.FACT_COLUMNS if c != "sale_key"], "known_from", "known_until"]
#: Partition value of the facts that are still known.
STILL_KNOWN = 9999


def header_versions(headers: DataFrame) -> DataFrame:
    """Every recorded version of every sale once, with ``known_from``,
    ``known_until`` (null for the latest) and ``first_known``, when the sale was
    recorded first."""
    by_sale = Window.partitionBy("id_sale").orderBy("recorded_at")
    return headers.distinct().withColumns({
        "known_from": F.col("recorded_at"), "known_until": F.lead("recorded_at").over(by_sale),
        "first_known": F.first("recorded_at").over(by_sale)})


def known_facts(feeds: SalesFeeds, dims: W.Dimensions) -> DataFrame:
    """The facts that each version of each sale gave, or would have given with the
    lines and dimensions of today. A version without facts still ends the one before."""
    versions = header_versions(feeds.headers)
    return W.fact_rows(feeds, dims, headers=versions, lines=fact_lines(feeds.details),
                       carried=("known_from", "known_until", "first_known"))


def store_known_facts(facts: DataFrame, path: str) -> DataFrame:
    """Store the facts by the year in which they ceased to be known: a report as of
    some date skips all that ended in earlier years."""
    ended = F.coalesce(F.year("known_until"), F.lit(STILL_KNOWN)).alias("known_until_year")
    rows = facts.select(*KNOWN_COLUMNS, ended).repartition("known_until_year", "sale_period") \
        .sortWithinPartitions("known_until_year", "sale_period", "known_from")
    return replace_table(rows, path, ["known_until_year"]).select(*KNOWN_COLUMNS)


def facts_as_known(spark: SparkSession, path: str, at: dt.datetime) -> DataFrame:
    """The stored facts that were known at an instant."""
    until = F.col("known_until")
    return spark.read.parquet(path).where(
        (F.col("known_until_year") >= at.year) & (F.col("known_from") <= ntz(at)) & (until.isNull() | (until > ntz(at)))) \
        .select(*KNOWN_COLUMNS)


def restatements(facts: DataFrame) -> DataFrame:
    """Each sale month's revenue when the month closed and now, and what changed it.

    ``reported_revenue`` is what was known before the first instant of the next
    month. ``late_revenue`` comes from sales that were recorded later, and
    ``corrected_revenue`` from later versions of sales known by then, also of
    sales that moved into or out of the month. They add up to ``current_revenue``."""
    first_day = F.make_date(F.floor(F.col("sale_period") / 100).cast("int"), F.col("sale_period") % 100, F.lit(1))
    closes = F.add_months(first_day, 1).cast("timestamp_ntz")
    now = F.col("known_until").isNull()
    then = (F.col("known_from") < closes) & (now | (F.col("known_until") >= closes))

    def revenue(rows):
        return F.coalesce(F.sum(F.when(rows, F.col("total_price"))), F.lit(0)).cast("decimal(38,2)")

    sums = facts.where(now | then).groupBy("sale_period").agg(
        revenue(then).alias("reported_revenue"), revenue(now & (F.col("first_known") >= closes)).alias("late_revenue"),
        revenue(now).alias("current_revenue"))
    corrected = F.col("current_revenue") - F.col("reported_revenue") - F.col("late_revenue")
    return sums.select("sale_period", "reported_revenue", "late_revenue",
                       corrected.cast("decimal(38,2)").alias("corrected_revenue"), "current_revenue")
