"""The sales star: calendar, three type-2 dimensions, the sales fact, the
star view and the monthly KPI.

Facts join each usable sale line to the seller, customer and product
versions valid at the sale instant. The seller and customer joins run at
header grain (one row per sale) before the lines are attached, so the
large customer join sees sales rather than lines. The calendar key is a
function of the sale date, so no calendar join is needed for facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import (CALENDAR_END, CALENDAR_START, calendar_key, date_of_key, date_parts,
                                         in_periods, period_of)
from starmart.operators.scd2 import Scd2Spec, load_schedule, replay_snapshots
from starmart.operators.temporal import point_in_time_join
from starmart.plans.quality import (CUSTOMER_RULES, PRODUCT_RULES, SELLER_RULES, SnapshotRules,
                                    current_headers, fact_lines, usable_headers, usable_lines,
                                    usable_snapshot_rows)
from starmart.sources.feeds import SalesFeeds

CUSTOMER_DIM = Scd2Spec("id_customer", "customer_key",
                        ("customer_name", "customer_state", "customer_gender", "customer_status"))
# Price is not tracked: a price change alone opens no product version.
PRODUCT_DIM = Scd2Spec("id_product", "product_key", ("product_name",))
SELLER_DIM = Scd2Spec("id_seller", "seller_key", ("seller_name",))

FACT_COLUMNS = ["sale_key", "id_sale", "seller_key", "customer_key", "product_key", "time_key",
                "quantity", "unit_price", "total_price", "discount", "sale_period"]
STAR_COLUMNS = ["id_sale", "product_key", "id_product", "product_name", "id_seller", "seller_name",
                "id_customer", "customer_name", "customer_state", "customer_gender",
                "customer_status", "time_date", "time_year", "time_quarter", "time_month",
                "time_day", "quantity", "total_price", "discount"]
CALENDAR_COLUMNS = ["time_key", "time_date", "time_day", "time_month", "time_year",
                    "time_weekday", "time_quarter"]

# sale_key holds the sale period, then the remainder of the sale id by
# KEY_GROUPS, then the fact's place among those that share both: room for a
# billion facts in each of the 8,191 groups of a month.
PERIOD_SHIFT, GROUP_SHIFT, KEY_GROUPS = 43, 30, 8191


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with its
    1-based position. ``spark.range`` generates it in parallel."""
    days = (end - start).days + 1
    return spark.range(days).select(
        (F.col("id") + 1).alias("time_key"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("time_date"))


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """The calendar dimension: one row per day, keyed from 1, Sunday = 1."""
    dates = date_spine(spark, start, end)
    parts = date_parts(F.col("time_date"))
    return dates.select("time_key", "time_date", *[v.alias(k) for k, v in parts.items()]) \
        .select(*CALENDAR_COLUMNS)


def count_sales_by_day(calendar: DataFrame, current_sales: DataFrame) -> DataFrame:
    """The calendar with the number of current sales dated each day."""
    sales = current_sales.groupBy(calendar_key(F.to_date("sale_date")).alias("time_key")) \
        .agg(F.count(F.lit(1)).alias("sale_count"))
    return calendar.join(sales, "time_key", "left").fillna(0, ["sale_count"]) \
        .select(*CALENDAR_COLUMNS, "sale_count")


def snapshot_dimension(raw: DataFrame, rules: SnapshotRules, spec: Scd2Spec) -> DataFrame:
    """Replay every snapshot of a feed, in load order, into a dimension."""
    usable = usable_snapshot_rows(raw, rules)
    return replay_snapshots(usable, load_schedule(raw, rules.ts_col), spec, rules.ts_col)


def customer_dimension(customers: DataFrame) -> DataFrame:
    return snapshot_dimension(customers, CUSTOMER_RULES, CUSTOMER_DIM)


def product_dimension(products: DataFrame) -> DataFrame:
    return snapshot_dimension(products, PRODUCT_RULES, PRODUCT_DIM)


def seller_dimension(sellers: DataFrame) -> DataFrame:
    return snapshot_dimension(sellers, SELLER_RULES, SELLER_DIM)


@dataclass(frozen=True)
class Dimensions:
    customer: DataFrame
    product: DataFrame
    seller: DataFrame


def build_dimensions(feeds: SalesFeeds) -> Dimensions:
    return Dimensions(customer=customer_dimension(feeds.customers),
                      product=product_dimension(feeds.products),
                      seller=seller_dimension(feeds.sellers))


def sale_lines_with_headers(feeds: SalesFeeds, periods: Iterable[int] | None = None) -> DataFrame:
    """Usable lines beside their usable current header (no dimension yet)."""
    headers = usable_headers(feeds.headers, feeds.customers, feeds.sellers)
    if periods is not None:
        headers = headers.where(in_periods("sale_date", periods))
    lines = usable_lines(feeds.details, feeds.headers, feeds.products)
    return lines.join(headers.select("id_sale", "id_seller", "id_customer", "sale_date"),
                      "id_sale", "inner")


def with_sale_keys(facts: DataFrame) -> DataFrame:
    """Give every fact of whole periods a distinct ``sale_key``: its period, the
    group of its sale and its place there in order of sale and product version.
    Loading a period again with the same facts gives the same keys, whatever the
    sizes of the ids.

    Facts are shuffled once, for the numbering and for storage by period. A period
    is dealt to more tasks the more of them there are, so a month that holds a third
    of all facts makes no task much larger than on a small cluster, and a small
    table still has few files."""
    tasks = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    columns = [c for c in FACT_COLUMNS if c != "sale_key"]
    dealt = facts.select(*columns, F.pmod("id_sale", F.lit(KEY_GROUPS)).alias("_group")) \
        .withColumn("_share", F.col("_group") % max(1, tasks // 16)).repartition("sale_period", "_share")
    in_group = Window.partitionBy("sale_period", "_share", "_group").orderBy("id_sale", "product_key")
    key = (F.shiftleft(F.col("sale_period").cast("bigint"), PERIOD_SHIFT)
           + F.shiftleft(F.col("_group"), GROUP_SHIFT) + F.row_number().over(in_group))
    return dealt.withColumn("sale_key", key).select(*FACT_COLUMNS)


def fact_rows(feeds: SalesFeeds, dims: Dimensions, periods: Iterable[int] | None = None,
              attributes: bool = False, headers: DataFrame | None = None,
              lines: DataFrame | None = None, carried: Iterable[str] = ()) -> DataFrame:
    """Facts with keys, metrics, period and (optionally) the attributes of
    the versions they point to. ``headers`` overrides the current headers
    (streaming loads and audits pass a subset); ``lines`` overrides the
    prepared lines of ``fact_lines`` (a stream prepares them once). ``carried``
    names further header columns to keep.

    A header whose customer or seller occurs in no snapshot has no version
    to join, and a line whose product is in no catalog snapshot has none
    either, so the inner point-in-time joins apply those usability rules
    without separate existence checks. When only some sales are asked for, only
    their lines are prepared."""
    some_sales = headers is not None or periods is not None
    if headers is None:
        headers = current_headers(feeds.headers)
    headers = headers.where(F.col("id_customer").isNotNull())
    if periods is not None:
        headers = headers.where(in_periods("sale_date", periods))
    seller_take = ["seller_key"] + (["seller_name"] if attributes else [])
    customer_take = ["customer_key"] + (list(CUSTOMER_DIM.tracked) if attributes else [])
    product_take = ["product_key"] + (["product_name"] if attributes else [])

    sales = headers.select("id_sale", "id_seller", "id_customer", "sale_date", *carried)
    sales = point_in_time_join(sales, dims.seller, "id_seller", "sale_date", seller_take)
    sales = point_in_time_join(sales, dims.customer, "id_customer", "sale_date", customer_take)
    if lines is None:
        details = feeds.details
        if some_sales:
            details = details.join(headers.select("id_sale"), "id_sale", "left_semi") \
                .select(*details.columns)
        lines = fact_lines(details)
    rows = lines.join(sales, "id_sale", "inner")
    rows = point_in_time_join(rows, dims.product, "id_product", "sale_date", product_take)
    sale_day = F.to_date("sale_date")
    rows = rows.withColumn("time_key", calendar_key(sale_day))
    rows = rows.withColumn("sale_period", period_of(sale_day))
    if attributes:
        parts = date_parts(sale_day)
        rows = rows.withColumn("time_date", sale_day).withColumns(
            {k: parts[k] for k in ("time_year", "time_quarter", "time_month", "time_day")})
    return rows


def fact_sales(feeds: SalesFeeds, dims: Dimensions | None = None,
               periods: Iterable[int] | None = None) -> DataFrame:
    """The sales fact: one row per usable line with valid versions."""
    dims = dims or build_dimensions(feeds)
    return with_sale_keys(fact_rows(feeds, dims, periods))


def star_rows(feeds: SalesFeeds, dims: Dimensions | None = None) -> DataFrame:
    """Each fact with the attributes of the versions it points to and its
    calendar date parts, so attributes are as of the sale."""
    dims = dims or build_dimensions(feeds)
    return fact_rows(feeds, dims, attributes=True).select(*STAR_COLUMNS)


def star_join(fact: DataFrame, dims: Dimensions) -> DataFrame:
    """Attach dimensions to stored facts by surrogate key (for facts that
    were written earlier). Same rows and columns as ``star_rows``."""
    seller = dims.seller.select("seller_key", "id_seller", "seller_name")
    customer = dims.customer.select("customer_key", "id_customer", *CUSTOMER_DIM.tracked)
    product = dims.product.select("product_key", "id_product", "product_name")
    day = date_of_key(F.col("time_key"))
    parts = date_parts(day)
    return (fact.join(seller, "seller_key").join(customer, "customer_key")
            .join(product, "product_key").withColumn("time_date", day)
            .withColumns({k: parts[k] for k in ("time_year", "time_quarter", "time_month", "time_day")})
            .select(*STAR_COLUMNS))


def monthly_revenue(star: DataFrame, by_year: bool = False) -> DataFrame:
    """Gross revenue per month of the year (or per year and month)."""
    keys = ["time_year", "time_month"] if by_year else ["time_month"]
    out = star.groupBy(*keys).agg(F.sum("total_price").cast("decimal(38,2)").alias("total_revenue"))
    if not by_year:
        out = out.withColumnRenamed("time_month", "month")
    return out


def build_kpi(star: DataFrame, targets: DataFrame, by_year: bool = False) -> DataFrame:
    """Revenue beside the fixed target of the month number. Months without
    facts have no row. The target table has one row per month of the year,
    so broadcasting it is bounded."""
    revenue = monthly_revenue(star, by_year)
    month_col = "time_month" if by_year else "month"
    tgt = targets.select(F.col("month").alias(month_col), F.col("target").cast("decimal(18,2)"))
    return revenue.join(F.broadcast(tgt), month_col, "left")
