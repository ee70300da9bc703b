"""Audit queries: version history of a range of customers and their facts
beside the version each fact points to, with calendar columns.

The customer range is applied to the current sale headers, and only the lines
of those sales are prepared and joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import date_of_key
from starmart.plans import warehouse as W
from starmart.plans.quality import usable_headers
from starmart.sources.feeds import SalesFeeds

AUDIT_COLUMNS = ["id_sale", "product_key", "customer_key", "id_customer", "customer_status",
                 "validity_start_date", "validity_end_date", "total_price"]


def customer_history(dim: DataFrame, lo: int, hi: int) -> DataFrame:
    """All versions of business keys ``lo`` to ``hi``."""
    return dim.where(F.col("id_customer").between(lo, hi))


def fact_versions(feeds: SalesFeeds, dims: W.Dimensions, lo: int, hi: int) -> DataFrame:
    """Facts of customers ``lo`` to ``hi`` beside their customer version."""
    headers = usable_headers(feeds.headers, feeds.customers, feeds.sellers) \
        .where(F.col("id_customer").between(lo, hi))
    facts = W.fact_rows(feeds, dims, headers=headers)
    versions = dims.customer.where(F.col("id_customer").between(lo, hi)).select(
        "customer_key", "id_customer", "customer_status", "validity_start_date",
        "validity_end_date")
    return facts.select("id_sale", "product_key", "customer_key", "time_key", "total_price") \
        .join(versions, "customer_key")


def audit_trail(feeds: SalesFeeds, dims: W.Dimensions, lo: int, hi: int, month: int | None = None) -> DataFrame:
    """Facts of customers ``lo`` to ``hi`` with their version and calendar
    date, optionally for one month number of any year. The date follows from
    its key, so sales after the stored calendar's last day are listed too."""
    day = date_of_key(F.col("time_key"))
    rows = fact_versions(feeds, dims, lo, hi).withColumns(
        {"time_date": day, "time_year": F.year(day), "time_month": F.month(day)})
    if month is not None:
        rows = rows.where(F.col("time_month") == month)
    return rows.select(*AUDIT_COLUMNS, "time_date", "time_year", "time_month")
