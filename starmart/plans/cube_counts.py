"""Distinct customers and sales at every level of the cube, from stored cells.

A sale has one date and one customer version, so it lies in one finest cell and
its count adds up. Customers don't: the same one buys in many months. The stored
cells therefore keep who bought, one row for each finest cell and customer, and a
coarser cell counts the distinct customers of its rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.cube import hierarchy_prefixes
from starmart.plans.reports import GEO_LEVELS, TIME_LEVELS
from starmart.sources.tables import replace_table

LEVELS = [*TIME_LEVELS, *GEO_LEVELS]


def store_buyers(star: DataFrame, path: str) -> DataFrame:
    """Store who bought in each finest cell, and in how many sales."""
    buyers = star.groupBy(*LEVELS, "id_customer").agg(F.count_distinct("id_sale").alias("sales"))
    return replace_table(buyers, path)


def distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    """``customers`` and ``sales`` of each time level crossed with each geography
    level, from the table of :func:`store_buyers` alone.

    Rows of a customer are merged within each task before they are shuffled, and
    again by customer before cells are counted, so a cell that holds all
    customers is counted by many tasks. Geography levels are counted one after
    the other, as a task holds the merged rows of all sets that it counts."""
    buyers = spark.read.parquet(path)

    def counted(place: list[str]) -> DataFrame:
        sets = [[F.col(c) for c in [*time, *place, "id_customer"]] for time in hierarchy_prefixes(TIME_LEVELS)]
        each = buyers.groupingSets(sets, *LEVELS, "id_customer").agg(
            F.grouping_id().alias("_set"), F.sum("sales").alias("sales"))
        return each.groupBy(*LEVELS, "_set").agg(F.count("*").alias("customers"), F.sum("sales").alias("sales"))

    return reduce(DataFrame.unionByName, map(counted, hierarchy_prefixes(GEO_LEVELS))) \
        .select(*LEVELS, F.shiftright("_set", 1).cast("int").alias("grouping_id"), "customers", "sales")
