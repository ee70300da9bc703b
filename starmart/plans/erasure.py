"""Erase the names of customers who are gone from the source.

A customer is gone if the latest snapshot has no row of theirs. Their name becomes
``erased`` in the stored customer history, the operational customer table, its
quarantine and the cube's cells. Keys, intervals and all other values stay, so
revenue by customer, state, status or gender does too; by name, the gone customers
of a state become one. Each table is replaced only if it shows a name to erase, the
history last, because it tells which cells to replace: a run that stopped half way
is completed by running it again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.plans import maintenance as M
from starmart.plans import quality as Q
from starmart.plans import warehouse as W
from starmart.plans.cube_refresh import replace_named_cells
from starmart.sources.tables import copies_emptied, materialize, replace_table, stage

ERASED = "erased"
CUSTOMER_TABLES = ("operational/customer_snapshots", "quarantine/customer_snapshots")


def store_customers(customers: DataFrame, layout: M.WarehouseLayout) -> None:
    """Store the usable rows of the customer feed, and the rejected ones in quarantine.
    Rows are classified once for both; no copy of them is left."""
    usable, rejected = CUSTOMER_TABLES
    with copies_emptied(customers.sparkSession):
        rows = materialize(Q.classify_snapshot_rows(customers, Q.CUSTOMER_RULES), "classified-customers")
        replace_table(rows.where(F.col("rule").isNull()).select(*customers.columns), layout.table(usable))
        replace_table(rows.where(F.col("rule").isNotNull()).select(*customers.columns, "copies", "rule"),
                      layout.table(rejected))


def present_customers(customers: DataFrame) -> DataFrame:
    """Ids in the latest snapshot, whether their rows are usable or not."""
    latest = customers.agg(F.max("snapshot_ts").alias("snapshot_ts"))
    return customers.join(F.broadcast(latest), "snapshot_ts").select("id_customer").distinct()


def names_to_erase(table: DataFrame, present: DataFrame) -> DataFrame:
    """Rows of gone customers that still show a name."""
    return table.where(F.col("customer_name") != ERASED).join(present, "id_customer", "left_anti")


def without_gone_names(table: DataFrame, present: DataFrame) -> DataFrame:
    """The table with the names of gone customers erased; a missing name stays missing."""
    marked = table.join(present.withColumn("_present", F.lit(True)), "id_customer", "left")
    gone = F.col("_present").isNull() & F.col("customer_name").isNotNull()
    return marked.withColumn("customer_name", F.when(gone, ERASED).otherwise(F.col("customer_name"))).select(*table.columns)


def _erase_in_table(stored: DataFrame, path: str, present: DataFrame, staging: str) -> DataFrame:
    if names_to_erase(stored, present).isEmpty():
        return stored
    return replace_table(stage(without_gone_names(stored, present), staging), path)


def erase_gone_customers(customers: DataFrame, layout: M.WarehouseLayout) -> DataFrame:
    """Erase the names in all stored tables at ``layout`` of customers who are gone
    from the feed ``customers``. Returns the stored customer history."""
    spark, present = customers.sparkSession, present_customers(customers)
    dims = M.stored_dimensions(spark, layout)
    shown = names_to_erase(dims.customer, present).select("customer_state", "customer_name")
    if not shown.isEmpty():
        cells = shown.unionByName(shown.withColumn("customer_name", F.lit(ERASED))).distinct()
        # Namesakes who are still there share cells with the gone, so these are summed again.
        sharing = without_gone_names(dims.customer, present).join(cells, cells.columns, "left_semi")
        star = W.star_join(M.read_facts(spark, layout.facts), replace(dims, customer=sharing))
        replace_named_cells(layout.table("cube_summary"), star, cells, layout.staging("cells"))
    for name in CUSTOMER_TABLES:
        _erase_in_table(spark.read.parquet(layout.table(name)), layout.table(name), present, layout.staging("customers"))
    return _erase_in_table(dims.customer, layout.table("dim_customer/current"), present, layout.staging("dim_customer"))
