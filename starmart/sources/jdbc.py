"""Pull warehouse tables from a relational database with partitioned,
parallel reads.

Each table is split on a numeric key into ``num_partitions`` ranges that
executors read concurrently; the bounds are looked up with one aggregate
query that the database answers, so no table data passes through the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Star tables and the numeric key each read is split on.
STAR_TABLES = {
    "dim_seller": "seller_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "dim_time": "time_key",
    "fact_sales": "sale_key",
}


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = (spark.read.format("jdbc").option("url", url).option("dbtable", query)
           .options(**dict(properties or {})).load().first())
    return (row[0], row[1]) if row is not None else (None, None)


def read_database_table(spark: SparkSession, url: str, table: str, *,
                        partition_column: str | None = None, num_partitions: int = 8,
                        properties: Mapping[str, str] | None = None,
                        fetch_size: int = 10_000) -> DataFrame:
    """Read one table; with ``partition_column`` the read is split into
    ``num_partitions`` key ranges read in parallel."""
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("fetchsize", str(fetch_size)).options(**dict(properties or {})))
    if partition_column:
        lo, hi = key_bounds(spark, url, table, partition_column, properties)
        if lo is not None and hi is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
                      .option("numPartitions", str(num_partitions)))
    return reader.load()


def read_star(spark: SparkSession, url: str, num_partitions: int = 8,
              tables: Mapping[str, str] = STAR_TABLES,
              properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Read every star table, each split on its key."""
    return {name: read_database_table(spark, url, name, partition_column=key,
                                      num_partitions=num_partitions, properties=properties)
            for name, key in tables.items()}
