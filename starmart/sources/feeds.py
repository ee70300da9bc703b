"""Declared schemas of the operational feeds and typed readers.

Every feed is read with its declared schema. A file whose columns or types
differ from the declaration fails the job before anything is written, so a
changed upstream export can never silently reach the warehouse.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "customer_snapshots": T.StructType([
        T.StructField("id_customer", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("customer_state", T.StringType()),
        T.StructField("customer_gender", T.StringType()),
        T.StructField("customer_status", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
    ]),
    "product_catalog": T.StructType([
        T.StructField("id_product", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_price", MONEY),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
    ]),
    "seller_roster": T.StructType([
        T.StructField("id_seller", T.LongType()),
        T.StructField("seller_name", T.StringType()),
        T.StructField("snapshot_ts", T.TimestampNTZType()),
    ]),
    "sale_headers": T.StructType([
        T.StructField("id_sale", T.LongType()),
        T.StructField("id_seller", T.LongType()),
        T.StructField("id_customer", T.LongType()),
        T.StructField("sale_date", T.TimestampNTZType()),
        T.StructField("total", MONEY),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "sale_details": T.StructType([
        T.StructField("id_product", T.LongType()),
        T.StructField("id_sale", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("total_price", MONEY),
        T.StructField("discount", MONEY),
    ]),
    "monthly_targets": T.StructType([
        T.StructField("month", T.IntegerType()),
        T.StructField("target", T.DecimalType(18, 2)),
    ]),
    "state_codes": T.StructType([
        T.StructField("state_code", T.StringType()),
        T.StructField("state_name", T.StringType()),
        T.StructField("country", T.StringType()),
    ]),
}

# The five operational feeds, in the order reports list them.
OPERATIONAL_FEEDS = ("customer_snapshots", "product_catalog", "seller_roster",
                     "sale_headers", "sale_details")


class SchemaMismatch(ValueError):
    """Raised when a feed's stored schema differs from its declaration."""


def schema_differences(actual: T.StructType, declared: T.StructType) -> list[str]:
    """Human-readable differences between a file schema and a declaration."""
    problems = []
    actual_types = {f.name: f.dataType for f in actual.fields}
    declared_types = {f.name: f.dataType for f in declared.fields}
    for name, dtype in declared_types.items():
        if name not in actual_types:
            problems.append(f"missing column {name}")
        elif actual_types[name] != dtype:
            problems.append(f"column {name} is {actual_types[name].simpleString()}, "
                            f"declared {dtype.simpleString()}")
    for name in actual_types:
        if name not in declared_types:
            problems.append(f"undeclared column {name}")
    return problems


def feed_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, name: str, *, check: bool = True) -> DataFrame:
    """Read one feed and check it against its declared schema.

    Only the footer is inspected here; the data itself is read lazily by the
    job that uses it, with column pruning and filter pushdown intact.
    """
    declared = FEED_SCHEMAS[name]
    df = spark.read.parquet(feed_path(source_dir, name))
    if check:
        problems = schema_differences(df.schema, declared)
        if problems:
            raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.names)


@dataclass(frozen=True)
class SalesFeeds:
    """The raw feeds of one warehouse load, as lazily read DataFrames."""

    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    headers: DataFrame
    details: DataFrame
    targets: DataFrame
    states: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customer_snapshots": self.customers,
            "product_catalog": self.products,
            "seller_roster": self.sellers,
            "sale_headers": self.headers,
            "sale_details": self.details,
            "monthly_targets": self.targets,
            "state_codes": self.states,
        }


def read_sales_feeds(spark: SparkSession, source_dir: str, *, check: bool = True) -> SalesFeeds:
    """Read all seven feeds of the sales warehouse from one folder."""
    def read(name: str) -> DataFrame:
        return read_feed(spark, source_dir, name, check=check)

    return SalesFeeds(
        customers=read("customer_snapshots"),
        products=read("product_catalog"),
        sellers=read("seller_roster"),
        headers=read("sale_headers"),
        details=read("sale_details"),
        targets=read("monthly_targets"),
        states=read("state_codes"),
    )
