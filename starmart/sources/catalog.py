"""The feeds as named, typed catalog tables.

Sale headers and sale lines are dealt into buckets by sale when they are loaded,
so every job that joins them, or groups either by sale, does so without a shuffle.
"""

from __future__ import annotations

from dataclasses import fields

from pyspark.sql import SparkSession

from starmart.sources.feeds import FEED_SCHEMAS, SalesFeeds
from starmart.sources.tables import create_tables

BUCKETED_BY = {"sale_headers": "id_sale", "sale_details": "id_sale"}


def load_catalog(feeds: SalesFeeds, database: str, location: str, buckets: int = 16) -> SalesFeeds:
    """Create the tables of ``database`` below ``location`` where they are missing,
    replace their rows with the feeds' and return them. ``buckets`` should give
    each a few hundred megabytes; it is fixed when the tables are created."""
    spark = feeds.customers.sparkSession
    create_tables(spark, database, FEED_SCHEMAS, location, BUCKETED_BY, buckets)
    for name, df in feeds.by_name().items():
        rows = df.select(*FEED_SCHEMAS[name].names)
        if name in BUCKETED_BY:  # one task for each bucket, so one file
            rows = rows.repartition(buckets, BUCKETED_BY[name])
        rows.write.insertInto(f"`{database}`.`{name}`", overwrite=True)
    return read_catalog(spark, database)


def read_catalog(spark: SparkSession, database: str) -> SalesFeeds:
    """The feeds from the tables of ``database``."""
    names = feeds_by_field()
    return SalesFeeds(**{field: spark.table(f"`{database}`.`{name}`") for field, name in names.items()})


def feeds_by_field() -> dict[str, str]:
    """Table name of each field of :class:`SalesFeeds`, which are in the same order as the schemas."""
    return dict(zip((f.name for f in fields(SalesFeeds)), FEED_SCHEMAS, strict=True))
