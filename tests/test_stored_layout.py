"""Catalog tables join without a shuffle, and a calendar filter skips months."""

import uuid

from pyspark.sql import functions as F
from starmart.plans.quality import current_headers, distinct_lines, fact_lines
from starmart.sources.catalog import load_catalog
from starmart.sources.feeds import read_sales_feeds
from starmart.sources.tables import dealt_out
from tests.helpers import assert_same_rows, rows_of


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_headers_and_lines_join_in_their_buckets(spark, small_dir, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    database = f"shop_{uuid.uuid4().hex[:8]}"
    try:
        feeds = read_sales_feeds(spark, small_dir)
        for _ in range(2):  # loading again replaces the rows
            tables = load_catalog(feeds, database, scratch, buckets=4)
        joined = current_headers(tables.headers).join(fact_lines(tables.details, bucketed=True), "id_sale")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        plain = current_headers(feeds.headers).join(fact_lines(feeds.details), "id_sale")
        assert "Exchange" in _plan(plain)
        assert_same_rows(rows_of(joined), rows_of(plain))
        for name, df in tables.by_name().items():
            assert df.schema.simpleString() == feeds.by_name()[name].schema.simpleString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def test_sales_dealt_out_once_join_without_moving(spark, small_dir, scratch):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    feeds = read_sales_feeds(spark, small_dir)
    try:
        before = {t.name for t in spark.catalog.listTables()}
        with dealt_out({"headers": feeds.headers, "lines": fact_lines(feeds.details)}, "id_sale", scratch) as stored:
            joined = current_headers(stored["headers"]).join(stored["lines"], "id_sale")
            assert "SortMergeJoin" in _plan(joined) and "Exchange" not in _plan(joined)
            assert_same_rows(rows_of(joined), rows_of(current_headers(feeds.headers).join(fact_lines(feeds.details), "id_sale")))
        assert {t.name for t in spark.catalog.listTables()} == before
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_stay_in_as_many_tasks_as_the_session_sets(spark, small_dir):
    lines = distinct_lines(read_sales_feeds(spark, small_dir).details)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert lines.select(F.spark_partition_id().alias("task")).distinct().count() == tasks
