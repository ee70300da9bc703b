"""Stored-table jobs: period reloads, month-by-month loads and the streaming
fact load, checked against a full build over the same rows."""

import glob
import os

from dataclasses import replace

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.plans import jobs
from starmart.plans import warehouse as W
from starmart.sources.feeds import read_sales_feeds
from tests.helpers import assert_same_rows, rows_of


def _files(path):
    out = {}
    for f in glob.glob(f"{path}/sale_period=*/*.parquet"):
        with open(f, "rb") as fh:
            out[os.path.relpath(f, path)] = fh.read()
    return out


def _split_feed(spark, small_dir, folder, parts):
    """The header feed cut into ``parts`` files in recorded order."""
    headers = spark.read.parquet(f"{small_dir}/sale_headers.parquet")
    ordered = headers.withColumn("_n", F.ntile(parts).over(Window.orderBy("recorded_at", "id_sale")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part{i:02d}"
        ordered.where(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_reads_a_feed_of_several_files(spark, small_dir, scratch):
    source = f"{scratch}/feeds"
    os.makedirs(source)
    for path in glob.glob(f"{small_dir}/*.parquet"):
        if not path.endswith("sale_headers.parquet"):
            os.symlink(path, f"{source}/{os.path.basename(path)}")
    spark.read.parquet(f"{small_dir}/sale_headers.parquet").repartition(3).write.parquet(
        f"{source}/sale_headers.parquet")
    streamed = jobs.streaming_fact_load(spark, source)
    feeds = read_sales_feeds(spark, small_dir)
    assert_same_rows(rows_of(streamed), rows_of(W.fact_sales(feeds)))


def test_sales_after_the_calendar_keep_their_facts(spark, small_dir):
    feeds = read_sales_feeds(spark, small_dir)
    dims = W.build_dimensions(feeds)
    moved = W.fact_sales(feeds, dims).where("sale_period = 201811").first().id_sale
    later = feeds.headers.withColumn("sale_date", F.when(
        F.col("id_sale") == moved, F.lit("2031-01-05 10:00:00").cast("timestamp_ntz")).otherwise(F.col("sale_date")))
    feeds = replace(feeds, headers=later)
    facts = W.fact_sales(feeds, dims)
    assert facts.where(f"id_sale = {moved} AND sale_period = 203101").count() > 0
    star = W.star_join(facts, dims).where(f"id_sale = {moved}").collect()
    assert star and all(str(r.time_date) == "2031-01-05" and r.time_year == 2031 for r in star)
