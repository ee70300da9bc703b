"""Operators checked against brute-force versions on small built inputs."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_key, in_periods, periods_between
from starmart.operators.dedup import latest_version
from starmart.operators.keys import dense_sequence
from starmart.operators.ranking import top_n, with_position
from starmart.operators.temporal import lookup_time_key, point_in_time_join
from starmart.plans.warehouse import build_calendar
from starmart.sources.feeds import SchemaMismatch, read_feed


def test_dense_sequence_equals_global_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 5), rnd.randint(-1000, 100000)) for _ in range(500)]
    rows = list({(a, b) for a, b in rows})
    df = spark.createDataFrame(rows, "grp int, id bigint").repartition(7)
    got = dense_sequence(df, "seq", ["grp", "id"], start_after=10)
    expected = df.withColumn("seq", F.row_number().over(Window.orderBy("grp", "id")) + 10)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_with_position_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1.5, 2.0, 3.25, 7.0])) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v double").repartition(5)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    got = with_position(df, order)
    expected = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.select(*got.columns).collect()))


def test_top_n_keeps_total_order(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(50)], "id int, v int")
    got = top_n(df, [F.col("v").desc(), F.col("id").asc()], 5).orderBy("position").collect()
    assert [(r.position, r.id) for r in got] == [(1, 3), (2, 7), (3, 11), (4, 15), (5, 19)]


def test_latest_version_picks_greatest_order(spark):
    rows = [(1, 10, "a"), (1, 30, "c"), (1, 20, "b"), (1, 30, "c"), (2, 5, None)]
    df = spark.createDataFrame(rows, "k int, t int, v string")
    got = sorted(map(tuple, latest_version(df, "k", "t").collect()))
    assert got == [(1, 30, "c"), (2, 5, None)]


def test_calendar_anchors(spark):
    cal = {r.time_date: r for r in build_calendar(spark).collect()}
    assert len(cal) == 22280
    anchors = {dt.date(1970, 1, 1): (1, 5, 1), dt.date(2016, 1, 1): (16802, 6, 1),
               dt.date(2016, 2, 29): (16861, 2, 1), dt.date(2030, 12, 31): (22280, 3, 4)}
    for day, (key, weekday, quarter) in anchors.items():
        r = cal[day]
        assert (r.time_key, r.time_weekday, r.time_quarter) == (key, weekday, quarter)


def test_calendar_key_matches_calendar_join(spark):
    days = [dt.datetime(2016, 2, 29, 23, 59, 59, 999999), dt.datetime(1970, 1, 1),
            dt.datetime(2030, 12, 31, 12), dt.datetime(2031, 1, 1), dt.datetime(1969, 12, 31)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "i int, ts timestamp_ntz")
    joined = {r.i: r.time_key for r in lookup_time_key(df, build_calendar(spark), "ts").collect()}
    computed = {r.i: r.k for r in df.select("i", calendar_key(F.to_date("ts")).alias("k")).collect()}
    assert joined == {k: computed[k] for k in (0, 1, 2)}
    assert computed[3] == computed[2] + 1 and computed[4] == 0


def test_periods_helpers(spark):
    assert periods_between(201811, 201902) == [201811, 201812, 201901, 201902]
    df = spark.createDataFrame([(dt.datetime(2016, 3, 31, 23, 59),), (dt.datetime(2016, 4, 1),),
                                (dt.datetime(2017, 1, 5),)], "ts timestamp_ntz")
    assert df.where(in_periods("ts", [201601, 201602, 201603])).count() == 1


# Sales of the small exact case: boundaries, gaps, leap day and time of day.
VERSIONS = [(1, 1, dt.datetime(1970, 1, 1), dt.datetime(2020, 2, 1)),
            (2, 2, dt.datetime(1970, 1, 1), dt.datetime(2020, 2, 1)),
            (3, 3, dt.datetime(1970, 1, 1), dt.datetime(2020, 3, 1)),
            (4, 1, dt.datetime(2020, 2, 1), None), (5, 4, dt.datetime(2020, 2, 1), None),
            (6, 2, dt.datetime(2020, 3, 1), None), (7, 3, dt.datetime(2020, 3, 1), None)]
SALES = [(1, 1, dt.datetime(2020, 1, 31, 23, 59, 59, 999999), 1),
         (2, 1, dt.datetime(2020, 2, 1), 4), (3, 2, dt.datetime(2020, 2, 15), None),
         (4, 2, dt.datetime(2020, 3, 1), 6), (5, 4, dt.datetime(2020, 1, 10), None),
         (6, 3, dt.datetime(2020, 2, 29), 3), (7, 3, dt.datetime(2021, 1, 5), 7)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_point_in_time_join_boundaries(spark, how):
    dim = spark.createDataFrame(VERSIONS, "customer_key bigint, id_customer bigint, "
                                "validity_start_date timestamp_ntz, validity_end_date timestamp_ntz")
    sales = spark.createDataFrame([s[:3] for s in SALES],
                                  "id_sale bigint, id_customer bigint, sale_date timestamp_ntz")
    got = {r.id_sale: r.customer_key for r in
           point_in_time_join(sales, dim, "id_customer", "sale_date", ["customer_key"],
                              how=how).collect()}
    expected = {s[0]: s[3] for s in SALES if how == "left" or s[3] is not None}
    assert got == expected


def test_point_in_time_join_plans_an_equi_join(spark, capsys):
    dim = spark.createDataFrame(VERSIONS, "customer_key bigint, id_customer bigint, "
                                "validity_start_date timestamp_ntz, validity_end_date timestamp_ntz")
    sales = spark.createDataFrame([s[:3] for s in SALES],
                                  "id_sale bigint, id_customer bigint, sale_date timestamp_ntz")
    point_in_time_join(sales, dim, "id_customer", "sale_date", ["customer_key"]).explain()
    plan = capsys.readouterr().out
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_feed_with_wrong_schema_fails_before_any_write(spark, scratch):
    bad = spark.createDataFrame([(1, "x")], "id_seller string, seller_name string") \
        .withColumn("snapshot_ts", F.lit(None).cast("timestamp_ntz"))
    bad.write.parquet(f"{scratch}/seller_roster.parquet")
    with pytest.raises(SchemaMismatch):
        read_feed(spark, scratch, "seller_roster")


def test_update_where_and_case_lookup(spark):
    from starmart.functions.compare import case_lookup, update_where
    df = spark.createDataFrame([(i, "Silver") for i in range(1, 8)], "id int, status string")
    updated = update_where(df, F.col("id").between(1, 5), {"status": "Gold"})
    assert [r.status for r in updated.orderBy("id").collect()] == ["Gold"] * 5 + ["Silver"] * 2
    mapped = df.select(case_lookup("id", {1: 220000, 2: 230000}).alias("t")).collect()
    assert [r.t for r in mapped][:3] == [220000, 230000, None]


def test_load_table_fails_fast_on_bad_text(spark, scratch):
    from pyspark.sql import types as T

    from starmart.sources.tables import load_table
    path = f"{scratch}/bad.csv"
    # deliberately malformed rows, made up for the test
    with open(path, "w") as fh:
        fh.write("1,ok\nnot-a-number,bad\n")
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    with pytest.raises(Exception):
        load_table(spark, path, schema, "csv").collect()
