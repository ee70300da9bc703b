"""Checks find faults that the test plants, and member lists and stored tables
behave as worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import checks as K
from starmart.operators import cube as C
from starmart.plans import cube_refresh as CR
from starmart.plans import warehouse as W

JAN, FEB, MAR = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)
STAR = ("time_year int, time_quarter int, time_month int, time_day int, customer_state string, "
        "customer_name string, quantity int, total_price decimal(10,2), discount decimal(10,2)")


def test_missing_keys_are_counted_per_dimension(spark):
    facts = spark.createDataFrame([(1, 1), (1, 9), (None, 2), (1, 2)], "seller_key long, time_key long")
    sellers = spark.createDataFrame([(1,)], "seller_key long")
    days = spark.createDataFrame([(1,), (2,)], "time_key long")
    rows = K.missing_keys(facts, {"seller": ("seller_key", sellers), "time": ("time_key", days)}).collect()
    assert sorted(map(tuple, rows)) == [("seller", 4, 1), ("time", 4, 1)]


def test_faulty_intervals_are_counted(spark):
    versions = [(1, JAN, MAR), (1, FEB, None),   # overlap
                (2, MAR, FEB),                   # ends before it starts
                (3, JAN, None), (3, FEB, None),  # two open versions, which overlap too
                (4, JAN, FEB), (4, FEB, None)]   # as it should be
    dim = spark.createDataFrame(versions, "id long, validity_start_date timestamp_ntz, validity_end_date timestamp_ntz")
    assert tuple(K.interval_checks(dim, "id", "made-up").first()) == ("made-up", 7, 1, 2, 1)
    assert tuple(K.interval_checks(dim.limit(0), "id", "empty").first()) == ("empty", 0, 0, 0, 0)


def test_members_are_in_key_order(spark):
    rows = spark.createDataFrame([(10, "a"), (2, "Z"), (1, "a"), (3, None)], "key long, name string")
    members = C.attribute_members(rows, ["key", "name"]).collect()
    assert sorted((r.attribute, r.position, r.member_key) for r in members) == [
        ("key", 1, "1"), ("key", 2, "2"), ("key", 3, "3"), ("key", 4, "10"), ("name", 1, "Z"), ("name", 2, "a")]


def test_february_comes_before_october(spark):
    days = [(dt.date(2016, 10, 31),), (dt.date(2016, 2, 1),), (dt.date(2017, 2, 1),), (dt.date(2016, 2, 1),), (None,)]
    members = C.date_members(spark.createDataFrame(days, "day date"), "day").collect()
    months = sorted((r.position, r.time_year, r.time_month, r.caption) for r in members if r.level == "month")
    assert months == [(1, 2016, 2, "2"), (2, 2016, 10, "10"), (3, 2017, 2, "2")]
    assert sorted((r.position, r.caption) for r in members if r.level == "year") == [(1, "2016"), (2, "2017")]


def test_sale_keys_do_not_depend_on_the_size_of_ids(spark):
    facts = spark.createDataFrame(
        [(2**62, 1, 1, 2**40, 5, 1, None, None, None, 202001), (2**62, 1, 1, 7, 5, 1, None, None, None, 202001),
         (-3, 1, 1, 7, 5, 1, None, None, None, 999912)],
        "id_sale long, seller_key long, customer_key long, product_key long, time_key long, quantity int, "
        "unit_price decimal(10,2), total_price decimal(10,2), discount decimal(10,2), sale_period int")
    keys = {(r.sale_period, r.product_key): r.sale_key for r in W.with_sale_keys(facts).collect()}
    large = (202001 << 43) + (2**62 % 8191 << 30)
    assert keys == {(202001, 7): large + 1, (202001, 2**40): large + 2, (999912, 7): (999912 << 43) + (8188 << 30) + 1}


def _star(spark, rows):
    return spark.createDataFrame([(*r[:6], 1, None, None) for r in rows], STAR) \
        .withColumns({"total_price": F.lit(0).cast("decimal(10,2)"), "discount": F.lit(0).cast("decimal(10,2)")})


def test_summary_follows_reloaded_periods(spark, scratch):
    path = f"{scratch}/summary"
    kept = [(2019, 1, 1, 5, "SP", "Ana"), (2020, 1, 2, 1, "SP", "Ana")]
    left, entered = (2020, 1, 1, 1, "RJ", "Bia"), (2021, 1, 1, 1, "SP", "Caio")
    CR.store_summary(_star(spark, [*kept, left]), path)
    expected = sorted(map(str, CR.cube_aggregate(_star(spark, [*kept, entered])).select(*CR.CELL_COLUMNS).collect()))
    for run in ("first", "again"):
        cells = CR.refresh_summary(path, _star(spark, [entered]), [202001, 202101], f"{scratch}/{run}")
        assert sorted(map(str, cells.collect())) == expected


def test_differing_rows_name_the_side(spark):
    left, right = (spark.createDataFrame(rows, "a int") for rows in ([(1,), (1,), (None,)], [(1,), (2,), (None,)]))
    assert sorted(map(tuple, K.differing_rows(left, right).collect())) == [(1, 1), (2, -1)]
