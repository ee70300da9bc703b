"""Facts as they were known, worked out by hand for one corrected sale and one
that was recorded late."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.plans import known_facts as K
from starmart.plans import warehouse as W
from tests.helpers import rows_of, small_feeds


def day(month, day_, year=2016):
    return dt.datetime(year, month, day_)


@pytest.fixture(scope="module")
def facts(spark):
    start = day(1, 1)
    rows = {
        "customer_snapshots": [(1, "Ann", "SP", "F", "Gold", start)],
        "product_catalog": [(7, "Bell", Decimal(5), start)], "seller_roster": [(3, "Bo", start)],
        # Sale 1 moves from January to February in March and loses its customer in May. Sale 2 is recorded in April.
        "sale_headers": [(1, 3, 1, day(1, 20), Decimal(10), day(1, 21)), (1, 3, 1, day(1, 20), Decimal(10), day(1, 21)),
                         (1, 3, 1, day(2, 2), Decimal(10), day(3, 5)), (1, 3, None, day(2, 2), Decimal(10), day(5, 1)),
                         (2, 3, 1, day(1, 30), Decimal(20), day(4, 1))],
        "sale_details": [(7, 1, 2, Decimal(5), Decimal(10), Decimal(0)), (7, 2, 4, Decimal(5), Decimal(20), Decimal(0))]}
    feeds = small_feeds(spark, **rows)
    return K.known_facts(feeds, W.build_dimensions(feeds))


def test_what_a_report_said(spark, facts, scratch):
    K.store_known_facts(facts, scratch)
    at = {when: sorted((r.id_sale, r.sale_period) for r in K.facts_as_known(spark, scratch, when).collect())
          for when in (day(1, 20), day(1, 21), day(3, 4), day(3, 5), day(4, 1), day(5, 1), day(1, 1, 2030))}
    assert list(at.values()) == [[], [(1, 201601)], [(1, 201601)], [(1, 201602)], [(1, 201602), (2, 201601)],
                                 [(2, 201601)], [(2, 201601)]]


def test_years_that_ended_are_skipped(spark, facts, scratch):
    K.store_known_facts(facts, scratch)
    plan = K.facts_as_known(spark, scratch, day(1, 1, 2018))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(known_until_year" in plan and ">= 2018" in plan


def test_restatements(facts):
    assert sorted(rows_of(K.restatements(facts))) == [
        # January: 10 was reported; sale 1 has left since, sale 2 came late. February: nothing then, nothing now.
        (201601, Decimal(10), Decimal(20), Decimal(-10), Decimal(20))]
