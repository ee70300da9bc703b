"""The grains stored for the cube, and distinct counts from stored cells."""

import itertools
from decimal import Decimal

import pytest
from starmart.plans import cube_counts
from starmart.sources.tables import materialize

STAR = ("time_year int, time_quarter int, time_month int, time_day int, customer_state string, customer_name string, "
        "product_name string, seller_name string, id_customer long, id_sale long, quantity int, "
        "total_price decimal(10,2), discount decimal(10,2)")


@pytest.fixture(scope="module")
def star(spark):
    rows = [(2016 + i % 2, 1 + i % 12 // 3, 1 + i % 12, 1 + i % 5, "AB"[i % 2], "abc"[i % 3], "xyz"[i % 3], "pq"[i % 4 // 2],
             i % 7, i // 2, 1, Decimal(10), Decimal(1)) for i in range(200)]
    return materialize(spark.createDataFrame(rows, STAR), "test-star")


def test_distinct_counts_by_hand(spark, scratch):
    """Customer 1 buys in two months, and 2 is a namesake in the same state."""
    rows = [(2016, 1, m, 1, "A", "ann", "x", "p", c, s, 1, Decimal(10), Decimal(1)) for m, c, s in ((1, 1, 1), (1, 1, 1), (2, 1, 2), (2, 2, 3))]
    cube_counts.store_buyers(spark.createDataFrame(rows, STAR), scratch)
    found = {tuple(r)[:7]: tuple(r)[7:] for r in cube_counts.distinct_counts(spark, scratch).collect()}
    assert found[(2016, 1, 1, 1, "A", "ann", 0)] == (1, 1)
    assert found[(2016, 1, 2, None, "A", "ann", 0b000100)] == (2, 2)
    assert found[(None, None, None, None, None, None, 0b111111)] == (2, 3)
    assert len(found) == 3 * (2 * 2 + 3)
