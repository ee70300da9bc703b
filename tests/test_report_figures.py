"""Reports and quarantines on a few made-up rows, with figures worked out by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.plans import reports as R
from starmart.plans import validation as V
from tests.helpers import rows_of, small_feeds

T0, T1 = dt.datetime(2020, 1, 1), dt.datetime(2020, 7, 1)
MONEY = "decimal(10,2)"


def _star(spark, rows, columns):
    return spark.createDataFrame(rows, columns).withColumns(
        {c: F.col(c).cast(MONEY) for c in ("total_price", "discount") if c in columns})


def test_ties_in_rankings_go_to_the_smaller_key(spark):
    star = _star(spark, [(7, 1, "10"), (7, 1, "20"), (3, 5, "30"), (9, 2, "29.99"), (4, 1, "30.01"), (8, 4, None)],
                 "id_seller long, quantity int, total_price string")
    names = [(7, T0, "Old"), (7, T1, "New"), (3, T0, "Three"), (4, T0, "Four"), (8, T0, "Eight")]
    dim = spark.createDataFrame(names, "id_seller long, validity_start_date timestamp_ntz, seller_name string")

    def places(by, ascending, n):
        return [r[:3] for r in sorted(rows_of(R.ranking(star, dim, "id_seller", "seller_name", by, ascending, n)))]

    assert places("revenue", False, 4) == [(1, 4, "Four"), (2, 3, "Three"), (3, 7, "New"), (4, 9, None)]
    assert places("quantity", False, 2) == [(1, 3, "Three"), (2, 8, "Eight")]
    assert places("quantity", True, 3) == [(1, 4, "Four"), (2, 7, "New"), (3, 9, None)]


def test_january_follows_december_in_the_trend(spark):
    star = _star(spark, [(1, 2016, 12, "10"), (1, 2016, 12, "5"), (1, 2017, 1, "12"), (1, 2017, 3, "1"),
                         (2, 2017, 1, "8"), (2, 2018, 1, "9")],
                 "id_seller long, time_year int, time_month int, total_price string")
    trend = {(r.id_seller, r.time_year, r.time_month): (r.revenue, r.previous_revenue, r.change)
             for r in R.seller_monthly_trend(star).collect()}
    assert trend == {(1, 2016, 12): (15, None, None), (1, 2017, 1): (12, 15, -3), (1, 2017, 3): (1, None, None),
                     (2, 2017, 1): (8, None, None), (2, 2018, 1): (9, None, None)}


def test_discounts_of_products_without_value_have_no_rate(spark):
    star = _star(spark, [(1, 1, "80", "10"), (2, 1, "20", "15"), (3, 2, "0", "5"), (4, 3, "10", "1"), (5, 3, "-10", "1")],
                 "id_sale long, id_product long, total_price string, discount string")
    rates = {r.id_product: (r.discount, r.discount_rate) for r in R.product_discounts(star).collect()}
    assert rates == {1: (25, 0.25), 2: (5, None), 3: (2, None)}
    facts = R.discount_percent(star.withColumnRenamed("id_product", "product_key"))
    assert {r.id_sale: r.discount_percent for r in facts.collect()} == {1: 12.5, 2: 75.0, 3: None, 4: 10.0, 5: -10.0}


def test_pivot_has_only_the_years_asked_for(spark):
    star = _star(spark, [("Gold", 2015, "1"), ("Gold", 2015, "2"), ("Gold", 2017, "4"), ("Silver", 2019, "8"),
                         (None, 2016, "16")], "customer_status string, time_year int, total_price string")
    assert sorted(rows_of(R.status_year_pivot(star)), key=str) == [
        ("Gold", Decimal("3.00"), None, Decimal("4.00"), None), ("Silver", None, None, None, None),
        (None, None, Decimal("16.00"), None, None)]


def test_quarantines_name_the_first_rule(spark):
    customer = ("SP", "F", "Gold")
    feeds = small_feeds(
        spark,
        customer_snapshots=[
            (1, "Ana", *customer, T0), (1, "Ana", *customer, T0),    # a repeat is no fault
            (2, None, *customer, T0), (2, "B" * 51, *customer, T0),  # in conflict too, but that rule comes last
            (3, "Caio", *customer, T0), (3, "Caio ", *customer, T0),
            (3, "Caio", *customer, T1),                              # another load
            (4, "é" * 50, *customer, T0)],
        product_catalog=[(1, "Tube", Decimal(5), T0)],
        sale_headers=[(1, 1, 1, T0, Decimal(5), T0)],
        sale_details=[(1, 1, 1, Decimal(5), Decimal(5), Decimal(0)), (1, 9, 1, Decimal(5), Decimal(5), None),
                      (1, 8, 1, Decimal(5), Decimal(5), Decimal(0)), (1, 8, 1, Decimal(5), Decimal(5), Decimal(0)),
                      (2, 1, 1, Decimal(5), Decimal(5), Decimal(0)), (2, 1, 2, Decimal(5), Decimal(5), Decimal(0))])
    customers = [(r.id_customer, r.copies, r.rule) for r in V.customer_quarantine(feeds.customers).collect()]
    assert sorted(customers) == [(2, 1, "null_required"), (2, 1, "too_long"),
                                 (3, 1, "conflicting_duplicate"), (3, 1, "conflicting_duplicate")]
    lines = [(r.id_product, r.id_sale, r.copies, r.rule) for r in V.line_quarantine(feeds).collect()]
    assert sorted(lines) == [(1, 8, 2, "orphan_sale"), (1, 9, 1, "null_required"),
                             (2, 1, 1, "orphan_product"), (2, 1, 1, "orphan_product")]
    counted = {(r.table_name, r.rule): r.violations for r in V.rule_violations(V.rejected_rows(V.classify_feeds(feeds))).collect()}
    assert counted == {
        ("customer_snapshots", "null_required"): 1, ("customer_snapshots", "too_long"): 1,
        ("customer_snapshots", "conflicting_duplicate"): 4, ("sale_details", "null_required"): 1,
        ("sale_details", "orphan_sale"): 2, ("sale_details", "orphan_product"): 2,
        ("sale_details", "duplicate_key"): 2, ("sale_headers", "orphan_seller"): 1}
