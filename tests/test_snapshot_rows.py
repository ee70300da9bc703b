"""Source rows are moved once to find those that the warehouse can take."""

from starmart.plans import quality as Q
from starmart.sources.feeds import read_sales_feeds


def test_rows_are_dealt_out_once(spark, small_dir):
    rows = Q.classify_snapshot_rows(read_sales_feeds(spark, small_dir).customers, Q.CUSTOMER_RULES)
    assert rows._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_sale_lines_are_sorted_instead_of_held_in_memory(spark, small_dir):
    details = read_sales_feeds(spark, small_dir).details
    plan = Q.distinct_lines(details)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_copies_and_variants_of_sale_lines(spark):
    schema = "id_product long, id_sale long, quantity int, discount int"
    lines = spark.createDataFrame([(1, 7, 2, None)] * 3 + [(1, 7, 2, 0), (2, 7, 2, 0), (2, 7, 2, 0), (1, 8, 5, None)], schema)
    found = sorted(tuple(r) for r in Q.distinct_lines(lines).na.fill(-1, ["discount"]).collect())
    assert found == [(1, 7, 2, -1, 3, 2), (1, 7, 2, 0, 1, 2), (1, 8, 5, -1, 1, 1), (2, 7, 2, 0, 2, 1)]
