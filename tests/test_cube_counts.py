"""Distinct customers and sales of cube cells."""

from starmart.plans import cube_counts as CC

SCHEMA = ("time_year int, time_quarter int, time_month int, time_day int, customer_state string, customer_name string, "
          "id_customer long, id_sale long")


def test_a_task_holds_the_sets_of_one_geography_level(spark, tmp_path):
    path = str(tmp_path / "buyers")
    star = spark.createDataFrame([(2017, 1, 1, 3, "SP", "Ana", 1, 10), (2017, 1, 1, 3, "SP", "Ana", 1, 10),
                                  (2017, 1, 2, 3, "SP", "Ana", 1, 11), (2017, 1, 2, 3, None, None, 2, 12)], SCHEMA)
    CC.store_buyers(star, path)
    counts = CC.distinct_counts(spark, path)
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("Expand [") == 3
    found = {(r.grouping_id, r.time_month, r.customer_state): (r.customers, r.sales) for r in counts.collect()}
    assert found[0b111111, None, None] == (2, 3)
    assert found[0b111101, None, "SP"] == (1, 2)
    assert found[0b111101, None, None] == (1, 1)
    assert found[0b000111, 2, None] == (2, 2)
