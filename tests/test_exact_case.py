"""The whole pipeline on a small hand-checked case: three customer loads
and seven sales placed on version boundaries, in a deletion gap, before the
first version, on a leap day and in another year. Expected figures were
worked out by hand, not by running the code."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.plans import jobs

T0, T1, T2 = dt.datetime(1970, 1, 1), dt.datetime(2020, 2, 1), dt.datetime(2020, 3, 1)


@pytest.fixture(scope="module")
def feeds_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exact-case"))
    # made-up shop data for the test
    customers = [(1, "Ana", "SP", "F", "Silver", T0), (2, "Bia", "RJ", "F", "Silver", T0),
                 (3, "Caio", "SP", "M", "Gold", T0),
                 (1, "Ana", "SP", "F", "Gold", T1), (3, "Caio", "SP", "M", "Gold", T1),
                 (4, "Duda", "BA", "F", "Silver", T1),
                 (1, "Ana", "SP", "F", "Gold", T2), (2, "Bia", "RJ", "F", "Silver", T2),
                 (3, "Caio", "MG", "M", "Gold", T2), (4, "Duda", "BA", "F", "Silver", T2)]
    sales = [(1, 1, dt.datetime(2020, 1, 31, 23, 59, 59, 999999), "100.00"),
             (2, 1, dt.datetime(2020, 2, 1), "200.00"), (3, 2, dt.datetime(2020, 2, 15), "50.00"),
             (4, 2, dt.datetime(2020, 3, 1), "70.00"), (5, 4, dt.datetime(2020, 1, 10), "30.00"),
             (6, 3, dt.datetime(2020, 2, 29), "40.00"), (7, 3, dt.datetime(2021, 1, 5), "60.00")]
    tables = {
        "customer_snapshots": (customers, "id_customer bigint, customer_name string, "
                               "customer_state string, customer_gender string, "
                               "customer_status string, snapshot_ts timestamp_ntz"),
        "seller_roster": ([(1, "Seller One", T0)],
                          "id_seller bigint, seller_name string, snapshot_ts timestamp_ntz"),
        "product_catalog": ([(1, "Inner tube", Decimal("10.00"), T0)],
                            "id_product bigint, product_name string, "
                            "product_price decimal(10,2), snapshot_ts timestamp_ntz"),
        "sale_headers": ([(s, 1, c, d, Decimal(v), d) for s, c, d, v in sales],
                         "id_sale bigint, id_seller bigint, id_customer bigint, "
                         "sale_date timestamp_ntz, total decimal(10,2), recorded_at timestamp_ntz"),
        "sale_details": ([(1, s, 1, Decimal(v), Decimal(v), Decimal("0.00"))
                          for s, _, _, v in sales],
                         "id_product bigint, id_sale bigint, quantity int, "
                         "unit_price decimal(10,2), total_price decimal(10,2), "
                         "discount decimal(10,2)"),
        "monthly_targets": ([(m, Decimal("100.00")) for m in range(1, 13)],
                            "month int, target decimal(18,2)"),
        "state_codes": ([("SP", "Sao Paulo", "Brazil"), ("RJ", "Rio", "Brazil")],
                        "state_code string, state_name string, country string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_customer_keys_of_facts(spark, feeds_dir):
    rows = jobs.fact_version_audit(spark, feeds_dir).collect()
    assert sorted((r.id_sale, r.customer_key) for r in rows) == [(1, 1), (2, 4), (4, 6), (6, 3),
                                                                 (7, 7)]


def test_kpi_by_month_of_year(spark, feeds_dir):
    kpi = {r.month: r.total_revenue for r in jobs.kpi_build(spark, feeds_dir).collect()}
    assert kpi == {1: Decimal("160.00"), 2: Decimal("240.00"), 3: Decimal("70.00")}


def test_revenue_by_state_and_status_at_the_sale(spark, feeds_dir):
    by_state = {r.customer_state: r.revenue for r in jobs.revenue_by_state(spark, feeds_dir).collect()}
    assert by_state == {"SP": Decimal("340.00"), "RJ": Decimal("70.00"), "MG": Decimal("60.00")}
    by_status = {r.customer_status: r.revenue
                 for r in jobs.revenue_by_status(spark, feeds_dir).collect()}
    assert by_status == {"Gold": Decimal("300.00"), "Silver": Decimal("170.00")}


def test_lines_without_a_version_name_the_customer(spark, feeds_dir):
    rows = jobs.unmatched_sale_lines(spark, feeds_dir).collect()
    assert sorted((r.id_sale, r.missing) for r in rows) == [(3, "customer"), (5, "customer")]


def test_location_labels_match_codes_exactly(spark, feeds_dir):
    labels = {r.id_customer: r.location for r in jobs.location_map(spark, feeds_dir).collect()}
    assert labels == {1: "Sao Paulo, Brazil", 2: "Rio, Brazil", 3: None, 4: None}


def test_command_line_runs_a_job(spark, feeds_dir, tmp_path, capsys):
    from starmart.__main__ import main
    assert main(["--list"]) == 0
    assert "kpi_build" in capsys.readouterr().out
    out = str(tmp_path / "kpi")
    assert main(["kpi_build", feeds_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 3
