"""Each job against its reference SQL, on the small tables and on the odd
tables (NULLs, repeated rows, repeated keys)."""

import pytest

from starmart.plans import audits_sql as asql
from starmart.plans import history_sql as hsql
from starmart.plans import jobs
from starmart.plans import maintenance_sql as msql
from starmart.plans import reports_sql as rsql
from starmart.plans import sales_sql as ssql
from starmart.plans import validation_sql as vsql
from starmart.plans import warehouse_sql as wsql
from tests.helpers import assert_matches_sql

CASES = {
    "calendar_build": (jobs.calendar_build, wsql.CALENDAR_BUILD_SQL),
    "customer_dim_history": (jobs.customer_dim_history, wsql.CUSTOMER_DIM_HISTORY_SQL),
    "product_dim_history": (jobs.product_dim_history, wsql.PRODUCT_DIM_HISTORY_SQL),
    "seller_dim_history": (jobs.seller_dim_history, wsql.SELLER_DIM_HISTORY_SQL),
    "star_view": (jobs.star_view, wsql.STAR_VIEW_SQL),
    "kpi_build": (jobs.kpi_build, wsql.KPI_BUILD_SQL),
    "monthly_revenue": (jobs.monthly_revenue, rsql.MONTHLY_REVENUE_SQL),
    "kpi_by_year_month": (jobs.kpi_by_year_month, wsql.KPI_BY_YEAR_MONTH_SQL),
    "measure_quantity": (jobs.measure_quantity, rsql.MEASURE_QUANTITY_SQL),
    "measure_total_price": (jobs.measure_total_price, rsql.MEASURE_TOTAL_PRICE_SQL),
    "measure_discount": (jobs.measure_discount, rsql.MEASURE_DISCOUNT_SQL),
    "measure_fact_count": (jobs.measure_fact_count, rsql.MEASURE_FACT_COUNT_SQL),
    "cube_slice": (jobs.cube_slice, rsql.CUBE_SLICE_SQL),
    "time_rollup": (jobs.time_rollup, rsql.TIME_ROLLUP_SQL),
    "geographic_rollup": (jobs.geographic_rollup, rsql.GEOGRAPHIC_ROLLUP_SQL),
    "cube_aggregate": (jobs.cube_aggregate, rsql.CUBE_AGGREGATE_SQL),
    "drill_down": (jobs.drill_down, rsql.DRILL_DOWN_SQL),
    "cube_pivot": (jobs.cube_pivot, rsql.CUBE_PIVOT_SQL),
    "kpi_ordered": (jobs.kpi_ordered, rsql.KPI_ORDERED_SQL),
    "revenue_ranked_cells": (jobs.revenue_ranked_cells, rsql.REVENUE_RANKED_CELLS_SQL),
    "top_n_cells": (jobs.top_n_cells, rsql.TOP_N_CELLS_SQL),
    "discount_percent": (jobs.discount_percent, rsql.DISCOUNT_PERCENT_SQL),
    "location_map": (jobs.location_map, rsql.LOCATION_MAP_SQL),
    "revenue_by_state": (jobs.revenue_by_state, rsql.REVENUE_BY_STATE_SQL),
    "revenue_by_status": (jobs.revenue_by_status, rsql.REVENUE_BY_STATUS_SQL),
    "revenue_by_gender": (jobs.revenue_by_gender, rsql.REVENUE_BY_GENDER_SQL),
    "top_customers": (jobs.top_customers, rsql.TOP_CUSTOMERS_SQL),
    "top_sellers": (jobs.top_sellers, rsql.TOP_SELLERS_SQL),
    "worst_sellers": (jobs.worst_sellers, rsql.WORST_SELLERS_SQL),
    "best_products": (jobs.best_products, rsql.BEST_PRODUCTS_SQL),
    "least_sold_products": (jobs.least_sold_products, rsql.LEAST_SOLD_PRODUCTS_SQL),
    "seller_monthly_trend": (jobs.seller_monthly_trend, rsql.SELLER_MONTHLY_TREND_SQL),
    "product_discounts": (jobs.product_discounts, rsql.PRODUCT_DISCOUNTS_SQL),
    "sales_trend": (jobs.sales_trend, rsql.SALES_TREND_SQL),
    "kpi_attainment": (jobs.kpi_attainment, rsql.KPI_ATTAINMENT_SQL),
    "product_monthly_revenue": (jobs.product_monthly_revenue, rsql.PRODUCT_MONTHLY_REVENUE_SQL),
    "seller_by_customer_status": (jobs.seller_by_customer_status,
                                  rsql.SELLER_BY_CUSTOMER_STATUS_SQL),
    "geographic_distribution": (jobs.geographic_distribution, rsql.GEOGRAPHIC_DISTRIBUTION_SQL),
    "measure_target": (jobs.measure_target, rsql.MEASURE_TARGET_SQL),
    "measure_total_revenue": (jobs.measure_total_revenue, rsql.MEASURE_TOTAL_REVENUE_SQL),
    "customer_change_feed": (jobs.customer_change_feed, hsql.CUSTOMER_CHANGE_FEED_SQL),
    "customer_expired_versions": (jobs.customer_expired_versions,
                                  hsql.CUSTOMER_EXPIRED_VERSIONS_SQL),
    "customer_closed_changed": (jobs.customer_closed_changed, hsql.CUSTOMER_CLOSED_CHANGED_SQL),
    "customer_new_versions": (jobs.customer_new_versions, hsql.CUSTOMER_NEW_VERSIONS_SQL),
    "current_customer_versions": (jobs.current_customer_versions,
                                  hsql.CURRENT_CUSTOMER_VERSIONS_SQL),
    "customer_dim_load_step": (jobs.customer_dim_load_step, hsql.CUSTOMER_DIM_LOAD_STEP_SQL),
    "hierarchy_check": (jobs.hierarchy_check, hsql.HIERARCHY_CHECK_SQL),
    "version_overlap_check": (jobs.version_overlap_check, hsql.VERSION_OVERLAP_CHECK_SQL),
    "customer_history_audit": (jobs.customer_history_audit, asql.CUSTOMER_HISTORY_AUDIT_SQL),
    "fact_version_audit": (jobs.fact_version_audit, asql.FACT_VERSION_AUDIT_SQL),
    "monthly_version_audit": (jobs.monthly_version_audit, asql.MONTHLY_VERSION_AUDIT_SQL),
    "audit_trail": (jobs.audit_trail, asql.AUDIT_TRAIL_SQL),
    "current_sale_headers": (jobs.current_sale_headers, ssql.CURRENT_SALE_HEADERS_SQL),
    "surrogate_key_assignment": (jobs.surrogate_key_assignment,
                                 ssql.SURROGATE_KEY_ASSIGNMENT_SQL),
    "sale_lines_with_headers": (jobs.sale_lines_with_headers, wsql.SALE_LINES_WITH_HEADERS_SQL),
    "sale_time_keys": (jobs.sale_time_keys, ssql.SALE_TIME_KEYS_SQL),
    "customer_versions_at_sale": (jobs.customer_versions_at_sale,
                                  ssql.CUSTOMER_VERSIONS_AT_SALE_SQL),
    "unmatched_sale_lines": (jobs.unmatched_sale_lines, ssql.UNMATCHED_SALE_LINES_SQL),
    "header_line_reconciliation": (jobs.header_line_reconciliation,
                                   ssql.HEADER_LINE_RECONCILIATION_SQL),
    "sales_in_periods": (jobs.sales_in_periods, ssql.SALES_IN_PERIODS_SQL),
    "late_arrival_reload": (jobs.late_arrival_reload, ssql.LATE_ARRIVAL_RELOAD_SQL),
    "customer_row_quarantine": (jobs.customer_row_quarantine, vsql.CUSTOMER_ROW_QUARANTINE_SQL),
    "sale_line_quarantine": (jobs.sale_line_quarantine, vsql.SALE_LINE_QUARANTINE_SQL),
    "source_validation": (jobs.source_validation, vsql.SOURCE_VALIDATION_SQL),
    "load_operational_sources": (jobs.load_operational_sources,
                                 vsql.LOAD_OPERATIONAL_SOURCES_SQL),
    "required_field_nulls": (jobs.required_field_nulls, vsql.REQUIRED_FIELD_NULLS_SQL),
    "duplicate_source_keys": (jobs.duplicate_source_keys, vsql.DUPLICATE_SOURCE_KEYS_SQL),
    "orphan_foreign_keys": (jobs.orphan_foreign_keys, vsql.ORPHAN_FOREIGN_KEYS_SQL),
    "domain_violations": (jobs.domain_violations, vsql.DOMAIN_VIOLATIONS_SQL),
    "star_key_check": (jobs.star_key_check, vsql.STAR_KEY_CHECK_SQL),
    "fact_sales_build": (jobs.fact_sales_build, msql.FACT_SALES_BUILD_SQL),
    "fact_period_reload": (jobs.fact_period_reload, msql.FACT_PERIOD_RELOAD_SQL),
    "incremental_monthly_loads": (jobs.incremental_monthly_loads,
                                  msql.INCREMENTAL_MONTHLY_LOADS_SQL),
    "warehouse_incremental_refresh": (jobs.warehouse_incremental_refresh,
                                      msql.WAREHOUSE_INCREMENTAL_REFRESH_SQL),
    "warehouse_refresh": (jobs.warehouse_refresh, msql.WAREHOUSE_REFRESH_SQL),
    "cube_materialize": (jobs.cube_materialize, msql.CUBE_MATERIALIZE_SQL),
    "customer_attribute_members": (jobs.customer_attribute_members, hsql.CUSTOMER_ATTRIBUTE_MEMBERS_SQL),
    "time_members": (jobs.time_members, ssql.TIME_MEMBERS_SQL),
    "sale_line_accounting": (jobs.sale_line_accounting, ssql.SALE_LINE_ACCOUNTING_SQL),
    "customer_status_upgrade": (jobs.customer_status_upgrade, hsql.CUSTOMER_STATUS_UPGRADE_SQL),
    "cube_incremental_refresh": (jobs.cube_incremental_refresh, msql.CUBE_INCREMENTAL_REFRESH_SQL),
    "warehouse_reports_from_store": (jobs.warehouse_reports_from_store, msql.WAREHOUSE_REPORTS_FROM_STORE_SQL),
    "cube_distinct_counts": (jobs.cube_distinct_counts, msql.CUBE_DISTINCT_COUNTS_SQL),
    "fact_known_history": (jobs.fact_known_history, msql.FACT_KNOWN_HISTORY_SQL),
    "revenue_restatements": (jobs.revenue_restatements, msql.REVENUE_RESTATEMENTS_SQL),
    "streaming_two_feed_load": (jobs.streaming_two_feed_load, msql.STREAMING_FACT_LOAD_SQL),
    "products_bought_together": (jobs.products_bought_together, rsql.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "late_snapshot_repair": (jobs.late_snapshot_repair, hsql.LATE_SNAPSHOT_REPAIR_SQL),
    "customer_erasure": (jobs.customer_erasure, hsql.CUSTOMER_ERASURE_SQL),
    "streaming_fact_load": (jobs.streaming_fact_load, msql.STREAMING_FACT_LOAD_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(name, spark, small_dir, small_duck):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, small_dir), small_duck, sql, label=name)


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(name, spark, odd_dir, odd_duck):
    job, sql = CASES[name]
    assert_matches_sql(job(spark, odd_dir), odd_duck, sql, label=name)
