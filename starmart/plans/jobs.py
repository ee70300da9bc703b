"""Job entry points: each takes a session and the folder holding the feeds
(one parquet file per table) and returns the job's result as a DataFrame.

Jobs that store tables write them under a fresh folder inside the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster is shared
storage, and return what they stored, read back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import ntz
from starmart.operators import checks as K
from starmart.operators import cube as C
from starmart.plans import audits as A
from starmart.plans import cube_counts as CC
from starmart.plans import cube_grains as CG
from starmart.plans import cube_refresh as CR
from starmart.plans import erasure as E
from starmart.plans import history as H
from starmart.plans import known_facts as KF
from starmart.plans import late_snapshot as LS
from starmart.plans import load_history as LH
from starmart.plans import maintenance as M
from starmart.plans import quality as Q
from starmart.plans import reports as R
from starmart.plans import sales as S
from starmart.plans import validation as V
from starmart.plans import warehouse as W
from starmart.session import ensure_checkpoint_dir, job_folder
from starmart.sources.feeds import read_sales_feeds
from starmart.sources.tables import copies_emptied, partition_filter, replace_table


def _feeds(spark: SparkSession, source_dir: str):
    return read_sales_feeds(spark, source_dir)


def calendar_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension: one row per day from 1970 to 2030 with the number
    of current sales dated that day, stored and read back."""
    current = Q.current_headers(_feeds(spark, source_dir).headers)
    return replace_table(W.count_sales_by_day(W.build_calendar(spark), current),
                         f"{job_folder(spark, 'calendar_build')}/dim_time")


def customer_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All customer snapshots replayed into a type-2 customer dimension,
    stored as the dimension table and read back."""
    folder = job_folder(spark, "customer_dim_history")
    return replace_table(W.customer_dimension(_feeds(spark, source_dir).customers),
                         f"{folder}/dim_customer")


def product_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All catalog snapshots replayed into a type-2 product dimension,
    stored and read back."""
    folder = job_folder(spark, "product_dim_history")
    return replace_table(W.product_dimension(_feeds(spark, source_dir).products),
                         f"{folder}/dim_product")


def seller_dim_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All roster snapshots replayed into a type-2 seller dimension, stored
    and read back."""
    folder = job_folder(spark, "seller_dim_history")
    return replace_table(W.seller_dimension(_feeds(spark, source_dir).sellers),
                         f"{folder}/dim_seller")


def star_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact with the attributes of the versions valid at the sale."""
    return W.star_rows(_feeds(spark, source_dir))


def kpi_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per month of the year beside the month's target,
    replacing the stored kpi table; returns the stored rows."""
    feeds = _feeds(spark, source_dir)
    folder = job_folder(spark, "kpi_build")
    return replace_table(W.build_kpi(W.star_rows(feeds), feeds.targets), f"{folder}/kpi")


# ---- report, cube and KPI datasets --------------------------------------------------

def _star(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.star_rows(_feeds(spark, source_dir))


def _kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    feeds = _feeds(spark, source_dir)
    return W.build_kpi(W.star_rows(feeds), feeds.targets)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue per month of the year, all years together."""
    return W.monthly_revenue(_star(spark, source_dir))


def kpi_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar year and month beside that month's target."""
    feeds = _feeds(spark, source_dir)
    return W.build_kpi(W.star_rows(feeds), feeds.targets, by_year=True) \
        .select("time_year", "time_month", "total_revenue", "target")


def measure_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube measure Quantity: units sold per calendar year."""
    return R.measure_quantity(_star(spark, source_dir))


def measure_total_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube measure Total Price: gross revenue per customer status at the sale."""
    return R.measure_total_price(_star(spark, source_dir))


def measure_discount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube measure Discount: discount amount per year and quarter."""
    return R.measure_discount(_star(spark, source_dir))


def measure_fact_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube fact count: fact lines per product-name member."""
    return R.measure_fact_count(_star(spark, source_dir))


def cube_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures by state and year for facts sold under Gold status."""
    return R.gold_state_year_slice(_star(spark, source_dir))


def time_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four measures at all, year, quarter, month and day levels."""
    return R.time_rollup(_star(spark, source_dir))


def geographic_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four measures at all, state and (state, customer name) levels."""
    return R.geographic_rollup(_star(spark, source_dir))


def cube_aggregate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four measures for every time level crossed with every geography level."""
    return R.cube_aggregate(_star(spark, source_dir))


def drill_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months of the second quarter of 2017."""
    return R.quarter_drill_down(_star(spark, source_dir), 2017, 2)


def cube_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by customer status and year, 2015 to 2018 across."""
    return R.status_year_pivot(_star(spark, source_dir))


def kpi_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """The KPI rows in month order with an explicit position."""
    return R.kpi_ordered(_kpi(spark, source_dir))


def revenue_ranked_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """All geographic rollup cells ranked by revenue, ignoring level."""
    return R.revenue_ranked_cells(_star(spark, source_dir))


def top_n_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten calendar months with the highest gross revenue."""
    return R.top_month_cells(_star(spark, source_dir), 10)


def discount_percent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each fact with its discount as a percentage of the gross line value."""
    feeds = _feeds(spark, source_dir)
    return R.discount_percent(W.fact_rows(feeds, W.build_dimensions(feeds)))


def location_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """A place label for each current customer's state, for map visuals."""
    feeds = _feeds(spark, source_dir)
    current = W.customer_dimension(feeds.customers).where("validity_end_date IS NULL")
    return R.location_map(current, feeds.states)


def revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue and fact count per customer state at the sale."""
    return R.revenue_by(_star(spark, source_dir), "customer_state")


def revenue_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue and fact count per customer status at the sale."""
    return R.revenue_by(_star(spark, source_dir), "customer_status")


def revenue_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross revenue and fact count per customer gender at the sale."""
    return R.revenue_by(_star(spark, source_dir), "customer_gender")


def _ranking(spark, source_dir, entity: str, by: str, ascending: bool) -> DataFrame:
    feeds = _feeds(spark, source_dir)
    dims = W.build_dimensions(feeds)
    star = W.star_rows(feeds, dims)
    dim, key, name = {"customer": (dims.customer, "id_customer", "customer_name"),
                      "seller": (dims.seller, "id_seller", "seller_name"),
                      "product": (dims.product, "id_product", "product_name")}[entity]
    return R.ranking(star, dim, key, name, by, ascending, 5)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five customers with the most gross revenue."""
    return _ranking(spark, source_dir, "customer", "revenue", False)


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five sellers with the most gross revenue."""
    return _ranking(spark, source_dir, "seller", "revenue", False)


def worst_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five sellers with the least gross revenue."""
    return _ranking(spark, source_dir, "seller", "revenue", True)


def best_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the most units sold."""
    return _ranking(spark, source_dir, "product", "quantity", False)


def least_sold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products with the fewest units sold, among those that sold."""
    return _ranking(spark, source_dir, "product", "quantity", True) \
        .select("position", "id_product", "name", "quantity", "revenue")


def seller_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue per seller beside its previous calendar month."""
    return R.seller_monthly_trend(_star(spark, source_dir))


def product_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Discount amount and rate (a ratio of sums) per product."""
    return R.product_discounts(_star(spark, source_dir))


def sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Value, units, discount and distinct sales per calendar month."""
    return R.sales_trend(_star(spark, source_dir))


def kpi_attainment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue against target per month: gap, ratio and whether it was met."""
    return R.kpi_attainment(_kpi(spark, source_dir))


def product_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product name and calendar month."""
    return R.product_monthly_revenue(_star(spark, source_dir))


def seller_by_customer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per seller and customer status at the sale."""
    return R.seller_by_customer_status(_star(spark, source_dir))


def geographic_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct customers per state and customer name."""
    return R.geographic_distribution(_star(spark, source_dir))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold in the same sale, and how much more often than by chance."""
    return R.bought_together(_star(spark, source_dir))


def measure_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of KPI targets for June, July and August."""
    return R.kpi_measure(_kpi(spark, source_dir), "target", [6, 7, 8])


def measure_total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of KPI revenue for June, July and August."""
    return R.kpi_measure(_kpi(spark, source_dir), "total_revenue", [6, 7, 8])


# ---- dimension history ------------------------------------------------------------------

CUSTOMER_AUDIT_RANGE = (1, 5)
LOAD_STEP_BASE = dt.datetime(2017, 1, 1)
LOAD_STEP_APPLIED = dt.datetime(2017, 7, 1)


def _customer_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return W.customer_dimension(_feeds(spark, source_dir).customers)


def customer_change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer load, the INSERT/UPDATE action rows of the merge."""
    return H.change_feed(_customer_dim(spark, source_dir))


def customer_expired_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions closed because the key left the snapshots."""
    return H.expired_versions(_customer_dim(spark, source_dir))


def customer_closed_changed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer versions closed by a change, with the changed columns."""
    return H.closed_changed(_customer_dim(spark, source_dir))


def customer_new_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer version with why it was opened."""
    return H.new_versions(_customer_dim(spark, source_dir))


def current_customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open customer versions after the last load."""
    return H.current_customers(_customer_dim(spark, source_dir))


def customer_dim_load_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the 2017-07-01 customer snapshot to the dimension as it stood
    after the 2017-01-01 load; the result goes to a new location."""
    customers = _feeds(spark, source_dir).customers
    folder = job_folder(spark, "customer_dim_load_step")
    before = replace_table(H.history_until(customers, LOAD_STEP_BASE), f"{folder}/dim_customer/v1")
    after = H.apply_snapshot(before, customers, LOAD_STEP_APPLIED)
    return replace_table(after, f"{folder}/dim_customer/v2")


#: Customers 1 to 5 rise to Gold, and a month later customer 3 to Platinum.
STATUS_CHANGES = (H.StatusChange(30, 1, 5, "Gold"), H.StatusChange(60, 3, 3, "Platinum"))


def customer_status_upgrade(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change customers' status in the source between loads and build the facts
    on the resulting dimension: earlier sales keep the earlier status. All
    versions of customers 1 to 5 are stored for audit."""
    feeds = _feeds(spark, source_dir)
    folder = job_folder(spark, "customer_status_upgrade")
    customers = H.load_status_changes(feeds.customers, STATUS_CHANGES, folder)
    replace_table(A.customer_history(customers, *CUSTOMER_AUDIT_RANGE), f"{folder}/audit")
    dims = W.Dimensions(customer=customers, product=W.product_dimension(feeds.products),
                        seller=W.seller_dimension(feeds.sellers))
    return W.fact_rows(feeds, dims, attributes=True).select(
        "id_sale", "product_key", "customer_key", "id_customer", "customer_status", "sale_period", "total_price")


def customer_attribute_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct members of every customer attribute, in key order."""
    return C.attribute_members(_customer_dim(spark, source_dir), ["customer_key", *W.CUSTOMER_DIM.tracked])


def time_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years, quarters, months and days with sales, in calendar order."""
    current = Q.current_headers(_feeds(spark, source_dir).headers)
    return C.date_members(current.select(F.to_date("sale_date").alias("sale_day")), "sale_day")


def customer_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of customers 1 to 5."""
    return A.customer_history(_customer_dim(spark, source_dir), *CUSTOMER_AUDIT_RANGE)


def fact_version_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts of customers 1 to 5 beside the version each points to."""
    feeds = _feeds(spark, source_dir)
    return A.fact_versions(feeds, W.build_dimensions(feeds), *CUSTOMER_AUDIT_RANGE) \
        .select(*A.AUDIT_COLUMNS)


def monthly_version_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit of customers 1-5 restricted to March of any year."""
    feeds = _feeds(spark, source_dir)
    return A.audit_trail(feeds, W.build_dimensions(feeds), *CUSTOMER_AUDIT_RANGE, month=3)


def audit_trail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts of customers 1 to 5 with their version and calendar date."""
    feeds = _feeds(spark, source_dir)
    return A.audit_trail(feeds, W.build_dimensions(feeds), *CUSTOMER_AUDIT_RANGE)


# ---- sales ---------------------------------------------------------------------------------

FIRST_QUARTER_2016 = (201601, 201602, 201603)
PREVIOUS_CUTOFF = dt.datetime(2018, 1, 1)
NEW_CUTOFF = dt.datetime(2018, 7, 1)
MISSED_SNAPSHOT = dt.datetime(2016, 7, 1)
RELOAD_PERIODS = (201601, 201602, 201603, 201604, 201605, 201606)


def current_sale_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the current sales as of 2018-01-01, then merge the versions
    recorded since into that table."""
    headers = _feeds(spark, source_dir).headers
    folder = job_folder(spark, "current_sale_headers")
    recorded_before = F.col("recorded_at") < ntz(PREVIOUS_CUTOFF)
    stored = replace_table(S.merge_current(None, headers.where(recorded_before)), f"{folder}/sales/v1")
    return replace_table(S.merge_current(stored, headers.where(~recorded_before)), f"{folder}/sales/v2")


def surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """A dense sequence number per sale in entry order."""
    return S.sale_sequence(_feeds(spark, source_dir).headers)


def sale_lines_with_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable lines beside their usable current header."""
    return W.sale_lines_with_headers(_feeds(spark, source_dir)).select(
        "id_sale", "id_product", "id_seller", "id_customer", "sale_date", "quantity",
        "unit_price", "total_price", "discount")


def sale_time_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar key and period of each current sale."""
    return S.sale_time_keys(Q.current_headers(_feeds(spark, source_dir).headers))


def customer_versions_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer version valid at each sale, or NULL."""
    feeds = _feeds(spark, source_dir)
    return S.customer_versions_at_sale(Q.current_headers(feeds.headers),
                                       W.customer_dimension(feeds.customers))


def unmatched_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable lines that give no fact, with the dimension that had no version."""
    feeds = _feeds(spark, source_dir)
    return S.unmatched_lines(W.sale_lines_with_headers(feeds), W.build_dimensions(feeds))


def sale_line_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and value of the sale lines by what became of them."""
    feeds = _feeds(spark, source_dir)
    return S.line_outcomes(feeds, W.build_dimensions(feeds))


def header_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales whose header total differs from their lines."""
    feeds = _feeds(spark, source_dir)
    return S.header_line_reconciliation(feeds.headers, feeds.details)


def sales_in_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales of January to March 2016."""
    return S.sales_in_periods(Q.current_headers(_feeds(spark, source_dir).headers),
                              FIRST_QUARTER_2016)


def late_arrival_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods before 2018-01-01 that received versions recorded in the
    first half of 2018; those periods of a fact table stored as of
    2018-01-01 are reloaded."""
    layout = M.WarehouseLayout(job_folder(spark, "late_arrival_reload"))
    return M.reload_late_periods(_feeds(spark, source_dir), layout, PREVIOUS_CUTOFF, NEW_CUTOFF)


# ---- checks and quarantine -----------------------------------------------------------------

def customer_row_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected customer snapshot rows, written to a quarantine table."""
    folder = job_folder(spark, "customer_row_quarantine")
    return replace_table(V.customer_quarantine(_feeds(spark, source_dir).customers),
                         f"{folder}/quarantine/customer_snapshots")


def sale_line_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected sale lines, written to a quarantine table."""
    folder = job_folder(spark, "sale_line_quarantine")
    return replace_table(V.line_quarantine(_feeds(spark, source_dir)),
                         f"{folder}/quarantine/sale_details")


def source_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per feed and rule; violating rows go to quarantine."""
    feeds = _feeds(spark, source_dir)
    folder = job_folder(spark, "source_validation")
    rejected = V.rejected_rows(V.classify_feeds(feeds))
    return V.rule_violations({t: replace_table(rows, f"{folder}/quarantine/{t}") for t, rows in rejected.items()})


def load_operational_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed operational tables and quarantine, with row counts."""
    feeds = _feeds(spark, source_dir)
    return V.load_operational(feeds, job_folder(spark, "load_operational_sources"))


def required_field_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts for every column of the five operational feeds."""
    return V.required_field_nulls(_feeds(spark, source_dir))


def duplicate_source_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and conflicting primary keys per operational feed."""
    return V.duplicate_source_keys(_feeds(spark, source_dir))


def orphan_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and keys of the four feed relationships."""
    return V.orphan_foreign_keys(_feeds(spark, source_dir))


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values longer than the declared text widths."""
    return V.domain_violations(_feeds(spark, source_dir))


def star_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts whose dimension or calendar key has no row."""
    feeds = _feeds(spark, source_dir)
    dims = W.build_dimensions(feeds)
    return V.star_key_check(W.fact_rows(feeds, dims), dims, W.build_calendar(spark))


def hierarchy_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer names that map to more than one state across versions."""
    return K.hierarchy_conflicts(_customer_dim(spark, source_dir), "customer_name",
                                 "customer_state")


def version_overlap_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inverted, overlapping and multiply-open versions per dimension."""
    dims = W.build_dimensions(_feeds(spark, source_dir))
    return V.version_overlap_check(dims, {"customer": W.CUSTOMER_DIM, "product": W.PRODUCT_DIM,
                                          "seller": W.SELLER_DIM})


# ---- stored tables and maintenance ---------------------------------------------------------

def fact_sales_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, written partitioned by period and read back."""
    feeds = _feeds(spark, source_dir)
    layout = M.WarehouseLayout(job_folder(spark, "fact_sales_build"))
    return M.store_facts(W.fact_sales(feeds), layout.facts)


def fact_period_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the full fact table, then reload January to June 2016."""
    feeds = _feeds(spark, source_dir)
    dims = W.build_dimensions(feeds)
    layout = M.WarehouseLayout(job_folder(spark, "fact_period_reload"))
    M.store_facts(W.fact_sales(feeds, dims), layout.facts)
    return M.reload_periods(feeds, dims, layout, RELOAD_PERIODS)


def incremental_monthly_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact table month by month, one partition write per month."""
    feeds = _feeds(spark, source_dir)
    layout = M.WarehouseLayout(job_folder(spark, "incremental_monthly_loads"))
    return M.load_month_by_month(feeds, W.build_dimensions(feeds), layout)


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """From the 2018-01-01 state to 2018-07-01 with only the new rows."""
    feeds = _feeds(spark, source_dir)
    layout = M.WarehouseLayout(job_folder(spark, "warehouse_incremental_refresh"))
    return M.incremental_refresh(feeds, layout, PREVIOUS_CUTOFF, NEW_CUTOFF)


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole warehouse load, reporting stored row counts per table."""
    feeds = _feeds(spark, source_dir)
    return M.refresh_warehouse(feeds, M.WarehouseLayout(job_folder(spark, "warehouse_refresh")))


def warehouse_reports_from_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, publish where it is, and compute the report totals
    from its stored tables, checked against a fresh build."""
    feeds = _feeds(spark, source_dir)
    registry = f"{ensure_checkpoint_dir(spark).rstrip('/')}/starmart/warehouses"
    layout = M.WarehouseLayout(job_folder(spark, "warehouse"))
    dims = M.store_dimensions(W.build_dimensions(feeds), layout, "current")
    M.store_facts(W.fact_sales(feeds, dims), layout.facts)
    M.publish_warehouse(spark, registry, source_dir, layout)
    return M.checked_reports(spark, feeds, M.latest_warehouse(spark, registry, source_dir))


def cube_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cube summary as of 2018-01-01, refresh the warehouse to
    2018-07-01 and update the summary from the periods that changed."""
    feeds = _feeds(spark, source_dir)
    layout = M.WarehouseLayout(job_folder(spark, "cube_incremental_refresh"))
    summary = layout.table("cube_summary")
    dims = M.load_as_of(feeds, layout, PREVIOUS_CUTOFF)
    CR.store_summary(W.star_join(M.read_facts(spark, layout.facts), dims), summary)
    dims, periods = M.refresh_to(feeds, layout, dims, PREVIOUS_CUTOFF, NEW_CUTOFF)
    reloaded = M.read_facts(spark, layout.facts).where(partition_filter("sale_period", periods))
    return CR.refresh_summary(summary, W.star_join(reloaded, dims), periods, layout.staging("cube"))


def cube_materialize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cube cells stored partitioned by grain and read back."""
    folder = job_folder(spark, "cube_materialize")
    return M.materialize_cube(_star(spark, source_dir), f"{folder}/cube_cells")


def warehouse_load_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse load by load and return the log: what each load changed
    in each table, and when it ran."""
    layout = M.WarehouseLayout(job_folder(spark, "warehouse_load_history"))
    LH.load_all(_feeds(spark, source_dir), layout)
    return spark.read.parquet(layout.table("load_log"))


def late_snapshot_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse without the customer snapshot of July 2016, then repair it
    with that snapshot and list the versions with what changed in them."""
    feeds = _feeds(spark, source_dir)
    layout = M.WarehouseLayout(job_folder(spark, "late_snapshot_repair"))
    missing = replace(feeds, customers=feeds.customers.where(F.col("snapshot_ts") != ntz(MISSED_SNAPSHOT)))
    old = M.store_dimensions(W.build_dimensions(missing), layout, "current")
    M.store_facts(W.fact_sales(missing, old), layout.facts)
    dims, _ = LS.load_late_snapshot(feeds, old, layout, MISSED_SNAPSHOT)
    return LS.repaired_versions(old.customer, dims.customer, M.read_facts(spark, layout.facts))


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, then erase the names of customers who are gone from the
    source in all its tables. Returns the stored customer history."""
    feeds = _feeds(spark, source_dir)
    layout = M.WarehouseLayout(job_folder(spark, "customer_erasure"))
    with copies_emptied(spark):
        dims = M.store_dimensions(W.build_dimensions(feeds), layout, "current")
        facts = M.store_facts(W.fact_sales(feeds, dims), layout.facts)
        CR.store_summary(W.star_join(facts, dims), layout.table("cube_summary"))
        E.store_customers(feeds.customers, layout)
    return E.erase_gone_customers(feeds.customers, layout)


def cube_grain_selection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the six grains of the cube that save the most reading, and list for
    every grain which of them answers it."""
    return CG.store_best_grains(_star(spark, source_dir), job_folder(spark, "cube_grain_selection"))


def cube_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers and sales of every cube cell, from stored finest cells."""
    path = f"{job_folder(spark, 'cube_distinct_counts')}/buyers"
    CC.store_buyers(_star(spark, source_dir), path)
    return CC.distinct_counts(spark, path)


def fact_known_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact that was ever known, with the time during which it was, stored
    so that a report can be repeated as of any date."""
    feeds = _feeds(spark, source_dir)
    facts = KF.known_facts(feeds, W.build_dimensions(feeds))
    return KF.store_known_facts(facts, f"{job_folder(spark, 'fact_known_history')}/known_facts")


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each month when it closed, and how late and corrected sales changed it."""
    feeds = _feeds(spark, source_dir)
    return KF.restatements(KF.known_facts(feeds, W.build_dimensions(feeds)))


def streaming_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the header feed into the fact table and return the facts."""
    from starmart.streaming.fact_stream import run_fact_stream
    feeds = _feeds(spark, source_dir)
    folder = job_folder(spark, "streaming_fact_load")
    layout = M.WarehouseLayout(folder)
    return run_fact_stream(feeds, W.build_dimensions(feeds), layout,
                           f"{source_dir}/sale_headers.parquet*", f"{folder}/_checkpoint")


def streaming_two_feed_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream sale headers and sale lines into the fact table and return the facts."""
    from starmart.streaming.two_feeds import run_two_feed_stream
    feeds = _feeds(spark, source_dir)
    folder = job_folder(spark, "streaming_two_feed_load")
    return run_two_feed_stream(feeds, W.build_dimensions(feeds), M.WarehouseLayout(folder),
                               f"{source_dir}/sale_headers.parquet*", f"{source_dir}/sale_details.parquet*",
                               f"{folder}/_checkpoint")
