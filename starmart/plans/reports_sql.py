"""Reference SQL (DuckDB dialect) for the report, cube and KPI datasets,
built on the warehouse CTEs."""

from __future__ import annotations

from starmart.plans.warehouse_sql import WAREHOUSE_CTES

_M4 = """CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price,
       CAST(sum(discount) AS DECIMAL(38,2)) AS discount,
       CAST(count(*) AS BIGINT) AS fact_count"""

MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + "SELECT month, total_revenue FROM kpi"

MEASURE_QUANTITY_SQL = WAREHOUSE_CTES + """
SELECT time_year, CAST(sum(quantity) AS BIGINT) AS quantity FROM star GROUP BY time_year"""

MEASURE_TOTAL_PRICE_SQL = WAREHOUSE_CTES + """
SELECT customer_status, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
FROM star GROUP BY customer_status"""

MEASURE_DISCOUNT_SQL = WAREHOUSE_CTES + """
SELECT time_year, time_quarter, CAST(sum(discount) AS DECIMAL(38,2)) AS discount
FROM star GROUP BY time_year, time_quarter"""

MEASURE_FACT_COUNT_SQL = WAREHOUSE_CTES + """
SELECT product_name, CAST(count(*) AS BIGINT) AS fact_count FROM star GROUP BY product_name"""

CUBE_SLICE_SQL = WAREHOUSE_CTES + f"""
SELECT customer_state, time_year, {_M4}
FROM star WHERE customer_status = 'Gold' GROUP BY customer_state, time_year"""

TIME_ROLLUP_SQL = WAREHOUSE_CTES + f"""
SELECT time_year, time_quarter, time_month, time_day,
       CAST(grouping(time_year, time_quarter, time_month, time_day) AS INTEGER) AS grouping_id,
       {_M4}
FROM star GROUP BY ROLLUP (time_year, time_quarter, time_month, time_day)"""

GEOGRAPHIC_ROLLUP_SQL = WAREHOUSE_CTES + f"""
SELECT customer_state, customer_name,
       CAST(grouping(customer_state, customer_name) AS INTEGER) AS grouping_id, {_M4}
FROM star GROUP BY ROLLUP (customer_state, customer_name)"""

CUBE_CELLS = f"""
SELECT time_year, time_quarter, time_month, time_day, customer_state, customer_name,
       CAST(grouping(time_year, time_quarter, time_month, time_day, customer_state,
                     customer_name) AS INTEGER) AS grouping_id, {_M4}
FROM star
GROUP BY ROLLUP (time_year, time_quarter, time_month, time_day),
         ROLLUP (customer_state, customer_name)"""
CUBE_AGGREGATE_SQL = WAREHOUSE_CTES + CUBE_CELLS

DRILL_DOWN_SQL = WAREHOUSE_CTES + f"""
SELECT time_year, time_quarter, time_month, {_M4}
FROM star WHERE time_year = 2017 AND time_quarter = 2
GROUP BY time_year, time_quarter, time_month"""

CUBE_PIVOT_SQL = WAREHOUSE_CTES + """
SELECT customer_status,
       CAST(sum(total_price) FILTER (WHERE time_year = 2015) AS DECIMAL(38,2)) AS rev_2015,
       CAST(sum(total_price) FILTER (WHERE time_year = 2016) AS DECIMAL(38,2)) AS rev_2016,
       CAST(sum(total_price) FILTER (WHERE time_year = 2017) AS DECIMAL(38,2)) AS rev_2017,
       CAST(sum(total_price) FILTER (WHERE time_year = 2018) AS DECIMAL(38,2)) AS rev_2018
FROM star GROUP BY customer_status"""

KPI_ORDERED_SQL = WAREHOUSE_CTES + """
SELECT CAST(row_number() OVER (ORDER BY month) AS INTEGER) AS position, month, total_revenue,
       target FROM kpi"""

REVENUE_RANKED_CELLS_SQL = WAREHOUSE_CTES + """, geo AS (
    SELECT customer_state, customer_name,
           CAST(grouping(customer_state, customer_name) AS INTEGER) AS grouping_id,
           CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
    FROM star GROUP BY ROLLUP (customer_state, customer_name))
SELECT CAST(row_number() OVER (ORDER BY total_price DESC, grouping_id,
            customer_state ASC NULLS FIRST, customer_name ASC NULLS FIRST) AS BIGINT) AS position,
       customer_state, customer_name, grouping_id, total_price FROM geo"""

TOP_N_CELLS_SQL = WAREHOUSE_CTES + """, cells AS (
    SELECT time_year, time_month, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price
    FROM star GROUP BY time_year, time_month)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY total_price DESC, time_year, time_month) AS INTEGER)
           AS position, time_year, time_month, total_price FROM cells)
WHERE position <= 10"""

DISCOUNT_PERCENT_SQL = WAREHOUSE_CTES + """
SELECT id_sale, product_key, total_price, discount,
       CASE WHEN total_price <> 0
            THEN CAST(discount AS DOUBLE) * 100 / CAST(total_price AS DOUBLE) END AS discount_percent
FROM fact_wide"""

LOCATION_MAP_SQL = WAREHOUSE_CTES + """
SELECT c.id_customer, c.customer_state, s.state_name || ', ' || s.country AS location
FROM dim_customer c LEFT JOIN state_codes s ON s.state_code = c.customer_state
WHERE c.validity_end_date IS NULL"""


def _revenue_by(attr: str) -> str:
    return WAREHOUSE_CTES + f"""
SELECT {attr}, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS fact_count FROM star GROUP BY {attr}"""


REVENUE_BY_STATE_SQL = _revenue_by("customer_state")
REVENUE_BY_STATUS_SQL = _revenue_by("customer_status")
REVENUE_BY_GENDER_SQL = _revenue_by("customer_gender")


def _ranking(key: str, dim: str, name_col: str, by: str, direction: str,
             columns: str = "revenue, quantity") -> str:
    return WAREHOUSE_CTES + f""", totals AS (
    SELECT {key}, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS quantity FROM star GROUP BY {key}),
names AS (
    SELECT {key}, arg_max({name_col}, validity_start_date) AS name FROM {dim} GROUP BY {key}),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY {by} {direction}, t.{key}) AS INTEGER) AS position,
           t.{key}, n.name, t.revenue, t.quantity
    FROM totals t LEFT JOIN names n ON n.{key} = t.{key})
SELECT position, {key}, name, {columns} FROM ranked WHERE position <= 5"""


TOP_CUSTOMERS_SQL = _ranking("id_customer", "dim_customer", "customer_name", "revenue", "DESC")
TOP_SELLERS_SQL = _ranking("id_seller", "dim_seller", "seller_name", "revenue", "DESC")
WORST_SELLERS_SQL = _ranking("id_seller", "dim_seller", "seller_name", "revenue", "ASC")
BEST_PRODUCTS_SQL = _ranking("id_product", "dim_product", "product_name", "quantity", "DESC")
LEAST_SOLD_PRODUCTS_SQL = _ranking("id_product", "dim_product", "product_name", "quantity", "ASC",
                                   columns="quantity, revenue")

SELLER_MONTHLY_TREND_SQL = WAREHOUSE_CTES + """, cells AS (
    SELECT id_seller, time_year, time_month, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
    FROM star GROUP BY id_seller, time_year, time_month)
SELECT c.id_seller, c.time_year, c.time_month, c.revenue, p.revenue AS previous_revenue,
       CAST(c.revenue - p.revenue AS DECIMAL(38,2)) AS change
FROM cells c LEFT JOIN cells p ON p.id_seller = c.id_seller
     AND p.time_year * 12 + p.time_month = c.time_year * 12 + c.time_month - 1"""

PRODUCT_DISCOUNTS_SQL = WAREHOUSE_CTES + """
SELECT id_product, CAST(sum(discount) AS DECIMAL(38,2)) AS discount,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price,
       CASE WHEN sum(total_price) <> 0
            THEN CAST(sum(discount) AS DOUBLE) / CAST(sum(total_price) AS DOUBLE) END
            AS discount_rate
FROM star GROUP BY id_product"""

SALES_TREND_SQL = WAREHOUSE_CTES + """
SELECT time_year, time_month, CAST(sum(total_price) AS DECIMAL(38,2)) AS total_price,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(discount) AS DECIMAL(38,2)) AS discount,
       CAST(count(DISTINCT id_sale) AS BIGINT) AS sales
FROM star GROUP BY time_year, time_month"""

KPI_ATTAINMENT_SQL = WAREHOUSE_CTES + """
SELECT month, total_revenue, target, CAST(total_revenue - target AS DECIMAL(38,2)) AS gap,
       CASE WHEN target <> 0 THEN CAST(total_revenue AS DOUBLE) / CAST(target AS DOUBLE) END
           AS ratio,
       CASE WHEN target IS NOT NULL THEN total_revenue >= target END AS met
FROM kpi"""

PRODUCT_MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT product_name, time_year, time_month, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
FROM star GROUP BY product_name, time_year, time_month"""

SELLER_BY_CUSTOMER_STATUS_SQL = WAREHOUSE_CTES + """
SELECT id_seller, customer_status, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue
FROM star GROUP BY id_seller, customer_status"""

GEOGRAPHIC_DISTRIBUTION_SQL = WAREHOUSE_CTES + """
SELECT customer_state, customer_name, CAST(sum(total_price) AS DECIMAL(38,2)) AS revenue,
       CAST(count(DISTINCT id_customer) AS BIGINT) AS customers
FROM star GROUP BY customer_state, customer_name"""

MEASURE_TARGET_SQL = WAREHOUSE_CTES + """
SELECT CAST(sum(target) AS DECIMAL(38,2)) AS target FROM kpi WHERE month IN (6, 7, 8)"""

MEASURE_TOTAL_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue FROM kpi
WHERE month IN (6, 7, 8)"""

PRODUCTS_BOUGHT_TOGETHER_SQL = WAREHOUSE_CTES + """, sold AS (SELECT DISTINCT id_sale, id_product FROM star),
single AS (SELECT id_product, count(*) AS sales FROM sold GROUP BY id_product),
pairs AS (
    SELECT a.id_product AS id_product_a, b.id_product AS id_product_b, count(*) AS sales_together
    FROM sold a JOIN sold b ON a.id_sale = b.id_sale AND a.id_product < b.id_product GROUP BY ALL)
SELECT p.*, a.sales AS sales_a, b.sales AS sales_b,
       sales_together::DOUBLE * (SELECT count(DISTINCT id_sale) FROM star) / (a.sales * b.sales) AS lift
FROM pairs p JOIN single a ON a.id_product = id_product_a JOIN single b ON b.id_product = id_product_b"""
