"""Reference SQL (DuckDB dialect) for the sale-level jobs."""

from __future__ import annotations

from starmart.plans.warehouse_sql import WAREHOUSE_CTES

CURRENT_SALE_HEADERS_SQL = WAREHOUSE_CTES + "SELECT * FROM hdr_current"

SURROGATE_KEY_ASSIGNMENT_SQL = """
SELECT id_sale, CAST(row_number() OVER (ORDER BY min(recorded_at), id_sale) AS BIGINT) AS sale_seq
FROM sale_headers GROUP BY id_sale"""

SALE_TIME_KEYS_SQL = WAREHOUSE_CTES + """
SELECT h.id_sale, h.sale_date, t.time_key,
       CAST(year(h.sale_date) * 100 + month(h.sale_date) AS INTEGER) AS sale_period
FROM hdr_current h LEFT JOIN dim_time t ON t.time_date = CAST(h.sale_date AS DATE)"""

CUSTOMER_VERSIONS_AT_SALE_SQL = WAREHOUSE_CTES + """
SELECT h.id_sale, h.id_customer, h.sale_date, c.customer_key
FROM hdr_current h LEFT JOIN dim_customer c ON c.id_customer = h.id_customer
     AND h.sale_date >= c.validity_start_date
     AND (c.validity_end_date IS NULL OR h.sale_date < c.validity_end_date)
WHERE h.id_customer IS NOT NULL"""

UNMATCHED_SALE_LINES_SQL = WAREHOUSE_CTES + """
SELECT x.id_sale, x.id_product, x.sale_date,
       CASE WHEN s.seller_key IS NULL THEN 'seller' WHEN c.customer_key IS NULL THEN 'customer'
            WHEN p.product_key IS NULL THEN 'product' ELSE 'time' END AS missing
FROM lines_with_headers x
LEFT JOIN dim_seller s ON s.id_seller = x.id_seller AND x.sale_date >= s.validity_start_date
     AND (s.validity_end_date IS NULL OR x.sale_date < s.validity_end_date)
LEFT JOIN dim_customer c ON c.id_customer = x.id_customer AND x.sale_date >= c.validity_start_date
     AND (c.validity_end_date IS NULL OR x.sale_date < c.validity_end_date)
LEFT JOIN dim_product p ON p.id_product = x.id_product AND x.sale_date >= p.validity_start_date
     AND (p.validity_end_date IS NULL OR x.sale_date < p.validity_end_date)
WHERE NOT EXISTS (SELECT 1 FROM fact_wide f
                  WHERE f.id_sale = x.id_sale AND f.id_product = x.id_product)"""

HEADER_LINE_RECONCILIATION_SQL = WAREHOUSE_CTES + """
SELECT h.id_sale, h.total AS header_total, l.line_total,
       CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count
FROM hdr_current h LEFT JOIN (
    SELECT id_sale, CAST(sum(total_price) AS DECIMAL(38,2)) AS line_total, count(*) AS line_count
    FROM line_rows GROUP BY id_sale) l ON l.id_sale = h.id_sale
WHERE l.line_count IS NULL OR h.total <> l.line_total"""

SALES_IN_PERIODS_SQL = WAREHOUSE_CTES + """
SELECT * FROM hdr_current
WHERE sale_date >= TIMESTAMP '2016-01-01 00:00:00' AND sale_date < TIMESTAMP '2016-04-01 00:00:00'"""

LATE_ARRIVAL_RELOAD_SQL = """
SELECT CAST(year(sale_date) * 100 + month(sale_date) AS INTEGER) AS sale_period,
       CAST(count(*) AS BIGINT) AS late_rows, CAST(count(DISTINCT id_sale) AS BIGINT) AS late_sales
FROM (SELECT DISTINCT * FROM sale_headers
      WHERE recorded_at >= TIMESTAMP '2018-01-01 00:00:00'
        AND recorded_at < TIMESTAMP '2018-07-01 00:00:00'
        AND sale_date < TIMESTAMP '2018-01-01 00:00:00')
GROUP BY 1"""

TIME_MEMBERS_SQL = WAREHOUSE_CTES + """,
days AS (SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS y, CAST(quarter(sale_date) AS INTEGER) AS q,
                CAST(month(sale_date) AS INTEGER) AS m, CAST(day(sale_date) AS INTEGER) AS d FROM hdr_current),
members AS (
    SELECT DISTINCT 'year' AS level, y, CAST(NULL AS INTEGER) AS q, CAST(NULL AS INTEGER) AS m,
           CAST(NULL AS INTEGER) AS d, CAST(y AS VARCHAR) AS caption FROM days
    UNION ALL SELECT DISTINCT 'quarter', y, q, NULL, NULL, CAST(q AS VARCHAR) FROM days
    UNION ALL SELECT DISTINCT 'month', y, NULL, m, NULL, CAST(m AS VARCHAR) FROM days
    UNION ALL SELECT DISTINCT 'day', y, NULL, m, d, CAST(d AS VARCHAR) FROM days)
SELECT *, row_number() OVER (PARTITION BY level ORDER BY y, q, m, d) FROM members"""

SALE_LINE_ACCOUNTING_SQL = WAREHOUSE_CTES + """,
outcomes AS (
    SELECT 'repeat' AS outcome, copies - 1 AS n, total_price * (copies - 1) AS price FROM line_checked
    WHERE copies > 1
    UNION ALL
    SELECT CASE WHEN l.rule IS NOT NULL THEN l.rule
                WHEN h.id_sale IS NULL THEN 'unusable_header'
                WHEN NOT EXISTS (SELECT 1 FROM dim_seller v WHERE v.id_seller = h.id_seller
                    AND h.sale_date >= v.validity_start_date
                    AND h.sale_date < coalesce(v.validity_end_date, TIMESTAMP '9999-01-01')) THEN 'no_seller'
                WHEN NOT EXISTS (SELECT 1 FROM dim_customer v WHERE v.id_customer = h.id_customer
                    AND h.sale_date >= v.validity_start_date
                    AND h.sale_date < coalesce(v.validity_end_date, TIMESTAMP '9999-01-01')) THEN 'no_customer'
                WHEN NOT EXISTS (SELECT 1 FROM dim_product v WHERE v.id_product = l.id_product
                    AND h.sale_date >= v.validity_start_date
                    AND h.sale_date < coalesce(v.validity_end_date, TIMESTAMP '9999-01-01')) THEN 'no_product'
                ELSE 'fact' END, 1, l.total_price
    FROM line_checked l LEFT JOIN hdr_usable h ON h.id_sale = l.id_sale)
SELECT outcome, CAST(sum(n) AS BIGINT), CAST(sum(price) AS DECIMAL(38,2)) FROM outcomes GROUP BY outcome"""
