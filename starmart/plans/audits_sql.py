"""Reference SQL (DuckDB dialect) for the audit queries."""

from __future__ import annotations

from starmart.plans.warehouse_sql import WAREHOUSE_CTES

CUSTOMER_HISTORY_AUDIT_SQL = WAREHOUSE_CTES + """
SELECT * FROM dim_customer WHERE id_customer BETWEEN 1 AND 5"""

_AUDIT = """
SELECT f.id_sale, f.product_key, c.customer_key, c.id_customer, c.customer_status,
       c.validity_start_date, c.validity_end_date, f.total_price{extra}
FROM fact_wide f JOIN dim_customer c ON c.customer_key = f.customer_key
WHERE c.id_customer BETWEEN 1 AND 5{where}"""

FACT_VERSION_AUDIT_SQL = WAREHOUSE_CTES + _AUDIT.format(extra="", where="")
MONTHLY_VERSION_AUDIT_SQL = WAREHOUSE_CTES + _AUDIT.format(
    extra=", f.time_date, f.time_year, f.time_month", where=" AND f.time_month = 3")
AUDIT_TRAIL_SQL = WAREHOUSE_CTES + _AUDIT.format(
    extra=", f.time_date, f.time_year, f.time_month", where="")
