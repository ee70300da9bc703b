"""Reference SQL (DuckDB dialect) for source validation, quarantine and the
raw-feed checks."""

from __future__ import annotations

from starmart.plans.warehouse_sql import WAREHOUSE_CTES
from starmart.sources.feeds import FEED_SCHEMAS, OPERATIONAL_FEEDS

CUSTOMER_ROW_QUARANTINE_SQL = WAREHOUSE_CTES + """
SELECT id_customer, customer_name, customer_state, customer_gender, customer_status, snapshot_ts,
       CAST(copies AS BIGINT) AS copies, rule
FROM customer_checked WHERE rule IS NOT NULL"""

SALE_LINE_QUARANTINE_SQL = WAREHOUSE_CTES + """
SELECT id_product, id_sale, quantity, unit_price, total_price, discount,
       CAST(copies AS BIGINT) AS copies, rule
FROM line_checked WHERE rule IS NOT NULL"""

_NON_KEY_NULL = {
    "customer": "customer_name IS NULL OR customer_state IS NULL OR customer_gender IS NULL "
                "OR customer_status IS NULL",
    "product": "product_name IS NULL OR product_price IS NULL",
    "seller": "seller_name IS NULL",
}
_TOO_LONG = {
    "customer": "length(customer_name) > 50 OR length(customer_state) > 2 "
                "OR length(customer_gender) > 1 OR length(customer_status) > 50",
    "product": "length(product_name) > 100",
    "seller": "length(seller_name) > 50",
}
_TABLES = {"customer": "customer_snapshots", "product": "product_catalog", "seller": "seller_roster"}


def _snapshot_rules(prefix: str) -> str:
    table = _TABLES[prefix]
    parts = [
        f"SELECT '{table}' AS table_name, 'null_required' AS rule, "
        f"count(*) FILTER (WHERE {_NON_KEY_NULL[prefix]}) AS violations FROM {prefix}_checked",
        f"SELECT '{table}', 'too_long', count(*) FILTER (WHERE {_TOO_LONG[prefix]}) "
        f"FROM {prefix}_checked",
        f"SELECT '{table}', 'conflicting_duplicate', count(*) FILTER (WHERE variants > 1) "
        f"FROM {prefix}_checked",
    ]
    return "\nUNION ALL\n".join(parts)


SOURCE_VALIDATION_SQL = WAREHOUSE_CTES + """, counts AS (
""" + "\nUNION ALL\n".join([_snapshot_rules(p) for p in _TABLES] + [
    "SELECT 'sale_headers', 'null_required', count(*) FILTER (WHERE breaks_null_required) "
    "FROM hdr_checked",
    "SELECT 'sale_headers', 'orphan_customer', count(*) FILTER (WHERE breaks_orphan_customer) "
    "FROM hdr_checked",
    "SELECT 'sale_headers', 'orphan_seller', count(*) FILTER (WHERE breaks_orphan_seller) "
    "FROM hdr_checked",
    "SELECT 'sale_details', 'null_required', count(*) FILTER (WHERE breaks_null_required) "
    "FROM line_checked",
    "SELECT 'sale_details', 'orphan_sale', count(*) FILTER (WHERE breaks_orphan_sale) "
    "FROM line_checked",
    "SELECT 'sale_details', 'orphan_product', count(*) FILTER (WHERE breaks_orphan_product) "
    "FROM line_checked",
    "SELECT 'sale_details', 'duplicate_key', count(*) FILTER (WHERE breaks_duplicate_key) "
    "FROM line_checked",
]) + """)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM counts
WHERE violations > 0"""

LOAD_OPERATIONAL_SOURCES_SQL = WAREHOUSE_CTES + """
SELECT 'customer_snapshots' AS table_name,
       (SELECT count(*) FROM customer_snapshots) AS rows_read,
       (SELECT count(*) FROM customer_checked WHERE rule IS NULL) AS rows_loaded,
       (SELECT count(*) FROM customer_checked WHERE rule IS NOT NULL) AS rows_rejected
UNION ALL SELECT 'product_catalog', (SELECT count(*) FROM product_catalog),
       (SELECT count(*) FROM product_checked WHERE rule IS NULL),
       (SELECT count(*) FROM product_checked WHERE rule IS NOT NULL)
UNION ALL SELECT 'seller_roster', (SELECT count(*) FROM seller_roster),
       (SELECT count(*) FROM seller_checked WHERE rule IS NULL),
       (SELECT count(*) FROM seller_checked WHERE rule IS NOT NULL)
UNION ALL SELECT 'sale_headers', (SELECT count(*) FROM sale_headers),
       (SELECT count(*) FROM hdr_usable),
       (SELECT count(*) FROM hdr_current) - (SELECT count(*) FROM hdr_usable)
UNION ALL SELECT 'sale_details', (SELECT count(*) FROM sale_details),
       (SELECT count(*) FROM line_checked WHERE rule IS NULL),
       (SELECT count(*) FROM line_checked WHERE rule IS NOT NULL)"""

REQUIRED_FIELD_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t in OPERATIONAL_FEEDS for c in FEED_SCHEMAS[t].names)

_KEYS = {
    "customer_snapshots": "id_customer, snapshot_ts", "product_catalog": "id_product, snapshot_ts",
    "seller_roster": "id_seller, snapshot_ts", "sale_headers": "id_sale, recorded_at",
    "sale_details": "id_product, id_sale",
}
DUPLICATE_SOURCE_KEYS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{t}' AS table_name,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows,
       CAST(count(*) FILTER (WHERE variants > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT {k}, sum(copies) AS n, count(*) AS variants
      FROM (SELECT *, count(*) AS copies FROM {t} GROUP BY ALL) GROUP BY {k})"""
    for t, k in _KEYS.items())


def _orphans(name: str, child: str, key: str, parent: str, parent_key: str) -> str:
    return f"""
SELECT '{name}' AS relationship, CAST(count(*) AS BIGINT) AS orphan_rows,
       CAST(count(DISTINCT {key}) AS BIGINT) AS orphan_keys
FROM {child} c WHERE c.{key} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{key})"""


ORPHAN_FOREIGN_KEYS_SQL = "\nUNION ALL".join([
    _orphans("sale_seller", "sale_headers", "id_seller", "seller_roster", "id_seller"),
    _orphans("sale_customer", "sale_headers", "id_customer", "customer_snapshots", "id_customer"),
    _orphans("line_product", "sale_details", "id_product", "product_catalog", "id_product"),
    _orphans("line_sale", "sale_details", "id_sale", "sale_headers", "id_sale"),
])

_WIDTHS = [("customer_snapshots", "customer_name", 50), ("customer_snapshots", "customer_state", 2),
           ("customer_snapshots", "customer_gender", 1), ("customer_snapshots", "customer_status", 50),
           ("product_catalog", "product_name", 100), ("seller_roster", "seller_name", 50)]
DOMAIN_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {w} AS width, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length, "
    f"CAST(count(*) FILTER (WHERE length({c}) > {w}) AS BIGINT) AS over_rows FROM {t}"
    for t, c, w in _WIDTHS)

STAR_KEY_CHECK_SQL = WAREHOUSE_CTES + """
SELECT 'seller' AS dimension, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_seller d
            WHERE d.seller_key = f.seller_key)) AS BIGINT) AS missing_rows FROM fact_wide f
UNION ALL SELECT 'customer', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM dim_customer d WHERE d.customer_key = f.customer_key)) FROM fact_wide f
UNION ALL SELECT 'product', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM dim_product d WHERE d.product_key = f.product_key)) FROM fact_wide f
UNION ALL SELECT 'time', count(*), count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM dim_time d WHERE d.time_key = f.time_key)) FROM fact_wide f"""
