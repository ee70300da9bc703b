"""Reference SQL (DuckDB dialect) for the customer history jobs. The action
and close reasons are stated from the snapshot rows themselves, not from
neighbouring versions, so they check the lineage logic independently."""

from __future__ import annotations

from starmart.plans.warehouse_sql import CUSTOMER_TRACKED, WAREHOUSE_CTES, warehouse_ctes

_DIFFERS = " OR ".join(f"prev_{c} IS DISTINCT FROM {c}" for c in CUSTOMER_TRACKED)
_ATTRS = ", ".join(CUSTOMER_TRACKED)

CUSTOMER_CHANGE_FEED_SQL = WAREHOUSE_CTES + f"""
SELECT ts AS snapshot_ts, id_customer,
       CASE WHEN prev_seen = prev_ts THEN 'UPDATE' ELSE 'INSERT' END AS action, {_ATTRS}
FROM customer_seq
WHERE prev_seen IS NULL OR prev_seen <> prev_ts OR {_DIFFERS}"""

CUSTOMER_EXPIRED_VERSIONS_SQL = WAREHOUSE_CTES + """
SELECT v.customer_key, v.id_customer, v.validity_start_date, v.validity_end_date
FROM dim_customer v
WHERE v.validity_end_date IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM customer_checked u
    WHERE u.rule IS NULL AND u.id_customer = v.id_customer AND u.snapshot_ts = v.validity_end_date)"""

_CHANGED = ", ".join(f"CASE WHEN v.{c} <> u.{c} THEN '{c}' END" for c in CUSTOMER_TRACKED)
CUSTOMER_CLOSED_CHANGED_SQL = WAREHOUSE_CTES + f"""
SELECT v.customer_key, v.id_customer, v.validity_end_date, n.customer_key AS next_key,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed_columns
FROM dim_customer v
JOIN customer_checked u ON u.rule IS NULL AND u.id_customer = v.id_customer
     AND u.snapshot_ts = v.validity_end_date
JOIN dim_customer n ON n.id_customer = v.id_customer AND n.validity_start_date = v.validity_end_date"""

CUSTOMER_NEW_VERSIONS_SQL = WAREHOUSE_CTES + """
SELECT v.customer_key, v.id_customer, v.validity_start_date,
       CASE WHEN NOT EXISTS (SELECT 1 FROM dim_customer e WHERE e.id_customer = v.id_customer
                             AND e.validity_start_date < v.validity_start_date) THEN 'new'
            WHEN EXISTS (SELECT 1 FROM dim_customer e WHERE e.id_customer = v.id_customer
                         AND e.validity_end_date = v.validity_start_date) THEN 'changed'
            ELSE 'returning' END AS reason
FROM dim_customer v"""

CURRENT_CUSTOMER_VERSIONS_SQL = WAREHOUSE_CTES + """
SELECT * FROM dim_customer WHERE validity_end_date IS NULL"""

CUSTOMER_DIM_LOAD_STEP_SQL = warehouse_ctes(
    customers="(SELECT * FROM customer_snapshots "
              "WHERE snapshot_ts <= TIMESTAMP '2017-07-01 00:00:00')") + """
SELECT * FROM dim_customer"""

HIERARCHY_CHECK_SQL = WAREHOUSE_CTES + """
SELECT customer_name, CAST(count(DISTINCT customer_state) AS BIGINT) AS state_count,
       CAST(count(*) AS BIGINT) AS versions
FROM dim_customer GROUP BY customer_name HAVING count(DISTINCT customer_state) > 1"""


def _overlap(dim: str, key: str, surrogate: str, name: str) -> str:
    return f"""
SELECT '{name}' AS dimension, CAST(count(*) AS BIGINT) AS versions,
    CAST(count(*) FILTER (WHERE validity_end_date IS NOT NULL
                          AND validity_end_date <= validity_start_date) AS BIGINT)
        AS inverted_versions,
    CAST((SELECT count(DISTINCT a.{key}) FROM {dim} a JOIN {dim} b
          ON a.{key} = b.{key} AND a.{surrogate} <> b.{surrogate}
         WHERE (a.validity_end_date IS NULL OR a.validity_end_date > a.validity_start_date)
           AND (b.validity_end_date IS NULL OR b.validity_end_date > b.validity_start_date)
           AND a.validity_start_date < coalesce(b.validity_end_date, TIMESTAMP '9999-12-31')
           AND b.validity_start_date < coalesce(a.validity_end_date, TIMESTAMP '9999-12-31'))
         AS BIGINT) AS overlapping_keys,
    CAST((SELECT count(*) FROM (SELECT {key} FROM {dim} WHERE validity_end_date IS NULL
                                GROUP BY {key} HAVING count(*) > 1)) AS BIGINT) AS multi_open_keys
FROM {dim}"""


VERSION_OVERLAP_CHECK_SQL = WAREHOUSE_CTES + (
    _overlap("dim_customer", "id_customer", "customer_key", "customer") + "\nUNION ALL" +
    _overlap("dim_product", "id_product", "product_key", "product") + "\nUNION ALL" +
    _overlap("dim_seller", "id_seller", "seller_key", "seller"))

CUSTOMER_ATTRIBUTE_MEMBERS_SQL = WAREHOUSE_CTES + """,
members AS (
    SELECT DISTINCT
           unnest(['customer_key', 'customer_name', 'customer_state', 'customer_gender', 'customer_status'])
               AS attribute,
           unnest([customer_key, NULL, NULL, NULL, NULL]) AS number,
           unnest([CAST(customer_key AS VARCHAR), customer_name, customer_state, customer_gender,
                   customer_status]) AS member_key
    FROM dim_customer)
SELECT attribute, member_key, member_key,
       row_number() OVER (PARTITION BY attribute ORDER BY number, member_key) FROM members"""

# The latest snapshot, loaded twice more with customers' status changed.
_LATER_LOADS = """(
    WITH latest AS (
        SELECT *, count(*) OVER (PARTITION BY id_customer) AS variants FROM (
            SELECT DISTINCT id_customer, customer_name, customer_state, customer_gender, customer_status, snapshot_ts
            FROM customer_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM customer_snapshots))),
    usable AS (
        SELECT * FROM latest
        WHERE variants = 1 AND length(customer_name) <= 50 AND length(customer_state) <= 2
          AND length(customer_gender) <= 1 AND length(customer_status) <= 50)
    SELECT id_customer, customer_name, customer_state, customer_gender, customer_status, snapshot_ts
    FROM customer_snapshots
    UNION ALL
    SELECT id_customer, customer_name, customer_state, customer_gender,
           CASE WHEN id_customer BETWEEN 1 AND 5 THEN 'Gold' ELSE customer_status END,
           snapshot_ts + INTERVAL 30 DAY FROM usable
    UNION ALL
    SELECT id_customer, customer_name, customer_state, customer_gender,
           CASE WHEN id_customer = 3 THEN 'Platinum' WHEN id_customer BETWEEN 1 AND 5 THEN 'Gold'
                ELSE customer_status END,
           snapshot_ts + INTERVAL 60 DAY FROM usable)"""

CUSTOMER_STATUS_UPGRADE_SQL = warehouse_ctes(customers=_LATER_LOADS) + """
SELECT id_sale, product_key, customer_key, id_customer, customer_status, sale_period, total_price
FROM fact_wide"""

_MISSED = "(SELECT * FROM customer_snapshots WHERE snapshot_ts <> TIMESTAMP '2016-07-01')"
LATE_SNAPSHOT_REPAIR_SQL = f"""
WITH old AS ({warehouse_ctes(customers=_MISSED)} SELECT * FROM dim_customer),
repaired AS ({WAREHOUSE_CTES}
    SELECT d.*, (SELECT count(*) FROM fact_wide f WHERE f.customer_key = d.customer_key) AS fact_count
    FROM dim_customer d),
compared AS (
    SELECT r.*, o.customer_key AS old_key,
           CASE WHEN o.customer_key IS NULL THEN 'new'
                WHEN o.validity_end_date IS DISTINCT FROM r.validity_end_date THEN 'end_changed' ELSE 'kept' END AS change
    FROM repaired r LEFT JOIN old o USING (id_customer, validity_start_date))
SELECT coalesce(old_key, (SELECT coalesce(max(customer_key), 0) FROM old) + row_number() OVER (
           PARTITION BY old_key IS NULL ORDER BY validity_start_date, id_customer)) AS customer_key,
       id_customer, customer_name, customer_state, customer_gender, customer_status,
       validity_start_date, validity_end_date, change, fact_count
FROM compared"""

CUSTOMER_ERASURE_SQL = WAREHOUSE_CTES + """
SELECT * REPLACE (CASE WHEN id_customer IN (
    SELECT id_customer FROM customer_snapshots WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM customer_snapshots))
    THEN customer_name ELSE 'erased' END AS customer_name)
FROM dim_customer"""
