"""Source validation, quarantine and the typed operational load.

Every feed is read with its declared schema first, so a changed export
fails before anything is written. Violating rows go to quarantine tables
with the first rule they break; only rows that pass reach the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import checks as K
from starmart.operators.scd2 import Scd2Spec
from starmart.plans import quality as Q
from starmart.plans.warehouse import Dimensions
from starmart.sources.feeds import FEED_SCHEMAS, OPERATIONAL_FEEDS, SalesFeeds
from starmart.sources.tables import materialize, replace_table

SNAPSHOT_FEEDS = ("customer_snapshots", "product_catalog", "seller_roster")
PRIMARY_KEYS = {
    "customer_snapshots": ["id_customer", "snapshot_ts"],
    "product_catalog": ["id_product", "snapshot_ts"],
    "seller_roster": ["id_seller", "snapshot_ts"],
    "sale_headers": ["id_sale", "recorded_at"],
    "sale_details": ["id_product", "id_sale"],
}
SNAPSHOT_RULE_NAMES = ("null_required", "too_long", "conflicting_duplicate")


def _snapshot_flags(raw: DataFrame, rules: Q.SnapshotRules) -> DataFrame:
    v = Q.classify_snapshot_rows(raw, rules)
    return v.select("*", rules.null_required().alias("breaks_null_required"),
                    rules.too_long().alias("breaks_too_long"),
                    (F.col("variants") > 1).alias("breaks_conflicting_duplicate"))


RULES_BY_FEED = {
    "customer_snapshots": SNAPSHOT_RULE_NAMES,
    "product_catalog": SNAPSHOT_RULE_NAMES,
    "seller_roster": SNAPSHOT_RULE_NAMES,
    "sale_headers": Q.HEADER_RULES,
    "sale_details": Q.LINE_RULES,
}


def classify_feeds(feeds: SalesFeeds) -> dict[str, DataFrame]:
    """Every distinct row of each feed (current versions for headers) with
    one ``breaks_<rule>`` flag per rule and ``rule``, the first it breaks
    (NULL for a usable row). Jobs that need several views of the result
    (counts, quarantine, loaded rows) materialize this once."""
    out = {t: _snapshot_flags(feeds.by_name()[t], Q.SNAPSHOT_RULES[t]) for t in SNAPSHOT_FEEDS}
    out["sale_headers"] = Q.classify_headers(feeds.headers, feeds.customers, feeds.sellers)
    out["sale_details"] = Q.classify_lines(feeds.details, feeds.headers, feeds.products)
    return out


def materialized_classification(feeds: SalesFeeds) -> dict[str, DataFrame]:
    return {t: materialize(df, f"classified-{t}") for t, df in classify_feeds(feeds).items()}


def rejected_rows(classified: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows that break some rule, with all their flags. They are few beside
    the feeds, and all that counting violations needs."""
    return {t: rows.where(F.col("rule").isNotNull()) for t, rows in classified.items()}


def _rule_counts(flags: DataFrame, table: str, rules) -> DataFrame:
    one = flags.agg(*[F.count_if(F.col(f"breaks_{r}")).alias(r) for r in rules])
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"),
                        F.col(r).alias("violations")) for r in rules]
    return one.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def rule_violations(classified: dict[str, DataFrame]) -> DataFrame:
    """Violating rows per table and rule (a row may break several rules),
    after exact repeats collapse; headers are the current versions. Only
    rules with at least one violation are listed."""
    parts = [_rule_counts(classified[t], t, RULES_BY_FEED[t]) for t in OPERATIONAL_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def quarantine_rows(classified: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rejected rows of each feed with the first rule they break (and the
    number of raw copies, for feeds whose repeats collapse)."""
    out = {}
    for table in OPERATIONAL_FEEDS:
        cols = list(FEED_SCHEMAS[table].names)
        extra = [] if table == "sale_headers" else ["copies"]
        out[table] = classified[table].where(F.col("rule").isNotNull()) \
            .select(*cols, *extra, "rule")
    return out


def operational_tables(classified: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The typed operational tables: usable snapshot rows (one per key and
    snapshot), usable current headers and usable lines."""
    return {t: classified[t].where(F.col("rule").isNull()).select(*FEED_SCHEMAS[t].names)
            for t in OPERATIONAL_FEEDS}


def customer_quarantine(customers: DataFrame) -> DataFrame:
    """Distinct customer snapshot rows the dimension load rejects, with
    their raw copies and the first rule they break."""
    v = Q.classify_snapshot_rows(customers, Q.CUSTOMER_RULES)
    return v.where(F.col("rule").isNotNull()).select(*customers.columns, "copies", "rule")


def line_quarantine(feeds: SalesFeeds) -> DataFrame:
    """Distinct sale lines the fact build rejects, with copies and rule."""
    v = Q.classify_lines(feeds.details, feeds.headers, feeds.products)
    return v.where(F.col("rule").isNotNull()).select(*feeds.details.columns, "copies", "rule")


def load_operational(feeds: SalesFeeds, target_dir: str) -> DataFrame:
    """Write the five typed operational tables and their quarantine tables
    under ``target_dir`` and report rows read, loaded and rejected. Each
    feed is classified once; both tables are cut from that result."""
    classified = materialized_classification(feeds)
    loaded = {t: replace_table(df, f"{target_dir}/operational/{t}")
              for t, df in operational_tables(classified).items()}
    rejected = {t: replace_table(df, f"{target_dir}/quarantine/{t}")
                for t, df in quarantine_rows(classified).items()}
    spark = feeds.customers.sparkSession
    rows = []
    for table in OPERATIONAL_FEEDS:
        rows.append((table, feeds.by_name()[table].count(), loaded[table].count(),
                     rejected[table].count()))
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, rows_loaded bigint, rows_rejected bigint")


# ---- checks on the raw feeds ------------------------------------------------------------

def required_field_nulls(feeds: SalesFeeds) -> DataFrame:
    parts = [K.null_counts(feeds.by_name()[t], t) for t in OPERATIONAL_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_source_keys(feeds: SalesFeeds) -> DataFrame:
    parts = [K.key_repeats(feeds.by_name()[t], PRIMARY_KEYS[t], t) for t in OPERATIONAL_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_foreign_keys(feeds: SalesFeeds) -> DataFrame:
    parts = [
        K.orphan_counts(feeds.headers, "id_seller", feeds.sellers, "id_seller", "sale_seller"),
        K.orphan_counts(feeds.headers, "id_customer", feeds.customers, "id_customer",
                        "sale_customer"),
        K.orphan_counts(feeds.details, "id_product", feeds.products, "id_product",
                        "line_product"),
        K.orphan_counts(feeds.details, "id_sale", feeds.headers, "id_sale", "line_sale"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_violations(feeds: SalesFeeds) -> DataFrame:
    parts = [K.width_violations(feeds.by_name()[t], t, Q.SNAPSHOT_RULES[t].widths)
             for t in SNAPSHOT_FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- checks on the star ----------------------------------------------------------------

def star_key_check(fact: DataFrame, dims: Dimensions, calendar: DataFrame) -> DataFrame:
    """Facts without a row in each dimension."""
    return K.missing_keys(fact, {"seller": ("seller_key", dims.seller),
                                 "customer": ("customer_key", dims.customer),
                                 "product": ("product_key", dims.product),
                                 "time": ("time_key", calendar)})


def version_overlap_check(dims: Dimensions, specs: dict[str, Scd2Spec]) -> DataFrame:
    parts = [K.interval_checks(getattr(dims, name), spec.business_key, name)
             for name, spec in specs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
