"""Source rules of the operational feeds: which rows the warehouse can use,
and for the others the first rule they break.

Rules work on distinct rows: exact repeats (all columns equal, NULLs equal)
collapse into one row that carries its number of raw copies. A key with two
different rows in one snapshot, or a sale line whose (product, sale) pair
has two different rows, is ambiguous and unusable as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.compare import code_points
from starmart.operators.dedup import distinct_beside_key, latest_version, present_keys


@dataclass(frozen=True)
class SnapshotRules:
    """Rules of one full-snapshot feed."""

    table: str
    key: str
    required: tuple[str, ...]            # non-key columns that must be filled
    widths: tuple[tuple[str, int], ...]  # declared text widths in code points
    ts_col: str = "snapshot_ts"

    def null_required(self) -> Column:
        cond = F.col(self.key).isNull()
        for c in self.required:
            cond = cond | F.col(c).isNull()
        return cond

    def too_long(self) -> Column:
        cond = F.lit(False)
        for c, width in self.widths:
            cond = cond | F.coalesce(code_points(c) > width, F.lit(False))
        return cond


CUSTOMER_RULES = SnapshotRules(
    "customer_snapshots", "id_customer",
    required=("customer_name", "customer_state", "customer_gender", "customer_status"),
    widths=(("customer_name", 50), ("customer_state", 2), ("customer_gender", 1),
            ("customer_status", 50)))
PRODUCT_RULES = SnapshotRules(
    "product_catalog", "id_product", required=("product_name", "product_price"),
    widths=(("product_name", 100),))
SELLER_RULES = SnapshotRules(
    "seller_roster", "id_seller", required=("seller_name",), widths=(("seller_name", 50),))

SNAPSHOT_RULES = {r.table: r for r in (CUSTOMER_RULES, PRODUCT_RULES, SELLER_RULES)}


def classify_snapshot_rows(raw: DataFrame, rules: SnapshotRules) -> DataFrame:
    """Distinct snapshot rows with ``copies``, ``variants`` (distinct rows of
    the same key and snapshot) and ``rule``: the first of null_required,
    too_long, conflicting_duplicate that applies, NULL for a usable row. Rows are
    dealt out once, by key, which collapsing repeats and counting variants reuse."""
    rows = distinct_beside_key(raw.repartition(rules.key), [rules.key, rules.ts_col], "copies", "variants")
    rule = (F.when(rules.null_required(), F.lit("null_required"))
            .when(rules.too_long(), F.lit("too_long"))
            .when(F.col("variants") > 1, F.lit("conflicting_duplicate")))
    return rows.withColumn("rule", rule)


def usable_snapshot_rows(raw: DataFrame, rules: SnapshotRules) -> DataFrame:
    """The rows a dimension load takes: one per key and snapshot."""
    return classify_snapshot_rows(raw, rules).where(F.col("rule").isNull()).select(*raw.columns)


def classify_lines(details: DataFrame, headers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct sale lines with ``copies``, rule flags and ``rule``: the first
    of null_required (no discount), orphan_sale, orphan_product,
    duplicate_key that applies, NULL for a usable line. Zero or negative
    quantities and inconsistent totals are kept as given."""
    rows = distinct_lines(details)
    sales = present_keys(headers, "id_sale").withColumn("_sale_known", F.lit(True))
    products = present_keys(catalog, "id_product").withColumn("_product_known", F.lit(True))
    rows = rows.join(sales, "id_sale", "left").join(products, "id_product", "left")
    flags = {
        "null_required": F.col("discount").isNull(),
        "orphan_sale": F.col("_sale_known").isNull(),
        "orphan_product": F.col("_product_known").isNull(),
        "duplicate_key": F.col("variants") > 1,
    }
    out = rows.select(*details.columns, "copies",
                      *[c.alias(f"breaks_{n}") for n, c in flags.items()])
    return out.withColumn("rule", _first_rule(list(flags)))


def _first_rule(names: list[str]) -> Column:
    """Name of the first ``breaks_<rule>`` flag that is set, else NULL."""
    rule = F.when(F.col(f"breaks_{names[0]}"), F.lit(names[0]))
    for name in names[1:]:
        rule = rule.when(F.col(f"breaks_{name}"), F.lit(name))
    return rule


LINE_RULES = ("null_required", "orphan_sale", "orphan_product", "duplicate_key")


def distinct_lines(details: DataFrame, bucketed: bool = False) -> DataFrame:
    """Distinct sale lines with ``copies`` and ``variants`` (distinct rows of
    the same product and sale). Lines are partitioned once, by sale, which
    collapsing repeats, the variant count and the joins to headers reuse; lines
    of a table that is ``bucketed`` by sale are partitioned already.

    A task sorts its lines several times, which takes many times the memory of the
    compressed lines. So the session's number of partitions is given, which keeps
    adaptive execution from merging them into larger ones."""
    if not bucketed:
        details = details.repartition(int(details.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id_sale")
    return distinct_beside_key(details, ["id_sale", "id_product"], "copies", "variants")


def fact_lines(details: DataFrame, bucketed: bool = False) -> DataFrame:
    """Lines the fact build can take before its joins: a discount and an
    unambiguous (product, sale) pair. The remaining line rules (the sale
    and the product exist) are implied by the fact's inner joins to a
    current header and to a product version, so they need no pass here."""
    rows = distinct_lines(details, bucketed)
    return rows.where(F.col("discount").isNotNull() & (F.col("variants") == 1)) \
        .select(*details.columns)


def usable_lines(details: DataFrame, headers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sale lines the fact build takes, exact repeats counted once."""
    return classify_lines(details, headers, catalog).where(F.col("rule").isNull()) \
        .select(*details.columns)


def current_headers(headers: DataFrame) -> DataFrame:
    """The current sales table: each sale's latest recorded version."""
    return latest_version(headers, "id_sale", "recorded_at")


HEADER_RULES = ("null_required", "orphan_customer", "orphan_seller")


def classify_headers(headers: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Current sale headers with rule flags and ``rule``: the first of
    null_required (no customer), orphan_customer and orphan_seller that
    applies, NULL for a usable header. A key exists if it occurs in any
    snapshot."""
    current = current_headers(headers)
    known_customers = present_keys(customers, "id_customer").withColumn("_cust_known", F.lit(True))
    known_sellers = present_keys(sellers, "id_seller").withColumn("_seller_known", F.lit(True))
    rows = current.join(known_customers, "id_customer", "left") \
        .join(known_sellers, "id_seller", "left")
    flags = {
        "null_required": F.col("id_customer").isNull(),
        "orphan_customer": F.col("id_customer").isNotNull() & F.col("_cust_known").isNull(),
        "orphan_seller": F.col("_seller_known").isNull(),
    }
    out = rows.select(*headers.columns, *[c.alias(f"breaks_{n}") for n, c in flags.items()])
    return out.withColumn("rule", _first_rule(list(flags)))


def usable_current(current: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Current headers whose customer and seller occur in some snapshot."""
    rows = current.where(F.col("id_customer").isNotNull())
    return rows.join(present_keys(customers, "id_customer"), "id_customer", "left_semi") \
        .join(present_keys(sellers, "id_seller"), "id_seller", "left_semi") \
        .select(*current.columns)


def usable_headers(headers: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Current headers whose customer and seller are known."""
    return usable_current(current_headers(headers), customers, sellers)
