"""Report, dashboard and cube datasets over star rows (attributes as of the
sale) and over the KPI table.

Conventions: revenue is gross (discount is never subtracted); rankings group
by business key, so all versions of an entity combine and namesakes stay
apart, and show the entity's latest name; only entities with facts take
part; ties break on the business key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators import cube as C
from starmart.operators.dedup import latest_version
from starmart.operators.ranking import small_ordered, top_n, with_position
from starmart.sources.tables import materialize

TIME_LEVELS = ("time_year", "time_quarter", "time_month", "time_day")
GEO_LEVELS = ("customer_state", "customer_name")
MONEY = C.MONEY_SUM


def _revenue():
    return F.sum("total_price").cast(MONEY).alias("revenue")


# ---- cube measures and navigation -------------------------------------------------

def measure_quantity(star: DataFrame) -> DataFrame:
    """Units sold per calendar year (zero and negative quantities as given)."""
    return C.cube_slice(star, ["time_year"], ["quantity"])


def measure_total_price(star: DataFrame) -> DataFrame:
    """Gross revenue per customer status at the time of sale."""
    return C.cube_slice(star, ["customer_status"], ["total_price"])


def measure_discount(star: DataFrame) -> DataFrame:
    """Discount amount per calendar year and quarter."""
    return C.cube_slice(star, ["time_year", "time_quarter"], ["discount"])


def measure_fact_count(star: DataFrame) -> DataFrame:
    """Fact lines per product-name member (namesakes and versions merge)."""
    return C.cube_slice(star, ["product_name"], ["fact_count"])


def gold_state_year_slice(star: DataFrame, status: str = "Gold") -> DataFrame:
    """The four measures by state and year for one customer status."""
    return C.cube_slice(star, ["customer_state", "time_year"],
                        where=F.col("customer_status") == F.lit(status))


def time_rollup(star: DataFrame) -> DataFrame:
    return C.hierarchy_rollup(star, TIME_LEVELS)


def geographic_rollup(star: DataFrame) -> DataFrame:
    """State > customer name; leaves keyed by (state, name) as of the sale."""
    return C.hierarchy_rollup(star, GEO_LEVELS)


def cube_aggregate(star: DataFrame) -> DataFrame:
    """Every time level crossed with every geography level (15 sets)."""
    return C.cross_hierarchies(star, [TIME_LEVELS, GEO_LEVELS])


def quarter_drill_down(star: DataFrame, year: int = 2017, quarter: int = 2) -> DataFrame:
    """Months of one quarter with the four measures."""
    return C.drill_down(star, {"time_year": year, "time_quarter": quarter}, "time_month")


def status_year_pivot(star: DataFrame, years: Sequence[int] = (2015, 2016, 2017, 2018)) -> DataFrame:
    """Gross revenue, customer status down the side and years across."""
    return C.pivot_measure(star, ["customer_status"], "time_year", list(years), "total_price",
                           "rev_")


def revenue_ranked_cells(star: DataFrame) -> DataFrame:
    """All geographic rollup cells ordered by revenue, highest first,
    ignoring level; ties by grouping_id, state, then name (NULLs first)."""
    cells = geographic_rollup(star).select(*GEO_LEVELS, "grouping_id", "total_price")
    order = [F.col("total_price").desc(), F.col("grouping_id").asc(),
             F.col("customer_state").asc_nulls_first(), F.col("customer_name").asc_nulls_first()]
    return with_position(cells, order).select("position", *GEO_LEVELS, "grouping_id",
                                              "total_price")


def top_month_cells(star: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` calendar months with the highest gross revenue."""
    cells = star.groupBy("time_year", "time_month").agg(
        F.sum("total_price").cast(MONEY).alias("total_price"))
    order = [F.col("total_price").desc(), F.col("time_year").asc(), F.col("time_month").asc()]
    return top_n(cells, order, n).select("position", "time_year", "time_month", "total_price")


# ---- KPI ---------------------------------------------------------------------------

def kpi_ordered(kpi: DataFrame) -> DataFrame:
    """The KPI rows in ascending month order (at most 12 rows)."""
    return small_ordered(kpi, [F.col("month").asc()]).select(
        "position", "month", "total_revenue", "target")


def kpi_attainment(kpi: DataFrame) -> DataFrame:
    """Gap, ratio and met flag of revenue against target."""
    rev, tgt = F.col("total_revenue"), F.col("target")
    ratio = F.when(tgt.isNotNull() & (tgt != 0), rev.cast("double") / tgt.cast("double"))
    return kpi.select("month", "total_revenue", "target",
                      (rev - tgt).cast(MONEY).alias("gap"), ratio.alias("ratio"),
                      F.when(tgt.isNotNull(), rev >= tgt).alias("met"))


def kpi_measure(kpi: DataFrame, column: str, months: Sequence[int] | None = None) -> DataFrame:
    """Sum of one KPI column over the selected months (all if none); a
    month counts once however many facts it has."""
    rows = kpi if not months else kpi.where(F.col("month").isin(list(months)))
    return rows.agg(F.sum(column).cast(MONEY).alias(column))


# ---- dashboard datasets -------------------------------------------------------------

def revenue_by(star: DataFrame, attribute: str) -> DataFrame:
    """Gross revenue and fact count per attribute value (compared exactly)."""
    return star.groupBy(attribute).agg(_revenue(), F.count(F.lit(1)).alias("fact_count"))


def latest_names(dim: DataFrame, business_key: str, name_col: str) -> DataFrame:
    """Each entity's name in its version with the latest start."""
    latest = latest_version(dim.select(business_key, "validity_start_date", name_col),
                            business_key, "validity_start_date")
    return latest.select(business_key, F.col(name_col).alias("name"))


def ranking(star: DataFrame, dim: DataFrame, business_key: str, name_col: str,
            by: str, ascending: bool, n: int = 5) -> DataFrame:
    """Top or bottom ``n`` entities by revenue or quantity, ties by key."""
    totals = star.groupBy(business_key).agg(
        _revenue(), F.sum("quantity").cast("bigint").alias("quantity"))
    measure_col = F.col(by).asc() if ascending else F.col(by).desc()
    best = top_n(totals, [measure_col, F.col(business_key).asc()], n)
    named = best.join(latest_names(dim, business_key, name_col), business_key, "left")
    return named.select("position", business_key, "name", "revenue", "quantity")


def seller_monthly_trend(star: DataFrame) -> DataFrame:
    """Revenue per seller and month, beside the seller's previous calendar
    month (NULL when that month had no facts). The window runs per seller
    over its month cells only."""
    cells = star.groupBy("id_seller", "time_year", "time_month").agg(_revenue())
    month_no = F.col("time_year") * 12 + F.col("time_month")
    prev = Window.partitionBy("id_seller").orderBy(month_no).rangeBetween(-1, -1)
    out = cells.withColumn("previous_revenue", F.sum("revenue").over(prev).cast(MONEY))
    return out.withColumn("change", (F.col("revenue") - F.col("previous_revenue")).cast(MONEY))


def product_discounts(star: DataFrame) -> DataFrame:
    """Discount amount and rate (a ratio of sums) per product."""
    out = star.groupBy("id_product").agg(F.sum("discount").cast(MONEY).alias("discount"),
                                         F.sum("total_price").cast(MONEY).alias("total_price"))
    rate = F.when(F.col("total_price") != 0,
                  F.col("discount").cast("double") / F.col("total_price").cast("double"))
    return out.withColumn("discount_rate", rate)


def sales_trend(star: DataFrame) -> DataFrame:
    """Value, units, discount and distinct sales per calendar month."""
    return star.groupBy("time_year", "time_month").agg(
        F.sum("total_price").cast(MONEY).alias("total_price"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("discount").cast(MONEY).alias("discount"),
        F.countDistinct("id_sale").alias("sales"))


def product_monthly_revenue(star: DataFrame) -> DataFrame:
    """Revenue per product name (as of the sale) and calendar month."""
    return star.groupBy("product_name", "time_year", "time_month").agg(_revenue())


def seller_by_customer_status(star: DataFrame) -> DataFrame:
    return star.groupBy("id_seller", "customer_status").agg(
        F.sum("quantity").cast("bigint").alias("quantity"), _revenue())


def geographic_distribution(star: DataFrame) -> DataFrame:
    """Revenue and distinct customers per (state, name) as of the sale."""
    return star.groupBy("customer_state", "customer_name").agg(
        _revenue(), F.countDistinct("id_customer").alias("customers"))


def discount_percent(fact: DataFrame) -> DataFrame:
    """Each fact's discount as a percentage of its gross line value."""
    pct = F.when(F.col("total_price") != 0,
                 F.col("discount").cast("double") * 100 / F.col("total_price").cast("double"))
    return fact.select("id_sale", "product_key", "total_price", "discount",
                       pct.alias("discount_percent"))


def location_map(current_customers: DataFrame, states: DataFrame) -> DataFrame:
    """Place label ``"<state name>, <country>"`` for each current customer's
    state code, matched exactly; NULL when no code matches. The state
    lookup has one row per state, so it is broadcast."""
    lookup = states.select(F.col("state_code").alias("customer_state"),
                           F.concat("state_name", F.lit(", "), "country").alias("location"))
    return current_customers.select("id_customer", "customer_state") \
        .join(F.broadcast(lookup), "customer_state", "left") \
        .select("id_customer", "customer_state", "location")


def report_totals(star: DataFrame) -> DataFrame:
    """The four measures per member of each report: state, status, gender,
    customer, seller, product and month. A fact is copied for each report inside
    its task and aggregated there before anything is shuffled."""
    members = {"state": F.col("customer_state"), "status": F.col("customer_status"),
               "gender": F.col("customer_gender"), "customer": F.col("id_customer"),
               "seller": F.col("id_seller"), "product": F.col("id_product"),
               "month": F.col("time_year") * 100 + F.col("time_month")}
    copies = F.array(*[F.struct(F.lit(report).alias("report"), member.cast("string").alias("member"))
                       for report, member in members.items()])
    rows = star.select(F.explode(copies).alias("_m"), "quantity", "total_price", "discount")
    return C.cube_slice(rows.select("_m.*", "quantity", "total_price", "discount"), ["report", "member"])


def bought_together(star: DataFrame) -> DataFrame:
    """Pairs of products that occur in the same sale, the smaller id first, with
    the numbers of sales that hold both and each, and ``lift``: how many times more
    often than by chance they are sold together.

    Facts are grouped by sale once, into the set of its products, which is at most
    the catalog. Pairs are counted within each task before they are shuffled."""
    baskets = materialize(star.groupBy("id_sale").agg(F.array_sort(F.collect_set("id_product")).alias("products")), "baskets")
    later = F.transform("products", lambda a, at: F.transform(
        F.slice("products", at + 2, F.size("products")), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    pairs = baskets.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair").agg(F.count("*").alias("sales_together"))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("sales"))
    of = {c: single.select(F.col("product").alias(f"id_product_{c}"), F.col("sales").alias(f"sales_{c}")) for c in "ab"}
    chance = F.col("sales_a").cast("double") * F.col("sales_b") / F.lit(baskets.count())
    return pairs.select(F.col("pair.a").alias("id_product_a"), F.col("pair.b").alias("id_product_b"), "sales_together") \
        .join(of["a"], "id_product_a").join(of["b"], "id_product_b") \
        .select("id_product_a", "id_product_b", "sales_together", "sales_a", "sales_b",
                (F.col("sales_together") / chance).alias("lift"))
