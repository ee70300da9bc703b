"""Build the warehouse load by load, as the feeds arrived, and keep a load log.

Each load starts from the tables that the one before it stored, applies the
snapshots taken since, reloads the sale periods that newly recorded headers
touch, and logs when it ran and what it changed in each table. Applying a load
again finds nothing to change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import load_timestamp, ntz
from starmart.operators.scd2 import merge_snapshot
from starmart.plans import maintenance as M
from starmart.plans import quality as Q
from starmart.plans import warehouse as W
from starmart.sources.feeds import SalesFeeds
from starmart.sources.tables import append_table, dealt_out, overwrite_partitions, partition_filter, replace_table, stage

LOG_SCHEMA = ("load_no int, table_name string, loaded_at timestamp_ntz, rows_added bigint, rows_changed bigint, "
              "rows_removed bigint, rows_stored bigint")
DIMENSIONS = {"customer": ("customers", Q.CUSTOMER_RULES, W.CUSTOMER_DIM), "seller": ("sellers", Q.SELLER_RULES, W.SELLER_DIM),
              "product": ("products", Q.PRODUCT_RULES, W.PRODUCT_DIM)}
FACT_KEY = ["id_sale", "product_key"]
#: The end of the load that takes everything.
EVER = dt.datetime(9999, 12, 31)


@dataclass(frozen=True)
class Loaded:
    """The warehouse after a load: its dimensions, how many rows each table has,
    and up to when headers were taken."""

    dims: W.Dimensions
    rows: dict[str, int]
    until: dt.datetime | None


def table_changes(old: DataFrame, new: DataFrame, key: list[str]) -> dict[str, int]:
    """How many keys are new, have another value in any column, or are gone."""
    rest = [c for c in new.columns if c not in key]
    both = old.select(*key, F.struct(*rest).alias("old")).join(new.select(*key, F.struct(*rest).alias("new")), key, "full_outer")
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("rows_added"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))).alias("rows_changed"),
        F.count_if(F.col("new").isNull()).alias("rows_removed")).first().asDict()


def nothing_loaded(feeds: SalesFeeds) -> Loaded:
    """The empty warehouse that the first load starts from."""
    spark, dims = feeds.customers.sparkSession, {}
    for name, (feed, _, spec) in DIMENSIONS.items():
        types = {f.name: f.dataType for f in getattr(feeds, feed).schema} | {
            spec.surrogate_key: T.LongType(), spec.start_col: T.TimestampNTZType(), spec.end_col: T.TimestampNTZType()}
        dims[name] = spark.createDataFrame([], T.StructType([T.StructField(c, types[c]) for c in spec.columns]))
    return Loaded(W.Dimensions(**dims), {}, None)


def run_load(feeds: SalesFeeds, layout: M.WarehouseLayout, before: Loaded, load_no: int, until: dt.datetime,
             lines: DataFrame | None = None) -> Loaded:
    """Bring the warehouse from the state ``before`` up to ``until``: the snapshots
    taken at that instant and the headers recorded earlier. The log is appended.
    ``lines`` are the sale lines as ``fact_lines`` prepares them, if that was done."""
    spark = feeds.customers.sparkSession
    loaded_at = spark.range(1).select(load_timestamp().alias("at")).first().at
    changes, dims = {}, {}
    for name, (feed, rules, spec) in DIMENSIONS.items():
        old = getattr(before.dims, name)
        snapshot = getattr(feeds, feed).where(F.col(rules.ts_col) == ntz(until))
        if snapshot.isEmpty():
            dims[name], changes[name] = old, dict.fromkeys(("rows_added", "rows_changed", "rows_removed"), 0)
            continue
        merged = merge_snapshot(old, Q.usable_snapshot_rows(snapshot, rules), spec, until)
        dims[name] = replace_table(merged, layout.staging(f"dim_{name}-{load_no}"))
        changes[name] = table_changes(old, dims[name], [spec.surrogate_key])
    known = W.Dimensions(**dims)
    as_of = M.feeds_as_of(feeds, until, until)
    first = before.until is None
    periods = None if first else M.touched_periods(as_of, before.until, until)
    facts = W.with_sale_keys(W.fact_rows(as_of, known, periods, lines=lines))
    fresh = stage(M.clustered_by_period(facts), layout.staging(f"facts-{load_no}"), ["sale_period"])
    kept = fresh.limit(0) if first else M.read_facts(spark, layout.facts).where(partition_filter("sale_period", periods))
    changes["fact_sales"] = table_changes(kept.drop("sale_key"), fresh.drop("sale_key"), FACT_KEY)
    if first:
        replace_table(fresh, layout.facts, ["sale_period"])
    else:
        overwrite_partitions(fresh, layout.facts, "sale_period", periods)
    tables = {t if t == "fact_sales" else f"dim_{t}": found for t, found in changes.items()}
    rows = {t: before.rows.get(t, 0) + found["rows_added"] - found["rows_removed"] for t, found in tables.items()}
    log = [(load_no, t, loaded_at, found["rows_added"], found["rows_changed"], found["rows_removed"], rows[t])
           for t, found in tables.items()]
    append_table(spark.createDataFrame(log, LOG_SCHEMA).coalesce(1), layout.table("load_log"))
    return Loaded(known, rows, until)


def load_all(feeds: SalesFeeds, layout: M.WarehouseLayout) -> Loaded:
    """One load for each time that any snapshot was taken, then one for all headers
    recorded since. There are few loads, so looping over them is bounded. Every load
    looks for sales among all headers and lines, so these are dealt out by sale once."""
    taken = set()
    for feed, rules, _ in DIMENSIONS.values():
        taken |= {r[0] for r in getattr(feeds, feed).select(rules.ts_col).distinct().collect()}
    state = nothing_loaded(feeds)
    sales = {"sale_headers": feeds.headers, "fact_lines": Q.fact_lines(feeds.details)}
    with dealt_out(sales, "id_sale", layout.staging("sales")) as stored:
        feeds = replace(feeds, headers=stored["sale_headers"])
        for load_no, until in enumerate([*sorted(taken), EVER], start=1):
            state = run_load(feeds, layout, state, load_no, until, stored["fact_lines"])
    return state
