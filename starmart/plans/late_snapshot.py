"""Load a customer snapshot that was missed, after later ones were loaded.

The late snapshot says what held from the time it was taken until the next one.
Only the versions around that span can change: the one that held then ends early,
and what the snapshot shows becomes a version of its own, or the beginning of the
next one if that has the same values. The facts of the sales that now belong to
another version, or to none, or to one at last, are made anew.

The history from before the repair stays stored. A repair that stopped half way is
run again from it and ends with the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import ntz, period_of
from starmart.operators.keys import dense_sequence
from starmart.operators.scd2 import Scd2Spec
from starmart.operators.temporal import point_in_time_join
from starmart.plans import maintenance as M
from starmart.plans import quality as Q
from starmart.plans import warehouse as W
from starmart.plans.history import snapshot_at
from starmart.sources.feeds import SalesFeeds
from starmart.sources.tables import materialize, overwrite_partitions, partition_filter, replace_table, stage


def _values(version: str, spec: Scd2Spec) -> Column:
    """The tracked values of a version held in a struct column, NULL if there is none."""
    return F.when(F.col(version).isNotNull(), F.struct(*[F.col(f"{version}.{c}").alias(c) for c in spec.tracked]))


def versions_to_mend(dim: DataFrame, source: DataFrame, spec: Scd2Spec, taken_at: dt.datetime,
                     next_load: dt.datetime | None) -> DataFrame:
    """The keys for which the late snapshot ``source`` differs from the stored
    history: ``held``, the version that held at ``taken_at``, ``late``, the values
    the snapshot shows, and ``after``, a version the next load opened with these
    very values. Each may be NULL. A snapshot that is loaded already gives no row."""
    bk, start, end = spec.business_key, F.col(spec.start_col), F.col(spec.end_col)
    version = F.struct(*[c for c in spec.columns if c != bk])
    at = ntz(taken_at)
    held = dim.where((start <= at) & (end.isNull() | (end > at))).select(bk, version.alias("held"))
    late = source.select(bk, F.struct(*spec.tracked).alias("late"))
    opened_next = F.lit(False) if next_load is None else start == ntz(next_load)
    after = dim.where(opened_next).select(bk, version.alias("after"))
    rows = held.join(late, bk, "full_outer").where(~_values("held", spec).eqNullSafe(F.col("late")))
    same = _values("after", spec) == F.col("late")
    return rows.join(after, bk, "left").withColumn("after", F.when(same, F.col("after")))


def mend_history(dim: DataFrame, touched: DataFrame, spec: Scd2Spec, taken_at: dt.datetime,
                 next_load: dt.datetime | None) -> DataFrame:
    """The history with the late snapshot in its place. Versions keep their keys;
    new ones are numbered after the highest key."""
    bk, sk, at = spec.business_key, spec.surrogate_key, ntz(taken_at)
    until = F.lit(None).cast("timestamp_ntz") if next_load is None else ntz(next_load)

    def version(key: Column, values: str, start: Column, end: Column) -> Column:
        return F.struct(key.cast("bigint").alias(sk), *[F.col(f"{values}.{c}").alias(c) for c in spec.tracked],
                        start.alias(spec.start_col), end.alias(spec.end_col))

    held_end, after_end = F.col(f"held.{spec.end_col}"), F.col(f"after.{spec.end_col}")
    no_key, was_held = F.lit(None), F.col("held").isNotNull()
    versions = F.array_compact(F.array(
        F.when(was_held, version(F.col(f"held.{sk}"), "held", F.col(f"held.{spec.start_col}"), at)),
        F.when(F.col("late").isNotNull(),
               version(no_key, "late", at, F.when(F.col("after").isNull(), until).otherwise(after_end))),
        F.when(was_held & until.isNotNull() & (held_end.isNull() | (held_end > until)),
               version(no_key, "held", until, held_end))))
    mended = touched.select(bk, F.explode(versions).alias("v")).select(bk, "v.*").select(*spec.columns)
    replaced = touched.select(F.explode(F.array_compact(F.array(f"held.{sk}", f"after.{sk}"))).alias(sk))
    highest = dim.agg(F.max(sk)).first()[0] or 0
    opened = dense_sequence(mended.where(F.col(sk).isNull()).drop(sk), sk, [spec.start_col, bk], int(highest))
    return dim.join(replaced, sk, "left_anti").select(*spec.columns) \
        .unionByName(mended.where(F.col(sk).isNotNull())).unionByName(opened.select(*spec.columns))


def moved_sales(headers: DataFrame, touched: DataFrame, old: DataFrame, new: DataFrame, taken_at: dt.datetime) -> DataFrame:
    """Current headers whose customer version differs between two histories."""
    sales = Q.current_headers(headers).where(F.col("sale_date") >= ntz(taken_at)) \
        .join(touched.select("id_customer"), "id_customer", "left_semi")
    for dim, name in ((old, "_was"), (new, "_is")):
        sales = point_in_time_join(sales, dim, "id_customer", "sale_date", ["customer_key"], how="left",
                                   rename={"customer_key": name})
    return sales.where(~F.col("_was").eqNullSafe(F.col("_is"))).select(*headers.columns)


def replace_sales(feeds: SalesFeeds, dims: W.Dimensions, layout: M.WarehouseLayout, sales: DataFrame) -> list[int]:
    """Make the stored facts of the given current headers anew and keep the other
    facts of their periods. Returns those periods; all others stay untouched."""
    periods = sorted(r[0] for r in sales.select(period_of("sale_date")).distinct().collect())
    if not periods:
        return []
    columns = [c for c in W.FACT_COLUMNS if c != "sale_key"]
    kept = M.read_facts(sales.sparkSession, layout.facts).where(partition_filter("sale_period", periods)) \
        .join(sales.select("id_sale"), "id_sale", "left_anti")
    facts = kept.select(*columns).unionByName(W.fact_rows(feeds, dims, headers=sales).select(*columns))
    staged = stage(M.clustered_by_period(W.with_sale_keys(facts)), layout.staging("replaced-sales"), ["sale_period"])
    overwrite_partitions(staged, layout.facts, "sale_period", periods)
    return periods


def load_late_snapshot(feeds: SalesFeeds, dims: W.Dimensions, layout: M.WarehouseLayout,
                       taken_at: dt.datetime) -> tuple[W.Dimensions, list[int]]:
    """Repair the stored customer history and facts with the snapshot of
    ``taken_at``, which the feeds hold by now. Returns the dimensions, the repaired
    one stored beside the old one, and the sale periods that changed."""
    loads = feeds.customers.select("snapshot_ts").where(F.col("snapshot_ts") >= ntz(taken_at))
    arrived, next_load = loads.agg(F.min("snapshot_ts"), F.min(F.when(F.col("snapshot_ts") > ntz(taken_at),
                                                                      F.col("snapshot_ts")))).first()
    if arrived != taken_at:
        return dims, []
    touched = materialize(versions_to_mend(dims.customer, snapshot_at(feeds.customers, taken_at), W.CUSTOMER_DIM,
                                           taken_at, next_load), "late-customers")
    if touched.isEmpty():
        return dims, []
    history = mend_history(dims.customer, touched, W.CUSTOMER_DIM, taken_at, next_load)
    mended = replace(dims, customer=replace_table(history, layout.staging("dim_customer")))
    sales = materialize(moved_sales(feeds.headers, touched, dims.customer, mended.customer, taken_at), "moved-sales")
    return mended, replace_sales(feeds, mended, layout, sales)


def repaired_versions(old: DataFrame, new: DataFrame, facts: DataFrame) -> DataFrame:
    """Every version of the repaired history, what the repair changed in it (``new``,
    ``end_changed`` or ``kept``) and how many facts point to it."""
    before = old.select("id_customer", "validity_start_date", F.struct("validity_end_date").alias("_was"))
    counts = facts.groupBy("customer_key").agg(F.count(F.lit(1)).alias("fact_count"))
    same_end = F.col("_was.validity_end_date").eqNullSafe(F.col("validity_end_date"))
    change = F.when(F.col("_was").isNull(), "new").when(~same_end, "end_changed").otherwise("kept")
    return new.join(before, ["id_customer", "validity_start_date"], "left").join(counts, "customer_key", "left") \
        .select(*W.CUSTOMER_DIM.columns, change.alias("change"), F.coalesce("fact_count", F.lit(0)).alias("fact_count"))
