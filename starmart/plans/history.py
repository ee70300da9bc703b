"""Customer dimension history: the merge action feed, why versions opened
and closed, the current state, and a single incremental load step."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import ntz
from starmart.functions.compare import update_where
from starmart.operators.scd2 import load_schedule, merge_snapshot, replay_snapshots, version_lineage
from starmart.plans.quality import CUSTOMER_RULES, usable_snapshot_rows
from starmart.plans.warehouse import CUSTOMER_DIM
from starmart.sources.tables import replace_table

TRACKED = list(CUSTOMER_DIM.tracked)


def change_feed(dim: DataFrame) -> DataFrame:
    """Per load and key that opens a version: INSERT when the key had no
    open version before the load (new, returning, first load), UPDATE when
    its open version closed because a tracked value changed."""
    lineage = version_lineage(dim, CUSTOMER_DIM)
    action = F.when(F.col("reason") == "changed", F.lit("UPDATE")).otherwise(F.lit("INSERT"))
    return lineage.select(F.col("validity_start_date").alias("snapshot_ts"), "id_customer",
                          action.alias("action"), *TRACKED)


def expired_versions(dim: DataFrame) -> DataFrame:
    """Versions closed by a load in which their key has no usable row: the
    key was deleted, or all its rows in that load were rejected."""
    lineage = version_lineage(dim, CUSTOMER_DIM)
    return lineage.where(F.col("close_reason") == "expired").select(
        "customer_key", "id_customer", "validity_start_date", "validity_end_date")


def closed_changed(dim: DataFrame) -> DataFrame:
    """Versions closed by a changed tracked value, with the differing
    columns (in declared order) and the replacing version's key."""
    lineage = version_lineage(dim, CUSTOMER_DIM)
    diff = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"next_{c}")), F.lit(c)) for c in TRACKED]))
    return lineage.where(F.col("close_reason") == "changed").select(
        "customer_key", "id_customer", "validity_end_date", "next_key",
        diff.alias("changed_columns"))


def new_versions(dim: DataFrame) -> DataFrame:
    """Every version with why its load opened it: new, returning, changed."""
    return version_lineage(dim, CUSTOMER_DIM).select(
        "customer_key", "id_customer", "validity_start_date", "reason")


def current_customers(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("validity_end_date").isNull())


def history_until(customers: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The dimension replayed from the snapshots taken up to ``cutoff``."""
    raw = customers.where(F.col("snapshot_ts") <= ntz(cutoff))
    return replay_snapshots(usable_snapshot_rows(raw, CUSTOMER_RULES), load_schedule(raw),
                            CUSTOMER_DIM)


def snapshot_at(customers: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """Usable rows of the snapshot taken at ``load_ts``."""
    raw = customers.where(F.col("snapshot_ts") == ntz(load_ts))
    return usable_snapshot_rows(raw, CUSTOMER_RULES)


def apply_snapshot(dim: DataFrame, customers: DataFrame, load_ts: dt.datetime) -> DataFrame:
    """One type-2 load of the snapshot taken at ``load_ts``."""
    return merge_snapshot(dim, snapshot_at(customers, load_ts), CUSTOMER_DIM, load_ts)


@dataclass(frozen=True)
class StatusChange:
    """A new status for the customers ``first`` to ``last``, loaded ``days`` after the latest snapshot."""

    days: int
    first: int
    last: int
    status: str


def load_status_changes(customers: DataFrame, changes: Iterable[StatusChange], folder: str) -> DataFrame:
    """Replay all snapshots, then change the latest one step by step and load it
    after each change. The changed source and the dimension are stored in
    ``folder`` after each step; returns the last dimension."""
    dim = replace_table(replay_snapshots(usable_snapshot_rows(customers, CUSTOMER_RULES),
                                         load_schedule(customers), CUSTOMER_DIM), f"{folder}/dim_customer/0")
    latest = customers.agg(F.max("snapshot_ts")).first()[0]
    if latest is None:
        return dim
    source = snapshot_at(customers, latest)
    for step, change in enumerate(changes, start=1):
        chosen = F.col("id_customer").between(change.first, change.last)
        source = replace_table(update_where(source, chosen, {"customer_status": change.status}),
                               f"{folder}/customer_source/{step}")
        dim = replace_table(merge_snapshot(dim, source, CUSTOMER_DIM, latest + dt.timedelta(days=change.days)),
                            f"{folder}/dim_customer/{step}")
    return dim
