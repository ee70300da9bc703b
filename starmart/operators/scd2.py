"""Type-2 slowly changing dimensions from full snapshots.

One load compares a full snapshot with the open versions:

==============  ============  ===============  ==========================
Key in source   Open version  Tracked values   Result
==============  ============  ===============  ==========================
yes             no            -                open a version (new key)
yes             yes           equal            no change
yes             yes           different        close it; open a new one
no              yes           -                close it
no              no            -                no change
==============  ============  ===============  ==========================

Validity is half-open ``[start, end)``; the closing load's effective time
is both the old version's end and the new version's start, and a NULL end
means open. Closed versions and assigned surrogate keys never change.

Replaying many snapshots does not need a loop over loads. After any load
the open version of a key equals its row in that load, so the versions of
a key are exactly the runs of consecutive loads in which the key is present
with equal tracked values. ``replay_snapshots`` finds those runs with one
window per business key (a key has at most one row per load) and one
aggregate, for all loads at once. ``merge_snapshot`` applies a single load
to a stored dimension, for incremental refreshes; both give the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import ntz
from starmart.functions.compare import any_changed
from starmart.operators.keys import dense_sequence


@dataclass(frozen=True)
class Scd2Spec:
    """Names of a type-2 dimension's columns."""

    business_key: str
    surrogate_key: str
    tracked: tuple[str, ...]
    start_col: str = "validity_start_date"
    end_col: str = "validity_end_date"

    @property
    def columns(self) -> list[str]:
        return [self.surrogate_key, self.business_key, *self.tracked, self.start_col, self.end_col]


def load_schedule(snapshots: DataFrame, ts_col: str = "snapshot_ts") -> DataFrame:
    """One row per load (distinct snapshot time) with the previous and next
    load. The table holds one row per load, so it stays small."""
    loads = snapshots.select(F.col(ts_col).alias("load_ts")).distinct()
    order = Window.orderBy("load_ts")
    return loads.select(
        "load_ts",
        F.lag("load_ts").over(order).alias("prev_load_ts"),
        F.lead("load_ts").over(order).alias("next_load_ts"),
    )


def _assign_keys(versions: DataFrame, spec: Scd2Spec, start_after: int) -> DataFrame:
    keyed = dense_sequence(versions, spec.surrogate_key,
                           order_by=[spec.start_col, spec.business_key], start_after=start_after)
    return keyed.select(*spec.columns)


def replay_snapshots(usable: DataFrame, schedule: DataFrame, spec: Scd2Spec,
                     ts_col: str = "snapshot_ts", key_offset: int = 0) -> DataFrame:
    """Build a whole type-2 dimension from a series of full snapshots.

    ``usable`` holds at most one row per (business key, snapshot time) with
    the tracked columns; ``schedule`` comes from ``load_schedule`` over the
    raw snapshots, so a load whose rows were all rejected still closes the
    keys it lacks. Surrogate keys number versions by (start, business key),
    continuing after ``key_offset``.
    """
    bk, tracked = spec.business_key, list(spec.tracked)
    # The schedule holds one row per load, so broadcasting it is bounded and
    # keeps the rows partitioned by business key for the window below.
    rows = usable.select(bk, F.col(ts_col).alias("_ts"), *tracked).join(
        F.broadcast(schedule), F.col("_ts") == F.col("load_ts"), "inner")
    by_key = Window.partitionBy(bk).orderBy("_ts")
    prev = {c: F.lag(c).over(by_key) for c in tracked}
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(prev[c])
    prev_seen = F.lag("_ts").over(by_key)
    starts = (prev_seen.isNull() | ~prev_seen.eqNullSafe(F.col("prev_load_ts")) | differs)
    flagged = rows.withColumn("_starts", starts.cast("int"))
    runs = flagged.withColumn(
        "_run", F.sum("_starts").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
    versions = runs.groupBy(bk, "_run").agg(
        F.min("_ts").alias(spec.start_col),
        F.max_by("next_load_ts", "_ts").alias(spec.end_col),
        *[F.first(c).alias(c) for c in tracked],
    )
    return _assign_keys(versions, spec, key_offset)


def merge_snapshot(dim: DataFrame, source: DataFrame, spec: Scd2Spec,
                   effective_ts: dt.datetime) -> DataFrame:
    """Apply one full snapshot to a stored dimension (one type-2 load).

    ``source`` holds at most one row per business key. New versions take
    surrogate keys after the dimension's current maximum, ordered by
    business key. Re-applying the same snapshot changes nothing.
    """
    bk, sk, tracked = spec.business_key, spec.surrogate_key, list(spec.tracked)
    eff = ntz(effective_ts)
    current = dim.where(F.col(spec.end_col).isNull()).alias("t")
    closed = dim.where(F.col(spec.end_col).isNotNull())
    incoming = source.select(bk, *tracked).alias("s")
    matched = current.join(incoming, F.col(f"t.{bk}") == F.col(f"s.{bk}"), "full_outer")
    in_dim = F.col(f"t.{sk}").isNotNull()
    in_source = F.col(f"s.{bk}").isNotNull()
    changed = in_dim & in_source & any_changed("t", "s", tracked)

    kept = matched.where(in_dim).select(
        *[F.col(f"t.{c}").alias(c) for c in spec.columns if c != spec.end_col],
        F.when(~in_source | changed, eff).cast("timestamp_ntz").alias(spec.end_col),
    )
    opened = matched.where(in_source & (~in_dim | changed)).select(
        F.col(f"s.{bk}").alias(bk),
        *[F.col(f"s.{c}").alias(c) for c in tracked],
        eff.alias(spec.start_col),
        F.lit(None).cast("timestamp_ntz").alias(spec.end_col),
    )
    max_key = dim.agg(F.max(sk)).first()[0] or 0
    opened_keyed = _assign_keys(opened, spec, int(max_key))
    return closed.select(*spec.columns).unionByName(kept.select(*spec.columns)) \
        .unionByName(opened_keyed)


def merge_actions(dim: DataFrame, source: DataFrame, spec: Scd2Spec) -> DataFrame:
    """The merge's action feed for one load: ``INSERT`` for a key without an
    open version, ``UPDATE`` for a key whose open version changed, with the
    source values. Unchanged and vanished keys have no row."""
    bk, tracked = spec.business_key, list(spec.tracked)
    current = dim.where(F.col(spec.end_col).isNull()).alias("t")
    incoming = source.select(bk, *tracked).alias("s")
    matched = incoming.join(current, F.col(f"s.{bk}") == F.col(f"t.{bk}"), "left")
    in_dim = F.col(f"t.{spec.surrogate_key}").isNotNull()
    action = (F.when(~in_dim, F.lit("INSERT"))
              .when(any_changed("t", "s", tracked), F.lit("UPDATE")))
    return matched.select(F.col(f"s.{bk}").alias(bk), action.alias("action"),
                          *[F.col(f"s.{c}").alias(c) for c in tracked]) \
        .where(F.col("action").isNotNull())


def version_lineage(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Each version with its neighbours in the same business key.

    Adds ``prev_end``, ``next_start``, ``next_key``, the ``next_*`` tracked
    values, ``reason`` (``new``, ``returning`` or ``changed``: why the load
    opened it) and ``close_reason`` (``changed`` when the closing load
    opened a replacing version, ``expired`` when the key vanished, NULL
    while open). The window is per business key, which holds at most one
    version per load.
    """
    bk, sk = spec.business_key, spec.surrogate_key
    by_key = Window.partitionBy(bk).orderBy(spec.start_col)
    out = dim.select(
        "*",
        F.lag(spec.end_col).over(by_key).alias("prev_end"),
        F.lag(sk).over(by_key).alias("prev_key"),
        F.lead(spec.start_col).over(by_key).alias("next_start"),
        F.lead(sk).over(by_key).alias("next_key"),
        *[F.lead(c).over(by_key).alias(f"next_{c}") for c in spec.tracked],
    )
    reason = (F.when(F.col("prev_key").isNull(), F.lit("new"))
              .when(F.col("prev_end") == F.col(spec.start_col), F.lit("changed"))
              .otherwise(F.lit("returning")))
    close_reason = (F.when(F.col(spec.end_col).isNull(), F.lit(None).cast("string"))
                    .when(F.col("next_start") == F.col(spec.end_col), F.lit("changed"))
                    .otherwise(F.lit("expired")))
    return out.withColumn("reason", reason).withColumn("close_reason", close_reason)


def current_versions(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Open versions only."""
    return dim.where(F.col(spec.end_col).isNull())


def expire_missing(dim: DataFrame, source: DataFrame, spec: Scd2Spec,
                   effective_ts: dt.datetime) -> DataFrame:
    """Close the open versions whose key is absent from the source and leave
    everything else as it is (the deletion scan of a load, on its own)."""
    bk = spec.business_key
    gone = dim.where(F.col(spec.end_col).isNull()).select(bk).join(
        source.select(bk).distinct(), bk, "left_anti").withColumn("_gone", F.lit(True))
    marked = dim.join(gone, bk, "left")
    end = F.when(F.col(spec.end_col).isNull() & F.col("_gone"),
                 ntz(effective_ts)).otherwise(F.col(spec.end_col))
    return marked.withColumn(spec.end_col, end).select(*spec.columns)
