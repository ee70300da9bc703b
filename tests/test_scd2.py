"""Type-2 dimension rules on a small, hand-checked history.

Three loads of a customer snapshot exercise every row of the merge table:
a changed key, a deleted key, an unchanged key, a new key, a returning key
and one name appearing in two states.
"""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart.operators.scd2 import (expire_missing, load_schedule, merge_actions,
                                     merge_snapshot, replay_snapshots,
                                     version_lineage)
from starmart.plans import history as H
from starmart.plans.quality import CUSTOMER_RULES, usable_snapshot_rows
from starmart.plans.warehouse import CUSTOMER_DIM, customer_dimension

T0 = dt.datetime(1970, 1, 1)
T1 = dt.datetime(2020, 2, 1)
T2 = dt.datetime(2020, 3, 1)
SCHEMA = ("id_customer bigint, customer_name string, customer_state string, "
          "customer_gender string, customer_status string, snapshot_ts timestamp_ntz")


def snapshots(spark):
    # made-up customers for the test
    rows = [
        (1, "Ana", "SP", "F", "Silver", T0), (2, "Bia", "RJ", "F", "Silver", T0),
        (3, "Caio", "SP", "M", "Gold", T0),
        (1, "Ana", "SP", "F", "Gold", T1), (3, "Caio", "SP", "M", "Gold", T1),
        (4, "Duda", "BA", "F", "Silver", T1),
        (1, "Ana", "SP", "F", "Gold", T2), (2, "Bia", "RJ", "F", "Silver", T2),
        (3, "Caio", "MG", "M", "Gold", T2), (4, "Duda", "BA", "F", "Silver", T2),
    ]
    return spark.createDataFrame(rows, SCHEMA)


EXPECTED = [
    (1, 1, "SP", "Silver", T0, T1),
    (2, 2, "RJ", "Silver", T0, T1),
    (3, 3, "SP", "Gold", T0, T2),
    (4, 1, "SP", "Gold", T1, None),
    (5, 4, "BA", "Silver", T1, None),
    (6, 2, "RJ", "Silver", T2, None),
    (7, 3, "MG", "Gold", T2, None),
]


def _short(df):
    return sorted(tuple(r) for r in df.select(
        "customer_key", "id_customer", "customer_state", "customer_status",
        "validity_start_date", "validity_end_date").collect())


def test_replay_matches_hand_checked_history(spark):
    assert _short(customer_dimension(snapshots(spark))) == EXPECTED


def test_sequential_merges_equal_replay_and_are_idempotent(spark):
    raw = snapshots(spark)
    dim = None
    for ts in (T0, T1, T2):
        source = usable_snapshot_rows(raw.where(F.col("snapshot_ts") == ts), CUSTOMER_RULES)
        if dim is None:
            dim = replay_snapshots(source, load_schedule(source), CUSTOMER_DIM)
        else:
            dim = merge_snapshot(dim, source, CUSTOMER_DIM, ts)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
        again = merge_snapshot(dim, source, CUSTOMER_DIM, ts)
        assert _short(again) == _short(dim)
    assert _short(dim) == EXPECTED


def test_lineage_reasons(spark):
    dim = customer_dimension(snapshots(spark))
    reasons = {r.customer_key: (r.reason, r.close_reason)
               for r in version_lineage(dim, CUSTOMER_DIM).collect()}
    assert reasons == {1: ("new", "changed"), 2: ("new", "expired"), 3: ("new", "changed"),
                       4: ("changed", None), 5: ("new", None), 6: ("returning", None),
                       7: ("changed", None)}
    closed = {r.customer_key: list(r.changed_columns) for r in H.closed_changed(dim).collect()}
    assert closed == {1: ["customer_status"], 3: ["customer_state"]}
    feed = {(r.snapshot_ts, r.id_customer): r.action for r in H.change_feed(dim).collect()}
    assert feed[(T1, 1)] == "UPDATE" and feed[(T1, 4)] == "INSERT" and feed[(T2, 2)] == "INSERT"


def test_unusable_rows_are_absent_from_their_load(spark):
    # made-up rows: a too-long state, a NULL status and a conflicting pair
    rows = [(1, "Ana", "SPX", "F", "Gold", T0), (2, "Bia", "RJ", "F", None, T0),
            (3, "Caio", "SP", "M", "Gold", T0), (3, "Caio", "SP", "M", "Silver", T0),
            (4, "Duda", "BA", "F", "Gold", T0), (4, "Duda", "BA", "F", "Gold", T0)]
    dim = customer_dimension(spark.createDataFrame(rows, SCHEMA))
    assert [r.id_customer for r in dim.collect()] == [4]


@st.composite
def histories(draw):
    loads = draw(st.integers(min_value=1, max_value=4))
    rows = []
    for load in range(loads):
        ts = dt.datetime(2000 + load, 1, 1)
        for key in range(1, 6):
            status = draw(st.sampled_from([None, "Gold", "Silver", "gold"]))
            if status is not None:
                rows.append((key, "N", "SP", "F", status, ts))
    if not rows:
        rows.append((1, "N", "SP", "F", "Gold", dt.datetime(2000, 1, 1)))
    return rows


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(histories())
def test_history_properties(spark, rows):
    dim = customer_dimension(spark.createDataFrame(rows, SCHEMA))
    versions = dim.collect()
    keys = sorted(r.customer_key for r in versions)
    assert keys == list(range(1, len(keys) + 1))
    by_key = {}
    for r in versions:
        assert r.validity_end_date is None or r.validity_end_date > r.validity_start_date
        by_key.setdefault(r.id_customer, []).append(r)
    last = max(r[5] for r in rows)
    latest = {r[0]: r[4] for r in rows if r[5] == last}
    for key, vs in by_key.items():
        vs.sort(key=lambda r: r.validity_start_date)
        for a, b in zip(vs, vs[1:]):
            assert a.validity_end_date is not None and a.validity_end_date <= b.validity_start_date
        open_versions = [v for v in vs if v.validity_end_date is None]
        assert len(open_versions) <= 1
        if open_versions:
            assert latest.get(key) == open_versions[0].customer_status
        else:
            assert key not in latest


@pytest.mark.parametrize("partitions", ["1", "3", "11"])
def test_keys_do_not_depend_on_partitioning(spark, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        raw = snapshots(spark).repartition(int(partitions))
        usable = usable_snapshot_rows(raw, CUSTOMER_RULES)
        assert _short(replay_snapshots(usable, load_schedule(raw), CUSTOMER_DIM)) == EXPECTED
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_expire_missing_closes_only_vanished_keys(spark):
    dim = customer_dimension(snapshots(spark).where(F.col("snapshot_ts") == T0))
    source = snapshots(spark).where(F.col("snapshot_ts") == T1)
    closed = {r.id_customer: r.validity_end_date
              for r in expire_missing(dim, source, CUSTOMER_DIM, T1).collect()}
    assert closed == {1: None, 2: T1, 3: None}


def test_merge_actions_name_inserts_and_updates(spark):
    dim = customer_dimension(snapshots(spark).where(F.col("snapshot_ts") == T0))
    source = usable_snapshot_rows(snapshots(spark).where(F.col("snapshot_ts") == T1),
                                  CUSTOMER_RULES)
    actions = {r.id_customer: r.action for r in merge_actions(dim, source, CUSTOMER_DIM).collect()}
    assert actions == {1: "UPDATE", 4: "INSERT"}
