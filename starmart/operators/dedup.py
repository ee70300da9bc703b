"""Collapsing repeats and versions.

All of these aggregate with map-side partial aggregation, so a key that
holds a large share of the rows is combined inside each task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: Sequence[str] | str, order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows that tie on (key, order_col) must be identical (exact repeats of
    one recorded version), so no tie-break is needed. This is the upsert
    rule of a current-state table: a stored row is only ever replaced by a
    later version, so applying the feed in any split or order of batches
    gives the same result.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in rest])).alias("_latest")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col] + rest]) \
        .select(*df.columns)


def distinct_with_copies(df: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Distinct rows (nulls compare equal) with the number of raw copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies_col))


def distinct_beside_key(df: DataFrame, key: Sequence[str], copies_col: str, variants_col: str) -> DataFrame:
    """Distinct rows (nulls compare equal) with the number of raw copies and the
    number of distinct rows that share their ``key``.

    Rows must be partitioned by a part of the key already. Each task then sorts its
    rows once, which serves both counts and later joins on the key, and holds no
    table of distinct rows in memory."""
    columns = [*key, *(c for c in df.columns if c not in key)]
    same = Window.partitionBy(*columns).orderBy(columns[0])
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counted = df.withColumns({copies_col: F.count(F.lit(1)).over(whole), "_nth": F.row_number().over(same)})
    return with_key_count(counted.where("_nth = 1").drop("_nth"), key, variants_col)


def with_key_count(df: DataFrame, key: Sequence[str], count_col: str) -> DataFrame:
    """Add the number of rows sharing each key (NULL keys compare equal).

    The count is a window over the key. Callers first collapse exact
    repeats (so a hot group of copies is already one row) and partition by
    a prefix of the key, which lets the window reuse that partitioning
    instead of shuffling again.
    """
    return df.withColumn(count_col, F.count(F.lit(1)).over(Window.partitionBy(*key)))


def present_keys(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of one column, for existence checks."""
    out = df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias or column))
    return out.distinct()
