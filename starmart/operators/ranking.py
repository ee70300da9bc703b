"""Ordered results with an explicit position column.

A stored table has no order, so ordered reports carry ``position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.tables import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def top_n(df: DataFrame, order: Sequence[Column], n: int, position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` (which must be a total order), with
    positions 1..n. Spark computes this as a distributed top-k: each task
    keeps its best ``n`` rows and only those are merged."""
    best = df.orderBy(*order).limit(n)
    return best.withColumn(position_col,
                           F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_position(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` (a total order) without
    funnelling them through one task.

    Rows are range-partitioned and sorted, numbered inside each partition,
    and materialized in the checkpoint folder so the numbering is fixed;
    each partition's offset is the row count of the partitions before it,
    a table with one row per partition (so broadcasting it is bounded).
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = materialize(ranged.withColumn("_rid", F.monotonically_increasing_id()), "positions")
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    row = F.col("_rid") - F.shiftleft(part, _ROW_BITS)
    tagged = tagged.withColumn("_part", part).withColumn("_row", row)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(position_col, (F.col("_offset") + F.col("_row") + 1).cast("bigint")) \
        .drop("_rid", "_part", "_row", "_offset")


def with_position_in(df: DataFrame, group: str, order: Sequence[Column],
                     position_col: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``, which must be a
    total order within the group. A group of any size is numbered by many
    tasks. There must be few groups (months, attributes), none of them NULL,
    because the first position of each is broadcast."""
    numbered = with_position(df, [F.col(group).asc(), *order], "_at")
    first = numbered.groupBy(group).agg(F.min("_at").alias("_first"))
    return numbered.join(F.broadcast(first), group) \
        .withColumn(position_col, F.col("_at") - F.col("_first") + 1).drop("_at", "_first")


def small_ordered(df: DataFrame, order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """Positions for a result known to be small (e.g. one row per month)."""
    return df.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
