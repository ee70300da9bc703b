"""Dense, repeatable surrogate keys without a single-task global sort.

A global ``row_number()`` funnels every row through one task, and
``monotonically_increasing_id`` alone leaves gaps that depend on
partitioning. Here rows are range-partitioned on the (unique) order, so
partitions are balanced by sampling however skewed the leading column is
(one load, one hour or one key holding a third of the rows still spreads
over many partitions). Each partition is numbered in its own task, the
numbered rows are materialized, and each partition is offset by the row
counts of the partitions before it. The result equals
``row_number() OVER (ORDER BY ...)`` and does not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.ranking import with_position


def dense_sequence(df: DataFrame, out_col: str, order_by: Sequence[str | Column],
                   start_after: int = 0) -> DataFrame:
    """Number rows ``start_after + 1, start_after + 2, ...`` in ``order_by``
    order, which must be a unique total order of the rows."""
    order = [F.col(c).asc() if isinstance(c, str) else c for c in order_by]
    numbered = with_position(df, order, "_seq")
    return numbered.withColumn(out_col, (F.col("_seq") + F.lit(start_after)).cast("bigint")) \
        .drop("_seq")
