"""Point-in-time joins against type-2 dimensions and the calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import to_date_col


def point_in_time_join(df: DataFrame, dim: DataFrame, business_key: str, ts_col: str,
                       take: Sequence[str], *, how: str = "inner",
                       dim_key: str | None = None,
                       start: str = "validity_start_date",
                       end: str = "validity_end_date",
                       rename: dict[str, str] | None = None) -> DataFrame:
    """Attach the dimension version valid at ``df[ts_col]``.

    The condition is key equality plus ``start <= ts AND (ts < end OR end
    IS NULL)``. Keeping the equality outside the OR lets Spark plan a hash
    or sort-merge equi-join with a residual range filter instead of a
    nested loop; adaptive execution broadcasts the dimension when it is
    small and splits hot keys when it is not. ``take`` lists the dimension
    columns to carry, ``rename`` optionally renames them.
    """
    rename = rename or {}
    dk = dim_key or business_key
    right = dim.select(F.col(dk).alias("_pit_key"), F.col(start).alias("_pit_start"),
                       F.col(end).alias("_pit_end"),
                       *[F.col(c).alias(rename.get(c, c)) for c in take])
    ts = F.col(ts_col)
    cond = ((F.col(business_key) == F.col("_pit_key")) & (ts >= F.col("_pit_start"))
            & (F.col("_pit_end").isNull() | (ts < F.col("_pit_end"))))
    return df.join(right, cond, how).drop("_pit_key", "_pit_start", "_pit_end")


def lookup_time_key(df: DataFrame, calendar: DataFrame, ts_col: str,
                    take: Sequence[str] = ("time_key",)) -> DataFrame:
    """Resolve calendar columns from the date of a timestamp (time of day is
    ignored). The calendar is one row per day of a fixed range, so it is
    safe to broadcast."""
    cal = calendar.select(F.col("time_date").alias("_cal_date"), *take)
    joined = df.join(F.broadcast(cal), to_date_col(ts_col) == F.col("_cal_date"), "inner")
    return joined.drop("_cal_date")
