"""Change detection between a stored row and an incoming one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_changed(left: str, right: str, columns: Sequence[str]) -> Column:
    """True when any tracked column differs between two aliased sides.

    The comparison is null-safe and exact: case, blanks and Unicode form
    all count as differences.
    """
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def changed_columns(left: str, right: str, columns: Sequence[str]) -> Column:
    """Array of the tracked column names that differ, in declared order."""
    flagged = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c))
               for c in columns]
    return F.array_compact(F.array(*flagged))


def code_points(col: str | Column) -> Column:
    """Length in Unicode code points, blanks and combining marks included."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c)


def case_lookup(col: str | Column, mapping: dict) -> Column:
    """A simple ``CASE`` without ``ELSE``: the mapped value, NULL when the
    input matches no key."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for key, value in mapping.items():
        out = F.when(c == F.lit(key), F.lit(value)) if out is None else \
            out.when(c == F.lit(key), F.lit(value))
    return out if out is not None else F.lit(None)


def update_where(df, condition: Column, values: dict):
    """Conditional update of a DataFrame: columns in ``values`` take the new
    value where ``condition`` holds and keep theirs elsewhere."""
    return df.withColumns({c: F.when(condition, F.lit(v) if not isinstance(v, Column) else v)
                          .otherwise(F.col(c)) for c, v in values.items()})
