"""Cube measures, rollups, grouping sets, drill-down and pivots over a star.

All measures are additive (sums and a count), so every level can be
re-aggregated from a finer one. Rollups carry ``grouping_id`` with one bit
per grouping column, first column highest, set when the column is rolled
up, so a subtotal is never confused with a NULL member.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import date_parts, member_caption
from starmart.operators.ranking import with_position_in

MONEY_SUM = "decimal(38,2)"
MEASURES = ("quantity", "total_price", "discount", "fact_count")


def measure(name: str) -> Column:
    """One cube measure over star rows."""
    if name == "quantity":
        return F.sum("quantity").cast("bigint").alias("quantity")
    if name == "total_price":
        return F.sum("total_price").cast(MONEY_SUM).alias("total_price")
    if name == "discount":
        return F.sum("discount").cast(MONEY_SUM).alias("discount")
    if name == "fact_count":
        return F.count(F.lit(1)).alias("fact_count")
    raise ValueError(f"unknown measure {name}")


def remeasure(name: str, over: WindowSpec | None = None) -> Column:
    """Re-aggregate a measure from pre-aggregated cells, of a group or a window."""
    total = F.sum(name) if over is None else F.sum(name).over(over)
    return total.cast("bigint" if name in ("quantity", "fact_count") else MONEY_SUM).alias(name)


def cube_slice(star: DataFrame, by: Sequence[str], measures: Sequence[str] = MEASURES,
               where: Column | None = None) -> DataFrame:
    """Measures for the cells of ``by`` after an optional filter; attributes
    not in ``by`` are at their All level. Only cells with facts appear."""
    rows = star if where is None else star.where(where)
    return rows.groupBy(*by).agg(*[measure(m) for m in measures])


def hierarchy_rollup(star: DataFrame, levels: Sequence[str],
                     measures: Sequence[str] = MEASURES) -> DataFrame:
    """All prefixes of one hierarchy (e.g. year > quarter > month > day)
    plus the grand total, with ``grouping_id``."""
    return cross_hierarchies(star, [levels], measures)


def hierarchy_prefixes(levels: Sequence[str]) -> list[list[str]]:
    return [list(levels[:i]) for i in range(len(levels) + 1)]


def cross_hierarchies(star: DataFrame, hierarchies: Sequence[Sequence[str]],
                      measures: Sequence[str] = MEASURES) -> DataFrame:
    """Every combination of one level per hierarchy, as grouping sets.

    With two hierarchies of 5 and 3 levels this is 15 sets instead of the
    2^6 of a full cube. Rows are first aggregated to the finest grain that
    their sets need, so sets are computed from cells rather than facts.
    """
    columns = [c for h in hierarchies for c in h]
    cells = cube_slice(star, columns, measures)
    if len(hierarchies) == 1:
        return cross_cells(cells, hierarchies, measures)
    return _cross_levels(cells.repartition(*hierarchies[-1]), cube_slice(star, columns[:-1], measures), hierarchies, measures)


def _grouped_sets(cells: DataFrame, hierarchies: Sequence[Sequence[str]], measures: Sequence[str]) -> DataFrame:
    columns = [c for h in hierarchies for c in h]
    sets = [sum(combo, []) for combo in itertools.product(*[hierarchy_prefixes(h) for h in hierarchies])]
    grouped = cells.groupingSets([[F.col(c) for c in s] for s in sets], *columns)
    return grouped.agg(F.grouping_id().cast("int").alias("grouping_id"), *[remeasure(m) for m in measures])


def _set_cell(finest: DataFrame, last: Sequence[str], rolled: Sequence[str], kept: Sequence[str],
              measures: Sequence[str]) -> Column:
    """The cell of one grouping set, in the first row of those that add up to it and
    NULL in the others. ``kept`` are the columns of ``rolled`` that the set keeps."""
    place = F.lit(sum((c not in kept) << n for n, c in enumerate(reversed([*rolled, *last])) if c in rolled))
    members = [(F.col(c) if c in kept else F.lit(None).cast(finest.schema[c].dataType)).alias(c) for c in rolled]
    below = [c for c in rolled if c not in kept]
    if not below:
        return F.struct(*members, place.alias("grouping_id"), *measures)
    rows = Window.partitionBy(*last, *kept).orderBy(*below)
    whole = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cell = F.struct(*members, place.alias("grouping_id"), *[remeasure(m, whole) for m in measures])
    return F.when(F.row_number().over(rows) == 1, cell)


def _cross_levels(finest: DataFrame, upper: DataFrame, hierarchies: Sequence[Sequence[str]],
                  measures: Sequence[str]) -> DataFrame:
    """The grouping sets from one cell per finest member, dealt out by the members of
    the last hierarchy, and from ``upper``, the cells without that one's finest level.

    The sets which keep the finest level are summed without moving a cell again. A
    task sorts its cells once and sums every level of a hierarchy in that order, which
    takes a fraction of the memory of a table with the cells of all levels. The other
    sets have few cells."""
    columns = [c for h in hierarchies for c in h]
    *others, last = hierarchies
    coarse = _grouped_sets(upper, [*others, last[:-1]], measures) \
        .withColumns({"grouping_id": F.col("grouping_id") * 2 + 1, last[-1]: F.lit(None).cast(finest.schema[last[-1]].dataType)})

    rolled = columns[:-len(last)]
    sets = [_set_cell(finest, last, rolled, sum(combo, []), measures)
            for combo in itertools.product(*[hierarchy_prefixes(h) for h in others])]
    fine = finest.select(*last, F.array(*sets).alias("_sets")) \
        .select(*last, F.explode(F.array_compact("_sets")).alias("_set")).select(*last, "_set.*")
    return fine.select(*columns, "grouping_id", *measures).unionByName(coarse.select(*columns, "grouping_id", *measures))


def cross_cells(cells: DataFrame, hierarchies: Sequence[Sequence[str]],
                measures: Sequence[str] = MEASURES) -> DataFrame:
    """The grouping sets of ``cross_hierarchies`` from cells that hold the
    measures already. Several cells may share a member; they add up.

    The last hierarchy should be the one with the most members, such as customers,
    because cells are dealt out by its finest members.
    """
    columns = [c for h in hierarchies for c in h]
    if len(hierarchies) == 1:
        return _grouped_sets(cells, hierarchies, measures).select(*columns, "grouping_id", *measures)
    totals = [remeasure(m) for m in measures]
    finest = cells.repartition(*hierarchies[-1]).groupBy(*columns).agg(*totals)
    return _cross_levels(finest, cells.groupBy(*columns[:-1]).agg(*totals), hierarchies, measures)


def drill_down(star: DataFrame, path: Mapping[str, object], child: str,
               measures: Sequence[str] = MEASURES) -> DataFrame:
    """Measures for the children of one member, given by its path."""
    cond = F.lit(True)
    for col, value in path.items():
        cond = cond & (F.col(col) == F.lit(value))
    return star.where(cond).groupBy(*path.keys(), child).agg(*[measure(m) for m in measures])


def pivot_measure(star: DataFrame, rows: Sequence[str], column: str, values: Sequence,
                  value_col: str, prefix: str) -> DataFrame:
    """Cross-tab: sum of ``value_col`` per row key, one column per listed
    value of ``column`` (named ``prefix + value``). Listing the values
    avoids a pass to discover them; other values appear in no column."""
    out = star.groupBy(*rows).pivot(column, list(values)).agg(
        F.sum(value_col).cast(MONEY_SUM))
    return out.select(*rows, *[F.col(f"`{v}`").alias(f"{prefix}{v}") for v in values])


def attribute_members(dim: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Distinct values of each attribute as members with key, caption and
    position in key order: numbers by value (2 before 10), text by code point.
    NULL is no member."""
    numeric = {f.name for f in dim.schema.fields if isinstance(f.dataType, T.NumericType)}
    values = [F.struct(F.lit(a).alias("attribute"),
                       (F.col(a) if a in numeric else F.lit(None)).cast("decimal(38,6)").alias("_number"),
                       F.col(a).cast("string").alias("member_key")) for a in attributes]
    members = dim.select(F.explode(F.array(*values)).alias("_m")).select("_m.*") \
        .where(F.col("member_key").isNotNull()).distinct()
    return with_position_in(members, "attribute", [F.col("_number").asc(), F.col("member_key").asc()]) \
        .select("attribute", "member_key", F.col("member_key").alias("caption"), "position")


def date_members(dates: DataFrame, date_col: str) -> DataFrame:
    """Distinct year, quarter, month and day members of a date column, with the
    last part of their key as caption and their position within the level.
    There is at most one member per day and level, so a level fits one task."""
    parts = date_parts(F.col(date_col))
    keys = ("time_year", "time_quarter", "time_month", "time_day")
    levels = {"year": ("time_year",), "quarter": ("time_year", "time_quarter"),
              "month": ("time_year", "time_month"), "day": ("time_year", "time_month", "time_day")}
    members = [F.struct(F.lit(level).alias("level"),
                        *[(parts[k] if k in key else F.lit(None)).cast("int").alias(k) for k in keys],
                        member_caption(parts[key[-1]]).alias("caption"))
               for level, key in levels.items()]
    days = dates.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    rows = days.select(F.explode(F.array(*members)).alias("_m")).select("_m.*").distinct()
    in_level = Window.partitionBy("level").orderBy(*keys)
    return rows.withColumn("position", F.row_number().over(in_level).cast("bigint"))
