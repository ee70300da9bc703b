"""Integrity checks as DataFrame jobs that count (or return) violations.

Parquet tables do not enforce NOT NULL, keys or widths, so these checks are
the real guard; loads run them before writing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.compare import code_points
from starmart.operators.dedup import distinct_with_copies


def _unpivot(one_row: DataFrame, pairs: Sequence[tuple[str, str]], label_cols: Sequence[str],
             value_col: str, extra: Mapping[str, object] | None = None) -> DataFrame:
    """Turn a one-row aggregate into one row per (label, value column)."""
    extra = extra or {}
    structs = [F.struct(*[F.lit(v).alias(k) for k, v in extra.items()],
                        *[F.lit(lbl).alias(c) for c, lbl in zip(label_cols, labels)],
                        F.col(col).alias(value_col))
               for labels, col in pairs]
    return one_row.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, null_rows) for every column, in one pass."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    return _unpivot(one, [((c,), f"_n{i}") for i, c in enumerate(df.columns)],
                    ["column_name"], "null_rows", {"table_name": table})


def key_repeats(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Keys on two or more rows, the surplus rows they carry, and keys whose
    rows are not all identical (NULLs equal). One output row."""
    rows = distinct_with_copies(df, "_copies")
    per_key = rows.groupBy(*key).agg(F.sum("_copies").alias("_rows"),
                                     F.count(F.lit(1)).alias("_variants"))
    return per_key.agg(
        F.count_if(F.col("_rows") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
        F.count_if(F.col("_variants") > 1).alias("conflicting_keys"),
    ).select(F.lit(table).alias("table_name"), "*")


def orphan_counts(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str,
                  relationship: str) -> DataFrame:
    """Child rows (repeats included) whose non-null key is absent from the
    parent, and the number of distinct such keys. One output row."""
    parents = parent.select(F.col(parent_key).alias(child_key)).distinct()
    orphans = child.select(child_key).where(F.col(child_key).isNotNull()) \
        .join(parents, child_key, "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                       F.countDistinct(child_key).alias("orphan_keys")) \
        .select(F.lit(relationship).alias("relationship"), "*")


def width_violations(df: DataFrame, table: str, widths: Sequence[tuple[str, int]]) -> DataFrame:
    """Per declared text column: width, longest value and rows over width,
    lengths counted in code points as stored."""
    aggs = []
    for i, (c, w) in enumerate(widths):
        aggs += [F.max(code_points(c)).alias(f"_m{i}"),
                 F.count_if(code_points(c) > w).alias(f"_o{i}")]
    one = df.agg(*aggs)
    structs = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.lit(w).alias("width"), F.col(f"_m{i}").cast("int").alias("max_length"),
                        F.col(f"_o{i}").alias("over_rows"))
               for i, (c, w) in enumerate(widths)]
    return one.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def missing_keys(fact: DataFrame, dimensions: Mapping[str, tuple[str, DataFrame]]) -> DataFrame:
    """Facts whose key is NULL or absent from the dimension, one row per
    dimension. ``dimensions`` maps its name to its key column, named alike on
    both sides, and its rows. The facts are computed and read only once."""
    rows = fact.select(*[key for key, _ in dimensions.values()])
    for name, (key, dim) in dimensions.items():
        known = dim.select(key).distinct().withColumn(f"_in_{name}", F.lit(True))
        rows = rows.join(known, key, "left")
    one = rows.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count_if(F.col(f"_in_{name}").isNull()).alias(name) for name in dimensions])
    counts = [F.struct(F.lit(name).alias("dimension"), F.col("_rows").alias("fact_rows"),
                       F.col(name).alias("missing_rows")) for name in dimensions]
    return one.select(F.explode(F.array(*counts)).alias("_r")).select("_r.*")


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one side holds more often than the other (NULLs equal), with
    ``surplus``: positive for the left side."""
    both = left.withColumn("surplus", F.lit(1)).unionByName(right.withColumn("surplus", F.lit(-1)))
    return both.groupBy(*left.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")


def hierarchy_conflicts(dim: DataFrame, child: str, parent: str) -> DataFrame:
    """Members of ``child`` that map to two or more ``parent`` values (a
    broken many-to-one relationship), with how many versions carry them."""
    return dim.groupBy(child).agg(F.countDistinct(parent).alias("state_count"),
                                  F.count(F.lit(1)).alias("versions")) \
        .where(F.col("state_count") > 1)


def interval_checks(dim: DataFrame, business_key: str, dimension: str,
                    start: str = "validity_start_date", end: str = "validity_end_date") -> DataFrame:
    """Versions, inverted intervals, keys with overlapping intervals and keys
    with more than one open version, for half-open [start, end) intervals.

    A version overlaps an earlier one of its key when it starts before the
    latest end seen so far (open ends count as infinite); empty (inverted)
    intervals hold no instant and are ignored. The window is per business
    key, which holds one row per version.
    """
    far = F.lit("9999-12-31 00:00:00").cast("timestamp_ntz")
    nonempty = F.col(end).isNull() | (F.col(end) > F.col(start))
    by_key = Window.partitionBy(business_key).orderBy(start, end) \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = dim.select(business_key, start, end).withColumn("_nonempty", nonempty)
    rows = rows.withColumn(
        "_max_end_before",
        F.max(F.when(F.col("_nonempty"), F.coalesce(F.col(end), far))).over(by_key))
    rows = rows.withColumn("_overlaps", F.col("_nonempty")
                           & F.coalesce(F.col(start) < F.col("_max_end_before"), F.lit(False)))
    per_key = rows.groupBy(business_key).agg(
        F.count(F.lit(1)).alias("_versions"),
        F.count_if(~F.col("_nonempty")).alias("_inverted"),
        F.max(F.col("_overlaps").cast("int")).alias("_overlap"),
        F.count_if(F.col(end).isNull()).alias("_open"))
    return per_key.agg(
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("versions"),
        F.coalesce(F.sum("_inverted"), F.lit(0)).cast("bigint").alias("inverted_versions"),
        F.count_if(F.col("_overlap") == 1).alias("overlapping_keys"),
        F.count_if(F.col("_open") > 1).alias("multi_open_keys"),
    ).select(F.lit(dimension).alias("dimension"), "*")
