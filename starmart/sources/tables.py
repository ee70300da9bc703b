"""Writers and readers for stored warehouse tables (parquet by path).

Spark refuses to overwrite files that the same plan reads, and a parquet
folder has no transactions. Jobs therefore stage what they are about to
store in a fresh folder, read it back, and only then replace the target.
Partition-level replacement uses dynamic partition overwrite, so months
that are not rewritten keep their files byte for byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Folders that ``materialize`` has written since ``copies_emptied`` began.
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, in declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Replace the whole table at ``path`` with ``df`` and return it read back."""
    writer = df.write.mode("overwrite")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def append_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Append ``df`` to the table at ``path`` and return the table read back."""
    writer = df.write.mode("append")
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def stage(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Materialize ``df`` in a staging folder and return it read back.

    This cuts the lineage: later steps read the staged files instead of
    recomputing the plan, and a later overwrite of a table that ``df`` was
    computed from no longer reads and writes the same files in one plan.
    """
    return replace_table(df, path, partition_by)


def materialize(df: DataFrame, label: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the session's checkpoint
    folder and return it read back.

    Later steps that use the rows more than once (a count and a join, say)
    then read the files instead of recomputing the plan twice, and the
    lineage is cut, so a lost executor does not force a recomputation from
    the raw feeds. A writing task holds a row group in memory;
    ``row_group_bytes`` makes them smaller than Parquet's default.
    """
    from starmart.session import job_folder
    path = job_folder(df.sparkSession, label)
    if (copies := _copies.get()) is not None:
        copies.append(path)
    writer = df.write if row_group_bytes is None else df.write.option("parquet.block.size", row_group_bytes)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def copies_emptied(spark: SparkSession) -> Iterator[None]:
    """Empty the folders that ``materialize`` writes inside the block when it ends,
    so that no copy of personal data is left in them. What was computed from them
    must be stored by then."""
    made: list[str] = []
    token = _copies.set(made)
    try:
        yield
    finally:
        _copies.reset(token)
        for path in made:
            spark.range(0).write.mode("overwrite").parquet(path)


def overwrite_partitions(staged: DataFrame, path: str, partition_col: str,
                         values: Iterable[int] | None = None) -> None:
    """Replace the given partitions of the table at ``path`` with ``staged``.

    Partitions present in ``staged`` are rewritten with dynamic partition
    overwrite; every other partition of the table is left untouched. Listed
    ``values`` that have no rows in ``staged`` are emptied explicitly, since
    dynamic overwrite alone would leave their old rows in place.
    ``staged`` must not be computed from the files at ``path``.
    """
    spark = staged.sparkSession
    (staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path))
    if values is None:
        return
    wanted = sorted({int(v) for v in values})
    present = {int(r[0]) for r in staged.select(partition_col).distinct().collect()}
    empty_schema = T.StructType([f for f in staged.schema.fields if f.name != partition_col])
    for value in wanted:
        if value not in present:
            (spark.createDataFrame([], empty_schema).write.mode("overwrite")
                .parquet(f"{path.rstrip('/')}/{partition_col}={value}"))


def partition_filter(col: str, values: Iterable[int]):
    """A predicate on a partition column that Spark uses to prune folders."""
    return F.col(col).isin(sorted({int(v) for v in values}))


@contextmanager
def dealt_out(tables: dict[str, DataFrame], key: str, folder: str) -> Iterator[dict[str, DataFrame]]:
    """The given tables stored below ``folder`` in buckets by ``key``. Inside the block
    they can be joined on it or grouped by it any number of times without moving their
    rows. There is a bucket for each shuffle partition of the session."""
    names: dict[str, str] = {}
    spark = next(iter(tables.values())).sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        for table, df in tables.items():
            name = f"{table}_{uuid.uuid4().hex[:12]}"
            df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key) \
                .option("path", f"{folder}/{table}").saveAsTable(name)
            names[table] = name
        yield {table: spark.table(name) for table, name in names.items()}
    finally:
        for name in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_tables(spark: SparkSession, database: str, schemas: dict[str, T.StructType], location: str,
                  bucketed_by: dict[str, str] | None = None, buckets: int = 16) -> list[str]:
    """Create a namespace and an empty, typed parquet table per schema, each
    stored under ``location``. Existing tables are left as they are.

    ``bucketed_by`` names the column that a table's rows are dealt out by. Tables
    with equal ``buckets`` on the column that joins them join without a shuffle."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    for name, schema in schemas.items():
        full = f"`{database}`.`{name}`"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        key = (bucketed_by or {}).get(name)
        dealt = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS" if key else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {full} ({columns}) USING parquet {dealt} "
                  f"LOCATION '{location.rstrip('/')}/{name}'")
        names.append(full)
    return names


def load_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Typed bulk load of files in any format Spark reads. Text formats fail
    on the first malformed row instead of turning it into NULLs."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt in ("csv", "json", "text"):
        reader = reader.option("mode", "FAILFAST")
    return reader.options(**(options or {})).load(path).select(*schema.names)
