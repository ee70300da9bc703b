"""Row numbers that stay the same however often a plan runs again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.tables import materialize


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_numbers(docs: DataFrame, label: str) -> tuple[DataFrame, str]:
    """Store the rows with a distinct number each and return them read back,
    with the number column's name. Ids of documents may repeat or be null, so
    they can't tell rows apart; numbers that aren't stored may change when a
    lost task runs again."""
    name = free_name(docs, "row_number")
    return materialize(docs.withColumn(name, F.monotonically_increasing_id()), label), name
