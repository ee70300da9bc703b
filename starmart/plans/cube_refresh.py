"""A stored cube summary that a refresh updates in part.

The summary holds a cell for every time level crossed with every geography
level, stored in blocks of one grain and one year. When the facts of some
periods were reloaded, the day cells of those periods are computed from the
facts, and all coarser cells from finer cells: those with a year from the day
cells of the touched years, those without from the cells of all years. Blocks of
other years stay as they are. As blocks are replaced, not added to, a refresh
that stopped half way or runs twice ends with the same summary.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import cube as C
from starmart.plans.reports import GEO_LEVELS, TIME_LEVELS, cube_aggregate
from starmart.sources.tables import overwrite_partitions, partition_filter, replace_table, stage

LEVELS = [*TIME_LEVELS, *GEO_LEVELS]
CELL_COLUMNS = [*LEVELS, "grouping_id", *C.MEASURES]

# grouping_id has a bit for each column that is rolled up: four of time, then two of geography.
TIME_GRAINS = {"day": 0b000000, "month": 0b000100, "quarter": 0b001100, "year": 0b011100, "all": 0b111100}
GEO_GRAINS = (0b00, 0b01, 0b11)


def block_of(grain: int, year: int = 0) -> int:
    """Partition value of a grain's cells in one year; year 0 holds cells without one."""
    return grain * 10_000 + year


def _with_block(cells: DataFrame) -> DataFrame:
    year = F.coalesce("time_year", F.lit(0))
    return cells.withColumn("cell_block", (F.col("grouping_id") * 10_000 + year).cast("int"))


def store_summary(star: DataFrame, path: str) -> DataFrame:
    """Compute every cell and store the summary at ``path``."""
    return replace_table(_with_block(cube_aggregate(star)), path, ["cell_block"]).select(*CELL_COLUMNS)


def refresh_summary(path: str, reloaded: DataFrame, periods: Iterable[int], staging: str) -> DataFrame:
    """Update the summary after the facts of ``periods`` (yyyymm) were reloaded.
    ``reloaded`` holds the star rows of exactly those periods, ``staging`` is a
    fresh folder. Returns the summary."""
    spark = reloaded.sparkSession
    stored = spark.read.parquet(path)
    periods = sorted(set(periods))
    years = sorted({p // 100 for p in periods})
    if not periods:
        return stored.select(*CELL_COLUMNS)

    days = stored.where(partition_filter("cell_block", [block_of(TIME_GRAINS["day"], y) for y in years])
                        & ~(F.col("time_year") * 100 + F.col("time_month")).isin(periods))
    days = days.select(*LEVELS, *C.MEASURES).unionByName(C.cube_slice(reloaded, LEVELS))
    yearly = C.cross_cells(days, [TIME_LEVELS, GEO_LEVELS]).where("time_year IS NOT NULL")
    yearly = stage(_with_block(yearly), f"{staging}/years", ["cell_block"])

    of_years = F.col("grouping_id") == TIME_GRAINS["year"]
    totals = stored.where(of_years & ~F.col("time_year").isin(years)).select(*CELL_COLUMNS) \
        .unionByName(yearly.where(of_years).select(*CELL_COLUMNS))
    totals = C.cross_cells(totals.drop("grouping_id"), [GEO_LEVELS]) \
        .withColumn("grouping_id", F.col("grouping_id") + TIME_GRAINS["all"]) \
        .withColumns({level: F.lit(None).cast("int") for level in TIME_LEVELS})
    totals = stage(_with_block(totals.select(*CELL_COLUMNS)), f"{staging}/totals", ["cell_block"])

    blocks = [block_of(time + geo, year) for name, time in TIME_GRAINS.items() for geo in GEO_GRAINS
              for year in ([0] if name == "all" else years)]
    overwrite_partitions(yearly.unionByName(totals), path, "cell_block", blocks)
    return spark.read.schema(stored.schema).parquet(path).select(*CELL_COLUMNS)


def replace_named_cells(path: str, star: DataFrame, names: DataFrame, staging: str) -> None:
    """Replace the summary's cells of some customer names. ``names`` lists them by
    state and name, ``star`` holds all star rows that count for them now. Cells of
    whole states and above are neither read nor written."""
    stored = star.sparkSession.read.parquet(path).where(F.expr("cell_block div 10000 % 4") == GEO_GRAINS[0])
    others = stored.join(names, ["customer_state", "customer_name"], "left_anti").select(*CELL_COLUMNS)
    fresh = cube_aggregate(star).where(F.col("grouping_id") % 4 == GEO_GRAINS[0]).select(*CELL_COLUMNS)
    overwrite_partitions(stage(_with_block(others.unionByName(fresh)), staging, ["cell_block"]), path, "cell_block")
