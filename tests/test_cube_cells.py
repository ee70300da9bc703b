"""All levels of the cube from one pass over its finest cells."""

from collections import Counter
from itertools import product

from starmart.operators import cube as C

TIME, PLACE = ["year", "month"], ["state", "name"]


def test_levels_add_up_without_copying_the_finest_members(spark):
    rows = [(2016, 1, "AB", "Ann", 1), (2016, 2, "AB", "Ann", 2), (2017, 1, "CD", "Ann", 4), (2016, 1, "AB", None, 8),
            (2016, 1, "AB", "Ann", 16)]
    cells = spark.createDataFrame(rows, "year int, month int, state string, name string, quantity bigint")
    found = C.cross_cells(cells, [TIME, PLACE], ["quantity"])
    expected = Counter()
    for (*member, quantity), time, place in product(rows, range(3), range(3)):
        rolled = [False] * time + [True] * (2 - time) + [False] * place + [True] * (2 - place)
        key = [None if gone else value for gone, value in zip(rolled, member, strict=True)]
        expected[*key, int("".join(str(int(gone)) for gone in rolled), 2)] += quantity
    assert sorted(map(tuple, found.collect()), key=str) == sorted(((*k, v) for k, v in expected.items()), key=str)
    # Names are many, so their cells are summed where they lie, not copied for each level and dealt out again.
    copied = [line for line in found._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Expand" in line]
    assert copied and not any("name#" in line for line in copied)


def test_levels_are_summed_in_one_sorted_pass(spark):
    rows = [(2016, m, "AB", name, 1) for m in (1, 2) for name in ("Ann", "Bob")]
    star = spark.createDataFrame(rows, "year int, month int, state string, name string, quantity int")
    found = C.cross_hierarchies(star, [TIME, PLACE], ["quantity"]).where("grouping_id % 4 = 0")
    assert {r[0]: r[1] for r in found.groupBy("grouping_id").sum("quantity").collect()} == {0b0000: 4, 0b0100: 4, 0b1100: 4}
    plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
    dealt = next(i for i, line in enumerate(plan) if "REPARTITION_BY_COL" in line)
    # No table of the cells of all levels, and one order for all of them.
    assert not any("HashAggregate" in line for line in plan[:dealt])
    assert sum("- Sort [" in line for line in plan[:dealt]) == 1


def test_no_facts_give_no_cells(spark):
    cells = spark.createDataFrame([], "year int, month int, state string, name string, quantity bigint")
    assert C.cross_cells(cells, [TIME, PLACE], ["quantity"]).isEmpty()
