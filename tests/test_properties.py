"""Properties of the cube and plan-shape checks on the small tables."""

from collections import defaultdict
from decimal import Decimal

import pytest

from starmart.plans import jobs
from starmart.plans import reports as R
from starmart.plans import warehouse as W
from starmart.sources.feeds import read_sales_feeds

MEASURES = ("quantity", "total_price", "discount", "fact_count")


@pytest.fixture(scope="module")
def star_rows(spark, small_dir):
    return W.star_rows(read_sales_feeds(spark, small_dir))


def _totals(rows):
    return tuple(sum((r[m] for r in rows), Decimal(0) if m in ("total_price", "discount") else 0)
                 for m in MEASURES)


def test_time_rollup_children_sum_to_parents(star_rows):
    cells = [r.asDict() for r in R.time_rollup(star_rows).collect()]
    levels = ["time_year", "time_quarter", "time_month", "time_day"]
    by_gid = defaultdict(list)
    for c in cells:
        by_gid[c["grouping_id"]].append(c)
    assert sorted(by_gid) == [0, 1, 3, 7, 15] and len(by_gid[15]) == 1
    for child_gid, parent_gid, depth in [(0, 1, 3), (1, 3, 2), (3, 7, 1), (7, 15, 0)]:
        parents = {tuple(c[lv] for lv in levels[:depth]): c for c in by_gid[parent_gid]}
        groups = defaultdict(list)
        for c in by_gid[child_gid]:
            groups[tuple(c[lv] for lv in levels[:depth])].append(c)
        assert set(groups) == set(parents)
        for key, children in groups.items():
            assert _totals(children) == tuple(parents[key][m] for m in MEASURES)


def test_cube_grains_each_sum_to_the_grand_total(star_rows):
    cells = [r.asDict() for r in R.cube_aggregate(star_rows).collect()]
    by_gid = defaultdict(list)
    for c in cells:
        by_gid[c["grouping_id"]].append(c)
    assert len(by_gid) == 15
    grand = _totals(by_gid[63])
    facts = star_rows.count()
    assert grand[3] == facts
    for gid, rows in by_gid.items():
        assert _totals(rows) == grand, gid


def test_geographic_leaves_sum_to_states(star_rows):
    cells = [r.asDict() for r in R.geographic_rollup(star_rows).collect()]
    states = {c["customer_state"]: c for c in cells if c["grouping_id"] == 1}
    leaves = defaultdict(list)
    for c in cells:
        if c["grouping_id"] == 0:
            leaves[c["customer_state"]].append(c)
    for state, rows in leaves.items():
        assert _totals(rows) == tuple(states[state][m] for m in MEASURES)


@pytest.mark.parametrize("job", [jobs.star_view, jobs.kpi_build, jobs.cube_aggregate,
                                 jobs.unmatched_sale_lines, jobs.customer_versions_at_sale])
def test_plans_stay_in_the_jvm_and_avoid_nested_loops(spark, small_dir, job, capsys):
    job(spark, small_dir).explain()
    plan = capsys.readouterr().out
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan
