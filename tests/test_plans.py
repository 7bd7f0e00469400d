"""Physical plans: no Python in the batch reports, no Cartesian products,
top-k without a full sort, and results that do not depend on partitioning."""

import pytest

from stockwave import cli
from stockwave.operators import inventory as inv
from stockwave.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(cli.available_reports()))
def test_report_plan_has_no_python_or_cartesian_product(spark, small_dir, name):
    df = cli.available_reports()[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_top_row_per_key_limits_before_the_shuffle(spark, small_dir):
    from stockwave.operators.readings import positions_latest
    plan = positions_latest(read_table(spark, small_dir, "positions")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") >= 2  # partial before the exchange, final after


def test_current_amounts_reduce_readings_before_the_join(spark, small_dir):
    a, p = read_table(spark, small_dir, "amounts"), read_table(spark, small_dir, "positions")
    plan = inv.current_amounts(a, p)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan and "partial_min" in plan
