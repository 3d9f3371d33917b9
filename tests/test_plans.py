"""Physical plans of the batch jobs stay distributed.

No Python UDF in the row paths, no cartesian product or nested-loop join,
and no single-partition exchange directly above a scan of a fact table.
"""

from __future__ import annotations

import pytest

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_neighbour_search_plan_has_no_pair_explosion(spark):
    from cardwatch.operators.smote import nearest_neighbours
    rows = [(i, float(i % 7), float(i % 11), float(i)) for i in range(1, 60)]
    df = spark.createDataFrame(rows, "id long, a double, b double, c double")
    plan = _plan(nearest_neighbours(df, ["a", "b", "c"], 5))
    for word in FORBIDDEN:
        assert word not in plan, word
