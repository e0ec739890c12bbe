"""Physical plans of every report: no Cartesian product, no nested-loop join, no Python evaluation.

Reports are built on the small table set and their physical plans are
searched for operators that would not hold up on large inputs: a Cartesian
product or broadcast nested-loop join (all pairs of two inputs) and Python
UDF evaluation (rows shipped to Python workers one batch at a time).
"""

from __future__ import annotations

import inspect
import re

import pytest

from churnlens import jobs

UNSCALABLE = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|PythonUDF")

REPORTS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_unscalable_operator(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not UNSCALABLE.findall(plan)


@pytest.mark.parametrize("name", ["rule_segments", "customer_features", "feature_churn_test", "adoption_churn_test", "feature_churn_test_by_feature"])
def test_events_are_counted_before_accounts_are_joined(spark, small_dir, name):
    """From the documents upwards come the removal of repeats and the count or distinct, and only then a join."""
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    nodes = [(len(line) - len(line.lstrip(" :+-")), line.lstrip(" :+-").split(" ")[0]) for line in plan]
    at = next(i for i, (_, node) in enumerate(nodes) if node == "Generate")
    depth, above = nodes[at][0], []
    for level, node in reversed(nodes[:at]):
        if level < depth:
            depth = level
            above.append(node)
    assert above[: above.index("Join")].count("Aggregate") >= 2, above
