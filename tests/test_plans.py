"""Physical plans of every lazy job: all work stays in the JVM and no join forms all pairs."""

from __future__ import annotations

import inspect

import pytest

from crashlens import jobs

# Jobs that write, checkpoint or train when called; their plans are checked through their parts.
EAGER = {
    "load_and_clean_tables", "crash_report_batch", "validate_and_quarantine_persons",
    "validate_and_quarantine_units", "vin_crash_components", "fatality_risk_model", "injury_severity_model",
}
LAZY = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in EAGER
)
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", LAZY)
def test_plan_is_jvm_only_without_pair_joins(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]
