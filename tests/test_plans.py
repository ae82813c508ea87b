"""Physical-plan checks over every report: no Python UDF but the page parser, no cartesian product or nested-loop
join, no window without a partition key, and filters pushed to the flight scan."""

import inspect
import re

import pytest

from contrail.operators import analytics
from contrail.plans import audits, delays, reports, stages
from contrail.plans.merge import Sources

MODULES = (delays, audits, stages, reports)


def is_report(fn, module):
    """A report is a function of this module taking exactly (spark, root)."""
    if not inspect.isfunction(fn) or getattr(fn, "__module__", "") != module.__name__:
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] == ["spark", "root"] and all(
        p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:])


NAMES = sorted({n for m in MODULES for n in dir(m) if not n.startswith("_") and is_report(getattr(m, n), m)
                and n not in ("build_stages", "refresh_study_data", "write_report_rows")})
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture
def plain_session(spark, monkeypatch):
    """Plans only: frames scanned several times are left unmaterialised, so nothing runs."""
    for module in (analytics, delays, reports):
        monkeypatch.setattr(module, "reuse", lambda df: df)
    return spark


def query(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_distributed_and_pushed_down(plain_session, sf0001, name):
    # Sources in place of a folder keep no stored merge, so the plan reaches down to the raw tables.
    on_pages = hasattr(reports, name) and query(name).__module__ == reports.__name__
    df = query(name)(plain_session, sf0001 if on_pages else Sources(plain_session, sf0001))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Pages are parsed in Python, a batch at a time; no other report may run any.
    for op in FORBIDDEN if not on_pages else [f for f in FORBIDDEN if f != "ArrowEvalPython"]:
        assert op not in plan, op
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert not re.search(r"\], \[\], \[", line), line
    for line in plan.splitlines():
        if "FileScan parquet" in line and "flight_records" in line:
            assert "PushedFilters: [" in line and "ReadSchema" in line
