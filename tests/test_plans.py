"""Plan checks: no Python in the physical plans, and no window that gathers a
table into one partition."""

import json

import pytest

from stockwise.plans import audits, dashboards, features, kpi, orders, study, warehouse
from stockwise.plans.star import StarSchema

JOBS = [getattr(m, n) for m in (kpi, audits, features, study, dashboards, orders, warehouse)
        for n in dir(m)
        if hasattr(getattr(m, n), "on_star") and getattr(m, n).__module__ == m.__name__]



@pytest.fixture(scope="module")
def star(spark, small_dir):
    return StarSchema(spark, small_dir)


def _nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_and_partitioned_windows(star, job):
    nodes = _nodes(job.on_star(star))
    assert not [n["class"] for n in nodes if "Python" in n["class"] or "Pandas" in n["class"]]
    windows = [n for n in nodes if n["class"].endswith("WindowExec")]
    assert all(n.get("partitionSpec") for n in windows)


def test_feed_filters_reach_the_scan(spark, small_dir):
    df = audits.production_null_keys(spark, small_dir)
    scans = [n for n in _nodes(df) if n["class"].endswith("FileSourceScanExec")]
    assert scans and "IsNull" in json.dumps(scans[0].get("dataFilters"))


def test_job_list_is_not_empty():
    assert len(JOBS) > 40
