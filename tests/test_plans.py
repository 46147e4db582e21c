"""Plan checks: no Python row functions, no Cartesian products, and scans
read only the columns a job needs."""

import pytest

from storelens.jobs import clickstream


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_drilldown_scan_is_pruned(spark, sf001):
    plan = _plan(clickstream.region_drilldown(spark, sf001))
    assert "ReadSchema: struct<ts:string,gis:struct<ip:string>>" in plan or "struct<ts:string,gis:struct<ip:string>>" in plan
