"""Spend reports over conformed tables read only the months that they need."""

import re

import pytest

from partsflow.plans import spend, upkeep
from tests.compare import spark_rows


@pytest.fixture(scope="module", params=["root_small", "root_odd"])
def tables(spark, request, tmp_path_factory):
    root, out = request.getfixturevalue(request.param), f"{tmp_path_factory.mktemp('conformed')}/tables"
    upkeep.write_conformed_tables(spark, root, out)
    return root, out


@pytest.mark.parametrize("job", [spend.spend_budget_report, spend.spend_trend])
@pytest.mark.parametrize("days", [30, 400])
def test_same_rows_from_fewer_folders(spark, tables, job, days):
    root, conformed = tables
    got = job(spark, root, days=days, conformed=conformed)
    assert spark_rows(got) == spark_rows(job(spark, root, days=days))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*decision_month[^\]]*>= 202", plan)
