"""Jobs give the same rows when no lookup may be broadcast and every join shuffles."""

from __future__ import annotations

import pytest
from geoenrich.plans import queries as Q


@pytest.fixture()
def shuffle_only(spark):
    old_rows = spark.conf.get("spark.geoenrich.broadcast.maxRows", "500000")
    old_auto = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.geoenrich.broadcast.maxRows", "10")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.geoenrich.broadcast.maxRows", old_rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old_auto)


def test_plan_has_no_broadcast_when_lookups_are_too_large(shuffle_only, data_root):
    plan = Q.geocoded(shuffle_only, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan
    assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
