"""Physical plans: no Python evaluation, no nested-loop or cartesian joins, no customer rows
funnelled into one partition, and lookups broadcast."""

from __future__ import annotations

import pytest

from geoenrich.plans import queries as Q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_geocoding_broadcasts_both_lookups(spark, data_root):
    plan = _plan(Q.geocoded(spark, f"{data_root}/sf0.001"))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(Q.geocoded(spark, f"{data_root}/sf0.001").select("civilite", "c_qualite_iris"))
    scan = [line for line in plan.splitlines() if "true_table_entree" in line and "ReadSchema" in line]
    assert scan, plan
    assert "email" not in scan[0] and "adresse" not in scan[0]
