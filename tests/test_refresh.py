"""A refreshed enrichment equals a full one and touches only what changed; tables are replaced whole or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoenrich.plans import refresh
from geoenrich.sources import tables as T


def test_refresh_equals_full_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    customers = T.read_table(spark, folder, T.CUSTOMERS)
    names = (T.POSTCODES, T.IRIS_AREAS, T.AREA_DEMOGRAPHICS, T.FIRST_NAMES, T.AREA_PROFILE)
    now = [T.read_table(spark, folder, name) for name in names]
    last = F.col("id") % 10
    # Every reference table has rows that were missing or different.
    before = [df.where(last != digit) for digit, df in enumerate(now)]
    before[4] = now[4].withColumn("rev", F.when(last == 7, F.col("rev") + 1).otherwise(F.col("rev")).cast("decimal(10,2)"))
    refresh.store_enrichment(customers.where(last != 1).withColumn("prenom", F.when(last == 3, "x").otherwise(F.col("prenom"))), refresh.References.of(*before))

    present, references = customers.where(last != 2), refresh.References.of(*now)
    got = refresh.refresh_enrichment(present, references)
    columns = ["id", *refresh.ENRICHED]
    full = refresh.enrich(present, references).select(columns)
    kept = got.where("change <> 'removed'").select(columns)
    assert kept.exceptAll(full).count() == full.exceptAll(kept).count() == 0
    assert T.stored_result(spark, refresh.RESULT_TABLE).select(columns).exceptAll(full).count() == 0
    kinds = {(r["change"], r["d"]) for r in got.select("change", last.alias("d")).distinct().collect()}
    assert {d for c, d in kinds if c == "new"} == {1} and {d for c, d in kinds if c == "removed"} == {2}
    assert {c for c, d in kinds if d == 5} == {"same", "changed"}

    again = refresh.refresh_enrichment(present, references)
    assert [r["change"] for r in again.select("change").distinct().collect()] == ["same"]


def test_only_affected_customers_are_enriched_again(spark):
    people = spark.createDataFrame([(i, "A", 1, "T", None) for i in range(4)], "id long, prenom string, cp int, ville string, lieu_dit string")
    own = F.xxhash64(*refresh.CUSTOMER_INPUTS)
    earlier = people.where("id < 3").select("id", F.when(F.col("id") == 0, 0).otherwise(own).alias("_inputs"), F.array(F.col("id") + 100).alias("_keys"))
    changed = spark.createDataFrame([(101,), (999,)], "key long")
    assert sorted(r.id for r in refresh.affected_customers(people, earlier, changed).collect()) == [0, 1, 3]


def test_stopped_write_leaves_the_old_table(spark, tmp_path):
    path = f"{tmp_path}/tables/demo"
    T.write_whole(spark.range(5), path)
    broken = spark.range(100).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        T.write_whole(broken, path)
    assert spark.read.parquet(path).count() == 5
    T.write_whole(spark.read.parquet(path).where("id > 1"), path)  # may read what it replaces
    assert spark.read.parquet(path).count() == 3
