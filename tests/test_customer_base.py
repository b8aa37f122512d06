"""Segments of customers, and the rules for duplicates and misspelt towns on small rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.operators.customers import current_records, segment_areas
from geoenrich.operators.geocode import closest_towns


def test_segments_of_few_and_constant_measures(spark):
    areas = spark.createDataFrame([("a", 1.0, 5.0, 2), ("b", 3.0, 5.0, 1), ("c", 1.0, 5.0, 9), ("d", None, 5.0, 4)], "codgeo string, x double, y double, n int")
    got = {r.codgeo: r.segment for r in segment_areas(areas, ["x", "y"], "n", 6).collect()}
    assert got["a"] == got["c"] != got["b"] and got["d"] is None
    none = segment_areas(areas.where("codgeo = 'd'"), ["x", "y"], "n", 6).collect()
    assert [r.segment for r in none] == [None]


def test_current_record_of_each_customer(spark, data_root):
    customers = spark.read.parquet(f"{data_root}/odd/true_table_entree.parquet")
    once = current_records(customers)
    again = current_records(once)
    assert once.agg(F.sum("records")).first()[0] == customers.count()
    assert again.count() == once.count() == again.where("records = 1 AND addresses = 1").count()


def test_closest_town_name(spark):
    # Made-up towns of one postcode, two of them equally close to one spelling.
    towns = spark.createDataFrame([(1, 1000, "SAINT ROCH"), (2, 1000, "ROCHEVILLE"), (3, 2000, "BAC"), (4, 2000, "BAA")], "id long, code_postal int, nom_de_la_commune string")
    asked = spark.createDataFrame([(1000, "St-Roch", 4), (2000, "bab", 1), (3000, "X", 1), (1000, None, 2), (None, "BAC", 1)], "cp int, ville string, customers long")
    got = {(r.cp, r.ville): (r.suggestion, r.distance) for r in closest_towns(asked, towns).collect()}
    assert got == {(1000, "St-Roch"): ("SAINT ROCH", 3), (2000, "bab"): ("BAA", 1), (3000, "X"): (None, None), (1000, None): (None, None), (None, "BAC"): (None, None)}


def test_current_record_keeps_one_row_and_moves_rows_once(spark):
    columns = "id long, prenom string, nom string, adresse string, cp int, ville string, id_client string"
    rows = [(1, "Zoé", "Roy", "a", 1, "T", "7"), (2, "ZOE", " Roy", "b", 1, "T", "7"), (2, "ZOE", " Roy", "b", 1, "T", "7"), (3, "Zoé", "Roy", None, 1, "T", None),
            (4, "Zoé", "Roy", None, 1, "T", None), (5, "Zoé", "Roy", "", 1, "T", None)]
    once = current_records(spark.createDataFrame(rows, columns))
    assert sorted((r.id, r.records, r.addresses) for r in once.collect()) == [(2, 3, 2), (4, 2, 1), (5, 1, 1)]
    assert "max_by(" not in once._jdf.queryExecution().optimizedPlan().toString()  # which would carry whole rows through both counts
