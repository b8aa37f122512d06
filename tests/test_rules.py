"""Hand-computed cases for the row rules, on small rows built by each test.

All names, titles, towns and codes here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoenrich.functions import codes, people
from geoenrich.functions.text import fold_first_name, fold_place, split_full_name
from geoenrich.operators import demographics, geocode as geo_ops, lookups, summaries

YEARS = [f"n{y}" for y in range(1913, 2015)]


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_place_fold(spark):
    got = _one(spark, lambda c: fold_place(c, "none"), ["Saint-Étienne", "SAINT ETIENNE", "L'Haÿ-les-Roses", "Vandœuvre", "Vol ", None, "Ærø ß’"])
    assert got == ["saint etienne", "saint etienne", "l'hay les roses", "vandoeuvre", "vol ", "none", "aero ss'"]
    assert _one(spark, lambda c: fold_place(c, ""), [None]) == [""]
    twice = _one(spark, lambda c: fold_place(fold_place(c, "none"), "none"), ["Évry-Ôç"])
    assert twice == _one(spark, lambda c: fold_place(c, "none"), ["Évry-Ôç"])


def test_first_name_fold(spark):
    got = _one(spark, fold_first_name, ["Léa", "LEA", "lea", "Jean-Pierre", "Jean Pierre", "", None, "Zoé "])
    assert got == ["lea", "lea", "lea", "jean-pierre", "jean pierre", "", None, "zoe "]


def test_full_name_split(spark):
    names = ["M. Jean de Lattre", "\tMme  Léa Dupont", "Dr Marie", "Solo", None, "   ", "M. Paul Durand X"]
    df = spark.createDataFrame([(n,) for n in names], "v string")
    g, p, n = split_full_name(F.col("v"))
    got = [tuple(r) for r in df.select(g, p, n).collect()]
    assert got == [
        ("M.", "Jean", "de"), ("Mme", "Léa", "Dupont"), ("Dr", "Marie", None), ("Solo", None, None),
        (None, None, None), (None, None, None), ("M.", "Paul", "Durand"),
    ]


def test_code_rules(spark):
    assert _one(spark, codes.repair_insee, ["1053", "42218", "2A004", "123", None]) == ["01053", "42218", "2A004", "123", None]
    assert _one(spark, codes.iris_suffix, ["422180101", "12", None]) == ["0101", "12", "0000"]
    df = spark.createDataFrame([("42218", "422180101"), ("01053", None), (None, None)], "c string, i string")
    rows = df.select(codes.match_quality(F.col("c"), F.col("i")), codes.area_key(F.col("c"), codes.iris_suffix(F.col("i")))).collect()
    assert [tuple(r) for r in rows] == [(1, "422180101"), (2, "010530000"), (8, "0000")]


def test_sex_rules(spark):
    df = spark.createDataFrame(
        [("Maria", None), ("Marie", None), ("Luca", None), ("Marie", "F"), ("Jean", "H"), ("Maria ", None), (None, "F"), ("", "M"), (None, None)],
        "p string, s string",
    )
    got = [r[0] for r in df.select(people.sex_from_first_name(F.col("s"), F.col("p"))).collect()]
    assert got == ["F", "M", "F", "F", "H", "M", "F", None, None]
    assert _one(spark, people.sex_from_title, ["M.", "M", None, "Mr", "MR", "Monsieur"]) == ["Homme", "Femme", "Femme", "Homme", "Femme", "Homme"]


def test_area_mean_age(spark):
    bands = [name for name, _ in people.AGE_BAND_MIDPOINTS]
    rows = [(1, "A", *[10.0] * 9), (2, "B", None, *[1.0] * 8), (3, "C", *[0.0] * 9), (4, "A", *[1.0] * 9)]
    df = spark.createDataFrame(rows, ["id", "codgeo", *bands])
    got = {r["codgeo"]: r["e_age_geo"] for r in lookups.area_mean_ages(df).collect()}
    assert got["A"] == pytest.approx(341.5 / 9)
    assert got["B"] is None and got["C"] is None


def test_first_name_age_unweighted_and_weighted(spark):
    counts = {y: 0.0 for y in YEARS}
    counts["n1980"], counts["n1990"] = 1.0, 1000.0
    empty = {y: 0.0 for y in YEARS}
    empty["n1950"] = None
    rows = [(1, "ÉRIC", *counts.values()), (2, "éric", *empty.values()), (3, "ZOÉ", *empty.values())]
    df = spark.createDataFrame(rows, ["id", "prenom", *YEARS])
    plain = {r[0]: r[1] for r in lookups.first_name_mean_ages(df, 2023).collect()}
    assert plain == {"éric": 38.0, "zoé": None}
    weighted = {r[0]: r[1] for r in lookups.first_name_mean_ages(df, 2023, weighted=True).collect()}
    assert round(weighted["éric"], 2) == 33.01
    folded = {r[0]: r[1] for r in lookups.first_name_mean_ages(df, 2023, fold_names=True).collect()}
    assert set(folded) == {"eric", "zoe"}


def test_blend_birth_year_and_labels(spark):
    cases = [(32.0, 33.0), (32.0, 35.0), (32.0, 37.0), (32.0, 42.0), (32.0, None), (None, None)]
    df = spark.createDataFrame(cases, "g double, p double")
    age = people.blend_ages(F.col("g"), F.col("p"))
    flag = F.when(age.isNotNull(), 2).otherwise(3)
    rows = df.select(age.alias("a"), people.birth_year(age, 2023).alias("y"), people.confidence_label(flag, F.col("g"), F.col("p")).alias("l"),
                     people.confidence_by_evidence(F.col("g"), F.col("p")).alias("e")).collect()
    assert [tuple(r) for r in rows] == [
        (32.5, 1991, "Confiance ++", "Confiance ++"),
        (33.5, 1989, "Confiance ++", "Confiance ++"),
        (34.5, 1989, "Confiance +", "Confiance +"),
        (37.0, 1986, "Confiance", "Confiance"),
        (32.0, 1991, "Confiance", "Confiance -"),
        (None, 2023, "Confiance -", "Confiance --"),
    ]
    assert _one(spark, lambda c: people.birth_year(c, 2023, unknown_as_null=True), [None, 2.5], "v double") == [None, 2021]


def test_age_bands(spark):
    got = _one(spark, people.age_band, [0, 20, 21, 80, 100, 101, -3], "v int")
    assert got == [None, "<20", "20-40", "60-80", "80+", None, None]


def _estimate(spark, ages, towns, shrink):
    customers = spark.createDataFrame(
        [(i + 1, t, f"P{i}") for i, t in enumerate(towns)], "id bigint, ville string, prenom string"
    ).withColumns({c: F.lit(None).cast("string") for c in ("sexe", "civilite", "complement_adrs", "complement_nom", "pays")}).withColumn("cp", F.lit(None).cast("int"))
    geocoded = spark.createDataFrame([(str(i + 1), f"G{i}") for i in range(len(ages))], "id_client string, codgeo string").withColumns(
        {"c_insee": F.lit(None).cast("string"), "c_iris": F.lit("0000"), "c_qualite_iris": F.lit(8)}
    )
    area_ages = spark.createDataFrame([(f"G{i}", a) for i, a in enumerate(ages)], "codgeo string, e_age_geo double")
    name_ages = spark.createDataFrame([], "prenom_key string, e_age_prenom double")
    out = demographics.estimate_age_sex(customers, geocoded, area_ages, name_ages, as_of_year=2023, shrink_to=shrink)
    return {r["id"]: (r["e_age"], r["e_top_age_ok"], r["e_annee_naissance"]) for r in out.collect()}


def test_global_and_group_shrink(spark):
    glob = _estimate(spark, [20.0, 40.0, 60.0], ["A", "A", None], "all")
    assert [glob[str(i)][0] for i in (1, 2, 3)] == [30.0, 40.0, 50.0]
    grp = _estimate(spark, [20.0, 40.0, 60.0], ["A", "A", None], "ville")
    assert [grp[str(i)][0] for i in (1, 2, 3)] == [25.0, 35.0, None]
    assert grp["3"][1:] == (2, 2023)


def test_missing_first_name_column_fails_before_work(spark):
    customers = spark.createDataFrame([(1, "x")], "id bigint, nom string")
    with pytest.raises(ValueError):
        demographics.estimate_age_sex(customers, customers, customers, customers, as_of_year=2023)


def test_shares_sum_to_one_and_totals_keep_order(spark):
    df = spark.createDataFrame([("A", 1.0, None), ("A", 2.0, None), ("B", None, None), (None, 4.0, None)], "t string, x double, y double")
    shares = {r[0]: r[1] for r in summaries.share(df, "t", "t").collect()}
    assert shares == pytest.approx({"A": 2 / 3, "B": 1 / 3})
    totals = [tuple(r) for r in summaries.column_totals(df, ["y", "x"], "name").collect()]
    assert totals == [("y", 0.0), ("x", 7.0)]


def test_duplicate_lookup_keys_multiply_rows_unless_first_match(spark):
    customers = spark.createDataFrame([(1, 1000, "Évry", None)], "id bigint, cp int, ville string, lieu_dit string")
    refcp = spark.createDataFrame([(1, "1001", "EVRY", 1000), (2, "1001", "EVRY", 1000)], "id bigint, code_commune_insee string, nom_de_la_commune string, code_postal int")
    iris = spark.createDataFrame([(1, "010010000", None, "01001")], "id bigint, code_iris string, lib_iris string, depcom string")
    roles = {"cp": "cp", "ville": "ville", "lieu_dit": "lieu_dit"}
    many = geo_ops.geocode(customers, refcp, iris, roles=roles).collect()
    assert [(r["c_insee"], r["c_qualite_iris"], r["codgeo"]) for r in many] == [("01001", 1, "010010000")] * 2
    one = geo_ops.geocode(customers, refcp, iris, roles=roles, first_match=True).collect()
    assert len(one) == 1
    no_locality = geo_ops.geocode(customers.drop("lieu_dit"), refcp, iris, roles=roles, first_match=True).collect()
    assert no_locality[0]["c_qualite_iris"] == 1


def test_roles_bind_to_differently_named_columns(spark):
    customers = spark.createDataFrame(
        [(1, "Évry", 1000, "M.", "Jean")], "id bigint, `Ville` string, `Code Postal` int, Titre string, `Prénom` string"
    )
    refcp = spark.createDataFrame([(1, "1001", "EVRY", 1000)], "id bigint, code_commune_insee string, nom_de_la_commune string, code_postal int")
    iris = spark.createDataFrame([(1, "010010000", "EVRY", "01001")], "id bigint, code_iris string, lib_iris string, depcom string")
    roles = {"ville": "Ville", "cp": "Code Postal", "civilite": "Titre", "prenom": "Prénom"}
    row = geo_ops.geocode(customers, refcp, iris, roles=roles).first()
    assert (row["civilite"], row["prenom"], row["ville"], row["cp"]) == ("M.", "Jean", "Évry", 1000)
    assert (row["c_insee"], row["c_qualite_iris"]) == ("01001", 2)
    with pytest.raises(ValueError):
        geo_ops.geocode(customers, refcp, iris, roles={"ville": "Town", "cp": "Code Postal"})


def test_near_miss_town_spellings_do_not_match(spark):
    customers = spark.createDataFrame(
        [(1, 42000, "Saint-Étienne", "Centre-Ville"), (2, 42000, "St-Étienne", None), (3, 42000, "Saint-Étienne ", None), (4, None, "Saint-Étienne", None)],
        "id bigint, cp int, ville string, lieu_dit string",
    )
    refcp = spark.createDataFrame([(1, "42218", "SAINT ETIENNE", 42000)], "id bigint, code_commune_insee string, nom_de_la_commune string, code_postal int")
    iris = spark.createDataFrame([(1, "422180101", "centre ville", "42218")], "id bigint, code_iris string, lib_iris string, depcom string")
    roles = {"cp": "cp", "ville": "ville", "lieu_dit": "lieu_dit"}
    rows = {r["id"]: (r["c_insee"], r["c_iris"], r["c_qualite_iris"], r["codgeo"]) for r in geo_ops.geocode(customers, refcp, iris, roles=roles, carry=("id",)).collect()}
    assert rows[1] == ("42218", "0101", 1, "422180101")
    assert rows[2] == rows[3] == rows[4] == (None, "0000", 8, "0000")
