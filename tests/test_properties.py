"""Properties on generated rows: row counts under unique keys, shares, shrinking, partitioning."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.operators import geocode as geo_ops
from geoenrich.operators import summaries

# Made-up town names with accents, hyphens and case variants.
TOWNS = ["Évry", "EVRY", "Saint-Étienne", "saint etienne", "Vandœuvre", "Besançon", None]

customers_strategy = st.lists(
    st.tuples(st.sampled_from(TOWNS), st.sampled_from([1000, 4000, 7000, None]), st.sampled_from(["Église", "les prés", None])),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _tables(spark, rows):
    customers = spark.createDataFrame(
        [(i + 1, t, cp, lieu) for i, (t, cp, lieu) in enumerate(rows)], "id bigint, ville string, cp int, lieu_dit string"
    )
    refcp = spark.createDataFrame(
        [(1, "1001", "EVRY", 1000), (2, "42218", "SAINT ETIENNE", 4000), (3, "54547", "VANDOEUVRE", 7000)],
        "id bigint, code_commune_insee string, nom_de_la_commune string, code_postal int",
    )
    iris = spark.createDataFrame(
        [(1, "010010101", "EGLISE", "01001"), (2, "422180102", "Les Prés", "42218")],
        "id bigint, code_iris string, lib_iris string, depcom string",
    )
    return customers, refcp, iris


@SETTINGS
@given(rows=customers_strategy)
def test_unique_lookup_keys_keep_one_row_per_customer(spark, rows):
    customers, refcp, iris = _tables(spark, rows)
    roles = {"cp": "cp", "ville": "ville", "lieu_dit": "lieu_dit"}
    out = geo_ops.geocode(customers, refcp, iris, roles=roles, carry=("id",)).collect()
    assert sorted(r["id"] for r in out) == list(range(1, len(rows) + 1))
    for r in out:
        assert (r["c_qualite_iris"] == 8) == (r["c_insee"] is None)
        assert r["codgeo"].endswith(r["c_iris"])


@SETTINGS
@given(rows=customers_strategy, parts=st.integers(min_value=1, max_value=7))
def test_results_do_not_depend_on_partitioning(spark, rows, parts):
    customers, refcp, iris = _tables(spark, rows)
    roles = {"cp": "cp", "ville": "ville", "lieu_dit": "lieu_dit"}
    one = geo_ops.geocode(customers.coalesce(1), refcp, iris, roles=roles, carry=("id",))
    many = geo_ops.geocode(customers.repartition(parts), refcp, iris, roles=roles, carry=("id",))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, many.collect()), key=repr)
    shares = summaries.share(many, "ville", "ville").collect()
    if shares:
        assert sum(r["pourcentage"] for r in shares) == pytest.approx(1.0)


@SETTINGS
@given(ages=st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=110)), min_size=1, max_size=30))
def test_global_shrink_keeps_the_mean(spark, ages):
    df = spark.createDataFrame([(a,) for a in ages], "e_age double")
    centre = df.agg(F.avg("e_age")).scalar()
    shrunk = df.select(people.shrink(F.col("e_age"), centre).alias("e_age"))
    before = df.agg(F.avg("e_age")).first()[0]
    after = shrunk.agg(F.avg("e_age")).first()[0]
    if before is None:
        assert after is None
    else:
        assert after == pytest.approx(before, abs=1e-9)


# Letters of French place names, both cases, with the separators that occur in them.
LATIN = "abcdefghijklmnopqrstuvwxyzàâäçéèêëîïôöùûüÿœæ"
NAME_CHARS = LATIN + LATIN.upper() + "-' ’"
ACCENTS = str.maketrans("àâäçéèêëîïôöùûüÿ", "aaaceeeeiioouuuy")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(names=st.lists(st.text(alphabet=NAME_CHARS, max_size=20), min_size=1, max_size=50))
def test_place_fold_laws(spark, names):
    from geoenrich.functions.text import fold_place

    rows = [(n, n.upper(), n.lower(), n.lower().translate(ACCENTS)) for n in names]
    df = spark.createDataFrame(rows, "n string, up string, low string, plain string")
    folded = df.select(
        fold_place(F.col("n"), "none").alias("f"),
        fold_place(fold_place(F.col("n"), "none"), "none").alias("ff"),
        fold_place(F.col("up"), "none").alias("fu"),
        fold_place(F.col("low"), "none").alias("fl"),
        fold_place(F.col("plain"), "none").alias("fp"),
    ).collect()
    for r in folded:
        assert r["f"] == r["ff"] == r["fu"] == r["fl"] == r["fp"]
        assert "-" not in r["f"] and r["f"].isascii()
