"""Insight jobs against reference SQL, numpy and brute force."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.operators import neighbours, overlaps, spelling, weighting
from geoenrich.operators.age_distribution import BAND_AGES
from geoenrich.plans import insight as I
from geoenrich.plans import queries as Q


def _first(df, key):
    return {k: rows.iloc[0] for k, rows in df.sort_values("id").groupby(key)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_age_probability_matches_full_distribution(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = I.estimate_age_probability(spark, folder).toPandas().set_index("id")
    rows = Q.geocoded(spark, folder, first_match=True, carry=("id",)).select("id", "codgeo", F.lower(Q.fold_first_name(F.col("prenom"))).alias("key")).toPandas()
    names = spark.read.parquet(f"{folder}/table_prenoms_table_prenoms.parquet").toPandas()
    years = [f"n{y}" for y in range(people.FIRST_BIRTH_YEAR, people.LAST_BIRTH_YEAR + 1)]
    births = names[years].astype(float).fillna(0).clip(lower=0)
    totals = births.sum().to_numpy()
    names = _first(names.assign(key=names.prenom.str.lower()), "key")
    areas = _first(spark.read.parquet(f"{folder}/tbrefgeo.parquet").toPandas(), "codgeo")
    ages, age_of_year = np.arange(111), 2023 - np.arange(people.FIRST_BIRTH_YEAR, people.LAST_BIRTH_YEAR + 1)
    assert len(got) == len(rows)
    for row in rows.itertuples():
        own, e_age = got.loc[row.id], got.loc[row.id].e_age
        name_births = area = None
        if row.key in names:
            counts = np.nan_to_num(names[row.key][years].to_numpy(float)).clip(0)
            name_births = counts if counts.any() else None
        if row.codgeo in areas:
            bands = np.array([areas[row.codgeo][b] if areas[row.codgeo][b] is not None else np.nan for b, *_ in BAND_AGES], float)
            if not np.isnan(bands).any() and bands.sum():
                area = np.zeros(111)
                for n, (_, a, b) in zip(bands, BAND_AGES):
                    area[a : b + 1] = max(n, 0) / (b - a + 1)
        if name_births is None and area is None:
            assert np.isnan(own.e_p_5ans) and np.isnan(own.e_age_moyen)
            continue
        weight = np.zeros(111)
        if name_births is not None:
            weight[age_of_year] = name_births if area is None else np.divide(name_births, totals, out=np.zeros(len(totals)), where=totals > 0)
        weight = weight * area if name_births is not None and area is not None else weight if area is None else area
        if not weight.sum():
            assert np.isnan(own.e_p_5ans)
            continue
        weight = weight / weight.sum()
        assert own.e_p_5ans == pytest.approx(weight[abs(ages - e_age) <= 5].sum(), abs=1e-9)
        assert own.e_age_moyen == pytest.approx(weight @ ages)


def test_filled_profile_keeps_known_values(spark, data_root):
    folder = f"{data_root}/sf0.01"
    full = I.complete_area_profile(spark, folder).where("codgeo <> '0000'")
    assert full.where("rev is null or niveau_rev is null").count() == 0


def test_weights_meet_every_margin(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = I.weight_customers_to_population(spark, folder)
    assert got.count() == got.select("id").distinct().count() == 22000
    joined = got.join(Q.geocoded(spark, folder, first_match=True, carry=("id",)), "id").where("poids is not null").toPandas()
    assert joined.poids.mean() == pytest.approx(1) and joined.poids.min() > 0
    areas = spark.read.parquet(f"{folder}/tbrefgeo.parquet").toPandas().sort_values("id").drop_duplicates("codgeo")
    dept = areas.codgeo.where(areas.codgeo.str.len() != 8, "0" + areas.codgeo).str[:2]
    residents = (areas.f.astype(float).fillna(0) + areas.m.astype(float).fillna(0)).groupby(dept).sum()
    weights = joined.groupby(joined.c_insee.str[:2]).poids.sum()
    residents = residents[weights.index]
    np.testing.assert_allclose(weights / weights.sum(), residents / residents.sum(), rtol=1e-3)


def test_fitted_weights_are_products_of_factors():
    cells = [((a, b), n) for (a, b), n in zip(itertools.product("xy", "pqr"), (5, 1, 2, 3, 4, 1))]
    weights = weighting.fit_weights(cells, ({"x": 10, "y": 30}, {"p": 1, "q": 2, "r": 3}))
    table, n = np.array(weights).reshape(2, 3), np.array([c[1] for c in cells]).reshape(2, 3)
    np.testing.assert_allclose((table * n).sum(1), [4, 12], rtol=1e-6)
    np.testing.assert_allclose((table * n).sum(0), [16 / 6, 32 / 6, 8], rtol=1e-6)
    assert table[0, 0] * table[1, 1] == pytest.approx(table[0, 1] * table[1, 0])


def test_weights_with_empty_groups_or_without_solution():
    # z has no target, so its members leave, and with them group q.
    assert weighting.fit_weights([(("x", "p"), 2), (("z", "q"), 3)], ({"x": 1, "y": 5}, {"p": 1, "q": 1})) == [pytest.approx(1.0), None]
    apart = [(("x", "p"), 2), (("y", "q"), 2)]
    assert weighting.fit_weights(apart, ({"x": 1, "y": 1}, {"p": 3, "q": 1})) == [None, None]
    assert weighting.fit_weights([], ({}, {})) == []


def test_similar_names_match_brute_force(spark):
    names = ["", "a", "ab", "ba", "abc", "acb", "abcd", "xabcdy", "bcd", "aaaa", "aaaaaa", "éa", None, "abcdefghijkl"]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    got = {tuple(r) for r in spelling.similar_names(rows, rows.withColumnRenamed("name", "known")).collect()}

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            above, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
        return row[-1]

    known = [n for n in names if n is not None]
    assert got == {(a, b, distance(a, b)) for a in known for b in known if distance(a, b) <= 2}


def test_column_overlap_is_close_to_exact(spark):
    left = spark.range(40_000).select(F.concat(F.lit("É-"), "id").alias("code"), F.lit(None).cast("string").alias("nothing"), "id")
    right = spark.range(5_000, 45_000).select(F.concat(F.lit("e "), "id").alias("renamed"), (F.col("id") % 3).alias("few"))
    got = overlaps.matching_columns({"left": left, "right": right}).collect()
    assert [tuple(r)[:4] for r in got] == [("left", "code", "right", "renamed")]
    assert got[0].overlap == pytest.approx(35 / 45, abs=0.05)


def test_matching_columns_of_the_stored_tables(spark, data_root):
    got = {tuple(r)[:4]: r.overlap for r in I.find_matching_columns(spark, f"{data_root}/sf0.001").collect()}
    folder = f"{data_root}/sf0.001"
    for table_a, a, table_b, b in [("ref_iris_geo2024", "depcom", "refcp", "code_commune_insee"), ("refcp", "code_postal", "true_table_entree", "cp")]:
        one, two = (
            {str(v).lower() for v in spark.read.parquet(f"{folder}/{t}.parquet").toPandas()[c].dropna().astype(object) if v == v}
            for t, c in ((table_a, a), (table_b, b))
        )
        one, two = ({v.removesuffix(".0") for v in s} for s in (one, two))
        exact = len(one & two) / len(one | two)
        assert exact < 0.5 or got[table_a, a, table_b, b] == pytest.approx(exact, abs=0.05)


@pytest.mark.parametrize("size", [0, 1, 4, 300])
def test_nearest_rows_match_all_pairs(spark, size):
    """Over many small blocks, with repeated measures, a measure that never varies and fewer rows than wanted."""
    values = np.random.default_rng(size).integers(0, 6, (size, 2)).astype(float)
    rows = [(f"k{i:03d}", float(a), float(b), 1.0) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "name string, a double, b double, c double")
    got = {}
    for r in neighbours.nearest_rows(df, "name", ["a", "b", "c"], 5, block_rows=40).orderBy("key", "distance", "peer").collect():
        got.setdefault(r["key"], []).append(round(r["distance"], 9))
    spread = values.std(axis=0) if size > 1 else np.ones(2)
    scaled = values / np.where(spread > 0, spread, 1)
    expected = {}
    for i in range(size if size > 1 else 0):
        far = np.sqrt(((scaled - scaled[i]) ** 2).sum(axis=1))
        expected[f"k{i:03d}"] = sorted(round(float(x), 9) for j, x in enumerate(far) if j != i)[:5]
    assert got == expected
