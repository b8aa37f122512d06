"""Named jobs that say how far customer estimates can be trusted, fill their gaps and set them against the population.

Each takes ``(spark, folder of stored tables)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.functions.codes import repair_insee
from geoenrich.functions.text import fold_first_name, fold_place
from geoenrich.operators import age_distribution, lookups, overlaps, profile, spelling, weighting
from geoenrich.operators.joins import lookup_join
from geoenrich.plans import queries as Q
from geoenrich.session import materialize
from geoenrich.sources import tables as T

# Accuracy of the stored income summaries: ranks are at most about 0.4 % off.
INCOME_SKETCH_SIZE = 1000
ADULT_BANDS = tuple((name, first) for name, first, _ in age_distribution.BAND_AGES if first >= 18)


def _located(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return Q.geocoded(spark, folder, first_match=True, carry=("id", *columns))


def _with_age(located: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Add ``e_age``, estimated from the row's own area and first name."""
    names = lookups.first_name_mean_ages(T.read_table(spark, folder, T.FIRST_NAMES), Q.AS_OF_YEAR)
    aged = lookup_join(located, lookups.area_mean_ages(T.read_table(spark, folder, T.AREA_DEMOGRAPHICS)), "codgeo", "left")
    aged = lookup_join(aged, names, fold_first_name(F.col("prenom")) == F.col("prenom_key"), "left")
    return aged.withColumn("e_age", people.blend_ages(F.col("e_age_geo"), F.col("e_age_prenom"))).drop("prenom_key")


def estimate_age_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer the estimated age, the chance that it is at most five years off, and the mean of all likely ages."""
    names = age_distribution.name_age_weights(T.read_table(spark, folder, T.FIRST_NAMES), Q.AS_OF_YEAR)
    areas = age_distribution.area_age_weights(T.read_table(spark, folder, T.AREA_DEMOGRAPHICS))
    return age_distribution.age_probabilities(_located(spark, folder), names, areas)


def complete_area_profile(spark: SparkSession, folder: str) -> DataFrame:
    """The neighbourhood profile of every customer with a known commune, gaps filled from the commune or the département."""
    return profile.complete_area_profile(_located(spark, folder), T.read_table(spark, folder, T.AREA_PROFILE))


def find_misspelt_towns(spark: SparkSession, folder: str) -> DataFrame:
    """For each unmatched town spelling, every town of the country at most two characters away, whatever the postcode."""
    open_spellings = Q.unmatched_address_summary(spark, folder).where(F.col("ville").isNotNull())
    open_spellings = materialize(open_spellings.withColumn("name", fold_place(F.col("ville"), "")))
    towns = (
        T.read_table(spark, folder, T.POSTCODES)
        .select("nom_de_la_commune", repair_insee(F.col("code_commune_insee")).alias("c_insee"))
        .distinct()
        .withColumn("known", fold_place(F.col("nom_de_la_commune"), ""))
    )
    near = spelling.similar_names(open_spellings, towns)
    found = lookup_join(lookup_join(open_spellings, near, "name", "inner"), towns, "known", "inner")
    return found.select("cp", "ville", "customers", "nom_de_la_commune", "c_insee", "distance")


def income_deciles_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Median and outer deciles of customers' neighbourhood income per commune, département and country.

    One summary per commune is stored as table ``income_summaries``; the wider levels are put together from it.
    """
    income = lookups.first_row_per_key(T.read_table(spark, folder, T.AREA_PROFILE).select("id", "codgeo", "rev"), ["codgeo"]).drop("id")
    placed = _located(spark, folder).where(F.col("c_insee").isNotNull())
    incomes = lookup_join(placed, income.where(F.col("rev").isNotNull()), "codgeo", "inner")
    communes = T.replace_table(
        incomes.groupBy("c_insee").agg(
            F.count("*").alias("customers"),
            F.kll_sketch_agg_double(F.col("rev").cast("double"), INCOME_SKETCH_SIZE).alias("incomes"),
        ),
        "income_summaries",
    )

    def level(name: str, code: Column) -> DataFrame:
        grouped = communes.groupBy(code.alias("code")).agg(
            F.sum("customers").alias("customers"), F.kll_merge_agg_double("incomes", INCOME_SKETCH_SIZE).alias("incomes")
        )
        shares = {"d1": 0.1, "mediane": 0.5, "d9": 0.9}
        return grouped.select(
            F.lit(name).alias("niveau"), "code", "customers",
            *[F.kll_sketch_get_quantile_double("incomes", F.lit(share)).alias(c) for c, share in shares.items()],
        )

    wider = level("departement", F.left("c_insee", F.lit(2))).unionByName(level("pays", F.lit("FR")))
    return level("commune", F.col("c_insee")).unionByName(wider)


def weight_customers_to_population(spark: SparkSession, folder: str) -> DataFrame:
    """A weight per customer, so that adults' totals by sex, age band and département match the residents'."""
    aged = _with_age(_located(spark, folder, "sexe", "age_declare"), spark, folder)
    age = F.coalesce(F.col("age_declare").cast("double"), F.col("e_age"))
    sex = people.sex_from_first_name(F.col("sexe"), F.col("prenom"))
    band = F.coalesce(*[F.when(age >= first, F.lit(name)) for name, first in reversed(ADULT_BANDS)])
    rows = materialize(
        aged.select("id", F.when(sex == "M", F.lit("H")).otherwise(sex).alias("_sex"), band.alias("_band"), F.left("c_insee", F.lit(2)).alias("_dept"))
    )
    residents = lookups.first_row_per_key(T.read_table(spark, folder, T.AREA_DEMOGRAPHICS), ["codgeo"])
    dept = F.left(F.when(F.length("codgeo") == 8, F.concat(F.lit("0"), "codgeo")).otherwise(F.col("codgeo")), F.lit(2))

    def number(column: str) -> Column:
        return F.coalesce(F.col(column).cast("double"), F.lit(0.0))

    totals = residents.agg(*[F.sum(number(c)).alias(c) for c in ("f", "m", *[b for b, _ in ADULT_BANDS])]).first()
    by_dept = residents.groupBy(dept.alias("dept")).agg(F.sum(number("f") + number("m")).alias("n")).collect()
    targets = (
        {"F": totals["f"] or 0.0, "H": totals["m"] or 0.0},
        {b: totals[b] or 0.0 for b, _ in ADULT_BANDS},
        {r["dept"]: r["n"] for r in by_dept},
    )
    return weighting.weight_to_targets(rows, ("_sex", "_band", "_dept"), targets).select("id", "poids")


def town_mean_age_by_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Mean estimated age per town, pulled towards the overall mean as far as the town has few customers."""
    known = Q.estimates(spark, folder).where(F.col("ville").isNotNull() & F.col("e_age").isNotNull())
    return means_by_evidence(known, "ville", "e_age")


def means_by_evidence(rows: DataFrame, group: str, value: str) -> DataFrame:
    """Group means and how far to trust them, by the variance within and between groups (empirical Bayes)."""
    groups = materialize(
        rows.groupBy(group).agg(F.count("*").alias("customers"), F.avg(value).alias("age_moyen"), F.var_pop(value).alias("_spread"))
    )
    n = F.col("customers").cast("double")
    base = groups.agg(F.sum(n).alias("n"), F.count("*").alias("k"), (F.sum(n * F.col("age_moyen")) / F.sum(n)).alias("mean"), F.sum(n * n).alias("squares")).first()
    total, k, mean = base["n"], base["k"], base["mean"]
    weight = F.lit(1.0)
    if 1 < k < total:
        sums = groups.agg(F.sum(n * F.col("_spread")).alias("within"), F.sum(n * (F.col("age_moyen") - mean) ** 2).alias("between")).first()
        within = sums["within"] / (total - k)
        between = max((sums["between"] - (k - 1) * within) / (total - base["squares"] / total), 0.0)
        if within or between:
            weight = F.lit(between) / (F.lit(between) + F.lit(within) / n)
    adjusted = F.lit(mean).cast("double") + F.col("poids") * (F.col("age_moyen") - F.lit(mean).cast("double"))
    return groups.withColumn("poids", weight).select(group, "customers", "age_moyen", "poids", adjusted.alias("age_ajuste"))


def find_matching_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of different stored tables that hold the same values under whatever names."""
    names = (
        T.CUSTOMERS, T.CONTACTS, T.POSTCODES, T.IRIS_AREAS, T.AREA_DEMOGRAPHICS, T.FIRST_NAMES, T.BIRTHS_BY_SEX, T.AREA_PROFILE,
    )
    return overlaps.matching_columns({name: T.read_table(spark, folder, name) for name in names})


def _audit(name: str, rows: DataFrame, keys: dict[str, Column], unreachable: Column) -> DataFrame:
    """Rows of a reference table by what is wrong with them; ``keys`` are what customers match it by."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns if c != "id" and not c.startswith("_")])
    nulls = F.concat(*[F.col(f"`{c}`").isNull().cast("int").cast("string") for c in rows.columns if c != "id" and not c.startswith("_")])
    per_key = rows.groupBy(*[k.alias(f"_key_{c}") for c, k in keys.items()]).agg(
        F.count("*").alias("n"),
        F.count_if(unreachable).alias("unreachable"),
        F.min(F.struct(content, nulls)).alias("first"),
        F.max(F.struct(content, nulls)).alias("last"),
    )
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated"),
        F.count_if(F.col("first") != F.col("last")).alias("conflicting"),
        F.coalesce(F.sum("unreachable"), F.lit(0)).alias("unreachable"),
    ).select(F.lit(name).alias("table_name"), "*")


def audit_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Per reference table, rows that multiply customers, contradict each other or can never match."""
    postcodes, iris, demographics, names, areas = (
        T.read_table(spark, folder, name) for name in (T.POSTCODES, T.IRIS_AREAS, T.AREA_DEMOGRAPHICS, T.FIRST_NAMES, T.AREA_PROFILE)
    )
    communes = postcodes.select(repair_insee(F.col("code_commune_insee")).alias("_commune")).distinct()
    placed = lookup_join(iris, communes, F.col("depcom") == F.col("_commune"), "left")
    whole = communes.select(F.concat("_commune", F.lit("0000")).alias("_area"))
    parts = placed.where(F.col("_commune").isNotNull()).select(F.concat("depcom", F.right("code_iris", F.lit(4))).alias("_area"))
    reachable = whole.union(parts).distinct()

    def by_area(name: str, rows: DataFrame) -> DataFrame:
        found = lookup_join(rows, reachable, F.col("codgeo") == F.col("_area"), "left")
        return _audit(name, found, {"codgeo": F.col("codgeo")}, F.col("_area").isNull())

    town = {"cp": F.col("code_postal"), "town": fold_place(F.col("nom_de_la_commune"), "none")}
    area = {"depcom": F.col("depcom"), "area": fold_place(F.col("lib_iris"), "")}
    name_key = F.lower("prenom")
    return (
        _audit(T.POSTCODES, postcodes, town, F.lit(False))
        .union(_audit(T.IRIS_AREAS, placed, area, F.col("_commune").isNull()))
        .union(by_area(T.AREA_DEMOGRAPHICS, demographics))
        .union(_audit(T.FIRST_NAMES, names, {"name": name_key}, fold_first_name(name_key) != name_key))
        .union(by_area(T.AREA_PROFILE, areas))
    )
