"""How likely each age of a customer is, from births under the first name and the residents of the area.

The chance of an age is the product of two parts: how common the name was among the births of that year, and how
many residents of the area are of that age. Residents are known per age band only. Inside a band, sums over ages
are therefore differences of running totals of the name, which are prepared once per name: a customer costs a few look-ups
per band, not a walk through all ages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.functions.text import fold_first_name
from geoenrich.operators.joins import lookup_join
from geoenrich.operators.lookups import first_row_per_key

# First and last whole age of each band of the area demographics.
BAND_AGES = (
    ("age_0_5", 0, 5),
    ("age_6_10", 6, 10),
    ("age_11_17", 11, 17),
    ("age_18_24", 18, 24),
    ("age_25_39", 25, 39),
    ("age_40_54", 40, 54),
    ("age_55_64", 55, 64),
    ("age_65_79", 65, 79),
    ("age_over_80", 80, 90),
)
NEAR_YEARS = 5


def _count(name: str) -> Column:
    """A number of people: nothing or less than nothing counts as none."""
    return F.greatest(F.coalesce(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))


def _running(values: Column) -> Column:
    """Totals before each value and after the last one."""
    return F.aggregate(values, F.array(F.lit(0.0)), lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def name_age_weights(first_names: DataFrame, as_of_year: int) -> DataFrame:
    """Per first-name key: ``e_age_prenom`` and running totals over ages 0, 1, ... of the name's births.

    ``_share`` and ``_share_age`` sum the births over those of all names in the year, and these times the age; ``_births`` and
    ``_births_age`` the births themselves.
    """
    oldest = as_of_year - people.FIRST_BIRTH_YEAR
    columns = [f"n{as_of_year - age}" for age in range(oldest + 1)]
    present = [c for c in columns if c in first_names.columns]
    totals = first_names.agg(*[F.sum(_count(c)).alias(c) for c in present]).first().asDict()
    births = F.array(*[_count(c) if c in present else F.lit(0.0) for c in columns])
    shares = F.array(*[_count(c) / F.lit(totals[c]) if totals.get(c) else F.lit(0.0) for c in columns])

    def by_age(values: str) -> Column:
        return F.transform(values, lambda v, age: v * age)

    keyed = first_names.select(
        "id",
        F.lower("prenom").alias("_prenom_key"),
        people.first_name_mean_age(first_names.columns, as_of_year).alias("e_age_prenom"),
        births.alias("_n"),
        shares.alias("_s"),
    )
    return first_row_per_key(keyed, ["_prenom_key"]).select(
        "_prenom_key", "e_age_prenom",
        _running(F.col("_s")).alias("_share"), _running(by_age("_s")).alias("_share_age"),
        _running(F.col("_n")).alias("_births"), _running(by_age("_n")).alias("_births_age"),
    )


def area_age_weights(tbrefgeo: DataFrame) -> DataFrame:
    """``(codgeo, e_age_geo, _residents)``: residents per whole age of each band, from the first row of each area."""
    per_age = F.array(*[_count(band) / float(last - first + 1) for band, first, last in BAND_AGES])
    rows = tbrefgeo.select("id", "codgeo", people.area_mean_age().alias("e_age_geo"), per_age.alias("_residents"))
    return first_row_per_key(rows, ["codgeo"]).drop("id")


def _between(running: Column, first: Column, last: Column) -> Column:
    """Sum over the ages from ``first`` to ``last``, from running totals; the last total holds for all later ages."""
    size = F.size(running)

    def at(age: Column) -> Column:
        return F.get(running, F.greatest(F.least(age, size - 1), F.lit(0)))

    return F.when(last >= first, at(last + 1) - at(first)).otherwise(0.0)


def age_probabilities(located: DataFrame, name_ages: DataFrame, area_ages: DataFrame, carry: tuple[str, ...] = ("id",)) -> DataFrame:
    """``carry`` columns, ``e_age``, ``e_p_5ans`` and ``e_age_moyen`` of people whose rows hold ``codgeo`` and ``prenom``.

    ``e_p_5ans`` is the probability of an age within five years of the estimate ``e_age``, ``e_age_moyen`` the mean of the
    age distribution. With the area or the name alone, the residents or the births of the name make up the distribution.
    Both are NULL where nothing is known or name and area have no age in common.
    """
    rows = lookup_join(located.withColumn("_prenom_key", fold_first_name(F.col("prenom"))), name_ages, "_prenom_key", "left")
    rows = lookup_join(rows, area_ages, "codgeo", "left")
    rows = rows.withColumn("e_age", people.blend_ages(F.col("e_age_geo"), F.col("e_age_prenom")))
    named, placed = F.col("e_age_prenom").isNotNull(), F.col("e_age_geo").isNotNull()
    low = F.ceil(F.col("e_age") - NEAR_YEARS).cast("int")
    high = F.floor(F.col("e_age") + NEAR_YEARS).cast("int")

    def total(first: Column | None, last: Column | None, aged: bool) -> Column:
        """Weight of all ages from ``first`` to ``last`` (all if None), or with ``aged`` of each age times itself."""
        lower = (lambda n: F.lit(n)) if first is None else (lambda n: F.greatest(first, F.lit(n)))
        upper = (lambda n: F.lit(n)) if last is None else (lambda n: F.least(last, F.lit(n)))
        both, area_only = F.lit(0.0), F.lit(0.0)
        for i, (_, band_first, band_last) in enumerate(BAND_AGES):
            a, b = lower(band_first), upper(band_last)
            years = F.greatest(b - a + 1, F.lit(0)).cast("double")
            both = both + F.get("_residents", i) * _between(F.col("_share_age" if aged else "_share"), a, b)
            area_only = area_only + F.get("_residents", i) * (years * (a + b) / 2 if aged else years)
        births = _between(F.col("_births_age" if aged else "_births"), lower(0), upper(1000))
        return F.when(named & placed, both).when(placed, area_only).when(named, births)

    rows = rows.withColumns({"_all": total(None, None, False), "_near": total(low, high, False), "_aged": total(None, None, True)})
    some = F.col("_all") > 0
    return rows.select(
        *carry,
        "e_age",
        F.when(some, F.least(F.col("_near") / F.col("_all"), F.lit(1.0))).alias("e_p_5ans"),
        F.when(some, F.col("_aged") / F.col("_all")).alias("e_age_moyen"),
    )
