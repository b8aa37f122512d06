"""Rules that derive sex, age, birth year, confidence and age band for a person."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles that the customer reports read as a man; every other title is a woman.
MALE_TITLES = ("M.", "Mr", "Monsieur")
# Declared sex values that the estimate keeps.
DECLARED_SEX_VALUES = ("H", "F")

# Age-band columns of the area demographics with the midpoint age of each band.
AGE_BAND_MIDPOINTS = (
    ("age_0_5", 2.5),
    ("age_6_10", 8.0),
    ("age_11_17", 14.0),
    ("age_18_24", 21.0),
    ("age_25_39", 32.0),
    ("age_40_54", 47.0),
    ("age_55_64", 60.0),
    ("age_65_79", 72.0),
    ("age_over_80", 85.0),
)

# Birth years covered by the first-name table, one column n<year> each.
FIRST_BIRTH_YEAR = 1913
LAST_BIRTH_YEAR = 2014

# Report age bands, closed on the right: (label, lower bound excluded, upper bound included).
AGE_BANDS = (
    ("<20", 0, 20),
    ("20-40", 20, 40),
    ("40-60", 40, 60),
    ("60-80", 60, 80),
    ("80+", 80, 100),
)

# Confidence labels.
CONF_BOTH_CLOSE = "Confiance ++"
CONF_BOTH_NEAR = "Confiance +"
CONF_MEDIUM = "Confiance"
CONF_LOW = "Confiance -"
CONF_NONE = "Confiance --"

# Age source flags.
AGE_DECLARED = 1
AGE_ESTIMATED = 2
AGE_UNKNOWN = 3


def sex_from_title(civilite: Column) -> Column:
    """``Homme`` for exactly ``M.``, ``Mr`` or ``Monsieur``; ``Femme`` otherwise, NULL included."""
    return F.when(civilite.isin(*MALE_TITLES), F.lit("Homme")).otherwise(F.lit("Femme"))


def sex_from_first_name(declared: Column, prenom: Column) -> Column:
    """A declared ``H``/``F`` is kept; else ``F`` when the name ends in a/A, else ``M``.

    A NULL or empty first name without a declared sex gives NULL.
    """
    last = F.lower(F.substring(prenom, -1, 1))
    return (
        F.when(declared.isin(*DECLARED_SEX_VALUES), declared)
        .when(prenom.isNull() | (prenom == F.lit("")), F.lit(None).cast("string"))
        .when(last == F.lit("a"), F.lit("F"))
        .otherwise(F.lit("M"))
    )


def area_mean_age() -> Column:
    """Mean resident age of an area row: sum(band x midpoint) / sum(bands).

    NULL when a band is NULL or all bands are 0.
    """
    num = None
    den = None
    for name, mid in AGE_BAND_MIDPOINTS:
        band = F.col(name).cast("double")
        num = band * F.lit(mid) if num is None else num + band * F.lit(mid)
        den = band if den is None else den + band
    return F.try_divide(num, den)


def first_name_mean_age(columns: list[str], as_of_year: int, weighted: bool = False) -> Column:
    """Mean age of bearers of a first name from its births per year.

    Unweighted: the mean of ``as_of_year - y`` over years whose count is above 0.
    Weighted: the same ages weighted by the counts. NULL counts are skipped and
    years without a column are ignored; NULL when no year qualifies. The sum
    over the year columns is one SQL expression, planned in a single call.
    """
    present = set(columns)
    num_terms, den_terms = [], []
    for year in range(FIRST_BIRTH_YEAR, LAST_BIRTH_YEAR + 1):
        name = f"n{year}"
        if name not in present:
            continue
        count = f"CAST(`{name}` AS DOUBLE)"
        weight = count if weighted else "1.0D"
        num_terms.append(f"CASE WHEN {count} > 0 THEN {weight} * {float(as_of_year - year)}D ELSE 0.0D END")
        den_terms.append(f"CASE WHEN {count} > 0 THEN {weight} ELSE 0.0D END")
    if not num_terms:
        return F.lit(None).cast("double")
    num, den = " + ".join(num_terms), " + ".join(den_terms)
    return F.expr(f"try_divide({num}, CASE WHEN ({den}) > 0 THEN ({den}) END)")


def blend_ages(geo: Column, name: Column) -> Column:
    """Mean of whichever of the two estimates exist."""
    return F.coalesce((geo + name) / F.lit(2.0), geo, name)


def shrink(age: Column, centre: Column) -> Column:
    """Pull an age halfway towards a centre."""
    return age - (age - centre) / F.lit(2.0)


def birth_year(age: Column, as_of_year: int, unknown_as_null: bool = False) -> Column:
    """``as_of_year`` minus the age rounded half to even; an unknown age counts as 0 unless asked."""
    rounded = F.rint(F.coalesce(age, F.lit(0.0))).cast("int")
    year = F.lit(as_of_year) - rounded
    if unknown_as_null:
        return F.when(age.isNotNull(), year).cast("int")
    return year.cast("int")


def _gap_label(geo: Column, name: Column) -> Column:
    gap = F.abs(geo - name)
    return (
        F.when(gap < 5, F.lit(CONF_BOTH_CLOSE))
        .when(gap < 10, F.lit(CONF_BOTH_NEAR))
        .otherwise(F.lit(CONF_MEDIUM))
    )


def confidence_label(flag: Column, geo: Column, name: Column) -> Column:
    """Label written to the results: by the gap between both estimates, else by the flag."""
    both = geo.isNotNull() & name.isNotNull()
    return (
        F.when(flag == AGE_ESTIMATED, F.when(both, _gap_label(geo, name)).otherwise(F.lit(CONF_MEDIUM)))
        .when(flag == AGE_UNKNOWN, F.lit(CONF_LOW))
        .otherwise(F.lit(CONF_NONE))
    )


def confidence_by_evidence(geo: Column, name: Column) -> Column:
    """Five levels by the evidence alone: both agree closely ... no estimate."""
    return (
        F.when(geo.isNotNull() & name.isNotNull(), _gap_label(geo, name))
        .when(geo.isNotNull() | name.isNotNull(), F.lit(CONF_LOW))
        .otherwise(F.lit(CONF_NONE))
    )


def age_band(age: Column) -> Column:
    """20-year band label, closed on the right; NULL at or below 0 and above 100."""
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (age > lo) & (age <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out
