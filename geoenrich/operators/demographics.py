"""Age and sex estimation for customers.

Plan: customers are joined to their geocodes (a customer-sized shuffle join),
then to two small lookups reduced to one age per key (area mean age by
``codgeo``, first-name mean age by folded first name), both broadcast after a
size check. Ages are blended, optionally shrunk towards a global or group
mean, turned into a birth year and labelled with a confidence level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.functions.text import fold_first_name
from geoenrich.operators.joins import lookup_join, splittable_left_join
from geoenrich.session import materialize

# Output columns of the estimate, in order.
RESULT_COLUMNS = (
    "e_annee_naissance",
    "e_p_5ans",
    "indice_conf_age",
    "e_top_age_ok",
    "e_age",
    "e_sexe",
    "c_insee",
    "c_iris",
    "c_qualite_iris",
    "civilite",
    "codgeo",
    "complement_adrs",
    "complement_nom",
    "cp",
    "e_age_geo",
    "e_age_prenom",
    "id",
    "pays",
    "prenom",
    "sexe",
    "ville",
)
# Geocode columns attached to each customer.
GEO_COLUMNS = ("c_insee", "c_iris", "c_qualite_iris", "codgeo")
# Constant share written with every estimate.
FIVE_YEAR_SHARE = 0.9


def check_columns(customers: DataFrame, first_name: str, declared_sex: str | None, declared_age: str | None) -> None:
    """Fail before any work when a named input column is absent."""
    for col in (first_name, declared_sex, declared_age):
        if col is not None and col not in customers.columns:
            raise ValueError(f"column {col!r} is not in the customer table")


def attach_geocodes(customers: DataFrame, geocoded: DataFrame, client_key: str = "id") -> DataFrame:
    """Left join customers to geocoded rows on the geocode's ``id_client``.

    ``client_key="id"`` matches the load row number written as decimal text;
    ``client_key="id_client"`` matches the business customer number. Repeated
    geocode keys multiply customer rows; unmatched customers keep NULL codes.
    """
    geo = geocoded.select(F.col("id_client").alias("_g_client"), *[F.col(c).alias("_g_" + c) for c in GEO_COLUMNS])
    keyed = customers.withColumn("_c_key", F.col(client_key).cast("string"))
    joined = splittable_left_join(keyed, geo, "_c_key", "_g_client")
    return joined.select(
        *[F.col(c) for c in customers.columns if c not in GEO_COLUMNS],
        F.col("_g_client").alias("_geo_id_client"),
        *[F.col("_g_" + c).alias(c) for c in GEO_COLUMNS],
    )


def geocodes_by_row_id(customers: DataFrame, geocoded: DataFrame) -> DataFrame:
    """``(id, id_client, c_insee, c_iris, c_qualite_iris, codgeo)`` per customer and geocode match."""
    joined = attach_geocodes(customers.select("id"), geocoded, "id")
    return joined.select("id", F.col("_geo_id_client").alias("id_client"), *GEO_COLUMNS)


def estimate_age_sex(
    customers: DataFrame,
    geocoded: DataFrame,
    area_ages: DataFrame,
    name_ages: DataFrame,
    *,
    as_of_year: int,
    first_name: str = "prenom",
    declared_sex: str | None = None,
    declared_age: str | None = None,
    client_key: str = "id",
    **options,
) -> DataFrame:
    """Estimate age, birth year and sex of each customer from the geocodes attached by ``client_key``.

    See :func:`estimate_located` for the lookups and the other options.
    """
    check_columns(customers, first_name, declared_sex, declared_age)
    return estimate_located(
        attach_geocodes(customers, geocoded, client_key),
        area_ages,
        name_ages,
        as_of_year=as_of_year,
        first_name=first_name,
        declared_sex=declared_sex,
        declared_age=declared_age,
        **options,
    )


def estimate_located(
    located: DataFrame,
    area_ages: DataFrame,
    name_ages: DataFrame,
    *,
    as_of_year: int,
    first_name: str = "prenom",
    declared_sex: str | None = None,
    declared_age: str | None = None,
    estimate_sex: bool = True,
    shrink_to: str | None = None,
    null_birth_year: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Estimate age, birth year and sex of people whose rows hold their own geocodes.

    ``area_ages`` is ``(codgeo, e_age_geo)`` and ``name_ages`` is
    ``(prenom_key, e_age_prenom)``, both unique per key. ``shrink_to`` is
    ``"all"`` to pull ages halfway to the mean of all rows, or a column name to
    pull them to the mean of rows sharing its value (a NULL group loses its
    age); a column the table lacks counts as ``"all"``. A declared age column replaces the estimates for every row.
    ``carry`` columns follow the result columns.
    """
    df = located
    sexe = F.col(declared_sex) if declared_sex is not None else F.lit("NA")
    df = df.withColumn("_sexe", sexe)
    e_sexe = people.sex_from_first_name(F.col("_sexe"), F.col(first_name)) if estimate_sex else F.lit(None).cast("string")
    df = df.withColumn("e_sexe", e_sexe)

    if declared_age is not None:
        df = df.withColumns(
            {
                "e_age_geo": F.lit(None).cast("double"),
                "e_age_prenom": F.lit(None).cast("double"),
                "e_age": F.col(declared_age).cast("double"),
                "e_top_age_ok": F.lit(people.AGE_DECLARED),
            }
        )
    else:
        df = lookup_join(df, area_ages, "codgeo", "left")
        df = df.withColumn("_prenom_key", fold_first_name(F.col(first_name)))
        df = lookup_join(df, name_ages.withColumnRenamed("prenom_key", "_prenom_key"), "_prenom_key", "left")
        df = df.withColumn("e_age", people.blend_ages(F.col("e_age_geo"), F.col("e_age_prenom")))
        df = df.withColumn(
            "e_top_age_ok",
            F.when(F.col("e_age").isNotNull(), F.lit(people.AGE_ESTIMATED)).otherwise(F.lit(people.AGE_UNKNOWN)),
        )

    if shrink_to is not None:
        # The centre is computed from the same rows it is applied to: store them once
        # instead of running the joins twice, with no column that the result doesn't need.
        if shrink_to != "all" and shrink_to not in df.columns:
            shrink_to = "all"
        needed = {*RESULT_COLUMNS, "_sexe", first_name, shrink_to, *carry}
        df = materialize(df.select(*[c for c in df.columns if c in needed]))
    if shrink_to == "all":
        centre = df.agg(F.avg("e_age")).scalar()
        df = df.withColumn("e_age", people.shrink(F.col("e_age"), centre))
    elif shrink_to is not None:
        df = shrink_to_group_mean(df, shrink_to)

    df = df.withColumns(
        {
            "e_annee_naissance": people.birth_year(F.col("e_age"), as_of_year, null_birth_year),
            "e_p_5ans": F.lit(FIVE_YEAR_SHARE),
            "indice_conf_age": people.confidence_label(F.col("e_top_age_ok"), F.col("e_age_geo"), F.col("e_age_prenom")),
            "id": F.col("id").cast("string"),
        }
    )
    return df.select(*[_result_column(df, c, first_name) for c in RESULT_COLUMNS], *carry)


def _result_column(df: DataFrame, name: str, first_name: str):
    if name == "sexe":
        return F.col("_sexe").cast("string").alias("sexe")
    if name == "prenom":
        return F.col(first_name).alias("prenom")
    if name in ("e_top_age_ok", "e_annee_naissance", "c_qualite_iris", "cp"):
        return (F.col(name) if name in df.columns else F.lit(None)).cast("int").alias(name)
    if name in ("e_age", "e_age_geo", "e_age_prenom", "e_p_5ans"):
        return F.col(name).cast("double").alias(name)
    return (F.col(name) if name in df.columns else F.lit(None)).cast("string").alias(name)


def shrink_to_group_mean(df: DataFrame, group: str) -> DataFrame:
    """Pull ``e_age`` halfway to the mean age of rows with the same ``group`` value.

    The group means are a partial aggregation (hot groups combine map-side)
    joined back as a lookup; rows with a NULL group get a NULL age.
    """
    means = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_grp")).agg(F.avg("e_age").alias("_grp_mean"))
    joined = lookup_join(df, means, F.col(group) == F.col("_grp"), "left")
    shrunk = F.when(F.col(group).isNotNull(), people.shrink(F.col("e_age"), F.col("_grp_mean")))
    return joined.withColumn("e_age", shrunk).drop("_grp", "_grp_mean")


def evidence_labels(estimates: DataFrame) -> DataFrame:
    """``(id, e_age_geo, e_age_prenom, indice_conf_evidence)``: five-level label by evidence."""
    return estimates.select(
        "id",
        "e_age_geo",
        "e_age_prenom",
        people.confidence_by_evidence(F.col("e_age_geo"), F.col("e_age_prenom")).alias("indice_conf_evidence"),
    )


def sex_from_first_names(customers: DataFrame, declared_sex: str = "sexe", first_name: str = "prenom") -> DataFrame:
    """``(id, sexe, prenom, e_sexe)`` for every customer."""
    return customers.select(
        "id",
        F.col(declared_sex).alias("sexe"),
        F.col(first_name).alias("prenom"),
        people.sex_from_first_name(F.col(declared_sex), F.col(first_name)).alias("e_sexe"),
    )


def sex_from_titles(customers: DataFrame) -> DataFrame:
    """``(id, civilite, sexe)`` with the title-derived sex of every customer."""
    return customers.select("id", "civilite", people.sex_from_title(F.col("civilite")).alias("sexe"))


def first_name_keys(customers: DataFrame, first_name: str = "prenom") -> DataFrame:
    """``(id, prenom_key)``: each customer's first-name lookup key."""
    return customers.select("id", fold_first_name(F.col(first_name)).alias("prenom_key"))
