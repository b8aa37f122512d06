"""Keeping an enrichment up to date: only customers whom a change can touch are enriched again.

Every run stores its result together with what it depends on: a hash of the customer's own columns, and for each
look-up a hash of the key that the customer was looked up by. Beside it lie the hashes of all reference rows. The next run
compares the hashes. A reference row that was added, removed or altered names a key, and the customers with this key
are the ones it can affect, whether or not they matched anything before.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.functions.text import fold_first_name
from geoenrich.operators import geocode as geo_ops, lookups
from geoenrich.operators.joins import lookup_join
from geoenrich.plans.queries import AS_OF_YEAR
from geoenrich.session import materialize
from geoenrich.sources import tables as T

RESULT_TABLE = "enrichment"
REFERENCE_TABLE = "enrichment_references"
ENRICHED = ("c_insee", "c_iris", "c_qualite_iris", "codgeo", "e_age", "rev")
CUSTOMER_INPUTS = ("prenom", "cp", "ville", "lieu_dit")


@dataclass
class References:
    """The reference tables, each reduced to what customers look up in it."""

    postcodes: DataFrame
    iris: DataFrame
    area_ages: DataFrame
    name_ages: DataFrame
    income: DataFrame

    @classmethod
    def of(cls, postcodes: DataFrame, iris: DataFrame, demographics: DataFrame, first_names: DataFrame, profile: DataFrame) -> References:
        income = lookups.first_row_per_key(profile.select("id", "codgeo", "rev"), ["codgeo"]).drop("id")
        return cls(postcodes, iris, lookups.area_mean_ages(demographics), lookups.first_name_mean_ages(first_names, AS_OF_YEAR), income)

    @classmethod
    def stored(cls, spark: SparkSession, folder: str) -> References:
        names = (T.POSTCODES, T.IRIS_AREAS, T.AREA_DEMOGRAPHICS, T.FIRST_NAMES, T.AREA_PROFILE)
        return cls.of(*[T.read_table(spark, folder, name) for name in names])

    def hashes(self) -> DataFrame:
        """``(key, content)`` of every look-up row."""
        postcodes = geo_ops.postcode_lookup(self.postcodes, first_match=True)
        iris = geo_ops.iris_lookup(self.iris, first_match=True)
        rows = (
            (postcodes, _key("postcode", "_pc_code", "_pc_key"), ("c_insee",)),
            (iris, _key("iris", "_ir_commune", "_ir_key"), ("code_iris",)),
            (self.area_ages, _key("area age", "codgeo"), ("e_age_geo",)),
            (self.name_ages, _key("name age", "prenom_key"), ("e_age_prenom",)),
            (self.income, _key("income", "codgeo"), ("rev",)),
        )
        found = None
        for df, key, content in rows:
            part = df.select(key.alias("key"), F.xxhash64(*content).alias("content"))
            found = part if found is None else found.unionByName(part)
        return found


def _key(lookup: str, *columns: str) -> Column:
    return F.xxhash64(F.lit(lookup), *[F.col(c).cast("string") for c in columns])


def enrich(customers: DataFrame, references: References) -> DataFrame:
    """``id``, the :data:`ENRICHED` columns, ``_inputs`` (hash of the customer's own columns) and ``_keys`` (of its look-ups)."""
    located = geo_ops.geocode(customers, references.postcodes, references.iris, first_match=True, carry=("id",))
    rows = geo_ops.with_place_keys(located).withColumn("prenom_key", fold_first_name(F.col("prenom")))
    for lookup, on in ((references.area_ages, "codgeo"), (references.name_ages, "prenom_key"), (references.income, "codgeo")):
        rows = lookup_join(rows, lookup, on, "left")
    keys = F.array(
        _key("postcode", "cp", "_ville_key"), _key("iris", "c_insee", "_lieu_key"), _key("area age", "codgeo"),
        _key("name age", "prenom_key"), _key("income", "codgeo"),
    )
    return rows.withColumn("e_age", people.blend_ages(F.col("e_age_geo"), F.col("e_age_prenom"))).select(
        "id", *ENRICHED, F.xxhash64(*CUSTOMER_INPUTS).alias("_inputs"), keys.alias("_keys")
    )


def store_enrichment(customers: DataFrame, references: References) -> DataFrame:
    """Enrich all customers and store the result, to be kept up to date by :func:`refresh_enrichment`."""
    T.replace_table(references.hashes(), REFERENCE_TABLE)
    return T.replace_table(enrich(customers, references), RESULT_TABLE)


def affected_customers(customers: DataFrame, earlier: DataFrame, changed_keys: DataFrame) -> DataFrame:
    """``customers`` who are new, altered, or were looked up by one of the ``changed_keys`` (column ``key``)."""
    known = earlier.select("id", F.col("_inputs").alias("_before"))
    altered = customers.join(known, "id", "left").where(~F.xxhash64(*CUSTOMER_INPUTS).eqNullSafe(F.col("_before"))).select("id")
    looked_up = lookup_join(earlier.select("id", F.explode("_keys").alias("key")), changed_keys, "key", "left_semi").select("id")
    return customers.join(altered.union(looked_up).distinct(), "id", "left_semi")


def refresh_enrichment(customers: DataFrame, references: References) -> DataFrame:
    """Bring the stored enrichment up to the present ``customers`` and ``references`` and say what changed.

    One row per customer of now or of the earlier run: id, ``change`` (new, removed, changed or same) and the enriched columns, NULL
    for those removed. The stored result is replaced once the new one is complete.
    """
    spark = customers.sparkSession
    earlier = T.stored_result(spark, RESULT_TABLE)
    hashes = materialize(references.hashes())
    before = T.stored_result(spark, REFERENCE_TABLE).withColumnRenamed("content", "_before")
    changed = hashes.join(before, "key", "full").where(~F.col("content").eqNullSafe(F.col("_before"))).select("key").distinct()
    again = materialize(enrich(affected_customers(customers, earlier, materialize(changed)), references))

    columns = [*ENRICHED, "_inputs", "_keys"]
    now, then = F.struct(*columns), F.struct(*[F.col(c) for c in columns])
    present = customers.select("id", F.lit(True).alias("_present"))
    rows = (
        earlier.select("id", then.alias("_then"))
        .join(again.select("id", now.alias("_again")), "id", "full")
        .join(present, "id", "left")
        .withColumn("_now", F.when(F.col("_present"), F.coalesce("_again", "_then")))
    )
    same = F.lit(True)
    for c in ENRICHED:
        same = same & F.col(f"_then.{c}").eqNullSafe(F.col(f"_now.{c}"))
    change = F.when(F.col("_now").isNull(), "removed").when(F.col("_then").isNull(), "new").when(same, "same").otherwise("changed")
    rows = materialize(rows.select("id", change.alias("change"), "_now.*"))
    T.replace_table(rows.where(F.col("change") != "removed").drop("change"), RESULT_TABLE)
    T.replace_table(hashes, REFERENCE_TABLE)
    return rows.select("id", "change", *ENRICHED)
