"""Reference-table preparation: first row per key, area ages, first-name ages.

Each lookup is reduced to one value per key before it meets the customers,
so the customer join is a plain equi-join on a small, unique-keyed table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.functions import people
from geoenrich.functions.text import fold_first_name


def first_row_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "id") -> DataFrame:
    """Keep the row with the lowest ``order_col`` for each key, NULL values included.

    Runs as a partial aggregation, so a key with many rows is combined map-side.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.min_by(packed, F.col(order_col)).alias("_first"))
        .select(*keys, *[F.col("_first")[c].alias(c) for c in rest])
    )


def area_mean_ages(tbrefgeo: DataFrame) -> DataFrame:
    """``(codgeo, e_age_geo)``: mean resident age of the first row of each area code."""
    ages = tbrefgeo.select("id", "codgeo", people.area_mean_age().alias("e_age_geo"))
    return first_row_per_key(ages, ["codgeo"]).select("codgeo", "e_age_geo")


def first_name_mean_ages(
    first_names: DataFrame,
    as_of_year: int,
    weighted: bool = False,
    fold_names: bool = False,
) -> DataFrame:
    """``(prenom_key, e_age_prenom)`` from births per year, first row per key.

    Keys are the lower-cased name, or with ``fold_names`` the same folded key as
    customers' names (accents dropped, then lower-cased).
    """
    key = fold_first_name(F.col("prenom")) if fold_names else F.lower(F.col("prenom"))
    ages = first_names.select(
        "id",
        key.alias("prenom_key"),
        people.first_name_mean_age(first_names.columns, as_of_year, weighted).alias("e_age_prenom"),
    )
    return first_row_per_key(ages, ["prenom_key"]).select("prenom_key", "e_age_prenom")
