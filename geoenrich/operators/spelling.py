"""Names that are spelt nearly alike, found without comparing every two of them.

If one name turns into another by at most two changes of a character, then leaving out at most two characters
of each gives the same text. Every name is therefore filed under all texts it becomes by leaving out characters,
and only names that share such a text are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.operators.joins import lookup_join


def shortened(name: Column, most: int) -> Column:
    """``name`` and all texts it becomes by leaving out up to ``most`` characters."""

    def one_less(text: Column) -> Column:
        places = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text))).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda i: F.concat(F.substring(text, 1, i - 1), F.substring(text, i + 1, F.length(text))))

    found = last = F.array(name)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, one_less)))
        found = F.concat(found, last)
    return F.array_distinct(found)


def similar_names(names: DataFrame, known: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(name, known, distance)`` for every distinct ``name`` and ``known`` name at most ``max_distance`` changes apart.

    A change inserts, deletes or replaces a character. Each table has its names in the column called like it; NULL is near nothing.
    """
    known = known.where(F.col("known").isNotNull()).select("known").distinct()
    longest = known.agg(F.max(F.length("known"))).scalar()
    candidates = names.where(F.length("name") <= longest + max_distance).select("name").distinct()

    def filed(df: DataFrame, name: str) -> DataFrame:
        return df.select(name, F.explode(F.transform(shortened(F.col(name), max_distance), lambda t: F.xxhash64(t))).alias("_filed"))

    pairs = lookup_join(filed(candidates, "name"), filed(known, "known"), "_filed", "inner").select("name", "known").distinct()
    distance = F.levenshtein("name", "known", max_distance)
    return pairs.withColumn("distance", distance.cast("int")).where(F.col("distance") >= 0)
