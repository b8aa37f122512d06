"""The customer base as persons: one current record each, and segments of similar neighbourhoods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.functions.text import fold_first_name


def _digest(values: Column) -> Column:
    """128 bits that stand for a struct of values, NULL apart from the empty text."""
    return F.unhex(F.md5(F.to_json(values)))


def current_records(customers: DataFrame) -> DataFrame:
    """One row per customer: the row with the highest ``id``, with ``records`` and ``addresses`` counts.

    Rows with a business number are one customer if they share it and the folded first and last name.
    Rows without one are the same customer only if they are equal in everything but ``id``.
    Counts of an earlier run are replaced.
    """
    columns = [c for c in customers.columns if c not in ("records", "addresses")]
    whole = F.when(F.col("id_client").isNull(), F.struct(*[c for c in columns if c != "id"]))
    # Counting needs no more than digests of person and address, so that whole rows are shuffled only once.
    person = F.struct("id_client", fold_first_name(F.trim("prenom")), fold_first_name(F.trim("nom")), whole)
    keyed = customers.select(*columns).withColumn("_person", _digest(person))
    # One row per person and address first, so that a number with very many rows is reduced before it meets in one task.
    places = keyed.groupBy("_person", _digest(F.struct("adresse", "cp", "ville")).alias("_place")).agg(
        F.max("id").alias("_latest"), F.count("*").alias("_rows")
    )
    people = places.groupBy("_person").agg(
        F.max("_latest").alias("_latest"), F.sum("_rows").alias("records"), F.count("*").alias("addresses")
    )
    rows = keyed.withColumnRenamed("_person", "_owner")
    latest = people.join(rows, (F.col("_latest") == F.col("id")) & (F.col("_person") == F.col("_owner")), "left")
    # An id that a person has twice still gives one row.
    return latest.dropDuplicates(["_latest", "_person"]).select(*columns, "records", "addresses")


def segment_areas(areas: DataFrame, measures: Sequence[str], size: str, segments: int, attempts: int = 8) -> DataFrame:
    """Add ``segment`` (0 to ``segments`` - 1) to areas, grouping those with similar ``measures``.

    K-means over the distinct sets of measures, each weighted by the ``size`` of its areas and scaled to
    mean 0 and standard deviation 1. Areas with a missing measure get NULL. Runs again from
    other starting points, at most ``attempts`` times, when a segment stays empty.
    """
    complete = F.lit(True)
    for m in measures:
        complete = complete & F.col(m).isNotNull()
    sets = areas.where(complete).groupBy(*[F.col(m).cast("double").alias(m) for m in measures]).agg(F.sum(size).alias("_size"))
    total = F.sum("_size")
    spans = sets.agg(
        F.count("*").alias("sets"),
        *[(F.sum(F.col(m) * F.col("_size")) / total).alias(f"mean_{m}") for m in measures],
        *[(F.max(m) > F.min(m)).alias(f"varies_{m}") for m in measures],
    ).first()
    if not spans["sets"]:
        return areas.withColumn("segment", F.lit(None).cast("int"))
    squares = sets.agg(
        *[F.sqrt(F.sum((F.col(m) - spans[f"mean_{m}"]) ** 2 * F.col("_size")) / total).alias(m) for m in measures]
    ).first()
    scaled = array_to_vector(
        F.array(
            *[
                (F.col(m).cast("double") - spans[f"mean_{m}"]) / squares[m] if spans[f"varies_{m}"] else F.lit(0.0)
                for m in measures
            ]
        )
    )
    points = sets.select(scaled.alias("features"), F.col("_size").cast("double").alias("weight")).cache()
    for seed in range(attempts):
        model = KMeans(k=segments, weightCol="weight", initSteps=5, maxIter=300, tol=1e-9, seed=seed).fit(points)
        if sum(n > 0 for n in model.summary.clusterSizes) == min(segments, spans["sets"]):
            break
    points.unpersist()
    grouped = model.setPredictionCol("segment").transform(areas.where(complete).withColumn("features", scaled)).drop("features")
    return grouped.unionByName(areas.where(~complete).withColumn("segment", F.lit(None).cast("int")))
