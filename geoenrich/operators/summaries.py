"""Summary aggregates behind the reports.

All of them aggregate with partial (map-side) combination, so a hot key
costs one pre-aggregated row per task before the shuffle. Totals used as
denominators are scalar subqueries, never a window over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency(df: DataFrame, key: str, out_key: str | None = None, by_key: bool = False) -> DataFrame:
    """``(key, counts)`` per non-NULL key, by count descending then key, or by key."""
    out_key = out_key or key
    counts = (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias(out_key))
        .agg(F.count(F.lit(1)).alias("counts"))
    )
    if by_key:
        return counts.orderBy(out_key)
    return counts.orderBy(F.desc("counts"), F.asc(out_key))


def share(df: DataFrame, key: str | Column, out_key: str, share_col: str = "pourcentage") -> DataFrame:
    """``(key, share)``: rows per non-NULL key over all rows with a non-NULL key."""
    keyed = df.select((F.col(key) if isinstance(key, str) else key).alias(out_key)).where(F.col(out_key).isNotNull())
    total = keyed.agg(F.count(F.lit(1)).cast("double")).scalar()
    return (
        keyed.groupBy(out_key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(out_key, (F.col("_n") / total).alias(share_col))
        .orderBy(F.desc(share_col), F.asc(out_key))
    )


def cross_count(df: DataFrame, row_key: str, col_key: Column, values: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Counts of rows per ``row_key`` for each listed value of ``col_key``, 0 when none."""
    aggs = [F.count_if(col_key == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return df.where(F.col(row_key).isNotNull()).groupBy(row_key).agg(*aggs).orderBy(row_key)


def group_mean(df: DataFrame, key: str, value: str | Column, out_value: str) -> DataFrame:
    """``(key, mean)`` per non-NULL key; NULL values skipped, an all-NULL group gives NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.avg(v.cast("double")).alias(out_value))
        .orderBy(key)
    )


def column_totals(df: DataFrame, columns: Sequence[str], name_col: str, value_col: str = "counts") -> DataFrame:
    """One row per column, in the given order: its name and the sum of its non-NULL values (0 if none)."""
    sums = df.agg(*[F.coalesce(F.sum(F.col(c)).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    pairs = [F.struct(F.lit(i).alias("_ord"), F.lit(c).alias(name_col), F.col(c).alias(value_col)) for i, c in enumerate(columns)]
    return (
        sums.select(F.explode(F.array(*pairs)).alias("_p"))
        .select("_p._ord", f"_p.{name_col}", f"_p.{value_col}")
        .orderBy("_ord")
        .drop("_ord")
    )


def band_counts(df: DataFrame, band: Column, labels: Sequence[str], name_col: str, value_col: str = "counts") -> DataFrame:
    """One row per label, empty bands included, by count descending then label order."""
    sums = df.agg(*[F.count_if(band == F.lit(lab)).alias(f"_b{i}") for i, lab in enumerate(labels)])
    pairs = [F.struct(F.lit(i).alias("_ord"), F.lit(lab).alias(name_col), F.col(f"_b{i}").alias(value_col)) for i, lab in enumerate(labels)]
    return (
        sums.select(F.explode(F.array(*pairs)).alias("_p"))
        .select("_p._ord", f"_p.{name_col}", f"_p.{value_col}")
        .orderBy(F.desc(value_col), "_ord")
        .drop("_ord")
    )
