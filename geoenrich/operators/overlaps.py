"""Columns of different tables that hold the same values, whatever they are called.

Each column is summed up by a sketch of its distinct values, of fixed size however many there are. The sketches
alone tell how many values two columns have in common.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from geoenrich.functions.text import fold_place

SKETCH_SIZE = 13  # 2 to this power values at most; the overlap is then about 0.006 off


def column_sketches(tables: Mapping[str, DataFrame], skip: tuple[str, ...] = ("id",)) -> DataFrame:
    """``(table, column, values)``: a sketch of the folded distinct values of every text and whole-number column."""
    found = None
    for name, df in tables.items():
        columns = [f.name for f in df.schema if f.name not in skip and isinstance(f.dataType, (StringType, IntegralType))]
        if not columns:
            continue
        folded = [fold_place(F.col(f"`{c}`").cast("string"), "") for c in columns]
        sketches = df.agg(
            *[F.theta_sketch_agg(F.when(F.col(f"`{c}`").isNotNull(), F.concat(F.lit("="), v)), SKETCH_SIZE).alias(f"_{i}") for i, (c, v) in enumerate(zip(columns, folded))]
        )
        pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_{i}").alias("values")) for i, c in enumerate(columns)])
        rows = sketches.select(F.lit(name).alias("table"), F.inline(pairs))
        found = rows if found is None else found.unionByName(rows)
    return found


def matching_columns(tables: Mapping[str, DataFrame], min_overlap: float = 0.5) -> DataFrame:
    """``(table_a, column_a, table_b, column_b, overlap)`` for columns of different tables that share many values.

    ``overlap`` is the number of distinct values in both over that in at least one. Case, accents and hyphens don't matter.
    """
    # One row per column: as few as the tables have columns.
    sketches = column_sketches(tables).collect()
    names = sorted({r["table"] for r in sketches})
    both = [
        (a["table"], a["column"], b["table"], b["column"], bytes(a["values"]), bytes(b["values"]))
        for first, second in combinations(names, 2)
        for a in sketches if a["table"] == first
        for b in sketches if b["table"] == second
    ]
    spark = next(iter(tables.values())).sparkSession
    pairs = spark.createDataFrame(both, "table_a string, column_a string, table_b string, column_b string, _a binary, _b binary")
    shared = F.theta_sketch_estimate(F.theta_intersection("_a", "_b"))
    either = F.theta_sketch_estimate(F.theta_union("_a", "_b", SKETCH_SIZE))
    return pairs.withColumn("overlap", F.try_divide(shared.cast("double"), either)).drop("_a", "_b").where(F.col("overlap") >= min_overlap)
