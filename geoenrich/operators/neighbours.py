"""The nearest other rows by several measures, exact, without comparing all pairs.

Rows are put in order along a curve that keeps near ones together, and cut into blocks. The nearest rows of
its own block tell each row how far it has to look; it then visits only the blocks that reach into that distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.session import materialize

BLOCK_ROWS = 2048
CURVE_STEPS = 4  # halvings of each measure's range along the curve


def scaled(rows: DataFrame, measures: Sequence[str]) -> list[Column]:
    """The ``measures`` with mean 0 and standard deviation 1 over ``rows``; one that never varies is 0."""
    spans = rows.agg(
        *[f(F.col(m).cast("double")).alias(f"{name}_{m}") for m in measures for name, f in
          (("mean", F.avg), ("spread", F.stddev_pop), ("low", F.min), ("high", F.max))]
    ).first()
    return [
        (F.col(m).cast("double") - spans[f"mean_{m}"]) / spans[f"spread_{m}"]
        if spans[f"high_{m}"] is not None and spans[f"high_{m}"] > spans[f"low_{m}"] else F.lit(0.0)
        for m in measures
    ]


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    total = np.zeros((len(points), len(others)))
    for a, b in zip(points.T, others.T):  # measure by measure, so that equal rows are equally far
        total += (a[:, None] - b) ** 2
    return np.sqrt(total)


def _nearest(rows: pd.DataFrame, home: pd.DataFrame, count: int) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray]]:
    """Slices of ``rows`` with the places in ``home``, sorted by key, of their nearest other rows, and the distances."""
    points, keys = np.stack(home["point"]), home["key"].to_numpy()
    for start in range(0, len(rows), 512):
        part = rows.iloc[start : start + 512]
        far = _distances(np.stack(part["point"]), points)
        far[part["key"].to_numpy()[:, None] == keys] = np.inf
        order = np.argsort(far, axis=1, kind="stable")[:, :count]
        yield part, order, np.take_along_axis(far, order, axis=1)


def nearest_rows(rows: DataFrame, key: str, measures: Sequence[str], count: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``key``, ``peer`` and ``distance`` of the ``count`` other rows nearest to each, over the scaled ``measures``.

    Distances are straight lines; equal ones go by key. Keys must be unique texts, measures must not be NULL. With fewer other
    rows all are peers; a row without any other is not in the result.
    """
    points = materialize(rows.select(F.col(key).alias("key"), F.array(*scaled(rows, measures)).alias("point")))
    blocks = -(-points.count() // block_rows) or 1
    steps = [F.least(F.greatest(F.floor((F.col("point")[i] + 2) * 2 ** (CURVE_STEPS - 2)), F.lit(0)), F.lit(2**CURVE_STEPS - 1)) for i in range(len(measures))]
    bits = [F.shiftright(s, bit).bitwiseAND(F.lit(1)).cast("string") for bit in reversed(range(CURVE_STEPS)) for s in steps]
    placed = materialize(points.repartitionByRange(blocks, F.concat(*bits), "key").withColumn("block", F.spark_partition_id()))
    dims = range(len(measures))
    boxes = placed.groupBy("block").agg(
        F.array(*[F.min(F.col("point")[i]) for i in dims]).alias("low"), F.array(*[F.max(F.col("point")[i]) for i in dims]).alias("high")
    ).toPandas()  # one row per block
    numbers = boxes["block"].to_numpy()
    low, high = (np.stack(boxes[c]) if len(boxes) else np.zeros((0, len(measures))) for c in ("low", "high"))

    def visits(home: pd.DataFrame) -> pd.DataFrame:
        home = home.sort_values("key")
        found = []
        for part, _, far in _nearest(home, home, count):
            reach = far[:, -1] if far.shape[1] == count else np.full(len(part), np.inf)
            at = np.stack(part["point"])[:, None, :]
            gap = np.sqrt((np.maximum(np.maximum(low - at, at - high), 0) ** 2).sum(axis=2))
            row, block = np.nonzero(gap <= reach[:, None] * (1 + 1e-9))
            found.append(part.iloc[row][["key", "point"]].assign(block=numbers[block]))
        return pd.concat(found)

    def compare(visitors: pd.DataFrame, home: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"key": [], "peer": [], "distance": []})]
        home = home.sort_values("key")
        for part, order, far in _nearest(visitors, home, count) if len(home) else ():
            row, column = np.nonzero(np.isfinite(far))
            peers = home["key"].to_numpy()[order[row, column]]
            found.append(pd.DataFrame({"key": part["key"].to_numpy()[row], "peer": peers, "distance": far[row, column]}))
        return pd.concat(found)

    visiting = placed.groupBy("block").applyInPandas(visits, "key string, point array<double>, block int")
    near = visiting.groupBy("block").cogroup(placed.groupBy("block")).applyInPandas(compare, "key string, peer string, distance double")
    order = Window.partitionBy("key").orderBy("distance", "peer")
    return near.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= count).drop("_rank")
