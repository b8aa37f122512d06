"""Weights that make customers stand for the population: their totals match known ones in several respects at once.

Customers of the same groups get the same weight, so only the number of customers per combination of groups matters.
Weights are fitted to the known totals of one grouping after the other until all hold (iterative proportional fitting).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 20_000
TOLERANCE = 1e-7


def fit_weights(cells: Sequence[tuple[Sequence[str], int]], targets: Sequence[Mapping[str, float]]) -> list[float | None]:
    """The weight of each cell's members, 1 on average; None where a group is left out, or everywhere if no weights fit.

    A cell is its group in each grouping and its number of members; ``targets`` has the wanted total of every group, one mapping
    for each grouping. Groups without members or without a target drop out with their members. A weight is the
    product of one factor per group, and in every grouping the shares of the groups equal their shares of the targets.
    """
    kept = list(range(len(cells)))
    while True:
        filled = [{cells[i][0][g] for i in kept if cells[i][1] > 0} & {k for k, n in t.items() if n > 0} for g, t in enumerate(targets)]
        left = [i for i in kept if all(cells[i][0][g] in own for g, own in enumerate(filled))]
        if len(left) == len(kept):
            break
        kept = left
    out: list[float | None] = [None] * len(cells)
    if not kept:
        return out
    members = np.array([cells[i][1] for i in kept], float)
    total = members.sum()
    places, wanted = [], []
    for g, target in enumerate(targets):
        groups = sorted(filled[g])
        place = {k: n for n, k in enumerate(groups)}
        places.append(np.array([place[cells[i][0][g]] for i in kept]))
        amounts = np.array([float(target[k]) for k in groups])
        wanted.append(amounts / amounts.sum() * total)
    weights = np.ones(len(kept))
    for _ in range(MAX_ROUNDS):
        off = 0.0
        for place, amounts in zip(places, wanted):
            factors = amounts / np.bincount(place, members * weights)
            off = max(off, float(np.abs(factors - 1).max()))
            weights = weights * factors[place]
        if off < TOLERANCE:
            for i, weight in zip(kept, weights):
                out[i] = float(weight)
            return out
        if not weights.min() > 0:
            break
    return out


def weight_to_targets(people: DataFrame, groupings: Sequence[str], targets: Sequence[Mapping[str, float]]) -> DataFrame:
    """``people`` with ``poids``, by the groups in the ``groupings`` columns; NULL where a group is. See :func:`fit_weights`."""
    known = F.lit(True)
    for g in groupings:
        known = known & F.col(g).isNotNull()
    cells = people.where(known).groupBy(*groupings).count().orderBy(*groupings).collect()
    found = fit_weights([(tuple(r)[:-1], r["count"]) for r in cells], targets)
    rows = [(*tuple(r)[:-1], w) for r, w in zip(cells, found)]
    schema = ", ".join([*[f"{g} string" for g in groupings], "poids double"])
    return people.join(F.broadcast(people.sparkSession.createDataFrame(rows, schema)), list(groupings), "left")
