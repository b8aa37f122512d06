"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoenrich.session import materialize


PARTS = 64


def with_least(rows: DataFrame, group: str, value: str, spread_by: str) -> DataFrame:
    """``rows`` with ``least``, the smallest ``value`` of their ``group``, which must not be null.

    A group of any size is spread over :data:`PARTS` parts by the column ``spread_by``. Its smallest value goes to
    those parts that have rows, which are kept as the bits of one number.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    found = rows.groupBy(group).agg(
        F.min(value).alias("least"), F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), part)).alias("parts")
    )
    filled = F.filter(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: F.getbit("parts", p) == 1)
    return rows.select("*", part.alias("part")).join(found.select(group, "least", F.explode(filled).alias("part")), [group, "part"]).drop("part")


def _each(*links: tuple[str, str]) -> Column:
    """For each row, a row for every one of ``links``, named by the columns of its ends."""
    return F.inline(F.array(*[F.struct(F.col(a).alias("node"), F.col(b).alias("to")) for a, b in links]))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node but the roots: a root is the smallest node of its component.

    ``links`` has two integer columns ``a`` and ``b``; order and repeats don't matter, links with a
    null or to itself say nothing. In each round every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until all point straight at their root. The number
    of rounds grows with the logarithm of the longest chain, and no node's neighbours are gathered
    in one place: the links of a node are spread over :data:`PARTS` parts. Each round is stored in the checkpoint folder.
    """
    links = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct()
    )
    while True:
        both = links.select(_each(("node", "to"), ("to", "node")))
        # At the end, a node with a smaller neighbour has no other.
        known = both.groupBy("node").agg(F.min("to").alias("least"), F.count("*").alias("neighbours"))
        if not known.where((F.col("least") < F.col("node")) & (F.col("neighbours") > 1)).count():
            return links.select("node", F.col("to").alias("root"))
        larger = (
            with_least(both, "node", "to", "to")
            .where(F.col("to") > F.col("node"))
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        )
        smaller = with_least(larger, "node", "to", "to").select(_each(("to", "least"), ("node", "least")))
        links = materialize(smaller.where(F.col("node") != F.col("to")).distinct())
