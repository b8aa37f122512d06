"""Benchmark decontamination: finding documents that hold a benchmark item, and taking them out.

Documents are searched through windows as long as an item. A window similar enough to an item must share
a run of five words with it, so windows are laid only where a text has a run from the benchmark. Each window gets a
SimHash fingerprint, and an index of the items' fingerprints says which items of this length it may be: they are cut
into one block more than bits may differ, so that any fingerprint within the radius shares a whole block
and none is missed. The exact similarity of the shingles, each counted as often as it occurs, then decides.

Words are runs of letters and digits in lower case. Equal texts are judged once. Everything runs as
Spark expressions and joins; a join side is broadcast only after its rows have been counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import read_table
from geoenrich.operators.joins import lookup_join
from geoenrich.session import materialize

SHINGLE_WORDS = 5
BITS = 64


def _text_key(text: str) -> Column:
    return F.md5(F.coalesce(text, F.lit("")))


def with_shingles(rows: DataFrame, text: str) -> DataFrame:
    """Add ``shingles``: one 64-bit hash for every run of five words of ``text``, in order; empty for fewer words."""

    def beside(first: str, second: str, step: int) -> Column:
        length = F.greatest(F.size(second) - step, F.lit(0))
        return F.zip_with(F.slice(first, F.lit(1), length), F.slice(second, F.lit(1 + step), length), lambda a, b: F.xxhash64(a, b))

    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return (
        rows.withColumn("_one", F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn("_two", beside("_one", "_one", 1))
        .withColumn("_four", beside("_two", "_two", 2))
        .withColumn("shingles", beside("_four", "_one", 4))
        .drop("_one", "_two", "_four")
    )


def fingerprint_bits(shingles: Column) -> Column:
    """SimHash as an array of 64 booleans: the bits set in over half of the hashes."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BITS - 1)),
        lambda bit: 2 * F.size(F.filter(shingles, lambda h: F.getbit(h, bit) == 1)) > F.size(shingles),
    )


def _blocks(bits: str, radius: int) -> Column:
    """The fingerprint in ``radius`` + 1 blocks as evenly long as can be."""
    cuts = [i * BITS // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.slice(bits, a + 1, b - a) for a, b in zip(cuts, cuts[1:])])


def shared_weight(a: Column, b: Column) -> Column:
    """Shingles that two lists share, each as often as both have it."""

    def times(shingles: Column, h: Column) -> Column:
        return F.size(F.filter(shingles, lambda x: x == h))

    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, h: total + F.least(times(a, h), times(b, h)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, radius: int = 20) -> DataFrame:
    """Texts of ``documents`` that hold an item of ``benchmark``: text_key, item_id, similarity, word.

    ``similarity`` is the best of any window, and ``word`` the place where that window begins, counted
    in words from 0. Items of fewer than five words can't be told from ordinary phrases and match
    nothing, as do null texts. At a similarity of 0.8 fingerprints differ in about ten bits; a
    ``radius`` of twenty leaves out fewer than one such window in a thousand.
    """
    items = materialize(
        with_shingles(benchmark.select("item_id", "text"), "text")
        .where(F.size("shingles") > 0)
        .select("item_id", F.col("shingles").alias("item"), fingerprint_bits(F.col("shingles")).alias("item_bits"))
    )
    sized = items.withColumn("length", F.size("item"))
    wanted = sized.select("length", F.posexplode("item").alias("item_at", "shingle")).distinct()
    texts = documents.select("text", _text_key("text").alias("text_key"))
    runs = with_shingles(texts, "text").select(
        "text_key", F.size("shingles").alias("runs"), F.posexplode_outer("shingles").alias("at", "shingle")
    )
    # A window over the edge of a text is shorter, so one may also do best that ends or begins with the shared run.
    until, since = F.col("at") + 1, F.col("runs") - F.col("at")
    over_edge = [
        F.when((inside < F.col("length")) & (inside / F.col("length") >= min_similarity), word)
        for inside, word in ((until, until - F.col("length")), (since, F.col("at")))
    ]
    windows = materialize(
        lookup_join(runs, wanted, "shingle", "inner")
        .select("text_key", "length", F.explode(F.array(F.col("at") - F.col("item_at"), *over_edge)).alias("word"))
        .where(F.col("word").isNotNull())
        .distinct()
    )
    # Only the texts that have a window are read again.
    suspects = with_shingles(
        lookup_join(texts, windows.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"]), "text"
    ).select("text_key", "shingles")
    laid = (
        suspects.join(windows, "text_key")
        .withColumn("window", F.slice("shingles", F.greatest("word", F.lit(0)) + 1, F.col("length") + F.least("word", F.lit(0))))
        .withColumn("bits", fingerprint_bits(F.col("window")))
        .select("text_key", "length", "word", "window", "bits", F.posexplode_outer(_blocks("bits", radius)).alias("block", "value"))
    )
    index = sized.select("item_id", "length", "item_bits", F.posexplode(_blocks("item_bits", radius)).alias("block", "value"))
    # Of all blocks that a pair shares, only the first makes a row.
    first_shared = F.array_position(F.zip_with(_blocks("bits", radius), _blocks("item_bits", radius), lambda a, b: a == b), True) - 1
    differing = F.size(F.filter(F.zip_with("bits", "item_bits", lambda a, b: a != b), lambda x: x))
    shared = shared_weight(F.col("window"), F.col("item"))
    found = lookup_join(laid, index, ["length", "block", "value"], "inner").where((differing <= radius) & (F.col("block") == first_shared))
    return (
        lookup_join(found.drop("item_bits", "bits", "value"), items.select("item_id", "item"), "item_id", "inner")
        .withColumn("shared", shared)
        .withColumn("similarity", F.col("shared") / (F.size("window") + F.size("item") - F.col("shared")))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("text_key", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("word")).alias("word"))).alias("best"))
        .select("text_key", "item_id", "best.similarity", F.greatest(-F.col("best.word"), F.lit(0)).alias("word"))
    )


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, similarity and word for every document that holds a benchmark item; see :func:`find_leaks`."""
    keyed = documents.select("doc_id", _text_key("text").alias("text_key"))
    leaks = materialize(find_leaks(documents, benchmark))
    return lookup_join(keyed, leaks, "text_key", "inner").drop("text_key")


def remove_leaked(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` that hold no benchmark item, with their columns as they are."""
    leaked = materialize(find_leaks(documents, benchmark).select(F.col("text_key").alias("_leaked")).distinct())
    return lookup_join(documents, leaked, _text_key("text") == F.col("_leaked"), "left_anti")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the stored ``benchmark`` found in the stored ``documents``."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
