"""URL filter: host and path rules, and a character language model for the URLs that no rule decides.

The URLs that rules allow and those that rules block train one Markov model each. A character is
predicted from the two before it, from one where the pair is rare, and evenly where nothing is
known (Witten-Bell smoothing). A URL's score is the mean difference of the two log-likelihoods per
character, so long URLs don't count for more; the cut is where it parts the ruled URLs best.

The model has one row per three characters of a fixed alphabet, about 110,000 whatever the number
of URLs, so it can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.llm.common import read_table
from geoenrich.session import materialize

# Characters told apart; all others share one symbol, and one more marks both ends.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./-_?=&#%~"
SYMBOLS = len(ALPHABET) + 2
EDGE = SYMBOLS - 1

# The verdict and the host and path it holds for.
DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without a ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, parts, 2)


def _first_fitting(rules: Sequence[tuple[str, str]], value: int) -> Column:
    """Of the longest rule that fits the host and path columns, its verdict (0) or text (1); else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, slash, path = rule[1].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def _trigrams(url: Column) -> Column:
    """One number for each character of ``url`` and its end, made of it and the two symbols before it."""
    symbols = F.transform(
        F.regexp_extract_all(F.lower(F.coalesce(url, F.lit(""))), F.lit("(?s)."), F.lit(0)),
        lambda c: F.instr(F.lit(ALPHABET), c),
    )
    edge = F.array(F.lit(EDGE))
    padded, length = F.concat(edge, edge, symbols, edge), F.size(symbols) + 1
    pairs = F.zip_with(F.slice(padded, 1, length), F.slice(padded, 2, length), lambda a, b: a * SYMBOLS + b)
    return F.zip_with(pairs, F.slice(padded, 3, length), lambda ab, c: ab * SYMBOLS + c)


def character_model(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """``trigram`` and ``gain``, the log-likelihood by which the accepted model exceeds the rejected one.

    ``counts`` has trigram, accepted and rejected. Every possible trigram gets a row.
    """
    last = F.col("trigram") % SYMBOLS
    pair = F.floor(F.col("trigram") / SYMBOLS)
    table = (
        spark.range(0, SYMBOLS**3, 1, 4)
        .withColumnRenamed("id", "trigram")
        .join(counts, "trigram", "left")
        .withColumns({"pair": pair, "middle": pair % SYMBOLS, "last": last})
    )
    within_pair, same_end, within_middle = (
        Window.partitionBy(*c) for c in (("middle", "pair"), ("middle", "last"), ("middle",))
    )
    logs = []
    for kind in ("accepted", "rejected"):
        n = F.coalesce(kind, F.lit(0))
        table = table.withColumns(
            {f"{kind}_n": n, f"{kind}_pair": F.sum(n).over(within_pair), f"{kind}_end": F.sum(n).over(same_end),
             f"{kind}_kinds": F.sum((n > 0).cast("int")).over(within_pair)}
        ).withColumns(
            # Each ending stands in the window once for every first character.
            {f"{kind}_middle": F.sum(f"{kind}_n").over(within_middle),
             f"{kind}_ends": F.sum((F.col(f"{kind}_end") > 0).cast("int")).over(within_middle) / SYMBOLS}
        )
        c = {k: F.col(f"{kind}_{k}") for k in ("n", "pair", "kinds", "end", "middle", "ends")}
        after_one = F.when(c["middle"] == 0, F.lit(1 / SYMBOLS)).otherwise(
            (c["end"] + c["ends"] / SYMBOLS) / (c["middle"] + c["ends"])
        )
        after_two = F.when(c["pair"] == 0, after_one).otherwise(
            (c["n"] + c["kinds"] * after_one) / (c["pair"] + c["kinds"])
        )
        logs.append(F.log(after_two))
    return table.select("trigram", (logs[0] - logs[1]).alias("gain"))


def _best_cut(scored: DataFrame) -> float:
    """The score, in steps of 0.01, at and above which ruled URLs are best taken as accepted; 0 if one kind lacks."""
    steps = (
        scored.where(F.col("ruled").isNotNull())
        .groupBy(F.round("score", 2).alias("cut"))
        .agg(F.sum((F.col("ruled") == "allow").cast("long")).alias("good"), F.sum((F.col("ruled") == "block").cast("long")).alias("bad"))
        .collect()
    )
    good, bad = sum(r["good"] for r in steps), sum(r["bad"] for r in steps)
    if not good or not bad:
        return 0.0
    best, best_cut, good_left, bad_left = -1.0, 0.0, good, bad
    for r in sorted(steps, key=lambda r: r["cut"]):
        parted = good_left / good - bad_left / bad
        if parted > best:
            best, best_cut = parted, r["cut"]
        good_left, bad_left = good_left - r["good"], bad_left - r["bad"]
    return best_cut


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_RULES) -> DataFrame:
    """Judge every row's ``url``: page_id, host, path, rule, verdict, score.

    The longest fitting rule decides. Otherwise the verdict is ``allow`` where ``score`` reaches the
    cut learnt from the ruled URLs. A null URL is scored like an empty one, repeated rows each get
    their row, and columns other than page_id and url are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    ruled = (
        pages.select("page_id", "url")
        .withColumns({"host": host, "path": path})
        .withColumns({"ruled": _first_fitting(rules, 0), "rule": _first_fitting(rules, 1)})
    )
    by_trigram = (
        ruled.where(F.col("ruled").isNotNull())
        .select("ruled", F.explode_outer(_trigrams(F.col("url"))).alias("trigram"))
        .groupBy("trigram")
        .agg(*[F.sum((F.col("ruled") == v).cast("long")).alias(k) for k, v in (("accepted", "allow"), ("rejected", "block"))])
    )
    model = character_model(spark, by_trigram)
    row = ["_row", "page_id", "host", "path", "rule", "ruled"]
    scored = materialize(
        ruled.withColumn("_row", F.monotonically_increasing_id())
        .select(*row, F.explode_outer(_trigrams(F.col("url"))).alias("trigram"))
        .join(F.broadcast(model), "trigram")
        .groupBy(*row)
        .agg(F.avg("gain").alias("score"))
    )
    learnt = F.when(F.round("score", 2) >= _best_cut(scored), F.lit("allow")).otherwise(F.lit("block"))
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", learnt).alias("verdict"), "score")


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The URL filter over the stored ``pages``."""
    return filter_urls(read_table(spark, folder, "pages"))
