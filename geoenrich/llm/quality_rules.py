"""Quality rules: counted defects, and how far a text's make-up lies from that of a known language.

Two histograms describe a text: its characters by class, and its words as the most common words of
a language and all others. Both are compared with the corpus-wide histograms of each language by
Jensen-Shannon distance. A text is kept if for some language both distances are within bounds.
Histograms of short texts say little, so those are judged by the counted rules alone.

The fewer words a text has, the further its words lie from their language by chance alone. How far
they may lie is therefore taken from the distances of the corpus's own texts, by language and length.

All measures of a text are computed in its own row; only the language histograms and the spread of
the distances are aggregated.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import WHITE_SPACE, read_table
from geoenrich.session import materialize

# Frequent function words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "with", "on", "be", "this", "are", "by"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans", "sur"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"),
}

# Character classes, each counted among what the ones before it left; the rest is one more class.
CHARACTER_CLASSES = ("[a-z\\x20]+", "[\\p{Ll}\\p{Lo}]+", "\\p{Lu}+", "\\p{N}+", "[.,;:'()\"-]+")

WINDOW = 8


def _joined_with_later(hashes: str, step: int) -> Column:
    """Each hash combined with the one ``step`` places later; the last ``step`` drop out."""
    length = F.size(hashes) - step
    return F.zip_with(F.slice(hashes, 1, length), F.slice(hashes, 1 + step, length), lambda a, b: F.xxhash64(a, b))


def _repeated_window_words() -> Column:
    """Words inside windows of eight that occur at least twice, from the columns ``windows`` and ``by_window``.

    ``by_window`` is null where no window repeats. Windows are compared by 64-bit hash.
    """
    repeated = F.transform(
        "by_window",
        lambda w, i: F.when(
            (w["hash"] == F.get("by_window", i - 1)["hash"]) | (w["hash"] == F.get("by_window", i + 1)["hash"]), w["at"]
        ),
    )
    starts = F.array_sort(F.array_compact(repeated))
    next_starts = F.concat(F.slice(starts, F.lit(2), F.size(starts)), F.array(F.lit(2**31 - 1)))
    covered = F.zip_with(starts, next_starts, lambda a, b: F.least(b - a, F.lit(WINDOW)))
    return F.when(F.col("by_window").isNull(), F.lit(0)).otherwise(
        F.aggregate(covered, F.lit(0), lambda total, n: total + n)
    )


def text_measures(documents: DataFrame, common_words: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """Per row: doc_id, lang, the counted defects, and the two histograms ``characters`` and ``common``.

    ``common`` maps each language to the counts of its common words. A null text has no words.
    """
    listed = sorted({w for words in common_words.values() for w in words})
    spelt = sorted({s for w in listed for s in (w, w.capitalize(), w.upper())})
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", "lang", text.alias("text")).withColumns(
        {
            "words": F.array_remove(F.split("text", WHITE_SPACE), ""),
            "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
            "left_0": F.col("text"),
        }
    )
    for i, kind in enumerate(CHARACTER_CLASSES):
        rows = rows.withColumn(f"left_{i + 1}", F.regexp_replace(f"left_{i}", kind, ""))
    left = [F.char_length(f"left_{i}") for i in range(len(CHARACTER_CLASSES) + 1)]
    rows = rows.select(
        "doc_id", "lang", "words",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("left_1", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.array(*[a - b for a, b in zip(left, left[1:])], left[-1]).alias("characters"),
        F.when(F.size("words") > WINDOW, F.transform("words", lambda w: F.xxhash64(w))).alias("windows"),
        # Each common word between spaces of its own, so that a replacement removes every one of them.
        F.concat(
            F.lit(" "),
            F.lower(F.array_join(F.filter("words", lambda w: w.isin(*spelt)), "  ")),
            F.lit(" "),
        ).alias("found"),
    )
    for step in (1, 2, 4):  # hashes of two neighbouring runs make those of runs twice as long
        rows = rows.withColumn("windows", _joined_with_later("windows", step))
    rows = rows.withColumn(
        "by_window",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))),
        ),
    )
    counts = {w: F.floor((F.length("found") - F.length(F.replace("found", F.lit(f" {w} "), F.lit("")))) / (len(w) + 2)) for w in listed}
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        _repeated_window_words().cast("long").alias("n_repeat_words"),
        "characters",
        F.struct(*[F.array(*[counts[w].cast("int") for w in words]).alias(lang) for lang, words in common_words.items()]).alias("common"),
    )


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, between 0 and 1."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (part(a, b) + part(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def _length_class(n_words: str) -> Column:
    """Texts of one class differ in length by less than a factor of two."""
    return F.floor(F.log2(F.greatest(n_words, F.lit(1)))).cast("int")


def word_bounds(distances: DataFrame, spreads: float = 3.0, min_distances: int = 20) -> dict[str, dict[int, float]]:
    """How far texts of a language may lie from it, by length class, from ``lang``, ``length`` and ``distance`` of accepted texts.

    The bound lies ``spreads`` times as far above the median as the nearest tenth lies below it. Only
    the nearer half of the texts shapes it, so that junk among them doesn't widen it. Equal distances
    count once, or many copies of a text would pass for the rule. Classes with under
    ``min_distances`` distances are left out.
    """
    found = (
        distances.select("lang", "length", "distance").distinct()
        .groupBy("lang", "length")
        .agg(F.percentile(F.round("distance", 3), F.array(F.lit(0.1), F.lit(0.5))).alias("at"), F.count("*").alias("n"))
        .where(F.col("n") >= min_distances)
    )
    bounds: dict[str, dict[int, float]] = {}
    for r in found.collect():
        near, median = r["at"]
        bounds.setdefault(r["lang"], {})[r["length"]] = median + spreads * (median - near)
    return bounds


def judge_quality(
    documents: DataFrame,
    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS,
    min_words: int = 50,
    max_character_distance: float = 0.28,
    word_spreads: float = 3.0,
) -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``kept`` and the least distances found.

    A text fails the counted rules with fewer than 20 words, or with over 30 % of its words in
    repeated windows. Texts under ``min_words`` words skip the distances. The bound of the word
    distance is that of :func:`word_bounds` for the text's length, or for the next shorter length that
    has one, and always less than the distance of a text without any common word. The histograms of a
    language come from all documents that name it in ``lang`` and pass the counted rules; with no
    such language the distances are null and don't reject. Null texts have no words and fail.
    Repeated rows each get their row.
    """
    measures = materialize(text_measures(documents, common_words)).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    )
    n_classes = len(CHARACTER_CLASSES) + 1
    sums = [F.sum(F.get("characters", F.lit(i))).alias(f"c{i}") for i in range(n_classes)]
    for lang, words in common_words.items():
        sums += [F.sum(F.get(f"common.{lang}", F.lit(i))).alias(f"{lang}{i}") for i in range(len(words))]
    references = {
        r["lang"]: r
        for r in measures.where(~F.col("base_failed") & F.col("lang").isin(*common_words))
        .groupBy("lang").agg(F.sum("n_words").alias("n_words"), *sums).collect()
    }

    def with_rest(counts: Column, total: Column) -> Column:
        named = F.aggregate(counts, F.lit(0), lambda t, n: t + n)
        return _shares(F.concat(counts.cast("array<bigint>"), F.array(total - named)), total)

    n_characters = F.aggregate("characters", F.lit(0), lambda t, n: t + n)
    far, without = {}, {}
    for lang, r in references.items():
        in_words = [r[f"{lang}{i}"] for i in range(len(common_words[lang]))]
        in_characters = [r[f"c{i}"] for i in range(n_classes)]
        known_characters = F.array(*[F.lit(n / max(sum(in_characters), 1)) for n in in_characters])
        rest = (r["n_words"] - sum(in_words)) / max(r["n_words"], 1)
        known_words = F.array(*[F.lit(n / max(r["n_words"], 1)) for n in in_words], F.lit(rest))
        # The distance of a text that has none of the common words, less what rounding may add.
        without[lang] = math.sqrt((1 - rest + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0)) / 2) - 1e-6
        far[lang] = (
            js_distance(_shares(F.col("characters"), n_characters), known_characters),
            js_distance(with_rest(F.col(f"common.{lang}"), F.col("n_words")), known_words),
        )
    measures = measures.withColumn("length", _length_class("n_words"))
    bounds = {}
    if far:
        own = F.coalesce(*[F.when(F.col("lang") == lang, words) for lang, (_, words) in far.items()])
        accepted = measures.where(~F.col("base_failed") & F.col("lang").isin(*far))
        bounds = word_bounds(accepted.select("lang", "length", own.alias("distance")), word_spreads)

    def bound_of(lang: str) -> Column:
        """The bound for each row's length."""
        bound = F.lit(without[lang])
        for length, value in sorted(bounds.get(lang, {}).items()):
            bound = F.when(F.col("length") >= length, F.lit(min(value, without[lang]))).otherwise(bound)
        return bound

    # The nearest language is the one whose larger distance, each in parts of its bound, is least.
    nearest = F.lit(None).cast("struct<over:double,characters:double,words:double>")
    if far:
        distances = [
            F.struct(characters.alias("characters"), words.alias("words"), bound_of(lang).alias("bound"))
            for lang, (characters, words) in far.items()
        ]
        nearest = F.array_min(F.transform(F.array(*distances), lambda d: F.struct(
            F.greatest(d["characters"] / max_character_distance, d["words"] / d["bound"]).alias("over"),
            d["characters"].alias("characters"), d["words"].alias("words"))))
    return measures.withColumn("nearest", nearest).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ((F.col("n_words") < min_words) | F.coalesce(F.col("nearest.over") <= 1, F.lit(True)))).alias("kept"),
        F.col("nearest.characters").alias("character_distance"),
        F.col("nearest.words").alias("word_distance"),
    )


def judge_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over the stored ``documents``."""
    return judge_quality(read_table(spark, folder, "documents"))
