"""Phrase mining: word sequences that occur together more often than their parts would.

Counting every phrase of a corpus means counting the first words of every suffix of its texts. All
suffixes don't fit into one machine, so they are parted by how they begin. First the words are
counted. Words are then put into groups such that the suffixes that begin with them keep within a
budget; a word too frequent for one group gets several, dealt by what follows it. Each group builds
the tree of its suffixes, cut off at the longest phrase wanted, on its own: the leaves hold how often
each suffix occurs, and a phrase occurs as often as all leaves below it.

A phrase is never more frequent than its words, so suffixes end before a word that is too rare to be
part of any phrase. Words are recognised by a hash in a table of fixed size: a rare word that shares
its place with a frequent one costs a little work and changes no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.llm.common import in_small_batches, read_table
from geoenrich.operators.joins import lookup_join
from geoenrich.session import materialize

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
BLANKS = b" \t"
PLACES = 1 << 20  # size of the table of frequent words
NO_LANGUAGE = "und"
TOP_PARTS = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(BLANKS)] = 1
_KIND[list(PIECE_ENDS)] = 2


@dataclass
class Words:
    """All words of some texts, in order: the language, piece and word number of each, and the words they stand for."""

    languages: pa.Array
    vocabulary: pa.Array
    language: np.ndarray
    piece: np.ndarray
    word: np.ndarray


def split_words(texts: pa.Array, languages: pa.Array) -> Words:
    """The words of UTF-8 ``texts``, A-Z lower-cased. Pieces end at punctuation, line ends and with the text."""
    joined = b"\n".join([t.as_buffer() if t.is_valid else b"" for t in texts] + [b""])
    data = _LOWER[np.frombuffer(joined, np.uint8)]
    kind = _KIND[data]
    inside = np.concatenate([[False], kind == 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.flatnonzero(kind == 2)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside[1:-1]])])
    coded = words.dictionary_encode()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.searchsorted(np.cumsum(sizes + 1), starts, "right")
    named = languages.dictionary_encode()
    return Words(
        named.dictionary, coded.dictionary,
        named.indices.to_numpy()[owner].astype(np.int64), np.searchsorted(ends, starts), coded.indices.to_numpy().astype(np.int64),
    )


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches, text="text"):
        w = split_words(batch.column("text"), batch.column("lang"))
        kinds = max(len(w.vocabulary), 1)
        counts = np.bincount(w.language * kinds + w.word, minlength=kinds * len(w.languages))
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            [w.languages.take(pa.array(seen // kinds)), w.vocabulary.take(pa.array(seen % kinds)).cast(pa.binary()), pa.array(counts[seen])],
            names=["lang", "word", "n"],
        )


@dataclass
class PrefixGroups:
    """Which group the suffixes that begin with a word belong to, by the word's place in the table.

    ``first`` is the word's group, or -1 if no frequent word has this place; ``many`` the number of groups it has.
    """

    first: np.ndarray
    many: np.ndarray

    @classmethod
    def within(cls, places: np.ndarray, occurrences: np.ndarray, budget: int) -> PrefixGroups:
        """Groups of at most ``budget`` suffixes, given how often the frequent words of each place occur."""
        first, many = np.full(PLACES, -1, np.int64), np.ones(PLACES, np.int64)
        crowded = occurrences * 2 > budget
        many[places[crowded]] = -(-2 * occurrences[crowded] // budget)
        ends = np.cumsum(many[places[crowded]])
        first[places[crowded]] = ends - many[places[crowded]]
        others = np.cumsum(occurrences[~crowded]) * 2 // budget  # each adds less than half a budget
        first[places[~crowded]] = others + (ends[-1] if len(ends) else 0)
        return cls(first, many)


def word_place(language: bytes, word: bytes) -> int:
    return zlib.crc32(language + b" " + word) % PLACES


def _suffix_batches(batches: Iterator[pa.RecordBatch], groups: PrefixGroups, depth: int) -> Iterator[pa.RecordBatch]:
    """Every suffix of two words or more, cut to ``depth`` words, with how often it occurs in the batch.

    One row holds those of a group and language: the suffixes in order, a line each, and their counts as 32-bit numbers.
    """
    for batch in in_small_batches(batches, text="text"):
        w = split_words(batch.column("text"), batch.column("lang"))
        if not len(w.word):
            continue
        kinds = len(w.vocabulary)
        pairs = w.language * kinds + w.word
        seen = np.flatnonzero(np.bincount(pairs))
        languages = [x.encode() for x in w.languages.to_pylist()]
        vocabulary = w.vocabulary.to_pylist()
        place = np.zeros(kinds * len(languages), np.int64)
        place[seen] = [word_place(languages[k // kinds], vocabulary[k % kinds]) for k in seen.tolist()]
        place = place[pairs]
        frequent = groups.first[place] >= 0
        # Word numbers from 1; 0 stands for the end of the suffix.
        columns, running = [w.word + 1], frequent
        for step in range(1, depth):
            goes_on = np.zeros(len(running), bool)
            goes_on[:-step] = running[:-step] & frequent[step:] & (w.piece[step:] == w.piece[:-step])
            following = np.zeros(len(running), np.int64)
            following[:-step] = w.word[step:] + 1
            columns.append(np.where(goes_on, following, 0))
            running = goes_on
        kept = np.flatnonzero(columns[1]) if depth > 1 else np.zeros(0, np.int64)
        if not len(kept):
            continue
        # One number per different suffix, found step by step so that it never outgrows 64 bits.
        number = w.language[kept]
        for column in columns:
            _, at, number = np.unique(number * (kinds + 1) + column[kept], return_index=True, return_inverse=True)
        counts, at = np.bincount(number), kept[at]
        rest = np.zeros(len(at), np.int64)
        for step, column in enumerate(columns[1:], 1):
            follows = column[at] > 0
            rest[follows] = rest[follows] * 31 + place[at[follows] + step] + 1
        group = groups.first[place[at]] + rest % groups.many[place[at]]
        order = np.lexsort((w.language[at], group))
        begins = np.flatnonzero((np.diff(group[order], prepend=-1) != 0) | (np.diff(w.language[at][order], prepend=-1) != 0))
        ends = np.append(begins, len(order))
        words = [w.vocabulary.take(pa.array(c[at][order] - 1, mask=c[at][order] == 0)) for c in columns]
        phrases = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        lines = pc.binary_join_element_wise(phrases, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\n", pa.large_binary()))
        line_ends = np.frombuffer(lines.buffers()[1], np.int64)[lines.offset :][ends]
        yield pa.record_batch(
            [pa.array(group[order][begins]), w.languages.take(pa.array(w.language[at][order][begins])), _cut(line_ends, lines.buffers()[2]),
             _cut(4 * ends, pa.py_buffer(counts[order].astype("<u4")))],
            names=["group", "lang", "suffixes", "counts"],
        )


def _cut(ends: np.ndarray, data: pa.Buffer) -> pa.Array:
    """The binary values that lie one after the other in ``data``, the first from ``ends[0]`` on."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), data])


def first_words(phrases: pa.Array, size: int) -> pa.Array:
    """Each phrase up to its ``size``-th word; null if it has fewer."""
    if not len(phrases):
        return phrases
    at = np.frombuffer(phrases.buffers()[1], np.int64)[phrases.offset : phrases.offset + len(phrases) + 1]
    data = np.frombuffer(phrases.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    blanks = np.concatenate([[0], np.cumsum(data == 32)])
    before = blanks[at[:-1]]
    kept = blanks[1:] - np.repeat(before, np.diff(at)) < size
    long_enough = blanks[at[1:]] - before >= size - 1
    offsets = np.concatenate([[0], np.cumsum(kept)])[at]
    found = pa.Array.from_buffers(pa.large_binary(), len(phrases), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[kept])])
    return pc.if_else(pa.array(long_enough), found, pa.scalar(None, pa.large_binary()))


def _tree_totals(group: pa.Table, depth: int, min_count: int, split_groups: int) -> pa.Table:
    """Phrases of one group with the totals of the leaves below them.

    Phrases of a group that shares its first words with others get their share of the total, however small.
    """
    whole = group.column("group")[0].as_py() >= split_groups
    text = b"".join(x.as_buffer() for x in group.column("suffixes"))
    counts = np.frombuffer(b"".join(x.as_buffer() for x in group.column("counts")), "<u4").astype(np.int64)
    data = np.frombuffer(text, np.uint8)
    breaks = np.flatnonzero(data == 10)
    offsets = np.concatenate([[0], breaks - np.arange(len(breaks))])
    phrases = pa.Array.from_buffers(pa.large_binary(), len(breaks), [None, pa.py_buffer(offsets), pa.py_buffer(data[data != 10])])
    per_row = pc.binary_length(group.column("counts")).to_numpy() // 4
    languages = group.column("lang").combine_chunks().dictionary_encode()
    language = languages.indices.take(pa.array(np.repeat(np.arange(len(group)), per_row)))
    leaves = pa.table({"lang": language, "phrase": phrases, "n": counts}).group_by(["lang", "phrase"]).aggregate([("n", "sum")]).combine_chunks()
    found = []
    for size in range(depth, 1, -1):
        # The longest phrases are leaves themselves, so only the frequent ones are looked at.
        nodes = leaves.filter(pc.greater_equal(leaves.column("n_sum"), min_count)).combine_chunks() if size == depth else leaves
        texts = nodes.column("phrase").chunk(0) if len(nodes) else pa.array([], pa.large_binary())
        own = pa.table({"lang": nodes.column("lang"), "phrase": first_words(texts, size), "n_sum": nodes.column("n_sum")})
        own = own.filter(pc.is_valid(own.column("phrase")))
        if size < depth:
            own = own.rename_columns(["lang", "phrase", "n"]).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
            if whole:
                own = own.filter(pc.greater_equal(own.column("n_sum"), min_count))
        found.append(
            pa.table({
                "lang": languages.dictionary.take(own.column("lang")), "phrase": own.column("phrase").cast(pa.binary()),
                "size": pa.array([size] * len(own), pa.int32()), "n": own.column("n_sum"),
            })
        )
    return pa.concat_tables(found)


def phrase_counts(documents: DataFrame, max_words: int = 3, min_count: int = 10, group_budget: int = 1_000_000) -> tuple[DataFrame, DataFrame]:
    """How often words and phrases occur, per language.

    The first table has every language's number of words (lang, n), the second all phrases of up to ``max_words`` words
    found ``min_count`` times or more: lang, phrase, size (its words) and n. One group holds at most ``group_budget`` suffixes.
    """
    texts = documents.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = materialize(
        texts.mapInArrow(_word_batches, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    )
    frequent = words.where(F.col("n") >= min_count)
    place = F.crc32(F.concat(F.col("lang").cast("binary"), F.lit(b" "), F.col("word"))) % PLACES
    filled = frequent.groupBy(place.alias("place")).agg(F.sum("n").alias("n")).toArrow()
    groups = PrefixGroups.within(filled.column("place").to_numpy(), filled.column("n").to_numpy(), group_budget)
    split_groups = int(groups.many[groups.many > 1].sum())
    phrases = (
        texts.mapInArrow(lambda b: _suffix_batches(b, groups, max_words), "group long, lang string, suffixes binary, counts binary")
        .groupBy("group")
        .applyInArrow(lambda t: _tree_totals(t, max_words, min_count, split_groups), "lang string, phrase binary, size int, n long")
        .groupBy("lang", "phrase", "size")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )
    single = frequent.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), "n")
    counted = single.unionByName(phrases).withColumn("phrase", F.col("phrase").cast("string"))
    return words.groupBy("lang").agg(F.sum("n").alias("n")), materialize(counted)


def score_phrases(counts: DataFrame) -> DataFrame:
    """lang, phrase, size, a, l, r and score of every phrase of two words or more in ``counts``.

    A phrase cut in two occurs ``a`` times, its parts ``l`` and ``r`` times; the score is a * a / (l * r) in millionths,
    rounded down, for the cut where it is lowest, the first of those that tie.
    """

    def part(first: object, length: object) -> object:
        return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")

    cuts = (
        counts.where(F.col("size") > 1)
        .select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .select("*", part(F.lit(1), F.col("k")).alias("_left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("_right"))
    )
    # Words are far fewer than phrases, so their counts are looked up on their own.
    for side, total in (("_left", "l"), ("_right", "r")):
        known = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(total), (F.col("size") == 1).alias("_word"))
        single = ~F.contains(side, F.lit(" "))
        found = [
            lookup_join(cuts.where(own), known.where(theirs).drop("_word"), ["lang", side], "inner")
            for own, theirs in ((single, F.col("_word")), (~single, ~F.col("_word")))
        ]
        cuts = found[0].unionByName(found[1])
    # Up to 38 digits: exact for counts of up to 10^15.
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    cuts = cuts.withColumns({"_top": (a * a * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)"), "_under": (l * r).cast("decimal(38,0)")})
    scored = cuts.withColumn("score", F.expr("_top div _under"))
    return (
        scored.groupBy("lang", "phrase", "size", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut"))
        .select("lang", "phrase", "size", "a", "_cut.l", "_cut.r", "_cut.score")
    )


def without_fragments(phrases: DataFrame, share: int = 50) -> DataFrame:
    """``phrases`` but those that mostly occur inside a longer one: in ``share`` percent of cases or more."""
    words = F.split("phrase", " ")
    inside = (
        phrases.where(F.col("size") > 2)
        .select("lang", "a", "size", words.alias("_words"), F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("_length"))
        .select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("_length") + 1)).alias("_from"))
        .groupBy("lang", F.array_join(F.slice("_words", F.col("_from"), F.col("_length")), " ").alias("phrase"))
        .agg(F.max("a").alias("_longer"))
    )
    joined = phrases.join(inside, ["lang", "phrase"], "left")
    return joined.where(F.col("_longer").isNull() | (100 * F.col("_longer") < share * F.col("a"))).drop("_longer")


def collocations(
    documents: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, group_budget: int = 1_000_000
) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank, phrase, a, l, r, n and score.

    ``n`` is the language's number of words; see :func:`score_phrases` for the others. Ties go to the more frequent phrase,
    then by the bytes of the phrase. Texts without a language count as ``und``, null texts as empty, repeated rows as often
    as they occur; no rows give no phrases.
    """
    totals, counts = phrase_counts(documents, max_words, min_count, group_budget)
    kept = without_fragments(score_phrases(counts))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no language is sorted as a whole.
    parts = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(TOP_PARTS))).orderBy(*order)
    best = kept.withColumn("_rank", F.row_number().over(parts)).where(F.col("_rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return lookup_join(ranked, totals, "lang", "inner").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language in the stored ``documents``."""
    return collocations(read_table(spark, folder, "documents"))
