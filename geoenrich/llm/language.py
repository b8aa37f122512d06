"""Language identification: every word gets a score per language, and the most likely course of languages is found.

Letters belong to scripts, and the script of a word narrows the languages it may be in to those written
that way in the examples. The runs of letters within a word then say how likely each of these is. A text
may change its language, but each change costs as much as several telling words. The course with
the best total (Viterbi) cuts the text into spans of one language, so that a quotation stands apart and a
single foreign word doesn't.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geoenrich.llm.common import id_remainder, in_small_batches, read_table

UNKNOWN = "und"
PLACES = 1 << 17  # hashed letter runs that a model tells apart
RUN_LENGTHS = (1, 2, 3, 4)
SWITCH_PENALTY = 8.0
RARE_SCRIPT = 0.01  # a language isn't written in a script that has less than this share of its letters

# First and last code point of the ranges that hold the letters and signs of a script.
SCRIPT_RANGES = (
    (0x0041, 0x024F, "Latin"), (0x0250, 0x02AF, "Latin"), (0x1E00, 0x1EFF, "Latin"), (0xFF21, 0xFF5A, "Latin"),
    (0x0370, 0x03FF, "Greek"), (0x1F00, 0x1FFF, "Greek"),
    (0x0400, 0x052F, "Cyrillic"), (0x1C80, 0x1C8F, "Cyrillic"),
    (0x0530, 0x058F, "Armenian"), (0x0590, 0x05FF, "Hebrew"),
    (0x0600, 0x06FF, "Arabic"), (0x0750, 0x077F, "Arabic"), (0x08A0, 0x08FF, "Arabic"), (0xFB50, 0xFDFF, "Arabic"), (0xFE70, 0xFEFC, "Arabic"),
    (0x0700, 0x074F, "Syriac"), (0x0780, 0x07BF, "Thaana"),
    (0x0900, 0x097F, "Devanagari"), (0x0980, 0x09FF, "Bengali"), (0x0A00, 0x0A7F, "Gurmukhi"), (0x0A80, 0x0AFF, "Gujarati"),
    (0x0B00, 0x0B7F, "Oriya"), (0x0B80, 0x0BFF, "Tamil"), (0x0C00, 0x0C7F, "Telugu"), (0x0C80, 0x0CFF, "Kannada"),
    (0x0D00, 0x0D7F, "Malayalam"), (0x0D80, 0x0DFF, "Sinhala"), (0x0E00, 0x0E7F, "Thai"), (0x0E80, 0x0EFF, "Lao"),
    (0x0F00, 0x0FFF, "Tibetan"), (0x1000, 0x109F, "Myanmar"), (0x10A0, 0x10FF, "Georgian"), (0x1200, 0x139F, "Ethiopic"),
    (0x1780, 0x17FF, "Khmer"), (0x1800, 0x18AF, "Mongolian"),
    (0x1100, 0x11FF, "Hangul"), (0x3130, 0x318F, "Hangul"), (0xAC00, 0xD7AF, "Hangul"),
    (0x3040, 0x30FF, "Kana"), (0x3400, 0x4DBF, "Han"), (0x4E00, 0x9FFF, "Han"), (0xF900, 0xFAFF, "Han"), (0x20000, 0x323AF, "Han"),
)
OTHER_SCRIPT = "other"
SCRIPTS = (*dict.fromkeys(name for *_, name in SCRIPT_RANGES), OTHER_SCRIPT)


CODE_POINTS = 0x32400  # beyond it there are no letters


def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: 0 if it is no letter, else 1 plus the number of its script; and its lower case, if that is one character."""
    scripts = np.full(CODE_POINTS, len(SCRIPTS), np.uint8)
    for first, last, name in SCRIPT_RANGES:
        scripts[first : last + 1] = SCRIPTS.index(name) + 1
    lower = np.arange(CODE_POINTS, dtype=np.uint32)
    for code, char in enumerate(map(chr, range(CODE_POINTS))):
        if unicodedata.category(char)[0] not in "LM":  # marks belong to the letters before them
            scripts[code] = 0
        elif len(small := char.lower()) == 1:
            lower[code] = ord(small)
    return scripts, lower


class Words:
    """The words of some texts: runs of letters of one script."""

    def __init__(self, texts: Sequence[str], tables: tuple[np.ndarray, np.ndarray]) -> None:
        scripts, lower = tables
        joined = "".join(t + "\n" for t in texts).encode("utf-32-le", "replace")
        codes = np.minimum(np.frombuffer(joined, np.uint32), CODE_POINTS - 1)
        kind = scripts[codes]
        other = len(SCRIPTS)
        inside = np.concatenate([[0], kind, [0]])
        before, now = inside[:-1], inside[1:]
        changes = (before != now) & ((before != other) & (now != other) | (before == 0) | (now == 0))
        edges = np.flatnonzero(changes)
        starts = edges[now[edges] > 0]
        ends = edges[before[edges] > 0]
        self.length = ends - starts
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        self.text = np.searchsorted(text_ends, starts, "right")
        self.start = starts - np.concatenate([[0], text_ends])[self.text]
        # Equal words are scored once.
        offsets = np.concatenate([[0], np.cumsum(4 * self.length)])
        letters = pa.py_buffer(lower[codes[kind > 0]])
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), letters]).dictionary_encode()
        self.number = coded.indices.to_numpy()
        self.different = len(coded.dictionary)
        self.sizes = pc.binary_length(coded.dictionary).to_numpy().astype(np.int64) // 4
        _, at, values = coded.dictionary.buffers()
        first = int(np.frombuffer(at, np.int64)[coded.dictionary.offset]) // 4
        self.letters = np.frombuffer(values or b"", np.uint32)[first : first + self.sizes.sum()]
        self.scripts = scripts[self.letters[np.cumsum(self.sizes) - self.sizes]].astype(np.int64) - 1

    def letter_runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length: hashed places of the letter runs of the different words, and whether there is one.

        Both have an entry for every letter and for the gap before each word (see ``gaps``). Gaps take part in runs as
        beginnings and ends of words.
        """
        spaced = np.zeros(len(self.letters) + self.different + 1, np.uint64)
        spaced[np.arange(len(self.letters)) + np.repeat(np.arange(self.different), self.sizes) + 1] = self.letters
        size, hashes, whole = len(spaced) - 1, np.zeros(len(spaced) - 1, np.uint64), np.ones(len(spaced) - 1, bool)
        spaced = np.concatenate([spaced, np.zeros(max(RUN_LENGTHS), np.uint64)])
        for length in range(1, max(RUN_LENGTHS) + 1):
            letter = spaced[length - 1 : length - 1 + size]
            hashes = (hashes + letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            if length > 2:
                whole = whole & (spaced[length - 2 : length - 2 + size] > 0)
            if length in RUN_LENGTHS:
                yield (hashes >> np.uint64(40)).astype(np.int64) % PLACES, whole if length > 1 else letter > 0

    @property
    def gaps(self) -> np.ndarray:
        return np.cumsum(self.sizes + 1) - self.sizes - 1


class LanguageModel:
    """Scores of letter runs per language and the scripts that each language is written in."""

    def __init__(self, examples: Sequence[tuple[str, str]], smoothing: float = 0.5, floor: float = -6.0) -> None:
        self.tables = _letter_tables()
        self.floor = floor  # no single word says more against a language
        self.languages = sorted({language for language, _ in examples})
        counts = np.zeros((PLACES, len(self.languages)))
        written = np.zeros((len(SCRIPTS), len(self.languages)))
        for k, language in enumerate(self.languages):
            for _, text in (e for e in examples if e[0] == language):
                words = Words([text], self.tables)
                if not len(words.number):
                    continue
                times = np.bincount(words.number, minlength=words.different)
                written[:, k] += np.bincount(words.scripts, times * words.sizes, len(SCRIPTS))
                owner = np.repeat(np.arange(words.different), words.sizes + 1)
                for places, there in words.letter_runs():
                    counts[:, k] += np.bincount(places[there], times[owner[there]], PLACES)
        self.written = written >= np.maximum(RARE_SCRIPT * written.sum(0), 1)
        self.scores = np.log((counts + smoothing) / (counts.sum(0) + smoothing * PLACES)).astype(np.float32)

    def word_scores(self, words: Words) -> np.ndarray:
        """Log probability of each language for every different word, never below the floor."""
        totals = np.zeros((len(words.letters) + words.different, len(self.languages)), np.float32)
        for places, there in words.letter_runs():
            totals[there] += self.scores[places[there]]
        scores = np.add.reduceat(totals, words.gaps, dtype=np.float64)
        candidates = self.written[words.scripts]
        candidates |= ~candidates.any(1, keepdims=True)
        scores = np.where(candidates, scores, -np.inf)
        scores -= scores.max(1, keepdims=True)
        scores -= np.log(np.exp(scores).sum(1, keepdims=True))
        return np.maximum(scores, self.floor)

    def label(self, texts: Sequence[str]) -> tuple[Words, np.ndarray, np.ndarray]:
        """The words of ``texts``, the number of each one's language on the best course, and each one's scores."""
        words = Words(texts, self.tables)
        if not len(words.number):
            return words, np.zeros(0, np.int64), np.zeros((0, len(self.languages)))
        scores = self.word_scores(words)[words.number]
        return words, best_course(scores, words.text, SWITCH_PENALTY), scores


def best_course(scores: np.ndarray, text: np.ndarray, penalty: float) -> np.ndarray:
    """For every word the language on the course with the best total, where each change within a text costs ``penalty``.

    Most texts keep to one language. This is proven where no other language ever gains more than the penalty on the
    text's best one, over any stretch of words; only the other texts need the search. On ties the earlier language stays.
    """
    begins = np.flatnonzero(np.diff(text, prepend=-1))
    sizes = np.diff(begins, append=len(text))
    main = np.add.reduceat(scores, begins).argmax(1)
    number = np.repeat(np.arange(len(begins)), sizes)
    labels = main[number]
    leads = np.cumsum(scores - scores[np.arange(len(text)), labels][:, None], axis=0)
    # Each text lies far below the one before it, so that the running minimum begins anew.
    apart = 2 * (np.abs(leads).max(initial=0) + penalty + 1)
    before = np.concatenate([np.zeros((1, scores.shape[1])), leads[:-1]]) - apart * number[:, None]
    gains = (leads - apart * number[:, None] - np.minimum.accumulate(before)).max(1)
    mixed = np.flatnonzero(np.maximum.reduceat(gains, begins) > penalty)
    if not len(mixed):
        return labels
    # All of them at once, word by word: the longest first, so that those still going on stand together.
    mixed = mixed[np.argsort(-sizes[mixed], kind="stable")]
    begins, sizes = begins[mixed], sizes[mixed]
    going = np.searchsorted(-sizes, -np.arange(sizes[0]), "left")
    total, came = scores[begins], np.zeros((len(text), scores.shape[1]), np.int32)
    last = total.copy()
    own = np.arange(scores.shape[1])
    for step in range(1, sizes[0]):
        n = going[step]
        best = total[:n].argmax(1)
        changed = total[np.arange(n), best][:, None] - penalty
        stays = total[:n] >= changed
        at = begins[:n] + step
        came[at] = np.where(stays, own, best[:, None])
        total = np.where(stays, total[:n], changed) + scores[at]
        last[:n] = total
    now = last.argmax(1)
    for step in range(sizes[0] - 1, -1, -1):
        n = going[step]
        at = begins[:n] + step
        labels[at] = now[:n]
        if step:
            now[:n] = came[at, now[:n]]
    return labels


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))


def _language_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    languages = pa.array([*model.languages, UNKNOWN], pa.string())
    for batch in in_small_batches(batches, text="text"):
        texts = [t or "" for t in batch.column("text").to_pylist()]
        words, labels, scores = model.label(texts)
        rows, kinds = len(texts), len(model.languages)
        letters = np.bincount(words.text * kinds + labels, words.length, rows * kinds).reshape(rows, kinds)
        found = np.where(letters.any(1), letters.argmax(1) if kinds else 0, kinds)
        known = found < kinds
        # How sure the words of its spans make the language found, times the share of the letters that they hold.
        own = labels == found[words.text]
        totals = np.stack([np.bincount(words.text[own], scores[own, k], rows) for k in range(kinds)], 1) if kinds else np.zeros((rows, 1))
        sure = 1 / np.exp(totals - totals[np.arange(rows), np.where(known, found, 0)][:, None]).clip(max=1e300).sum(1)
        share = letters.max(1, initial=0) / np.maximum(letters.sum(1), 1)
        begins = np.flatnonzero((np.diff(words.text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
        ends = np.append(begins, len(labels))[1:] - 1
        start = words.start[begins]
        spans = pa.StructArray.from_arrays(
            [languages.take(pa.array(labels[begins])), pa.array(start), pa.array(words.start[ends] + words.length[ends] - start)], fields=list(SPANS.value_type)
        )
        offsets = np.searchsorted(words.text[begins], np.arange(rows + 1)).astype(np.int32)
        yield pa.record_batch(
            [batch.column("doc_id"), languages.take(pa.array(found)), pa.array(np.where(known, sure * share, 0.0)), pa.ListArray.from_arrays(pa.array(offsets), spans)],
            names=["doc_id", "lang_pred", "score", "spans"],
        )


def labelled_examples(documents: DataFrame, per_language: int) -> list[tuple[str, str]]:
    """(lang, text) of at most ``per_language`` texts of each language, on the driver.

    They are taken in the order of a hash of their id, so the sample is the same on every run. Of several texts with one id,
    one is taken.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("doc_id").alias("_key"))
    sizes = known.groupBy("lang").agg(F.approx_count_distinct("_key").alias("_size"))
    # Only about twice as many as needed are gathered and ordered.
    drawn = (F.shiftrightunsigned("_key", 11) / float(1 << 53)) * F.col("_size") <= 2 * per_language + 50
    chosen = known.join(F.broadcast(sizes), "lang").where(drawn).groupBy("lang", "_key").agg(F.min("text").alias("text"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("_key"))
    return sorted(tuple(r) for r in chosen.withColumn("_rank", rank).where(F.col("_rank") <= per_language).select("lang", "text").collect())


def identify_languages(documents: DataFrame, examples: DataFrame, per_language: int = 400) -> DataFrame:
    """doc_id, ``lang_pred``, ``score`` and ``spans`` for every row of ``documents``.

    ``examples`` has doc_id, text and lang; at most ``per_language`` texts of each language are learnt from. ``lang_pred`` is the
    language with the most letters, ``score`` its share of them times the probability that its words give it, and ``spans``
    lists the stretches of one language in order, with their place in code points. A text that is null or has no letter is
    ``und`` with score 0 and no spans, as is every text if there are no examples. Repeated rows each get their row.
    """
    model = LanguageModel(labelled_examples(examples, per_language))
    if not model.languages:
        return documents.select(
            F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
            F.array().cast("array<struct<lang:string,start:long,length:long>>").alias("spans"),
        )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_language_batches, model=model),
        "doc_id long, lang_pred string, score double, spans array<struct<lang:string,start:long,length:long>>",
    )


def held_out(doc_id: Column) -> Column:
    """The third of the documents that is kept for measuring, never learnt from."""
    return id_remainder(doc_id, 3) == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the stored ``documents``, learnt from two thirds of those whose language is known; the rest is held out."""
    documents, measured = read_table(spark, folder, "documents"), held_out(F.col("doc_id"))
    found = identify_languages(documents, documents.where(~measured))
    return found.select("doc_id", measured.alias("held_out"), "lang_pred", "score", "spans")
