"""Packing tokenized documents into training sequences of fixed length, with as few sequences as possible.

Only how often each length occurs matters to a packing, and there are no more lengths than tokens in
a sequence. The plan is therefore made on those counts, whatever the number of documents, and says
which pieces of a length, by their rank, go into which sequences. Executors then look up the place of
each piece.

The plan first fixes sets that are provably as good as any other holding their longest piece
(Martello and Toth's dominance criterion): nothing else fits, one piece fills the rest exactly, or
at most one or two more pieces fit and the best ones dominate. What is left is packed best-fit,
longest pieces first.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geoenrich.llm.common import in_small_batches, kept_by_worker, read_table
from geoenrich.session import materialize

CAPACITY = 4096
END_OF_DOCUMENT = 1
MAX_CACHED_WORDS = 400_000


# Text in which lower-casing and white space hold no surprises, so that it can be cut here instead of by the tokenizer.
_PLAIN = regex.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write the bytes that are no printable Latin-1 characters: as the characters from 256 on, in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    return {byte: chr(256 + i) for i, byte in enumerate(b for b in range(256) if b not in printable)}


def _split_pattern(tokenizer: Tokenizer) -> regex.Pattern | None:
    """The pattern that cuts lower-cased text into the runs that the tokenizer encodes one by one; None if it works otherwise."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None or type(tokenizer.model).__name__ != "BPE":
        return None
    changes = [n["type"] for n in json.loads(tokenizer.normalizer.__getstate__()).get("normalizers", [])]
    steps = json.loads(tokenizer.pre_tokenizer.__getstate__()).get("pretokenizers", [])
    if changes == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
        if steps[0]["invert"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]:
            return regex.compile(steps[0]["pattern"]["Regex"])
    return None


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, found when first asked for.

    The tokenizer never joins text across white space, so a document's ids are those of its words, and a word's ids those of
    its runs of letters, digits or signs. When ``most`` are held, they become the older half: what is still asked for moves
    back, and the rest goes when the next half is full.
    """

    def __init__(self, tokenizer_file: str, most: int = MAX_CACHED_WORDS) -> None:
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.runs = _split_pattern(self.tokenizer)
        self.letters = _byte_letters()
        self.most = most // 2
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._ids(word)
        if len(word) <= 64:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def _ids(self, word: str) -> bytes:
        if self.runs is None or "<|" in word or not _PLAIN.fullmatch(word):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        runs = self.runs.findall(word.lower())
        if runs != [word]:
            return b"".join([self[run] for run in runs])
        found = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return b"".join([token.id.to_bytes(4, "little") for token in found])


def _word_ids(tokenizer_file: str) -> WordIds:
    """The cache for one tokenizer, kept by the worker process from task to task."""
    return kept_by_worker(f"token ids of {tokenizer_file}", partial(WordIds, tokenizer_file))


def token_ids(text: str, words: WordIds) -> bytes:
    """Ids of ``text`` and the end of the document."""
    parts = text.replace("\n", " ").replace("\t", " ").split(" ")
    return b"".join(map(words.__getitem__, parts)) + END_OF_DOCUMENT.to_bytes(4, "little")


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    words = _word_ids(tokenizer_file)
    part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    for batch in in_small_batches(batches):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = token_ids(text.as_py(), words)
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                own = ids[at : at + 4 * capacity]
                length = len(own) // 4
                rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                seen[length] += 1
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Each document's pieces: doc_id, piece, start, length, ids_crc32, and its ``rank`` among equally long ones of its ``part``."""
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(
        partial(_piece_batches, tokenizer_file=tokenizer_file, capacity=capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long",
    )


class PackingPlan:
    """Where the pieces of each length go, made from how many there are.

    ``runs`` has (length, first rank, number of pieces, first sequence, pieces per sequence, offset):
    pieces from that rank on fill consecutive sequences, from that offset on.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int = CAPACITY) -> None:
        self.capacity = capacity
        self.left = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.rank = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int, int, int]] = []
        self.sequences = 0
        self._fix_dominating_sets()
        self._best_fit()

    def _place(self, length: int, n: int, first: int, each: int, offset: int) -> None:
        self.runs.append((length, self.rank[length], n, first, each, offset))
        self.rank[length] += n
        self.left[length] -= n
        if not self.left[length]:
            self.lengths.pop(bisect_left(self.lengths, length))

    def _largest(self, most: int, taken: tuple[int, ...]) -> int:
        """The longest piece up to ``most`` besides those ``taken``, or 0."""
        i = bisect_right(self.lengths, most) - 1
        while i >= 0 and self.left[self.lengths[i]] <= taken.count(self.lengths[i]):
            i -= 1
        return self.lengths[i] if i >= 0 else 0

    def _smallest(self, n: int, taken: tuple[int, ...], above: int = 0) -> list[int]:
        """The ``n`` shortest pieces longer than ``above`` besides those ``taken``."""
        found: list[int] = []
        for i in range(bisect_right(self.lengths, above), len(self.lengths)):
            length = self.lengths[i]
            found += [length] * min(n, self.left[length] - taken.count(length))
            if len(found) >= n:
                break
        return found[:n]

    def _dominating(self, longest: int) -> tuple[int, ...] | None:
        """A set with ``longest`` that no other set with it can beat, or None if none is known."""
        room, small = self.capacity - longest, self._smallest(3, (longest,))
        one = self._largest(room, (longest,))
        if not one:
            return (longest,)
        if one == room or sum(small[:2]) > room or len(small) < 2:
            return longest, one
        if len(small) < 3 or sum(small) > room:  # at most two more fit
            other = self._largest(room - one, (longest, one))
            if other:
                beside = self._smallest(2, (longest,), above=other)
                if len(beside) < 2 or sum(beside) > room:
                    return longest, one, other
        return None

    def _fix_dominating_sets(self) -> None:
        for longest in self.lengths[::-1]:
            while self.left[longest] and (chosen := self._dominating(longest)):
                n = min(self.left[length] // chosen.count(length) for length in chosen)
                offset = 0
                for length in chosen:
                    self._place(length, n, self.sequences, 1, offset)
                    offset += length
                self.sequences += n

    def _best_fit(self) -> None:
        rooms: list[int] = []  # free tokens that open sequences have, ascending
        groups: dict[int, list[tuple[int, int]]] = {}  # by free tokens: first sequence and how many

        def keep(room: int, first: int, n: int) -> None:
            if room and n:
                if room not in groups:
                    insort(rooms, room)
                groups.setdefault(room, []).append((first, n))

        for length in self.lengths[::-1]:
            while n := self.left[length]:
                i = bisect_left(rooms, length)
                room = rooms[i] if i < len(rooms) else self.capacity
                each = room // length
                wanted = max(1, n // each)
                if i < len(rooms):
                    first, there = groups[room].pop()
                    if not groups[room]:
                        del groups[room]
                        rooms.pop(i)
                else:
                    first, there = self.sequences, wanted
                    self.sequences += there
                used = min(there, wanted)
                placed = min(n, used * each)
                self._place(length, placed, first, each, self.capacity - room)
                keep(room - placed // used * length, first, used)
                keep(room, first + used, there - used)


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Place every document, tokenized, in sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only documents
    longer than a sequence are cut. A null or empty text is the end-of-document token alone; repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    spark = documents.sparkSession
    pieces = materialize(token_pieces(documents, tokenizer_file, capacity))
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    plan = PackingPlan({r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    runs = spark.createDataFrame(plan.runs, "length long, from_rank long, n long, first long, each long, from_offset long")
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    at = F.col("rank") - F.col("from_rank")
    return (
        ranked.join(
            F.broadcast(runs.withColumnRenamed("length", "run_length")),
            (F.col("length") == F.col("run_length")) & (at >= 0) & (at < F.col("n")),
        )
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first") + F.floor(at / F.col("each"))).alias("sequence_id"),
            (F.col("from_offset") + at % F.col("each") * F.col("length")).alias("offset"),
        )
    )


def pack_stored_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the stored ``documents``; the tokenizer is ``word_bpe_49k.json`` of the folder ``TOKENIZER_DIR`` names."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file)
