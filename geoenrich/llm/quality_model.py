"""Quality classifier: learned vectors of hashed words and character n-grams, averaged over a document.

A document's vector is the mean of the vectors of all its words and of all its runs of three to five
bytes, and a softmax layer turns it into a probability. Both are trained together by stochastic
gradient descent in numpy, on the driver, from a bounded sample of labelled texts.

After training, a feature matters only by what it adds to the difference of the two outputs. The
model that executors get is therefore one number per bucket, and a document's score needs one pass
over its bytes: hashing, looking up and averaging are array operations on the column's buffer.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import id_remainder, in_small_batches, labelled_sample, read_table

BUCKET_BITS = 18
NGRAMS = (3, 4, 5)
PIECE = 1 << 20  # bytes hashed at once
_FACTOR = 0x9E3779B97F4A7C15  # odd, so that multiplying loses nothing


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_FACTOR, PIECE + 1)
_DOWN = _powers(pow(_FACTOR, -1, 1 << 64), PIECE + 1)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes * np.uint64(_FACTOR) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def feature_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of every feature of at most ``PIECE`` bytes of text."""
    text = data.astype(np.uint64) + np.uint64(1)
    found, gram = [], text
    for n in range(2, max(NGRAMS) + 1):
        gram = gram[:-1] * np.uint64(0x100000001B3) ^ text[n - 1 :]
        if n in NGRAMS:
            found.append(_buckets(gram))
        if len(gram) < 2:
            break
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    begin, end = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text * _UP[: len(text)], dtype=np.uint64)])
    found.append(_buckets((sums[end] - sums[begin]) * _DOWN[begin] ^ np.uint64(0x5555)))
    return np.concatenate(found)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` in pieces, cut behind white space where there is any, so that words stay whole."""
    while len(data) > PIECE:
        spaces = np.flatnonzero(data[:PIECE] == 32)
        cut = int(spaces[-1]) + 1 if len(spaces) else PIECE
        yield data[:cut]
        data = data[cut:]
    yield data


class _Packed:
    """Buckets, counts and label of a text, at three bytes a feature; unpacks like a tuple of them.

    As the buckets are sorted, their low 16 bits and the places where the higher ones rise are enough. Counts over 255 are kept apart.
    """

    __slots__ = ("low", "rises", "few", "many", "label")

    def __init__(self, ids: np.ndarray, counts: np.ndarray, label: int, low: np.ndarray, few: np.ndarray) -> None:
        low[:], few[:] = ids & 0xFFFF, np.minimum(counts, 255)
        self.low, self.few, self.label = low, few, label
        self.rises = np.searchsorted(ids, range(1 << 16, 1 << BUCKET_BITS, 1 << 16)).tolist()
        places = np.flatnonzero(counts > 255)
        self.many = (places, counts[places]) if len(places) else None

    def __iter__(self) -> Iterator:
        ids, counts = self.low.astype(np.int32), self.few.astype(np.float32)
        for place in self.rises:
            ids[place:] += 1 << 16
        if self.many:
            counts[self.many[0]] = self.many[1]
        return iter((ids, counts, self.label))


class _Examples:
    """Features of the training texts in a few large arrays, whose memory goes back to the system after training.

    An array takes memory only as far as it is filled.
    """

    def __init__(self, block: int = 1 << 25) -> None:
        self.block, self.room, self.found = block, 0, []

    def add(self, ids: np.ndarray, counts: np.ndarray, label: int) -> None:
        """A text's buckets, sorted and each once, with their counts."""
        if self.room < len(ids):
            self.room = max(self.block, len(ids))
            self.low, self.few = np.empty(self.room, np.uint16), np.empty(self.room, np.uint8)
        at = slice(len(self.low) - self.room, len(self.low) - self.room + len(ids))
        self.found.append(_Packed(ids, counts, label, self.low[at], self.few[at]))
        self.room -= len(ids)


def train_gains(examples: Sequence[tuple[int, str, int]], dimensions: int = 8, epochs: int = 6, rate: float = 0.5) -> tuple[np.ndarray, float]:
    """Learn from (id, text, 0 or 1); returns what each bucket adds to the log-odds of 1, and the log-odds of a text without features."""
    random = np.random.default_rng(7)
    examples_read = _Examples()
    for _, text, label in examples:
        found = [feature_buckets(p) for p in _pieces(np.frombuffer(text.encode("utf-8", "replace"), np.uint8)) if len(p)]
        if found:
            ids, counts = np.unique(np.concatenate(found), return_counts=True)
            examples_read.add(ids, counts, label)
    documents = examples_read.found
    ones = sum(label for *_, label in examples)
    bias = float(np.log((ones + 1) / (len(examples) - ones + 1)))
    vectors = random.uniform(-1 / dimensions, 1 / dimensions, (1 << BUCKET_BITS, dimensions)).astype(np.float32)
    output = np.zeros((dimensions, 2), np.float32)
    offset = np.array([0, bias], np.float32)
    steps, step = max(1, epochs * len(documents)), 0
    for _ in range(epochs):
        for i in random.permutation(len(documents)):
            ids, counts, label = documents[i]
            shares = counts / np.float32(counts.sum(dtype=np.float64))
            mean = shares @ vectors[ids]
            logits = mean @ output + offset
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            now = rate * (1 - step / steps)
            back = output @ wrong
            output -= now * np.outer(mean, wrong)
            offset -= now * 0.1 * wrong
            # Every feature gets the whole step, as the mean alone would hardly move it.
            vectors[ids] -= now * np.minimum(shares * len(ids), 1)[:, None] * back
            step += 1
    return (vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(offset[1] - offset[0])


def _scores(texts: pa.StringArray, gains: np.ndarray, offset: float) -> np.ndarray:
    """Probability of each text; null counts as empty."""
    total, many = np.zeros(len(texts)), np.zeros(len(texts))
    for i, text in enumerate(texts):
        for piece in _pieces(np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)):
            if len(piece):
                ids = feature_buckets(piece)
                total[i] += gains[ids].sum(dtype=np.float64)
                many[i] += len(ids)
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(many, 1) + offset, -500, 500)))


def _score_batches(batches: Iterator[pa.RecordBatch], gains: np.ndarray, offset: float) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        yield pa.record_batch([batch.column("doc_id"), pa.array(_scores(batch.column("text"), gains, offset))], names=["doc_id", "score"])


def _good_batches(batches: Iterator[pa.RecordBatch], gains: np.ndarray, offset: float, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        yield batch.filter(pa.array(_scores(batch.column("text"), gains, offset) >= threshold))


def keep_good(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000, threshold: float = 0.3) -> DataFrame:
    """The rows of ``documents`` that score ``threshold`` or more, with their columns as they are; see :func:`score_quality`."""
    gains, offset = train_gains(labelled_sample(documents, labels, "quality", sample_rows))
    return documents.mapInArrow(partial(_good_batches, gains=gains, offset=offset, threshold=threshold), documents.schema)


def held_out(doc_id: Column) -> Column:
    """The fifth of the labels that is kept for measuring, never learnt from."""
    return id_remainder(doc_id, 5) == 0


def score_quality(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 8000, threshold: float = 0.3
) -> DataFrame:
    """doc_id, ``score`` and ``predicted`` for every row of ``documents``.

    ``score`` is the probability of ``quality`` = 1, and ``predicted`` is 1 from ``threshold`` on.
    The model learns from at most ``sample_rows`` labelled texts. An empty or null text scores the
    share of good texts seen in training; without any labels every score is 0.5. Repeated rows each get their row.
    """
    gains, offset = train_gains(labelled_sample(documents, labels, "quality", sample_rows))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(partial(_score_batches, gains=gains, offset=offset), "doc_id long, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of the stored ``documents``, learnt from four fifths of the ``labels``; the rest is held out."""
    measured = held_out(F.col("doc_id"))
    scored = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~measured))
    return scored.select("doc_id", measured.alias("held_out"), "score", "predicted")
