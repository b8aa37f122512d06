"""Toxicity by the nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

The index holds a bounded sample of labelled texts. Its terms are the words whose presence goes with
the label, so that a cosine compares what matters. The postings of a term are cut into blocks of
neighbouring examples, and each block keeps its largest weight. A search adds up those maxima,
takes the most promising blocks first and stops when no other block can hold a nearer example: the
neighbours found are exactly those of a full comparison.

Neighbours vote with their similarity, all that tie with the last one included. How often each
share of votes was right among the examples themselves, each left out of its own search, turns votes
into probabilities. A text without any indexed term gets the toxic share of such examples.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import id_remainder, in_small_batches, labelled_sample, read_table

BLOCK = 64
_WORD_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased words in UTF-8; ASCII punctuation parts them."""
    return text.lower().encode("utf-8", "replace").translate(_WORD_BYTES).split()


def telling_terms(
    examples: Sequence[tuple[int, str, int]], min_examples: int = 5, min_chi_square: float = 30.0, min_lift: float = 3.0
) -> dict[bytes, float]:
    """Terms that go with the toxic label, with their inverse document frequency.

    Among the examples with such a term, the toxic share is at least ``min_lift`` times that of all,
    or midway from that of all to 1 where this is less, and no chance result by its chi-square.
    With too few examples for any such term, all words count but those in every example.
    """
    seen, seen_toxic = Counter(), Counter()
    for _, text, label in examples:
        words = set(words_of(text))
        seen.update(words)
        if label:
            seen_toxic.update(words)
    n, n_toxic = len(examples), sum(label for *_, label in examples)
    least_share = min(min_lift * n_toxic, (n + n_toxic) / 2) / max(n, 1)
    terms = {}
    for word, a in seen_toxic.items():
        b = seen[word]
        if b >= min_examples and a >= least_share * b and n_toxic < n and b < n:
            if n * (a * n - b * n_toxic) ** 2 / (b * (n - b) * n_toxic * (n - n_toxic)) >= min_chi_square:
                terms[word] = float(np.log(n / b))
    return terms or {word: float(np.log(n / b)) for word, b in seen.items() if b < n}


class ExampleIndex:
    """Labelled examples, searchable by cosine."""

    def __init__(self, examples: Sequence[tuple[int, str, int]], neighbours: int = 25) -> None:
        labels = np.array([label for *_, label in examples], np.int64)
        self.neighbours = neighbours
        self.terms = telling_terms(examples)
        vectors = [self.vector(text) for _, text, _ in examples]
        without = np.array([not v for v in vectors], bool)
        self.score_without = float((labels[without].sum() + 0.5) / (without.sum() + 1))
        # Examples with the same strongest terms stand together, which makes block maxima tight.
        order = sorted(np.flatnonzero(~without), key=lambda i: (sorted(vectors[i], key=vectors[i].get, reverse=True), examples[i][0]))
        self.ids = [examples[i][0] for i in order]
        self.labels = labels[order] if order else np.zeros(0, np.int64)
        self.n_blocks = -(-len(order) // BLOCK)
        postings: dict[tuple[bytes, int], list[tuple[int, float]]] = defaultdict(list)
        for at, i in enumerate(order):
            for term, weight in vectors[i].items():
                postings[term, at // BLOCK].append((at % BLOCK, weight))
        self.blocks = {k: (np.array([p[0] for p in v]), np.array([p[1] for p in v])) for k, v in postings.items()}
        self.maxima: dict[bytes, np.ndarray] = {}
        for (term, block), (_, weights) in self.blocks.items():
            self.maxima.setdefault(term, np.zeros(self.n_blocks))[block] = weights.max()
        votes = np.array([self.vote(*self.search(vectors[i], skip=at)) for at, i in enumerate(order)])
        self.steps = _rising_means(votes, self.labels)

    def vector(self, text: str) -> dict[bytes, float]:
        words = Counter(w for w in words_of(text) if w in self.terms)
        weights = {w: (1 + np.log(n)) * self.terms[w] for w, n in words.items()}
        length = np.sqrt(sum(x * x for x in weights.values()))
        return {w: float(x / length) for w, x in weights.items()}

    def search(self, vector: dict[bytes, float], skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Places and similarities of the nearest examples, nearest first, with all that tie with the last."""
        bounds = np.zeros(self.n_blocks)
        for term, weight in vector.items():
            if term in self.maxima:
                bounds += weight * self.maxima[term]
        places, found, least = np.zeros(0, np.int64), np.zeros(0), 0.0
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < least - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for term, weight in vector.items():
                if posting := self.blocks.get((term, int(block))):
                    scores[posting[0]] += weight * posting[1]
            at = np.flatnonzero((scores > 0) & (scores >= least - 1e-9))
            at = at[at + block * BLOCK != skip]
            places, found = np.concatenate([places, at + block * BLOCK]), np.concatenate([found, scores[at]])
            if len(found) >= self.neighbours:
                least = np.partition(found, -self.neighbours)[-self.neighbours]
                near = found >= least - 1e-9
                places, found = places[near], found[near]
        order = np.lexsort((places, -found.round(9)))
        return places[order], found[order]

    def vote(self, places: np.ndarray, similarities: np.ndarray) -> float:
        """Toxic share of the neighbours, each weighted by its squared similarity."""
        weights = similarities**2
        return float((weights @ self.labels[places] + 0.5 * self.score_without) / (weights.sum() + 0.5))

    def score(self, text: str) -> tuple[float, list[dict]]:
        """Probability that ``text`` is toxic, and the three nearest examples."""
        vector = self.vector(text)
        if not vector:
            return self.score_without, []
        places, similarities = self.search(vector)
        evidence = [{"doc_id": self.ids[p], "toxic": int(self.labels[p]), "similarity": float(s)} for p, s in zip(places[:3], similarities)]
        return float(np.interp(self.vote(places, similarities), *self.steps)), evidence


def _rising_means(votes: np.ndarray, labels: np.ndarray) -> tuple[list[float], list[float]]:
    """Isotonic regression: votes and the toxic shares they stand for, neither ever falling."""
    if not len(votes):
        return [0.0, 1.0], [0.0, 1.0]
    groups: list[list[float]] = []  # sum of votes, sum of labels, size
    for i in np.argsort(votes, kind="stable"):
        groups.append([votes[i], labels[i], 1])
        while len(groups) > 1 and groups[-2][1] * groups[-1][2] >= groups[-1][1] * groups[-2][2]:
            last = groups.pop()
            groups[-1] = [a + b for a, b in zip(groups[-1], last)]
    return [v / n for v, _, n in groups], [(t + 0.5 * v / n) / (n + 0.5) for v, t, n in groups]


def _score_batches(batches: Iterator[pa.RecordBatch], index: ExampleIndex) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))
    for batch in in_small_batches(batches):
        scored = [index.score(t.as_py()) for t in batch.column("text")]
        yield pa.record_batch(
            [batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], kind)],
            names=["doc_id", "score", "evidence"],
        )


def _clean_batches(batches: Iterator[pa.RecordBatch], index: ExampleIndex, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        yield batch.filter(pa.array([index.score(t.as_py() or "")[0] < threshold for t in batch.column("text")], pa.bool_()))


def keep_clean(documents: DataFrame, labels: DataFrame, sample_rows: int = 8000, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents`` that score below ``threshold``, with their columns as they are; see :func:`score_toxicity`."""
    index = ExampleIndex(labelled_sample(documents, labels, "toxic", sample_rows))
    return documents.mapInArrow(partial(_clean_batches, index=index, threshold=threshold), documents.schema)


def held_out(doc_id: Column) -> Column:
    """The third of the labels that is kept for measuring, never learnt from."""
    return id_remainder(doc_id, 3) == 1


def score_toxicity(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 8000, threshold: float = 0.7
) -> DataFrame:
    """doc_id, ``score``, ``predicted`` and ``evidence`` for every row of ``documents``.

    ``score`` is the probability of ``toxic`` = 1 and ``predicted`` is 1 from ``threshold`` on;
    ``evidence`` lists the nearest labelled examples. At most ``sample_rows`` labelled texts are
    indexed. An empty or null text scores
    like any without an indexed term. Without labels every score is 0.5. Repeated rows each get their row.
    """
    index = ExampleIndex(labelled_sample(documents, labels, "toxic", sample_rows))
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    scored = rows.mapInArrow(
        partial(_score_batches, index=index),
        "doc_id long, score double, evidence array<struct<doc_id:long,toxic:int,similarity:double>>",
    )
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the stored ``documents``, learnt from two thirds of the ``labels``; the rest is held out."""
    measured = held_out(F.col("doc_id"))
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").where(~measured))
    return scored.select("doc_id", measured.alias("held_out"), "score", "predicted", "evidence")
