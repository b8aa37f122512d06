"""Decontamination, packing and the corpus pipeline against exhaustive versions. All texts here are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from functools import cache

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from geoenrich.llm import decontaminate, packing, simhash


def _runs(words):
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def _best_window(text, item):
    runs, wanted, best = _runs(text.split()), _runs(item.split()), 0.0
    for start in range(1 - len(wanted), len(runs)):
        window = runs[max(start, 0) : start + len(wanted)]
        shared = sum((Counter(window) & Counter(wanted)).values())
        best = max(best, shared / (len(window) + len(wanted) - shared))
    return best


def test_leaks_match_an_exhaustive_search(spark):
    rng = np.random.default_rng(8)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [" ".join(rng.choice(vocabulary, n)) for n in (20, 35, 35, 60, 90)] + ["w1 w2 w3 w4 w5 " * 6]
    texts = []
    for i in range(120):
        words = list(rng.choice(vocabulary, rng.integers(5, 150)))
        if i % 3:
            item = items[i % len(items)].split()
            for at in rng.integers(0, len(item), i % 4):  # changed words
                item[at] = "changed"
            place = rng.integers(0, len(words))
            words[place:place] = item[: len(item) - i % 5]
        texts.append(" ".join(words))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.leaked_items(documents, benchmark).collect()}
    best = {(d, i): _best_window(t, item) for d, t in enumerate(texts) for i, item in enumerate(items)}
    expected = {k: s for k, s in best.items() if s >= 0.8}
    assert set(got) <= set(expected) and len(got) >= 0.9 * len(expected) > 10
    assert all(abs(s - expected[k]) < 1e-9 for k, s in got.items())


def _fewest(lengths: tuple[int, ...], capacity: int) -> int:
    """The true optimum: each piece goes into every open sequence that has room, or a new one."""

    @cache
    def rest(at: int, rooms: tuple[int, ...]) -> int:
        if at == len(lengths):
            return len(rooms)
        tries = [rest(at + 1, (*rooms, capacity - lengths[at]))]
        for i in {rooms.index(r) for r in set(rooms) if r >= lengths[at]}:
            tries.append(rest(at + 1, tuple(sorted((*rooms[:i], *rooms[i + 1 :], rooms[i] - lengths[at])))))
        return min(tries)

    return rest(0, ())


def test_plans_are_close_to_the_true_optimum():
    rng, over = np.random.default_rng(9), 0
    for _ in range(150):
        lengths = tuple(sorted(rng.integers(1, 21, rng.integers(1, 10)).tolist(), reverse=True))
        extra = packing.PackingPlan(Counter(lengths), 20).sequences - _fewest(lengths, 20)
        assert 0 <= extra <= 1
        over += extra
    assert over <= 3


def test_cached_words_encode_like_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = packing.WordIds(path, most=20)
    texts = [
        "Don't stop; it's 1999's ÉTÉ, naïve café x²y ½ 'street' we'LL", "<|endoftext|> a<|startoftext|>b <|x|>", "İstanbul ΑΣ ΣΑΣ ß ẞ ŉ", "a b\rc\x1cd e\x85f",
        "中文 text日本 한국어 🙂🙂 a🙂b", "___ -- __init__ a_b 10.5% ­ soft­hyphen", "  \n\t ", "z" * 500, " ".join(f"word{i}, w{i}." for i in range(60)) * 2,
    ]
    for text in texts * 2:
        expected = np.array([*words.tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4").tobytes()
        assert packing.token_ids(text, words) == expected, text


def test_pipeline_stages_take_effect(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder).cache()
        assert left.columns == columns and 0 < left.count() <= docs.count() and left.exceptAll(docs).count() == 0
        docs = kept[name] = left
    good = labels.where("quality = 1 and toxic = 0").select("doc_id")
    before = kept["toxicity"].join(good, "doc_id").count()
    assert kept["quality classifier"].join(good, "doc_id").count() >= 0.95 * before
    groups = simhash.near_copies(kept["near copies"])
    assert groups.count() == groups.select("component_id").distinct().count()
    assert decontaminate.leaked_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("used <> end or used > 4096").count() == 0
