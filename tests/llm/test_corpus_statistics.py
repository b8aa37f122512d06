"""Phrases, whitened embeddings and languages against brute force and odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import collections
import re

import numpy as np
import pyarrow as pa
import pytest

from geoenrich.llm import collocations, language, whitening

TEXTS = "doc_id long, text string, lang string, phrase string, n long"
ENGLISH = "the old house stood by the river and nobody in the village knew who had built it or when"
GERMAN = "das alte haus stand am fluss und niemand im dorf wusste wer es gebaut hatte oder wann"
GREEK = "το παλιό σπίτι βρισκόταν δίπλα στο ποτάμι και κανείς δεν ήξερε ποιος το έχτισε"


def brute_collocations(rows, max_words, min_count, top):
    found = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        counts = found["und" if lang is None else lang]
        lowered = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts.update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        total = sum(n for p, n in counts.items() if len(p) == 1)
        phrases = {p: n for p, n in counts.items() if len(p) > 1 and n >= min_count}
        inner = {
            p[i:j] for p, n in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * n >= 50 * phrases[p[i:j]]
        }
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, total, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_words, budget", [(2, 40), (3, 40), (3, 2_000_000), (4, 300)])
def test_collocations_match_brute_force(spark, max_words, budget):
    rng = np.random.default_rng(5)
    words = np.array(["the", "The", "of", "new", "york", "city", "é", "x y", "a.", "b,c", "\t", "rare\n"])
    texts = [("en" if i % 3 else None, " ".join(rng.choice(words, 40, p=[0.3, *[0.7 / 11] * 11]))) for i in range(60)]
    texts += [("fr", None), ("fr", ""), ("fr", " \n"), ("de", "new york " * 5000), ("de", "one")]
    rows = spark.createDataFrame([(i, t, lang, "clash", 1) for i, (lang, t) in enumerate(texts)], TEXTS)
    got = collocations.collocations(rows, max_words, min_count=4, top=30, group_budget=budget)
    expected = brute_collocations(texts, max_words, 4, 30)
    assert sorted(tuple(r) for r in got.collect()) == expected and expected


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], TEXTS)).count() == 0


def test_prefix_groups_keep_their_budget():
    occurrences = np.array([5, 1000, 49, 3, 50, 51])
    groups = collocations.PrefixGroups.within(np.arange(6) * 7, occurrences, 100)
    load = collections.Counter()
    for place, n in zip(np.arange(6) * 7, occurrences):
        for part in range(groups.many[place]):
            load[groups.first[place] + part] += n / groups.many[place]
    assert max(load.values()) <= 100 and groups.first[1] == -1


def whitened_by_numpy(vectors):
    x = np.floor(np.array(vectors) * 64) + 1_000_000
    fit = np.unique(x, axis=0)
    centre = fit.mean(0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    return (x - centre) @ axes[:, ::-1] / np.sqrt(variances[::-1]), variances[::-1] / variances.sum(), fit


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(1)
    good = (rng.normal(size=(200, 4)) @ rng.normal(size=(4, 4))).astype(np.float32).tolist()
    good += [good[0]] * 100  # copies don't bend the axes
    odd = [None, [], [1.0, None, 2.0, 3.0], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(good + odd)], "vec_id long, embedding array<float>, component string")
    got = whitening.whiten(rows).toPandas().sort_values(["vec_id", "component"])
    expected, explained, fit = whitened_by_numpy(good)
    own = got.whitened.to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(own * np.sign((own * expected).sum(0)), expected, atol=1e-9)
    np.testing.assert_allclose(got.explained[:4], explained, rtol=1e-9)
    assert got.n.unique().tolist() == [200] and got.identity_error.max() < 1e-9
    x = (np.floor(np.array(good[7]) * 64) + 1_000_000).astype(int)
    assert int(got[got.vec_id == 7].deviation.iloc[0]) == sum((200 * int(a) - int(s)) ** 2 for a, s in zip(x, fit.sum(0)))


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    huge = [(i, [float(x), 3e38 * (-1) ** i]) for i, x in enumerate([1, 2, 4, 9])]
    assert whitening.whiten(spark.createDataFrame(huge, schema)).where("whitened is null or isnan(whitened)").count() == 0


def test_sums_of_squares_are_exact():
    rng = np.random.default_rng(2)
    for bits in (20, 40, 51, 60):
        values = rng.integers(-(1 << bits), 1 << bits, (700, 3))
        assert whitening.sums_of_squares(values) == [sum(v * v for v in c) for c in values.T.tolist()]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(i, " ".join(t.split()[i % 5 :]), lang) for i in range(20) for lang, t in (("en", ENGLISH), ("de", GERMAN), ("el", GREEK))]
    return spark.createDataFrame([*rows, (99, None, "en"), (98, "no language", None)], "doc_id long, text string, lang string")


def test_languages_and_their_spans(spark, examples):
    quoted = f"{ENGLISH} {GERMAN}. {ENGLISH}"
    texts = [ENGLISH, GERMAN, GREEK.upper(), quoted, None, "", " 12 !?", "中文", f"{ENGLISH} haus {ENGLISH}", f"{GERMAN}\n" * 3000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in language.identify_languages(rows, examples).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 6, 8, 9)] == ["en", "de", "el", "en", "und", "und", "und", "en", "de"]
    assert got[7].lang_pred in ("en", "de", "el") and all(0 <= r.score <= 1 for r in got.values())
    parts = [quoted[s.start : s.start + s.length] for s in got[3].spans]
    assert [s.lang for s in got[3].spans] == ["en", "de", "en"] and parts == [ENGLISH, GERMAN, ENGLISH]
    assert [s.lang for s in got[8].spans] == ["en"]  # a single foreign word is no span
    assert got[0].score > 0.99 and got[3].score < 0.8 and got[4].spans == []


def test_languages_without_examples_or_rows(spark, examples):
    assert language.identify_languages(examples, examples.limit(0)).select("lang_pred").distinct().collect() == [("und",)]
    assert language.identify_languages(examples.limit(0), examples).count() == 0


def test_best_course_matches_plain_search():
    rng = np.random.default_rng(3)
    for penalty in (1.0, 4.0, 8.0):
        text, scores = np.sort(rng.integers(0, 60, 1500)), -rng.exponential(1.5, (1500, 4))
        labels = language.best_course(scores, text, penalty)
        for own in (text == k for k in np.unique(text)):
            total = scores[own][0]
            for row in scores[own][1:]:
                total = np.maximum(total, total.max() - penalty) + row
            course = labels[own]
            value = scores[own][np.arange(own.sum()), course].sum() - penalty * np.count_nonzero(np.diff(course))
            assert value == pytest.approx(total.max())


def test_words_are_letters_of_one_script():
    words = language.Words(["Ab1é, café мирpeace", "", "x"], language._letter_tables())
    assert words.text.tolist() == [0, 0, 0, 0, 0, 2] and words.start.tolist() == [0, 3, 6, 12, 15, 0]
    assert words.length.tolist() == [2, 1, 5, 3, 5, 1]


def test_small_batches_keep_every_row():
    from geoenrich.llm.common import in_small_batches

    batch = pa.record_batch([pa.array(["a" * n for n in (3, 50, 0, 4, 4, 9)] + [None])], names=["text"])
    parts = list(in_small_batches(iter([batch]), rows=5, text="text", size=8))
    assert [x for p in parts for x in p.column(0).to_pylist()] == batch.column(0).to_pylist()
    assert [p.num_rows for p in parts] == [1, 1, 3, 1, 1]
