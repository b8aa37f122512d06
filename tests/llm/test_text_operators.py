"""Text operators against brute force, exact round trips and odd rows. All texts here are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import io
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from geoenrich.llm import (
    chat_format, common, components, decontaminate, html_text, packing, quality_model, quality_rules, simhash, toxicity, url_filter, warc,
)
from geoenrich.llm.components import connected_components
from geoenrich.session import materialize

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"
SENTENCE = "the quick brown fox jumps over the lazy dog and runs far away from the old stone house by the river "


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "a b c"), (5, "a b c"), (None, "no id here at all"), (7, SENTENCE * 400)]
    rows += [(10 + i, f"{SENTENCE * 3} ending {i}") for i in range(3)] + [(20, "Ünïcode 中文 text\nwith\nlines\nwith\n")]
    return spark.createDataFrame([(i, t, None, None, None, "clash") for i, t in rows], DOCUMENTS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(4, 0, 0), (5, 0, 1), (10, 1, 0), (11, 1, 0), (20, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_conversations_read_back_as_they_were(spark):
    turns = [
        (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "a<|end|>\\<\\|<\\\\|next|> <"), (1, 2, "assistant", "[\\INST] <\\/s>"),
        (2, None, None, None), (2, 0, "assistant", ""), (None, 3, "assistant", "<|start|>user<|message|>"),
    ]
    got = {r.conv_id: r for r in chat_format.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    for key in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == key]
        trained = "".join(t for r, t in own if r == "assistant")
        assert got[key].n_turns == len(own)
        assert got[key].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[key].loss_chars, got[key].loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_same_role_turns_share_a_block(spark):
    turns = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate("ab")], "conv_id long, turn long, role string, text string")
    assert chat_format.format_conversations(turns).first().formatted == "<|start|>user<|message|>a<|next|>b<|end|>"


def test_url_rules_and_model(spark):
    urls = ["https://A.example.org/es/1", "x://example.org/en/12", "x://q.org/z", "x://notorg/", "x://b.com/fr/?a://c", None, "no scheme", "x://h.com/de/#f"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(rows).collect()}
    assert [got[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "org/", None, "com/fr/", None, None, "com/de/"]
    assert (got[0].host, got[0].path, got[5].host, got[5].path, got[6].host) == ("a.example.org", "/es/1", "", "", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert url_filter.filter_urls(rows.limit(0)).count() == 0


def test_character_model_gives_probabilities(spark):
    counts = spark.createDataFrame([(5, 3, 1), (6, 2, 0)], "trigram long, accepted long, rejected long")
    gains = {r.trigram: r.gain for r in url_filter.character_model(spark, counts).collect()}
    assert len(gains) == url_filter.SYMBOLS**3 and gains[url_filter.SYMBOLS + 5] == 0
    even = 1 / url_filter.SYMBOLS
    accepted = (2 + 2 * (2 + 2 * even) / (5 + 2)) / (5 + 2)  # seen twice of five, among two endings
    rejected = (0 + 1 * (0 + 1 * even) / (1 + 1)) / (1 + 1)
    assert gains[6] == pytest.approx(np.log(accepted / rejected))


def test_quality_counts_match_brute_force(spark, odd_documents):
    got = collections.Counter(tuple(r)[:7] for r in quality_rules.judge_quality(odd_documents).collect())
    expected = collections.Counter()
    for row in odd_documents.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        expected[row.doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed] += 1
    assert got == expected


def test_word_lists_are_further_from_a_language_than_its_texts(spark):
    rng = np.random.default_rng(5)

    def text(n_words: int, common: float) -> str:
        rare = ["".join(rng.choice(list("etaoinshrdlu"), 6)) for _ in range(n_words)]
        return " ".join(rng.choice(quality_rules.COMMON_WORDS["en"]) if rng.random() < common else w for w in rare)

    good = [(i, text(int(rng.integers(130, 250)), 0.35), "en") for i in range(60)]
    lists = [(100 + i, text(200, 0.16).replace(" ", " | "), "en") for i in range(6)]
    copies = [(200 + i, good[0][1], "en") for i in range(200)]
    judged = quality_rules.judge_quality(spark.createDataFrame(good + lists + copies, "doc_id long, text string, lang string"))
    assert {r.doc_id for r in judged.where(~judged.kept).collect()} == {i for i, *_ in lists}


def test_training_counts_every_repeat_of_a_feature():
    examples = quality_model._Examples(block=4)
    for counts in ([3, 65535], [1, 70000], [2, 2]):
        examples.add(np.array([5, 9]), np.array(counts), 1)
    assert [(ids.tolist(), counts.tolist()) for ids, counts, _ in examples.found] == [([5, 9], [3, 65535]), ([5, 9], [1, 70000]), ([5, 9], [2, 2])]


def test_training_keeps_a_feature_in_three_bytes():
    examples = quality_model._Examples()
    ids, counts = np.array([5, 70_000, 70_001, 200_000]), np.array([3, 255, 256, 70_000])
    examples.add(ids, counts, 0)
    kept = examples.found[0]
    assert kept.low.nbytes + kept.few.nbytes == 3 * len(ids)
    got_ids, got_counts, label = kept
    assert (got_ids.tolist(), got_counts.tolist(), label) == (ids.tolist(), counts.tolist(), 0)


def test_workers_drop_what_other_tasks_kept(monkeypatch):
    running = [1]
    monkeypatch.setattr(common, "_task", lambda: running[0])
    batches = [pa.record_batch([pa.array([1, 2])], names=["n"])]
    first = common.kept_by_worker("words", dict)
    list(common.in_small_batches(batches))
    running[0] = 2
    assert common.kept_by_worker("words", dict) is first
    list(common.in_small_batches(batches))
    assert common.kept_by_worker("words", dict) is first
    running[0] = 3
    list(common.in_small_batches(batches))
    assert common.kept_by_worker("words", dict) is not first


def test_near_copies_match_brute_force(spark):
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(60):
        own = list(random.choice(words, 120))
        for copy in range(3):
            rows.append((i * 3 + copy, " ".join(own[:copy] + ["Changed"] + own[copy:])))
    rows += [(900, None), (901, "  "), (902, "only three words"), (902, "only three words")]
    got = simhash.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()

    def fingerprint(text):
        parts = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i : i + 4]), 42) for i in range(max(1, len(parts) - 3))] if parts else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    assert len(got) == len(rows)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{prints[i]:016x}", root[i]) for i in prints}


def test_crowded_anchor_gives_the_same_groups():
    prints = np.unique(np.random.default_rng(2).integers(0, 1 << 12, 300).astype(np.uint64) * np.uint64(0x11))
    roots = simhash._grouped(prints, 2)
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    index = simhash._spread_least(len(prints), *np.nonzero(close))
    assert (prints[index] == roots).all()


def test_anchors_dealt_into_parts_give_the_same_groups(spark):
    """Fingerprints that crowd around a few anchors, as those of one large family of near copies do."""
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 3, np.int64)
    flips = np.bitwise_or.reduce(np.int64(1) << random.integers(0, 63, (400, 3)), axis=1)
    prints = spark.createDataFrame([(int(x),) for x in np.unique(centres[np.arange(400) % 3] ^ flips)], "fingerprint long").cache()
    groups = [
        {(r.node, r.root) for r in connected_components(simhash.fingerprint_links(prints, 4, crowd)).collect()} for crowd in (10, 1 << 14)
    ]
    assert groups[0] == groups[1] and len(groups[0]) > 100


def test_one_of_each_group_stays(spark, odd_documents):
    kept = simhash.keep_one_of_each_group(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {1, 4, 5, 7, None} <= set(ids) and ids.count(5) == 1 and not {2, 3} & set(ids)


def test_leaks_are_found_and_clean_texts_kept(spark, odd_documents):
    item = " ".join(f"word{i} of item" for i in range(15))
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    docs = odd_documents.union(spark.createDataFrame([
        (50, f"before it {item} and after", "", "", 1, ""), (51, f"Before: {item.upper()}!", "", "", 1, ""), (52, " ".join(item.split()[:20]), "", "", 1, ""),
    ], DOCUMENTS))
    assert {(r.doc_id, r.item_id, r.similarity, r.word) for r in decontaminate.leaked_items(docs, items).collect()} == {(50, 1, 1.0, 2), (51, 1, 1.0, 1)}
    kept = decontaminate.remove_leaked(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontaminate.remove_leaked(docs, items.limit(0)).count() == docs.count()


def test_plans_fill_sequences_without_gaps():
    for seed in range(60):
        random = np.random.default_rng(seed)
        capacity = int(random.integers(5, 80))
        counts = collections.Counter(random.integers(1, capacity + 1, int(random.integers(1, 400))).tolist())
        plan = packing.PackingPlan(counts, capacity)
        placed, sequences = collections.Counter(), collections.defaultdict(list)
        for length, rank, n, first, each, offset in plan.runs:
            assert rank == placed[length]
            placed[length] += n
            for i in range(n):
                sequences[first + i // each].append((offset + i % each * length, length))
        assert placed == counts and len(sequences) == plan.sequences
        for pieces in sequences.values():
            end = 0
            for offset, length in sorted(pieces):
                assert offset == end
                end += length
            assert end <= capacity


def test_pieces_hold_the_ids_of_the_tokenizer(spark, odd_documents):
    tokenizer = Tokenizer.from_file(_tokenizer())
    expected = collections.Counter()
    for row in odd_documents.collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.update((row.doc_id, at // 512, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes())) for at in range(0, len(ids), 512))
    got = packing.pack_documents(odd_documents, _tokenizer(), 512).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == expected
    assert packing.pack_documents(odd_documents.limit(0), _tokenizer()).count() == 0


@pytest.mark.parametrize("score,keep,label", [(toxicity.score_toxicity, toxicity.keep_clean, "toxic"), (quality_model.score_quality, quality_model.keep_good, "quality")])
def test_scores_of_odd_rows(spark, odd_documents, labels, score, keep, label):
    rows = score(odd_documents, labels).collect()
    assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
    assert keep(odd_documents, labels).columns == odd_documents.columns
    assert {r.score for r in score(odd_documents, labels.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("module,score,label,most_wrong", [(toxicity, toxicity.score_document_toxicity, "toxic", 0.05), (quality_model, quality_model.score_document_quality, "quality", 0.08)])
def test_held_out_accuracy(spark, data_root, module, score, label, most_wrong):
    known = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", label)
    held = score(spark, f"{data_root}/sf0.1").where("held_out").join(known, "doc_id").select("predicted", label).collect()
    assert len(held) > 500 and sum(r[0] != r[1] for r in held) <= most_wrong * len(held)


def test_few_toxic_examples_still_tell_texts_apart():
    examples = [(i, f"{SENTENCE} number {i}", 0) for i in range(60)] + [(100 + i, f"you utter blockhead {i}", 1) for i in range(3)]
    index = toxicity.ExampleIndex(examples)
    assert index.score("what an utter blockhead")[0] > 0.7 > 0.3 > index.score("the old stone house by the river")[0]


def test_repeated_ids_take_one_place_in_the_sample(spark):
    rows = spark.createDataFrame([(1, f"text {i}") for i in range(9)] + [(2, None)], "doc_id long, text string")
    named = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    assert common.labelled_sample(rows, named, "toxic", 2) == [(1, "text 0", 0), (2, "", 1)]


def test_search_finds_the_nearest_examples():
    random = np.random.default_rng(3)
    bad, plain = [f"bad{i}" for i in range(12)], [f"plain{i}" for i in range(40)]
    examples = [(i, " ".join([*random.choice(plain, 20), *(random.choice(bad, random.integers(1, 6)) if i % 3 == 0 else [])]), int(i % 3 == 0)) for i in range(900)]
    index = toxicity.ExampleIndex(examples)
    texts = {i: t for i, t, _ in examples}
    for _, text, _ in examples[:60:3]:
        vector = index.vector(text)
        all_scores = np.array([sum(w * index.vector(texts[i]).get(t, 0) for t, w in vector.items()) for i in index.ids])
        places, found = index.search(vector)
        least = np.sort(all_scores)[-index.neighbours]
        assert set(places) == set(np.flatnonzero((all_scores >= least - 1e-9) & (all_scores > 0)))
        assert np.allclose(found, all_scores[places])


def test_main_text_of_pages(spark, data_root):
    learnt = html_text.learn_weights([r.html for r in spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").collect()])
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><header><h1>Site</h1></header><nav><a>menu</a></nav>"
        "<article><h1>Big &amp;\n title</h1><p>First  <i>par</i>agraph with words<br>here<p>second one with more words</p><form>your name</form>"
        "<div class='user comments'><p>a reader says many things about all this</p></div></article><aside>more</aside><footer>&copy;</footer></body></html>"
    )
    assert html_text.main_text(page, learnt) == "Big & title\nFirst paragraph with words here\nsecond one with more words"
    rows = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<div class='ad'>cut off"), (None, "u", "<!-- x")], "page_id long, url string, html string")
    assert {(r.page_id, r.text, r.n_chars) for r in html_text.extract_main_text(rows).collect()} == {(1, "", 0), (2, "", 0), (3, "cut off", 7), (None, "", 0)}


@pytest.mark.parametrize("name", ["content with-sidebar", "site has-sidebar", "post no-comments", "elementor-widget-theme-post-content"])
@pytest.mark.parametrize("element", ["article", "section"])
def test_wrappers_of_the_main_text_stay(name, element):
    text = "<p>first part of the story with some words</p><div class='ad'>buy this</div><p>second part of the story</p>" + "<p>and so it goes on</p>" * 9
    comments = "<div id='comments'><article><p>a reader was here</p></article></div>"
    for page in (f"<div class='{name}'><{element}>{text}</{element}></div>", f"<main><div class='{name}'>{text}</div></main>"):
        for rest in ("", comments, "<div>" + "<a>other</a>" * 3 + "</div>"):
            got = html_text.main_text(f"<body><nav>menu</nav>{page}{rest}<footer>end</footer></body>", {}).split("\n")
            assert {"first part of the story with some words", "second part of the story"} <= set(got)
            assert "a reader was here" not in got and "menu" not in got


def test_text_behind_an_icon_stays():
    for icon in ("<svg class='i'/>", '<svg viewBox="0 0 1 1" data-to="a>b" />', "<svg><title>no</title><path d='M0'/></svg>"):
        assert html_text.main_text(f"<article><p>before {icon}and behind</p><p>more text</p></article>", {}) == "before and behind\nmore text"


def test_archives_round_trip(spark, tmp_path):
    rows = spark.createDataFrame([(3, "u\r\nv", "same"), (1, None, "same"), (2, "u", None), (5, "u", ""), (None, "u", "same"), (7, "u", "é")], "page_id long, url string, html string")
    target = f"file://{tmp_path}/archives"
    read = warc.read_archives(warc.archive_pages(rows, target), target).collect()
    got = {(r.record_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.gap) for r in read}
    one = lambda i, kind, to, text: (f"urn:page:{i}", kind, to, len(text.encode()), warc.payload_digest(text.encode()), None)
    assert got == {
        one(1, "response", None, "same"), one(3, "revisit", "urn:page:1", "same"), one("", "revisit", "urn:page:1", "same"),
        one(2, "response", None, ""), one(5, "revisit", "urn:page:2", ""), one(7, "response", None, "é"),
    }


def test_plain_records_may_have_long_headers():
    record = zlib.decompress(warc.write_record("urn:a", "http://a.org/" + "x" * 3_000_000, "2024-01-01T00:00:00Z", b"page", warc.payload_digest(b"page"), None), 31)
    cut = record[:100_000] + b"\r\n"  # damaged on purpose
    found = list(warc.read_archive(io.BytesIO(record + cut + record)))
    assert [r if isinstance(r, str) else r["payload"] for *_, r in found] == [b"page", "cut off", b"page"]


@pytest.mark.parametrize("plain", [False, True])
def test_damaged_archives_lose_only_the_damage(plain):
    records = [warc.write_record(f"r{i}", "u", "d", bytes([65 + i]) * 900 * i, warc.payload_digest(bytes([65 + i]) * 900 * i), None) for i in range(5)]
    records = [zlib.decompress(r, 31) for r in records] if plain else records
    starts = np.cumsum([0, *map(len, records)]).tolist()
    damaged = bytearray(b"".join(records))
    damaged[starts[3] - 20] ^= 0xFF  # deliberately corrupted
    found = list(warc.read_archive(io.BytesIO(bytes(damaged[:-5]))))
    assert [(a, b) for a, b, r in found if isinstance(r, str)] == [(starts[2], starts[3]), (starts[4], len(damaged) - 5)]
    assert [r["fields"]["warc-record-id"] for *_, r in found if isinstance(r, dict)] == ["<r0>", "<r1>", "<r3>"]


def test_archive_with_several_records_in_one_member():
    records = [warc.write_record(f"urn:page:{i}", "x://y", "2020-01-01T00:00:00Z", b"text %d" % i, warc.payload_digest(b"text %d" % i), None) for i in range(4)]
    plain = [zlib.decompress(r, 31) for r in records]
    broken = plain[2].replace(b"text 2", b"text !")  # made up: a damaged payload
    packed = io.BytesIO()
    for part in (plain[0] + plain[1] + broken + plain[3], plain[1]):
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        packed.write(packer.compress(part) + packer.flush())
    packed.seek(0)
    found = [r["payload"] if isinstance(r, dict) else "gap" for *_, r in warc.read_archive(packed)]
    assert found == [b"text 0", b"text 1", "gap", b"text 3", b"text 1"]


def test_damaged_length_does_not_load_the_rest():
    record = zlib.decompress(warc.write_record("urn:page:1", None, "2020-01-01T00:00:00Z", b"body", warc.payload_digest(b"body"), None), 31)
    length = re.search(rb"\r\nContent-Length: (\d+)\r\n", record)[1]
    for wrong in (b"9" * 15, str(30 * len(record)).encode()):
        damaged = record.replace(b"Content-Length: " + length, b"Content-Length: " + wrong, 1)
        filler = zlib.decompress(warc.write_record("urn:page:2", None, "2020-01-01T00:00:00Z", b"z" * 300_000, warc.payload_digest(b"z" * 300_000), None), 31)
        before, held = warc._Window.more, []
        try:
            warc._Window.more = lambda window: (before(window), held.append(len(window.data)))[0]
            found = [r for *_, r in warc.read_archive(io.BytesIO(damaged + filler * 20))]
        finally:
            warc._Window.more = before
        assert [isinstance(r, dict) for r in found] == [False, *[True] * 20] and max(held) < 3 * warc.CHUNK


def test_components_of_a_crowded_node(spark):
    from geoenrich.llm.components import connected_components

    star = [(5000, i) for i in range(10, 2000)] + [(i, i + 1) for i in range(3000, 3040)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(star, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in [*range(11, 2000), 5000]}, **{i: 3000 for i in range(3001, 3041)}}


def test_rounds_of_components_have_small_plans(spark, monkeypatch):
    plans = []

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(components, "materialize", noted)
    chain = spark.createDataFrame([(i, i + 1) for i in range(9)], "a long, b long")
    assert {(r.node, r.root) for r in components.connected_components(chain).collect()} == {(i, 0) for i in range(1, 10)}
    assert len(plans) > 1 and max(p.count("Exchange ") for p in plans) <= 10  # Spark's driver keeps every version of each plan
    plans.clear()
    pairs = spark.createDataFrame([(2 * i, 2 * i + 1) for i in range(9)], "a long, b long")
    assert components.connected_components(pairs).count() == 9 and len(plans) == 1
