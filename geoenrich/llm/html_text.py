"""Main text of web pages: the run of a page's words and tags with the highest score.

Words score positive and tags negative. How much a word weighs depends on the element it stands in,
and a tag on its name; both weights are log-odds of lying inside the main text, learnt from pages
that mark it themselves with one ``article`` or ``main`` element. One pass over a page then finds
the best contiguous region. Elements that never hold main text, wherever they stand (scripts,
menus, forms), neither score nor appear in the result.

Names such as "ad" or "comments" say less, as wrappers of the main text have them too ("no-comments",
"with-sidebar"). What stands in an element of such a name scores lower, and is left out of the
result only if the region gets most of its score elsewhere.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import read_table

# Comments, drawings that end in their own tag, elements of raw text with all they hold, declarations, and tags. What never ends runs to the end of the page.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b(?:[^<>\"']|\"[^\"]*\"|'[^']*')*/>"
    r"|<(script|style|title|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']|\"[^\"<]*\"|'[^'<]*'|[\"'])*)>",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)

# Elements that stand inside a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
# Elements that aren't main text, and words in a class, id or role that hint at it.
ASIDE_ELEMENTS = frozenset("aside button dialog footer form menu nav select".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disclaimer footer "
    "login menu modal nav navbar navigation newsletter notice pagination popup promo related reply replies respond share "
    "sharing sidebar signup social sponsored subscribe toolbar widget".split()
)
MAIN_ELEMENTS = ("article", "main")
# What a word or tag counts for each enclosing element whose name speaks against main text.
ASIDE_FACTOR = 0.2

# "word", enclosing element, text; or "tag", name with "/" if it ends, "". Last, how many enclosing elements have an aside's name.
Token = tuple[str, str, str, int]


def _has_aside_name(name: str, attributes: str, in_main: bool) -> bool:
    if name in MAIN_ELEMENTS or name in ("html", "body") or not attributes:
        return False
    words = {w for m in _NAMED.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return bool(words & ASIDE_NAMES) or ("header" in words and not in_main)


def tokens_of(page: str) -> list[Token]:
    """Texts and tags of a page in order; an element that is no main text leaves one ``hr`` in its place.

    No element is left out that holds an ``article`` or ``main``, nor a form around most of the page's
    words. The name of an element around the largest of these doesn't count, nor, on a page without
    any of some length, that of an element around most words.
    """
    found: list[tuple[str, str, str]] = []  # text, tag, attributes
    at = 0
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            found.append((page[at : m.start()], "", ""))
        if m[3]:
            found.append(("", m[2] + m[3].lower(), m[4]))
        at = m.end()
    if at < len(page):
        found.append((page[at:], "", ""))

    ends, open_tags = {}, {}
    for i, (_, tag, _) in enumerate(found):
        if tag[:1] == "/":
            if open_tags.get(tag[1:]):
                ends[open_tags[tag[1:]].pop()] = i
        elif tag:
            open_tags.setdefault(tag, []).append(i)

    mains = [i for i, (_, tag, _) in enumerate(found) if tag in MAIN_ELEMENTS]
    n_words: list[int] = []  # before each place; counted only where needed
    core: list[int] = []  # the article or main with most words, if it has a tenth of the page's

    def words_in(first: int, last: int) -> int:
        return n_words[last] - n_words[first]

    def is_wrapper(first: int, last: int) -> bool:
        """Whether an element holds the core of the page, or most words of a page without one."""
        if not n_words:
            n_words.extend(accumulate((len(text.split()) for text, *_ in found), initial=0))
            largest = max((i for i in mains if i in ends), key=lambda i: words_in(i, ends[i]), default=None)
            if largest is not None and 10 * words_in(largest, ends[largest]) >= n_words[-1]:
                core.append(largest)
        return first < core[0] < last if core else 2 * words_in(first, last) > n_words[-1]

    tokens: list[Token] = []
    i, block, main_until, depth = 0, "", -1, 0
    closing = Counter()  # elements with an aside's name, by the place of their end
    while i < len(found):
        text, tag, attributes = found[i]
        if text:
            if not text.isspace():
                tokens.append(("word", block, text, depth))
            elif tokens and tokens[-1][0] == "word":
                tokens.append(("tag", "br", "", depth))
            i += 1
            continue
        if i in ends:
            end, in_main = ends[i], i < main_until
            next_main = bisect_right(mains, i)
            holds_main = next_main < len(mains) and mains[next_main] < end
            is_aside = tag in ASIDE_ELEMENTS or (tag == "header" and not in_main)
            if is_aside and not holds_main and not (tag == "form" and is_wrapper(i, end)):
                tokens.append(("tag", "hr", "", depth))
                depth -= sum(closing.pop(at, 0) for at in range(i, end + 1)) if closing else 0
                i = end + 1
                continue
            if is_aside or _has_aside_name(tag, attributes, in_main):
                if not is_wrapper(i, end):
                    tokens.append(("tag", "hr", "", depth))
                    depth += 1
                    closing[end] += 1
        if tag in MAIN_ELEMENTS:
            main_until = max(main_until, ends.get(i, -1))
        if tag.lstrip("/") not in INLINE:
            block = tag if tag[0] != "/" else ""
        tokens.append(("tag", tag, "", depth))
        depth -= closing.pop(i, 0)
        i += 1
    return tokens


def learn_weights(pages: Iterable[str]) -> dict[tuple[str, str], float]:
    """Weight of a word by its element and of a tag by its name, from pages with exactly one marked main text."""
    inside, outside = Counter(), Counter()
    for page in pages:
        tokens = [t for t in tokens_of(page) if not t[3]]
        for name in MAIN_ELEMENTS:
            begin = [i for i, t in enumerate(tokens) if t[1] == name and t[0] == "tag"]
            end = [i for i, t in enumerate(tokens) if t[1] == "/" + name]
            if len(begin) == len(end) == 1:
                for i, (kind, of, text, _) in enumerate(tokens):
                    (inside if begin[0] < i < end[0] else outside)[kind, of] += len(text.split()) if kind == "word" else 1
                break
    weights = {}
    for key in (inside.keys() | outside.keys()) - {("tag", "hr")}:
        odds = float(np.log((inside[key] + 1) / (outside[key] + 1)))
        weights[key] = min(max(odds, 0.05), 3.0) if key[0] == "word" else min(odds, -0.05)
    return weights


def main_text(page: str, weights: dict[tuple[str, str], float]) -> str:
    """Text of the best-scoring region: one line per block, white space within a block turned into single spaces."""
    tokens = tokens_of(page)
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, (kind, of, text, depth) in enumerate(tokens):
        if kind == "word":
            total += weights.get((kind, of), 1.0) * len(text.split()) * ASIDE_FACTOR**depth
            if total > best:
                best, best_range = total, (start, i + 1)
        else:
            total += weights.get((kind, of), -0.05 if of.lstrip("/") in INLINE or of == "hr" else -0.5) * ASIDE_FACTOR**depth
            if total <= 0:
                total, start = 0.0, i + 1
    region = tokens[slice(*best_range)]
    scores = Counter()
    for kind, of, text, depth in region:
        if kind == "word":
            scores[depth] += weights.get((kind, of), 1.0) * len(text.split()) * ASIDE_FACTOR**depth
    deepest = max(scores, key=scores.get, default=0)
    blocks, block = [], []
    for kind, of, text, depth in [*region, ("tag", "p", "", 0)]:
        if depth > deepest:
            continue
        if kind == "word":
            block.append(text)
        elif of == "br":
            block.append(" ")
        elif of.lstrip("/") not in INLINE:
            if line := " ".join(html.unescape("".join(block)).split()):
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def _text_batches(batches: Iterator[pa.RecordBatch], weights: dict[tuple[str, str], float]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(t.as_py() or "", weights) for t in batch.column("html")]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
        yield pa.record_batch(columns, names=["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame, sample_pages: int = 2000) -> DataFrame:
    """page_id, url, ``text`` and ``n_chars`` (code points) for every row of ``pages``.

    The weights are learnt from at most ``sample_pages`` pages that mark their main text, taken in
    the order of a hash of their id. Pages without text, or null, give an empty text. Repeated rows
    each get their row; other columns are ignored.
    """
    marked = F.lower("html").rlike("<(" + "|".join(MAIN_ELEMENTS) + r")[\s>]")
    chosen = pages.where(marked).select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(sample_pages)
    sample = (
        pages.where(marked).join(F.broadcast(chosen.distinct()), "page_id", "left_semi")
        .groupBy("page_id").agg(F.min("html").alias("html")).collect()
    )
    weights = learn_weights(sorted(r["html"] for r in sample))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(partial(_text_batches, weights=weights), "page_id long, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the stored ``pages``."""
    return extract_main_text(read_table(spark, folder, "pages"))
