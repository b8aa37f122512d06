"""Near copies by SimHash: 64-bit fingerprints that differ in few bits are linked, and links joined to groups.

Comparing every pair is out of the question, so fingerprints meet at anchors. A fingerprint is cut
into three blocks; if two differ in at most five bits, one block differs in at most one. The anchors
of a block are the words of a covering code: fifteen of its bits follow the Hamming code, which has a
codeword within one bit of anything, and its other bits are kept as they are. Each fingerprint is at
home at its nearest anchor and is copied to every anchor within the covering radius plus one, so it
reaches the home of all it may be linked to. Only the members of one anchor are compared. An anchor
with very many members is dealt into parts, and every two parts are compared in a task of their own.

Equal fingerprints count once. What leaves an anchor is a link from each member to the smallest one
of its local group, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import in_small_batches, read_table
from geoenrich.llm.components import connected_components, with_least
from geoenrich.operators.joins import lookup_join
from geoenrich.session import materialize

SEED = 42
MAX_BITS = 5  # three blocks guarantee no more
BLOCKS = ((0, 21), (21, 21), (42, 22))  # first bit and length
CODE_BITS = 15
_EVERY_EIGHTH = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, length: int) -> list[int]:
    """XXH64 of every run of ``length`` words, A-Z lower-cased; of all words if there are fewer; none without words."""
    words = text.lower().split()  # on bytes, both touch ASCII only
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-length].tolist()]
    return [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, (ends[length - 1 :] - 1).tolist() or [len(joined)])]


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For consecutive groups of ``hashes``, the bits set in over half of a group; 0 for an empty one."""
    out = np.zeros(len(sizes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    # Byte-wide counters side by side in one number hold up to 255, so groups are summed in parts of that size.
    parts = -(-sizes[full] // 255)
    first = np.cumsum(parts) - parts
    within = np.arange(parts.sum()) - np.repeat(first, parts)
    starts = np.repeat((np.cumsum(sizes) - sizes)[full], parts) + within * 255
    counts = np.empty((len(starts), 8, 8), np.uint8)
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _EVERY_EIGHTH, starts)
        counts[:, :, shift] = sums.astype("<u8").view(np.uint8).reshape(-1, 8)
    totals = np.add.reduceat(counts.reshape(-1, 64), first, axis=0, dtype=np.int64)
    bits = np.packbits(2 * totals > sizes[full][:, None], axis=1, bitorder="little")
    out[full] = bits.view("<u8").ravel()
    return out


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        hashes = [np.array(shingle_hashes(t.as_buffer().to_pybytes() if t.is_valid else b"", length), np.uint64) for t in batch.column("text")]
        sizes = np.array([len(h) for h in hashes], np.int64)
        prints = majority_bits(np.concatenate([np.zeros(0, np.uint64), *hashes]), sizes)
        yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (64 bits as a bigint) of every row; 0 for a text without words."""
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(partial(_fingerprint_batches, length=shingle_words), "doc_id long, fingerprint long")


def _code_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every 15-bit pattern: its nearest codeword, and all codewords within two bits (values and where each list starts)."""
    patterns = np.arange(1 << CODE_BITS)
    syndrome = np.zeros_like(patterns)
    for bit in range(CODE_BITS):
        syndrome ^= np.where(patterns >> bit & 1, bit + 1, 0)
    nearest = patterns ^ np.where(syndrome, 1 << np.maximum(syndrome - 1, 0), 0)
    near = np.sort(np.stack([nearest, *(nearest[patterns ^ (1 << bit)] for bit in range(CODE_BITS))], 1), axis=1)
    kept = np.diff(near, axis=1, prepend=-1) != 0
    return nearest, near[kept], np.concatenate([[0], np.cumsum(kept.sum(1))])


def _anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nearest, near, begins = _code_tables()
    for batch in batches:
        prints = batch.column("fingerprint").to_numpy()
        for number, (first, bits) in enumerate(BLOCKS):
            block = (prints.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << bits) - 1)
            code, rest = block & ((1 << CODE_BITS) - 1), block >> CODE_BITS
            many = begins[code + 1] - begins[code]
            at = np.repeat(begins[code] - (np.cumsum(many) - many), many) + np.arange(many.sum())
            owner = [np.repeat(np.arange(len(prints)), many)]
            anchors = [np.repeat(rest, many) << CODE_BITS | near[at]]
            for bit in range(bits - CODE_BITS):
                owner.append(np.arange(len(prints)))
                anchors.append((rest ^ (1 << bit)) << CODE_BITS | nearest[code])
            owner, anchors = np.concatenate(owner), np.concatenate(anchors)
            home = anchors == (rest << CODE_BITS | nearest[code])[owner]
            yield pa.record_batch(
                [pa.array((number << 22 | anchors).astype(np.int32)), pa.array(~home), pa.array(prints[owner])],
                names=["anchor", "visiting", "fingerprint"],
            )


def _spread_least(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index linked to each of ``n`` nodes, over any number of steps."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, least):
            return least
        least = new


def _grouped(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Root (smallest value of its group) of each of many distinct fingerprints that meet in one place."""
    roots, waiting = {}, np.unique(prints)
    while len(waiting):
        root, todo, waiting = waiting[0], [waiting[0]], waiting[1:]
        while todo:
            x = todo.pop()
            roots[x] = root
            close = np.bitwise_count(waiting ^ x) <= max_bits
            if close.any():
                todo.extend(waiting[close])
                waiting = waiting[~close]
    return np.array([roots[x] for x in prints], np.uint64)


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Links within each meeting place; rows come sorted by place, those at home first. ``most``: pairs held at once."""

    def linked(places: np.ndarray, visiting: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        begins = np.flatnonzero(np.diff(places, prepend=~places[0]))
        sizes = np.diff(begins, append=len(places))
        homes = np.add.reduceat((~visiting).astype(np.int64), begins)
        pairs, i = homes * sizes, 0
        while i < len(begins):
            if pairs[i] > most:
                own = prints[begins[i] : begins[i] + sizes[i]]
                a, b, i = own, _grouped(own, max_bits), i + 1
            else:
                j = i + max(1, int(np.searchsorted(np.cumsum(pairs[i:]), most, "right")))
                low, n = begins[i], pairs[i:j]
                within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                size, start = np.repeat(sizes[i:j], n), np.repeat(begins[i:j], n)
                left, right = start + within // size, start + within % size
                close = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
                end = begins[j - 1] + sizes[j - 1]
                a = prints[low:end]
                b, i = a[_spread_least(end - low, left[close] - low, right[close] - low)], j
            apart = a != b
            if apart.any():
                yield pa.record_batch([pa.array(a[apart].view(np.int64)), pa.array(b[apart].view(np.int64))], names=["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        new = (batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy().view(np.uint64))
        if not len(new[0]):
            continue
        last = int(np.searchsorted(new[0], new[0][-1]))  # the last place may go on in the next batch
        if last or (held and held[-1][0][-1] != new[0][0]):
            yield from linked(*(np.concatenate(c) for c in zip(*held, tuple(c[:last] for c in new))))
            held = [tuple(c[last:] for c in new)]
        else:
            held.append(new)
    if held:
        yield from linked(*(np.concatenate(c) for c in zip(*held)))


def _with_places(members: DataFrame, crowd: int) -> DataFrame:
    """Add ``place``, where members of one anchor are compared; members of a crowded anchor come to several.

    More than ``crowd`` members are dealt into parts of about that size. Every two parts have a place, so any two
    members meet. Should two places get the same number, their members are merely compared as well.
    """
    crowded = materialize(
        members.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor", F.ceil(F.col("count") / crowd).alias("parts"))
    )
    parts = F.coalesce("parts", F.lit(1))
    dealt = lookup_join(members, crowded, "anchor").select(
        "*", F.pmod(F.xxhash64("fingerprint"), parts).alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")
    )
    place = F.when(F.col("parts").isNull(), F.col("anchor").cast("long")).otherwise(
        F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other"))
    )
    return dealt.select(place.alias("place"), "visiting", "fingerprint")


def fingerprint_links(distinct: DataFrame, max_bits: int = 4, crowd: int = 1 << 14) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``fingerprint`` values within ``max_bits`` of each other.

    A task compares at most about twice ``crowd`` fingerprints of one anchor at a time.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    members = distinct.select("fingerprint").mapInArrow(_anchor_batches, "anchor int, visiting boolean, fingerprint long")
    return (
        _with_places(members, crowd)
        .repartition("place")
        .sortWithinPartitions("place", "visiting")
        .mapInArrow(partial(_link_batches, max_bits=max_bits), "a long, b long")
    )


def near_copies(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``documents``: doc_id, fingerprint (hex) and component_id, the smallest doc_id of its group.

    Fingerprints within ``max_bits`` of each other are linked, and a group is all that links reach.
    Null and empty texts have fingerprint 0 and are linked like any other. Repeated rows each get
    their row; a null doc_id can't name a group, so a group of only such rows has a null component_id.
    """
    printed = materialize(fingerprints(documents, shingle_words))
    classes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(classes, max_bits))
    grouped = materialize(
        classes.join(roots, classes["fingerprint"] == roots["node"], "left").select(
            "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
        )
    )
    named = with_least(grouped, "root", "first_id", "fingerprint").select("fingerprint", F.col("least").alias("component_id"))
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``documents`` without near copies: of each group, the row with the smallest doc_id stays, with its columns as they are.

    Fully equal rows count as one. Rows without a doc_id can't be told apart, so they all stay.
    """
    by_id = materialize(
        near_copies(documents, shingle_words, max_bits)
        .where(F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("first"), (F.count("*") > 1).alias("repeated"))
        .where(~F.col("first") | F.col("repeated"))
    )
    same = F.col("doc_id") == F.col("_id")
    once = lookup_join(documents, by_id.select("_id"), same, "left_anti")
    repeated = lookup_join(documents, by_id.where("first").select("_id"), same, "left_semi")
    return once.unionByName(repeated.dropDuplicates())


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among the stored ``documents``."""
    return near_copies(read_table(spark, folder, "documents"))
