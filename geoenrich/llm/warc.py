"""Web archives (WARC): writing pages with each payload stored once, and reading files that may be damaged.

Records are gzip members of their own, so that reading can start again at any of them. Where a
member or record fails a check, the reader looks for the next one, goes on from there and reports
the bytes it had to leave out.

Archives are written by the tasks that hold the pages, straight into a shared folder. A task that
runs twice writes two files; only those in the returned list belong to the result.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm.common import read_table
from geoenrich.operators.joins import lookup_join
from geoenrich.session import checkpoint_root, materialize

GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
CHUNK = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(record_id: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed record: a response, or with ``refers_to`` a revisit that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


class _Window:
    """A stream with the bytes from ``start`` on in memory."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.start, self.data, self.ended = stream, 0, bytearray(), False

    def more(self) -> bool:
        new = b"" if self.ended else self.stream.read(CHUNK)
        self.ended = not new
        self.data += new
        return bool(new)

    def skip(self, n: int) -> None:
        del self.data[:n]
        self.start += n

    def may_end_after(self, n: int) -> bool:
        """Whether a record can end ``n`` bytes on. Looks there without reading what lies between, if the stream allows it."""
        if n <= len(self.data) or not self.stream.seekable():
            return True
        here = self.stream.tell()
        self.stream.seek(0, io.SEEK_END)
        size = self.stream.tell()
        tail = b""
        if self.start + n <= size:
            self.stream.seek(self.start + n - 4)
            tail = self.stream.read(4)
        self.stream.seek(here)
        return tail == b"\r\n\r\n"


def _parse(record: bytes) -> dict | str:
    """The record that fills ``record``, or what is wrong with it."""
    head, found, block = record.partition(b"\r\n\r\n")
    if not head.startswith(VERSION) or not found:
        return "no record header"
    fields = {}
    for line in head.split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    length = fields.get("content-length", "")
    if not re.fullmatch("[0-9]+", length) or block[int(length) :] != b"\r\n\r\n":
        return "wrong length"
    block = block[: int(length)]
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != payload_digest(block):
        return "wrong block digest"
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        if m := re.search(rb"(?i)\r\ncontent-length:\s*([0-9]+)", http):
            fields["payload-length"] = m[1].decode()
    if fields.get("warc-type") == "response" and "warc-payload-digest" in fields and fields["warc-payload-digest"] != "sha1:" + payload_digest(payload):
        return "wrong payload digest"
    return {"fields": fields, "payload": payload}


def _plain_end(window: _Window) -> int | None:
    """Length of the uncompressed record at the window's start, or None without a readable header."""
    seen, next_record = 0, b"\n" + VERSION
    while (at := window.data.find(b"\r\n\r\n", seen)) < 0:
        if window.data.find(next_record, seen) >= 0:
            return None
        seen = max(0, len(window.data) - len(next_record))
        if not window.more():
            return None
    if window.data.find(next_record, 0, at) >= 0:
        return None
    m = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", window.data[: at + 2])
    return at + 8 + int(m[1]) if m else None


def read_archive(stream: BinaryIO) -> Iterator[tuple[int, int, dict | str]]:
    """Records of an archive, gzipped by record or plain, as (start, end, record); a text instead of a record tells why those bytes were left out.

    Neighbouring bytes that had to be left out come as one gap. Records that were compressed together share the place of their
    gzip member, also with a gap between them.
    """
    window, gap = _Window(stream), None
    while window.data or window.more():
        while len(window.data) < len(VERSION) and window.more():
            pass
        record, length, several = "no record here", 0, []
        if window.data.startswith(GZIP):
            unpacker, text, fed = zlib.decompressobj(31), bytearray(), 0
            try:
                while not unpacker.eof and (fed < len(window.data) or window.more()):
                    part = bytes(window.data[fed : fed + CHUNK])
                    text += unpacker.decompress(part)
                    fed += len(part)
                length = fed - len(unpacker.unused_data)
                record = _parse(bytes(text)) if unpacker.eof else "cut off"
                if isinstance(record, str) and unpacker.eof and b"\n" + VERSION in text:
                    several = [r for *_, r in read_archive(io.BytesIO(text))]
            except zlib.error:
                record = "damaged compression"
        elif window.data.startswith(VERSION):
            length = _plain_end(window) or 0
            if window.may_end_after(length):
                while len(window.data) < length and window.more():
                    pass
                record = _parse(bytes(window.data[:length])) if 0 < length <= len(window.data) else "cut off"
            else:
                record = "wrong length"
        if isinstance(record, dict) or any(isinstance(r, dict) for r in several):
            if gap:
                yield gap[0], window.start, gap[1]
                gap = None
            for r in several or [record]:
                yield window.start, window.start + length, r
            window.skip(length)
            continue
        # The next record may begin anywhere behind this start, even inside what the broken one claimed.
        gap = gap or (window.start, record)
        window.skip(1)
        while True:
            places = [p for p in (window.data.find(GZIP), window.data.find(VERSION)) if p >= 0]
            if places:
                window.skip(min(places))
                break
            window.skip(max(0, len(window.data) - len(VERSION) + 1))
            if not window.more():
                window.skip(len(window.data))
                break
    if gap:
        yield gap[0], window.start, gap[1]


def _write_batches(batches: Iterator[pa.RecordBatch], folder: str, file_bytes: int) -> Iterator[pa.RecordBatch]:
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    out, path, files = None, "", []
    for batch in batches:
        for row in batch.to_pylist():
            if out is None:
                path = f"{root}/{uuid.uuid4().hex}.warc.gz"
                out = store.open_output_stream(path, compression=None)
                files.append(path)
            out.write(write_record(row["record_id"], row["url"], date, row["payload"] or b"", row["digest"], row["refers_to"]))
            if out.tell() >= file_bytes:
                out.close()
                out = None
    if out is not None:
        out.close()
    yield pa.record_batch([pa.array(files, pa.string())], names=["path"])


def write_archives(records: DataFrame, folder: str, file_bytes: int = 1 << 28) -> DataFrame:
    """Write ``records`` (record_id, url, payload, digest, refers_to) to new files in ``folder`` and return their paths.

    ``folder`` is a URI that executors can write to. A new file begins once one has ``file_bytes``.
    """
    rows = records.select("record_id", "url", "payload", "digest", "refers_to")
    return materialize(rows.mapInArrow(partial(_write_batches, folder=folder, file_bytes=file_bytes), "path string"))


def _read_batches(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(folder)
    names = ["path", "start", "end", "gap", "record_type", "record_id", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]
    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 6, pa.int64(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    rows, held = [], 0
    for batch in batches:
        for path in batch.column("path").to_pylist():
            with store.open_input_file(path) as stream:
                for start, end, record in read_archive(stream):
                    if isinstance(record, str):
                        rows.append((path, start, end, record, *[None] * 7))
                    else:
                        f, payload = record["fields"], record["payload"]
                        rows.append((
                            path, start, end, None, f.get("warc-type"), f.get("warc-record-id", "").strip("<>"), f.get("warc-target-uri"),
                            f["warc-refers-to"].strip("<>") if "warc-refers-to" in f else None,
                            f.get("warc-payload-digest", "").removeprefix("sha1:") or None, int(f.get("payload-length", len(payload))), payload,
                        ))
                        held += len(payload)
                    if held >= 16 * CHUNK or len(rows) >= 5000:
                        yield batch_of(rows)
                        rows, held = [], 0
    if rows:
        yield batch_of(rows)


def read_archives(paths: DataFrame, folder: str) -> DataFrame:
    """Records of the archives whose ``path`` is listed, one row each, and one row with ``gap`` (the reason) per stretch of bytes left out.

    ``folder`` is a URI on the store that holds them.
    """
    return paths.select("path").mapInArrow(
        partial(_read_batches, folder=folder),
        "path string, start long, end long, gap string, record_type string, record_id string, url string, refers_to string, "
        "payload_digest string, payload_bytes long, payload binary",
    )


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives in ``folder``; returns their paths.

    Of rows with equal payloads of at least ``min_revisit_bytes``, that with the smallest page_id is
    written whole and the others refer to it. A null html is an empty payload. Rows that share the
    smallest page_id are all written whole; so are those whose equals all have a null page_id.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("hash", F.sha1("payload"))
    # Only hashes travel to find the repeated payloads. Unless these are very many, the pages themselves stay where they are read.
    repeated = materialize(
        rows.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("hash").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where(F.col("n") > 1).select("hash", "first")
    )
    urn = partial(F.concat, F.lit("urn:page:"))
    whole = F.col("first").isNull() | F.col("first").eqNullSafe(F.col("page_id"))
    return write_archives(
        lookup_join(rows, repeated, "hash", "left").select(
            F.coalesce(urn(F.col("page_id").cast("string")), F.lit("urn:page:")).alias("record_id"),
            F.col("url").cast("string").alias("url"),
            "payload",
            _base32("hash").alias("digest"),
            F.when(~whole, urn(F.col("first").cast("string"))).alias("refers_to"),
        ),
        folder,
    )


def _base32(hex_digest: str) -> Column:
    """A 40-digit hexadecimal number in base 32: eight characters for every ten digits."""
    digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lower(F.lpad(F.conv(F.substring(hex_digest, at, 10), 16, 32), 8, "0")) for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789abcdefghijklmnopqrstuv", digits)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the stored ``pages`` in the session's shared folder and list the records read back from there.

    A record that can't be read has no row here; the archives' gaps are in :func:`read_archives`.
    """
    target = f"{checkpoint_root(spark)}/archives-{uuid.uuid4().hex}"
    target = target if re.match(r"\w+://", target) else "file://" + target.removeprefix("file:")
    read = read_archives(archive_pages(read_table(spark, folder, "pages"), target), target)
    return read.where(F.col("gap").isNull()).select(
        F.expr("try_cast(nullif(regexp_extract(record_id, '^urn:page:(-?[0-9]+)$', 1), '') as long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(nullif(regexp_extract(refers_to, '^urn:page:(-?[0-9]+)$', 1), '') as long)").alias("refers_to"),
    )
