"""What the text operators share: reading stored tables, the word rule, training samples and thrifty reading in tasks."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are what the six ASCII white-space characters leave.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable fold number; a null id counts as fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % divisor, F.lit(0))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> list[tuple[int, str, int]]:
    """At most ``limit`` labelled texts for training, as (id, text, label) on the driver.

    Rows are taken in the order of a hash of their id, so the sample is the same on every run and spread over the
    corpus. Rows without a label are left out; a null text counts as empty. Of several texts with one id, only the
    first in order is taken, so that no more than ``limit`` texts reach the driver.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_sample_id"), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64("_sample_id"), "_sample_id", "_label")
        .limit(limit)
    )
    texts = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
        .join(F.broadcast(chosen.select("_sample_id").distinct()), F.col("doc_id") == F.col("_sample_id"))
        .groupBy("_sample_id")
        .agg(F.min("_text").alias("_text"))
    )
    rows = texts.join(F.broadcast(chosen), "_sample_id").select("_sample_id", "_text", "_label").collect()
    return [tuple(r) for r in sorted(rows)]


def _kept() -> dict[str, tuple[int | None, Any]]:
    """What this Python worker keeps from task to task, with the task that last asked for it."""
    return sys.modules.setdefault("_kept_by_worker", types.ModuleType("_kept_by_worker")).__dict__.setdefault("found", {})


def _task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returned when the worker process first asked for ``name``; kept until it does other work in small batches."""
    found = _kept()
    value = found[name][1] if name in found else make()
    found[name] = _task(), value
    return value


def in_small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000, text: str | None = None, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches``, at most ``rows`` at a time, with ``size`` bytes in the column ``text`` or a single row.

    Arrow keeps the memory of batches that are done. Python workers outlive their tasks, so it is
    handed back here, or idle workers would hold it beside those that run. So is what the worker kept for tasks of another kind.
    """
    found, task = _kept(), _task()
    for name in [name for name, (user, _) in found.items() if user != task]:
        del found[name]
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            part = batch.slice(first, rows)
            if text is None:
                yield part
                continue
            filled = np.cumsum(pc.fill_null(pc.binary_length(part.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            at = 0
            while at < part.num_rows:
                most = (filled[at - 1] if at else 0) + size
                end = max(at + 1, int(np.searchsorted(filled, most, "right")))
                yield part.slice(at, end - at)
                at = end
            del part
        del batch
        pa.default_memory_pool().release_unused()
