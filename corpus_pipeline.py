"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, sf_dir): ``docs`` is what the stage before kept, ``sf_dir``
the folder of stored tables with the labels and the benchmark. All but the last return the columns
of ``documents``. :func:`run` writes the result of each stage and reads it again for the next one, so
that a stage never repeats the work of those before it and survives the loss of executors.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.llm import quality_model, toxicity
from geoenrich.llm.common import read_table
from geoenrich.llm.decontaminate import remove_leaked
from geoenrich.llm.packing import pack_documents
from geoenrich.llm.simhash import keep_one_of_each_group
from geoenrich.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic by their nearest labelled examples."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    return toxicity.keep_clean(docs, labels)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = read_table(spark, sf_dir, "labels").where(~quality_model.held_out(F.col("doc_id")))
    return quality_model.keep_good(docs, labels)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return remove_leaked(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents, tokenized, in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored ``documents``; each result stays in a new folder of the session's shared one."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        written = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
