"""Continuous geocoding: customer files arriving in a folder are geocoded as they land.

A Structured Streaming query reads new Parquet files of customers, joins each
micro-batch to the static postcode and IRIS tables (stream-static left joins,
the lookups broadcast after their size check) and appends the rows to a
Parquet table. The file sink and the checkpoint together make the output
exactly-once: after a stop, a restart resumes from the recorded offsets and
never loses or repeats a customer row.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from geoenrich.operators.geocode import geocode
from geoenrich.session import checkpoint_root, output_root, path_exists
from geoenrich.sources import tables as T


def start_geocode_stream(
    spark: SparkSession,
    source: str,
    refcp: DataFrame,
    iris: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    files_per_batch: int = 1000,
    available_now: bool = True,
):
    """Start the streaming geocoder; returns the running ``StreamingQuery``.

    ``source`` is a folder (or file pattern) of customer Parquet files. With
    ``available_now`` the query processes what has arrived, in batches of
    ``files_per_batch`` files, and stops; otherwise it keeps running.
    """
    schema = spark.read.parquet(source).schema
    customers = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    geocoded = geocode(customers, refcp, iris)
    writer = (
        geocoded.writeStream.format("parquet")
        .outputMode("append")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def geocoded_so_far(spark: SparkSession, sink: str) -> DataFrame:
    """Rows committed by the streaming geocoder (read through the sink's commit log)."""
    return spark.read.parquet(sink)


def geocode_customer_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Geocode the customer table as a stream into ``enriched_clients``; return all committed rows.

    Progress is kept under the session's checkpoint folder, keyed by the
    source and the output folder, so running the job again resumes instead
    of starting over.
    """
    # A glob path: it matches the stored table whether it is one file or a folder of parts,
    # and new files matching it are picked up as they arrive.
    source = f"{folder.rstrip('/')}/{T.CUSTOMERS}.parquet*"
    key = hashlib.sha1(f"{source}|{output_root(spark)}".encode("utf-8")).hexdigest()[:16]
    sink = f"{output_root(spark)}/stream/{key}/enriched_clients"
    checkpoint = f"{checkpoint_root(spark)}/geocode_customer_stream/{key}"
    if path_exists(spark, checkpoint) and not path_exists(spark, f"{sink}/_spark_metadata"):
        # Progress without the output it describes (the output folder was removed):
        # resuming would skip every row, so start over in a new checkpoint folder.
        checkpoint = f"{checkpoint}-{uuid.uuid4().hex[:8]}"
    query = start_geocode_stream(
        spark, source, T.read_table(spark, folder, T.POSTCODES), T.read_table(spark, folder, T.IRIS_AREAS), sink, checkpoint
    )
    query.awaitTermination()
    return geocoded_so_far(spark, sink)
