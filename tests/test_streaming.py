"""The streaming geocoder: batches of any size, a stop and a restart, same rows as the batch job."""

from __future__ import annotations

from geoenrich.operators.geocode import geocode
from geoenrich.streaming.geocode_stream import geocoded_so_far, start_geocode_stream
from tests.sqlcheck import normalized


def test_stream_restart_neither_loses_nor_repeats_rows(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    customers = spark.read.parquet(f"{folder}/true_table_entree.parquet")
    refcp = spark.read.parquet(f"{folder}/refcp.parquet")
    iris = spark.read.parquet(f"{folder}/ref_iris_geo2024.parquet")
    arrivals = tmp_path / "arrivals"
    sink, checkpoint = str(tmp_path / "enriched_clients"), str(tmp_path / "checkpoint")

    # Customers arrive as files: the first half now, the rest after a stop.
    first, second = customers.randomSplit([0.5, 0.5], seed=7)
    first.repartition(4).write.parquet(str(arrivals / "part1"))
    start_geocode_stream(spark, str(arrivals / "*"), refcp, iris, sink, checkpoint, files_per_batch=1).awaitTermination()
    after_first = geocoded_so_far(spark, sink).count()

    second.repartition(3).write.parquet(str(arrivals / "part2"))
    start_geocode_stream(spark, str(arrivals / "*"), refcp, iris, sink, checkpoint, files_per_batch=2).awaitTermination()
    start_geocode_stream(spark, str(arrivals / "*"), refcp, iris, sink, checkpoint).awaitTermination()

    got = [tuple(r) for r in geocoded_so_far(spark, sink).collect()]
    expected = [tuple(r) for r in geocode(customers, refcp, iris).collect()]
    assert 0 < after_first < len(got)
    assert normalized(got) == normalized(expected)
