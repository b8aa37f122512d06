"""What reports deliver beside their summary, and how runs behave when something is missing or fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from geoenrich.functions.text import fold_first_name, fold_place
from geoenrich.operators.geocode import bind_roles
from geoenrich.plans import queries as Q
from geoenrich.plans import reports as rp
from geoenrich.session import build_session, materialize
from geoenrich.sources import tables as T


def test_detail_extracts_hold_every_row(spark, data_root, tmp_path):
    geo = materialize(Q.geocoded(spark, f"{data_root}/sf0.001"))
    for make in rp.CUSTOMER_REPORTS:
        report = make(geo)
        rp.write_report(report, str(tmp_path))
        read = T.read_csv_text(spark, f"{tmp_path}/{report.name}/detail", report.detail.columns)
        expected = report.detail.select(*[F.nullif(F.col(c).cast("string"), F.lit("")).alias(c) for c in report.detail.columns])
        assert read.count() == geo.count()
        assert read.exceptAll(expected).isEmpty() and expected.exceptAll(read).isEmpty()


def test_no_report_starts_after_one_failed(spark, tmp_path):
    rows = spark.createDataFrame([("a",)], "ville string")
    broken = rows.select(F.raise_error(F.lit("made to fail")).cast("string").alias("ville"))
    made = [rp.Report(f"r{i}", "", "", broken if i == 1 else rows, rows) for i in range(6)]
    with pytest.raises(Exception, match="made to fail"):
        rp.write_reports(made, str(tmp_path), concurrent_jobs=1)
    assert not (tmp_path / "r5").exists()


def test_session_keeps_given_settings(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert build_session().conf.get("spark.sql.shuffle.partitions") == "13"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_missing_locality_is_a_null_column(spark):
    rows = spark.createDataFrame([("X", 1)], "ville string, cp int")
    assert bind_roles(rows, {"lieu_dit": "lieu_dit", "ville": "ville"}).first().lieu_dit is None


def test_combining_accents_are_dropped(spark):
    row = spark.createDataFrame([("Élise",)], "t string").select(fold_place(F.col("t"), ""), fold_first_name(F.col("t"))).first()
    assert tuple(row) == ("elise", "elise")
