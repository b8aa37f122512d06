"""Sinks: replace and append tables (path or catalog), and CSV folders that read back exactly."""

from __future__ import annotations

from geoenrich.plans import queries as Q
from geoenrich.session import output_root
from geoenrich.sources import tables as T


def test_catalog_tables_replace_and_append(spark):
    spark.conf.set(T.CATALOG_DATABASE_CONF, "enrichment_test")
    try:
        df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, v string")
        T.replace_table(df, "demo")
        T.replace_table(df, "demo")
        assert spark.table("enrichment_test.demo").count() == 2
        T.append_table(df, "demo")
        assert spark.table("enrichment_test.demo").count() == 4
    finally:
        spark.conf.unset(T.CATALOG_DATABASE_CONF)


def test_path_tables_replace_and_append(spark, tmp_path):
    df = spark.createDataFrame([(1, "a")], "id bigint, v string")
    path = str(tmp_path / "t")
    T.replace_table(df, "path_demo", path)
    T.replace_table(df, "path_demo", path)
    assert T.append_table(df, "path_demo", path).count() == 2


def test_csv_round_trip_keeps_text_exactly(spark, tmp_path):
    # Made-up values with quotes, commas, line breaks, padding spaces and accents.
    rows = [("a,b", ' "q" ', "x\ny", "Évry "), ("", None, "  ", "plain")]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    path = str(tmp_path / "csv")
    T.write_csv(df, path)
    back = [tuple(r) for r in T.read_csv_text(spark, path, df.columns).collect()]
    assert sorted(back, key=repr) == sorted([("a,b", ' "q" ', "x\ny", "Évry "), (None, None, "  ", "plain")], key=repr)


def test_runs_at_the_same_time_keep_their_own_rows(spark, tmp_path):
    output = output_root(spark)
    spark.conf.set("spark.geoenrich.output.dir", str(tmp_path))
    try:
        first, place_first = T.write_result(spark.range(5), "shared")
        _, place_second = T.write_result(spark.range(7), "shared")
        place_second()
        T.replace_table(spark.range(3), "shared")
        assert first.count() == 5
        place_first()
        assert T.stored_result(spark, "shared").count() == 5
    finally:
        spark.conf.set("spark.geoenrich.output.dir", output)


def test_results_outlive_the_table(spark, data_root):
    once = Q.geocode_customers(spark, f"{data_root}/sf0.001")
    Q.geocode_customers(spark, f"{data_root}/sf0.001")
    assert once.select("nom").collect()


def test_large_exports_are_compressed(spark, tmp_path):
    df = spark.createDataFrame([("é\nx", None), ("", "b")], "c1 string, c2 string")
    assert T.write_csv(df, f"{tmp_path}/csv", count=True, compress=True) == 2
    assert {p.suffix for p in (tmp_path / "csv").glob("part-*")} == {".gz"}
    assert sorted(map(tuple, T.read_csv_text(spark, f"{tmp_path}/csv", df.columns).collect()), key=repr) == [("é\nx", None), (None, "b")]
