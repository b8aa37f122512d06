"""Compare a Spark DataFrame with a DuckDB query over the same stored tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

TABLE_NAMES = (
    "true_table_entree",
    "contact_list",
    "refcp",
    "ref_iris_geo2024",
    "tbrefgeo",
    "table_prenoms_table_prenoms",
    "maj_2014_references_maj_2014_references",
    "landing_files",
    "births_by_sex",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, Decimal):
        a = float(a)
    if isinstance(b, Decimal):
        b = float(b)
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _rows_close(got, expected) -> list[tuple]:
    return [(g, e) for g, e in zip(got, expected) if len(g) != len(e) or not all(_close(x, y) for x, y in zip(g, e))]


def assert_same_rows(df, folder: str, sql: str, ordered: bool = False) -> None:
    """Same columns and same rows (as a multiset, or in order), doubles equal to 1e-9."""
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols, (df.columns, cols)
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    if not ordered:
        got, expected = normalized(got), normalized(expected)
    bad = _rows_close(got, expected)
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
