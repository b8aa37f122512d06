"""Join helpers that keep customer-sized data distributed.

Reference tables (postcodes, IRIS areas, demographics, first names, area
profiles) are small, but their size is checked before they are broadcast:
a bounded job counts at most n + 1 rows and their bytes. Larger
lookups fall back to a shuffle join that adaptive execution can split.

Customer-to-customer joins are written as an inner join plus an anti join, so
that adaptive skew handling may split a hot key on either side; a plain left
outer join only lets Spark split its left side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from geoenrich.session import broadcast_byte_limit, broadcast_row_limit


# Size decisions already proven, by lookup plan, input files and limits. A decision only
# picks the join strategy, never the rows, so it is safe to reuse within a process.
_DECISIONS: dict[tuple, bool] = {}
MOST_FILES = 64  # with more, finding out whether one changed costs more than it saves


def _decision_key(df: DataFrame, *limits: int) -> tuple | None:
    """What a decision depends on: the plan, and name, size and time of each file; None if that isn't known."""
    try:
        names = sorted(df.inputFiles())
        if len(names) > MOST_FILES:
            return None
        context = df.sparkSession.sparkContext
        files = []
        for name in names:
            path = context._jvm.org.apache.hadoop.fs.Path(name)
            status = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
            files.append((name, status.getLen(), status.getModificationTime()))
        return (df.semanticHash(), tuple(files), limits)
    except Exception:
        return None


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row takes: eight a column, and the length of texts and of nested values."""
    size = F.lit(8 * len(df.columns))
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(value), F.lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size = size + F.coalesce(F.octet_length(F.to_json(F.struct(value))), F.lit(0))
    return size.cast("long")


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and the session's limit of bytes (one bounded job, remembered per plan)."""
    limit = broadcast_row_limit(df.sparkSession) if max_rows is None else max_rows
    most_bytes = broadcast_byte_limit(df.sparkSession)
    key = _decision_key(df, limit, most_bytes)
    if key is not None and key in _DECISIONS:
        return _DECISIONS[key]
    found = df.select(row_bytes(df).alias("size")).limit(limit + 1).agg(F.count("*").alias("rows"), F.sum("size").alias("size")).first()
    fits = found["rows"] <= limit and (found["size"] or 0) <= most_bytes
    if key is not None:
        _DECISIONS[key] = fits
    return fits


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: Column | Sequence[str] | str,
    how: str = "left",
    max_rows: int | None = None,
) -> DataFrame:
    """Join a reference table, broadcasting it only when its size is proven small."""
    right = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else lookup
    return left.join(right, on, how)


def null_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[Column]:
    """Typed NULL stand-ins for the columns of ``df``."""
    skip = set(exclude)
    return [F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema.fields if f.name not in skip]


def splittable_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left outer equi-join of two large tables, as inner join plus anti join.

    Rows of ``left`` whose key is NULL or unmatched appear once with NULL right
    columns; matched rows appear once per matching right row. The anti join
    needs each right key once, so a key with very many rows is reduced before
    the join, where Spark couldn't split it.
    """
    matched = left.join(right, left[left_key] == right[right_key], "inner")
    keys = right.select(F.col(right_key).alias("_known_key")).distinct()
    unmatched = left.join(keys, left[left_key] == keys["_known_key"], "left_anti").select(
        *[F.col(c) for c in left.columns], *null_columns(right)
    )
    return matched.select(*left.columns, *right.columns).unionByName(unmatched)
