"""Reading the stored input tables and writing enriched results.

Inputs are Parquet tables named ``<folder>/<name>.parquet``. Results are
written as Parquet tables (replaced whole on each run, once the new rows
are complete) and as CSV folders.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoenrich.session import checkpoint_root, output_root, path_exists

# Scans of at most this many splits (about 1 GB) may be shuffled to use all cores.
SMALL_SPLITS = 8

# Held while a folder takes another's place: two renames that must not mix with those of another thread.
_PLACING = threading.RLock()

CATALOG_DATABASE_CONF = "spark.geoenrich.catalog.database"

# Stored names of the input tables.
CUSTOMERS = "true_table_entree"
CONTACTS = "contact_list"
POSTCODES = "refcp"
IRIS_AREAS = "ref_iris_geo2024"
AREA_DEMOGRAPHICS = "tbrefgeo"
FIRST_NAMES = "table_prenoms_table_prenoms"
AREA_PROFILE = "maj_2014_references_maj_2014_references"
BIRTHS_BY_SEX = "births_by_sex"
LANDING_FILES = "landing_files"

# CSV dialect shared by writers and readers: comma, double quotes doubled,
# NULL and the empty string both written as an empty field, values untrimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored input table: ``<name>.parquet``, or ``<name>`` as the CSV loader writes it."""
    path = f"{folder.rstrip('/')}/{name}"
    return spark.read.parquet(path if path_exists(spark, path) else f"{path}.parquet")


def spread(df: DataFrame, key: str = "id") -> DataFrame:
    """Give a row-wise pipeline all the cores when its scan has fewer splits than the session's parallelism.

    A table stored as one small file with one row group is read by one task,
    and broadcast joins add no shuffle that would spread the rows. Such scans
    are hash-partitioned on ``key``. A table of more than ``SMALL_SPLITS`` splits
    is returned unchanged, however many cores there are: shuffling it would
    cost more than idle cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min(cores, SMALL_SPLITS + 1):
        return df
    return df.repartition(cores, key) if key in df.columns else df.repartition(cores)


def read_fact_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A customer-sized input table, spread over the cores (see :func:`spread`)."""
    return spread(read_table(spark, folder, name))


def table_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tables/{name}"


def csv_path(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/csv/{name}"


def catalog_database(spark: SparkSession) -> str | None:
    """Catalog database that results are saved into, when ``spark.geoenrich.catalog.database`` is set."""
    return spark.conf.get(CATALOG_DATABASE_CONF, None) or None


def stored_result(spark: SparkSession, name: str) -> DataFrame:
    """The result table ``name`` that a job wrote last (see :func:`replace_table`)."""
    database = catalog_database(spark)
    return spark.table(f"`{database}`.`{name}`") if database else spark.read.parquet(table_path(spark, name))


def _aside(path: str) -> str:
    """A new folder beside ``path`` for what is to take its place."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/_writing/{name}-{uuid.uuid4().hex}"


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Let the complete folder ``written`` become ``path``. What was there moves to ``_replaced`` beside it and stays until you delete it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parent = path.rstrip("/").rsplit("/", 1)[0]
    with _PLACING:
        if fs.exists(hadoop_path(path)):
            fs.mkdirs(hadoop_path(f"{parent}/_replaced"))
            moved = fs.rename(hadoop_path(path), hadoop_path(f"{parent}/_replaced/{written.rsplit('/', 1)[1]}"))
            if not moved and fs.exists(hadoop_path(path)):
                raise OSError(f"{path} can't be moved; the new one is in {written}")
        if not fs.rename(hadoop_path(written), hadoop_path(path)):
            raise OSError(f"{path} can't be put in place; the new one is in {written}")


def write_whole(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the Parquet folder ``path`` and return the stored rows. Readers see the folder whole: as it was, or as it is now.

    The rows go to a new folder, which takes the place of the old one only when it is complete, so a stop while writing leaves
    the earlier table as it was.
    """
    written = _aside(path)
    df.write.parquet(written)
    return _place_table(df, written, path)


def _place_table(df: DataFrame, written: str, path: str) -> DataFrame:
    """Put the table with the rows of ``df`` in place and return it, before another thread replaces it."""
    with _PLACING:
        put_in_place(df.sparkSession, written, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored as Parquet in a checkpoint folder of its own, which no other job replaces."""
    path = f"{checkpoint_root(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_result(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """The result table ``name`` written aside, and what puts it in its place.

    Read it before you put it there: until then no other job that writes the same table touches it.
    """
    spark = df.sparkSession
    if catalog_database(spark):
        kept = keep(df)
        return kept, lambda: replace_table(kept, name)
    path = table_path(spark, name)
    written = _aside(path)
    df.write.parquet(written)

    return spark.read.schema(df.schema).parquet(written), lambda: _place_table(df, written, path).createOrReplaceTempView(name)


def _write(df: DataFrame, name: str, mode: str, path: str | None) -> DataFrame:
    spark = df.sparkSession
    database = catalog_database(spark) if path is None else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        df.write.mode(mode).format("parquet").saveAsTable(f"`{database}`.`{name}`")
        return spark.table(f"`{database}`.`{name}`")
    target = path or table_path(spark, name)
    if mode == "overwrite":
        stored = write_whole(df, target)
    else:
        df.write.mode(mode).parquet(target)
        stored = spark.read.parquet(target)
    stored.createOrReplaceTempView(name)
    return stored


def replace_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as table ``name``, replacing an earlier one; return the stored table.

    The table goes to the catalog database named by ``spark.geoenrich.catalog.database``
    when set, else to a Parquet folder under the output root (registered as a view).
    """
    return _write(df, name, "overwrite", path)


def append_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Append ``df`` to table ``name`` without rewriting what is there."""
    return _write(df, name, "append", path)


def write_csv(df: DataFrame, path: str, count: bool = False, compress: bool = False) -> int | None:
    """Write a folder of UTF-8 CSV files, each with the header line. With ``count``, return the number of rows read back from them.

    With ``compress`` they are gzip files, which Spark, pandas and DuckDB read like plain ones.

    The folder is replaced whole, as by :func:`write_whole`.
    A NULL in a table of one column is written as a quoted empty field: readers skip blank lines.
    """
    spark = df.sparkSession
    options = dict(CSV_OPTIONS)
    if len(df.columns) == 1:
        name = df.columns[0]
        df = df.select(F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("")).alias(name))
        options["emptyValue"] = '""'
    written = _aside(path)
    df.write.options(**options).csv(written, compression="gzip" if compress else None)
    rows = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(written).count() if count else None
    put_in_place(spark, written, path)
    return rows


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with every column as text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true").csv(path)
