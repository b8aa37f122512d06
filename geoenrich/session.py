"""Session helpers: where outputs and checkpoints go, and the session itself."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.geoenrich.output.dir"
BROADCAST_ROWS_CONF = "spark.geoenrich.broadcast.maxRows"
BROADCAST_BYTES_CONF = "spark.geoenrich.broadcast.maxBytes"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app_name: str = "geoenrich") -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    Master and shuffle partitions are those of the submitting command or cluster unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def output_root(spark: SparkSession) -> str:
    """Folder for written tables, CSV exports and reports.

    Taken from ``spark.geoenrich.output.dir`` when set, else a folder inside
    the session's warehouse directory, which a cluster points at shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme(warehouse).rstrip("/") + "/geoenrich"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to a folder under :func:`output_root` when the setting is absent.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "")
    if configured:
        return configured.rstrip("/")
    return output_root(spark) + "/_checkpoints"


def broadcast_row_limit(spark: SparkSession, default: int = 500_000) -> int:
    """Largest lookup, in rows, that joins may broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(default)))


def broadcast_byte_limit(spark: SparkSession, default: int = 128 << 20) -> int:
    """Largest lookup, in bytes, that joins may broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(default)))


def materialize(df):
    """Compute ``df`` once and cut its lineage, so later jobs reread it instead of recomputing.

    Uses a reliable checkpoint in :func:`checkpoint_root`; the data then
    survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
