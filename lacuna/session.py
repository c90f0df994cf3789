"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import sys
import tempfile

from pyspark.cloudpickle import register_pickle_by_value
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lacuna") -> SparkSession:
    """A session with AQE, UTC time and Arrow on; the web UI stays off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor reaches.

    Jobs that write intermediate tables, bundles or stream checkpoints put
    them here, so that they survive the loss of any executor. A local session
    without the setting gets a new folder of its own; on a cluster the
    setting is required."""
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        path = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="lacuna-"))
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` where none is set."""
    current = spark.conf.get(CHECKPOINT_KEY, None)
    if not current:
        current = fallback
        spark.conf.set(CHECKPOINT_KEY, fallback)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def ship_package() -> None:
    """Send this package's functions to Python workers by value.

    Executors then need NumPy and Arrow, but no copy of the package."""
    register_pickle_by_value(sys.modules[__package__])


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a plan (which
    would otherwise recompute it from the scan) or is costly to rebuild
    after an executor loss."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)
