"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every session used with this library should carry.  Time zone is
# pinned so that calendar days are UTC; AQE re-plans joins and coalesces
# shuffle partitions at run time; the web UI stays off.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: str = "*", shuffle_partitions: int = 8,
                  app_name: str = "reelflow", extra: dict | None = None) -> SparkSession:
    """A local session with the recommended settings (tests and laptops)."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def dealt(frame: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt by ``columns`` over as many tasks as the session's shuffles have partitions.

    For steps that keep much more in memory than they read: Spark does not merge these tasks into fewer,
    and what is then grouped by these and other columns needs no further shuffle.
    """
    return frame.repartition(int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory;
    the library never invents a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared work folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach")
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared work folder for one run's output."""
    return f"{checkpoint_root(spark)}/reelflow/{name}-{uuid.uuid4().hex[:12]}"
