"""Session settings and the shared work folder.

Order times are wall-clock text with no zone; the jobs keep that wall-clock
value in TIMESTAMP columns, which only round-trips when the session time zone
is UTC. ``use_utc`` pins it. Scratch data (checkpoints, models, result tables)
lives under the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

WORK_SUBDIR = "geodemand"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC so wall-clock timestamps stay unshifted."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster configured, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    return value or None


def work_root(spark: SparkSession) -> str:
    """Root folder for this package's tables, models and stream checkpoints.

    It is a sub-folder of ``spark.checkpoint.dir`` when the cluster sets one,
    otherwise of the SQL warehouse folder, which is shared storage by design.
    """
    base = checkpoint_dir(spark)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/" + WORK_SUBDIR
