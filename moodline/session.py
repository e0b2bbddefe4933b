"""Session settings and the shared folder where stored tables and checkpoints live."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.moodline.warehouse"


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: days are UTC calendar days of naive UTC times."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def workspace(spark: SparkSession) -> str:
    """Root folder for stored tables, landing zones and checkpoints.

    Uses ``spark.moodline.warehouse`` when set, else a ``moodline`` folder under
    the cluster's shared ``spark.checkpoint.dir``. Only a local session without a
    checkpoint folder gets a fresh temporary one (as in tests); a cluster session
    must name a shared folder.
    """
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = _checkpoint_dir(spark)
    if not ckpt:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or spark.moodline.warehouse) to a shared folder"
            )
        ckpt = tempfile.mkdtemp(prefix="moodline-")
        spark.sparkContext.setCheckpointDir(ckpt)
    return ckpt.rstrip("/") + "/moodline"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"
