"""Spark session defaults and the shared scratch location.

The engine runs on any SparkSession.  ``build_session`` is a convenience for
local runs and tests; on a cluster the session comes from the platform and only
``scratch_root`` is used, which reads the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes.  Dates are computed in UTC, AQE
# re-plans joins and aggregations at run time (including splitting skewed join
# partitions), and shuffle partitions are coalesced to fit the data.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # A JSON object that repeats a key keeps its last value, as most JSON
    # readers do, instead of failing to parse.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "clinark",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    The web UI stays off: batch jobs have no use for it.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (UTC dates above all)."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings cannot change on a running session; they only
            # tune performance, so a session that fixed them differently is fine.
            pass


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when it is unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    return current.rstrip("/") if current else None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback.rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables of this application.

    It lives under ``spark.checkpoint.dir`` so every executor can read what
    another wrote, and is namespaced by application id so concurrent
    applications never see each other's tables.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # In local mode the driver's disk is the only disk, so a private
        # temporary folder is shared by every task.
        base = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="clinark-"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    app = spark.sparkContext.applicationId or uuid.uuid4().hex
    return f"{base}/clinark-{app}"
