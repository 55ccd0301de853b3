"""Session settings the jobs rely on, and the shared scratch location."""

from __future__ import annotations

import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a session for these jobs should carry.  AQE re-plans joins against
# small metadata tables (file listings, ledger, calendars) into broadcasts only
# after measuring them, coalesces small shuffle partitions and splits skewed
# ones; UTC keeps every timestamp rendering stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "marketbars") -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Master and shuffle partitions are left to ``spark-submit`` and the
    cluster's defaults unless given here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


# Bars are stored in some 20 bytes each, and a task that sorts them needs over ten times that.
SORTED_SPLIT_BYTES = 32 << 20


@contextmanager
def sortable_splits(spark: SparkSession):
    """Within it, files are read in parts small enough for a task to sort in memory."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > SORTED_SPLIT_BYTES:
        spark.conf.set(name, str(SORTED_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``.  On a cluster it must name shared
    storage and is never invented here.  Only a local-mode session without the
    setting gets a fresh private folder, so single-machine runs work.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "reachable from every executor")
    root = tempfile.mkdtemp(prefix="marketbars-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    import uuid
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
