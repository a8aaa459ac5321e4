"""Session settings and the storage root that jobs write under."""

from __future__ import annotations

import hashlib
import tempfile
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Version of the stored-table layout; a new version starts from empty tables
# and checkpoints instead of reading ones written in an older layout.
LAYOUT_VERSION = 6

# Settings the jobs rely on: UTC for every date and time, AQE for runtime
# re-planning of joins and skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cartwheel", **conf: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs.

    All dates and times are UTC, and lineage cuts (``DataFrame.checkpoint``)
    go to the shared checkpoint folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_dir(spark)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Set a runtime setting for a while; queries started in it keep it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Checkpoints, written tables and lineage cuts go here.  On a local master
    with no setting, a fresh private folder is made and registered; on a real
    cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="cartwheel-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def storage_root(spark: SparkSession, source_dir: str, scope: str = "shared") -> str:
    """Folder holding the tables and checkpoints a job builds from ``source_dir``.

    Each source folder gets its own root, so checkpoints of one data set never
    suppress loads of another.  ``scope`` separates jobs that keep their own
    streaming state: two jobs refreshing a table of the same name each own a
    copy with its own checkpoint, so neither sees the other's progress.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_dir(spark)}/cartwheel/layout-{LAYOUT_VERSION}/{digest}/{scope}"
