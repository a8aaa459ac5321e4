"""Stored tables: whole-table replacement that readers never see half-written.

A replace writes the new contents into a fresh hidden version folder and then
commits it by creating a small marker file named after the version.  Readers
take the newest committed version, so a reader sees either the old table or
the new one, never a mix, and no row of an older build is visible after a
rebuild.  Older version folders are left in place for readers still scanning
them.  A table can also have a name in the session's catalogue, which always
shows the newest version to every session and tool that uses the catalogue.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import shared_dir

_COMMITS = "_commits"
_VERSION_PREFIX = "_v"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically (fails if it already exists)."""
    fs, hpath = hadoop_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match the pattern."""
    fs, hpath = hadoop_path(spark, pattern)
    return [str(s.getPath().toString()) for s in fs.globStatus(hpath) or []]


def rename(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a folder; atomic on HDFS and local file systems."""
    fs, src = hadoop_path(spark, source)
    _, dst = hadoop_path(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(src, dst))


def is_name(path: str) -> bool:
    """Whether this names a catalogue table (``table`` or ``db.table``) and not a folder."""
    return "/" not in path and ":" not in path


def replace_table(df: DataFrame, path: str, name: str | None = None) -> DataFrame:
    """Replace the table at ``path`` as a whole with ``df`` and return what was stored.

    With ``name``, or a plain name for ``path``, the catalogue's table of that
    name has the new contents too.  It changes in one step: a reader gets the old
    contents until then and the new ones from then on.  A table given by name
    alone is stored in the shared folder.
    """
    spark = df.sparkSession
    if is_name(path):
        name, path = path, f"{shared_dir(spark)}/cartwheel/tables/{path}"
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    folder = f"{path}/{_VERSION_PREFIX}{version}"
    df.write.mode("errorifexists").parquet(folder)
    write_marker(spark, f"{path}/{_COMMITS}/{version}")
    if name:
        quoted = ".".join(f"`{part}`" for part in name.replace("`", "``").split("."))
        spark.sql(f"CREATE OR REPLACE VIEW {quoted} AS SELECT * FROM parquet.`{folder.replace('`', '``')}`")
    return spark.read.parquet(folder)


def current_version(spark: SparkSession, path: str) -> str | None:
    commits = list_names(spark, f"{path}/{_COMMITS}")
    return commits[-1] if commits else None


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a replaced table, or a catalog table given by name.

    A plain name without a folder separator or scheme (``db.table``) is read
    from the session catalog.
    """
    if is_name(path):
        return spark.table(path)
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.parquet(f"{path}/{_VERSION_PREFIX}{version}")


def append_batch_once(df: DataFrame, path: str, batch_id: int | str, partition_by: Sequence[str] = ()) -> bool:
    """Append one micro-batch to the table at ``path`` exactly once.

    The batch is written to a hidden staging folder and renamed into place as
    ``batch=<id>``; a batch whose folder already exists (a replay after a
    failure before the checkpoint commit) is skipped, so neither this table
    nor a stream reading it sees the rows twice.  Returns whether it wrote.
    """
    spark = df.sparkSession
    target = f"{path}/batch={batch_id}"
    if exists(spark, target):
        return False
    staging = f"{path}/_staging/{batch_id}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staging)
    if not rename(spark, staging, target) and not exists(spark, target):
        raise OSError(f"batch {batch_id} could not be moved into place at {target}")
    return True


def run_through(batch: DataFrame) -> None:
    """Compute a batch without storing it: the state of a streaming aggregation is only saved if its batch runs."""
    batch.write.format("noop").mode("overwrite").save()


def read_batch(spark: SparkSession, path: str, batch_id: int | str) -> DataFrame:
    """Rows of one batch stored with ``append_batch_once``."""
    return spark.read.parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a table written with ``append_batch_once``, without the batch column."""
    names = [f.name for f in schema.fields]
    if not any(n.startswith("batch=") for n in list_names(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch=*").select(*names)
