"""Written tables and merged arrays that the corpus operators share."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import prepare, setting, shared_dir

# Rows per Arrow batch sent to Python: texts can be long, so batches stay short.
ARROW_ROWS = 512
# Parts in which arrays of all tasks are merged.
SLICES = 16
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def start(spark: SparkSession) -> SparkSession:
    """Apply the settings the corpus operators need: UTC and short Arrow batches."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_ROWS))
    return spark


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path in the shared folder for files this run writes."""
    return f"{shared_dir(spark)}/cartwheel/corpus/{name}-{uuid.uuid4().hex}"


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Shuffle files behind a write go once it is done, so a job of many steps holds those of one step at a time."""
    with setting(spark, _FREE_SHUFFLES, "true"):
        yield


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet in the shared folder and read it back, which cuts its lineage."""
    path = new_folder(frame.sparkSession, name)
    with shuffles_freed(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def merge_arrays(parts: DataFrame, add: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 empty: np.ndarray) -> np.ndarray:
    """Combine one packed array per task, all of the same fixed length, into one.

    ``parts`` holds a single binary column made by :func:`pack`.  Tasks merge one slice
    of the arrays each, so the driver receives every number once, however many arrays there are.
    """
    def cut(row) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(np.array_split(np.frombuffer(zlib.decompress(row[0]), dtype=kind), SLICES))

    kind = empty.dtype
    merged = dict(parts.rdd.flatMap(cut).reduceByKey(add, SLICES).mapValues(pack).collect())
    return np.concatenate([np.frombuffer(zlib.decompress(merged[i]), dtype=kind) for i in sorted(merged)]) if merged else empty


def pack(array: np.ndarray) -> bytes:
    return zlib.compress(array.tobytes(), 1)
