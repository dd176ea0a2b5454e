"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lakemirror.frames import observe_count
from lakemirror.storage import SMALL_ROW_GROUP_OPTIONS, TemporaryFolder, write_parquet

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_directory(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to local disk."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lakemirror-"))
    return context.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{get_shared_directory(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temporary_folder(spark: SparkSession, prefix: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_directory(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary table in shared storage and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, the
    table supports column pruning and has accurate size statistics, so Spark broadcasts it only if
    it really is small.
    """
    folder = create_temporary_folder(rows.sparkSession, "step")
    folder.remove_when_application_ends()
    return _write_and_reload(folder, rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block.

    A cached partition is read in full regardless of its size, whereas this table is read in splits
    of bounded size and supports column pruning.
    """
    with create_temporary_folder(rows.sparkSession, "step") as folder:
        yield _write_and_reload(folder, rows, **SMALL_ROW_GROUP_OPTIONS)


def materialize_with_count(
    rows: DataFrame, count_expr: str = "count(1)"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and evaluate the aggregate ``count_expr`` in the same pass."""
    rows, get_count = observe_count(rows, count_expr)
    return materialize(rows), get_count()


def _write_and_reload(folder: TemporaryFolder, rows: DataFrame, **options) -> DataFrame:
    path = f"{folder.path}/rows"
    write_parquet(rows, path, options=options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
