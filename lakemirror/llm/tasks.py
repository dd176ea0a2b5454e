"""Run NumPy code on texts inside Spark tasks, in batches of a few megabytes."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakemirror.scratch import create_temporary_folder

TEXT_BATCH_BYTES = 2 << 20
# Added to each row's text size so that batches of empty texts are also bounded.
ROW_OVERHEAD_BYTES = 128

_PACKAGE_DIR = Path(__file__).parent.parent
_ARCHIVE_NAME = "lakemirror-tasks.zip"
_contexts_with_library = weakref.WeakSet()
_DISTRIBUTION_LOCK = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Ship the library to executors so Python workers can import it without installing it."""
    context = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if context in _contexts_with_library or not _PACKAGE_DIR.is_dir():
            return
        folder = create_temporary_folder(spark, "code")
        folder.remove_when_application_ends()
        folder.publish(_ARCHIVE_NAME, _build_library_archive())
        context.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _contexts_with_library.add(context)


def _build_library_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def iter_text_batches(
    texts: pa.Array, slice_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield whole texts in order, in batches of about ``slice_bytes``. Nulls become empty strings."""
    texts = texts.fill_null("")
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_OVERHEAD_BYTES
    )
    split_points = np.flatnonzero(np.diff(cumulative_bytes // slice_bytes)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield texts[start:end]
    # The worker is reused across tasks and would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def per_text(
    rows: DataFrame,
    batch_fn: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    column: str = "text",
    slice_bytes: int = TEXT_BATCH_BYTES,
    by_length: bool = False,
) -> Column:
    """Apply ``batch_fn`` to batches of texts as an Arrow UDF and return a struct column.

    ``batch_fn`` returns the values of each field in ``schema``, one per text. If ``by_length`` is
    true, texts of similar length are batched together.
    """
    distribute_library(rows.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        results = map(batch_fn, iter_text_batches(texts, slice_bytes))
        batches = [
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    def apply_in_length_order(texts: pa.Array) -> pa.Array:
        order = pc.sort_indices(pc.binary_length(texts))
        return apply_in_batches(texts.take(order)).take(pc.sort_indices(order))

    return F.arrow_udf(
        apply_in_length_order if by_length else apply_in_batches, return_type
    )(sanitize_utf8(column))


def sanitize_utf8(column: str = "text") -> Column:
    """Cast the column to string, replacing invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.col(column).cast("string"))
