"""Read a corpus directory: the documents and the tables used to build models and filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Files up to this size usually have a single row group, which cannot be split across tasks.
_SMALL_FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    data_dir: str

    def documents(self) -> DataFrame:
        """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._spread(self._read("documents"), "doc_id")

    def pages(self) -> DataFrame:
        """Read the web pages: ``page_id``, ``url`` and ``html``."""
        return self._spread(self._read("pages"), "page_id")

    def labels(self) -> DataFrame:
        """Read the ``quality`` labels (1 = good, 0 = bad) for a subset of ``doc_id`` values."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the ``item_id`` and ``text`` of test items that must be excluded from training."""
        return self._read("benchmark")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir.rstrip('/')}/{table}.parquet")

    def _spread(self, df: DataFrame, key: str) -> DataFrame:
        """Repartition ``df`` across all cores if it is read from a single small file."""
        if len(df.inputFiles()) > 1:
            return df
        metadata = df.select("_metadata.file_size").first()
        if metadata is None or metadata.file_size > _SMALL_FILE_BYTES:
            return df
        return df.repartition(self.spark.sparkContext.defaultParallelism, key)
