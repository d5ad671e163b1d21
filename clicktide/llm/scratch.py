"""Intermediate tables for jobs that shuffle a whole corpus more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from clicktide.session import with_settings
from clicktide.sources.folders import temporary_folder

# A step's shuffle files are not needed once its table is written. Without the first setting they
# remain until garbage collection, so the disk must hold the shuffle files of all steps at once.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Spark's defaults suit narrow numeric rows. Batches of thousands of texts use far too much memory.
SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "parquet.read.allocation.size": str(256 << 10),
    "parquet.block.size": str(32 << 20),
}


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory in shared scratch space for tables used only within the block."""
    conf = _LOW_DISK_CONF | SMALL_BATCH_CONF
    with with_settings(spark, conf), temporary_folder(spark, purpose) as scratch_dir:
        yield scratch_dir


def join_to_texts(
    texts_df: DataFrame, metadata_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join narrow metadata rows, at most one per document, to the documents.

    The metadata grows with the corpus, so it is never broadcast. A shuffle hash join builds on the
    metadata side and streams the texts, which avoids sorting them.
    """
    return texts_df.join(metadata_df.hint("shuffle_hash"), join_key, how)
