"""Corpus table schemas and deduplication by id.

Every operator in this package first drops rows with a null id and deduplicates the rest by id.
Columns that an operator does not reference never affect its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.sources.feeds import Feed

DOCUMENTS = Feed(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
EMBEDDINGS = Feed(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
BENCHMARK = Feed("benchmark", {"item_id": "bigint", "text": "string"})
LABELS = Feed("labels", {"doc_id": "bigint", "quality": "bigint", "toxic": "bigint"})


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the greatest ``order_col``.

    Eagerly scans the key column so that a table with unique keys is never shuffled.
    """
    df = df.filter(F.isnotnull(key))
    n_rows, n_keys = df.select(F.count(key), F.count_distinct(key)).first()
    if n_rows == n_keys:
        return df
    struct_df = df.select(F.struct("*").alias("row"))
    row = F.col("row")
    max_row = F.max_by(row, F.struct(row[order_col], F.to_json(row))).alias("chosen")
    return struct_df.groupBy(row[key]).agg(max_row).select("chosen.*")


def select_document_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, deduplicated by ``doc_id``."""
    return deduplicate_by_key(
        documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
