"""Partition a corpus into size-bounded shards using extendible hashing.

Based on Fagin et al., "Extendible hashing" (1979). A bucket holds the documents whose id hashes
start with its prefix. A bucket splits on one more bit only when it exceeds the byte limit, so other
shards are unaffected as the corpus grows. A shard id is a leading 1 bit followed by the prefix:
shard 1 is the whole corpus, and shard ``n`` splits into ``2n`` and ``2n + 1``.

This module uses only built-in Spark functions, and stores the shard directory as a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.corpus import deduplicate_by_key
from clicktide.llm.scratch import workspace
from clicktide.sources.folders import materialize

_HASH_BITS = 60
_BITS_PER_PASS = 12
_ID_BYTES = 8


def document_bytes() -> Column:
    """Return a document's size in bytes: its UTF-8 text, if any, plus its id."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + _ID_BYTES


def write_shards(
    documents_df: DataFrame, output_dir: str, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Write the documents as one file per shard and return the written documents and directory.

    Creates ``<output_dir>/documents`` with the input columns plus ``shard``, replacing any existing
    column of that name. ``<output_dir>/directory`` has ``shard, depth, n_documents, n_bytes`` for
    every non-empty shard. A shard holds up to and including ``max_bytes``, unless it consists of a
    single larger document, which is never split.

    Shard assignment depends only on ids and sizes, so duplicate texts and large sources are spread
    evenly. Null text is treated as empty. Rows are deduplicated by id with ``deduplicate_by_key``.
    Empty input produces empty tables.
    """
    spark = documents_df.sparkSession
    documents_df = deduplicate_by_key(documents_df).drop("shard")
    with workspace(spark, "shards") as scratch_dir:
        directory_df = _build_directory(documents_df, max_bytes, scratch_dir)
        directory_df.write.parquet(f"{output_dir}/directory")
        directory_df = spark.read.schema(directory_df.schema).parquet(
            f"{output_dir}/directory"
        )
        sharded_df = look_up_shards(documents_df, directory_df)
        partitioned_df = sharded_df.repartition("shard").sortWithinPartitions(
            "shard", "doc_id"
        )
        partitioned_df.write.partitionBy("shard").parquet(f"{output_dir}/documents")
    return (
        spark.read.schema(sharded_df.schema).parquet(f"{output_dir}/documents"),
        directory_df,
    )


def look_up_shards(df: DataFrame, directory_df: DataFrame) -> DataFrame:
    """Add the ``shard`` for each row's ``doc_id``, or null if that bucket is empty.

    The directory is indexed by hash prefixes at the depth of its deepest shard, and a shallower
    shard fills every slot under its prefix. The index has one page per twelve bits of depth, so a
    single deep shard cannot cause a row explosion. A page is broadcast only if Spark estimates that
    it is small enough.
    """
    page = F.ceil(F.col("depth") / _BITS_PER_PASS)
    pages = directory_df.groupBy(page).agg(F.min("depth"), F.max("depth")).collect()
    df = df.drop("shard").select(F.struct("*").alias("row"), _path().alias("path"))
    df = df.withColumn("shard", F.lit(None).cast("bigint"))
    for _, min_depth, max_depth in pages:
        n_slots = F.expr(f"shiftleft(1L, {max_depth} - depth)")
        slot = F.explode(
            F.sequence(F.col("shard") * n_slots, (F.col("shard") + 1) * n_slots - 1)
        )
        lookup_df = directory_df.filter(F.col("depth").between(min_depth, max_depth))
        lookup_df = lookup_df.select(slot.alias("slot"), F.col("shard").alias("found"))
        df = df.withColumn("slot", _hash_prefix(F.col("path"), max_depth)).join(
            lookup_df, "slot", "left"
        )
        df = df.select("row", "path", F.coalesce("shard", "found").alias("shard"))
    return df.select("row.*", "shard")


def _build_directory(
    documents_df: DataFrame, max_bytes: int, scratch_dir: str
) -> DataFrame:
    """Build the shard directory. Each pass sizes the next few depths under the oversized buckets."""
    sizes_df = documents_df.select(
        _path().alias("path"), document_bytes().alias("n_bytes")
    )
    sizes_df = materialize(sizes_df, scratch_dir)
    sibling_window = Window.partitionBy(F.shiftright("shard", 1))

    def must_split(n_documents: Column, n_bytes: Column) -> Column:
        return (n_bytes > max_bytes) & (n_documents > 1)

    is_parent_split = must_split(
        F.sum("n_documents").over(sibling_window), F.sum("n_bytes").over(sibling_window)
    )
    needs_split = must_split(F.col("n_documents"), F.col("n_bytes")) & (
        F.col("depth") < _HASH_BITS
    )
    shard_dfs, min_depth = [], 0
    for max_depth in range(_BITS_PER_PASS, _HASH_BITS + 1, _BITS_PER_PASS):
        buckets_df = _compute_bucket_sizes(sizes_df, min_depth, max_depth).withColumn(
            "exists", is_parent_split
        )
        buckets_df = buckets_df.filter(F.col("exists") | (F.col("depth") == 0)).drop(
            "exists"
        )
        buckets_df = materialize(buckets_df, scratch_dir)
        shard_dfs.append(buckets_df.filter(~needs_split))
        oversized_df = buckets_df.filter(
            needs_split & (F.col("depth") == max_depth)
        ).select("shard")
        if oversized_df.isEmpty():
            break
        join_condition = _hash_prefix(F.col("path"), max_depth) == F.col("shard")
        sizes_df = materialize(
            sizes_df.join(oversized_df, join_condition, "semi"), scratch_dir
        )
        min_depth = max_depth + 1
    return reduce(DataFrame.union, shard_dfs)


def _compute_bucket_sizes(
    sizes_df: DataFrame, min_depth: int, max_depth: int
) -> DataFrame:
    """Compute bucket sizes at ``max_depth`` and roll them up to each depth from ``min_depth``."""
    return (
        sizes_df.groupBy(_hash_prefix(F.col("path"), max_depth).alias("deepest"))
        .agg(F.count("*").alias("n_documents"), F.sum("n_bytes").alias("n_bytes"))
        .withColumn("depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth))))
        .groupBy(
            F.expr(f"shiftright(deepest, {max_depth} - depth)").alias("shard"), "depth"
        )
        .agg(
            F.sum("n_documents").alias("n_documents"), F.sum("n_bytes").alias("n_bytes")
        )
    )


def _path() -> Column:
    """Return the hash bits of the document id, prefixed with a 1 bit."""
    id_hash = F.xxhash64(F.col("doc_id").cast("bigint"))
    return F.shiftrightunsigned(id_hash, 64 - _HASH_BITS) + (1 << _HASH_BITS)


def _hash_prefix(hash_path: Column, depth: int) -> Column:
    return F.shiftright(hash_path, _HASH_BITS - depth)
