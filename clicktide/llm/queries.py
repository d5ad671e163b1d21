"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.batches import MEBIBYTE
from clicktide.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    EMBEDDINGS,
    LABELS,
    get_tokenizer_path,
)
from clicktide.llm.decontamination import find_contamination
from clicktide.llm.embedding_dedup import find_near_duplicate_vectors
from clicktide.llm.jaccard_join import jaccard_join
from clicktide.llm.language_id import fit_languages, identify_languages
from clicktide.llm.license_rules import BASE_RULES
from clicktide.llm.licenses import scan_licenses
from clicktide.llm.lm_scoring import cross_entropy_difference
from clicktide.llm.repeated_spans import remove_repeated_spans
from clicktide.llm.sentence_pieces import encode_pieces
from clicktide.llm.sharding import document_bytes, write_shards
from clicktide.llm.token_files import TokenFiles
from clicktide.sources.folders import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SHARD_BYTES = 32 * MEBIBYTE


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine similarity >= 0.98 within a label."""
    return find_near_duplicate_vectors(EMBEDDINGS.load(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class and link count at Jaccard >= 0.8 on 5-word shingles."""
    return jaccard_join(DOCUMENTS.load(spark, data_dir))


def compute_token_file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's offset, length and checksum."""
    token_files = TokenFiles(spark, create_scratch_folder(spark, "tokens"))
    token_files.write(
        DOCUMENTS.load(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER), END_ID
    )
    return token_files.checksums()


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the positions of the three most common statements."""
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_RULES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("bigint").alias("n_base"),
        F.array_min(base_detections["start"]).cast("bigint").alias("first_word"),
        F.array_max(base_detections["start"]).cast("bigint").alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "labels")).alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents against those labelled high-quality and non-toxic; lower is more similar."""
    trusted = LABELS.load(spark, data_dir).filter(
        (F.col("quality") == 1) & (F.col("toxic") == 0)
    )
    return cross_entropy_difference(DOCUMENTS.load(spark, data_dir), trusted)


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, verified by decoding."""
    return encode_pieces(
        DOCUMENTS.load(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shards of at most 32 MiB and return each document's shard."""
    documents = DOCUMENTS.load(spark, data_dir)
    sharded_documents, manifest = write_shards(
        documents, create_scratch_folder(spark, "shards"), SHARD_BYTES
    )
    shards = manifest.toDF("shard", "depth", "shard_documents", "shard_bytes")
    assignments = sharded_documents.select(
        "doc_id", document_bytes().alias("n_bytes"), "shard"
    )
    return assignments.join(shards, "shard").select(
        "doc_id", "n_bytes", *shards.columns
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 400-byte passages repeated anywhere in the corpus and return per-document results."""
    return remove_repeated_spans(DOCUMENTS.load(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word 13-gram overlap with the benchmark and the items matched."""
    contamination = find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest."""
    documents = DOCUMENTS.load(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predictions = identify_languages(
        documents, fit_languages(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
