"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return only the columns of the documents table. Every stage drops rows with a null
``doc_id``, deduplicates by ``doc_id``, processes texts of any length without truncation, and
returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    get_tokenizer_path,
    deduplicate_by_key,
)
from clicktide.llm.decontamination import find_contamination
from clicktide.llm.jaccard_join import jaccard_join
from clicktide.llm.language_id import fit_languages, identify_languages
from clicktide.llm.passage_units import WORDS
from clicktide.llm.queries import PIECE_MODEL
from clicktide.llm.repeated_spans import remove_repeated_spans
from clicktide.llm.scratch import join_to_texts, workspace
from clicktide.llm.sentence_pieces import encode_pieces
from clicktide.llm.words import WORD_PATTERN
from clicktide.sources.folders import materialize, create_scratch_folder

PASSAGE_WORDS = 50


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the labelled languages.

    Texts that are null or contain no letters are dropped. If no row is labelled, the result is
    empty. A null ``lang`` is filled in with the predicted language.
    """
    docs = _deduplicate_documents(docs)
    accepted_docs = identify_languages(docs, fit_languages(docs)).filter(
        ~F.col("rejected")
    )
    return accepted_docs.withColumn("lang", F.coalesce("lang", "lang_pred")).select(
        *DOCUMENTS.columns
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates. Null texts never match."""
    docs = _deduplicate_documents(docs)
    return _exclude_documents(docs, jaccard_join(docs).filter(~F.col("kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all repeated passages of 50 or more words, and drop documents left with no words.

    ``n_chars`` is recomputed for trimmed texts. Other documents, including those with null text,
    are unchanged.
    """
    trimmed = remove_repeated_spans(
        docs.select(*DOCUMENTS.columns), PASSAGE_WORDS, unit=WORDS
    )
    was_trimmed = F.col("n_removed") > 0
    remaining_text = F.col("kept").cast("string")
    updated_columns = {
        "text": F.when(was_trimmed, remaining_text).otherwise(F.col("text")),
        "n_chars": F.when(was_trimmed, F.length(remaining_text)).otherwise(
            F.col("n_chars")
        ),
    }
    retained_docs = trimmed.filter(~was_trimmed | remaining_text.rlike(WORD_PATTERN))
    return retained_docs.withColumns(updated_columns).select(*DOCUMENTS.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    docs = _deduplicate_documents(docs)
    contamination = find_contamination(docs, BENCHMARK.load(spark, sf_dir))
    return _exclude_documents(docs, contamination.filter("contaminated"))


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents using SentencePiece with dropout.

    Returns ``doc_id, n_pieces, ids, lossless``. A null text produces no token ids.
    """
    return encode_pieces(docs, get_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentence_pieces", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output.

    The result is written to a new table at ``output``, or to shared scratch space by default.
    """
    output = output or f"{create_scratch_folder(spark, 'output')}/tokens"
    docs = DOCUMENTS.load(spark, sf_dir)
    *cleaning_stages, (_, last_stage) = STAGES
    with workspace(spark, "pipeline") as scratch_dir:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        tokens = last_stage(spark, docs, sf_dir)
        tokens.write.parquet(output)
    return spark.read.schema(tokens.schema).parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data_dir, args.output)


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs.select(*DOCUMENTS.columns))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return join_to_texts(docs, excluded_docs.select("doc_id"), "doc_id", "anti")


if __name__ == "__main__":
    main()
