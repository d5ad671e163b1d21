"""Test document operators on null and duplicate ids, conflicting column names and empty input."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from clicktide.llm.corpus import get_tokenizer_path
from clicktide.llm.decontamination import find_contamination
from clicktide.llm.jaccard_join import jaccard_join
from clicktide.llm.language_id import identify_languages
from clicktide.llm.licenses import scan_licenses
from clicktide.llm.lm_scoring import cross_entropy_difference
from clicktide.llm.queries import BYTE_TOKENIZER, PIECE_MODEL
from clicktide.llm.repeated_spans import remove_repeated_spans
from clicktide.llm.sentence_pieces import encode_pieces
from clicktide.llm.sharding import write_shards
from clicktide.llm.token_files import TokenFiles
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows

CONFLICTING_COLUMN_NAMES = """
    id row path slot found shard block bucket key words labels score kept spans n_removed n_words
    n_links class_id ids start count is_mark lang_pred
""".split()


def tokens_of(corpus, folder):
    files = TokenFiles(corpus.sparkSession, folder)
    files.write(corpus, get_tokenizer_path(BYTE_TOKENIZER), 2)
    return files.checksums()


def contamination_of(corpus, _):
    return find_contamination(
        corpus, corpus.sparkSession.sql("SELECT 1 item_id, 'the mit' text")
    )


OPERATORS = {
    "jaccard": lambda corpus, _: jaccard_join(corpus),
    "tokens": tokens_of,
    "licenses": lambda corpus, _: scan_licenses(corpus),
    "scores": lambda corpus, _: cross_entropy_difference(
        corpus, corpus.filter("doc_id < 2")
    ),
    "pieces": lambda corpus, _: encode_pieces(corpus, get_tokenizer_path(PIECE_MODEL)),
    "shards": lambda corpus, folder: write_shards(corpus, folder, 100)[0],
    "repeats": lambda corpus, _: remove_repeated_spans(corpus, 12),
    "contamination": contamination_of,
    "languages": lambda corpus, _: identify_languages(
        corpus, {"a": b"under the mit", "b": b"x"}
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_dirty_and_clean_input_give_same_result(spark, tmp_path, name):
    def apply_operator(corpus):
        return OPERATORS[name](corpus, str(tmp_path / uuid4().hex))

    texts = ["under the MIT license"] * 2 + [
        "a text that occurs once",
        *EDGE_CASE_TEXTS,
    ]
    clean_df = documents(spark, texts).coalesce(2)
    dirty_rows = [
        (None, texts[2]),
        (None, None),
        (2, texts[2]),
        (2, "a lesser text"),
        (2, None),
    ]
    dirty_df = clean_df.union(
        spark.createDataFrame(dirty_rows, clean_df.schema).coalesce(1)
    )
    dirty_df = dirty_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.create_map(F.lit("a"), F.lit(1)))
    )
    expected = apply_operator(clean_df)
    assert collect_sorted_rows(expected, "doc_id") == [(n,) for n in range(len(texts))]
    assert collect_sorted_rows(
        apply_operator(dirty_df), *expected.columns
    ) == collect_sorted_rows(expected)
    empty_result = apply_operator(clean_df.limit(0))
    assert empty_result.dtypes == expected.dtypes and empty_result.isEmpty()
