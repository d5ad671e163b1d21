"""Test the corpus pipeline on synthetic documents that exercise each stage."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicktide.llm.corpus import BENCHMARK, DOCUMENTS, get_tokenizer_path
from clicktide.llm.queries import PIECE_MODEL
from clicktide.llm.sentence_pieces import decode_pieces
from tests.llm.support import apply_random_edits, generate_random_text
from tests.support import collect_sorted_rows, write_feed

RNG = random.Random(1)
VOCABULARIES = {
    "aa": generate_random_text(RNG, 200, "abcdefé").split(),
    "bb": generate_random_text(RNG, 200, "uvwxyz").split(),
}


def generate_text(n_words, lang="aa"):
    return " ".join(RNG.choices(VOCABULARIES[lang], k=n_words))


def make_document(doc_id, text, lang="aa"):
    return doc_id, text, lang, None, len(text) if text else None


PASSAGE = generate_text(100)
ITEM = generate_text(30)
HEAD = generate_text(50)
TAIL = generate_text(50)
CLEAN = [
    make_document(n, generate_text(200, lang), lang)
    for n, lang in enumerate(["aa", "bb"] * 15)
]
CLEAN += [
    make_document(30, generate_text(30_000)),
    make_document(31, generate_text(99, "bb"), None),
]
UNREADABLE = [
    make_document(40, None),
    make_document(41, ""),
    make_document(42, "12 + 3"),
]
NEAR_DUPLICATES = [
    make_document(50, CLEAN[0][1]),
    make_document(51, apply_random_edits(RNG, CLEAN[2][1], 1)),
]
REPEATED_PASSAGE_DOCS = [
    make_document(60, f"{HEAD}.{PASSAGE}"),
    make_document(61, f"{PASSAGE}!{TAIL}"),
]
REPEATED_PASSAGE_DOCS += [make_document(62, PASSAGE)]
CONTAMINATED = [make_document(70, f"{generate_text(100)} {ITEM}")]
CORPUS = CLEAN + UNREADABLE + NEAR_DUPLICATES + REPEATED_PASSAGE_DOCS + CONTAMINATED
DIRTY_CORPUS = [*CORPUS, CLEAN[4], make_document(None, CLEAN[6][1])]
TRIMMED = [make_document(60, f"{HEAD}."), make_document(61, f"!{TAIL}")]

EXPECTED_STAGE_CHANGES = {
    "language_id": ([*UNREADABLE, CLEAN[31]], [make_document(31, CLEAN[31][1], "bb")]),
    "near_duplicates": (NEAR_DUPLICATES, []),
    "decontamination": (CONTAMINATED, []),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_feed(corpus_dir, DOCUMENTS, DIRTY_CORPUS)
    write_feed(corpus_dir, BENCHMARK, [(1, ITEM), (2, None)])
    return str(corpus_dir)


def apply_stage(spark, data_dir, name, rows):
    conflicting_columns = dict.fromkeys(
        ["kept", "rejected", "lang_pred", "contaminated", "ids"], F.lit("x")
    )
    docs = DOCUMENTS.from_rows(spark, rows).withColumns(conflicting_columns)
    return dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)


@pytest.mark.parametrize("name", EXPECTED_STAGE_CHANGES)
def test_filter_stage_changes_only_expected_documents(spark, data_dir, name):
    dropped, added = EXPECTED_STAGE_CHANGES[name]
    expected = sorted([row for row in CORPUS if row not in dropped] + added)
    assert (
        collect_sorted_rows(apply_stage(spark, data_dir, name, DIRTY_CORPUS))
        == expected
    )


def test_removes_repeated_passages_and_updates_lengths(spark, data_dir):
    rows = [row for row in DIRTY_CORPUS if row not in NEAR_DUPLICATES]
    trimmed = apply_stage(spark, data_dir, "repeated_passages", rows)
    assert collect_sorted_rows(trimmed) == CLEAN + UNREADABLE + TRIMMED + CONTAMINATED


def test_removes_fifty_repeated_words_regardless_of_byte_length(spark, data_dir):
    at_threshold = " ".join(f"a{n}" for n in range(50))
    too_short = " ".join(f"b{n}" for n in range(49))
    texts = [
        f"one {at_threshold} two",
        f"three {at_threshold} four",
        f"({at_threshold})",
        f"x {too_short}",
        f"y {too_short}",
    ]
    rows = [make_document(n, text) for n, text in enumerate(texts)]
    trimmed = apply_stage(spark, data_dir, "repeated_passages", rows)
    assert collect_sorted_rows(trimmed) == [
        make_document(0, "one  two"),
        make_document(1, "three  four"),
        *rows[3:],
    ]


def test_final_stage_encodes_every_document(spark, data_dir):
    encoded = apply_stage(spark, data_dir, "sentence_pieces", DIRTY_CORPUS)
    assert collect_sorted_rows(encoded, "doc_id", "lossless") == [
        (row[0], True) for row in CORPUS
    ]


def test_all_stages_handle_empty_input(spark, data_dir):
    docs = DOCUMENTS.from_rows(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == list(DOCUMENTS.columns.items())
        docs = stage(spark, docs, data_dir)
        assert docs.isEmpty()


def test_output_tokens_decode_to_cleaned_corpus(spark, data_dir, tmp_path):
    corpus_pipeline.main([data_dir, str(tmp_path / "tokens")])
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    decoded = decode_pieces(tokens, get_tokenizer_path(PIECE_MODEL))
    assert collect_sorted_rows(decoded) == [row[:2] for row in CLEAN + TRIMMED]
