"""Compare SentencePiece encoding with the sentencepiece library and a reference BPE encoder."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clicktide.llm import sentence_pieces
from clicktide.llm.corpus import DOCUMENTS, get_tokenizer_path
from clicktide.llm.queries import PIECE_MODEL
from clicktide.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from clicktide.llm.words import GOLDEN_GAMMA, mix64
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_random_text
from tests.support import collect_sorted_rows

MODEL_PATH = get_tokenizer_path(PIECE_MODEL)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_file=MODEL_PATH)
MODEL = SentencePieceModel(MODEL_PATH)


def reference_bpe_encode(text, seed, dropout):
    symbols = dict(enumerate(f" {text}".replace(" ", "▁")))
    dropped_merges = set()
    while True:
        positions = list(symbols)
        merge_candidates = [
            (-REFERENCE_PROCESSOR.get_score(piece), left, right, piece)
            for left, right in zip(positions, positions[1:], strict=False)
            if (
                piece := REFERENCE_PROCESSOR.piece_to_id(symbols[left] + symbols[right])
            )
            and (left, piece) not in dropped_merges
        ]
        if not merge_candidates:
            return [
                REFERENCE_PROCESSOR.piece_to_id(symbol) for symbol in symbols.values()
            ]
        _, left, right, piece = min(merge_candidates)
        (merge_hash,) = mix64(
            np.array([(seed + left * int(GOLDEN_GAMMA)) % 2**64 ^ piece], np.uint64)
        )
        if int(merge_hash) < dropout * 2**64:
            dropped_merges.add((left, piece))
        else:
            symbols[left] += symbols.pop(right)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text(" -=\nthé日", max_size=200), max_size=4),
    st.floats(0, 1),
)
def test_encoding_matches_library_and_round_trips_with_any_dropout(texts, dropout):
    array = pa.array(texts, pa.string())
    seeds = np.arange(len(texts), dtype=np.uint64)
    for text, ids in zip(texts, MODEL.encode(array, seeds, 0).to_pylist(), strict=True):
        assert "▁" in text or ids == REFERENCE_PROCESSOR.encode(text)
    assert (
        MODEL.decode(MODEL.encode(array, seeds, dropout)).cast(pa.string()).to_pylist()
        == texts
    )


@pytest.mark.parametrize("dropout", [0, 0.1, 0.5, 1])
@pytest.mark.parametrize("symbols_per_agenda", [20, 10_000])
def test_dropout_is_determined_by_hash_of_each_merge(
    monkeypatch, dropout, symbols_per_agenda
):
    monkeypatch.setattr(sentence_pieces, "_SYMBOLS_PER_AGENDA", symbols_per_agenda)
    texts = ["the international   nationalisation " * 4]
    texts += ["nationalisation" * 9 + " " * 70 + "-" * 99]
    ids = MODEL.encode(
        pa.array(texts), np.array([7, 8], np.uint64), dropout
    ).to_pylist()
    assert ids == [
        reference_bpe_encode(text, seed, dropout) for seed, text in enumerate(texts, 7)
    ]


def test_corpus_encoding_matches_library_without_dropout(spark, small_data):
    corpus = DOCUMENTS.load(spark, small_data)
    expected = [
        (n, REFERENCE_PROCESSOR.encode(text))
        for n, text in collect_sorted_rows(corpus, "doc_id", "text")
    ]
    assert (
        collect_sorted_rows(
            encode_pieces(corpus, MODEL_PATH, dropout=0), "doc_id", "ids"
        )
        == expected
    )


def test_segmentation_depends_only_on_seed_and_document_and_round_trips(spark):
    texts = ["internationalisation of the language " * 20] * 3
    texts += [
        generate_random_text(random.Random(1), 60_000),
        "a" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    corpus = documents(spark, texts)
    encoded = encode_pieces(corpus, MODEL_PATH)
    rows = collect_sorted_rows(encoded)
    assert all(lossless and n_pieces == len(ids) for _, n_pieces, ids, lossless in rows)
    assert len({tuple(ids) for _, _, ids, _ in rows[:3]}) == 3
    assert [REFERENCE_PROCESSOR.decode(ids) for _, _, ids, _ in rows[:5]] == texts[:5]
    assert collect_sorted_rows(encode_pieces(corpus.repartition(2), MODEL_PATH)) == rows
    assert (
        collect_sorted_rows(encode_pieces(corpus.limit(1), MODEL_PATH, seed=1))
        != rows[:1]
    )
    assert collect_sorted_rows(decode_pieces(encoded, MODEL_PATH)) == [
        (n, t or "") for n, t in enumerate(texts)
    ]


def test_decodes_edge_case_id_lists(spark):
    word_id, lead_byte_id = REFERENCE_PROCESSOR.piece_to_id(["▁word", "<0xC3>"])
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, None, word_id, 2]),
        (3, [lead_byte_id]),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"), MODEL_PATH
    )
    assert collect_sorted_rows(decoded) == [
        (0, None),
        (1, ""),
        (2, "word word"),
        (3, "�"),
    ]
