"""Test the layout of token files and compare their token ids with the tokenizer's output."""

import random
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm import token_files
from clicktide.llm.corpus import DOCUMENTS, get_tokenizer_path
from clicktide.llm.queries import BYTE_TOKENIZER, compute_token_file_checksums
from clicktide.llm.token_files import TokenFileLayout, TokenFiles
from clicktide.session import with_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    get_executed_plan,
)
from tests.support import collect_sorted_rows

TOKENIZER_PATH = get_tokenizer_path(BYTE_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
ENCODER = token_files._CachingEncoder(TOKENIZER.to_str())
EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\xa0  　'.,sSé日1²",
    "'ll",
    "<|endoftext|>",
    "word",
]


def ids_of(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=4,
    )
)
@example(["\n\n", "0"])
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = ENCODER.encode(pa.array(texts, pa.string()))
    assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == list(
        map(ids_of, texts)
    )


@pytest.mark.parametrize(
    "encoding, stored_as", [("dictionary", "DICTIONARY"), ("delta", "DELTA")]
)
def test_round_trip_order_and_layout(spark, tmp_path, encoding, stored_as):
    rng = random.Random(1)
    texts = [generate_random_text(rng, 40) for _ in range(2000)] + [
        generate_random_text(rng, 40_000),
        *EDGE_CASE_TEXTS,
    ]
    files = TokenFiles(spark, str(tmp_path))
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        layout = TokenFileLayout(encoding, row_group_bytes=16_000, page_rows=10)
        files.write(documents(spark, texts).repartition(3), TOKENIZER_PATH, 2, layout)
    expected = [[*ids_of(text), 2] for text in texts]
    offsets = [0, *accumulate(map(len, expected))]
    assert collect_sorted_rows(files.index()) == [
        (n, offsets[n], len(ids)) for n, ids in enumerate(expected)
    ]

    parts = [pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))]
    assert [ids for part in parts for ids in part.read()["ids"].to_pylist()] == expected
    assert len(parts) > 1 and parts[0].num_row_groups > 1
    doc_ids, _, ids = map(parts[0].metadata.row_group(0).column, range(3))
    assert doc_ids.has_column_index and ids.has_offset_index
    assert stored_as in " ".join(ids.encodings)

    lookup_plan = get_executed_plan(
        files.tokens().filter("doc_id = 7").select("n_tokens")
    )
    assert (
        "EqualTo(doc_id,7)" in lookup_plan
        and "ids" not in lookup_plan.partition("ReadSchema")[2]
    )
    all_tokens = [token for ids in expected for token in ids]
    range_rows = collect_sorted_rows(files.stretch(500, 1500))
    assert [token for *_, ids in range_rows for token in ids] == all_tokens[500:1500]
    assert files.stretch(len(all_tokens), len(all_tokens) + 9).isEmpty()


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark, tmp_path):
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = ["It's  A test, isn't it?", *EDGE_CASE_TEXTS]
    files = TokenFiles(spark, str(tmp_path))
    files.write(documents(spark, texts).coalesce(1), path, 49_407)
    tokenizer = Tokenizer.from_file(path)
    expected = [(n, [*ids_of(text, tokenizer), 49_407]) for n, text in enumerate(texts)]
    assert collect_sorted_rows(files.tokens(), "doc_id", "ids") == expected


def test_corpus_checksums_match_crc32_of_token_ids(spark, small_data):
    expected, offset = [], 0
    for doc_id, text in collect_sorted_rows(
        DOCUMENTS.load(spark, small_data), "doc_id", "text"
    ):
        ids = [*ids_of(text), 2]
        expected.append(
            (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        offset += len(ids)
    assert (
        collect_sorted_rows(compute_token_file_checksums(spark, small_data)) == expected
    )
