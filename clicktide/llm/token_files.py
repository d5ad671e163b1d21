"""Store the token ids of a corpus in Parquet files optimised for selective reads.

A token folder has two tables:

- ``tokens``: ``doc_id, n_tokens, ids`` sorted by ``doc_id``, across and within files. The list
  column is dictionary or delta encoded. Row groups have a fixed size, and the page index records
  the ``doc_id`` range of each small page, so a lookup by ``doc_id`` decodes only a few pages.
- ``index``: ``doc_id, start, n_tokens``, where ``start`` is the document's offset in the global
  token stream. It is derived from ``tokens`` without reading the ``ids`` column.
"""

from __future__ import annotations

import json
import string
import zlib
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktide.llm.batches import (
    MEBIBYTE,
    Batches,
    split_batches,
    get_data_and_offsets,
    counts_to_offsets,
    slice_bytes,
)
from clicktide.llm.corpus import select_document_texts
from clicktide.llm.scratch import SMALL_BATCH_CONF
from clicktide.operators.running import KeyedOrder, sum_before
from clicktide.session import with_settings
from clicktide.sources.folders import materialize

_TOKENS_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"
_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint"

_MAX_CACHE_BYTES = 32 * MEBIBYTE
_CHUNKS_PER_CALL = 512

_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.encode()
# A superset of the UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(33)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding, row group size and page size for token files."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * MEBIBYTE
    page_bytes: int = MEBIBYTE // 4
    page_rows: int = 128

    def writer_options(self) -> dict[str, str]:
        """Return options for Spark's Parquet writer. Format version 2 enables delta encoding."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be 'dictionary' or 'delta'")
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a token folder on any file system that Spark supports."""

    spark: SparkSession
    folder: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Tokenize each full text, append ``end_id`` and write the tables, which must not exist.

        ``tokenizer_path`` is a ``tokenizers`` JSON file; no special tokens are added. A null or
        empty text yields only ``end_id``. Documents are deduplicated as in ``deduplicate_by_key``,
        and empty input produces empty tables. Sorting happens before encoding because texts are
        smaller than their token ids.
        """
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        shared = self.spark.sparkContext.broadcast({"definition": definition})
        sorted_texts = (
            select_document_texts(documents)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        encoded = sorted_texts.mapInArrow(
            partial(_encode, shared=shared, end_id=end_id), _TOKENS_SCHEMA
        )
        with with_settings(self.spark, SMALL_BATCH_CONF):
            encoded.write.options(**layout.writer_options()).parquet(
                f"{self.folder}/tokens"
            )
        shared.destroy()

        lengths = KeyedOrder.of(
            self.tokens().select("doc_id", "n_tokens"), [], ["doc_id"]
        )
        index = lengths.with_running(start=sum_before(F.col("n_tokens"))).rows.fillna(
            {"start": 0}
        )
        index.select("doc_id", "start", "n_tokens").write.parquet(
            f"{self.folder}/index"
        )

    def tokens(self) -> DataFrame:
        """Read ``doc_id, n_tokens, ids``. ``doc_id`` filters prune files, row groups and pages."""
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.folder}/tokens")

    def index(self) -> DataFrame:
        """Read the index table: ``doc_id, start, n_tokens``."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id, start, ids`` for document slices in token range ``[start, stop)``."""
        slice_start = F.greatest("start", F.lit(start))
        slice_length = (
            F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        )
        overlapping_docs = self.index().filter(
            (F.col("start") < stop) & (slice_length > 0)
        )
        min_doc_id, max_doc_id = overlapping_docs.select(
            F.min("doc_id"), F.max("doc_id")
        ).first()
        tokens = (
            self.tokens()
            .filter(F.col("doc_id").between(min_doc_id, max_doc_id))
            .drop("n_tokens")
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        documents = tokens.join(overlapping_docs, "doc_id")
        return documents.select("doc_id", slice_start.alias("start"), ids.alias("ids"))

    def checksums(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids_crc32``, hashing ids as little-endian uint32."""
        schema = "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
        checksums = (
            self.tokens().select("doc_id", "ids").mapInArrow(_compute_checksums, schema)
        )
        with with_settings(self.spark, SMALL_BATCH_CONF):
            return materialize(self.index().drop("n_tokens").join(checksums, "doc_id"))


class _CachingEncoder:
    """A tokenizer wrapper with a size-bounded cache of token ids per distinct word."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.splits_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self.added_tokens = [token["content"] for token in config["added_tokens"]]
        self.chunks = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = get_data_and_offsets(texts)
        boundaries = self._cuts(texts, data, offsets)
        chunks = slice_bytes(data, boundaries).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct chunks, encoding and caching any cache misses."""
        if self.chunks.nbytes + self.ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half, since frequent words tend to be cached first.
            half = len(self.chunks) // 2
            self.chunks, self.ids = self.chunks[:half], self.ids[:half]
        matches = pc.index_in(self.chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.chunks) + np.arange(len(misses))
        batches = (
            misses.slice(n, _CHUNKS_PER_CALL)
            for n in range(0, len(misses), _CHUNKS_PER_CALL)
        )
        self.ids = pa.concat_arrays([self.ids, *map(self._ids_of, batches)])
        self.chunks = pa.concat_arrays([self.chunks, misses])
        return self.ids.take(cache_indices)

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return offsets where the byte-level pre-tokenizer splits regardless of context.

        Texts containing an added token are not split, nor are any texts for other tokenizer types.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.splits_words and len(data):
            raw = data.tobytes()
            is_boundary[:-2] = (
                _byte_mask(raw, b" \n")[:-1]
                & ~_byte_mask(raw, _WHITESPACE_LEAD_BYTES)[1:]
            )
            is_boundary[1:-1] |= (
                _byte_mask(raw, _LETTERS)[:-1] & _byte_mask(raw, _PUNCTUATION)[1:]
            )
            # The lookahead from a text's last byte reads into the next text, so it is not valid.
            is_boundary[offsets - 1] = False
            for token in self.added_tokens:
                for row in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        texts = [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        encoded = self.tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.fromiter(encoded.word_ids, int), np.arange(len(texts) + 1)
        )
        return pa.ListArray.from_arrays(offsets, np.fromiter(encoded.ids, np.int32))


def _byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def _encode(batches: Batches, shared: Broadcast, end_id: int) -> Batches:
    # Workers reuse their copy of a broadcast across tasks, which preserves the encoder's cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = _CachingEncoder(shared.value["definition"])
    for batch in split_batches(batches, 4 * MEBIBYTE):
        ids, offsets = shared.value["encoder"].encode(batch["text"])
        lengths = np.diff(offsets).astype(np.int64) + 1
        ids = pa.ListArray.from_arrays(
            counts_to_offsets(lengths), np.insert(ids, offsets[1:], end_id)
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_tokens": lengths, "ids": ids}
        )


def _compute_checksums(batches: Batches) -> Batches:
    for batch in batches:
        lengths = pc.list_value_length(batch["ids"]).cast(pa.int64())
        ids = batch["ids"].flatten().to_numpy().astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:stop])
            for start, stop in pairwise(counts_to_offsets(lengths))
        ]
        columns = [batch["doc_id"], lengths, pa.array(checksums, pa.int64())]
        yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_crc32"])
