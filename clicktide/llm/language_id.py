"""Compression-based language identification.

Each language is modelled as a Zstandard raw-content dictionary, i.e. sample text in that language.
A text is assigned the language whose dictionary compresses it best (Benedetto, Caglioti and Loreto,
"Language trees and zipping", 2002). The prediction is rejected if the runner-up is too close.
Classification is case-insensitive.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm.batches import MEBIBYTE
from clicktide.llm.corpus import deduplicate_by_key

UNDETERMINED = "und"

# Texts are compressed in chunks of this size. Without chunking, a long text would soon act as its
# own dictionary, and the margin between languages would shrink as the text gets longer.
_CHUNK_BYTES = 4096
_EMPTY_FRAME_BYTES = 9
_MAX_MODEL_BYTES = 256 * MEBIBYTE


def fit_languages(
    labelled: DataFrame,
    sample_rows: int = 1024,
    row_bytes: int = 256,
    max_languages: int = 500,
) -> dict[str, bytes]:
    """Build a compression dictionary for each language from ``text, lang`` rows.

    Each dictionary uses up to ``sample_rows`` distinct texts, sampled by text hash, and takes
    ``row_bytes`` from the middle of each. More than ``max_languages`` labels raises ``ValueError``,
    so these three limits bound the data collected to the driver. Rows with no label or no letters
    are ignored.
    """
    sample_key = (F.shiftrightunsigned(F.xxhash64("text"), 11) / 2.0**53).alias("luck")
    valid_rows = labelled.filter(F.isnotnull("lang") & _has_letter(F.col("text")))
    valid_rows = valid_rows.select(
        F.col("lang").cast("string"), F.col("text").cast("binary"), sample_key
    )
    distinct_counts = valid_rows.groupBy("lang").agg(F.approx_count_distinct("luck"))
    counts_by_lang = dict(distinct_counts.take(max_languages + 1))
    if len(counts_by_lang) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    if not counts_by_lang:
        return {}
    # Downsample each language to about twice the sample size to keep the window partitions small.
    rates = F.lit([2 * sample_rows / n_texts for n_texts in counts_by_lang.values()])
    sample_rate = F.map_from_arrays(F.lit(list(counts_by_lang)), rates)[F.col("lang")]
    excerpt_start = (
        F.greatest(F.shiftright(F.length("text") - row_bytes, 1), F.lit(0)) + 1
    )
    sample = (
        valid_rows.filter(F.col("luck") < sample_rate)
        .groupBy("lang", "luck")
        .agg(F.min(F.substring("text", excerpt_start, row_bytes)).alias("excerpt"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("luck"))
        )
        .filter(F.col("rank") <= sample_rows)
    )
    excerpts_by_lang: dict[str, list[bytes]] = {}
    for lang, _, excerpt in sorted(sample.select("lang", "rank", "excerpt").collect()):
        excerpts_by_lang.setdefault(lang, []).append(excerpt)
    return {
        lang: _lowercase_utf8(b"\n".join(excerpts))
        for lang, excerpts in excerpts_by_lang.items()
    }


def identify_languages(
    documents: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.02,
    level: int = 5,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` columns, replacing any with the same names.

    Predictions use the full text and no other column. ``score`` is the margin: the best language's
    relative reduction in compressed size over the runner-up, or 1 if there is only one dictionary.
    A document scoring below ``min_margin`` is rejected but keeps its predicted language. Ties go to
    the language that sorts first.

    If the text is null or has no letters, or ``dictionaries`` is empty, the document is labelled
    ``und`` with score 0 and rejected. Ids are handled as in ``deduplicate_by_key``. Empty input
    gives empty output.
    """
    if sum(map(len, dictionaries.values())) > _MAX_MODEL_BYTES:
        raise ValueError(f"the dictionaries exceed {_MAX_MODEL_BYTES} bytes")
    broadcast_dicts = documents.sparkSession.sparkContext.broadcast(dict(dictionaries))

    @F.arrow_udf("lang string, margin double")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(text, level)
            for lang, text in broadcast_dicts.value.items()
        }
        for texts in batches:
            predictions = [
                _predict_language(_lowercase_utf8(text.as_py() or b""), compressors)
                for text in texts
            ]
            yield pa.array(
                predictions, pa.struct({"lang": pa.string(), "margin": pa.float64()})
            )

    text = F.when(_has_letter(F.col("text")), F.col("text").cast("binary"))
    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice.
    scored = deduplicate_by_key(documents).withColumn(
        "score", classify.asNondeterministic()(text)
    )
    lang = F.col("score.lang")
    margin = F.col("score.margin")
    return scored.withColumns(
        {
            "lang_pred": F.coalesce(lang, F.lit(UNDETERMINED)),
            "score": margin,
            "rejected": lang.isNull() | (margin < min_margin),
        }
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _lowercase_utf8(text: bytes) -> bytes:
    return text.decode(errors="ignore").lower().encode()


def _build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # Use the same compression parameters for every language, regardless of dictionary size.
    params = zstandard.ZstdCompressionParameters.from_level(
        level, source_size=MEBIBYTE // 2, min_match=4
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _predict_language(
    text: bytes, compressors: Mapping[str, zstandard.ZstdCompressor]
) -> tuple[str | None, float]:
    if not text or not compressors:
        return None, 0.0
    chunks = [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]
    (best_size, best_lang), *runners_up = sorted(
        (
            sum(
                len(compressor.compress(chunk)) - _EMPTY_FRAME_BYTES for chunk in chunks
            ),
            lang,
        )
        for lang, compressor in compressors.items()
    )
    return best_lang, 1 - best_size / runners_up[0][0] if runners_up else 1.0
