"""Tests for language identification on held-out texts."""

import random

import pytest
from pyspark.sql import functions as F

from clicktide.llm.corpus import DOCUMENTS
from clicktide.llm.language_id import fit_languages, identify_languages
from clicktide.llm.queries import document_languages
from tests.llm.support import documents, generate_random_text
from tests.support import collect_sorted_rows

VOCABULARIES = {
    lang: generate_random_text(random.Random(lang), 300).split()
    for lang in ("aa", "bb", "cc")
}


def generate_text(rng, lang, n_words):
    return " ".join(rng.choices(VOCABULARIES[lang], k=n_words))


def predict_languages(spark, texts, dictionaries):
    predictions = identify_languages(documents(spark, texts), dictionaries)
    return collect_sorted_rows(predictions, "doc_id", "lang_pred", "score", "rejected")


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, lang, 60), lang)
        for lang in ["aa"] * 400 + ["bb", "cc"] * 60
    ]
    rows += [rows[0]] * 300 + [(None, "dd"), ("123", "dd"), ("no label", None)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(labelled):
    dictionaries = fit_languages(labelled, sample_rows=20, row_bytes=100)
    assert list(dictionaries) == ["aa", "bb", "cc"]
    assert all(1900 < len(text) <= 20 * 101 for text in dictionaries.values())
    assert fit_languages(labelled.distinct().repartition(3), 20, 100) == dictionaries
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_languages(labelled, max_languages=2)


def test_classifies_full_text_and_rejects_mixed_languages(spark, labelled):
    rng = random.Random(2)
    texts = [generate_text(rng, "bb", 8), generate_text(rng, "cc", 40).upper()]
    texts += [f"{generate_text(rng, 'aa', 2000)} {generate_text(rng, 'cc', 50_000)}"]
    texts += [
        f"{generate_text(rng, 'bb', 2000)} {generate_text(rng, 'cc', 2000)}",
        None,
        "",
        "12 + 3 = 15",
    ]
    predictions = predict_languages(spark, texts, fit_languages(labelled, 60))
    outcomes = [(lang, rejected) for _, lang, _, rejected in predictions]
    assert outcomes[:3] == [("bb", False), ("cc", False), ("cc", False)]
    assert outcomes[3] in [("bb", True), ("cc", True)]
    assert [row[1:] for row in predictions[4:]] == [("und", 0, True)] * 3


@pytest.mark.parametrize(
    "dictionaries, verdict",
    [
        ({"b": b"the same text", "a": b"the same text"}, ("a", 0, True)),
        ({"b": b"x"}, ("b", 1, False)),
        ({}, ("und", 0, True)),
    ],
)
def test_handles_ties_and_fewer_than_two_languages(spark, dictionaries, verdict):
    assert predict_languages(spark, ["t"], dictionaries) == [(0, *verdict)]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, medium_data, tmp_path
):
    corpus = DOCUMENTS.load(spark, medium_data)
    predictions = document_languages(spark, medium_data).cache()
    scored_docs = predictions.join(corpus, "doc_id")
    accuracy = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    assert scored_docs.filter("held_out").select(accuracy).first()[0] > 0.96
    assert predictions.filter(~F.col("score").between(0, 1)).isEmpty()
    wrong_label = F.when(F.col("held_out"), "xx").otherwise(F.col("lang"))
    scored_docs.withColumn("lang", wrong_label).write.parquet(
        DOCUMENTS.path_in(str(tmp_path))
    )
    assert collect_sorted_rows(
        document_languages(spark, str(tmp_path))
    ) == collect_sorted_rows(predictions)
