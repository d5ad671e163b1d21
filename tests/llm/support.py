"""Synthetic texts and single-machine reference implementations for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

WORD_PATTERN = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!!",
    "!!!",
    "12 34",
    "x",
    "\x00 ▁   İK 😀 é 　 日本語",
]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def generate_random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnoé"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def words_of(text: str | None) -> list[bytes]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower())


def brute_force_classes(
    items: Sequence, are_linked: Callable
) -> list[tuple[int, int, int]]:
    """Return each item's index, its link count and the lowest index in its connected component."""
    n_links, class_ids = [0] * len(items), list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if are_linked(items[i], items[j]):
            n_links[i] += 1
            n_links[j] += 1
            low, high = sorted((class_ids[i], class_ids[j]))
            if low != high:
                class_ids = [
                    low if class_id == high else class_id for class_id in class_ids
                ]
    return list(zip(range(len(items)), n_links, class_ids, strict=True))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
