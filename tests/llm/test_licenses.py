"""Tests for license scanning, using synthetic license notices."""

import random
import re

import pytest

from clicktide.llm.corpus import DOCUMENTS
from clicktide.llm.license_rules import RULES, Rule
from clicktide.llm.licenses import scan_licenses
from clicktide.llm.queries import license_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    get_executed_plan,
    words_of,
)
from tests.support import collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": (["mit"], 0.8),
    "Licensed under CC BY-NC-SA 4.0.": (["cc-by-nc-sa"], 0.8),
    "// SPDX-License-Identifier: MIT-0": (["mit-0"], 1),
    "the GNU Lesser General Public License, version 3": (["lgpl-3"], 0.8),
    "under the GNU GPL": (["gpl"], 0.6),
    "the MIT license or the Apache License 2.0": (["apache-2", "mit"], 0.8),
    "Copyright (c) 2020 Example. All Rights Reserved.": (
        ["copyright", "proprietary"],
        0.4,
    ),
    "Licensed under our own terms": (["unspecified"], 0.2),
    "Ich fahre mit dem Zug; submit license plates to the Apache tribe, cc Bob": ([], 0),
}
BASE = {b"under the mit license": "mit", b"apache license version 2": "apache-2"}
BASE[b"cc by nc"] = "cc-by-nc"


def make_matching_text(pattern):
    """Build the longest simple text that matches ``pattern``."""
    text = (
        re.sub(r"\(\?![^)]*\)[^)]*\)", "", pattern).replace("@", "").replace(r"\w*", "")
    )
    text = re.sub(r"\[(.)[^]]*]", r"\1", text).replace(r"\d", "4").replace(r"\S+", "x")
    group_pattern = r"\(\?:([^()|]*)[^()]*\)(?:\?|\{\d+,(\d+)})?"
    while "(" in text:
        text = re.sub(group_pattern, lambda match: match[1] * int(match[2] or 1), text)
    return text.replace("?", "")


def test_overlaps_are_resolved_by_priority_and_containment(spark):
    scanned = scan_licenses(documents(spark, list(NOTICES)))
    assert [
        row[1:] for row in collect_sorted_rows(scanned, "doc_id", "labels", "score")
    ] == [*NOTICES.values()]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned))


def test_keyword_prefilter_preserves_all_rule_matches(spark):
    assert len(set(RULES)) == len(RULES) > 200
    texts = [f"so {make_matching_text(rule.pattern)} then" for rule in RULES]
    for doc_id, detections in collect_sorted_rows(
        scan_licenses(documents(spark, texts)), "doc_id", "detections"
    ):
        text, expected = f" {texts[doc_id]} ", set()
        for rule_index, rule in enumerate(RULES):
            for match in re.finditer(
                f"(?=( (?:{rule.pattern.replace('@', '')}) ))", text
            ):
                start = text[: match.start()].count(" ")
                expected.add((rule_index, start, start + len(match[1].split())))
        assert {
            (detection.rule, detection.start, detection.stop)
            for detection in detections
        } == expected
        assert RULES[doc_id].label in [
            detection.label for detection in detections if not detection.suppressed
        ]


def test_earlier_rule_takes_precedence_on_identical_spans(spark):
    rules = [
        Rule("first", 50, "@red fox"),
        Rule("later", 50, "red @fox"),
        Rule("x", 50, "@fox a"),
    ]
    assert scan_licenses(documents(spark, ["red fox a"]), rules).first().labels == [
        "first",
        "x",
    ]
    with pytest.raises(ValueError, match="one keyword"):
        scan_licenses(documents(spark, []), [Rule("none", 1, "red fox")])


def test_report_counts_all_occurrences_of_common_license_phrases(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "Under the MIT-License",
        "cc",
        "CC_BY\nNC",
        "sa",
        "apache license version 2.0",
        "é",
    ]
    texts = [rng.choice([" ", ""]).join(rng.choices(parts, k=8)) for _ in range(60)]
    texts += [
        f"{generate_random_text(rng, 50_000)} cc by nc",
        "cc by nc " * 3000,
        "under the mİt license",
    ]
    texts += EDGE_CASE_TEXTS
    documents(spark, texts).write.parquet(DOCUMENTS.path_in(str(tmp_path)))
    for row, text in zip(
        collect_sorted_rows(license_report(spark, str(tmp_path))), texts, strict=True
    ):
        words = words_of(text)
        matches = [
            (n, label)
            for phrase, label in BASE.items()
            for n in range(len(words))
            if words[n : n + len(phrase.split())] == phrase.split()
        ]
        starts = [n for n, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (len(words), len(matches), *start_bounds, ",".join(labels))
        assert set(labels) <= set(row[6].split(","))
