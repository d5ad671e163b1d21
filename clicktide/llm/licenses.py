"""Detect license statements in documents using ordered signature rules.

Each rule has one keyword. A single pass over a text's words finds the keywords, and only that
keyword's rules are evaluated, on a small context window around it. Most text is therefore never
matched against a rule, and the cost stays linear in the text length. Everything uses built-in Spark
functions and runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.corpus import select_document_texts
from clicktide.llm.license_rules import CONTEXT_WORDS, RULES, Rule
from clicktide.llm.words import WORD_PATTERN

_RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<rule: int, label: string, priority: int, pattern: string>>>"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document's full text and return ``doc_id, n_words, detections, labels, score``.

    A detection holds its ``rule`` index, that rule's ``label`` and ``priority``, the word range
    from ``start`` to ``stop`` (exclusive), and a ``suppressed`` flag. It is suppressed by an
    overlapping detection of higher priority, or by one of equal priority that contains it; for
    identical ranges, the earlier rule breaks the tie. ``labels`` holds the sorted distinct labels of
    the unsuppressed detections, and ``score`` is their highest priority divided by 100, or 0.

    Null text has no words. Ids are handled as in ``deduplicate_by_key``. Empty input returns an
    empty DataFrame.
    """
    rules_by_keyword: dict[str, list[dict]] = {}
    for rule_index, rule in enumerate(rules):
        entry = {"rule": rule_index, "label": rule.label, "priority": rule.priority}
        rules_by_keyword.setdefault(rule.keyword, []).append(
            entry | {"pattern": rule.regex}
        )
    rule_map = F.from_json(
        F.lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_SCHEMA
    )

    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    matches = F.transform(
        _find_keyword_contexts(words, list(rules_by_keyword)),
        lambda hit: _match_rules(hit, rule_map),
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection["suppressed"])
    return (
        select_document_texts(documents)
        .select(
            "doc_id", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words")
        )
        .select(
            "doc_id",
            F.size(words).cast("bigint").alias("n_words"),
            matches.alias("found"),
        )
        .select(
            "doc_id", "n_words", _with_suppression(F.col("found")).alias("detections")
        )
        .withColumn("labels", F.sort_array(F.array_distinct(unsuppressed["label"])))
        .withColumn(
            "score", F.coalesce(F.array_max(unsuppressed["priority"]), F.lit(0)) / 100
        )
    )


def _find_keyword_contexts(words: Column, keywords: Sequence[str]) -> Column:
    """Return ``place, keyword, context`` per keyword hit, with @ marking the keyword in context."""

    def build_hit(position: Column) -> Column:
        def format_word(index: Column) -> Column:
            return F.concat(
                F.when(index == position, "@").otherwise(""), F.get(words, index)
            )

        window_text = F.array_join(
            F.transform(
                F.sequence(position - CONTEXT_WORDS, position + CONTEXT_WORDS),
                format_word,
            ),
            " ",
        )
        context = F.concat(F.lit(" "), window_text, F.lit(" ")).alias("context")
        return F.struct(
            position.alias("place"), F.lower(words[position]).alias("keyword"), context
        )

    positions = F.transform(
        words, lambda word, index: F.when(F.lower(word).isin(keywords), index)
    )
    return F.transform(F.array_compact(positions), build_hit)


def _match_rules(hit: Column, rule_map: Column) -> Column:
    """Evaluate the rules for one keyword hit and return the resulting detections."""

    def apply_rule(rule: Column) -> Column:
        return rule.withField("text", F.regexp_substr(hit["context"], rule["pattern"]))

    def build_detection(match: Column) -> Column:
        def count_spaces(side: int) -> Column:
            return F.regexp_count(
                F.substring_index(match["text"], "@", side), F.lit(" ")
            )

        start = hit["place"] - count_spaces(1) + 1
        stop = hit["place"] + count_spaces(-1)
        rule_fields = (
            match[name].alias(name) for name in ("rule", "label", "priority")
        )
        return F.struct(*rule_fields, start.alias("start"), stop.alias("stop"))

    rule_results = F.transform(rule_map[hit["keyword"]], apply_rule)
    return F.transform(
        F.filter(rule_results, lambda match: match["text"].isNotNull()), build_detection
    )


def _with_suppression(matches: Column) -> Column:
    """Flag suppressed detections and flatten the per-hit arrays. Only nearby hits can overlap."""

    def flag_detections(detections: Column, index: Column) -> Column:
        nearby_indices = F.sequence(
            F.greatest(index - 2 * CONTEXT_WORDS, F.lit(0)),
            F.least(index + 2 * CONTEXT_WORDS, F.size(matches) - 1),
        )

        def flag_if_suppressed(detection: Column) -> Column:
            is_suppressed = F.exists(
                nearby_indices,
                lambda i: F.exists(
                    matches[i], lambda other: _suppresses(other, detection)
                ),
            )
            return detection.withField("suppressed", is_suppressed)

        return F.transform(detections, flag_if_suppressed)

    return F.flatten(F.transform(matches, flag_detections))


def _suppresses(detection: Column, other: Column) -> Column:
    overlaps = (detection["start"] < other["stop"]) & (
        other["start"] < detection["stop"]
    )
    contains = (detection["start"] <= other["start"]) & (
        other["stop"] <= detection["stop"]
    )
    is_longer = detection["stop"] - detection["start"] > other["stop"] - other["start"]
    wins_tie = contains & (is_longer | (detection["rule"] < other["rule"]))
    return F.when(detection["priority"] == other["priority"], wins_tie).otherwise(
        overlaps & (detection["priority"] > other["priority"])
    )
