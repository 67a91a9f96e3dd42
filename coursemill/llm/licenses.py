"""Detect license statements with ordered signature rules, in pure Spark SQL.

Rules are defined in `license_rules.txt`. Each is a regular expression over a text's words, and runs only on texts
that contain its keyword. Overlaps are resolved by first dropping matches nested in another match, then dropping
those that overlap a higher-priority match.
"""

import json
import re
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.corpus import select_texts
from coursemill.llm.words import split_words

# Confidence for each rule kind, in ascending priority order. A denial only suppresses other matches.
CONFIDENCE_BY_KIND = {
    "hint": 0.3,
    "base": 0.6,
    "name": 0.7,
    "notice": 0.9,
    "text": 0.95,
    "tag": 1.0,
    "denial": 0.0,
}
# Macros expanded in the rule file's patterns.
MACROS = {
    "LICENSE": "licen[cs]es?",
    "VERSION ": "(?:version |ver |v ?)?",
    "SPDX": "<spdx> license identifier",
    " ...": r"(?: \S+){0,12}?",
}
MAX_RULE_WORDS = 80


class Rule(NamedTuple):
    """A detection rule. `pattern` matches whole, lowercase, single-spaced words; every match must contain `keyword`."""

    label: str
    kind: str
    keyword: str
    pattern: str


def parse_rules(text: str) -> list[Rule]:
    """Parse one rule per line: a label, a kind and a pattern with its keyword in angle brackets."""
    rules = []
    for line in text.splitlines():
        if line.strip() and not line.startswith("#"):
            label, kind, pattern = line.strip().split(maxsplit=2)
            for macro, expansion in MACROS.items():
                pattern = pattern.replace(macro, expansion)
            keywords = re.findall(r"<(\w+)>", pattern)
            if kind not in CONFIDENCE_BY_KIND or len(keywords) != 1:
                raise ValueError(f"a rule needs a known kind and one keyword: {line}")
            rules.append(
                Rule(
                    label,
                    kind,
                    keywords[0],
                    pattern.replace(f"<{keywords[0]}>", keywords[0]),
                )
            )
    return rules


def load_default_rules() -> list[Rule]:
    return parse_rules(
        files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8")
    )


def scan_licenses(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """Return each `doc_id` with its `n_words`, `base_mentions`, unsuppressed `detections` and their highest `score`.

    Both arrays hold structs of `start`, `end` (zero-based word offsets), `label` and `kind`. Base mentions include
    every match of a `base` rule, even if suppressed. Identical spans are resolved by priority, then by rule order.

    Null or empty text has no words, no detections and a score of 0. Texts are scanned in full regardless of length.
    Rows with a null `doc_id` are dropped, duplicate ids keep the maximum text, and other columns are ignored. Empty
    input gives an empty result.
    """
    matches = _find_rule_matches(
        select_texts(documents), load_default_rules() if rules is None else rules
    )
    detection = F.struct("start", "end", "label", "kind")
    is_detection = F.col("stands") & (F.col("kind") != "denial")
    return (
        _resolve_matches(matches)
        .groupBy("doc_id", "n_words")
        .agg(
            F.sort_array(
                F.collect_list(F.when(F.col("kind") == "base", detection))
            ).alias("base_mentions"),
            F.sort_array(F.collect_list(F.when(is_detection, detection))).alias(
                "detections"
            ),
            F.max(F.when(is_detection, F.col("confidence")).otherwise(0.0)).alias(
                "score"
            ),
        )
    )


def _find_rule_matches(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Return one row per match. A document with no matches gets one row with null match columns."""
    words = texts.select("doc_id", split_words("text").alias("words"))
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    with_keywords = words.withColumn("keywords", F.array_intersect("words", keywords))

    # Prefix each word with its index, as in " 7:mit 8:license", so that a match includes its own position.
    indexed_text = F.array_join(
        F.transform("words", lambda word, i: F.concat(F.lit(" "), i, F.lit(":"), word)),
        "",
    )
    has_keywords = F.size("keywords") > 0
    candidate_rules = F.filter(
        _build_rules_literal(rules),
        lambda rule: F.array_contains("keywords", rule["keyword"]),
    )

    def apply_rules(text: Column) -> Column:
        def apply_rule(rule: Column) -> Column:
            rule_matches = F.regexp_extract_all(text, rule["pattern"], 0)
            return F.transform(
                rule_matches,
                lambda match: F.struct(match.alias("match"), rule.alias("rule")),
            )

        return F.flatten(F.transform(candidate_rules, apply_rule))

    match_array = F.when(
        has_keywords, F.flatten(F.transform(F.array(indexed_text), apply_rules))
    )
    matches = with_keywords.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        match_array.alias("found"),
    )
    start = F.substring_index("match", ":", 1).cast("long")
    return matches.select("doc_id", "n_words", F.inline_outer("found")).select(
        "doc_id",
        "n_words",
        start.alias("start"),
        (start + F.regexp_count("match", F.lit(" "))).alias("end"),
        "rule.*",
    )


def _build_rules_literal(rules: list[Rule]) -> Column:
    """Build a single array literal of the rules, with patterns rewritten to match index-prefixed words."""
    records = [
        {
            **rule._asdict(),
            "pattern": f" (?:{rule.pattern})".replace(" ", r"(?: \d+:)") + r"(?= |\z)",
            "priority": list(CONFIDENCE_BY_KIND).index(rule.kind),
            "confidence": CONFIDENCE_BY_KIND[rule.kind],
            "number": rule_index,
        }
        for rule_index, rule in enumerate(rules)
    ]
    fields = "label string, kind string, keyword string, pattern string, priority int, confidence double, number int"
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>")


def _resolve_matches(matches: DataFrame) -> DataFrame:
    """Resolve overlaps, flagging unsuppressed matches in `stands`. Both steps are linear in a document's match count."""
    outermost_first = Window.partitionBy("doc_id").orderBy(
        "start", F.desc("end"), F.desc("priority"), "number"
    )
    max_previous_end = F.max("end").over(
        outermost_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = matches.withColumn(
        "is_outer", F.col("end") > F.coalesce(max_previous_end, F.lit(0))
    )

    nearby_window = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rangeBetween(-MAX_RULE_WORDS, MAX_RULE_WORDS)
    )
    nearby_spans = F.collect_list(
        F.when(F.col("is_outer"), F.struct("start", "end", "priority"))
    ).over(nearby_window)

    def suppresses(other: Column) -> Column:
        overlaps = (other["start"] < F.col("end")) & (F.col("start") < other["end"])
        return overlaps & (other["priority"] > F.col("priority"))

    return matches.withColumn("rivals", nearby_spans).withColumn(
        "stands", F.col("is_outer") & ~F.exists("rivals", suppresses)
    )
