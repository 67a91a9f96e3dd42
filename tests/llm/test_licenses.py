import random
import re

import pytest

from coursemill.llm import jobs
from coursemill.llm.licenses import (
    CONFIDENCE_BY_KIND,
    MAX_RULE_WORDS,
    load_default_rules,
    parse_rules,
    scan_licenses,
)
from coursemill.statements import load_statement
from tests.comparison import assert_matches_sql, rows
from tests.llm.corpora import resolve_texts_by_id, edge_case_rows, words, write_corpus

# Synthetic license notices for testing; none of them applies to this library.
STATEMENTS = {
    "Released under the MIT License.": ["mit"],
    'Licensed under the Apache License, Version 2.0 (the "License");': ["apache-2.0"],
    "the GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "GNU General Public License as published by\n * the Free Software Foundation, either version 3": [
        "gpl-3.0"
    ],
    "// SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "Neither the name of Firm nor the names of its contributors may be used to endorse or promote": [
        "bsd-3-clause"
    ],
    "This file is NOT licensed under the MIT License.": [],
    "Tous droits réservés": ["all-rights-reserved"],
    "Ich komme mit, submit license plates": [],
}


def generate_matching_text(pattern: str, rng: random.Random) -> str:
    """Generate random text matching a rule's regex by expanding alternations and quantifiers, innermost first."""

    def expand(match: re.Match) -> str:
        min_count = match["least"]
        options = (match["one"] or match["options"]).split("|")
        return rng.choice(options) * (
            int(min_count)
            if min_count
            else rng.randrange(2) if match["optional"] else 1
        )

    text = re.sub(r"\[(.)[^]]*]\+?", r"\1", re.sub(r"\\[dSw]\+?", "2", pattern))
    atom = r"(?P<one>[^()}])(?=[?{])|\(\?:(?P<options>[^()?{]*)\)"
    while (
        expanded := re.sub(
            rf"(?:{atom})(?:(?P<optional>\?)|{{(?P<least>\d+)[,\d]*}}\??)?",
            expand,
            text,
        )
    ) != text:
        text = expanded
    return text


def naive_detections(text: str, rules: list) -> list[tuple]:
    """Return (start, end, label, kind) detections by applying every rule and resolving overlaps pairwise."""
    normalized = "".join(f" {word}" for word in words(text))
    matches = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(rf" (?:{rule.pattern})(?= |$)", normalized):
            start, priority = normalized.count(" ", 0, match.start()), list(
                CONFIDENCE_BY_KIND
            ).index(rule.kind)
            matches.append((start, -start - match[0].count(" "), -priority, rule_index))
    outermost = [
        span
        for span in matches
        if not any(other < span and other[1] <= span[1] for other in matches)
    ]
    return sorted(
        (start, -neg_end, *rules[rule_index][:2])
        for start, neg_end, neg_priority, rule_index in outermost
        if rules[rule_index].kind != "denial"
        and not any(
            other[0] < -neg_end and start < -other[1] and other[2] < neg_priority
            for other in outermost
        )
    )


def test_keyword_prefilter_matches_brute_force_for_every_rule(documents_of):
    rules = load_default_rules()
    rng = random.Random(0)
    texts = [generate_matching_text(rule.pattern, rng) for rule in rules * 3]
    assert all(re.fullmatch(rule.pattern, text) for rule, text in zip(rules * 3, texts))
    texts += [", ".join(rng.choices(texts, k=4)) for _ in range(300)]
    actual = sorted(
        scan_licenses(documents_of(list(enumerate(texts))))
        .select("doc_id", "detections")
        .collect()
    )
    assert [list(map(tuple, detections)) for _, detections in actual] == [
        naive_detections(text, rules) for text in texts
    ]


def test_default_rules_have_bounded_length_and_required_keyword():
    rules = load_default_rules()
    assert len(rules) == len(set(rules)) > 250
    for rule in rules:
        re.compile(rule.pattern)
        assert (
            rule.pattern.count(" ") + 12 * rule.pattern.count("{0,12}") < MAX_RULE_WORDS
        )
        prefix = rule.pattern[
            : re.search(rf"(?<![^ ?]){rule.keyword}(?![^ (])", rule.pattern).start()
        ]
        assert prefix.count("(") == prefix.count(")"), rule


@pytest.mark.parametrize(
    "line", ["mit name no keyword", "mit name <two> <keywords>", "mit rumour <mit>"]
)
def test_rejects_malformed_rules(line):
    with pytest.raises(ValueError):
        parse_rules(line)


def test_reports_most_specific_license(documents_of):
    result = scan_licenses(documents_of(list(enumerate(STATEMENTS))))
    assert [labels for _, labels in rows(result, "doc_id", "detections.label")] == list(
        STATEMENTS.values()
    )


def test_resolves_overlaps_by_containment_then_priority_then_rule_order(documents_of):
    rules = parse_rules("""
        inner tag <b>
        weak hint a <b> c
        strong text c <d>
        same text <c> d
        equal text <d> e
        """)
    result = scan_licenses(documents_of([(1, "a b c d e"), (2, "a b c")]), rules)
    assert rows(
        result,
        "doc_id",
        "detections.label",
        "detections.start",
        "detections.end",
        "score",
    ) == [
        (1, ["strong", "equal"], [2, 3], [4, 5], 0.95),
        (2, ["weak"], [0], [3], 0.3),
    ]


def test_handles_edge_cases_and_suppressed_base_phrases(spark, tmp_path):
    corpus = [
        *edge_case_rows(),
        (1, "GNU Lesser General\nPublic_License; mit-license"),
        (2, "Apache License " * 20_000),
    ]
    result = jobs.license_scan(spark, write_corpus(tmp_path, corpus))
    actual = {row[0]: row[1:] for row in rows(result)}
    assert [row[0] for row in actual.values()] == [
        len(words(text)) for text in resolve_texts_by_id(corpus).values()
    ]
    assert actual[1] == (7, 2, 2, 5, "gpl,mit", "gpl,lgpl,mit", 0.7)
    assert actual[2] == (40_000, 20_000, 0, 39_998, "apache", "apache", 0.6)
    assert actual[9001] == actual[9002] == (0, 0, None, None, "", "", 0.0)


def test_license_scan_base_phrases_match_sql(spark, sample_dir):
    result = jobs.license_scan(spark, sample_dir)
    assert_matches_sql(
        result.drop("labels", "score"), load_statement("license_phrases"), sample_dir
    )
