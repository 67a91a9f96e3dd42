import random
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coursemill.llm import line_dedup
from coursemill.llm.edit_distance import banded_distance
from coursemill.llm.line_dedup import (
    LineSimilarityConfig,
    deduplicate_lines,
    find_line_links,
)
from coursemill.sources.scratch import new_scratch_path, scratch_scope
from tests.comparison import rows
from tests.llm.corpora import resolve_texts_by_id, edge_case_rows


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def add_typos(text: str, rng: random.Random, num_edits: int) -> str:
    """Apply random edits to the text. Each edit inserts, deletes or replaces a character, or is a no-op."""
    for _ in range(num_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", "a", "b", "é", "😀"])
            + text[index + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize("threshold", [0, 1, 2, 5])
def test_banded_distance_matches_full_levenshtein(spark, threshold):
    rng = random.Random(threshold)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(30))) for _ in range(1_500)]
    pairs = [
        sorted([text, add_typos(text, rng, rng.randrange(threshold + 4))], key=len)
        for text in texts
    ]
    df = spark.createDataFrame(pairs, "a string, b string").filter(
        F.length("b") - F.length("a") <= threshold
    )
    for left, right, actual in rows(
        df.withColumn("found", banded_distance(F.col("a"), F.col("b"), threshold))
    ):
        assert actual == min(edit_distance(left, right), threshold + 1), (left, right)


@pytest.mark.parametrize(
    "similarity",
    [LineSimilarityConfig(3, 4), LineSimilarityConfig(2, 4, max_lines_per_segment=12)],
)
def test_finds_all_links_with_and_without_segment_refinement(
    documents_of, similarity, nothing_broadcast, monkeypatch
):
    rng = random.Random(7)
    lines = [
        add_typos(base, rng, rng.randrange(5))
        for base in ["posted-by-user-1234", "aaaaabaaaa"] * 70
    ]
    rng.shuffle(lines)
    corpus = [
        (doc_id, "\n".join(lines[4 * doc_id : 4 * doc_id + 4])) for doc_id in range(35)
    ]

    first_seen, expected = {}, []
    for position, line in ((divmod(i, 4), line) for i, line in enumerate(lines)):
        if first_seen.setdefault(line, position) != position:
            expected.append((*position, *first_seen[line], 0))
    for earlier, later in combinations(first_seen, 2):
        if (distance := edit_distance(earlier, later)) <= min(
            similarity.max_edits, len(earlier) // 4, len(later) // 4
        ):
            expected.append((*first_seen[later], *first_seen[earlier], distance))
    assert rows(find_line_links(documents_of(corpus), similarity)) == sorted(expected)

    monkeypatch.setattr(line_dedup, "_SMALL_CROWD", 8)
    removed = deduplicate_lines(documents_of(corpus), similarity).select(
        "doc_id", F.explode("removed_lines")
    )
    assert rows(removed) == sorted({link[:2] for link in expected})


def test_comparisons_scale_linearly_with_footer_variants(documents_of, monkeypatch):
    original_verify = line_dedup._verified
    comparison_counts = []
    num_variants = 20_000

    def verify_spy(entries, similarity):
        filters = {
            "probes": "true",
            "own": "is_own",
            "linked_probes": "is_linked",
            "linked_own": "is_own AND is_linked",
        }
        counts = entries.groupBy("key").agg(
            *[F.count_if(F.expr(expr)).alias(name) for name, expr in filters.items()]
        )
        comparison_counts.extend(
            counts.selectExpr("sum(probes * own - linked_probes * linked_own)").first()
        )
        return original_verify(entries, similarity)

    monkeypatch.setattr(line_dedup, "_verified", verify_spy)
    names = [chr(0x4E00 + i) + chr(0x6000 + i) for i in range(num_variants)]
    corpus = [
        (doc_id, f"This article was last edited by {name} on Monday")
        for doc_id, name in enumerate(names)
    ]
    assert rows(
        deduplicate_lines(documents_of(corpus)).filter("n_near = 0"), "doc_id"
    ) == [(0,)]
    assert sum(comparison_counts) < 6 * num_variants


def test_removes_later_duplicates_and_preserves_other_lines(documents_of):
    footer = "Subscribe to our newsletter today"
    corpus = [
        (1, f"Title\n\n{footer}\nTitle"),
        (2, f"Titles\n\n  {footer}\r\n{footer}!!\n"),
        (3, f"{footer}!!!!\n{footer.upper()}"),
        (4, "Share this page now\nShare this page new\nShare that page now"),
        (9500, "x" * 10_000 + "y" + "x" * 10_000 + "z" + "x" * 9_999),
        *edge_case_rows(),
    ]
    actual = {row[0]: row[1:] for row in rows(deduplicate_lines(documents_of(corpus)))}
    assert actual.pop(1) == (f"Title\n\n{footer}", 4, 1, 0, [3])
    assert actual.pop(2) == ("Titles\n\n", 5, 1, 1, [2, 3])
    assert actual.pop(3) == (footer.upper(), 2, 0, 1, [0])
    assert actual.pop(4) == ("Share this page now\nShare that page now", 3, 0, 1, [1])
    assert actual.pop(9500) == ("", 1, 0, 1, [0])
    assert actual.pop(2**40) == ("", 1, 1, 0, [0])
    unchanged = resolve_texts_by_id(edge_case_rows()[:-1])
    assert actual == {
        doc_id: (text, text.count("\n") + 1, 0, 0, [])
        for doc_id, text in unchanged.items()
    }


def test_cleans_up_intermediate_tables(spark, documents_of):
    with scratch_scope(spark):
        result = deduplicate_lines(
            documents_of(
                [(1, "Share this page now"), (2, "Title\nShare this page new")]
            )
        )
        assert len(list(Path(new_scratch_path(spark, "unused")).parent.iterdir())) == 1
        assert rows(result, "doc_id", "text") == [
            (1, "Share this page now"),
            (2, "Title"),
        ]
