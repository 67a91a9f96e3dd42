from collections import Counter

import pytest

from coursemill.llm import shared_stretches as counting
from coursemill.llm.corpus import MAX_BROADCAST_VALUES_SETTING
from coursemill.operators.skew import MAX_GROUP_ROWS_SETTING
from coursemill.session import temporary_settings
from tests.comparison import rows
from tests.llm.corpora import generate_text, words

SHINGLE_WORDS, WIDTH, NEEDED = 3, 10, 8
PAGES, REFRAIN = 240, 42


def make_pages_with_footer() -> list[tuple[int, str]]:
    """Return pages that each share a passage with one other page and end in a footer of one repeated shingle."""
    return [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(f'pair {n // 2}', 14)} {'la ' * REFRAIN}",
        )
        for n in range(PAGES)
    ]


def compute_expected_spans(pages: list[tuple[int, str]]) -> dict[tuple, bytes]:
    """Return the shingle levels of each qualifying span, keyed by (doc_id, level, start)."""
    ngrams_by_id = {
        doc_id: list(zip(*[words(text)[i:] for i in range(SHINGLE_WORDS)]))
        for doc_id, text in pages
    }
    counts = Counter(ngram for ngrams in ngrams_by_id.values() for ngram in ngrams)
    first_occurrences = {}
    spans = {}
    for doc_id, ngrams in ngrams_by_id.items():
        levels = bytearray(len(ngrams) + WIDTH)
        for position, ngram in enumerate(ngrams):
            first = first_occurrences.setdefault(ngram, (doc_id, position))
            if first[0] != doc_id:
                levels[position] = counting.AGAIN + counts[ngram].bit_length() - 1
            elif counts[ngram] > 1:
                levels[position] = (
                    counting.FIRST if first[1] == position else counting.AGAIN
                )
        for level in counting.FIRST, counting.AGAIN:
            for start in range(len(ngrams)):
                if (
                    sum(
                        shingle_level >= level
                        for shingle_level in levels[start : start + WIDTH]
                    )
                    >= NEEDED
                ):
                    spans[doc_id, level, start] = bytes(levels[start : start + WIDTH])
    return spans


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {MAX_GROUP_ROWS_SETTING: "200"},
        {MAX_GROUP_ROWS_SETTING: "20", MAX_BROADCAST_VALUES_SETTING: "-1"},
    ],
    ids=["no bucket split", "one bucket split", "all buckets split"],
)
def test_hot_shingle_is_counted_exactly_and_split_across_tasks(
    spark, monkeypatch, settings
):
    pages = make_pages_with_footer()
    max_bucket_sizes = []
    original_map_buckets = counting._map_buckets

    def spy_map_buckets(batches, *args):
        sizes = batches.selectExpr(
            "bucket", f"length(entries) div {counting._ENTRY_DTYPE.itemsize} AS entries"
        )
        max_bucket_sizes.append(
            max(size for _, size in rows(sizes.groupBy("bucket").sum("entries")))
        )
        return original_map_buckets(batches, *args)

    monkeypatch.setattr(counting, "_map_buckets", spy_map_buckets)
    documents = spark.createDataFrame(pages, "doc_id long, text string").repartition(
        24, "doc_id"
    )
    with temporary_settings(
        spark, {**settings, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        actual = counting.shared_stretches(
            documents, SHINGLE_WORDS, WIDTH, NEEDED
        ).collect()

    assert compute_expected_spans(pages) == {
        (doc_id, level, start + i): bytes(levels[i : i + WIDTH])
        for doc_id, start, end, level, levels in actual
        for i in range(end - start)
    }
    occurrences = PAGES * (REFRAIN - SHINGLE_WORDS + 1)
    assert (
        max_bucket_sizes[0] < occurrences / 2
        if settings
        else max_bucket_sizes[0] >= occurrences
    )
