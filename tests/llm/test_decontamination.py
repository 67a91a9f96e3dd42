from unittest.mock import Mock

import pyarrow as pa
import pytest

from coursemill.llm import decontamination, jobs
from coursemill.llm.decontamination import find_contamination
from coursemill.llm.spans import SPANS_TYPE, remove_spans
from coursemill.statements import load_statement
from tests.comparison import assert_matches_sql, rows
from tests.llm.corpora import resolve_texts_by_id, edge_case_rows, generate_text, words

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 25)
BENCHMARK = [
    (2, QUESTION),
    (2, QUESTION),
    (10, QUESTION.upper()),
    (3, "One!"),
    (4, "la la la"),
    (5, None),
    (6, "?!"),
    (None, generate_text("twice", 12)),
    *[(100 + i, generate_text(i, 11, ["a", "b"])) for i in range(30)],
]


def naive_hits(text: str) -> tuple:
    doc_words = words(text)
    hits = set()
    item_ids = set()
    for item_id, item in BENCHMARK:
        item, ngram_size = words(item), min(len(words(item)), 10)
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in (
            i
            for i in range(len(doc_words))
            if tuple(doc_words[i : i + ngram_size]) in ngrams
        ):
            hits.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    starts = [i for i in sorted(hits) if i - 1 not in hits]
    ends = [i + 1 for i in sorted(hits) if i + 1 not in hits]
    spans = [{"start": start, "end": end} for start, end in zip(starts, ends)]
    return len(doc_words), len(hits), spans, sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 2_000, "block_bytes": 500, "max_broadcast_bytes": 900}],
)
def test_hits_match_naive_search_across_shard_and_block_sizes(
    spark, documents_of, sizes
):
    fragments = QUESTION.split()[:9], QUESTION.split()[9:18]
    corpus = [
        *edge_case_rows(),
        (1, f"Start. {QUESTION}, end"),
        (2, " ".join(fragments[0])),
        (3, " ".join(fragments[1])),
    ]
    corpus += [(10 + i, generate_text(-i, 150, ["a", "b"])) for i in range(30)]
    result = find_contamination(
        documents_of(corpus),
        spark.createDataFrame(BENCHMARK, BENCHMARK_SCHEMA),
        **sizes,
    )
    assert rows(result) == [
        (doc_id, *naive_hits(text))
        for doc_id, text in resolve_texts_by_id(corpus).items()
    ]


def test_empty_benchmark_produces_no_hits(spark, documents_of):
    result = find_contamination(
        documents_of([(1, "a b"), (2, None)]),
        spark.createDataFrame([], BENCHMARK_SCHEMA),
    )
    assert rows(result) == [(1, 2, 0, [], []), (2, 0, 0, [], [])]


def test_contamination_job_matches_sql(spark, sample_dir):
    result = jobs.benchmark_contamination(spark, sample_dir)
    assert_matches_sql(result, load_statement("benchmark_contamination"), sample_dir)


def test_removes_spans_from_original_text(spark, documents_of):
    documents = documents_of(
        [
            (1, "Één, two; three four. Five!"),
            (2, "kept as is"),
            (3, None),
            (4, "all gone"),
        ]
    )
    spans = [
        (1, [(1, 3)]),
        (1, [(2, 3), (4, 99)]),
        (2, []),
        (3, [(0, 2)]),
        (4, [(0, 2), (7, 9)]),
        (5, None),
    ]
    cleaned = remove_spans(
        documents.coalesce(1),
        spark.createDataFrame(spans, f"doc_id long, spans {SPANS_TYPE}"),
    )
    assert rows(cleaned) == [(1, "Één,  four. !"), (2, "kept as is"), (3, ""), (4, "")]


def test_reuses_fm_index_across_benchmark_blocks(monkeypatch):
    items = [generate_text(seed, 12) for seed in range(4)]
    blocks = [
        decontamination._encode_benchmark_block(
            pa.record_batch({"item_id": [text], "text": [text]}), 10
        )
        for text in items
    ]
    monkeypatch.setattr(decontamination, "FMIndex", Mock(wraps=decontamination.FMIndex))
    result = decontamination._search_shard(
        Mock(value=blocks), 10, pa.record_batch({"text": [" ".join(items)]})
    )
    assert decontamination.FMIndex.call_count == 1
    assert (
        result["spans"].to_pylist() == [[{"start": 0, "end": 48}]]
        and len(result["item_ids"][0]) == 4
    )
