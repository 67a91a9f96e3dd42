import pytest

import corpus_pipeline
from coursemill.llm import jobs
from coursemill.llm.corpus import read_table
from tests.comparison import rows
from tests.llm.corpora import (
    resolve_texts_by_id,
    edge_case_rows,
    generate_text,
    replace_random_words,
    write_corpus,
)

# Document IDs that each stage must drop from `planted_dir`. The toxic documents use a made-up insult.
DROPPED_IDS_BY_STAGE = {
    "toxicity": set(range(100, 140)),
    "exact_dedup": {200, 9002, 2**40},
    "near_dedup": {201},
    "decontamination": {202},
    "packing": set(),
}
CORPUS = [
    *[
        (doc_id, generate_text(doc_id, 120) + " you grobnik" * (doc_id >= 100))
        for doc_id in range(140)
    ],
    (200, generate_text(1, 120).replace(" ", "\n")),
    (201, replace_random_words(generate_text(2, 120), 0, 1)),
    (202, f"{generate_text('own', 50)} {generate_text('question', 20)}"),
    *edge_case_rows(),
]


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(135)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        CORPUS,
        [(1, generate_text("question", 20))],
        labels,
    )


def test_stages_drop_expected_documents_and_rerun_resumes(
    spark, planted_dir, tmp_path, monkeypatch
):
    packed = rows(corpus_pipeline.run(spark, planted_dir, str(tmp_path)))
    remaining_ids = set(resolve_texts_by_id(CORPUS))
    for name, _ in corpus_pipeline.STAGES:
        remaining_ids -= DROPPED_IDS_BY_STAGE[name]
        assert {
            doc_id
            for (doc_id,) in rows(spark.read.parquet(f"{tmp_path}/{name}/*"), "doc_id")
        } == remaining_ids

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name in DROPPED_IDS_BY_STAGE]
    )
    assert rows(corpus_pipeline.run(spark, planted_dir, str(tmp_path))) == packed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_handles_edge_cases_and_preserves_retained_rows(
    spark, planted_dir, name, stage
):
    documents = read_table(spark, planted_dir, "documents")
    filtered = stage(spark, documents, planted_dir)
    filtered_rows = rows(filtered)
    dropped_ids = DROPPED_IDS_BY_STAGE[name] | (
        {200, 2**40} if name == "near_dedup" else set()
    )
    assert filtered.schema == documents.schema and set(filtered_rows) <= set(
        rows(documents)
    )
    assert [row[0] for row in filtered_rows] == sorted(
        set(resolve_texts_by_id(CORPUS)) - dropped_ids
    )


def test_packing_stage_handles_edge_cases_and_preserves_token_counts(
    spark, planted_dir, ids_of
):
    packed = corpus_pipeline.pack_sequences(
        spark, read_table(spark, planted_dir, "documents"), planted_dir
    )
    expected = [
        (doc_id, len(ids_of(text)) + 1)
        for doc_id, text in resolve_texts_by_id(CORPUS).items()
    ]
    assert rows(packed.groupBy("doc_id").sum("length")) == expected


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert rows(job(spark, write_corpus(tmp_path, []))) == []


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS if job is not jobs.repeated_passages]
)
def test_null_and_empty_texts_return_one_row_per_document(spark, tmp_path, job):
    data_dir = write_corpus(
        tmp_path, [(1, None), (2, "")], [(1, "question")], [(1, 0, 1), (2, 1, 0)]
    )
    assert rows(job(spark, data_dir), "doc_id") == [(1,), (2,)]
