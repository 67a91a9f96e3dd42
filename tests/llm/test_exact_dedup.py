import hashlib
import re

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from coursemill.llm import exact_dedup, jobs
from coursemill.llm.exact_dedup import deduplicate, deduplicate_files
from coursemill.statements import load_statement
from tests.comparison import assert_matches_sql, rows
from tests.llm.corpora import resolve_texts_by_id, edge_case_rows, write_documents

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def naive_groups(texts: dict[int, str]) -> list[tuple]:
    normalized = {
        doc_id: re.sub(r"[ \t-\r]+", " ", text) for doc_id, text in texts.items()
    }
    groups = {
        doc_id: [
            other for other in normalized if normalized[other] == normalized[doc_id]
        ]
        for doc_id in normalized
    }
    return [
        (
            doc_id,
            min(group),
            len(group),
            doc_id == min(group),
            hashlib.sha256(normalized[doc_id].encode()).digest(),
        )
        for doc_id, group in groups.items()
    ]


def test_exact_duplicates_job_matches_sql(spark, sample_dir):
    assert_matches_sql(
        jobs.exact_duplicates(spark, sample_dir),
        load_statement("exact_duplicates"),
        sample_dir,
    )


def test_handles_edge_cases_and_normalizes_whitespace(documents_of, nothing_broadcast):
    whitespace_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "\n\na b",
        "a b",
        "A b",
        " ",
    ]
    corpus = [*edge_case_rows(), *enumerate(whitespace_variants)]
    assert rows(deduplicate(documents_of(corpus))) == naive_groups(
        resolve_texts_by_id(corpus)
    )


def test_incremental_dedup_handles_hash_collisions_and_batch_failure(
    spark, tmp_path, monkeypatch
):
    def first_char_digest(text):
        return F.left(text, F.lit(1)).cast("binary")

    def run_dedup():
        return deduplicate_files(
            spark,
            str(tmp_path / "in box"),
            str(tmp_path / "state"),
            1,
            digest=first_char_digest,
        )

    batch1 = [(5, "apple"), (6, "avocado"), (7, "apple"), (7, "apple")]
    batch2 = [(1, "avocado"), (2, "apple")]
    batch3 = [(5, "apple"), (9, "banana"), (None, "apple")]
    write_documents(tmp_path / "in box/1.parquet", batch1)
    assert rows(run_dedup(), *COLUMNS) == [
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 5, 2, False),
    ]

    write_documents(tmp_path / "in box/2.parquet", batch2)
    write_documents(tmp_path / "in box/3.parquet", batch3)
    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(exact_dedup, "_texts_at", None)
        run_dedup()
    assert rows(run_dedup(), *COLUMNS) == [
        row[:4] for row in naive_groups(resolve_texts_by_id(batch1 + batch2 + batch3))
    ]


def test_raises_when_matched_source_row_is_missing(spark, tmp_path):
    write_documents(tmp_path / "in/1.parquet", [(1, "other"), (2, "same")])
    deduplicate_files(spark, str(tmp_path / "in"), str(tmp_path / "state"))
    write_documents(tmp_path / "in/1.parquet", [(1, "other")])
    write_documents(tmp_path / "in/2.parquet", [(3, "same")])
    with pytest.raises(StreamingQueryException, match="no longer under"):
        deduplicate_files(spark, str(tmp_path / "in"), str(tmp_path / "state"))


def test_reads_all_partitions_and_returns_one_row_per_id_and_text(spark, tmp_path):
    records = [
        (1, "same", "en"),
        (2, "same", None),
        (3, None, "de"),
        (3, "other", "en"),
        (None, "same", "de"),
    ]
    documents = spark.createDataFrame(records, "doc_id long, text string, lang string")
    documents.write.partitionBy("lang").parquet(f"{tmp_path}/documents.parquet")
    actual = rows(jobs.exact_duplicates(spark, str(tmp_path)), *COLUMNS)
    assert actual == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (3, 3, 1, True),
    ]
