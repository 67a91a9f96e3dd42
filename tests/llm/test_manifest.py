import random

import pytest
from pyspark.sql import functions as F

from coursemill.llm.manifest import build_manifest, proof_digest, read_manifest
from coursemill.llm.merkle import TreeShape
from tests.comparison import rows
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, edge_case_rows
from tests.llm.merkle_by_hand import build_reference_manifest, sha256

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
# The last two values sort in opposite orders in UTF-8 and UTF-16.
LANGUAGES = [None, "", "de", "en", "en-GB", "Zh", "é", "～", "😀"]


def make_corpus(*sizes: int) -> list[tuple]:
    """Generate `sizes[i]` documents for `LANGUAGES[i]`, with ids shuffled across languages."""
    languages = [
        language for language, size in zip(LANGUAGES, sizes) for _ in range(size)
    ]
    random.Random(0).shuffle(languages)
    return [
        (
            i - 3,
            ["web", "", None][i % 3],
            language,
            i if i % 5 else None,
            f"text é {i // 2}",
        )
        for i, language in enumerate(languages)
    ]


@pytest.fixture
def table_of(spark):
    return lambda records: spark.createDataFrame(records, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("?"))
    )


def collect_proof_rows(df) -> list[tuple]:
    steps = F.transform("proof", lambda step: F.array(step["left"], step["right"]))
    return rows(df.select("doc_id", "leaf", "subroot", "root", steps.alias("proof")))


@pytest.mark.parametrize(
    ("sizes", "shape"),
    [
        ([1], TreeShape()),
        ([0, 0, 5], TreeShape()),
        ([1, 2, 3, 4, 5, 8, 9, 33, 17], TreeShape(2, 2)),
        ([65, 1, 16], TreeShape(2, 8)),
        ([1, 3, 4, 28, 9, 10, 2], TreeShape(3, 4)),
    ],
)
def test_proofs_match_reference_merkle_tree(table_of, sizes, shape):
    documents = make_corpus(*sizes)
    manifest = build_manifest(table_of(documents), shape=shape)
    assert collect_proof_rows(manifest.proofs()) == build_reference_manifest(
        documents, shape.fanout
    )


def test_edge_cases_pass_verification_except_conflicting_duplicates(
    table_of, nothing_broadcast
):
    documents = [
        (doc_id, "web", "en", None, text) for doc_id, text in edge_case_rows()
    ] + make_corpus(2, 3)
    result = build_manifest(table_of(documents), shape=TreeShape(2, 4)).verify(
        table_of(documents[::-1])
    )
    expected = build_reference_manifest(documents)
    assert collect_proof_rows(result) == expected
    assert rows(
        result.select(
            "doc_id", proof_digest(F.col("proof")).alias("digest"), "verified"
        )
    ) == [
        (doc_id, sha256("".join(map("".join, proof))), doc_id != 9006)
        for doc_id, *_, proof in expected
    ]


def test_stored_manifest_detects_modified_missing_and_added_documents(
    spark, table_of, tmp_path
):
    original = [
        (doc_id, "web", "en" if doc_id % 3 else None, 2, "ab") for doc_id in range(12)
    ]
    build_manifest(table_of(original), shape=TreeShape(3, 3)).write(str(tmp_path))
    manifest = read_manifest(spark, str(tmp_path))
    assert manifest.root() == build_reference_manifest(original, 3)[0][3]

    # Synthetic modifications. The last one shifts a character across a field boundary.
    modified = [
        (1, "web", "en", 2, "aB"),
        (2, "web", "en", 3, "ab"),
        (3, "web", "", 2, "ab"),
        (4, "we", "ben", 2, "ab"),
    ]
    result = manifest.verify(
        table_of([*modified, *original[5:], (99, "web", "en", 2, "ab")])
    )
    assert rows(
        result.selectExpr(
            "doc_id", "leaf IS NOT NULL a", "folded_root IS NOT NULL b", "verified"
        )
    ) == [
        (0, True, False, False),
        *[(doc_id, True, True, doc_id > 4) for doc_id in range(1, 12)],
        (99, False, False, False),
    ]


def test_empty_manifest_has_no_root_or_proofs(table_of):
    manifest = build_manifest(table_of([]))
    assert manifest.root() is None and rows(manifest.proofs()) == []
