import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from coursemill.llm import jobs, sharding
from coursemill.llm.sharding import (
    ShardingConfig,
    assign_shards,
    build_sized_records,
    write_shards,
)
from tests.comparison import rows
from tests.llm.corpora import resolve_texts_by_id, edge_case_rows, generate_text

# Texts of widely varying length; every third text has two duplicates.
DOCS_WITH_DUPLICATES = [
    (3 * seed + copy, generate_text(seed, 1 + seed % 41))
    for seed in range(3000)
    for copy in range(1 if seed % 3 else 3)
]


def get_shard_assignments(
    documents, config: ShardingConfig, group_by: str = "text"
) -> list[tuple]:
    """Return (shard, slot, doc_id, size) per record, asserting that each shard's slots are contiguous from 0."""
    assignments = rows(
        assign_shards(build_sized_records(documents, group_by), config),
        "shard",
        "slot",
        "doc_id",
        "size",
    )
    counts = Counter(shard for shard, *_ in assignments)
    assert [row[:2] for row in assignments] == [
        (shard, slot) for shard in sorted(counts) for slot in range(counts[shard])
    ]
    assert set(counts) <= set(range(config.shards))
    return assignments


def max_shard_skew(assignments: list[tuple], num_shards: int) -> float:
    sizes = [
        sum(size for shard, _, _, size in assignments if shard == shard_id)
        for shard_id in range(num_shards)
    ]
    return max(abs(size * num_shards / sum(sizes) - 1) for size in sizes)


def group_shards_by_text(
    assignments: list[tuple], texts: dict[int, str]
) -> dict[str, set[int]]:
    shards_by_text = defaultdict(set)
    for shard, _, doc_id, _ in assignments:
        shards_by_text[texts[doc_id]].add(shard)
    return shards_by_text


@pytest.fixture
def splitter_counts(monkeypatch) -> list[int]:
    """Record the number of splitters in each refinement round, failing if refinement does not converge."""
    original_weighed, counts = sharding._weighed, []

    def spy_weighed(records, splitters, config):
        counts.append(len(splitters))
        assert len(counts) < 20, "the subdividing does not end"
        return original_weighed(records, splitters, config)

    monkeypatch.setattr(sharding, "_weighed", spy_weighed)
    return counts


def test_refinement_converges_with_oversized_documents(documents_of, splitter_counts):
    long_texts = [(10_000 + seed, generate_text(seed, 4000)) for seed in range(30)]
    assignments = get_shard_assignments(
        documents_of(DOCS_WITH_DUPLICATES + long_texts), ShardingConfig(parts=2)
    )
    sizes = [size for *_, size in assignments]
    assert 0.02 < max_shard_skew(assignments, 24) <= 24 * max(sizes) / sum(sizes)


def test_refinement_corrects_undersampling_and_colocates_duplicates(
    documents_of, splitter_counts
):
    assignments = get_shard_assignments(
        documents_of(DOCS_WITH_DUPLICATES),
        ShardingConfig(7, tolerance=0.01, parts=3, samples_per_part=1),
    )
    assert max_shard_skew(assignments, 7) <= 0.01
    assert {
        len(shards)
        for shards in group_shards_by_text(
            assignments, dict(DOCS_WITH_DUPLICATES)
        ).values()
    } == {1}
    assert len(splitter_counts) > 2 and max(splitter_counts) <= 8 * 7


def test_splits_only_oversized_groups_regardless_of_row_order(
    documents_of, nothing_broadcast
):
    hot_text = generate_text("hot", 21)
    corpus = DOCS_WITH_DUPLICATES + [
        (doc_id, hot_text) for doc_id in (-(2**63), *range(10_000, 12_500), 2**63 - 1)
    ]
    assignments = get_shard_assignments(documents_of(corpus), ShardingConfig(12))
    assert max_shard_skew(assignments, 12) <= 0.02
    assert [
        text
        for text, shards in group_shards_by_text(assignments, dict(corpus)).items()
        if len(shards) > 1
    ] == [hot_text]
    assert (
        get_shard_assignments(
            documents_of(corpus[::-1]).repartition(5), ShardingConfig(12)
        )
        == assignments
    )


def test_zero_tolerance_assigns_records_by_midpoint_byte_offset(documents_of):
    corpus = [*DOCS_WITH_DUPLICATES[:300], *edge_case_rows()]
    documents = documents_of(corpus)
    records = rows(build_sized_records(documents), "key", "doc_id", "size")
    assert {doc_id: size - 8 for _, doc_id, size in records} == {
        doc_id: len(text.encode())
        for doc_id, text in resolve_texts_by_id(corpus).items()
    }
    total_bytes = sum(size for *_, size in records)
    offset = 0
    expected = []
    for _, doc_id, size in records:
        expected.append(((2 * offset + size) * 40 // (2 * total_bytes), doc_id))
        offset += size
    assert [
        (shard, doc_id)
        for shard, _, doc_id, _ in get_shard_assignments(
            documents, ShardingConfig(40, tolerance=0)
        )
    ] == expected


def test_groups_by_custom_column(spark):
    documents = spark.range(4000).selectExpr(
        "id doc_id", "repeat('x', id % 50) text", "nullif(id % 800, 0) source"
    )
    assignments = get_shard_assignments(documents, ShardingConfig(4), group_by="source")
    assert max_shard_skew(assignments, 4) <= 0.02
    assert len({(shard, doc_id % 800) for shard, _, doc_id, _ in assignments}) == 800


def test_written_shards_contain_all_documents_in_slot_order(
    documents_of, tmp_path, large_scale_plans
):
    corpus = [*DOCS_WITH_DUPLICATES, *edge_case_rows()]
    documents = documents_of(corpus)
    texts = resolve_texts_by_id(corpus)
    write_shards(documents, str(tmp_path / "shards"), ShardingConfig(3))
    files = [
        (shard, file)
        for shard in range(3)
        for file in sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
    ]
    written = [
        (shard, *row.values())
        for shard, file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert written == [
        (shard, doc_id, texts[doc_id])
        for shard, _, doc_id, _ in get_shard_assignments(documents, ShardingConfig(3))
    ]
    assert len(files) > 3


def test_job_balances_24_shards_without_python_workers(spark, large_sample_dir):
    result = jobs.sharded_documents(spark, large_sample_dir)
    documents = (
        pq.read_table(f"{large_sample_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    encoded = [
        (document["doc_id"], (document["text"] or "").encode())
        for document in documents
    ]
    actual = rows(result)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in encoded
    ]
    assert [row[:4] for row in actual] == expected

    assignments = [
        (shard, slot, doc_id, size) for doc_id, size, _, _, shard, slot, _ in actual
    ]
    sizes = [size for *_, size in assignments]
    assert max_shard_skew(assignments, 24) <= max(0.02, 24 * max(sizes) / sum(sizes))
    assert "Python" not in result._jdf.queryExecution().toString()
