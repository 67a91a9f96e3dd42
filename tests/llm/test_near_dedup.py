from itertools import combinations
from pathlib import Path

from coursemill.llm import jobs, near_dedup
from coursemill.llm.near_dedup import SimilarityConfig, find_near_duplicate_groups
from coursemill.sources.scratch import new_scratch_path, scratch_scope
from tests.comparison import rows, run_sql, to_tuples
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    resolve_texts_by_id,
    edge_case_rows,
    generate_text,
    replace_random_words,
    words,
)


def naive_groups(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    def build_shingles(tokens: list[str]) -> set[tuple]:
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }

    shingles = {
        doc_id: build_shingles(words(text, r"[^ \t-\r]+"))
        for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        min_size, max_size = sorted([len(shingles[left_id]), len(shingles[right_id])])
        overlap = (
            len(shingles[left_id] & shingles[right_id])
            if 100 * min_size >= 80 * max_size
            else 0
        )
        if overlap and 100 * overlap >= 80 * (min_size + max_size - overlap):
            min_root, max_root = sorted(
                [component_ids[left_id], component_ids[right_id]]
            )
            component_ids = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in component_ids.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in shingles
    ]


def test_near_duplicates_job_matches_brute_force(spark, sample_dir):
    texts = resolve_texts_by_id(
        to_tuples(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    )
    assert rows(jobs.near_duplicates(spark, sample_dir)) == [
        (*row, row[0] == row[2]) for row in naive_groups(texts, 2)
    ]


def test_handles_edge_cases_and_threshold_boundary(documents_of):
    corpus = [
        *edge_case_rows(),
        (1, "a b c d e"),
        (2, "A\tb c d e f"),
        (3, "a b c d"),
        (4, "ONE"),
        (5, "la la"),
    ]
    corpus += [
        *enumerate([f"x{word}" for word in HASH_COLLISION_WORDS], 6),
        (8, " a x".join(["", *HASH_COLLISION_WORDS])),
        (9, "a bc d"),
    ]
    actual = rows(
        find_near_duplicate_groups(
            documents_of(corpus), SimilarityConfig(shingle_words=2)
        )
    )
    assert actual == naive_groups(resolve_texts_by_id(corpus), 2)
    assert {(2, 5, 1), (3, 3, 3), (9002, 0, 9002), (9004, 1, 4), (9009, 1, 5)} <= set(
        actual
    )


def test_groups_split_across_tasks_match_brute_force(documents_of, nothing_broadcast):
    base = generate_text("base", 200)
    chain = [generate_text("chain", 120)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 1))
    # Outlier pairs are too dissimilar to join the main cluster, but similar enough to share its LSH bands.
    outliers = [replace_random_words(base, f"stray {i}", 6) for i in range(12)]
    texts = (
        [replace_random_words(base, i, 1 + i % 4) for i in range(90)]
        + chain[::2]
        + chain[1::2]
    )
    texts += (
        outliers
        + [replace_random_words(text, "again", 3) for text in outliers]
        + [outliers[0]] * 20
    )
    corpus = list(enumerate(texts))
    result = find_near_duplicate_groups(
        documents_of(corpus), SimilarityConfig(block_shingles=1_500)
    )
    assert rows(result) == naive_groups(resolve_texts_by_id(corpus), 5)


def test_text_shuffle_scales_linearly_with_templated_pages(documents_of, monkeypatch):
    original_links = near_dedup._links
    shuffle_counts = []

    def links_spy(texts, tiles, similarity):
        shuffle_counts[-1] += tiles.count()
        return original_links(texts, tiles, similarity)

    monkeypatch.setattr(near_dedup, "_links", links_spy)
    for num_pages in (100, 400):
        pages = [
            f"{generate_text('template', 160)} {generate_text(seed, 40)}"
            for seed in range(num_pages)
        ]
        corpus = list(
            enumerate(
                pages + [replace_random_words(page, page, 9) for page in pages[::10]]
            )
        )
        shuffle_counts.append(0)
        result = find_near_duplicate_groups(
            documents_of(corpus),
            SimilarityConfig(shingle_words=2, block_shingles=7_000),
        )
        assert rows(result) == naive_groups(resolve_texts_by_id(corpus), 2)
    assert shuffle_counts[1] <= 5 * shuffle_counts[0]


def test_cleans_up_intermediate_tables(spark, documents_of):
    with scratch_scope(spark):
        groups = find_near_duplicate_groups(
            documents_of([(1, "a b c d e f g h"), (2, "a b c d e f g h i")])
        )
        assert len(list(Path(new_scratch_path(spark, "unused")).parent.iterdir())) == 1
        assert rows(groups) == [(1, 4, 1), (2, 5, 1)]
