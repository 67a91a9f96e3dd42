import random
import string
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from coursemill.llm import jobs
from coursemill.llm.passages import (
    RepetitionConfig,
    remove_passages,
    find_repeated_passages,
)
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


def shingles(span: list[str]) -> set[tuple]:
    return set(zip(*[span[i:] for i in range(5)]))


def jaccard(left: list[str], right: list[str]) -> float:
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def assert_covered_by_similar_spans(passage: list[str], source: list[str]) -> None:
    """Check that spans similar to a source span cover the passage, advancing greedily from left to right."""
    source_shingles, start = [
        shingles(source[i : i + 50]) for i in range(len(source) - 49)
    ], 0

    def is_repeated(start: int) -> bool:
        span = shingles(passage[start : start + 50])
        return any(
            len(span & other) >= 0.8 * len(span | other)
            for other in source_shingles
            if not span.isdisjoint(other)
        )

    while start < len(passage) - 50:
        start = next(
            filter(is_repeated, range(min(start + 50, len(passage) - 50), start, -1))
        )


def assert_sound_and_complete_for_exact_repeats(
    passages: list[tuple], texts: dict[int, str]
) -> None:
    words_by_id = {doc_id: words(text) for doc_id, text in texts.items()}
    reported = set()
    first_doc_by_hash = {}
    for doc_id, start, end, source_id, source_start, similarity in passages:
        assert (
            source_id < doc_id
            and start + 50 <= end <= len(words_by_id[doc_id])
            and 0.8 <= similarity <= 1
        )
        assert (
            jaccard(
                words_by_id[doc_id][start : start + 50],
                words_by_id[source_id][source_start : source_start + 50],
            )
            >= 0.8
        )
        assert_covered_by_similar_spans(
            words_by_id[doc_id][start:end], words_by_id[source_id]
        )
        reported.update((doc_id, span_start) for span_start in range(start, end - 49))
    for doc_id, doc_words in words_by_id.items():
        for start in range(len(doc_words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(doc_words[start : start + 50])), doc_id
                )
                < doc_id
            ):
                assert (doc_id, start) in reported


def find_repeated_spans(
    texts: dict[int, str], config: RepetitionConfig = RepetitionConfig()
) -> set[tuple[int, int]]:
    """Return (doc_id, start) for each span that is similar to a span in an earlier document."""
    repeated = set()
    inverted_index = defaultdict(list)
    sizes = []
    for doc_id, text in texts.items():
        ngrams = list(zip(*[words(text)[i:] for i in range(config.shingle_words)]))
        spans = [
            frozenset(ngrams[i : i + config.width])
            for i in range(len(ngrams) - config.width + 1)
        ]
        for start, span in enumerate(spans):
            overlaps = Counter(
                span_id for ngram in span for span_id in inverted_index[ngram]
            )
            if any(
                n / (len(span) + sizes[span_id] - n) >= config.threshold
                for span_id, n in overlaps.items()
            ):
                repeated.add((doc_id, start))
        for span in set(spans):
            for ngram in span:
                inverted_index[ngram].append(len(sizes))
            sizes.append(len(span))
    return repeated


def assert_coverage_matches_brute_force(
    passages: list[tuple],
    texts: list[str],
    config: RepetitionConfig = RepetitionConfig(),
):
    repeated = find_repeated_spans(dict(enumerate(texts)), config)
    length = config.min_words
    covered = {
        (doc_id, position)
        for doc_id, start, end, *_ in passages
        for position in range(start, end)
    }
    assert repeated and covered == {
        (doc_id, start + i) for doc_id, start in repeated for i in range(length)
    }
    assert repeated <= {
        (doc_id, i)
        for doc_id, start, end, *_ in passages
        for i in range(start, end - length + 1)
    }


def test_sample_passages_match_brute_force(spark, sample_dir):
    texts = resolve_texts_by_id(
        to_tuples(run_sql("SELECT doc_id, text FROM documents", sample_dir))
    )
    assert_sound_and_complete_for_exact_repeats(
        rows(jobs.repeated_passages(spark, sample_dir)), texts
    )


def test_handles_edge_cases_and_finds_sources_despite_earlier_fragments(
    documents_of, nothing_broadcast
):
    passage = generate_text("passage", 50).split()
    # Each fragment is too short to match, but together they contain the first occurrence of every min-hash in the passage.
    fragments = [" ".join(passage[start : start + 30]) for start in [0, 10, 20] * 15]
    parts = fragments + [" ".join(passage)] * 5
    texts = [
        f"{generate_text(seed, 60)} {part} {generate_text(-seed, 60)}"
        for seed, part in enumerate(parts, 1)
    ]
    corpus = [
        *enumerate(texts),
        *edge_case_rows(),
        (9100, "la " * 80),
        (9101, " ".join(generate_text("long", 70_000).split()[-55:])),
    ]
    passages = rows(find_repeated_passages(documents_of(corpus)))
    assert_sound_and_complete_for_exact_repeats(passages, resolve_texts_by_id(corpus))
    assert {row[0] for row in passages} == {46, 47, 48, 49, 9100, 9101, 2**40}
    assert [row for row in passages if row[0] == 9100] == [(9100, 0, 80, 9009, 0, 1.0)]


def make_edited_copies_after_fragments(count: int) -> list[str]:
    parts = []
    for seed in range(count):
        passage = generate_text(f"passage {seed}", 50)
        parts += [
            " ".join(passage.split()[start : start + 30]) for start in [0, 10, 20] * 3
        ]
        parts += [passage, replace_random_words(passage, seed, 1)]
    return [
        f"{generate_text(seed, 20)} {part} {generate_text(-seed, 20)}"
        for seed, part in enumerate(parts, 1)
    ]


def test_finds_edited_copies_despite_earlier_fragments(documents_of):
    texts = make_edited_copies_after_fragments(10)
    passages = rows(find_repeated_passages(documents_of(list(enumerate(texts)))))
    assert {(row[0], row[3]) for row in passages} == {
        (copy_id, copy_id - 1) for copy_id in range(10, 110, 11)
    }
    assert_coverage_matches_brute_force(passages, texts)


def test_finds_source_despite_older_versions(documents_of, nothing_broadcast):
    texts = [generate_text("first version", 56)]
    for seed in range(30):
        texts.append(replace_random_words(texts[-1], seed, 1))
    passages = rows(find_repeated_passages(documents_of(list(enumerate(texts)))))
    assert_sound_and_complete_for_exact_repeats(passages, dict(enumerate(texts)))
    assert_coverage_matches_brute_force(passages, texts)


@pytest.mark.parametrize(
    "repetition", [RepetitionConfig(12, 3, 0.8), RepetitionConfig(14, 5, 0.5)]
)
def test_small_vocabulary_passages_match_brute_force(documents_of, repetition):
    texts = [
        generate_text(seed, random.Random(seed).randrange(60), ["ba", "ba", "ko", "mi"])
        for seed in range(80)
    ]
    passages = rows(
        find_repeated_passages(documents_of(list(enumerate(texts))), repetition)
    )
    assert_coverage_matches_brute_force(passages, texts, repetition)


def make_short_passages_with_edited_copies(count: int) -> list[str]:
    """Return texts with 50- to 60-word passages, followed by copies with one word replaced, inserted or deleted in turn."""
    originals = [
        generate_text(f"short {seed}", 50 + seed % 11).split() for seed in range(count)
    ]
    copies = []
    for seed, passage in enumerate(originals):
        position = random.Random(seed).randrange(len(passage))
        added_words, num_removed = [(["new"], 1), (["new"], 0), ([], 1)][seed % 3]
        copies.append(
            passage[:position] + added_words + passage[position + num_removed :]
        )
    parts = enumerate(map(" ".join, originals + copies), 1)
    return [
        f"{generate_text(seed, seed % 7)} {part} {generate_text(-seed, seed % 5)}"
        for seed, part in parts
    ]


def test_short_passages_with_one_edit_match_brute_force(documents_of):
    texts = make_short_passages_with_edited_copies(600)
    assert_coverage_matches_brute_force(
        rows(find_repeated_passages(documents_of(list(enumerate(texts))))), texts
    )


def test_edited_passages_have_high_word_recall(documents_of):
    originals = [generate_text(f"original {seed}", 120) for seed in range(60)]
    edited = [
        replace_random_words(text, seed, 1).split()
        for seed, text in enumerate(originals)
    ]
    copies = [" ".join(doc_words[:40] + doc_words[41:]) for doc_words in edited]
    covered = defaultdict(set)
    for doc_id, start, end, source_id, *_ in rows(
        find_repeated_passages(documents_of(list(enumerate(originals + copies))))
    ):
        assert source_id == doc_id - 60
        covered[doc_id].update(range(start, end))

    repeated = defaultdict(set)
    for original_id, (copy, original) in enumerate(
        zip(map(words, copies), map(words, originals))
    ):
        for start in range(len(copy) - 49):
            if any(
                jaccard(copy[start : start + 50], original[i : i + 50]) >= 0.8
                for i in (start, start + 1)
            ):
                repeated[original_id + 60].update(range(start, start + 50))
    assert sum(
        len(covered[copy_id] & positions) for copy_id, positions in repeated.items()
    ) >= 0.97 * sum(map(len, repeated.values()))


def test_hash_collisions_cause_no_false_matches_or_missed_sources(documents_of):
    def make_text(seed: int, suffix: str) -> str:
        return " ".join(
            letter + suffix
            for letter in random.Random(seed).choices(string.ascii_lowercase, k=60)
        )

    (text_a, collision_a), (text_b, collision_b) = (
        [make_text(seed, suffix) for suffix in HASH_COLLISION_WORDS] for seed in (1, 2)
    )
    texts = [
        text_a,
        collision_a,
        collision_a,
        text_b,
        f"{text_b} {generate_text('between', 20)} {collision_b}",
    ]
    passages = rows(find_repeated_passages(documents_of(list(enumerate(texts)))))
    assert [(row[0], row[3]) for row in passages] == [(2, 1), (4, 3)]
    assert_coverage_matches_brute_force(passages, texts)


def test_keeps_only_first_occurrence_and_cleans_up_intermediate_tables(
    spark, documents_of
):
    documents = documents_of(
        [(1, "One, two; three four."), (2, "Zero ONE two three five"), (3, None)]
    )
    with scratch_scope(spark):
        passages = find_repeated_passages(
            documents, RepetitionConfig(min_words=3, shingle_words=2)
        )
        assert len(list(Path(new_scratch_path(spark, "unused")).parent.iterdir())) == 1
        assert rows(remove_passages(documents, passages)) == [
            (1, "One, two; three four."),
            (2, "Zero  five"),
            (3, ""),
        ]
