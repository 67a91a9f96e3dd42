"""The array algorithms that run inside tasks, each against a naive version."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coursemill.llm import setsketch
from coursemill.llm.arrays import (
    merge_intervals,
    mix64,
    counts_to_offsets,
    concat_ranges,
    sort_with_indices,
)
from coursemill.llm.batches import split_into_chunks, align_chunks_by_key
from coursemill.llm.compact_windows import find_compact_windows, sliding_jaccard
from coursemill.llm.fm_index import BLANK, FMIndex, build_suffix_array
from coursemill.llm.grammar import Decoder, compress
from coursemill.llm.packing import best_fit
from coursemill.llm.words import WHITE_SPACE, Words
from tests.llm.corpora import words

property_test_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
small_alphabet_lists = st.lists(st.integers(1, 3), max_size=120)


def hash_values(values) -> np.ndarray:
    return mix64(np.array(values, np.uint64))


@property_test_settings
@given(st.lists(st.text("aB9é学 \n\x00-_", max_size=30), min_size=1, max_size=5))
def test_words_and_their_hashes_follow_the_pattern(texts):
    for found, pattern in [
        (Words(pa.array(texts)), []),
        (Words(pa.array(texts), WHITE_SPACE), [r"[^ \t-\r]+"]),
    ]:
        expected = [words(text, *pattern) for text in texts]
        flat = [word.encode() for text in expected for word in text]
        assert found.counts.tolist() == list(map(len, expected))
        assert found.spellings().to_pylist() == flat
        shingles = [
            tuple(text[i : i + 3])
            for text in expected
            if text
            for i in range(max(len(text) - 2, 1))
        ]
        hashes = found.shingles(3)[0].tolist()
        assert len(hashes) == len(shingles)
        assert len(set(zip(shingles, hashes))) == len(set(shingles)) == len(set(hashes))


def test_long_words_that_differ_only_at_the_end_or_in_order_hash_differently():
    variants = [
        "x" * 40 + "a",
        "x" * 40 + "b",
        "x" * 8 + "a" * 8 + "b" * 8,
        "x" * 8 + "b" * 8 + "a" * 8,
    ]
    assert len(set(Words(pa.array(variants)).hashes())) == 4


@pytest.mark.parametrize("largest", [5, 2**62])
def test_sorting_is_stable_with_and_without_spare_bits(largest):
    keys = np.array([largest, 0, largest, 3, 0])
    assert sort_with_indices(keys)[1].tolist() == [1, 4, 3, 0, 2]


def test_intervals_merge_when_they_touch_or_nest():
    starts, ends = merge_intervals(
        np.array([10, 0, 2, 5, 11]), np.array([20, 5, 3, 7, 12])
    )
    assert list(zip(starts, ends)) == [(0, 7), (10, 20)]


def test_portions_keep_all_rows_and_groups_stay_whole():
    table = pa.table(
        {"key": [number // 7 for number in range(100)], "text": ["x" * 300] * 100}
    )
    portions = list(
        align_chunks_by_key(split_into_chunks(table.to_batches(9), 2_000), "key")
    )
    assert pa.Table.from_batches(portions).equals(table)
    assert sum(len(set(portion["key"].to_pylist())) for portion in portions) == 15
    assert max(map(len, portions)) <= 14


@property_test_settings
@given(
    small_alphabet_lists,
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=4), min_size=1, max_size=5
    ),
)
def test_the_fm_index_locates_every_occurrence(text, phrases):
    ended = [*text, 0]
    assert build_suffix_array(np.array(ended)).tolist() == sorted(
        range(len(ended)), key=lambda start: ended[start:]
    )
    index = FMIndex(np.array(text, np.int32), alphabet=5, sample_every=4)
    low, count = index.search(
        np.array([phrase + [BLANK] * (4 - len(phrase)) for phrase in phrases])
    )
    for number, phrase in enumerate(phrases):
        found = index.locate(concat_ranges(low[[number]], count[[number]]))
        assert sorted(found) == [
            start
            for start in range(len(text))
            if text[start : start + len(phrase)] == phrase
        ]


@property_test_settings
@given(small_alphabet_lists, st.integers(2, 4), st.data())
def test_any_range_of_a_grammar_decodes_exactly(ids, min_uses, data):
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    decoder = Decoder(compress(np.array(ids, np.uint32), min_uses))
    assert decoder.extract(0, len(ids)).tolist() == ids
    assert decoder.extract(start, end).tolist() == ids[start:end]


@pytest.mark.parametrize("period", [1, 2, 500])
def test_repeats_shrink_to_a_small_grammar(period):
    ids = np.tile(
        np.random.default_rng(1).permutation(50_000)[:period], 100_000 // period
    )
    grammar = compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.left) < 3 * period + 100
    assert (Decoder(grammar).extract(0, len(ids)) == ids).all()


@property_test_settings
@given(st.lists(st.integers(1, 16), max_size=60))
def test_each_length_goes_into_the_tightest_bin(lengths):
    rooms = []
    for length, chosen, offset in zip(lengths, *best_fit(lengths, 16)):
        tightest = min((room for room in rooms if room >= length), default=None)
        if tightest is None:
            rooms.append(tightest := 16)
        assert rooms[chosen] == tightest == 16 - offset
        rooms[chosen] -= length


@property_test_settings
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=25), min_size=1, max_size=3),
    st.integers(1, 6),
)
def test_every_long_subsequence_lies_in_the_one_window_of_its_least_hash(
    sequences, width
):
    hashes = hash_values(sum(sequences, []))
    offsets = counts_to_offsets(np.array(list(map(len, sequences))))
    windows = find_compact_windows(hashes, offsets, width).T.tolist()
    found = [
        (start, end, centre)
        for left, centre, right in windows
        for start in range(left, centre + 1)
        for end in range(max(centre + 1, start + width), right + 1)
    ]
    assert sorted(found) == [
        (start, end, start + hashes[start:end].argmin())
        for low, high in zip(offsets, offsets[1:])
        for start in range(low, high)
        for end in range(start + width, high + 1)
    ]


@property_test_settings
@given(
    st.lists(st.tuples(st.integers(1, 8), st.integers(1, 8)), min_size=5, max_size=40)
)
def test_sliding_similarity_counts_distinct_values(pairs):
    one, other = zip(*pairs)
    sets = [(set(one[i : i + 5]), set(other[i : i + 5])) for i in range(len(pairs) - 4)]
    found = sliding_jaccard(hash_values(one), hash_values(other), 5)[: len(sets)]
    assert found.tolist() == [len(a & b) / len(a | b) for a, b in sets]


def test_the_sketch_of_a_union_is_the_merge_of_the_sketches():
    elements = hash_values(range(200_000))
    parts = setsketch.build_sketches(elements, np.array([150_000, 0, 50_000]), 32)
    assert not parts[1].any()
    assert (
        setsketch.merge_sketches(parts[0], parts[2])
        == setsketch.build_sketches(elements, np.array([200_000]), 32)[0]
    ).all()


@pytest.mark.parametrize(
    ("shared", "own", "is_plausible"),
    [(800, 100, True), (950, 25, True), (400, 300, False)],
)
def test_the_joint_estimate_is_close_and_rules_out_only_distant_sets(
    shared, own, is_plausible
):
    for seed in range(20):
        values = hash_values(random.Random(seed).sample(range(10**9), shared + 2 * own))
        sizes = np.array([shared + own] * 2)
        sketches = setsketch.build_sketches(
            np.concatenate([values[own:], values[:-own]]), sizes, 288
        )
        estimate, plausible = setsketch.estimate_jaccard(
            sketches[0], sizes[0], sketches[1:], sizes[1:], 0.8
        )
        assert estimate[0] == pytest.approx(shared / 1000, abs=0.11)
        assert plausible[0] == is_plausible
