"""Find passages that are exact or near duplicates of a passage in an earlier document.

A *window* (a "stretch" in `shared_stretches`) is `min_words` consecutive words, identified by its start position. For
each hash function, a *compact window* represents the range of windows that share the same minimum shingle. Each compact
window is matched only with the first one in the corpus that has the same min-hash, so a passage in a billion documents
produces just a billion matches. Windows with enough overlapping matches to one source are verified against the text.

This resolves most duplicates cheaply, but not all: the first occurrence of a min-hash can mask a true source, and an
edit can change min-hashes or split their votes. Each remaining window is therefore compared, at every shift, with the
earlier windows that contain its rarest shingles, until a match is found or the candidates are exhausted. Both stages
skip windows that have too many unshared shingles to reach the similarity threshold.

A *self-repeat* is a window that occurs earlier in the same document. Repetitive text is almost all self-repeats, each
of which would produce its own match, so they are skipped and inherit the result of their first occurrence at the end.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm import prefix_filter
from coursemill.llm.arrays import (
    distinct,
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_run_boundaries,
    generate_hash_seeds,
)
from coursemill.llm.batches import (
    MAX_CHUNK_BYTES,
    Columns,
    flatten_binary_column,
    map_chunks,
    map_partition_chunks,
    explode_struct_lists,
    align_chunks_by_key,
)
from coursemill.llm.compact_windows import (
    find_compact_windows,
    find_first_equal_windows,
    sliding_jaccard,
)
from coursemill.llm.corpus import broadcast_if_small, select_texts
from coursemill.llm.shared_stretches import AGAIN, FIRST, shared_stretches
from coursemill.llm.spans import remove_spans
from coursemill.llm.words import Words
from coursemill.operators.joins import lookup
from coursemill.operators.skew import get_max_group_rows, repartition_by_keys
from coursemill.sources.scratch import materialize, materialize_in_scope

# There is a compact window every few words, so its centre and window range are bit-packed into one column, `place`.
_WINDOWS_SCHEMA = "min_hash long, doc_id long, place long, is_first_in_document boolean"
_FIELD_BITS = 16
_ALIGNMENT_KEY = ["doc_id", "source_doc_id", "shift"]
_RUNS_SCHEMA = "pair long, first long, count long, similarity double"
_PASSAGES_SCHEMA = "doc_id long, start_word long, end_word long, source_doc_id long, source_start_word long, similarity double"
_JOIN_SIDE_SCHEMA = "shingle long, doc_id long, start long, end long, size long"
_SOURCES_SCHEMA = (
    "doc_id long, start long, source_doc_id long, source_start long, similarity double"
)
_WORDS_PER_REQUEST_LIST = 200_000


@dataclass(frozen=True)
class RepetitionConfig:
    """Two windows of `min_words` words are duplicates if the Jaccard similarity of their shingles reaches `threshold`.

    The first stage compares two windows if `votes` of their `hashes` min-hashes agree. These two settings can change
    which source is reported, but not which windows are found.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    hashes: int = 4
    votes: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.min_words < 1 << _FIELD_BITS
            and 0 < self.votes <= self.hashes
        ):
            raise ValueError(
                "need 0 < shingle_words <= min_words < 65536 and 0 < votes <= hashes"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.shingle_words + 1

    @property
    def needed(self) -> int:
        """The required overlap: a window lacks at most `width - needed` distinct shingles of a similar window."""
        return math.ceil(self.threshold * self.width - prefix_filter.TOLERANCE)


def find_repeated_passages(
    documents: DataFrame, repetition: RepetitionConfig = RepetitionConfig()
) -> DataFrame:
    """Return one row per passage: overlapping windows that duplicate windows of one document with a lower id.

    A passage spans words [`start_word`, `end_word`) of `doc_id`. Its first window matches the one at
    `source_start_word` of `source_doc_id`, and `similarity` is the mean over its windows. Every duplicate window is
    found and verified. If it has several sources, the most similar min-hash candidate is chosen, with ties going to the
    lowest id; if there is none, the source with the lowest id is. Passages with different sources can overlap.

    Words consist of letters and digits, with A to Z lowercased. Null, empty and short texts have no passages, and
    neither do texts that only repeat themselves. Long texts are not truncated. Rows with a null `doc_id` are dropped,
    rows are deduplicated by `doc_id` keeping the maximum text, and other columns are ignored. Empty input returns no
    rows.
    """
    return materialize_in_scope(
        documents.sparkSession,
        partial(_find_passages, select_texts(documents), repetition),
        "passages",
    )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each `doc_id` with `passages` removed from its `text`, keeping only the first occurrence of each."""
    span = F.struct(F.col("start_word").alias("start"), F.col("end_word").alias("end"))
    return remove_spans(
        documents, passages.select("doc_id", F.array(span).alias("spans"))
    )


def _find_passages(texts: DataFrame, repetition: RepetitionConfig) -> DataFrame:
    shared_ranges = shared_stretches(
        texts, repetition.shingle_words, repetition.width, repetition.needed
    )
    shared_ranges = materialize(shared_ranges, "shared-stretches")
    candidate_ranges = shared_ranges.filter(F.col("level") == FIRST).select(
        "doc_id", "start", "end"
    )
    # This is the only join against the full corpus. Later steps read only the documents with shared content.
    with_ranges = materialize(_with_ranges(texts, candidate_ranges), "involved-texts")
    texts = with_ranges.drop("ranges")
    compact_windows = map_chunks(
        with_ranges, partial(_compute_minhash_windows, repetition), _WINDOWS_SCHEMA
    )
    runs = materialize(
        _verified(
            texts, _match_windows(materialize(compact_windows, "windows")), repetition
        ),
        "repeated-runs",
    )

    # Exclude exact duplicates from the index, since the earlier copy is an equally good source.
    source_ranges = _subtract_ranges(candidate_ranges, runs.filter("similarity = 1"))
    index_entries = map_chunks(
        _with_ranges(texts, source_ranges),
        partial(_build_index_entries, repetition),
        _JOIN_SIDE_SCHEMA,
    )
    unresolved = _find_unresolved_documents(
        texts, shared_ranges.filter(F.col("level") == AGAIN), runs, repetition
    )
    probes = materialize(
        map_partition_chunks(
            unresolved, partial(_build_probe_entries, repetition), _JOIN_SIDE_SCHEMA
        ),
        "probes",
    )
    runs = runs.unionByName(
        _search_source_runs(texts, probes, index_entries, repetition)
    )
    return map_chunks(
        _with_ranges(texts, runs),
        partial(_merge_runs_into_passages, repetition),
        _PASSAGES_SCHEMA,
    )


def _match_windows(compact_windows: DataFrame) -> DataFrame:
    """Match each compact window to the first one with the same min-hash. Their centres are `shift` words apart.

    The windows from `start` to `end` lie in both compact windows once the centres are aligned.
    """

    def unpack_field(column: str, index: int) -> Column:
        return F.shiftright(column, index * _FIELD_BITS) % (1 << _FIELD_BITS)

    first_occurrences = compact_windows.filter("is_first_in_document").groupBy(
        "min_hash"
    )
    first_occurrences = first_occurrences.agg(
        F.min("doc_id").alias("source_doc_id"),
        F.min_by("place", "doc_id").alias("source"),
        F.count("*").alias("count"),
    )
    matched = lookup(
        compact_windows.drop("is_first_in_document"),
        first_occurrences.filter("count > 1"),
        "min_hash",
        "inner",
    )
    centre, source_centre = (
        F.shiftright(column, 2 * _FIELD_BITS) for column in ("place", "source")
    )
    return matched.filter("doc_id <> source_doc_id OR place <> source").select(
        "doc_id",
        "source_doc_id",
        (source_centre - centre).alias("shift"),
        (centre - F.least(unpack_field("place", 1), unpack_field("source", 1))).alias(
            "start"
        ),
        (
            centre - F.greatest(unpack_field("place", 0), unpack_field("source", 0)) + 1
        ).alias("end"),
    )


def _find_covered_ranges(
    intervals: DataFrame, keys: Sequence[str], min_coverage: int
) -> DataFrame:
    """Return, per `keys`, the [`start`, `end`) ranges where the intervals' total `weight` is at least `min_coverage`."""
    events = intervals.repartition("doc_id").selectExpr(
        *keys, "stack(2, start, weight, end, -weight) AS (at, step)"
    )
    sweep = Window.partitionBy(*keys).orderBy("at", F.col("step").desc())
    coverage = F.sum("step").over(
        sweep.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_covered = F.col("level") >= min_coverage
    was_covered = F.col("level") - F.col("step") >= min_coverage
    transitions = events.withColumn("level", coverage).filter(is_covered != was_covered)
    covered_ranges = transitions.withColumn("end", F.lead("at").over(sweep)).filter(
        is_covered & (F.col("at") < F.col("end"))
    )
    return covered_ranges.select(*keys, F.col("at").alias("start"), "end")


def _subtract_ranges(ranges: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the parts of `ranges` not covered by any of the `runs`. The `ranges` must be disjoint."""
    weighted_ranges = ranges.selectExpr("doc_id", "start", "end", "1 weight")
    return _find_covered_ranges(
        weighted_ranges.union(runs.selectExpr("doc_id", "start", "end", "-1")),
        ["doc_id"],
        1,
    )


def _verified(
    texts: DataFrame, matches: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Return the [`start`, `end`) runs of windows that have enough `votes` for an alignment and meet the threshold."""
    earlier_matches = matches.filter(
        "source_doc_id < doc_id AND start < end"
    ).withColumn("weight", F.lit(1))
    candidates = _find_covered_ranges(earlier_matches, _ALIGNMENT_KEY, repetition.votes)
    candidates = materialize(
        candidates.withColumn("pair", F.monotonically_increasing_id()), "candidates"
    )
    candidate_requests = candidates.selectExpr(
        "doc_id", "start", "end", "2 * pair AS tag"
    )
    source_requests = candidates.selectExpr(
        "source_doc_id", "start + shift", "end + shift", "2 * pair + 1"
    )
    excerpts = _fetch_excerpts(
        texts, candidate_requests.union(source_requests), repetition
    ).selectExpr("tag div 2 AS pair", "tag", "text")
    paired_excerpts = repartition_by_keys(excerpts, "pair").sortWithinPartitions("tag")
    runs = map_partition_chunks(
        paired_excerpts, partial(_compare_excerpts, repetition), _RUNS_SCHEMA
    )
    return runs.join(candidates, "pair").selectExpr(
        *_ALIGNMENT_KEY,
        "start + first AS start",
        "start + first + count AS end",
        "similarity",
    )


def _find_unresolved_documents(
    texts: DataFrame,
    candidates: DataFrame,
    runs: DataFrame,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Return the documents with `candidates` not covered by `runs`, along with those `ranges` and their `levels`."""
    candidate_ranges = candidates.selectExpr(
        "doc_id", "start AS low", "end AS high", "levels"
    )
    unresolved = (
        _subtract_ranges(candidates, runs)
        .join(candidate_ranges, "doc_id")
        .filter("low <= start AND start < high")
    )
    length = F.col("end") - F.col("start") + repetition.width - 1
    levels = F.substring("levels", F.col("start") - F.col("low") + 1, length).alias(
        "levels"
    )
    ranges_by_doc = unresolved.groupBy("doc_id").agg(
        F.collect_list(
            F.struct(F.struct("start", "end").alias("ranges"), levels)
        ).alias("parts"),
        F.sum(3 + length / 8).alias("numbers"),
    )
    ranges_by_doc = ranges_by_doc.select(
        "doc_id", "parts.ranges", "parts.levels", "numbers"
    )
    return texts.join(
        broadcast_if_small(ranges_by_doc, "level-lists", F.col("numbers")), "doc_id"
    )


def _search_source_runs(
    texts: DataFrame,
    probes: DataFrame,
    index_entries: DataFrame,
    repetition: RepetitionConfig,
) -> DataFrame:
    """Return runs of probe windows that match an indexed window, choosing the lowest source id and its best match."""
    join_sides = materialize(
        _build_join_sides(probes, index_entries, repetition).withColumn(
            "tag", F.monotonically_increasing_id()
        ),
        "sides",
    )
    excerpts = _fetch_excerpts(
        texts, join_sides.select("doc_id", "start", "end", "tag"), repetition
    ).join(join_sides, "tag")
    excerpts = excerpts.withColumn(
        "other", F.expr("explode(sequence(0L, other_blocks - 1))")
    )
    cell_key = F.expr(
        "IF(is_probe, xxhash64(shingle, block, other), xxhash64(shingle, other, block))"
    ).alias("cell")
    cells = repartition_by_keys(
        excerpts.select(cell_key, "doc_id", "is_probe", "start", "size", "text"), "cell"
    )
    cells = cells.sortWithinPartitions("cell", "doc_id", F.col("is_probe").desc())
    matches = map_partition_chunks(
        cells, partial(_find_first_sources, repetition), _SOURCES_SCHEMA
    ).repartition("doc_id")

    best_match = F.min(
        F.struct(
            "source_doc_id", (-F.col("similarity")).alias("negated"), "source_start"
        )
    ).alias("best")
    matches = (
        matches.groupBy("doc_id", "start")
        .agg(best_match)
        .select("doc_id", "start", "best.*")
    )
    matches = matches.withColumn("shift", F.col("source_start") - F.col("start"))
    run_id = F.col("start") - F.row_number().over(
        Window.partitionBy(*_ALIGNMENT_KEY).orderBy("start")
    )
    runs = matches.withColumn("run", run_id).groupBy(*_ALIGNMENT_KEY, "run")
    return runs.agg(
        F.min("start").alias("start"),
        (F.max("start") + 1).alias("end"),
        (-F.avg("negated")).alias("similarity"),
    ).drop("run")


def _build_join_sides(
    probes: DataFrame, index_entries: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Return the probes and index entries that may match. Each gets a `block` to pair with all `other_blocks`.

    Frequent shingles are salted into many blocks on both sides, so that no single task receives all their excerpts.
    """
    probe_stats = probes.groupBy("shingle").agg(
        F.max("doc_id").alias("last"), F.max("size").alias("largest")
    )
    index_entries = lookup(
        index_entries,
        broadcast_if_small(probe_stats, "asked-shingles"),
        "shingle",
        "inner",
    )
    index_entries = materialize(
        index_entries.filter("doc_id < last AND size <= largest").drop(
            "last", "largest"
        ),
        "holders",
    )
    index_stats = index_entries.groupBy("shingle").agg(
        F.min("doc_id").alias("first"), F.min("size").alias("least")
    )
    probes = (
        lookup(probes, index_stats, "shingle", "inner")
        .filter("first < doc_id AND least <= size")
        .drop("first", "least")
    )
    join_sides = probes.withColumn("is_probe", F.lit(True)).unionByName(
        index_entries.withColumn("is_probe", F.lit(False))
    )

    is_probe = F.col("is_probe")
    rows_per_block = math.ceil(
        get_max_group_rows(probes.sparkSession) / repetition.min_words
    )
    block_counts = join_sides.groupBy("shingle").agg(
        F.ceil(F.count_if(is_probe) / rows_per_block).alias("probe_blocks"),
        F.ceil(F.count_if(~is_probe) / rows_per_block).alias("holder_blocks"),
    )
    return lookup(
        join_sides, block_counts.filter("probe_blocks > 0"), "shingle", "inner"
    ).selectExpr(
        *join_sides.columns,
        "pmod(xxhash64(doc_id, start), IF(is_probe, probe_blocks, holder_blocks)) AS block",
        "IF(is_probe, holder_blocks, probe_blocks) AS other_blocks",
    )


def _with_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Collect each document's `ranges` into an array column and inner join it to `texts`."""
    fields = ranges.drop("doc_id").columns
    ranges_by_doc = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct(*fields)).alias("ranges")
    )
    return texts.join(
        broadcast_if_small(
            ranges_by_doc, "range-lists", len(fields) * F.size("ranges")
        ),
        "doc_id",
    )


def _fetch_excerpts(
    texts: DataFrame, requests: DataFrame, repetition: RepetitionConfig
) -> DataFrame:
    """Return the `tag` and `text` for each requested range of windows in a `doc_id`.

    A document is parsed once per bounded batch of requests, so a heavily duplicated one is spread over many tasks.
    """
    requests = requests.withColumn(
        "words", F.col("end") - F.col("start") + repetition.min_words - 1
    )
    batch_counts = requests.groupBy("doc_id").agg(
        F.ceil(F.sum("words") / _WORDS_PER_REQUEST_LIST).alias("lists")
    )
    batches = lookup(requests, batch_counts, "doc_id").groupBy(
        "doc_id", F.pmod(F.xxhash64("tag"), F.col("lists"))
    )
    batches = batches.agg(
        F.collect_list(F.struct("tag", "start", "words")).alias("requests")
    ).select("doc_id", "requests")
    requested_texts = lookup(
        texts,
        broadcast_if_small(batches, "request-lists", 3 * F.size("requests")),
        "doc_id",
        "inner",
    )
    return map_partition_chunks(
        requested_texts, _extract_excerpts, "tag long, text binary"
    )


def _build_range_mask(
    portion: pa.RecordBatch, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return a boolean mask of the shingles that start a complete window within `ranges`."""
    row, start, end = explode_struct_lists(portion["ranges"])
    counts = np.maximum(np.minimum(end, np.diff(offsets)[row] - width + 1) - start, 0)
    mask = np.zeros(offsets[-1], bool)
    mask[concat_ranges(offsets[row] + start, counts)] = True
    return mask


def _find_distinct_window_starts(
    portion: pa.RecordBatch, shingles: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    is_original = find_first_equal_windows(
        shingles, np.diff(offsets), width
    ) == np.arange(len(shingles))
    return np.flatnonzero(is_original & _build_range_mask(portion, offsets, width))


def _compute_minhash_windows(
    repetition: RepetitionConfig, portion: pa.RecordBatch
) -> Columns:
    shingles, offsets = Words(portion["text"]).shingles(repetition.shingle_words)
    compact_windows = []
    for seed in generate_hash_seeds(repetition.hashes):
        hashes = shingles * seed
        left, centre, right = find_compact_windows(hashes, offsets, repetition.width)
        first_start = np.maximum(left, centre - repetition.width + 1)
        last_start = np.minimum(centre, right - repetition.width)
        compact_windows.append(
            [hashes[centre].view(np.int64), centre, first_start, last_start]
        )
    min_hashes, centre, first_start, last_start = np.hstack(compact_windows)
    row = np.searchsorted(offsets, centre, "right") - 1
    packed_positions = (
        (centre - offsets[row]) << _FIELD_BITS | centre - first_start
    ) << _FIELD_BITS | centre - last_start
    is_first = np.zeros(len(row), bool)
    is_first[np.unique(min_hashes + row, return_index=True)[1]] = True

    # Only documents with a repeated min-hash can contain self-repeats.
    repetitive_rows = distinct(row[~is_first])
    is_original = np.ones(len(shingles), bool)
    lengths = np.diff(offsets)[repetitive_rows]
    positions = concat_ranges(offsets[repetitive_rows], lengths)
    is_original[positions] = find_first_equal_windows(
        shingles[positions], lengths, repetition.width
    ) == np.arange(len(positions))
    originals_before = counts_to_offsets(
        is_original & _build_range_mask(portion, offsets, repetition.width)
    )
    selected = np.flatnonzero(
        originals_before[last_start + 1] > originals_before[first_start]
    )
    return {
        "min_hash": min_hashes[selected],
        "doc_id": portion["doc_id"].take(row[selected]),
        "place": packed_positions[selected],
        "is_first_in_document": is_first[selected],
    }


def _build_probe_entries(
    repetition: RepetitionConfig, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield prefix filter probes. Shingles absent from all earlier documents sort first and need no lookup."""
    for portion in portions:
        shingles, offsets = Words(portion["text"]).shingles(repetition.shingle_words)
        (row, start, _), (range_levels, bounds) = explode_struct_lists(
            portion["ranges"]
        ), flatten_binary_column(portion["levels"].flatten())
        counts = np.minimum(np.diff(bounds), np.diff(offsets)[row] - start)
        levels = np.zeros(len(shingles), np.uint64)
        levels[concat_ranges(offsets[row] + start, counts)] = np.maximum(
            range_levels[concat_ranges(bounds[:-1], counts)], AGAIN
        )
        sort_keys = levels << 56 | shingles >> 8
        window_starts = _find_distinct_window_starts(
            portion, shingles, offsets, repetition.width
        )
        for batch in prefix_filter.chunks(len(window_starts)):
            entries = np.stack(
                prefix_filter.probes(
                    sort_keys,
                    window_starts[batch],
                    repetition.width,
                    repetition.threshold,
                )
            )
            yield _build_side_columns(
                portion, shingles, offsets, entries[:, levels[entries[0]] > AGAIN]
            )


def _build_index_entries(
    repetition: RepetitionConfig, portion: pa.RecordBatch
) -> Columns:
    shingles, offsets = Words(portion["text"]).shingles(repetition.shingle_words)
    window_starts = _find_distinct_window_starts(
        portion, shingles, offsets, repetition.width
    )
    return _build_side_columns(
        portion,
        shingles,
        offsets,
        prefix_filter.find_index_entries(shingles, window_starts, repetition.width),
    )


def _build_side_columns(
    portion: pa.RecordBatch,
    shingles: np.ndarray,
    offsets: np.ndarray,
    entries: Sequence[np.ndarray],
) -> Columns:
    position, start, end, size = entries
    row = np.searchsorted(offsets, position, "right") - 1
    return {
        "shingle": shingles[position].view(np.int64),
        "doc_id": portion["doc_id"].take(row),
        "start": start - offsets[row],
        "end": end - offsets[row],
        "size": size,
    }


def _compute_exact_shingles(
    portion: pa.RecordBatch, repetition: RepetitionConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Like `Words.shingles`, but the upper 40 bits, which are used for comparison, are collision-free."""
    words = Words(portion["text"])
    shingle_ids = (
        pa.array(words.shingle_numbers(repetition.shingle_words))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return shingle_ids.astype(np.uint64) << 24, counts_to_offsets(
        words.shingle_counts(repetition.shingle_words)
    )


def _find_first_sources(
    repetition: RepetitionConfig, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Compare each probe window with the earlier index entries in its cell, in doubling batches, until one matches."""
    for portion in align_chunks_by_key(portions, "cell"):
        cell, doc_id, start, size = (
            portion[name].to_numpy() for name in ("cell", "doc_id", "start", "size")
        )
        is_probe = portion["is_probe"].to_numpy(zero_copy_only=False)
        shingles, offsets = _compute_exact_shingles(portion, repetition)
        excerpts = prefix_filter.Excerpts(
            shingles, offsets, repetition.width, repetition.threshold
        )
        index_rows = np.flatnonzero(~is_probe)
        index_rows_before = counts_to_offsets(~is_probe)
        document_bounds = np.union1d(
            find_run_boundaries(cell[index_rows]),
            find_run_boundaries(doc_id[index_rows]),
        )
        counts = np.where(is_probe, np.diff(offsets) - repetition.width + 1, 0)
        probe_rows = counts_to_row_indices(counts)
        window_offsets = concat_ranges(np.zeros_like(counts), counts)

        for batch in prefix_filter.chunks(len(probe_rows)):
            row = probe_rows[batch]
            window_offset = window_offsets[batch]
            step = 1
            low = index_rows_before[np.searchsorted(cell, cell[row])]
            high = index_rows_before[row]
            while (low < high).any():
                # End each round on a document boundary so that the document's best window is considered.
                stop = document_bounds[
                    np.searchsorted(document_bounds, np.minimum(low + step, high))
                ]
                queries = counts_to_row_indices(stop - low)
                candidates = index_rows[concat_ranges(low, stop - low)]
                eligible = np.flatnonzero(size[candidates] <= size[row[queries]])
                low, step = stop, 2 * step
                for pair_batch in prefix_filter.chunks(len(eligible)):
                    query = queries[eligible[pair_batch]]
                    candidate = candidates[eligible[pair_batch]]
                    pair, position, similarity = excerpts.most_similar(
                        offsets[row[query]] + window_offset[query], candidate
                    )
                    query, candidate = query[pair], candidate[pair]
                    low[query] = high[query]
                    yield {
                        "doc_id": doc_id[row[query]],
                        "start": start[row[query]] + window_offset[query],
                        "source_doc_id": doc_id[candidate],
                        "source_start": start[candidate] + position,
                        "similarity": similarity,
                    }


def _extract_excerpts(portions: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for portion in portions:
        words, (row, tags, starts, counts) = Words(
            portion["text"]
        ), explode_struct_lists(portion["requests"])
        first_word = words.offsets[row] + starts
        data, byte_starts, byte_ends = (
            words.data.tobytes(),
            words.starts[first_word],
            words.ends[first_word + counts - 1],
        )
        bounds = find_run_boundaries(
            np.cumsum(byte_ends - byte_starts) // MAX_CHUNK_BYTES
        )
        for batch in map(slice, bounds, bounds[1:]):
            texts = [
                data[start:end]
                for start, end in zip(byte_starts[batch], byte_ends[batch])
            ]
            yield {"tag": tags[batch], "text": texts}


def _compare_excerpts(
    repetition: RepetitionConfig, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield runs of similar windows. Rows must alternate between a candidate and its source, with equal word counts."""
    for portion in align_chunks_by_key(portions, "pair"):
        shingles, offsets = _compute_exact_shingles(portion, repetition)
        is_source = counts_to_row_indices(np.diff(offsets)) % 2 == 1
        offsets = offsets[::2] // 2
        similarity = sliding_jaccard(
            shingles[~is_source], shingles[is_source], repetition.width
        )
        window_starts = concat_ranges(
            offsets[:-1], np.diff(offsets) - repetition.width + 1
        )
        matches = window_starts[similarity[window_starts] >= repetition.threshold]

        row = np.searchsorted(offsets, matches, "right") - 1
        bounds = find_run_boundaries(matches + row - np.arange(len(matches)))
        run_starts = bounds[:-1]
        run_lengths = np.diff(bounds)
        yield {
            "pair": portion["pair"].take(2 * row[run_starts]),
            "first": matches[run_starts] - offsets[row[run_starts]],
            "count": run_lengths,
            "similarity": np.add.reduceat(similarity[matches], run_starts)
            / run_lengths,
        }


def _merge_runs_into_passages(
    repetition: RepetitionConfig, portion: pa.RecordBatch
) -> Columns:
    shingles, offsets = _compute_exact_shingles(portion, repetition)
    runs = row, source, shift, start, end, similarity = explode_struct_lists(
        portion["ranges"]
    )
    worst_to_best = np.lexsort((-shift, -source, similarity.round(9)))
    row, source, shift, start, end, similarity = (
        column[worst_to_best] for column in runs
    )
    best_run = np.full(len(shingles), -1)
    np.maximum.at(
        best_run,
        concat_ranges(offsets[row] + start, end - start),
        counts_to_row_indices(end - start),
    )

    first_occurrences = find_first_equal_windows(
        mix64(shingles), np.diff(offsets), repetition.width
    )
    window_starts = np.flatnonzero(best_run[first_occurrences] >= 0)
    window_starts = window_starts[
        np.argsort(source[best_run[first_occurrences[window_starts]]], kind="stable")
    ]
    run = best_run[first_occurrences[window_starts]]
    is_boundary = np.ones(len(run) + 1, bool)
    is_boundary[1:-1] = (
        np.diff(source[run])
        | np.diff(row[run])
        | (np.diff(window_starts) > repetition.min_words)
    )
    bounds = np.flatnonzero(is_boundary)
    first_start = window_starts[bounds[:-1]]
    last_start = window_starts[bounds[1:] - 1]
    first_run = run[bounds[:-1]]
    doc_offset = offsets[row[first_run]]
    return {
        "doc_id": portion["doc_id"].take(row[first_run]),
        "start_word": first_start - doc_offset,
        "end_word": last_start - doc_offset + repetition.min_words,
        "source_doc_id": source[first_run],
        "source_start_word": first_occurrences[first_start]
        - doc_offset
        + shift[first_run],
        "similarity": (
            np.add.reduceat(similarity[run], bounds[:-1]) / np.diff(bounds)
        ).round(6),
    }
