"""Count every shingle in a corpus to prune the sliding windows that contain too many unique shingles.

One row per shingle would cost far more than the texts, so shingles are shuffled as packed binary blocks (`parcels`),
one per chunk and bucket. They are counted by a short hash key. Collisions make shingles look shared, which can cause
false positives but never false negatives.

A frequent shingle would skew its bucket, so skewed buckets are salted into parts of bounded size. Their shingle
counts are pre-aggregated per chunk before the shuffle, and the totals are replicated to every part.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import (
    mix64,
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    find_run_boundaries,
    sort_with_indices,
)
from coursemill.llm.batches import (
    Columns,
    build_binary_column,
    map_chunks,
    map_partition_chunks,
)
from coursemill.llm.corpus import broadcast_if_small
from coursemill.llm.words import Words
from coursemill.operators.joins import lookup
from coursemill.operators.skew import get_max_group_rows, repartition_by_keys

# Shingle occurrence levels. A unique shingle has level 0. Otherwise one occurrence in the first document is `FIRST`
# and the rest in that document are `AGAIN`. Occurrences in later documents get `AGAIN` plus log2 of the total count.
FIRST, AGAIN = 1, 2

_ENTRY_DTYPE = np.dtype([("value", "<u4"), ("position", "<u4"), ("doc_id", "<i8")])
_KEY_BITS = 24
_BUCKET_TEXT_BYTES = 2 << 20
# Number of entries equivalent in size to one ordinary row.
_ENTRIES_PER_ROW = 5
_PACKED_ENTRIES_SCHEMA = "bucket long, is_total boolean, entries binary"
_COUNTS_SCHEMA = "bucket long, key long, count long, doc_id long"
_RANGES_SCHEMA = "doc_id long, start long, end long, level long, levels binary"


def shared_stretches(
    texts: DataFrame, shingle_words: int, width: int, needed: int
) -> DataFrame:
    """Find windows of `width` shingles in which at least `needed` shingles are at `level` or higher.

    Consecutive windows are returned as ranges from `start` to `end`, for both `FIRST` and `AGAIN`. `levels` holds
    one byte per shingle in the range. A range may extend past the last window of its document.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // _BUCKET_TEXT_BYTES,
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    by_shingle = map_chunks(
        texts,
        partial(_bucket_shingles, shingle_words, width, buckets),
        _PACKED_ENTRIES_SCHEMA,
        _BUCKET_TEXT_BYTES,
    )
    by_document = _map_buckets(
        _split_skewed_buckets(by_shingle, buckets),
        partial(_levels, buckets),
        _PACKED_ENTRIES_SCHEMA,
    )
    return _map_buckets(
        by_document, partial(_find_shared_ranges, width, needed), _RANGES_SCHEMA
    )


def _split_skewed_buckets(parcels: DataFrame, buckets: int) -> DataFrame:
    """Salt skewed buckets into parts, each with its own bucket number and a copy of the original bucket's totals."""
    part_bytes = (
        get_max_group_rows(parcels.sparkSession)
        * _ENTRIES_PER_ROW
        * _ENTRY_DTYPE.itemsize
    )
    num_parts = F.least(
        F.ceil(F.sum(F.length("entries")) / part_bytes), F.count("*")
    ).alias("parts")
    skewed_buckets = broadcast_if_small(
        parcels.groupBy("bucket").agg(num_parts).filter("parts > 1"), "crowded-buckets"
    )
    if skewed_buckets.isEmpty():
        return parcels
    partial_counts = map_partition_chunks(
        lookup(parcels, skewed_buckets, "bucket", "left_semi"),
        _count_shingles,
        _COUNTS_SCHEMA,
    )
    totals = partial_counts.groupBy("bucket", "key").agg(
        F.sum("count").alias("count"), F.min("doc_id").alias("doc_id")
    )
    totals = lookup(
        map_chunks(totals.filter("count > 1"), _pack_totals, _PACKED_ENTRIES_SCHEMA),
        skewed_buckets,
        "bucket",
        "inner",
    )
    replicated_totals = totals.withColumn(
        "part", F.expr("explode(sequence(0L, parts - 1))")
    )
    salted = lookup(parcels, skewed_buckets, "bucket").withColumn(
        "part", F.expr("pmod(xxhash64(entries), nvl(parts, 1))")
    )
    return (
        salted.union(replicated_totals)
        .withColumn("bucket", F.col("bucket") + buckets * F.col("part"))
        .drop("parts", "part")
    )


def _pack_entries(
    bucket: np.ndarray, is_total: bool = False, **fields: np.ndarray
) -> Columns:
    """Pack entries into one block per bucket, transposed into byte planes for much better compression."""
    bucket, order = sort_with_indices(bucket)
    entries = np.empty(len(order), _ENTRY_DTYPE)
    for name, values in fields.items():
        entries[name] = values[order]
    data = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize)
    bounds = find_run_boundaries(bucket)
    parcels = [
        data[bucket_slice].T.tobytes()
        for bucket_slice in map(slice, bounds, bounds[1:])
    ]
    return {
        "bucket": bucket[bounds[:-1]],
        "is_total": np.full(len(parcels), is_total),
        "entries": parcels,
    }


def _unpack_entries(parcels: Iterable[bytes]) -> np.ndarray:
    data = np.hstack(
        [
            np.frombuffer(block, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
            for block in parcels
        ]
    )
    return np.frombuffer(np.ascontiguousarray(data.T), _ENTRY_DTYPE)


def _map_buckets(
    parcels: DataFrame, compute: Callable[..., Iterator[Columns]], schema: str
) -> DataFrame:
    """Call `compute` on each bucket's entries, passing its totals as a second argument if it has any."""

    def process_partition(portions: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row for portion in portions for row in zip(*portion.to_pydict().values())
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            yield from compute(
                *[
                    _unpack_entries(map(itemgetter(2), group))
                    for _, group in groupby(bucket_rows, itemgetter(1))
                ]
            )

    return map_partition_chunks(
        repartition_by_keys(parcels, "bucket").sortWithinPartitions(
            "bucket", "is_total"
        ),
        process_partition,
        schema,
    )


def _bucket_shingles(
    shingle_words: int, width: int, buckets: int, portion: pa.RecordBatch
) -> Columns:
    shingles, offsets = Words(portion["text"]).shingles(shingle_words)
    counts = np.where(np.diff(offsets) >= width, np.diff(offsets), 0)
    shingles = shingles[concat_ranges(offsets[:-1], counts)]
    return _pack_entries(
        shingles.astype(np.uint32) % buckets,
        value=shingles >> 64 - _KEY_BITS,
        position=concat_ranges(np.zeros_like(counts), counts),
        doc_id=np.repeat(portion["doc_id"].to_numpy(), counts),
    )


def _count_shingles(portions: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for portion in portions:
        parcels = portion["entries"].to_pylist()
        bucket = np.repeat(
            portion["bucket"].to_numpy(),
            [len(block) // _ENTRY_DTYPE.itemsize for block in parcels],
        )
        entries = _unpack_entries(parcels)
        keys, order = sort_with_indices(bucket << _KEY_BITS | entries["value"])
        bounds = find_run_boundaries(keys)
        bucket, key = np.divmod(keys[bounds[:-1]], 1 << _KEY_BITS)
        first_doc_ids = np.minimum.reduceat(entries["doc_id"][order], bounds[:-1])
        yield {
            "bucket": bucket,
            "key": key,
            "count": np.diff(bounds),
            "doc_id": first_doc_ids,
        }


def _pack_totals(portion: pa.RecordBatch) -> Columns:
    """Pack totals as entries: `doc_id` is the shingle's first document and `position` holds its level in later ones."""
    bucket, key, counts, first_doc_ids = (
        column.to_numpy() for column in portion.columns
    )
    return _pack_entries(
        bucket,
        is_total=True,
        value=key,
        position=_compute_repeat_level(counts),
        doc_id=first_doc_ids,
    )


def _compute_repeat_level(counts: np.ndarray) -> np.ndarray:
    return AGAIN + np.log2(counts).astype(np.uint8)


def _levels(
    buckets: int, entries: np.ndarray, totals: np.ndarray | None = None
) -> Iterator[Columns]:
    keys, order = sort_with_indices(entries["value"])
    bounds = find_run_boundaries(keys)
    counts = np.diff(bounds)
    if totals is None:
        shared_indices = np.flatnonzero(counts > 1)
    else:
        _, shared_indices, totals_indices = np.intersect1d(
            keys[bounds[:-1]], totals["value"], assume_unique=True, return_indices=True
        )
    entries = entries[
        order[concat_ranges(bounds[shared_indices], counts[shared_indices])]
    ]
    counts = counts[shared_indices]
    doc_id = entries["doc_id"]
    key_indices = counts_to_row_indices(counts)
    if totals is None:
        repeat_levels = _compute_repeat_level(counts)
        first_doc_ids = np.minimum.reduceat(doc_id, counts_to_offsets(counts)[:-1])
    else:
        repeat_levels = totals["position"][totals_indices]
        first_doc_ids = totals["doc_id"][totals_indices]
    levels = repeat_levels[key_indices]
    first_doc_indices = np.flatnonzero(doc_id == first_doc_ids[key_indices])
    levels[first_doc_indices] = AGAIN
    levels[
        first_doc_indices[find_run_boundaries(key_indices[first_doc_indices])[:-1]]
    ] = FIRST
    yield _pack_entries(
        mix64(doc_id.astype(np.uint64)) % buckets,
        value=levels,
        position=entries["position"],
        doc_id=doc_id,
    )


def _find_shared_ranges(
    width: int, needed: int, entries: np.ndarray
) -> Iterator[Columns]:
    doc_ids, row = np.unique(entries["doc_id"], return_inverse=True)
    position = entries["position"].astype(np.int64)
    lengths = np.zeros(len(doc_ids), np.int64)
    np.maximum.at(lengths, row, position + 1)
    offsets = counts_to_offsets(lengths + width)
    levels = np.zeros(offsets[-1], np.uint8)
    window_starts = concat_ranges(offsets[:-1], lengths)
    levels[offsets[row] + position] = entries["value"]
    for level in FIRST, AGAIN:
        prefix_sums = counts_to_offsets(levels >= level)
        matching_starts = window_starts[
            prefix_sums[window_starts + width] - prefix_sums[window_starts] >= needed
        ]
        bounds = find_run_boundaries(matching_starts - np.arange(len(matching_starts)))
        range_starts = matching_starts[bounds[:-1]]
        counts = np.diff(bounds)
        row = np.searchsorted(offsets, range_starts, "right") - 1
        yield {
            "doc_id": doc_ids[row],
            "start": range_starts - offsets[row],
            "end": range_starts - offsets[row] + counts,
            "level": np.full(len(row), level),
            "levels": build_binary_column(
                levels[concat_ranges(range_starts, counts + width - 1)],
                counts_to_offsets(counts + width - 1),
            ),
        }
