"""Merge, count and remove spans: zero-based, half-open ranges of word positions in a document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import counts_to_offsets
from coursemill.llm.batches import (
    Columns,
    build_binary_column,
    map_chunks,
    explode_struct_lists,
)
from coursemill.llm.corpus import broadcast_if_small, select_texts
from coursemill.llm.words import Words

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge_sorted_bounds(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.transform(F.array(bounds), merge_sorted_bounds)[0]


def count_span_words(spans: Column | str) -> Column:
    """Count the words covered by `spans`, which must not overlap."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return every `doc_id` and its `text` with `spans` (`doc_id`, `spans`) removed, including separators within a span.

    A document may have any number of rows in `spans`. Spans may overlap or extend past its last word.
    """
    grouped_spans = spans.filter(F.size("spans") > 0).groupBy("doc_id")
    merged_spans = grouped_spans.agg(
        merge_spans(F.flatten(F.collect_list("spans"))).alias("spans")
    )
    with_spans = select_texts(documents).join(
        broadcast_if_small(merged_spans, "spans", 4 * F.size("spans")), "doc_id", "left"
    )
    return map_chunks(
        with_spans, _remove_chunk_spans, "doc_id long, text binary"
    ).withColumn("text", F.col("text").cast("string"))


def _remove_chunk_spans(portion: pa.RecordBatch) -> Columns:
    words, (row, starts, ends) = Words(portion["text"]), explode_struct_lists(
        portion["spans"]
    )
    first_word = words.offsets[row] + starts
    last_word = words.offsets[row] + np.minimum(ends, words.counts[row]) - 1
    # Also remove the separator that `Words` prepends to each text.
    removal_starts = np.sort(
        np.append(words.starts[first_word[first_word <= last_word]], words.origins - 1)
    )
    removal_ends = np.sort(
        np.append(words.ends[last_word[first_word <= last_word]], words.origins)
    )

    segment_lengths = np.diff(
        np.column_stack([removal_starts, removal_ends]).ravel(), append=len(words.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 1, segment_lengths)
    bounds = np.append(words.origins - 1, len(words.data))
    removed_before = counts_to_offsets(removal_ends - removal_starts)[
        np.searchsorted(removal_starts, bounds)
    ]
    return {"text": build_binary_column(words.data[keep_mask], bounds - removed_before)}
