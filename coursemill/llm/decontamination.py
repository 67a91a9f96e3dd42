"""Find passages in training documents that also appear in a benchmark.

Each task splits its documents into shards, builds an FM-index per shard and searches it for every benchmark
n-gram. Documents are never shuffled, so a large source or group of duplicates cannot cause skew.
"""

import math
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import merge_intervals, counts_to_row_indices, concat_ranges
from coursemill.llm.batches import (
    Columns,
    build_list_column,
    map_chunks,
    split_into_chunks,
)
from coursemill.llm.corpus import select_texts
from coursemill.llm.fm_index import BLANK, FMIndex
from coursemill.llm.spans import SPANS_TYPE, merge_spans, count_span_words
from coursemill.llm.words import Words
from coursemill.sources.scratch import materialize

_SCHEMA = f"doc_id long, n_words long, spans {SPANS_TYPE}, item_ids array<string>"
# The index reserves symbol 0. `_BOUNDARY` ends a document, and `_ABSENT` marks a word not in the shard's vocabulary.
_BOUNDARY, _ABSENT, _FIRST_WORD = 1, 2, 3


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 4 << 20,
    block_bytes: int = 4 << 20,
    max_broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    """Return each document's `n_words`, merged `spans` to remove, their word count `n_hit`, and matched `item_ids`.

    An n-gram is `window` consecutive words of a benchmark item (`item_id`, `text`), or all words of a shorter item.
    Every occurrence of an n-gram is a hit. Use `spans.remove_spans` to remove hits from the texts. Each shard's
    index is built once and queried with `block_bytes` of the benchmark at a time. Additional passes over the
    documents are needed only if the benchmark exceeds `max_broadcast_bytes`.

    Null and empty texts have no words, in both inputs. Items with a null id produce hits but are not listed, and
    duplicate item ids are listed once. Rows with a null `doc_id` are dropped, duplicate ids keep the greatest text,
    and other columns are ignored. Documents are never split, regardless of length, and matches never cross document
    boundaries. An empty benchmark produces no hits; an empty corpus produces no rows.
    """
    texts = select_texts(documents)
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_passes = math.ceil(total_bytes / max_broadcast_bytes)

    def run_pass(pass_idx: int) -> DataFrame:
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        ).toArrow()
        blocks = [
            _encode_benchmark_block(chunk, window)
            for chunk in split_into_chunks(pass_items.to_batches(), block_bytes)
        ]
        broadcast_blocks = texts.sparkSession.sparkContext.broadcast(blocks)
        return map_chunks(
            texts,
            partial(_search_shard, broadcast_blocks, window),
            _SCHEMA,
            shard_bytes,
        )

    hits_df = reduce(_merge_contamination, map(run_pass, range(num_passes)))
    return hits_df.select(
        "doc_id",
        "n_words",
        count_span_words("spans").alias("n_hit"),
        "spans",
        F.sort_array("item_ids").alias("item_ids"),
    )


def _merge_contamination(one: DataFrame, other: DataFrame) -> DataFrame:
    per_document = one.union(other).groupBy("doc_id", "n_words")
    spans = merge_spans(F.flatten(F.collect_list("spans"))).alias("spans")
    item_ids = F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids")
    return materialize(per_document.agg(spans, item_ids), "contamination")


def _encode_benchmark_block(items: pa.RecordBatch, window: int) -> SimpleNamespace:
    """Tokenize and dictionary-encode a benchmark block once, so that it is not re-tokenized for each shard."""
    words = Words(items["text"])
    encoded = words.spellings().dictionary_encode()
    return SimpleNamespace(
        item_ids=items["item_id"],
        vocabulary=encoded.dictionary,
        words=encoded.indices.to_numpy(),
        offsets=words.offsets,
        window_counts=words.shingle_counts(window),
    )


def _search_shard(
    shared_blocks: Broadcast, window: int, shard: pa.RecordBatch
) -> Columns:
    words = Words(shard["text"])
    encoded = words.spellings().dictionary_encode()
    symbols = np.insert(
        encoded.indices.to_numpy() + _FIRST_WORD, words.offsets[1:], _BOUNDARY
    )
    index = FMIndex(symbols, len(encoded.dictionary) + _FIRST_WORD)
    document_starts = words.offsets + np.arange(len(words.offsets))

    starts = ends = np.empty(0, np.int64)
    hit_tables = [pa.table({"row": starts, "item_id": pa.array([], pa.string())})]
    for block in shared_blocks.value:
        ngrams, ngram_item_idx = _build_window_ngrams(block, encoded.dictionary, window)
        low, count = index.search(ngrams)
        has_match = count > 0
        # Duplicate n-grams map to the same suffix range, so deduplicate the ranges before locating them.
        suffix_ranges = np.column_stack([low, count, (ngrams != BLANK).sum(axis=1)])[
            has_match
        ]
        matches, ngram_match_idx = np.unique(suffix_ranges, axis=0, return_inverse=True)
        low, count, length = matches.T
        positions = index.locate(concat_ranges(low, count))
        match_idx = counts_to_row_indices(count)
        starts, ends = merge_intervals(
            np.append(starts, positions), np.append(ends, positions + length[match_idx])
        )

        doc_matches = pa.table(
            {
                "row": np.searchsorted(document_starts, positions, "right") - 1,
                "match": match_idx,
            }
        )
        item_matches = pa.table(
            {
                "match": ngram_match_idx,
                "item_id": block.item_ids.take(ngram_item_idx[has_match]),
            }
        )
        doc_matches = _drop_duplicates(doc_matches)
        item_matches = _drop_duplicates(item_matches.drop_null())
        joined = doc_matches.join(
            item_matches, "match", join_type="inner", use_threads=False
        )
        hit_tables.append(_drop_duplicates(joined.select(["row", "item_id"])))

    span_offsets = np.searchsorted(starts, document_starts)
    span_doc_starts = np.repeat(document_starts[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - span_doc_starts, ends - span_doc_starts], ["start", "end"]
    )
    doc_item_pairs = _drop_duplicates(pa.concat_tables(hit_tables)).sort_by("row")
    item_offsets = np.searchsorted(
        doc_item_pairs["row"].to_numpy(), np.arange(len(shard) + 1)
    )
    return {
        "n_words": words.counts,
        "spans": build_list_column(spans, span_offsets),
        "item_ids": build_list_column(
            doc_item_pairs["item_id"].combine_chunks(), item_offsets
        ),
    }


def _build_window_ngrams(
    block: SimpleNamespace, vocabulary: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each benchmark n-gram as a row of the shard's symbols, along with the index of its source item."""
    shard_word_ids = (
        pc.index_in(block.vocabulary, vocabulary)
        .fill_null(_ABSENT - _FIRST_WORD)
        .to_numpy()
    )
    symbols = np.append(shard_word_ids[block.words] + _FIRST_WORD, BLANK).astype(
        np.int32
    )
    starts = concat_ranges(block.offsets[:-1], block.window_counts)
    item_idx = counts_to_row_indices(block.window_counts)
    item_lengths = np.diff(block.offsets)[item_idx]
    return (
        np.column_stack(
            [
                symbols[np.where(offset < item_lengths, starts + offset, -1)]
                for offset in range(window)
            ]
        ),
        item_idx,
    )


def _drop_duplicates(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])
