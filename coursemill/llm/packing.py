"""Pack documents into training sequences without splitting any document that fits in one sequence.

Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import counts_to_row_indices, concat_ranges
from coursemill.llm.batches import Columns, build_binary_column, map_chunks
from coursemill.llm.corpus import select_texts
from coursemill.llm.tokens import TEXT_BYTES_PER_CALL, Encoder
from coursemill.sources.scratch import materialize_and_measure

SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    documents: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it only if it exceeds `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian 32-bit integers). Every piece after a document's first has exactly `capacity` tokens.

    A null or empty text yields one piece containing only the EOS token. Rows with a null `doc_id` are dropped, rows
    are deduplicated by `doc_id` keeping the maximum text, and other columns are ignored. Empty input returns no rows.
    """
    tokenize = partial(
        _tokenize_and_split,
        Encoder(documents.sparkSession, eos_id, tokenizer_path),
        capacity,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(select_texts(documents), tokenize, schema, TEXT_BYTES_PER_CALL)


def _tokenize_and_split(
    encoder: Encoder, capacity: int, portion: pa.RecordBatch
) -> Columns:
    token_ids, offsets = encoder.encode(portion["text"])
    piece_counts = -(-np.diff(offsets) // capacity)
    row = counts_to_row_indices(piece_counts)
    piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    bounds = np.append(0, offsets[row + 1] - capacity * (piece_counts[row] - 1 - piece))
    return {
        "doc_id": portion["doc_id"].take(row),
        "piece": piece,
        "start": bounds[:-1] - offsets[row],
        "length": np.diff(bounds),
        "ids": build_binary_column(token_ids, bounds),
    }


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `tokenize_into_pieces` using best-fit decreasing.

    Pieces are hash-partitioned into shards of about `pieces_per_shard`, so all shards have the same length
    distribution. The least-filled sequences of all shards are then pooled and repacked the same way until one shard
    remains. Shards receive piece lengths, not tokens. Ties go to the lower `doc_id`, and the result is independent of
    row order and partitioning. Extra columns are preserved. A piece longer than `capacity` fails the job.
    """
    pieces, metrics = materialize_and_measure(
        pieces.drop("sequence_id", "offset"), "pieces", count=F.count("*")
    )
    pending = pieces
    count = metrics["count"]
    first_sequence_id = 0
    finalized = []
    while (num_shards := math.ceil(count / pieces_per_shard)) > 1:
        packed, metrics = materialize_and_measure(
            _pack_shards(pending, capacity, num_shards, first_sequence_id),
            "placed",
            count=F.count_if("again"),
            last=F.max("sequence_id"),
        )
        finalized.append(packed.filter(~F.col("again")))
        pending = packed.filter("again")
        count = metrics["count"]
        first_sequence_id = metrics["last"] + 1
    placements = reduce(
        DataFrame.union,
        finalized,
        _pack_shards(pending, capacity, 1, first_sequence_id),
    )
    return pieces.join(placements.drop("length", "again"), ["doc_id", "piece"])


def _pack_shards(
    pieces: DataFrame, capacity: int, num_shards: int, first_sequence_id: int
) -> DataFrame:
    """Pack each shard and flag its least-filled sequences for repacking (`again`), up to half of its pieces."""

    def pack_shard(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        bins, offsets = map(np.array, best_fit(group["length"].to_pylist(), capacity))
        bin_loads = np.bincount(bins, group["length"])
        bins_by_load = np.argsort(bin_loads, kind="stable")
        needs_repack = (bin_loads[bins_by_load] < capacity) & (
            np.bincount(bins)[bins_by_load].cumsum() <= len(bins) // 2
        )
        sequence_ids = first_sequence_id + bins * num_shards + group["shard"].to_numpy()
        new_columns = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "again": np.isin(bins, bins_by_load[needs_repack]),
        }
        return pa.table(
            {
                **{name: group[name] for name in ("doc_id", "piece", "length")},
                **new_columns,
            }
        )

    shard = F.pmod(
        F.xxhash64("doc_id", "piece", F.lit(first_sequence_id)), F.lit(num_shards)
    ).alias("shard")
    schema = "doc_id long, piece int, length long, sequence_id long, offset long, again boolean"
    return (
        pieces.select(shard, "doc_id", "piece", "length")
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token `ids` per `sequence_id`, with the pieces' `doc_ids` and `offsets` for the attention mask."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias(
        "pieces"
    )
    token_ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids")
    sequences = packed.groupBy("sequence_id").agg(token_ids, sorted_pieces)
    return sequences.selectExpr(
        "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each length, in order, to the fullest bin it fits in. Return the bin ids and the offsets within them."""
    if not all(0 < length <= capacity for length in lengths):
        raise ValueError(f"every piece must hold between 1 and {capacity} ids")
    open_bins = OpenBins(capacity)
    bin_count = 0
    bins = []
    offsets = []
    for length in lengths:
        free_space = open_bins.tightest(length)
        if free_space is None:
            free_space = capacity
            bin_id = bin_count
            bin_count = bin_count + 1
        else:
            bin_id = open_bins.take(free_space)
        if free_space > length:
            open_bins.put(free_space - length, bin_id)
        bins.append(bin_id)
        offsets.append(capacity - free_space)
    return bins, offsets


class OpenBins:
    """Open bins indexed by free space, using a segment tree that stores the maximum free space in each subtree."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space among the bins that can fit `length`, or None if there are none."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._leaves

    def put(self, free_space: int, bin_id: int) -> None:
        self._bins[free_space].append(bin_id)
        self._refresh(free_space)

    def take(self, free_space: int) -> int:
        bin_id = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_id

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        subtree_max = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])
