"""Range-partition a corpus into shards of nearly equal byte size using sampled splitters, in pure Spark SQL.

A record's *position* is its sort key: the hash of its group, then its id. This order shuffles the corpus well while
keeping each group contiguous. A shard is a range of positions. Splitters are quantiles of a size-weighted sample.
The exact size of each range between splitters is then computed, and ranges that overflow their shard are sampled
and subdivided again. Only splitters and per-range totals are collected to the driver: a few dozen rows per shard,
regardless of corpus size.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursemill.llm.corpus import deduplicate_by_doc_id
from coursemill.operators.ranking import number_rows_by_range
from coursemill.sources.scratch import materialize

# Bytes per record in addition to its text, used by the id.
RECORD_OVERHEAD = 8
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1

Position = tuple[int, int]


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for size-balanced sharding.

    `tolerance` is the maximum relative deviation from the mean shard size, unless single records exceed that margin.
    A range is split into `parts` subranges per shard it could fill, sampling `samples_per_part` records for each.
    """

    shards: int = 24
    tolerance: float = 0.02
    parts: int = 16
    samples_per_part: int = 16

    def __post_init__(self) -> None:
        if self.shards < 1 or self.parts < 2 or self.samples_per_part < 1:
            raise ValueError(
                "sharding needs at least one shard, two parts and one sample per part"
            )


class _Range(NamedTuple):
    """The records from `start` to the next splitter, assigned to the `shard` that contains their middle byte."""

    start: Position
    bytes: int
    is_one_group: bool
    shard: int
    sticks_out: bool
    is_overfull: bool


def build_sized_records(documents: DataFrame, group_by: str = "text") -> DataFrame:
    """Return each record's `doc_id`, `text`, `size` in bytes and `key`, a hash of the `group_by` column.

    A null text or group is treated as empty. Rows with a null `doc_id` are dropped, duplicate ids keep the greatest
    text, and other columns are ignored.
    """
    text, group = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("text", group_by)
    )
    # Drop one bit so that `key + 1` cannot overflow.
    key = F.shiftright(F.xxhash64(group), 1)
    records = deduplicate_by_doc_id(
        documents.select(
            F.col("doc_id").cast("long"), text.alias("text"), key.alias("key")
        )
    )
    return records.withColumn(
        "size", F.octet_length("text").cast("long") + RECORD_OVERHEAD
    )


def assign_shards(
    records: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add a zero-based `shard` and `slot` (index within the shard) to the output of `build_sized_records`.

    Extra columns are preserved. A group stays in one shard unless that would exceed the tolerance, in which case it
    is split by id. A text is never split, so one larger than a shard may leave adjacent shards empty. The result is
    independent of row order and partitioning. Empty input returns no rows.
    """
    records = materialize(records.drop("shard", "slot"), "records")
    sharded = records.withColumn(
        "shard", _find_range_index(choose_boundaries(records, sharding))
    )
    wrapped = sharded.select("shard", "key", "doc_id", F.struct("*").alias("row"))
    return number_rows_by_range(wrapped, ["shard"], ["key", "doc_id"]).select(
        "row.*", (F.col("place") - 1).alias("slot")
    )


def write_shards(
    documents: DataFrame,
    output_dir: str,
    sharding: ShardingConfig = ShardingConfig(),
    group_by: str = "text",
) -> None:
    """Write `doc_id` and `text` to a new Parquet directory partitioned by `shard`, shuffling the texts only once.

    A large shard is written by multiple tasks. Reading its files in name order yields its records in slot order.
    """
    records = build_sized_records(documents, group_by)
    boundaries = choose_boundaries(
        materialize(records.drop("text"), "records"), sharding
    )
    sharded = records.repartitionByRange("key", "doc_id").withColumn(
        "shard", _find_range_index(boundaries)
    )
    ordered = sharded.sortWithinPartitions("shard", "key", "doc_id").select(
        "shard", "doc_id", "text"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)


def choose_boundaries(records: DataFrame, sharding: ShardingConfig) -> list[Position]:
    """Return the start position of each shard. `records` is scanned twice per round of subdivision."""
    splitters = {(_LOWEST, _LOWEST)}
    for seed in count():
        ranges = _weighed(records, sorted(splitters), sharding)
        if not any(range_.is_overfull for range_ in ranges):
            break
        # Merge adjacent ranges that fit in the same shard, as the splitter between them is no longer needed.
        retained_ranges = [ranges[0]] + [
            range_
            for previous, range_ in zip(ranges, ranges[1:])
            if previous.sticks_out
            or range_.sticks_out
            or previous.shard != range_.shard
        ]
        splitters = {
            *[range_.start for range_ in retained_ranges],
            *_sample_splitters(records, retained_ranges, sharding, seed),
        }

    boundaries = []
    for range_ in ranges:
        boundaries += [range_.start] * (range_.shard + 1 - len(boundaries))
    return boundaries


def _weighed(
    records: DataFrame, splitters: Sequence[Position], sharding: ShardingConfig
) -> list[_Range]:
    """Compute the size and shard of each non-empty range.

    A range is overfull if it has multiple records and extends past its shard by more than half the tolerance.
    """
    totals = records.groupBy(_find_range_index(splitters)).agg(
        F.sum("size"), F.count("*"), F.min("key") == F.max("key")
    )
    totals = sorted(totals.collect())
    end_offsets = list(accumulate(size for _, size, _, _ in totals))
    ranges = []
    for (range_index, size, row_count, is_one_group), end in zip(totals, end_offsets):
        start_in_shards = (end - size) * sharding.shards / end_offsets[-1]
        end_in_shards = end * sharding.shards / end_offsets[-1]
        shard = (2 * end - size) * sharding.shards // (2 * end_offsets[-1])
        exceeds_tolerance = (
            max(shard - start_in_shards, end_in_shards - shard - 1)
            > sharding.tolerance / 2
        )
        ranges.append(
            _Range(
                splitters[range_index],
                size,
                is_one_group,
                shard,
                exceeds_tolerance,
                exceeds_tolerance and row_count > 1,
            )
        )
    return ranges


def _sample_splitters(
    records: DataFrame, ranges: list[_Range], sharding: ShardingConfig, seed: int
) -> Iterator[Position]:
    """Yield size-weighted quantiles of each overfull range, on group boundaries unless the range is a single group."""
    shard_bytes = sum(range_.bytes for range_ in ranges) / sharding.shards

    def get_sampling_params(range_: _Range) -> dict | None:
        parts = sharding.parts * math.ceil(range_.bytes / shard_bytes)
        step = math.ceil(range_.bytes / (parts * sharding.samples_per_part))
        return (
            {"parts": parts, "step": step, "by_id": range_.is_one_group}
            if range_.is_overfull
            else None
        )

    sampling_params = _array_literal(
        list(map(get_sampling_params, ranges)),
        "array<struct<parts long, step long, by_id boolean>>",
    )
    with_range = records.select(
        "key",
        "doc_id",
        "size",
        _find_range_index([range_.start for range_ in ranges]).alias("range"),
    )
    with_range = with_range.withColumn(
        "sampling", sampling_params[F.col("range")]
    ).select("*", "sampling.*")
    # Sample about one record per `step` bytes, with weight `step`. Larger records are weighted by their own size.
    sample = with_range.filter(
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), "step") < F.col("size")
    )
    first_id = (
        F.when(F.col("by_id"), F.col("doc_id")).otherwise(_LOWEST).alias("doc_id")
    )
    candidates = sample.groupBy("range", "parts", "by_id", "key", first_id)
    weights = candidates.agg(F.sum(F.greatest("size", "step")).alias("weight"))

    range_window = Window.partitionBy("range")
    weight = F.col("weight")
    parts = F.col("parts")
    running_total = F.sum(weight).over(range_window.orderBy("key", "doc_id"))
    total = F.sum(weight).over(range_window)
    quantiles = F.floor(running_total / total * parts) - F.floor(
        (running_total - weight) / total * parts
    )
    splitters = weights.select(
        "key", "doc_id", "by_id", quantiles.alias("quantiles")
    ).filter("quantiles > 0")
    for key, doc_id, by_id, quantile_count in splitters.collect():
        yield key, doc_id
        # A candidate that spans several quantiles is a heavy hitter, so isolate it in its own range.
        if quantile_count > 1:
            yield (
                (key, doc_id + 1) if by_id and doc_id < _HIGHEST else (key + 1, _LOWEST)
            )


def _find_range_index(splitters: Sequence[Position]) -> Column:
    """Binary search the ascending `splitters` for the index of the last one at or before a record's position."""
    starts = _array_literal(splitters, "array<array<long>>")
    position = F.array("key", "doc_id")

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(starts, index + step) <= position, index + step).otherwise(
            index
        )

    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(_array_literal(steps, "array<int>"), F.lit(0), advance)


def _array_literal(values: Sequence, data_type: str) -> Column:
    """Build a single literal from a long list. `lit` would send it to the JVM element by element."""
    return F.from_json(F.lit(json.dumps(values)), data_type)
