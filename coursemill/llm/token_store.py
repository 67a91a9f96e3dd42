"""Store a corpus on disk as grammar-compressed token ids, with random access to any document or token range.

    <store_dir>/shards   one row per shard, in ascending `doc_id` order: document ids, end offsets and the grammar
    <store_dir>/parts    one row per file of shards, with its global token offset; written last

Each grammar array is stored as little-endian 32-bit integers, split into four byte planes so that the unused high
bytes compress away. Parquet is the container format: it provides atomic writes on any file system and lets readers
skip the shards they do not need.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursemill.llm.batches import Columns, build_binary_column, map_partition_chunks
from coursemill.llm.corpus import select_texts
from coursemill.llm.grammar import Decoder, Grammar, compress
from coursemill.llm.tokens import ID_TYPE, TEXT_BYTES_PER_CALL, Encoder

_GRAMMAR_ARRAY_FIELDS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = """
    part long, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids array<long>,
    doc_ends array<long>, terminals long, left binary, right binary, lengths binary, sequence binary
"""
# Rows are large, so the writer must check its buffer size after every row and readers must load only a few at a time.
_FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_store(
    documents: DataFrame,
    store_dir: str,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 18,
) -> None:
    """Tokenize the documents, append `end_id` to each, and write them to the new directory `store_dir`.

    A shard holds whole documents totalling about `shard_tokens` tokens; a longer document produces a larger shard.
    A null or empty text is stored as just `end_id`. Rows with a null `doc_id` are dropped, duplicate ids keep the
    greatest text, and other columns are ignored. Empty input produces an empty store.
    """
    spark = documents.sparkSession
    sorted_texts = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    compress_part = partial(
        _compress_part, Encoder(spark, end_id, tokenizer_path), shard_tokens
    )
    shards = map_partition_chunks(
        sorted_texts, compress_part, _SHARD_SCHEMA, TEXT_BYTES_PER_CALL
    )
    shards.write.options(**_FILE_OPTIONS).parquet(f"{store_dir}/shards")

    # One row per task of the write above.
    parts = (
        _read_shards(spark, store_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts.select("part", part_start.alias("part_start")).write.parquet(
        f"{store_dir}/parts"
    )


def read_documents(
    spark: SparkSession,
    store_dir: str,
    first_doc_id: int = -(2**63),
    last_doc_id: int = 2**63 - 1,
) -> DataFrame:
    """Read the documents whose ids are in the given inclusive range, or all documents by default.

    Returns `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian 32-bit token ids).
    """

    def decode(shard: dict) -> Columns:
        doc_ids = np.array(shard["doc_ids"])
        bounds = np.array([0, *shard["doc_ends"]])
        start_row = np.searchsorted(doc_ids, first_doc_id)
        end_row = np.searchsorted(doc_ids, last_doc_id, "right")
        bounds = bounds[start_row : end_row + 1]
        return {
            "doc_id": doc_ids[start_row:end_row],
            "start": shard["start"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": build_binary_column(
                _build_decoder(shard).extract(bounds[0], bounds[-1]), bounds - bounds[0]
            ),
        }

    overlaps_range = (F.col("last_doc_id") >= first_doc_id) & (
        F.col("first_doc_id") <= last_doc_id
    )
    shards = _read_shards_with_offsets(spark, store_dir).filter(overlaps_range)
    return _map_shards(
        shards, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, store_dir: str, start: int, end: int) -> DataFrame:
    """Read the token ids at global offsets [`start`, `end`), as one row of `start` and `ids` per shard."""

    def decode(shard: dict) -> Columns:
        local_start = max(start - shard["start"], 0)
        local_end = min(end - shard["start"], shard["n_tokens"])
        return {
            "start": [shard["start"] + local_start],
            "ids": [_build_decoder(shard).extract(local_start, local_end).tobytes()],
        }

    overlaps_range = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(end)
    )
    shards = _read_shards_with_offsets(spark, store_dir).filter(overlaps_range)
    return _map_shards(shards, decode, "start long, ids binary")


def _compress_part(
    encoder: Encoder, shard_tokens: int, portions: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    part_id, tokens_written = None, 0
    for chunk in portions:
        doc_ids, (token_ids, offsets) = chunk["doc_id"].to_numpy(), encoder.encode(
            chunk["text"]
        )
        part_id = doc_ids[0] if part_id is None else part_id
        target_offsets = np.linspace(
            0, len(token_ids), -(-len(token_ids) // shard_tokens) + 1
        )
        shard_bounds = np.unique(np.searchsorted(offsets, target_offsets))
        for start_row, end_row in zip(shard_bounds, shard_bounds[1:]):
            grammar = compress(token_ids[offsets[start_row] : offsets[end_row]])
            shard = {
                "part": part_id,
                "start_in_part": tokens_written + offsets[start_row],
                "n_tokens": offsets[end_row] - offsets[start_row],
                "first_doc_id": doc_ids[start_row],
                "last_doc_id": doc_ids[end_row - 1],
                "doc_ids": doc_ids[start_row:end_row],
                "doc_ends": offsets[start_row + 1 : end_row + 1] - offsets[start_row],
                "terminals": grammar.terminals,
                **{
                    name: _to_byte_planes(getattr(grammar, name))
                    for name in _GRAMMAR_ARRAY_FIELDS
                },
            }
            yield {name: [value] for name, value in shard.items()}
        tokens_written += len(token_ids)


def _read_shards(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{store_dir}/shards")


def _read_shards_with_offsets(spark: SparkSession, store_dir: str) -> DataFrame:
    shards = _read_shards(spark, store_dir).join(
        spark.read.parquet(f"{store_dir}/parts"), "part"
    )
    return shards.withColumn("start", F.col("part_start") + F.col("start_in_part"))


def _map_shards(
    shards: DataFrame, decode: Callable[[dict], Columns], schema: str
) -> DataFrame:
    return map_partition_chunks(
        shards,
        lambda portions: (
            decode(row) for chunk in portions for row in chunk.to_pylist()
        ),
        schema,
    )


def _build_decoder(shard: dict) -> Decoder:
    return Decoder(
        Grammar(
            shard["terminals"],
            *[_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAY_FIELDS],
        )
    )


def _to_byte_planes(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(
        values.astype(ID_TYPE).view(np.uint8).reshape(-1, 4).T
    ).tobytes()


def _from_byte_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1).astype(ID_TYPE)
    return planes[0] | planes[1] << 8 | planes[2] << 16 | planes[3] << 24
