"""Tests for tokenization, sequence packing and the token store."""

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from coursemill.llm import jobs, packing, token_store, tokens
from coursemill.llm.tokens import Encoder
from tests.comparison import rows, run_sql, to_tuples
from tests.llm.corpora import (
    HASH_COLLISION_WORDS,
    resolve_texts_by_id,
    edge_case_rows,
    generate_text,
)

FRAGMENTS = [
    *" \n\t\r\x1c\x85   　.,!?\"):;'-<|>%0aZé学😀€́",
    *["  ", "'s", "'ll", "n't", " the", "word", "12", "<|endoftext|>", "...", " \n"],
]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def test_chunked_encoding_matches_full_text_encoding(spark, ids_of, monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_MEMO_BYTES", 200_000)
    rng = random.Random(4)
    encoder = Encoder(spark, end_id=7)
    for _ in range(6):
        texts = [
            "".join(rng.choices(FRAGMENTS + [" "] * 9, k=rng.randrange(25)))
            for _ in range(1_000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])] == [
            [*ids_of(text), 7] for text in texts
        ]


def test_hash_collisions_do_not_affect_token_ids(spark, ids_of):
    encoder, (text_a, text_b) = Encoder(spark, end_id=7), (
        f"see {word}" for word in HASH_COLLISION_WORDS
    )
    for texts in ([text_a], [text_b], [text_a, text_b], [text_b, text_a]):
        assert encoder.encode(pa.array(texts))[0].tolist() == [
            token for text in texts for token in [*ids_of(text), 7]
        ]


def test_invalid_utf8_is_decoded_with_replacement_characters(spark, ids_of):
    # The input is deliberately invalid UTF-8.
    ids, _ = Encoder(spark, end_id=7).encode(
        pa.array([b"caf\xc3 au lait"]).view(pa.string())
    )
    assert ids.tolist() == [*ids_of("caf\ufffd au lait"), 7]


def test_rejects_tokenizer_unsafe_for_chunked_encoding(spark):
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(
            spark, 0, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_documents_round_trip_through_packed_sequences(documents_of, ids_of):
    corpus = [
        *edge_case_rows(),
        *[(i, generate_text(i, i)) for i in range(120)],
        (200, " a" * 127),
    ]
    packed = packing.pack_pieces(
        packing.tokenize_into_pieces(documents_of(corpus), capacity=128),
        capacity=128,
        pieces_per_shard=900,
    )
    sequences = dict(rows(packing.assemble_sequences(packed), "sequence_id", "ids"))
    rebuilt = dict.fromkeys(resolve_texts_by_id(corpus), b"")
    for doc_id, piece, start, length, sequence_id, offset in rows(packed.drop("ids")):
        assert 4 * start == len(rebuilt[doc_id]) and (piece == 0 or length == 128)
        rebuilt[doc_id] += sequences[sequence_id][4 * offset : 4 * (offset + length)]
    assert rebuilt == {
        doc_id: pack_token_ids([*ids_of(text), 0])
        for doc_id, text in resolve_texts_by_id(corpus).items()
    }
    assert max(map(len, sequences.values())) == 4 * 128
    assert sum(map(len, sequences.values())) == sum(map(len, rebuilt.values()))


def test_sample_packing_is_near_optimal_and_deterministic(spark, sample_dir):
    assignments = rows(
        jobs.packed_pieces(spark, sample_dir),
        "doc_id",
        "piece",
        "length",
        "sequence_id",
        "offset",
    )
    assert (
        len({row[3] for row in assignments})
        <= 1.005 * sum(row[2] for row in assignments) / 2048 + 1
    )
    shuffled = spark.createDataFrame(
        [row[:3] for row in reversed(assignments)],
        "doc_id long, piece int, length long",
    )
    assert rows(packing.pack_pieces(shuffled.repartition(5))) == assignments


def test_sharded_packing_uses_at_most_one_extra_sequence(spark):
    rng = random.Random(1)
    lengths = [min(2048, 1 + int(rng.lognormvariate(5.8, 1.2))) for _ in range(14_000)]
    pieces = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id long, length long"
    ).selectExpr("*", "0 AS piece")
    sequence_lengths = {}
    for sequence_id, offset, length in rows(
        packing.pack_pieces(pieces, 2048, 1_000), "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths.get(sequence_id, 0)
        sequence_lengths[sequence_id] = offset + length
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) == sum(lengths)
    assert (
        len(sequence_lengths)
        <= len(set(packing.best_fit(sorted(lengths, reverse=True), 2048)[0])) + 1
    )


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        packing.best_fit([3, 9], 8)


def test_store_reads_documents_and_token_ranges(
    spark, documents_of, ids_of, tmp_path, nothing_broadcast
):
    corpus = [
        *edge_case_rows(),
        *[(i, generate_text(i % 9, 40)) for i in reversed(range(150))],
    ]
    expected_tokens = {
        doc_id: [*ids_of(text), 2]
        for doc_id, text in resolve_texts_by_id(corpus).items()
    }
    starts = accumulate(map(len, expected_tokens.values()), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), pack_token_ids(ids))
        for (doc_id, ids), start in zip(expected_tokens.items(), starts)
    ]
    store_dir = str(tmp_path / "store")
    token_store.write_store(documents_of(corpus), store_dir, shard_tokens=4_000)

    assert rows(token_store.read_documents(spark, store_dir)) == expected_rows
    assert (
        rows(token_store.read_documents(spark, store_dir, 70, 72))
        == expected_rows[71:74]
    )
    assert rows(token_store.read_documents(spark, store_dir, 500, 600)) == []
    range_bytes = b"".join(
        ids for _, ids in rows(token_store.read_range(spark, store_dir, 3_333, 15_001))
    )
    assert range_bytes == pack_token_ids(
        sum(expected_tokens.values(), [])[3_333:15_001]
    )


def test_sample_round_trips_through_store(spark, sample_dir, ids_of):
    texts = to_tuples(
        run_sql("SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir)
    )
    ids = [[*ids_of(text or ""), 2] for _, text in texts]
    starts = accumulate(map(len, ids), initial=0)
    assert rows(jobs.stored_tokens(spark, sample_dir)) == [
        (doc_id, start, len(doc_tokens), zlib.crc32(pack_token_ids(doc_tokens)))
        for (doc_id, _), doc_tokens, start in zip(texts, ids, starts)
    ]
