"""Encode texts as token ids with the `tokenizers` library, caching results to tokenize each distinct word only once.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across the splits. Texts are split into
pieces only where that regex is guaranteed to split, so concatenating the pieces' token ids gives exactly those of
the full text. Pieces are looked up in the cache by hash, then compared byte for byte to guard against collisions.
"""

import os
import re
from array import array
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from coursemill.llm.arrays import hash_spans, counts_to_offsets
from coursemill.llm.batches import build_binary_column, flatten_binary_column

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_PER_CALL = 4 << 20
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_MEMO_BYTES = 40 << 20
_PIECES_PER_TEXT = 200
_EMPTY_BINARY_SINGLETON = pa.array([b""], pa.large_binary())


class Encoder:
    """Caching text encoder, created once per job and called inside tasks, which receive the tokenizer by broadcast.

    `path` is a byte-level BPE file. It defaults to `byte_bpe_50k.json` in the `TOKENIZER_DIR` directory.
    """

    def __init__(
        self, spark: SparkSession, end_id: int, path: str | None = None
    ) -> None:
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level_regex = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
        )
        if (
            not is_byte_level_regex
            or pre_tokenizer.add_prefix_space
            or tokenizer.normalizer is not None
        ):
            raise ValueError(
                "the tokenizer must be byte-level, without a normalizer or a prefix space"
            )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

        self._end_id = end_id
        self._added = "|".join(
            re.escape(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        # Workers reuse a broadcast across tasks, so the piece cache persists with it.
        # Its sorted hashes map to indices into `pieces` and `ids`. A max-value sentinel keeps searches in bounds.
        cache = SimpleNamespace(
            hashes=np.uint64([2**64 - 1]),
            entries=np.int32([0]),
            pieces=_EMPTY_BINARY_SINGLETON,
            ids=_EMPTY_BINARY_SINGLETON,
        )
        self._shared = spark.sparkContext.broadcast((tokenizer, token_lengths, cache))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts`, with the end id after each text, and the per-text offsets."""
        texts = _sanitize_utf8(texts)
        data, bounds = flatten_binary_column(texts)
        is_split_point = _find_safe_split_points(data)
        if self._added:
            for row in np.flatnonzero(pc.match_substring_regex(texts, self._added)):
                is_split_point[bounds[row] : bounds[row + 1]] = False
        is_split_point[bounds] = True
        split_points = np.flatnonzero(is_split_point)

        pieces = build_binary_column(data, split_points).dictionary_encode()
        ids, piece_offsets = flatten_binary_column(
            self._ids_of(pieces.dictionary).take(pieces.indices), ID_TYPE
        )
        offsets = piece_offsets[np.searchsorted(split_points, bounds)]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `pieces`, tokenizing only the cache misses."""
        _, _, cache = self._shared.value
        data, bounds = flatten_binary_column(pieces)
        hashes = hash_spans(np.pad(data, (0, 8)), bounds[:-1], np.diff(bounds))
        order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int64)
        positions = np.searchsorted(cache.hashes, hashes[order])
        entries[order] = cache.entries[positions]
        is_miss = pc.not_equal(cache.pieces.take(entries), pieces).to_numpy(
            zero_copy_only=False
        )[order]
        miss_indices = order[is_miss]
        entries[miss_indices], new_pieces = len(cache.ids) + np.arange(
            len(miss_indices)
        ), pieces.take(miss_indices)
        ids = pa.concat_arrays([cache.ids, self._tokenize(new_pieces)])
        # No eviction is needed: a full cache already holds the frequent pieces.
        if ids.nbytes + cache.pieces.nbytes + new_pieces.nbytes <= _MAX_MEMO_BYTES:
            cache.hashes, cache.entries, cache.pieces, cache.ids = (
                np.insert(cache.hashes, positions[is_miss], hashes[miss_indices]),
                np.insert(cache.entries, positions[is_miss], entries[miss_indices]),
                pa.concat_arrays([cache.pieces, new_pieces]),
                ids,
            )
        return ids.take(entries)

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece. Space-prefixed words are concatenated in batches, which halves the cost."""
        tokenizer, token_lengths, _ = self._shared.value
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        pieces = pieces.view(pa.large_string())
        is_word = pc.match_substring_regex(pieces, r"^ [^\x00-\x20\x85\pZ]+$").to_numpy(
            zero_copy_only=False
        )
        order = np.argsort(~is_word, kind="stable")
        data, bounds = flatten_binary_column(pieces.take(order))
        num_words = is_word.sum()
        texts = build_binary_column(
            data, np.append(bounds[:num_words:_PIECES_PER_TEXT], bounds[num_words:])
        ).cast(pa.large_string())

        ids = array("I")
        for text in texts.to_numpy(zero_copy_only=False):
            ids.extend(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            )
        ids = np.asarray(ids, ID_TYPE)
        return build_binary_column(
            ids, np.searchsorted(counts_to_offsets(token_lengths[ids]), bounds)
        ).take(np.argsort(order))


def _sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Substitute replacement characters for invalid UTF-8, which Spark accepts but `tokenizers` rejects."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where the pre-tokenizer regex is guaranteed to split.

    It splits before a space followed by non-whitespace, and between an ASCII letter and a following ASCII non-letter.
    """
    current_bytes, next_bytes = data[:-1], data[1:]
    # All non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    is_visible = (
        (next_bytes > ord(" "))
        & (next_bytes != 0xC2)
        & (next_bytes - np.uint8(0xE1) > 2)
    )
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (next_bytes < 128)
    is_split_point[: len(current_bytes)] |= (current_bytes == ord(" ")) & is_visible
    return is_split_point
