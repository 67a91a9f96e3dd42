"""Word tokenization, as a Spark expression and for batches of texts within a task."""

import hashlib
import string
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from coursemill.llm.arrays import (
    GOLDEN_GAMMA,
    read_uint64_prefixes,
    hash_spans,
    mix64,
    counts_to_offsets,
    concat_ranges,
)
from coursemill.llm.batches import build_binary_column, flatten_binary_column

# Separator sets: whitespace, or every ASCII character except letters and digits.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def split_words(text: Column | str) -> Column:
    """Split text into words on `NON_ALPHANUMERIC` characters, lowercasing ASCII letters only."""
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across texts and ASCII letters lowercased.

    Text `i` has `counts[i]` words, starting at word index `offsets[i]`. `starts` and `ends` are the words' byte
    offsets in `data`, where text `i` begins at `origins[i]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = NON_ALPHANUMERIC) -> None:
        empty = pa.scalar(b"", pa.large_binary())
        space = pa.scalar(b" ", pa.large_binary())
        self.data, bounds = flatten_binary_column(
            pc.binary_join_element_wise(empty, texts.cast(pa.large_binary()), space)
        )
        self.origins = bounds[:-1] + 1
        translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
        self._folded = np.frombuffer(
            self.data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )

        is_word_byte = self._folded != ord(" ")
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2]
        self.offsets = np.searchsorted(self.starts, bounds)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        """Return the words as a binary array."""
        words_and_gaps = build_binary_column(
            self._folded, np.append(self._edges, len(self._folded))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        return hash_spans(self._folded, self.starts, self.ends - self.starts)

    def grams(self, hashes: np.ndarray, steps: Sequence[int]) -> np.ndarray:
        """Hash each word together with the words `steps` positions ahead, zero-padding past the end of its text."""
        ngram_hashes = hashes.copy()
        for step in steps:
            ngram_hashes *= GOLDEN_GAMMA + np.uint64(2 * step)
            ngram_hashes += self._ahead(hashes, step)
        return mix64(ngram_hashes)

    def shingle_counts(self, size: int) -> np.ndarray:
        """Count the shingles of `size` words in each text. A shorter text with at least one word has one shingle."""
        return np.where(self.counts > 0, np.maximum(self.counts - size + 1, 1), 0)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and each text's offset into them."""
        counts = self.shingle_counts(size)
        return self.grams(self.hashes(), range(1, size))[
            concat_ranges(self.offsets[:-1], counts)
        ], counts_to_offsets(counts)

    def shingle_numbers(self, size: int) -> np.ndarray:
        """Return an ID for each of `shingles`. Within this batch, IDs match if and only if the words match."""
        word_ids = (
            self.spellings().dictionary_encode().indices.to_numpy().astype(np.int64) + 1
        )
        shingle_ids = word_ids
        base = int(word_ids.max(initial=0)) + 1
        for step in range(1, size):
            if (int(shingle_ids.max(initial=0)) + 1) * base >= 2**63:
                shingle_ids = (
                    pa.array(shingle_ids)
                    .dictionary_encode()
                    .indices.to_numpy()
                    .astype(np.int64)
                )
            shingle_ids = shingle_ids * base + self._ahead(word_ids, step)
        return shingle_ids[concat_ranges(self.offsets[:-1], self.shingle_counts(size))]

    def digests(self) -> list[bytes]:
        """Return the SHA-256 digest of each text's word sequence."""
        keep_mask = self._folded != ord(" ")
        keep_mask[self.ends] = True
        normalized = self._folded[keep_mask]
        bounds = counts_to_offsets(self.ends - self.starts + 1)[self.offsets]
        return [
            hashlib.sha256(normalized[start:end]).digest()
            for start, end in pairwise(bounds)
        ]

    def stem_hashes(self, size: int) -> np.ndarray:
        """Hash the first `size` bytes of each word, up to a maximum of eight."""
        return mix64(
            read_uint64_prefixes(
                self._folded, self.starts, np.minimum(self.ends - self.starts, size)
            )
        )

    def _ahead(self, values: np.ndarray, step: int) -> np.ndarray:
        """Return the value `step` positions after each word, or 0 past the end of its text."""
        shifted = np.roll(values, -step)
        padding_counts = np.minimum(self.counts, step)
        shifted[concat_ranges(self.offsets[1:] - padding_counts, padding_counts)] = 0
        return shifted
