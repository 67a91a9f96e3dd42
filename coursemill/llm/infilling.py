"""Format documents for fill-in-the-middle (FIM) training, where a model predicts a span from its prefix and suffix.

Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Texts are split between
*units*: a run of ASCII letters, or any other single code point. Units are never materialized. Each text is divided
into fixed-size blocks, and a Fenwick tree counts the units and code points that start in each. A tree descent finds
the block containing a split point, and only that block is scanned. Sampling, formatting and restoring the text are
Spark expressions.
"""

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursemill.llm.arrays import counts_to_offsets, concat_ranges
from coursemill.llm.batches import Columns, flatten_binary_column, map_chunks
from coursemill.llm.corpus import select_texts
from coursemill.llm.fenwick import FenwickTree

# Output formats: unchanged, prefix-suffix-middle and suffix-prefix-middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: `percent` of the documents are transformed, and `spm_percent` of those use the SPM format.

    A sentinel marker precedes each segment. `seed` determines the split points and formats. `block_bytes` does not
    affect the result.
    """

    seed: int = 1
    percent: int = 90
    spm_percent: int = 20
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"
    block_bytes: int = 64

    def __post_init__(self) -> None:
        is_nested = any(mark in other for mark, other in permutations(self.marks, 2))
        suffixes = [
            mark[start:] for mark in self.marks for start in range(1, len(mark))
        ]
        if is_nested or any(
            mark.startswith(suffix) for mark, suffix in product(self.marks, suffixes)
        ):
            raise ValueError(
                "the marks must not contain or overlap each other, or a text could not be restored"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    documents: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Apply the FIM transform, returning `doc_id`, `n_units`, `form`, `prefix_chars`, `middle_chars` and `output`.

    The two split points and the format are sampled from the seed and id alone, so task retries produce the same rows
    and identical texts with different ids are split differently. Equal split points give an empty middle. A text
    stays plain, with null lengths, if it is null, empty or already contains a marker. Texts are processed in full
    regardless of length, using about 12 bytes of memory per input byte. Rows with a null `doc_id` are dropped,
    duplicate ids keep the maximum text, and other columns are ignored. Empty input gives an empty result.
    """
    seeded_id = F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string"))
    hashes = [
        F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long")
        for i in range(4)
    ]
    has_mark = F.greatest(*[F.col("text").contains(mark) for mark in config.marks])
    fim_format = (
        F.when(
            (F.col("text") == "") | (hashes[2] % 100 >= config.percent) | has_mark,
            PLAIN,
        )
        .when(hashes[3] % 100 < config.spm_percent, SPM)
        .otherwise(PSM)
    )
    texts = select_texts(documents).withColumn("digest", F.sha2(seeded_id, 256))
    texts = texts.select(
        "doc_id",
        "text",
        fim_format.alias("form"),
        hashes[0].alias("one"),
        hashes[1].alias("other"),
    )

    schema = "doc_id long, text string, form string, n_units long, prefix_chars long, middle_chars long"
    with_splits = map_chunks(
        texts, partial(_find_split_points, config.block_bytes), schema
    )
    lengths = [
        F.when(F.col("form") != PLAIN, F.col(name)).alias(name)
        for name in ("prefix_chars", "middle_chars")
    ]
    return with_splits.select(
        "doc_id", "n_units", "form", *lengths, _format_fim_text(config).alias("output")
    )


def restore_original_text(
    output: Column, fim_format: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text from the `output` and `form` columns of `fill_in_middle`."""
    prefix_mark, suffix_mark, middle_mark = config.marks

    def extract(start_mark: str, end_mark: str) -> Column:
        return F.substring_index(F.substring_index(output, end_mark, 1), start_mark, -1)

    middle = F.substring_index(output, middle_mark, -1)
    return (
        F.when(
            fim_format == PSM,
            F.concat(
                extract(prefix_mark, suffix_mark),
                middle,
                extract(suffix_mark, middle_mark),
            ),
        )
        .when(
            fim_format == SPM,
            F.concat(
                extract(prefix_mark, middle_mark),
                middle,
                extract(suffix_mark, prefix_mark),
            ),
        )
        .otherwise(output)
    )


def _format_fim_text(config: InfillingConfig) -> Column:
    prefix_mark, suffix_mark, middle_mark = map(F.lit, config.marks)
    prefix_chars = F.col("prefix_chars").cast("int")
    middle_chars = F.col("middle_chars").cast("int")
    prefix = prefix_mark, F.left("text", prefix_chars)
    middle = middle_mark, F.substr("text", prefix_chars + 1, middle_chars)
    suffix = suffix_mark, F.substr("text", prefix_chars + middle_chars + 1)
    return (
        F.when(F.col("form") == PSM, F.concat(*prefix, *suffix, *middle))
        .when(F.col("form") == SPM, F.concat(*suffix, *prefix, *middle))
        .otherwise(F.col("text"))
    )


def _find_split_points(block_bytes: int, portion: pa.RecordBatch) -> Columns:
    data, offsets = flatten_binary_column(portion["text"])
    is_unit_start, is_char_start = _find_unit_and_char_starts(
        np.pad(data, (0, block_bytes)), offsets
    )
    block_counts = -(-np.diff(offsets) // block_bytes)
    starts = np.repeat(offsets[:-1], block_counts) + block_bytes * concat_ranges(
        np.zeros_like(block_counts), block_counts
    )
    # A split after a text's last unit resolves to the start of the next text, so the padding needs a block too.
    starts = np.append(starts, len(data))
    tree = FenwickTree(
        np.stack(
            [
                np.add.reduceat(flags, starts)
                for flags in (is_unit_start, is_char_start)
            ],
            axis=1,
        )
    )

    units_before, chars_before = tree.totals_before(counts_to_offsets(block_counts)).T
    n_units = np.diff(units_before)
    split_points = np.sort(
        np.stack([portion["one"], portion["other"]]) % (n_units + 1), axis=0
    )
    targets = (units_before[:-1] + split_points).ravel()
    blocks, totals_before = tree.descend(targets)

    units, chars = (
        sliding_window_view(flags, block_bytes)[starts[blocks]]
        for flags in (is_unit_start, is_char_start)
    )
    is_before_split = (
        units.cumsum(axis=1, dtype=np.int32) <= (targets - totals_before[:, 0])[:, None]
    )
    prefix_end, middle_end = (
        totals_before[:, 1] + (chars & is_before_split).sum(axis=1)
    ).reshape(2, -1) - chars_before[:-1]
    return {
        "n_units": n_units,
        "prefix_chars": prefix_end,
        "middle_chars": middle_end - prefix_end,
    }


def _find_unit_and_char_starts(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-byte masks of unit starts and code point starts for UTF-8 texts concatenated at `offsets`."""
    is_char_start = data & 0xC0 != 0x80
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_unit_start = is_char_start.copy()
    is_unit_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    is_unit_start[offsets] = is_char_start[offsets] = True
    return is_unit_start, is_char_start
