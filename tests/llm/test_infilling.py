import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coursemill.llm import jobs
from coursemill.llm.fenwick import FenwickTree
from coursemill.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from coursemill.statements import load_statement
from tests.comparison import assert_matches_sql, rows
from tests.llm.corpora import resolve_texts_by_id, edge_case_rows

TEXT_FRAGMENTS = [
    "a",
    "Zebra",
    "x" * 150,
    " ",
    "\n",
    "7",
    "é",
    "学",
    "😀",
    "\x00",
    "<",
    "<P",
    "S>",
    ">",
    "`",
    "{",
    "@",
    "[",
]
SHORT_DOCUMENTS = [
    (doc_id, "".join(random.Random(doc_id).choices(TEXT_FRAGMENTS, k=doc_id % 13)))
    for doc_id in range(600)
]
CORPUS = [
    *SHORT_DOCUMENTS,
    (700, "a <P> b"),
    (701, "<S>"),
    (702, "x<M>"),
    *edge_case_rows(),
]


def naive_infill(doc_id: int, text: str, config: InfillingConfig) -> tuple:
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"{config.seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in config.marks)
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text

    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = {
        "p": "".join(units[:low]),
        "s": "".join(units[high:]),
        "m": "".join(units[low:high]),
    }
    mode = "spm" if draws[3] % 100 < config.spm_percent else "psm"
    sentinels = dict(zip("psm", config.marks))
    return (
        doc_id,
        len(units),
        mode,
        len(parts["p"]),
        len(parts["m"]),
        "".join(sentinels[k] + parts[k] for k in mode),
    )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig(block_bytes=1),
        InfillingConfig(7, 100, 50, "<|pre|>", "«suffix»", "\x01", block_bytes=5),
    ],
)
def test_splits_match_brute_force_and_texts_round_trip(documents_of, infilling):
    result = fill_in_middle(documents_of(CORPUS), infilling)
    actual = rows(
        result.withColumn(
            "restored", restore_original_text(F.col("output"), F.col("form"), infilling)
        )
    )
    assert actual == [
        (*naive_infill(doc_id, text, infilling), text)
        for doc_id, text in resolve_texts_by_id(CORPUS).items()
    ]
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}
    assert any(row[3] == 0 for row in actual) and any(row[4] == 0 for row in actual)


def test_infilling_job_matches_sql(spark, sample_dir):
    assert assert_matches_sql(
        jobs.infilled_texts(spark, sample_dir),
        load_statement("infilled_texts"),
        sample_dir,
    )


@pytest.mark.parametrize(
    "marks",
    [
        ("<P>", "<P>", "<M>"),
        ("", "<S>", "<M>"),
        ("##", "<S>", "<M>"),
        ("ab", "bc", "d"),
    ],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="marks"):
        InfillingConfig(1, 90, 20, *marks)


@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), min_size=1, max_size=70)
)
def test_fenwick_tree_matches_prefix_sums(counts):
    tree = FenwickTree(np.array(counts))
    prefix_sums = np.cumsum([(0, 0), *counts], axis=0)
    assert (tree.totals_before(np.arange(len(prefix_sums))) == prefix_sums).all()

    targets = np.arange(prefix_sums[-1, 0])
    block_indices, preceding_totals = tree.descend(targets)
    assert (
        block_indices == np.searchsorted(prefix_sums[:, 0], targets, "right") - 1
    ).all()
    assert (preceding_totals == prefix_sums[block_indices]).all()
