import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from coursemill.llm.corpus import MAX_BROADCAST_VALUES_SETTING
from coursemill.llm.tokens import DEFAULT_TOKENIZER_FILE
from coursemill.session import temporary_settings
from tests.llm.corpora import Rows, write_documents


@pytest.fixture
def documents_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[[Rows], DataFrame]:
    """Return a DataFrame factory for (id, text) rows that adds columns named like the operators' internal ones."""
    return lambda rows: spark.read.parquet(
        write_documents(tmp_path_factory.mktemp("corpus") / "rows.parquet", rows)
    )


@pytest.fixture
def nothing_broadcast(spark: SparkSession, large_scale_plans: None) -> Iterator[None]:
    with temporary_settings(
        spark, {MAX_BROADCAST_VALUES_SETTING: "-1", "spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture(scope="session")
def ids_of() -> Callable[[str], list[int]]:
    """Return a function that encodes a full text to token ids directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
