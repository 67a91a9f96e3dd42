"""Small test corpora. All texts are synthetic, with words generated from random syllables."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = ["ba", "ko", "mi", "ré", "su", "ta", "ün", "vo", "xe", "学"]
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
# Crafted so that their 64-bit hashes collide for any shared single-character prefix.
HASH_COLLISION_WORDS = ["mwhpcrsdgdhjfvq", "mmmmmmmkcxaszae"]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    score kept count row label words spans line length key digest start end piece offset sequence_id ids n_words
    component_id keep_id place lines cell form output one size shard slot range leaf tree root proof partition position
""".split()


def generate_text(
    seed: object, num_words: int, vocabulary: list[str] = VOCABULARY
) -> str:
    return " ".join(random.Random(str(seed)).choices(vocabulary, k=num_words))


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def edge_case_rows() -> Rows:
    """Return rows covering null, empty and very long values, duplicate rows and ids, and tokenization edge cases."""
    return [
        (-5, "Negative id, MIT License"),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n \x0b\x0c"),
        (9004, "one"),
        (9005, generate_text("twice", 60)),
        (9005, generate_text("twice", 60)),
        (9006, "a lesser text under a shared id"),
        (9006, "the greater text under a shared id"),
        (None, generate_text("no id", 60)),
        (9007, generate_text("long", 70_000)),
        (9008, "x" * 30_000),
        (9009, "la " * 3_000),
        (
            9010,
            "İSTANBUL ÉCOLE K \x00nul\x00 no break line 😀😀 it's  <|endoftext|> don't\n\n  end. ",
        ),
        (2**40, generate_text("twice", 60)),
    ]


def resolve_texts_by_id(rows: Rows) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, sorted by id. Null texts become empty strings."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def words(
    text: str | None, pattern: str = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def write_documents(path: Path, rows: Rows) -> str:
    columns = {"doc_id": pa.array([row[0] for row in rows], pa.int64())}
    columns["text"] = pa.array([row[1] for row in rows], pa.string())
    extra_columns = ["lang", "source", "n_chars", *CONFLICTING_COLUMN_NAMES]
    columns |= {
        name: pa.array([None, "?"] * len(rows), pa.string())[: len(rows)]
        for name in extra_columns
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def write_corpus(
    data_dir: Path, rows: Rows, benchmark: Rows = (), labels: list[tuple] = ()
) -> str:
    """Write the documents, benchmark and labels tables to `data_dir`. Label rows are (doc_id, quality, toxic)."""
    write_documents(data_dir / "documents.parquet", rows)
    tables = {
        "benchmark": (
            benchmark,
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
        ),
        "labels": (
            labels,
            pa.schema(
                {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
            ),
        ),
    }
    for name, (records, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in records], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)
