"""Small test corpora. All text is synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that could collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    *(
        "key",
        "doc",
        "row",
        "rows",
        "count",
        "score",
        "label",
        "size",
        "rank",
        "copies",
        "col",
    ),
    *(
        "fingerprint",
        "part",
        "offset",
        "start",
        "shard",
        "slot",
        "words",
        "_salt",
        "_range",
        "a.b",
    ),
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ko mi tu ré sa len dor fi gu ßo na pel ti vo ser".split()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def edge_case_rows() -> list[tuple]:
    """Return edge cases: nulls in each column, empty and long text, ties, duplicate IDs and rows."""
    return [
        (1, generate_text(1), "web"),
        (1, generate_text(1), "web"),
        (2, generate_text(1), "books"),
        (3, generate_text(1).replace("a", "A"), None),
        (4, generate_text(4), "web"),
        (4, generate_text(5), "web"),
        (None, generate_text(6), "web"),
        (None, generate_text(7), None),
        (None, generate_text(4), "books"),
        (5, None, "web"),
        (6, "", "books"),
        (7, " \t\r\n\v\f", "blank"),
        (8, "One", "\U0001f600"),
        (9, " two\nWORDS ", "～"),
        (
            10,
            "É\u00a0é \x00 İ\u2003K \u212a \x1c \x85 e \u0301 <|endoftext|> \U0001f600",
            "",
        ),
        (-(2**63), generate_text(8, 60_000), "books"),
        (2**63 - 1, "x" * 30_000, "web"),
    ]


def table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def make_corpus(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a corpus DataFrame with extra columns to expose column name collisions."""
    docs = spark.createDataFrame(table(rows)).repartition(partitions)
    return docs.withColumns({name: lit(name) for name in COLLIDING_COLUMNS})


def write_corpus(corpus_dir: Path, rows: list[tuple], labels=(), benchmark=()) -> str:
    """Write documents, (doc_id, quality) labels and benchmark texts, and return the directory."""
    label_schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    tables = {
        "documents": table(rows),
        "labels": pa.Table.from_struct_array(pa.array(labels, pa.struct(label_schema))),
        "benchmark": table(list(enumerate(benchmark))).rename_columns(
            {"doc_id": "item_id"}
        ),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def sample_rows(corpus_dir: str) -> list[tuple]:
    """Read the documents in a corpus directory as tuples."""
    documents = pq.read_table(f"{corpus_dir}/documents.parquet", columns=SCHEMA.names)
    return [tuple(row.values()) for row in documents.to_pylist()]
