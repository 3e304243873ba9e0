"""Synthetic documents and helpers for testing the corpus operators."""

import os
import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "size",
    "words",
    "spans",
    "kept",
    "shard",
    "rate",
    "a.b",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, special characters, and duplicate rows and IDs."""
    duplicate_row = (9005, random_text(9005, 60), "web")
    return [
        (9000, None, "web"),
        (9001, "", None),
        (9002, " \t\r\n\x0b\x0c ", "web"),
        (9003, "İß 😀 wide space \x00\x1f\x85 <|endoftext|>  \n\n end ", "web"),
        (9004, random_text(9004, 40_000), "books"),
        duplicate_row,
        duplicate_row,
        (9006, random_text(9006, 60), "web"),
        (9006, random_text(9007, 60), "books"),
        (9008, "x" * 100_000, "web"),
        (9009, "7" * 20_000, "web"),
        (None, random_text(9010, 60), "web"),
        (None, None, None),
    ]


def documents(spark: SparkSession, texts: list, odd: bool = False) -> DataFrame:
    """Build a DataFrame from texts or row tuples; `odd` adds edge-case rows and conflicting columns."""
    df = create_df(spark, DOCUMENT_SCHEMA, make_document_rows(texts, odd))
    return with_conflicting_columns(df) if odd else df


def make_document_rows(texts: list, odd: bool = False) -> list[tuple]:
    """Build the row tuples for `documents`, using each text's zero-based index as its ID."""
    rows = [
        text if isinstance(text, tuple) else (n, text, "web")
        for n, text in enumerate(texts)
    ]
    return rows + edge_case_rows() * odd


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in `CONFLICTING_COLUMNS`."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def expected_multiset(rows: list[tuple], reference_fn) -> Counter:
    """Return the multiset of `(doc_id, *reference_fn(text))` over all rows."""
    return Counter((doc_id, *reference_fn(text)) for doc_id, text, _ in rows)


def tokenizer_file(filename: str = "byte_bpe_50k.json") -> str:
    """Return the path to a tokenizer file in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
