"""Helpers for building small corpora. All text in these tests is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.samples import create_df

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document doc_order text_hash data start length spans score label leaks fingerprint words lines failures "
    "hash piece owner matches verdict digest payload capture part event"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMNS])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame of documents, with extra columns that collide with operator column names."""
    return with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA).coalesce(2))


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate text with a Zipf-like distribution: a few words are frequent and most are rare."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ré", "sun", "ta", "vo", "ße", "dor", "ei"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )


def edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, a duplicate id, and null ids."""
    texts = [
        None,
        "",
        " \t\n",
        "😀",
        "İK\u00a0Straße\x00 日本語\r\n",
        generate_text(901, 20_000),
    ]
    duplicate = (first_id + 10, generate_text(902, 40))
    same_id_rows = [(first_id + 11, generate_text(seed, 40)) for seed in (903, 904)]
    return [
        *enumerate(texts, first_id),
        duplicate,
        duplicate,
        *same_id_rows,
        (None, generate_text(905, 40)),
        (None, None),
    ]
