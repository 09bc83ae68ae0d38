"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CLASHING_NAMES = """
    key score threshold rejected rank variant positions fingerprint root component_id label draw size host path paths
    rule verdict secrets report kept n_words token_ids item_id containment row count dotted.name
""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()
_FUNCTION_WORDS = "the and of to in is that with".split()


def prose(seed: int, words: int) -> str:
    """Generate deterministic text from pseudo-words mixed with English function words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for _ in range(words)
    )


def documents(spark, texts, num_partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) pairs, or from texts using their index as the ID."""
    pairs = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    rows = [
        (doc_id, text, "en", "test", None if text is None else len(text))
        for doc_id, text in pairs
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(num_partitions)


def edge_case_pairs() -> list[tuple[int | None, str | None]]:
    """Return pairs with null and duplicate IDs, duplicate rows, null, blank and very long texts, and varied whitespace."""
    passage = prose(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, passage),
        (4, passage),
        (4, prose(2, 40)),
        (None, passage),
        (None, prose(3, 30)),
        (None, None),
        (-5, "One"),
        (6, "oNE\tTwo"),
        (7, "Ärger\u00a0ÄRGER\u2003😀 é\u0301 \x85 \x00 \ufeff 梦 a\u2028b"),
        (8, prose(4, 30_000) + " " + passage),
        (9, "x" * 5_000),
        (10, "again " * 500),
        (2**62, passage.replace(" ", "\n  ")),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted so that comparisons don't depend on Spark's row order."""
    return sort_rows(tuple(row) for row in df.select(*columns or ["*"]).collect())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
