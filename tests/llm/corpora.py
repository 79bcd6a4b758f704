"""Small test corpora. All texts, including insults and credentials, are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "score count row rank size digest spans start end key copies rate word label piece length "
    "node root block shard found features training sequence_id offset n_tokens component_id"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(
    seed: int, n_words: int, syllables: str = "ka lo mi nu sel ta vé gor pli dun"
) -> str:
    """Generate deterministic synthetic text in sentences of up to ten words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    words = [
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, n_words, 10)
    )


def reference_tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII))


LONG_TEXT = "\n".join(generate_prose(1000 + line, 40) for line in range(600))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\n"),
    (4, "one"),
    (5, "İstanbul ẞ 😀 日本語の文。 x\x00y\r\nSecond line\x0bhere"),
    (6, generate_prose(6, 60)),
    (6, generate_prose(6, 60)),
    (7, generate_prose(6, 60)),
    (8, "a first version"),
    (8, "the second version"),
    (-9, LONG_TEXT),
    (2**62, "An id beyond the precision of a double."),
    (None, "A row without an id."),
]
# EDGE_CASE_ROWS as normalized by operators that require IDs: one non-null text per non-null ID.
EDGE_CASE_DOCUMENTS = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
}


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame with at most three partitions from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def make_edge_case_documents(
    spark: SparkSession, extra_rows: Iterable[tuple[int, str]] = ()
) -> DataFrame:
    """Create a DataFrame of the edge-case rows and ``extra_rows``, adding conflicting columns."""
    df = documents(spark, [*EDGE_CASE_ROWS, *extra_rows])
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    """Collect rows into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
