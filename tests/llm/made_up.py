"""Small synthetic corpora and helpers for the LLM tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from triplake.sources.literals import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the columns the operators create.
CONFLICTING_COLUMNS = (
    "text_hash document row words fingerprint digest kept size length piece label quality content "
    "metadata place seed owner rank old new offset sequence_id toxic passages"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame from texts (numbered from 0) or ``(doc_id, text)`` pairs."""
    pairs = (
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    )
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a dummy map column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns(
        {name: create_map(lit("a"), lit("b")) for name in CONFLICTING_COLUMNS}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build ten rows (nine distinct) with nulls, blanks, long text, a duplicate and a reused ID."""
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "web", 0),
        (3, " \t\r\n", "en", None, -4),
        (4, random_text(100_000, seed=4), None, "web", None),
        (5, random_text(70, seed=5), "en", "web", 400),
        (5, random_text(70, seed=5), "en", "web", 400),
        (6, random_text(70, seed=6), "en", "web", 400),
        (6, random_text(70, seed=7), "en", "web", 400),
        (None, random_text(70, seed=8), "en", "web", 400),
        (7, "É \U0001f600 \x00 ß", "fr", "web", 7),
    ]
    return with_conflicting_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))


def random_text(num_words: int, seed: int) -> str:
    """Generate random words from a vocabulary large enough to avoid accidental n-gram overlap."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("gilmnoprstu", k=4)) for _ in range(num_words))


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating None as an empty string."""
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the lowest ID in its connected component by merging sets."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
