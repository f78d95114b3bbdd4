"""Document keys, and helpers for joining per-document results back to the source rows.

A document is a distinct (id, text) pair. Duplicate rows are one document, rows with the same id
but different text are separate documents, and null is a valid id. Results are keyed by
``doc_id`` and ``text_hash`` to avoid shuffling the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from triplake.llm.expressions import tie_breaker

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")
DOCUMENT_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``, plus any ``extra_cols``."""
    return docs.select(
        doc_id(), xxhash64(text()).alias("text_hash"), text(), *extra_cols
    )


def document() -> Column:
    """Return the document key as a single struct column, for use as a null-safe join key.

    The cast matches the type read back from Parquet. Without it, a join would add an implicit
    cast and reshuffle data that is already partitioned by the key.
    """
    return struct(*DOCUMENT_KEY_COLUMNS).cast(DOCUMENT_KEY_TYPE).alias("document")


def document_sort_key() -> Column:
    """Return a key that totally orders documents by id (nulls last), then by text hash."""
    return struct(isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY_COLUMNS)


def exclude_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``keys_to_drop`` on the document key, preserving all columns."""
    return (
        _key_by_document(docs)
        .join(keys_to_drop.select(document()), "document", "left_anti")
        .select("row.*")
    )


def keep_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all columns, for each document in ``keys_to_keep``.

    Ties between rows with the same id and text are broken deterministically.
    """
    deduplicated = (
        _key_by_document(docs)
        .groupBy("document")
        .agg(min_by("row", "tie").alias("row"))
    )
    return deduplicated.join(
        keys_to_keep.select(document()).distinct(), "document"
    ).select("row.*")


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    """Uniformly sample up to ``limit`` labelled ids and return their rows with a ``label`` column.

    Null labels are ignored, and an id with multiple labels gets the highest. Sampling shuffles
    only the ids, and the sample is then broadcast.
    """
    non_null_labels = labels.select(
        doc_id(), col(label_col).cast("int").alias("label")
    ).dropna()
    matched_labels = non_null_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    labels_by_id = matched_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    # Pre-filter so that only likely candidates reach the single task that picks the lowest keys.
    candidates = labels_by_id.filter(
        sample_key * labels_by_id.count() <= 2 * limit + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(limit)
    return docs.join(broadcast(sampled_labels), "doc_id")


def _key_by_document(docs: DataFrame) -> DataFrame:
    return select_texts(docs, struct("*").alias("row"), tie_breaker(docs)).select(
        document(), "row", "tie"
    )
