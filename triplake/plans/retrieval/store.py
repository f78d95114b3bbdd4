"""The embedding store: a table of notes and their vectors, with exact nearest-neighbor search.

Notes have ``note_id``, ``url``, ``fetched_at`` and ``text``. Questions have ``question_id``,
``system_message`` and ``prompt``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, posexplode

from triplake.operators.joins import lookup_join
from triplake.operators.nearest import find_nearest_neighbors
from triplake.operators.ranking import first_per_group
from triplake.plans.retrieval.embedders import WORD_COUNTS, Embedder, l2_norm
from triplake.session import small_batch_settings
from triplake.storage.lease import sole_writer
from triplake.storage.tables import Table


def get_latest_notes(notes: DataFrame) -> DataFrame:
    """Return the most recently fetched note per URL, breaking ties by highest ``note_id``."""
    return first_per_group(notes, ["url"], [desc("fetched_at"), desc("note_id")])


def get_store_table(spark: SparkSession, namespace: str, embedder: Embedder) -> Table:
    """Return the embedder's store table, ``<namespace>.note_embeddings_<embedder>``."""
    name = re.sub(r"\W", "_", embedder.name, flags=re.ASCII)
    return Table(spark, f"{namespace}.note_embeddings_{name}")


def ingest(
    documents: DataFrame,
    store: Table,
    embedder: Embedder = WORD_COUNTS,
    *,
    drop: bool = True,
) -> None:
    """Write each document with its ``vector``, overwriting the store by default.

    With ``drop=False``, only documents with a new ``note_id`` are embedded and appended.
    """
    vector = embedder(col("text"))
    if drop:
        with small_batch_settings(documents.sparkSession):
            store.replace(documents.select("*", vector))
        return
    with sole_writer(store), small_batch_settings(documents.sparkSession):
        store.create_if_absent(documents.select("*", vector).schema)
        _validate_store_embedder(embedder, store.read())
        new_documents = lookup_join(
            documents, store.read().select("note_id"), "note_id", "left_anti"
        )
        store.append(new_documents.select("*", vector))


def weights(store_df: DataFrame) -> DataFrame:
    """L2-normalize the stored vectors and return one row per note and nonzero dimension."""
    with_norm = store_df.select(
        "note_id", "url", "vector", l2_norm("vector").alias("length")
    )
    return (
        with_norm.select("*", posexplode("vector").alias("dimension", "value"))
        .filter(col("value") != 0)
        .select(
            "note_id",
            "dimension",
            "url",
            (col("value") / col("length")).alias("weight"),
        )
    )


def search(
    store_df: DataFrame,
    questions: DataFrame,
    limit: int,
    embedder: Embedder = WORD_COUNTS,
) -> DataFrame:
    """Return the exact nearest notes as ``question_id``, ``rank``, ``note_id`` and ``score``.

    The embedder must match the one that populated the store. Only IDs and vectors are read.
    """
    return find_nearest_notes(
        store_df, embed_questions(questions, embedder, store_df), limit
    )


def embed_questions(
    questions: DataFrame, embedder: Embedder, store_df: DataFrame
) -> DataFrame:
    """Return each ``question_id`` with its prompt's ``vector``, for searching ``store_df``."""
    _validate_store_embedder(embedder, store_df)
    return questions.select("question_id", embedder(col("prompt")))


def find_nearest_notes(notes: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
    """Run :func:`find_nearest_neighbors` with ``note_id`` and ``question_id`` as the ID columns."""
    items = notes.withColumnRenamed("note_id", "item_id")
    hits = find_nearest_neighbors(
        items, queries.withColumnRenamed("question_id", "query_id"), limit
    )
    return hits.withColumnsRenamed({"query_id": "question_id", "item_id": "note_id"})


def _validate_store_embedder(embedder: Embedder, store_df: DataFrame) -> None:
    store_embedder_name = store_df.schema["vector"].metadata.get("comment")
    if store_embedder_name != embedder.name:
        raise ValueError(
            f"the store was filled by {store_embedder_name}, not by {embedder.name}"
        )
