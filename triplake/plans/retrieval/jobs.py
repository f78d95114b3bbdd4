"""Embedding, search and chat jobs that run against a data directory.

Jobs that need a model accept a loader function and default to an offline model. Each embedder has
its own store, in a new namespace unless ``namespace`` is given. Only the two embedding jobs rewrite
a store, and they keep any existing index in sync. The other jobs reuse the store as is and populate
it only if it doesn't exist.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from triplake.operators.joins import lookup_join
from triplake.plans.retrieval import chat, store
from triplake.plans.retrieval.chat import ChatModel
from triplake.plans.retrieval.embedders import (
    WORD_COUNTS,
    Embedder,
    EmbeddingModel,
    make_model_embedder,
)
from triplake.plans.retrieval.index import NoteIndex
from triplake.plans.retrieval.offline_models import spelling_model
from triplake.plans.retrieval.quoting import build_extractive_answers
from triplake.sources.dataset import read_table
from triplake.storage.scratch import materialize
from triplake.storage.tables import Table, create_temp_namespace

EmbeddingModelLoader = Callable[[], EmbeddingModel]


def ingest_note_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    embedding: EmbeddingModelLoader | None = None,
    drop: bool = True,
    namespace: str | None = None,
) -> DataFrame:
    """Embed all release notes into the store and return its weights per note and dimension."""
    embedder = _resolve_embedder(embedding)
    table = store.get_store_table(
        spark, namespace or create_temp_namespace(spark), embedder
    )
    _ingest(_read_notes(spark, data_dir), table, embedder, drop)
    return store.weights(table.read())


def model_note_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: EmbeddingModelLoader = spelling_model,
    namespace: str | None = None,
) -> DataFrame:
    """Embed all release notes with the given model and overwrite that model's store."""
    embedder = make_model_embedder(load_model)
    table = store.get_store_table(
        spark, namespace or create_temp_namespace(spark), embedder
    )
    _ingest(_read_notes(spark, data_dir), table, embedder, drop=True)
    return table.read().select("note_id", "url", col("vector").alias("embedding"))


def model_note_search(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: EmbeddingModelLoader = spelling_model,
    limit: int = 5,
    namespace: str | None = None,
) -> DataFrame:
    """Return each question's nearest notes from a model's store, with rank and score."""
    embedder = make_model_embedder(load_model)
    return _search_notes_with_urls(
        _get_populated_store(spark, data_dir, namespace, embedder).read(),
        data_dir,
        limit,
        embedder,
    )


def retrieve_top_notes(
    spark: SparkSession,
    data_dir: str,
    *,
    embedding: EmbeddingModelLoader | None = None,
    limit: int = 5,
    namespace: str | None = None,
) -> DataFrame:
    """Run an exact search over the latest note per URL; return ranked, scored hits per question."""
    embedder = _resolve_embedder(embedding)
    store_df = _get_populated_store(spark, data_dir, namespace, embedder).read()
    latest_ids = materialize(store.get_latest_notes(store_df).select("note_id"))
    return _search_notes_with_urls(
        lookup_join(store_df, latest_ids, "note_id", "left_semi"),
        data_dir,
        limit,
        embedder,
    )


def retrieve_notes_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    embedding: EmbeddingModelLoader | None = None,
    limit: int = 10,
    probes: int | None = None,
    rebuild: bool = False,
    namespace: str | None = None,
) -> DataFrame:
    """Return each question's approximate nearest release notes using a reusable IVF index.

    The index is built if it doesn't exist; set ``rebuild`` to rebuild it after the store has grown.
    Each question scans ``probes`` cells, by default 1.5 times the square root of the cell count.
    """
    embedder = _resolve_embedder(embedding)
    table = _get_populated_store(spark, data_dir, namespace, embedder)
    index = _get_index(table)
    if rebuild or not index.cells.exists():
        index.build(table.read())
    return index.search(_read_questions(spark, data_dir), limit, probes, embedder).drop(
        "rank"
    )


def grounded_prompts(
    spark: SparkSession,
    data_dir: str,
    *,
    embedding: EmbeddingModelLoader | None = None,
    limit: int = 3,
    namespace: str | None = None,
) -> DataFrame:
    """Return the chat prompt for each question, with its nearest notes as context."""
    prompts = _build_grounded_prompts(
        spark, data_dir, namespace, _resolve_embedder(embedding), limit
    )
    return prompts.select("question_id", "note_ids", "full_prompt")


def grounded_chat_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: Callable[[], ChatModel] | None = None,
    embedding: EmbeddingModelLoader | None = None,
    limit: int = 3,
    namespace: str | None = None,
) -> DataFrame:
    """Answer each question with a chat model, using the retrieved release notes as context."""
    target = Table(
        spark, f"{namespace or create_temp_namespace(spark)}.grounded_answers"
    )
    prompts = _build_grounded_prompts(
        spark, data_dir, target.namespace, _resolve_embedder(embedding), limit
    )
    _write_answers(prompts, load_model, target)
    return target.read()


def plain_chat_answers(
    spark: SparkSession,
    data_dir: str,
    *,
    load_model: Callable[[], ChatModel] | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Answer each question with a chat model and no context, as a baseline for grounded answers."""
    target = Table(spark, f"{namespace or create_temp_namespace(spark)}.plain_answers")
    _write_answers(
        chat.assemble_prompts(_read_questions(spark, data_dir)), load_model, target
    )
    return target.read().drop("note_ids")


def _write_answers(
    prompts: DataFrame, load_model: Callable[[], ChatModel] | None, target: Table
) -> None:
    if load_model is None:
        target.replace(build_extractive_answers(materialize(prompts)))
    else:
        chat.answer(prompts, load_model, target)


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_notes")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _resolve_embedder(embedding: EmbeddingModelLoader | None) -> Embedder:
    return make_model_embedder(embedding) if embedding else WORD_COUNTS


def _get_index(table: Table) -> NoteIndex:
    return NoteIndex(table.spark, f"{table.name}_index")


def _ingest(notes: DataFrame, table: Table, embedder: Embedder, drop: bool) -> None:
    store.ingest(notes, table, embedder, drop=drop)
    index = _get_index(table)
    if index.cells.exists():
        update_index = index.build if drop else index.catch_up
        update_index(table.read())


def _get_populated_store(
    spark: SparkSession, data_dir: str, namespace: str | None, embedder: Embedder
) -> Table:
    table = store.get_store_table(
        spark, namespace or create_temp_namespace(spark), embedder
    )
    if not table.exists():
        store.ingest(_read_notes(spark, data_dir), table, embedder)
    return table


def _search_notes_with_urls(
    store_df: DataFrame, data_dir: str, limit: int, embedder: Embedder
) -> DataFrame:
    hits = store.search(
        store_df, _read_questions(store_df.sparkSession, data_dir), limit, embedder
    )
    hits_with_urls = chat.with_note_columns(hits, store_df, "url")
    return hits_with_urls.select("question_id", "rank", "note_id", "url", "score")


def _build_grounded_prompts(
    spark: SparkSession,
    data_dir: str,
    namespace: str | None,
    embedder: Embedder,
    limit: int,
) -> DataFrame:
    store_df = _get_populated_store(spark, data_dir, namespace, embedder).read()
    questions = _read_questions(spark, data_dir)
    hits = store.search(store_df, questions, limit, embedder)
    return chat.assemble_prompts(
        questions, chat.with_note_columns(hits, store_df, "text")
    )
