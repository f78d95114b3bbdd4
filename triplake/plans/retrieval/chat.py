"""Build prompts from questions and search hits, and generate answers with a chat model."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
)

from triplake.operators.joins import lookup_join
from triplake.plans.retrieval.embedders import get_model_name
from triplake.plans.retrieval.retries import with_retries
from triplake.session import small_batch_settings
from triplake.storage.scratch import materialize
from triplake.storage.tables import Table

PROMPT_SEPARATOR = "\n\n"


class ChatRequest(NamedTuple):
    """A chat model request: the prompt components and their concatenation, ``full_prompt``."""

    system_message: str | None
    context: list[str]
    prompt: str
    full_prompt: str


# Takes a batch of requests and returns one answer per request.
ChatModel = Callable[[Sequence[ChatRequest]], Sequence[str]]


def with_note_columns(hits: DataFrame, store_df: DataFrame, *columns: str) -> DataFrame:
    """Join store columns onto each hit, without shuffling the store when there are few hits."""
    with small_batch_settings(hits.sparkSession):
        materialized_hits = materialize(hits)
    return lookup_join(
        store_df.select("note_id", *columns), materialized_hits, "note_id", "inner"
    )


def assemble_prompts(questions: DataFrame, hits: DataFrame | None = None) -> DataFrame:
    """Add ``note_ids``, ``context`` (the note texts) and ``full_prompt`` to each question.

    ``hits`` has ``question_id``, ``rank``, ``note_id`` and ``text``. The context is empty if
    ``hits`` is omitted or has no rows for a question. The full prompt concatenates the system
    message, the untruncated texts in rank order, and the prompt, skipping nulls.
    """
    no_hits = array().cast("array<struct<rank:int,note_id:bigint,text:string>>")
    if hits is None:
        with_hits = questions.withColumn("hits", no_hits)
    else:
        sorted_hits = sort_array(collect_list(struct("rank", "note_id", "text")))
        hits_by_question = hits.groupBy("question_id").agg(sorted_hits.alias("hits"))
        with_hits = questions.join(hits_by_question, "question_id", "left")
        with_hits = with_hits.withColumn("hits", coalesce("hits", no_hits))
    return with_hits.select(
        *questions.columns,
        col("hits.note_id").alias("note_ids"),
        col("hits.text").alias("context"),
        concat_ws(PROMPT_SEPARATOR, "system_message", "hits.text", "prompt").alias(
            "full_prompt"
        ),
    )


def answer(
    prompts: DataFrame,
    load_model: Callable[[], ChatModel],
    target: Table,
    *,
    batch_size: int = 16,
    clients: int = 8,
) -> None:
    """Send assembled prompts to a chat model from ``clients`` tasks and overwrite ``target``.

    Answers are persisted with the ``model`` name, so reading them never calls the model again.
    Questions with a null or blank prompt are skipped and get a null answer.
    """

    def generate_answers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = with_retries(load_model())
        for batch in batches:
            requests = [ChatRequest(**fields) for fields in batch.to_pylist()]
            valid_indices = [
                i
                for i, request in enumerate(requests)
                if (request.prompt or "").strip()
            ]
            responses = {}
            for indices in batched(valid_indices, batch_size):
                responses.update(
                    zip(indices, model([requests[i] for i in indices]), strict=True)
                )
            yield pa.array(map(responses.get, range(len(requests))), pa.string())

    response = arrow_udf(generate_answers, "string").asNondeterministic()(
        struct(*ChatRequest._fields)
    )
    repartitioned = prompts.repartition(clients, "question_id")
    model = lit(get_model_name(load_model)).alias("model")
    target.replace(
        repartitioned.select(
            "question_id", "prompt", "note_ids", model, response.name("answer")
        )
    )
