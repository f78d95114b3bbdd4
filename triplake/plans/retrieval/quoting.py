"""Extractive question answering: select the best-matching retrieved sentences without a model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    split,
    struct,
    when,
)

from triplake.plans.retrieval.embedders import get_model_name
from triplake.plans.retrieval.offline_models import NO_ANSWER, quoting_model

# Match Python's Unicode definitions of whitespace and word characters.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_PATTERN = r"[\p{L}\p{N}_]+"


def build_extractive_answers(prompts: DataFrame, max_sentences: int = 3) -> DataFrame:
    """Answer assembled prompts as :func:`quoting_model` does, using joins instead of model calls.

    Ties in word overlap are broken by sentence position, earliest first. A null or blank prompt
    gets a null answer. ``prompts`` is scanned more than once.
    """
    sentences = split(
        array_join("context", "\n"), rf"(?<=[.!?])[{_WHITESPACE_CHARS}]+|\n"
    )
    candidates = (
        prompts.select("question_id", posexplode(sentences).alias("place", "piece"))
        .groupBy("question_id", btrim("piece", lit("#*- ")).alias("sentence"))
        .agg(F.min("place").alias("place"))
    )
    prompt_words = prompts.select("question_id", _explode_distinct_words("prompt"))
    rank_window = Window.partitionBy("question_id").orderBy(desc("count"), "place")
    sorted_sentences = sort_array(collect_list(struct("rank", "sentence")))
    quotes = (
        candidates.select("question_id", "place", _explode_distinct_words("sentence"))
        .join(prompt_words, ["question_id", "word"])
        .groupBy("question_id", "place")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= max_sentences)
        .join(candidates, ["question_id", "place"])
        .groupBy("question_id")
        .agg(array_join(sorted_sentences["sentence"], "\n").alias("quote"))
    )
    has_prompt = col("prompt").rlike(f"[^{_WHITESPACE_CHARS}]")
    return prompts.join(quotes, "question_id", "left").select(
        "question_id",
        "prompt",
        "note_ids",
        lit(get_model_name(quoting_model)).alias("model"),
        when(has_prompt, coalesce("quote", lit(NO_ANSWER))).alias("answer"),
    )


def _explode_distinct_words(text_col: str) -> Column:
    words = regexp_extract_all(lower(text_col), lit(_WORD_PATTERN), 0)
    return explode(array_distinct(words)).alias("word")
