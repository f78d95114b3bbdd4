"""Lightweight offline embedding and chat models, for runs without access to real ones."""

from __future__ import annotations

import heapq
import re
from collections.abc import Sequence

import numpy as np

from triplake.plans.retrieval.chat import ChatModel, ChatRequest
from triplake.plans.retrieval.embedders import EmbeddingModel

NO_ANSWER = "I have no documentation that answers this."

_SPELLING_DIMENSIONS = 128
# Knuth's multiplicative hash constant: approximately 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(2654435761)


def spelling_model() -> EmbeddingModel:
    """Return a model using signed hashing of byte trigrams, so similar spellings embed nearby."""

    def embed_passage(passage: str) -> np.ndarray:
        codes = np.frombuffer(f" {passage.lower()} ".encode(), np.uint8).astype(
            np.uint32
        )
        hashes = (
            (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * _HASH_MULTIPLIER
        ) >> 24
        counts = np.bincount(hashes, minlength=2 * _SPELLING_DIMENSIONS)
        return (counts[::2] - counts[1::2]) / len(hashes)

    return lambda passages: [embed_passage(passage) for passage in passages]


def quoting_model(sentences: int = 3) -> ChatModel:
    """Return a model that extracts the context sentences sharing the most words with the question.

    It relies entirely on the context and returns ``NO_ANSWER`` when nothing matches.
    """

    def tokenize(text: str) -> set[str]:
        return set(re.findall(r"\w+", text.lower()))

    def extract_answer(request: ChatRequest) -> str:
        prompt_words = tokenize(request.prompt)
        candidates = re.split(r"(?<=[.!?])\s+|\n", "\n".join(request.context))
        overlap = {
            text.strip("#*- "): len(prompt_words & tokenize(text))
            for text in candidates
        }
        top_sentences = heapq.nlargest(
            sentences, filter(overlap.get, overlap), key=overlap.get
        )
        return "\n".join(top_sentences) or NO_ANSWER

    def answer_batch(requests: Sequence[ChatRequest]) -> list[str]:
        return [extract_answer(request) for request in requests]

    return answer_batch
