"""Embedders that map a text column to a vector column without a shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, arrow_udf, lit, sqrt

from triplake.plans.retrieval.retries import with_retries

# Takes a batch of passages and returns one vector per passage, all of the same dimension.
EmbeddingModel = Callable[[Sequence[str]], Sequence[Sequence[float]]]

WORD_DIMENSIONS = 256

# Bytes of text and vectors processed per chunk. Counting words uses many times this much memory.
_CHUNK_BYTES = 2**19

# Maps ASCII letters and digits to lowercase, and every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower()) if byte < 128 and chr(byte).isalnum() else ord(" ")
    for byte in range(256)
)


class Embedder(NamedTuple):
    """An embedding function and the name that identifies it in a store's metadata."""

    name: str
    embed: Callable[[Column], Column]

    def __call__(self, text: Column) -> Column:
        """Return the ``vector`` column, with the embedder's name as its column comment."""
        return self.embed(text).alias("vector", metadata={"comment": self.name})


def word_counts(text: Column) -> Column:
    """Embed text offline by feature hashing: 256 word counts, bucketed by the first MD5 byte.

    Words are lowercased runs of ASCII letters and digits. Text that is null or has no words gets
    a zero vector. The UDF hashes each distinct word once per chunk, whereas column expressions
    would hash every occurrence and then rescan the words for each dimension.
    """
    return arrow_udf(_count_words, "array<int>")(text)


WORD_COUNTS = Embedder("word_counts", word_counts)


def get_model_name(load_model: Callable) -> str:
    """Return the loader's name, which is used as the model name."""
    return getattr(load_model, "__name__", type(load_model).__name__)


def make_model_embedder(
    load_model: Callable[[], EmbeddingModel],
    passage_chars: int = 2000,
    batch_size: int = 64,
) -> Embedder:
    """Create an embedder backed by a local model or a client for a hosted model.

    Each task loads the model once. Because models limit input size, each document is split into
    passages rather than truncated. Its embedding is the L2-normalized mean of the passage vectors,
    weighted by passage length. Null or blank text gets a null vector.
    """

    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = with_retries(load_model())
        for texts in batches:
            yield _embed_and_pool(texts.to_pylist(), model, passage_chars, batch_size)

    return Embedder(
        get_model_name(load_model), lambda text: arrow_udf(embed, "array<float>")(text)
    )


def l2_norm(vector_col: str) -> Column:
    """Return the L2 (Euclidean) norm of a vector column."""
    sum_of_squares = aggregate(vector_col, lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return sqrt(sum_of_squares)


def _count_words(texts: pa.Array) -> pa.Array:
    counts = np.empty((len(texts), WORD_DIMENSIONS), np.int32)
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy()
        + counts.itemsize * WORD_DIMENSIONS
    )
    chunk_starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // _CHUNK_BYTES, prepend=-1)
    )
    for start, end in pairwise([*chunk_starts, len(texts)]):
        counts[start:end] = _count_chunk_words(texts[start:end])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * WORD_DIMENSIONS
    return pa.ListArray.from_arrays(offsets, counts.ravel())


def _count_chunk_words(texts: pa.Array) -> np.ndarray:
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = pa.array(
        [text.translate(_NORMALIZATION_TABLE) for text in raw], pa.large_string()
    )
    words = pc.ascii_split_whitespace(normalized)
    encoded = pc.list_flatten(words).dictionary_encode()

    # Splitting leaves leading and trailing empty strings; put them in an extra, discarded bucket.
    num_buckets = WORD_DIMENSIONS + 1
    word_buckets = np.array(
        [
            (
                hashlib.md5(word.encode(), usedforsecurity=False).digest()[0]
                if word
                else num_buckets - 1
            )
            for word in encoded.dictionary.to_pylist()
        ],
        dtype=np.int64,
    )
    row_indices = pc.list_parent_indices(words).to_numpy()
    flat_indices = row_indices * num_buckets + word_buckets[encoded.indices.to_numpy()]
    return np.bincount(flat_indices, minlength=len(texts) * num_buckets).reshape(
        -1, num_buckets
    )[:, :-1]


def _embed_and_pool(
    texts: Sequence[str | None],
    model: EmbeddingModel,
    passage_chars: int,
    batch_size: int,
) -> pa.Array:
    indexed_passages = (
        (i, passage)
        for i, text in enumerate(texts)
        for passage in _split_passages(text or "", passage_chars)
    )
    weighted_sums: list[np.ndarray | None] = [None] * len(texts)
    for batch in batched(indexed_passages, batch_size):
        vectors = np.asarray(model([passage for _, passage in batch]), dtype=np.float64)
        for (i, passage), vector in zip(batch, vectors, strict=True):
            weighted_sums[i] = len(passage) * vector + (
                0 if weighted_sums[i] is None else weighted_sums[i]
            )
    unit_vectors = [
        (
            None
            if total is None
            else (total / (np.linalg.norm(total) or 1)).astype(np.float32)
        )
        for total in weighted_sums
    ]
    return pa.array(unit_vectors, pa.list_(pa.float32()))


def _split_passages(text: str, max_chars: int) -> Iterator[str]:
    """Yield non-blank passages of up to ``max_chars``, splitting after a space where possible."""
    start = 0
    while start < len(text):
        end = start + max_chars
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        if not text[start:end].isspace():
            yield text[start:end]
        start = end
