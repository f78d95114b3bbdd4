"""Benchmark contamination detection for training documents, using winnowing.

Documents and benchmark items are fingerprinted by the minimum k-gram hash in each sliding window
(Schleimer, Wilkerson and Aiken, 2003). The window size equals the minimum match length, so every
match contains a shared fingerprint and there are no false negatives. The two sides are joined on
fingerprint, each hit is expanded to the full windows containing it, and the windows verified
against the benchmark are merged into spans.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_size,
    col,
    collect_set,
    explode_outer,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from triplake.llm import corpus
from triplake.llm.words import (
    TokenizedTexts,
    hash_kgrams,
    to_list_array,
    map_texts,
    winnow,
)
from triplake.operators.joins import lookup_join
from triplake.storage.scratch import ScratchDirectory

_WINNOWED_SCHEMA = "words array<long>, marks array<struct<fingerprint: long, place: int, gram: int, span: int>>"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Measure each document's text overlap with a ``benchmark`` (``item_id``, ``text``).

    A window is any ``window_words`` consecutive words of an item. A shorter item is a single
    window, and an item without words has none. Words are compared by their 64-bit hashes.

    Returns one row per document, including clean and empty ones, with ``n_words``, ``n_hit``
    (words covered by a matching window), ``spans`` (runs of those words as end-exclusive word
    offsets), ``item_ids`` (matching items as sorted strings) and ``contaminated``. Duplicate rows
    in either table count once. An item with a null id can match but is omitted from ``item_ids``.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    scratch = ScratchDirectory(docs.sparkSession)
    items = scratch.keep(_winnow_items(benchmark, window_words))
    item_fingerprints = items.select("item_id", "words", inline("marks"))
    # Safe to collect: at most one row per window size up to ``window_words``.
    window_sizes = sorted(
        row.span for row in item_fingerprints.select("span").distinct().collect()
    )
    fingerprint_lookup = scratch.keep(
        item_fingerprints.select("fingerprint", lit(True).alias("hit")).distinct()
    )
    benchmark_windows = scratch.keep(
        _expand_windows(
            item_fingerprints.select("item_id", *_context_columns()), "item_id"
        )
        .groupBy("window")
        .agg(collect_set("item_id").alias("items"))
    )

    doc_cols = (*corpus.DOCUMENT_KEY_COLUMNS, "n_words")
    doc_fingerprints = (
        _winnow_documents(corpus.select_texts(docs), window_sizes)
        .select(
            "*",
            F.size("words").cast("long").alias("n_words"),
            posexplode_outer("marks"),
        )
        .select(*doc_cols, "words", "pos", "col.*")
        .select(*doc_cols, "pos", "fingerprint", *_context_columns())
    )
    # Keep each document's first fingerprint even without a hit, so that every document has a row.
    hits = lookup_join(doc_fingerprints, fingerprint_lookup, "fingerprint").filter(
        "hit OR coalesce(pos, 0) = 0"
    )
    hits = scratch.keep(hits.withColumn("context", when(col("hit"), col("context"))))
    verified = lookup_join(
        _expand_windows(hits, *doc_cols), benchmark_windows, "window"
    )

    matched_window = when(isnotnull("items"), struct("start", "span"))
    matches_by_doc = verified.groupBy(*doc_cols).agg(
        collect_set(matched_window).alias("found"), collect_set("items").alias("items")
    )
    covered_offsets = transform(
        "found", lambda match: sequence(match.start, match.start + match.span - 1)
    )
    merged = matches_by_doc.select(
        *doc_cols,
        _sorted_union(covered_offsets).alias("hit"),
        _sorted_union("items").alias("item_ids"),
    )
    return merged.select(
        *doc_cols,
        F.size("hit").cast("long").alias("n_hit"),
        _consecutive_spans(col("hit")).alias("spans"),
        "item_ids",
        (F.size("hit") > 0).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark window."""
    contamination = find_contamination(docs, benchmark, window_words)
    return corpus.exclude_documents(docs, contamination.filter("contaminated"))


def _winnow_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    def winnow_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        words = TokenizedTexts.of(batch["text"])
        window_sizes = np.minimum(words.counts(), window_words)
        masks_by_size = {
            size: window_sizes == size
            for size in np.unique(window_sizes[window_sizes > 0]).tolist()
        }
        return [batch["item_id"], *_select_fingerprints(words, masks_by_size)]

    items = benchmark.select(col("item_id").cast("string"), corpus.text())
    return map_texts(items, winnow_batch, f"item_id string, {_WINNOWED_SCHEMA}")


def _winnow_documents(texts: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    def winnow_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        masks_by_size = dict.fromkeys(window_sizes, np.ones(batch.num_rows, bool))
        return [
            batch["doc_id"],
            batch["text_hash"],
            *_select_fingerprints(TokenizedTexts.of(batch["text"]), masks_by_size),
        ]

    return map_texts(
        texts, winnow_batch, f"doc_id long, text_hash long, {_WINNOWED_SCHEMA}"
    )


def _select_fingerprints(
    words: TokenizedTexts, masks_by_size: dict[int, np.ndarray]
) -> list[pa.Array]:
    """Return each text's word hashes and fingerprints.

    ``masks_by_size`` maps each window size to a boolean mask of the texts to fingerprint with it.
    """
    hashes = words.hashes()
    text_indices = words.owners()
    chunks = [np.zeros((4, 0), np.int64)]
    for window_size, text_mask in masks_by_size.items():
        # Longer k-grams give fewer chance matches, while shorter ones give fewer fingerprints.
        k = window_size // 2 + 1
        kgram_hashes = hash_kgrams(hashes, k)
        positions = winnow(kgram_hashes, text_indices, k, window_size - k + 1)
        positions = positions[text_mask[text_indices[positions]]]
        fingerprints = kgram_hashes[positions].view(np.int64) ^ window_size
        chunks.append(
            np.stack(np.broadcast_arrays(fingerprints, positions, k, window_size))
        )
    records = np.concatenate(chunks, axis=1)
    fingerprints, positions, *sizes = records[:, np.argsort(records[1], kind="stable")]
    int_fields = [
        field.astype(np.int32)
        for field in (positions - words.bounds[text_indices[positions]], *sizes)
    ]
    field_names = ["fingerprint", "place", "gram", "span"]
    structs = pa.StructArray.from_arrays([fingerprints, *int_fields], field_names)
    return [
        to_list_array(words.bounds, hashes.view(np.int64)),
        to_list_array(np.searchsorted(positions, words.bounds), structs),
    ]


def _context_columns() -> list[Column]:
    """Return the context columns covering every window that contains a fingerprint's k-gram."""
    start = greatest(col("place") + col("gram") - col("span"), lit(0))
    context = F.slice("words", start + 1, col("place") + col("span") - start)
    return [col("span"), start.alias("first"), context.alias("context")]


def _expand_windows(contexts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each fingerprint's context into one row per ``window``, with its ``start`` offset."""
    shifts = sequence(lit(0), array_size("context") - col("span"))
    return contexts.select("*", explode_outer(shifts).alias("shift")).select(
        *passthrough_cols,
        "span",
        (col("first") + col("shift")).alias("start"),
        F.slice("context", col("shift") + 1, col("span")).alias("window"),
    )


def _sorted_union(arrays: Column | str) -> Column:
    return sort_array(array_distinct(flatten(arrays)))


def _consecutive_spans(positions: Column) -> Column:
    """Merge consecutive positions in an ascending array into end-exclusive spans."""
    next_positions = transform(positions, lambda position: position + 1)
    return zip_with(
        array_except(positions, next_positions),
        array_except(next_positions, positions),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
