"""Batch a corpus into sheets of word hashes and find the first occurrence of keys built from them.

A sheet is a single row holding a batch of consecutive documents. There are about as many keys as
words, too many for one row per key. Instead, each sheet emits its distinct keys as one packed
request row per key range, and receives details only for the repeated ones. Even a hot key reaches
its range at most once per sheet. Keys are shuffled in multiple passes, and each pass's shuffle data
is freed before the next.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from triplake.llm import corpus
from triplake.llm.words import (
    lengths_to_offsets,
    to_list_array,
    map_texts,
    to_binary_array,
    hash_words_32,
    to_utf8_buffer,
)
from triplake.session import get_shuffle_partitions
from triplake.storage.scratch import ScratchDirectory

# Sheets are large rows, so readers and writers must buffer only a few at a time.
SHEET_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20),
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(32 * 2**20),
}
WORD_BYTES = 4

_SHEET_BYTES = 2 * 2**20
_KEYS_PER_RANGE = 2**19
# Shuffle budget per pass: bytes per corpus word, with a lower bound on the total.
_PASS_BYTES_PER_WORD = 5
_MIN_PASS_BYTES = 64 * 2**20
_SHUFFLED_KEY_BYTES = 16

# Packed per-key columns. In responses, "told" masks the repeated keys; the rest cover only those.
_REQUEST_COLUMNS = ("keys", "rows", "places", "counts", "before")
_RESPONSE_COLUMNS = ("told", "high", "low", "places", "counts", "forks")


class Sheet(NamedTuple):
    """Concatenated texts as non-zero 32-bit word hashes, with a 0 sentinel after each text."""

    words: np.ndarray
    bounds: np.ndarray
    """Text ``i`` and its sentinel span ``bounds[i]:bounds[i + 1]``."""
    owners: np.ndarray
    """The index of the text containing each position."""

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> Sheet:
        """Build a sheet from the packed word hashes of each text."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // WORD_BYTES + 1
        words = np.frombuffer(bytes(WORD_BYTES).join([*texts, b""]), np.uint32)
        return cls(
            words,
            lengths_to_offsets(sizes),
            np.repeat(np.arange(len(texts), dtype=np.int32), sizes),
        )

    def places(self, positions: np.ndarray) -> np.ndarray:
        """Return each position's word offset from the start of its text."""
        return positions - self.bounds.take(self.owners[positions])

    def room(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of words from each position to the end of its text."""
        return self.bounds[1:].take(self.owners[positions]) - 1 - positions

    def windows(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return a window of ``size`` words at each start position, wrapping around the sheet."""
        max_start = len(self.words) - size
        if max_start < 0:
            return self.words.take(starts[:, None] + np.arange(size), mode="wrap")
        rows = sliding_window_view(self.words, size)[starts.clip(0, max_start)]
        wrapped = np.flatnonzero((starts < 0) | (starts > max_start))
        rows[wrapped] = self.words.take(
            starts[wrapped, None] + np.arange(size), mode="wrap"
        )
        return rows

    def grams(self, k: int) -> np.ndarray:
        """Hash the k-gram at each position, including those that cross a text boundary."""
        count = max(len(self.words) - k, 0)
        return hash_columns(self.words[n : n + count] for n in range(k))

    def turns(self, k: int, n_passes: int) -> np.ndarray:
        """Return the 1-based pass of each position's k-gram, or 0 if it crosses a text boundary."""
        count = max(len(self.words) - k, 0)
        columns = [self.words[n : n + count] for n in range(k)]
        pass_ids = np.zeros(len(self.words), np.uint16)
        pass_ids[:count] = (
            reduce(np.add, columns).astype(np.uint16) * np.uint32(n_passes) >> 16
        )
        pass_ids[:count] = (pass_ids[:count] + 1) * (reduce(np.minimum, columns) > 0)
        return pass_ids


class KeySpec(NamedTuple):
    """Defines how keys are extracted from a sheet. Equal keys begin with the same ``k`` words."""

    k: int
    of: Callable[[Sheet, dict, np.ndarray], tuple[np.ndarray, np.ndarray]]
    """Maps a sheet, its row and a position mask to positions with keys and a key row for each."""
    only_forks: bool = False
    """Whether to report only keys with ``forks`` set, and only their first document ``number``."""


class Repeats(NamedTuple):
    """The occurrences of a sheet's repeated keys, sorted by position."""

    at: np.ndarray
    column: np.ndarray
    """The index of the key among the keys at its position."""
    number: np.ndarray
    """The number of the document where the key first occurs, at word offset ``place``."""
    place: np.ndarray
    n: np.ndarray
    """The key's occurrence count."""
    forks: np.ndarray
    """Whether the key's occurrences lack a common preceding word."""


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of hashes into one 64-bit hash per row."""
    keys = np.uint64(0)
    for column in columns:
        keys += column
        keys *= np.uint64(0x9E3779B97F4A7C15)
    return keys


def sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of the hashes and a mask of group starts in that order.

    For speed, the hashes are sorted with their index packed into the low bits.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = (packed & index_mask).view(np.int64)
    packed |= index_mask
    is_start = mark_group_starts(packed)
    ties = np.flatnonzero(~is_start)
    if (keys[order[ties]] != keys[order[ties - 1]]).any():
        order = order[np.argsort(keys[order], kind="stable")]
        is_start = mark_group_starts(keys[order])
    return order, is_start


def mark_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = reduce(
        np.logical_or, (column[1:] != column[:-1] for column in columns)
    )
    return is_start


def estimate_passes(shuffled_bytes: int, n_words: int) -> int:
    """Estimate the passes needed to keep shuffle disk usage near the size of the hashed corpus."""
    return max(
        ceil(shuffled_bytes / max(n_words * _PASS_BYTES_PER_WORD, _MIN_PASS_BYTES)), 1
    )


def build_sheets(docs: DataFrame) -> DataFrame:
    """Batch deduplicated ``documents`` and their hashed ``words`` into sheets, in precedence order.

    A document's number is its ``sheet`` plus its index in that sheet, so it ascends in that order.
    """

    def hash_batch(batch: pa.RecordBatch) -> list:
        (hashes, bounds), batch_bounds = hash_words_32(batch["text"]), np.array(
            [0, batch.num_rows]
        )
        packed_words = to_binary_array(
            np.maximum(hashes, 1).tobytes(), bounds * WORD_BYTES
        ).cast(pa.binary())
        list_columns = to_list_array(batch_bounds, batch["document"]), to_list_array(
            batch_bounds, packed_words
        )
        return [batch["number"][:1], [len(hashes)], *list_columns]

    order_by = asc_nulls_last("doc_id"), "text_hash"
    numbered_df = (
        corpus.select_texts(docs)
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *order_by)
        .dropDuplicates(list(corpus.DOCUMENT_KEY_COLUMNS))
        .sortWithinPartitions(*order_by)
        .select(
            monotonically_increasing_id().alias("number"), corpus.document(), "text"
        )
    )
    schema = f"sheet long, n_words long, documents array<{corpus.DOCUMENT_KEY_TYPE}>, words array<binary>"
    return map_texts(numbered_df, hash_batch, schema, _SHEET_BYTES)


def explode_documents(sheets: DataFrame) -> DataFrame:
    """Return one row per ``document``, with its ``sheet``, ``number`` and ``words``."""
    exploded_df = sheets.select("sheet", posexplode(arrays_zip("documents", "words")))
    return exploded_df.selectExpr(
        "sheet", "sheet + pos number", "col.documents document", "col.words"
    )


def map_sheets(
    sheets: DataFrame, func: Callable[[Sheet, dict], list], schema: str
) -> DataFrame:
    """Apply ``func`` to each sheet and its row of Arrow values to produce columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            dict(row.items()) for batch in batches for row in batch.to_struct_array()
        ):
            sheet = Sheet.of(row["words"].values.to_numpy(zero_copy_only=False))
            yield pa.record_batch(func(sheet, row), schema=arrow_schema)

    return sheets.drop("documents").mapInArrow(map_batches, schema)


def lookup_repeated_keys(
    sheets: DataFrame,
    key_spec: KeySpec,
    n_keys: int,
    n_words: int,
    scratch: ScratchDirectory,
) -> DataFrame:
    """Join sheets to their repeated-key responses (``answers``), for :func:`decode_repeats`."""
    n_passes = estimate_passes(n_keys * _SHUFFLED_KEY_BYTES, n_words)
    n_partitions = get_shuffle_partitions(sheets.sparkSession)
    # Each range adds one row per sheet, so use only enough ranges to bound their size.
    n_ranges = max(ceil(n_keys / n_passes / _KEYS_PER_RANGE), 1)

    def build_schema(packed_columns: tuple[str, ...]) -> str:
        return ", ".join(
            ["sheet long", "range int", *(f"{name} binary" for name in packed_columns)]
        )

    def run_pass(pass_id: int) -> DataFrame:
        def emit_requests(sheet: Sheet, row: dict) -> list:
            in_pass = sheet.turns(key_spec.k, n_passes) == pass_id
            requests = _build_requests(
                sheet, *key_spec.of(sheet, row, in_pass), key_spec.only_forks
            )
            lower_bounds = np.arange(n_ranges, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_ranges
            )
            sizes = np.diff(
                np.searchsorted(requests[0], lower_bounds), append=len(requests[0])
            )
            range_ids = np.flatnonzero(sizes)
            packed = [
                _pack(column, lengths_to_offsets(sizes[range_ids]))
                for column in requests
            ]
            return [
                pa.repeat(row["sheet"], len(range_ids)),
                range_ids + pass_id * n_ranges,
                *packed,
            ]

        def resolve_requests(requests: pa.Table) -> pa.Table:
            return _build_responses(requests, key_spec.only_forks)

        requests_df = map_sheets(sheets, emit_requests, build_schema(_REQUEST_COLUMNS))
        by_range = requests_df.repartition(n_partitions, "range").groupBy("range")
        return scratch.keep(
            by_range.applyInArrow(resolve_requests, build_schema(_RESPONSE_COLUMNS))
        )

    responses_df = reduce(DataFrame.union, map(run_pass, range(1, n_passes + 1)))
    response_list = collect_list(struct("range", *_RESPONSE_COLUMNS)).alias("answers")
    by_sheet_df = (
        responses_df.repartition(n_partitions, "sheet")
        .groupBy("sheet")
        .agg(response_list)
    )
    joined_df = sheets.repartition(n_partitions, "sheet").join(
        by_sheet_df.hint("merge"), "sheet"
    )
    return joined_df.withColumn("passes", lit(n_passes))


def decode_repeats(sheet: Sheet, row: dict, key_spec: KeySpec) -> Repeats:
    """Decode the ``answers`` in a sheet's row into one entry per occurrence of a repeated key."""
    responses, n_passes = row["answers"].values, row["passes"].as_py()
    responses = responses.take(np.argsort(responses.field("range").to_numpy()))
    has_result = np.frombuffer(to_utf8_buffer(responses.field("told"))[0], bool)
    pass_ids = sheet.turns(key_spec.k, n_passes)
    slots = []
    start_masks = []
    for pass_id in range(1, n_passes + 1):
        positions, keys = key_spec.of(sheet, row, pass_ids == pass_id)
        (order, is_start), width = sort_and_group(keys.ravel()), keys.shape[1]
        pass_has_result, has_result = np.split(has_result, [np.count_nonzero(is_start)])
        hits = np.flatnonzero(pass_has_result.take(is_start.cumsum() - 1))
        rows = order[hits] // width
        slots.append((positions[rows] - rows) * width + order[hits])
        start_masks.append(is_start[hits])
    # Pack each occurrence's slot with its response index so that a single sort reorders both.
    packed = np.sort(
        np.concatenate(slots) << 31 | np.concatenate(start_masks).cumsum() - 1
    )
    slots, codes = packed >> 31, packed & 2**31 - 1
    sizes = np.diff(to_utf8_buffer(responses.field("forks"))[1])
    high, low, word_offsets, counts, forks = (
        _unpack(responses.field(name), sizes)[codes] for name in _RESPONSE_COLUMNS[1:]
    )
    positions = slots // width
    doc_numbers = high.astype(np.int64) << 32 | low
    return Repeats(
        positions,
        slots - positions * width,
        doc_numbers,
        word_offsets,
        counts,
        forks > 0,
    )


def _common_word_per_group(
    words: np.ndarray, is_start: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the word shared by all members of each group, or 0 if they differ."""
    common = words[starts]
    common[
        np.searchsorted(starts, np.flatnonzero(mark_group_starts(words) & ~is_start))
        - 1
    ] = 0
    return common


def _build_requests(
    sheet: Sheet, positions: np.ndarray, keys: np.ndarray, only_forks: bool
) -> list[np.ndarray]:
    order, is_start = sort_and_group(keys.ravel())
    starts = np.flatnonzero(is_start)
    indexes = order // keys.shape[1]
    first_indexes = indexes[starts]
    counts = np.diff(starts, append=len(order))
    prev_words = _common_word_per_group(
        sheet.words[positions - 1][indexes], is_start, starts
    )
    text_ids = _downcast(sheet.owners[positions])[first_indexes]
    if only_forks:
        word_offsets = np.zeros(len(first_indexes), np.uint8)
        counts = (counts > 1) + np.uint8(1)
    else:
        word_offsets = _downcast(sheet.places(positions))[first_indexes]
    return [keys.ravel()[order[starts]], text_ids, word_offsets, counts, prev_words]


def _build_responses(requests: pa.Table, only_forks: bool) -> pa.Table:
    (requests,) = requests.sort_by("sheet").combine_chunks().to_batches()
    data, offsets = to_utf8_buffer(requests["keys"])
    keys = np.frombuffer(data, np.uint64)
    bounds = offsets // 8
    text_ids, word_offsets, counts, prev_words = (
        _unpack(requests[name], np.diff(bounds)) for name in _REQUEST_COLUMNS[1:]
    )
    # Keys in a range share their high bits, so rehash before the sort overwrites the low bits.
    order, is_start = sort_and_group(hash_columns([keys]))
    repeated = np.flatnonzero(~(is_start & np.roll(is_start, -1)) | (counts > 1)[order])
    order = order[repeated]
    is_start = is_start[repeated]
    starts = np.flatnonzero(is_start)
    group_ids = is_start.cumsum(dtype=np.int32)
    total_counts = np.diff(
        lengths_to_offsets(counts[order])[np.append(starts, len(order))]
    )
    forks = _common_word_per_group(prev_words[order], is_start, starts) == 0
    codes = np.zeros(len(keys), np.int32)
    codes[order] = group_ids * forks[group_ids - 1] if only_forks else group_ids
    has_result = codes > 0
    first_indexes = order[starts]
    hits = np.flatnonzero(has_result)
    request_rows = np.repeat(_downcast(np.arange(requests.num_rows)), np.diff(bounds))
    doc_numbers = (
        requests["sheet"].to_numpy()[request_rows[first_indexes]]
        + text_ids[first_indexes]
    )
    results = (
        doc_numbers >> 32,
        doc_numbers & 2**32 - 1,
        word_offsets[first_indexes],
        total_counts,
        forks,
    )
    codes, hit_bounds = codes[hits] - np.int64(1), np.searchsorted(hits, bounds)
    packed = [
        _pack(has_result, bounds),
        *(_pack(_downcast(column)[codes], hit_bounds) for column in results),
    ]
    return pa.table(
        [requests["sheet"], requests["range"], *packed],
        ["sheet", "range", *_RESPONSE_COLUMNS],
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast counts or offsets to the smallest dtype that fits. uint64 keys are unchanged."""
    if values.dtype == np.uint64:
        return values
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary column, with one row per pair of consecutive ``bounds``."""
    downcast = _downcast(values)
    return to_binary_array(downcast.data, bounds * downcast.itemsize).cast(pa.binary())


def _unpack(packed: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Unpack a binary column into a flat array, given the number of values in each row."""
    (data, offsets), non_empty = to_utf8_buffer(packed), np.flatnonzero(sizes)
    widths = np.diff(offsets)[non_empty] // sizes[non_empty]
    run_starts = np.flatnonzero(mark_group_starts(widths))
    spans = zip(
        widths[run_starts],
        pairwise([*offsets[non_empty[run_starts]], len(data)]),
        strict=True,
    )
    parts = (
        np.frombuffer(data[start:end], f"u{width}") for width, (start, end) in spans
    )
    return np.concatenate([np.zeros(0, np.uint8), *parts])
