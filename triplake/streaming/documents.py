"""Streaming queries over saved responses and release notes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from triplake.operators.joins import lookup_join
from triplake.plans.responses.products import compute_price_statistics
from triplake.plans.responses.registry import get_latest_pull_counts
from triplake.plans.retrieval.embedders import WORD_COUNTS, Embedder
from triplake.plans.retrieval.store import get_latest_notes
from triplake.storage.layouts import HashPartitioning
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import Table
from triplake.streaming.batch_log import BatchLog
from triplake.streaming.running import RunningStream, start_upsert_stream, start

_LATEST_FETCHES_SQL = """
SELECT * EXCEPT (batch_id) FROM {entries}
WHERE note_id IN (SELECT max_by(note_id, (fetched_at, note_id)) FROM {entries} GROUP BY url)
"""


def stream_brand_prices(
    pages: DataFrame, table_name: str, every: str | None = None
) -> RunningStream:
    """Maintain product counts and price statistics per brand in ``table_name``."""
    table = Table(pages.sparkSession, table_name, HashPartitioning("brand"))
    return start_upsert_stream(compute_price_statistics(pages), table, ["brand"], every)


def stream_latest_pull_counts(
    responses: DataFrame, table_name: str, every: str | None = None
) -> RunningStream:
    """Maintain one row per image, with its latest known pull count, in ``table_name``."""
    table = Table(responses.sparkSession, table_name, HashPartitioning("image_name"))
    return start_upsert_stream(
        get_latest_pull_counts(responses), table, ["image_name"], every
    )


def stream_note_embeddings(
    notes: DataFrame,
    store_name: str,
    embedder: Embedder = WORD_COUNTS,
    every: str | None = None,
) -> RunningStream:
    """Maintain the latest fetch of each URL, with its text and vector, in the embedding store.

    Each batch appends only fetches that are newer than the stored ones. The comparison uses only
    the URL, fetch time and note ID, so stale fetches are never embedded and stored vectors are
    never read.
    """
    fetch_version = struct("fetched_at", "note_id")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(batch_df.sparkSession) as scratch:
            incoming_df = scratch.keep(get_latest_notes(batch_df))
            existing_df = lookup_join(
                log.before(batch_df, batch_id),
                incoming_df.select("url"),
                "url",
                "left_semi",
            )
            latest_df = scratch.keep(
                existing_df.groupBy("url").agg(F.max(fetch_version).alias("_latest"))
            )
            is_newer = isnull("_latest") | (fetch_version > col("_latest"))
            updates_df = lookup_join(incoming_df, latest_df, "url").filter(is_newer)
            log.add(
                updates_df.select(*batch_df.columns, embedder(col("text"))), batch_id
            )

    log = BatchLog(Table(notes.sparkSession, store_name), _LATEST_FETCHES_SQL)
    log.create(notes.select("*", embedder(col("text"))).schema)
    return start(notes, [log.result, log.entries], write_batch, every=every)
