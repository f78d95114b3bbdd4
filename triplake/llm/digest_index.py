"""Incremental exact deduplication across batches, using a persistent digest index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit, replace, sha2, struct, unhex

from triplake.llm import corpus
from triplake.operators.joins import skewed_join
from triplake.session import scoped_settings, get_shuffle_partitions
from triplake.storage import files
from triplake.storage.lease import sole_writer
from triplake.storage.scratch import ScratchDirectory
from triplake.storage.tables import (
    Table,
    get_namespace_location,
    get_unique_attempt_conf,
    quote_sql_string,
)

# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE = " \t\n\v\f\r"


def digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text with ASCII whitespace removed."""
    for character in _WHITE_SPACE:
        text = replace(text, lit(character))
    return unhex(sha2(text, 256))


class DigestIndex:
    """A table mapping the digest of each distinct text seen so far to its canonical document.

    The table is bucketed and sorted by digest, so new batches are merge-joined bucket by bucket
    and the index is never shuffled or rewritten. ``buckets`` applies only when the index is
    created, and defaults to the session's shuffle partition count. Later sessions recover the
    index from its namespace directory, even if it is no longer registered in the catalog.
    """

    def __init__(
        self, spark: SparkSession, name: str, buckets: int | None = None
    ) -> None:
        self._table = table = Table(spark, name)
        bucket_count_dir = table.side_folder("buckets")
        if not files.entries(spark, bucket_count_dir):
            files.touch(
                spark, f"{bucket_count_dir}/{buckets or get_shuffle_partitions(spark)}"
            )
        self.buckets = int(files.entries(spark, bucket_count_dir)[0].name)
        table_dir = (
            f"{get_namespace_location(spark, table.namespace)}/{table.short_name}"
        )
        files.create_directory(spark, table_dir)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, keep_hash BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION {quote_sql_string(table_dir)}"
        )

    def entries(self) -> DataFrame:
        """Read the current index: each ``digest`` and its canonical ``keep_id`` and ``keep_hash``."""
        self._table.recover()
        return self._table.read()

    def unseen(self, digests: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, using a sort-merge anti-join."""
        return digests.join(self.entries().hint("merge"), "digest", "left_anti")

    def add(self, docs: DataFrame) -> DataFrame:
        """Insert a batch's new digests and return the deduplication result for each document.

        Texts are duplicates if they are identical ignoring whitespace, so all null and blank texts
        form one group. A document indexed by an earlier batch always takes precedence. Within a
        batch, the longest original text is kept, with ties broken by smallest id (nulls last).
        Adding a batch is idempotent and returns the same result, so failed runs are safe to retry.

        Returns one row per distinct document, with ``digest``, ``keep_id``, ``group_size``
        (the number of documents in the batch with this digest) and ``kept``.
        """
        spark = self._table.spark
        scratch = ScratchDirectory(self._table.spark)
        doc_digests = corpus.select_texts(docs).select(
            *corpus.DOCUMENT_KEY_COLUMNS,
            digest(col("text")).alias("digest"),
            length("text").alias("size"),
        )
        batch = scratch.keep(doc_digests.distinct())
        canonical_doc = F.min(
            struct(-col("size"), corpus.document_sort_key().alias("document"))
        ).document
        groups = scratch.keep(
            batch.groupBy("digest").agg(
                canonical_doc.doc_id.alias("keep_id"),
                canonical_doc.text_hash.alias("keep_hash"),
                count("*").alias("group_size"),
            )
        )
        with sole_writer(self._table), scoped_settings(
            spark, get_unique_attempt_conf()
        ):
            new_entries = self.unseen(groups.drop("group_size")).repartition(
                self.buckets, "digest"
            )
            new_entries.write.insertInto(self._table.name)

        indexed_groups = groups.select("digest", "group_size").join(
            self.entries().hint("merge"), "digest"
        )
        same_id = col("doc_id").eqNullSafe(col("keep_id"))
        is_canonical = same_id & (col("text_hash") == col("keep_hash"))
        return skewed_join(
            batch, scratch.keep(indexed_groups), "digest", "inner"
        ).select(
            *corpus.DOCUMENT_KEY_COLUMNS,
            "digest",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Add a batch to the index and return one row for each of its canonical documents."""
        return corpus.keep_documents(docs, self.add(docs).filter("kept"))
