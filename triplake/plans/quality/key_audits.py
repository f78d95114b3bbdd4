"""Audit hashed row keys for duplicates and for collisions between different rows.

Most keys occur once. Each audit first filters out trips whose key is guaranteed to be unique,
then computes keys and compares columns only for the remaining candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, struct

from triplake.feeds import Feed
from triplake.functions.keys import (
    binary_row_key,
    hex_row_key,
    key_as_hex,
    key_prefilter_hash,
)
from triplake.operators.joins import lookup_join
from triplake.operators.merge import find_duplicate_key_rows
from triplake.storage.scratch import materialize

_KEY = "unique_row_id"


def find_duplicate_keys(trips: DataFrame, feed: Feed) -> DataFrame:
    """Find duplicate seven-field keys, with their source files and number of distinct variants."""
    return (
        _find_duplicate_candidates(
            trips, key_prefilter_hash(feed, feed.priced_identity), hex_row_key(feed)
        )
        .groupBy(_KEY)
        .agg(
            count("*").alias("copies"),
            count_distinct("filename").alias("files"),
            F.min("filename").alias("first_file"),
            F.max("filename").alias("last_file"),
            count_distinct(struct(*feed.columns)).alias("variants"),
        )
        .filter(col("copies") > 1)
    )


def find_key_collisions(trips: DataFrame, feed: Feed) -> DataFrame:
    """Find five-field keys shared by different trips, or by different fare and distance pairs."""
    return (
        _find_duplicate_candidates(
            trips, key_prefilter_hash(feed, feed.identity), binary_row_key(feed)
        )
        .groupBy(_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(struct(*feed.identity)).alias("identities"),
            count_distinct(struct("fare_amount", "trip_distance")).alias(
                "fare_variants"
            ),
        )
        .filter(greatest("identities", "fare_variants") > 1)
        .withColumn(_KEY, key_as_hex(_KEY))
    )


def find_lost_corrections(trips: DataFrame, feed: Feed) -> DataFrame:
    """Find rows that an insert-only merge drops although they differ from every row it keeps."""
    candidates = materialize(
        _find_duplicate_candidates(
            trips, key_prefilter_hash(feed, feed.identity), binary_row_key(feed)
        )
    )
    candidates = candidates.withColumn("content", struct(*feed.columns))
    first_seen = candidates.groupBy(_KEY, "content").agg(
        F.min("filename").alias("first_file")
    )
    first_file_per_key = first_seen.groupBy(_KEY).agg(
        F.min("first_file").alias("kept_file")
    )
    dropped_variants = (
        lookup_join(first_seen, materialize(first_file_per_key), _KEY, "inner")
        .filter(col("first_file") > col("kept_file"))
        .select("content", "kept_file")
    )
    return lookup_join(
        candidates, materialize(dropped_variants), "content", "inner"
    ).select(
        key_as_hex(_KEY).alias(_KEY),
        "kept_file",
        "filename",
        *feed.identity,
        "fare_amount",
        "tip_amount",
        "total_amount",
    )


def _find_duplicate_candidates(
    trips: DataFrame, prefilter_hash: Column, key: Column
) -> DataFrame:
    """Return all trips that share a key, with that key added. May include false positives."""
    candidates = find_duplicate_key_rows(
        trips.withColumn("sieve", prefilter_hash), "sieve"
    )
    return candidates.drop("sieve").withColumn(_KEY, key)
