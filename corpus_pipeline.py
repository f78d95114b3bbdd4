"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory that
contains the ``labels`` and ``benchmark`` tables. All stages but the last filter rows and preserve
the input schema. Null text is treated as empty, null IDs sort last, duplicate rows are removed
during exact deduplication, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.llm import decontamination, jobs, quality, simhash
from triplake.sources.dataset import read_table
from triplake.storage.scratch import ScratchDirectory, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Co-train the quality classifier on the input and filter out low-quality documents."""
    model = quality.co_train(
        quality.page_views(docs), read_table(spark, data_dir, "labels")
    )
    return model.keep_good(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the longest document per group."""
    return jobs.digest_index(spark).deduplicate(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the lowest ID in each connected component."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or a whole shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return jobs.sequence_layout(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing the output of each stage."""
    docs = read_table(spark, data_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))
