"""Near-duplicate detection with SimHash, using a meet-in-the-middle neighbour search.

Two fingerprints within Hamming distance ``2h`` share a variant that is at most ``h`` bit flips
from each. Every distinct fingerprint therefore emits its whole Hamming ball of half the radius,
and the rows are shuffled by variant. An odd radius ``2h + 1`` needs one more flip on one side.
One of the two fingerprints has at least ``h + 1`` of the differing bits set, so it is enough for
each to also emit the variants with ``h + 1`` of its set bits cleared.

A variant cannot become a hot key: only the few distinct fingerprints near it emit it, regardless
of how many documents share them.

Each fingerprint explodes into hundreds of variant rows, so fingerprints that provably have no
neighbour are pruned first.
"""

from __future__ import annotations

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    least,
)

from triplake.llm import corpus
from triplake.llm.components import component_roots
from triplake.llm.words import map_texts
from triplake.operators.joins import skewed_join
from triplake.session import get_shuffle_partitions
from triplake.storage.scratch import ScratchDirectory, materialize

_BITS = 64
# Matches the seed of Spark's built-in xxhash64.
_SEED = 42
# Target number of variants in each task's hash table (about 50 MB).
_VARIANTS_PER_TASK = 500_000


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns one row per document, even if the input has duplicate rows, with ``fingerprint``,
    ``component_id`` (the smallest id in the component), ``component_size`` and ``kept`` (true only
    for the document with that id). Null ids sort last. Texts with no words get fingerprint 0 and
    are linked like any other.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    with ScratchDirectory(docs.sparkSession) as scratch:
        distinct_fingerprints = scratch.keep(
            fingerprints.groupBy("fingerprint").agg(
                F.min(corpus.document_sort_key()).alias("first"),
                count("*").alias("size"),
            )
        )
        roots = component_roots(
            find_near_duplicate_edges(distinct_fingerprints, max_distance)
        ).toDF("fingerprint", "root")
        with_roots = scratch.keep(
            distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        aggs = F.min("first").alias("first"), F.sum("size").alias("size")
        members = with_roots.select("fingerprint", "root")
        components = with_roots.groupBy("root").agg(*aggs)
        component_lookup = materialize(
            skewed_join(members, components, "root", "inner")
        )
    return skewed_join(fingerprints, component_lookup, "fingerprint", "inner").select(
        *corpus.DOCUMENT_KEY_COLUMNS,
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        col("size").alias("component_size"),
        (col("first") == corpus.document_sort_key()).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest id in each near-duplicate group."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return corpus.keep_documents(docs, components.filter("kept"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's 64-bit SimHash ``fingerprint``.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace and A-Z is lowercased. Repeated shingles count every time, and a text shorter
    than a shingle is treated as a single shingle.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = [_fingerprint(text, shingle_words) for text in texts]
        return [batch["doc_id"], batch["text_hash"], fingerprints]

    schema = "doc_id long, text_hash long, fingerprint long"
    return map_texts(corpus.select_texts(docs), fingerprint_batch, schema).distinct()


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Return a subset of the near-duplicate pairs that yields the same connected components.

    A fingerprint within half the radius of a variant is a neighbour of every other fingerprint
    that emits it. All fingerprints sharing a variant are therefore linked to the smallest such
    fingerprint, the ``hub``, instead of pairwise.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError(
            "max_distance must be 0 to 5; larger balls have too many variants"
        )
    half_radius, is_odd = divmod(max_distance, 2)
    ball_masks = [
        mask for num_flips in range(half_radius + 1) for mask in _bit_masks(num_flips)
    ]
    variants_each = 2 * len(ball_masks) + is_odd * comb(_BITS // 2, half_radius + 1)
    candidates = materialize(
        _drop_isolated(distinct_fingerprints, max_distance, variants_each)
    )
    num_partitions = _num_partitions(
        distinct_fingerprints.sparkSession, candidates.count() * len(ball_masks)
    )
    # Each fingerprint explodes into hundreds of rows, too many for the small scan's few partitions.
    repartitioned = candidates.repartition(num_partitions, "fingerprint")
    ball_variants = all_variants = _explode_variants(repartitioned, ball_masks)
    if is_odd:
        outer_variants = _explode_variants(repartitioned, _bit_masks(half_radius + 1))
        all_variants = ball_variants.union(
            outer_variants.filter("fingerprint & flips = flips")
        )

    # Rows store the flip mask, which compresses well, and are partitioned by the derived variant.
    variant = col("fingerprint").bitwiseXOR(col("flips"))
    hubs = ball_variants.groupBy(variant.alias("variant")).agg(
        F.min("fingerprint").alias("hub")
    )
    collisions = all_variants.repartition(num_partitions, variant).join(
        hubs.repartition(num_partitions, "variant").hint("shuffle_hash"),
        (variant == col("variant")) & (col("fingerprint") != col("hub")),
    )
    pairs = collisions.select(
        greatest("fingerprint", "hub").alias("left"),
        least("fingerprint", "hub").alias("right"),
    )
    hamming_distance = bit_count(col("left").bitwiseXOR(col("right")))
    return pairs.distinct().filter(hamming_distance <= max_distance)


def _drop_isolated(
    distinct_fingerprints: DataFrame, max_distance: int, variants_each: int
) -> DataFrame:
    """Keep every fingerprint that has a neighbour, plus a few false positives.

    When split into blocks, two neighbours differ in at most ``max_distance`` blocks. A fingerprint
    that stays unique for every choice of ``max_distance`` masked blocks therefore has no neighbour.
    """
    num_fingerprints = distinct_fingerprints.count()
    masks = _block_masks(num_fingerprints, max_distance, variants_each)
    num_partitions = _num_partitions(
        distinct_fingerprints.sparkSession, num_fingerprints * len(masks)
    )
    repartitioned = distinct_fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    bucket_key = col("fingerprint").bitwiseAND(bitwise_not("flips"))
    bucket_size = count("*").over(Window.partitionBy(bucket_key))
    with_counts = (
        _explode_variants(repartitioned, masks)
        .repartition(num_partitions, bucket_key)
        .withColumn("alike", bucket_size)
    )
    return with_counts.filter("alike > 1").select("fingerprint").distinct()


def _block_masks(
    num_fingerprints: int, max_distance: int, variants_each: int
) -> list[int]:
    """Return a bit mask for each combination of ``max_distance`` blocks.

    The block size is chosen to minimise shuffled rows: more blocks mean more combinations, but
    fewer chance collisions among ``num_fingerprints`` fingerprints.
    """

    def estimate_rows_per_fingerprint(num_blocks: int) -> float:
        num_masks = comb(num_blocks, max_distance)
        unmasked_bits = _BITS * (1 - max_distance / num_blocks)
        return num_masks + variants_each * min(
            1, num_masks * num_fingerprints / 2**unmasked_bits
        )

    num_blocks = min(
        range(max_distance + 1, _BITS + 1), key=estimate_rows_per_fingerprint
    )
    single_block_masks = [
        sum(_bit_masks(1)[offset::num_blocks]) for offset in range(num_blocks)
    ]
    return [sum(subset) for subset in combinations(single_block_masks, max_distance)]


def _num_partitions(spark: SparkSession, num_rows: int) -> int:
    return max(get_shuffle_partitions(spark), num_rows // _VARIANTS_PER_TASK)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _bit_masks(num_set_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_set_bits`` bits set."""
    bit_values = [1 << bit for bit in range(_BITS - 1)] + [-(1 << (_BITS - 1))]
    return [sum(subset) for subset in combinations(bit_values, num_set_bits)]


def _explode_variants(fingerprints: DataFrame, masks: list[int]) -> DataFrame:
    mask_literals = ", ".join(f"{mask}L" for mask in masks)
    return fingerprints.selectExpr(
        "fingerprint", f"explode(array({mask_literals})) AS flips"
    )
