"""Nearest-neighbor search over stored vectors by cosine similarity.

Query-item pairs are never cross-joined into rows. Each task multiplies a batch of items by a block
of queries as matrices, which column expressions cannot do, and emits only its top hits per query.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
)

from triplake.operators.joins import lookup_join
from triplake.operators.ranking import top_n_per_group
from triplake.storage.scratch import materialize

# Maximum number of queries to broadcast. Larger sets are split into blocks of about this size.
QUERY_BLOCK_SIZE = 4096
# Items compared with one query block per task, and items per matrix multiplication.
_SHARD_ITEMS = 50_000
_PRODUCT_ITEMS = 2048
# Scores are ranked at this precision so that floating-point noise does not break ties.
_SCORE_DECIMALS = 9

_HIT_DTYPE = np.dtype(
    [("query_id", "i8"), ("item_id", "i8"), ("score", "f8"), ("level", "f8")]
)
_HIT_SCHEMA = "query_id bigint, item_id bigint, score double, level double"


def find_nearest_neighbors(
    items: DataFrame,
    queries: DataFrame,
    limit: int,
    query_block: int = QUERY_BLOCK_SIZE,
) -> DataFrame:
    """Find each query's top ``limit`` items by positive cosine similarity, lowest id first on ties.

    ``items`` has ``item_id`` and ``vector``, and ``queries`` has ``query_id`` and ``vector``.
    If items also have a ``cell``, a query probes only the cells in its ``cells`` array.
    Null and zero vectors match nothing. Returns ``query_id``, ``rank``, ``item_id``, ``score``.
    """
    if "cell" not in items.columns:
        items = items.withColumn("cell", lit(0))
        queries = queries.withColumn("cells", lit([0]))
    items = items.select("item_id", "vector", "cell")
    queries = queries.select("query_id", "vector", "cells")

    block = queries.limit(query_block + 1).toArrow()
    if block.num_rows <= query_block:
        candidates = _search_single_block(items, block, limit)
    else:
        candidates = _search_tiled(items, queries, limit, query_block)
    ranked = top_n_per_group(
        candidates, ["query_id"], [desc("level"), "item_id"], limit
    )
    return ranked.select("query_id", "rank", "item_id", "score")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert non-null vectors of equal length to a matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1)).astype(
        np.float64
    )


def _search_single_block(items: DataFrame, block: pa.Table, limit: int) -> DataFrame:
    """Broadcast a small block of queries and scan the items without shuffling them."""
    broadcast_queries = items.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _find_top_hits(batches, broadcast_queries.value, limit).to_batches()

    return items.mapInArrow(search, _HIT_SCHEMA)


def _search_tiled(
    items: DataFrame, queries: DataFrame, limit: int, query_block: int
) -> DataFrame:
    """Run many queries in bounded tiles, each pairing a query block with an item shard of a cell."""
    probes = queries.withColumn("cell", explode("cells")).withColumn(
        "cells", array("cell")
    )

    def count_splits(df: DataFrame, split_size: int, output_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / split_size).cast("int").alias(output_col)
        )

    blocks = count_splits(probes, query_block, "block")
    shards = count_splits(items, _SHARD_ITEMS, "shard")
    split_counts = materialize(blocks.join(shards, "cell"))

    def group_by_tile(
        df: DataFrame, key: str, split_col: str, replica_col: str
    ) -> GroupedData:
        bucketed = lookup_join(df, split_counts, "cell", "inner").withColumn(
            split_col, pmod(F.hash(key), split_col)
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )
        return replicated.groupBy("cell", "block", "shard")

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _find_top_hits(shard.to_batches(), block, limit)

    return (
        group_by_tile(items, "item_id", "shard", "block")
        .cogroup(group_by_tile(probes, "query_id", "block", "shard"))
        .applyInArrow(search, _HIT_SCHEMA)
    )


def _find_top_hits(
    batches: Iterable[pa.RecordBatch], block: pa.Table, limit: int
) -> pa.Table:
    """Find each query's top items across batches, retaining only the running top hits in memory."""
    block = block.drop_null().combine_chunks()
    query_ids = block["query_id"].to_numpy()
    query_vectors = as_matrix(block["vector"])
    probe_query_indices = pc.list_parent_indices(block["cells"]).to_numpy()
    probe_cells = pc.list_flatten(block["cells"]).to_numpy()

    top_hits = np.empty(0, _HIT_DTYPE)
    for batch in batches:
        for start in range(0, batch.num_rows, _PRODUCT_ITEMS):
            items = batch.slice(start, _PRODUCT_ITEMS).drop_null()
            ids = items["item_id"].to_numpy()
            cells = items["cell"].to_numpy()
            vectors = as_matrix(items["vector"])
            hits = [top_hits]
            for cell in np.intersect1d(cells, probe_cells):
                query_indices = probe_query_indices[probe_cells == cell]
                in_cell = cells == cell
                scores = _cosine_similarities(
                    query_vectors[query_indices], vectors[in_cell]
                )
                hits.append(
                    _select_candidates(
                        scores, query_ids[query_indices], ids[in_cell], limit
                    )
                )
            top_hits = _top_k_per_query(np.concatenate(hits), limit)
    return pa.table(
        {name: np.ascontiguousarray(top_hits[name]) for name in _HIT_DTYPE.names}
    )


def _cosine_similarities(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    norms = np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(items, axis=1))
    return np.divide(
        queries @ items.T, norms, out=np.zeros_like(norms), where=norms > 0
    )


def _select_candidates(
    scores: np.ndarray, query_ids: np.ndarray, item_ids: np.ndarray, limit: int
) -> np.ndarray:
    """Select positive scores that could rank in the top ``limit``, under ``2 * limit`` per query."""
    id_order = np.argsort(item_ids)
    scores = scores[:, id_order]
    item_ids = item_ids[id_order]
    rounded = scores.round(_SCORE_DECIMALS)
    cutoff_index = max(len(item_ids) - limit, 0)
    cutoff = np.partition(rounded, cutoff_index, axis=1)[:, [cutoff_index]]
    # However many items tie at the cutoff, only those with the smallest ids can qualify.
    is_tied = rounded == cutoff
    is_candidate = (rounded > cutoff) | (is_tied & (is_tied.cumsum(axis=1) <= limit))
    rows, columns = np.nonzero(is_candidate & (scores > 0))
    fields = [
        query_ids[rows],
        item_ids[columns],
        scores[rows, columns],
        rounded[rows, columns],
    ]
    return np.rec.fromarrays(fields, dtype=_HIT_DTYPE)


def _top_k_per_query(hits: np.ndarray, limit: int) -> np.ndarray:
    hits = hits[np.lexsort((hits["item_id"], -hits["level"], hits["query_id"]))]
    group_starts = np.searchsorted(hits["query_id"], hits["query_id"])
    return hits[np.arange(len(hits)) - group_starts < limit]
