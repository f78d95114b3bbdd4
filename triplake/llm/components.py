"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from triplake.operators.joins import lookup_join
from triplake.storage.scratch import ScratchDirectory, materialize

# Arrow batches that a task contracts at once: two million edges at the default batch size.
_MAX_BUFFERED_BATCHES = 200


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` and its component's ``root``, given an edge list of two long columns.

    The root is the smallest node id and has no row of its own. Edges point from a node to a
    smaller parent. Each iteration hooks a node's other parents onto its minimum parent, then
    applies pointer jumping to halve long paths, until every component is a star graph.
    """
    with ScratchDirectory(edge_list.sparkSession) as scratch:
        edges = edge_list.toDF("node", "parent")
        while True:
            edges = scratch.keep(
                edges.distinct().mapInArrow(_contract_edges, "node long, parent long")
            )
            unconverged = scratch.keep(_find_unconverged_nodes(edges))
            if unconverged.isEmpty():
                return materialize(edges.toDF("node", "root").distinct())
            hooked_edges = lookup_join(edges, unconverged, "node").selectExpr(
                "if(least < parent, parent, node) AS node",
                "coalesce(least, parent) AS parent",
            )
            with_grandparents = lookup_join(
                hooked_edges, unconverged.toDF("parent", "least"), "parent"
            )
            edges = with_grandparents.select(
                "node", coalesce("least", "parent").alias("parent")
            )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the ``least`` parent of nodes with multiple parents, or a parent and children."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    min_parent = F.min("parent").alias("least")
    max_parent = F.max("parent").alias("most")
    return (
        with_self_loops.groupBy("node")
        .agg(min_parent, max_parent)
        .filter("least < most")
        .drop("most")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract partition-local edges into star graphs to reduce the size of the next shuffle."""
    for chunk in batched(batches, _MAX_BUFFERED_BATCHES):
        endpoints = np.stack(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        non_root_mask = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[non_root_mask], "parent": nodes[roots[non_root_mask]]}
        )
