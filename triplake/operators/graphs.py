"""Iterative algorithms on a directed graph of ``source``, ``target`` and ``weight`` rows.

Each node pair has at most one edge. An iteration is a join followed by an aggregation. State is
checkpointed to shared scratch storage, which is cleaned up at the end, and convergence metrics
are collected during the checkpoint write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from triplake.operators.joins import lookup_join
from triplake.session import create_isolated_session
from triplake.storage.scratch import ScratchDirectory, materialize

_EDGES_PER_TASK = 1_000_000
_MIN_TASKS = 4
_STEPS_PER_CHECKPOINT = 8
_MAX_CHECKPOINTS = 100


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-12
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, normalized to sum to 1.

    Both endpoints of every edge must be in ``nodes``. Dangling nodes (no outgoing edges) always
    teleport. Iteration stops when the L1 change in scores over one step is below ``tolerance``.

    Teleportation is uniform, so it only scales the scores. Each step can therefore add a constant
    1 per node and avoid a global aggregation; scores are renormalized at each checkpoint.
    """
    spark = nodes.sparkSession
    with ScratchDirectory(spark) as scratch:
        transitions = scratch.keep(_build_transitions(nodes, edges))
        edge_count, node_count, dangling_count = transitions.selectExpr(
            "count(*)", "count(dead_end)", "count_if(dead_end)"
        ).first()
        if not node_count:
            return nodes.select("node", lit(0.0).alias("score"))
        session = create_isolated_session(spark, _get_plan_reuse_settings(edge_count))
        transitions = session.read.schema(transitions.schema).parquet(
            scratch.path, recursiveFileLookup=True
        )
        scores = transitions.filter(isnotnull("dead_end")).select(
            "node", lit(1 / node_count).alias("score")
        )
        dangling_mass = dangling_count / node_count

        for _ in range(_MAX_CHECKPOINTS):
            teleport = (1 - damping + damping * dangling_mass) / node_count
            checkpoint, metrics = _checkpoint_with_metrics(
                scratch,
                _iterate_pagerank(
                    scores.withColumn("score", col("score") / teleport),
                    transitions,
                    damping,
                ),
                moved=F.sum(F.abs(col("score") - col("before"))),
                total=F.sum("score"),
                stranded=F.sum(when(col("dead_end"), col("score")).otherwise(0.0)),
            )
            scores = checkpoint.select(
                "node", (col("score") / metrics["total"]).alias("score")
            )
            dangling_mass = metrics["stranded"] / metrics["total"]
            if metrics["moved"] < tolerance * metrics["total"]:
                result_path = ScratchDirectory(spark).path
                scores.write.parquet(result_path)
                return spark.read.schema(scores.schema).parquet(result_path)
    raise RuntimeError(f"PageRank did not converge with a damping of {damping}")


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths by total ``weight``, breaking ties by fewest ``legs``.

    Returns one row per ordered pair of connected nodes. Weights must be positive integers. Each
    iteration adds one edge to only the paths improved by the previous one, until none improves.
    """
    with ScratchDirectory(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        # Pack weight and leg count into one integer so that min() breaks ties by fewest legs.
        # A shortest path leaves each node at most once, so legs cannot overflow into the weight.
        base = edges.select("source").distinct().count() + 1
        costs = edges.select(
            "source", "target", (col("weight") * base + 1).alias("cost")
        )
        next_edges = costs.toDF("target", "next", "step")

        paths = costs.filter(col("source") != col("target")).withColumn(
            "improved", lit(True)
        )
        has_improved = True
        while has_improved:
            paths, metrics = _checkpoint_with_metrics(
                scratch, _extend_paths(paths, next_edges), improved=count_if("improved")
            )
            has_improved = metrics.get("improved", 0) > 0
        weight = call_function("div", "cost", lit(base)).alias("weight")
        legs = (col("cost") % base).cast("int").alias("legs")
        return materialize(paths.select("source", "target", weight, legs))


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) of each edge from ``node`` to ``target``.

    Every node also gets a zero-probability self-loop, so nodes without incoming edges survive
    the joins. The ``dead_end`` flag marks dangling nodes and is non-null only on these loops.
    """
    self_loops = nodes.select("node", col("node").alias("target"))
    all_edges = edges.withColumnRenamed("source", "node").unionByName(
        self_loops, allowMissingColumns=True
    )
    # A node has at most one edge to each other node, so the node count bounds the window size.
    out_weight = F.sum("weight").over(Window.partitionBy("node"))
    return all_edges.select(
        "node",
        "target",
        coalesce(col("weight") / out_weight, lit(0.0)).alias("share"),
        when(isnull("weight"), out_weight.isNull()).alias("dead_end"),
    )


def _get_plan_reuse_settings(edge_count: int) -> dict[str, str]:
    """Return settings to reuse one plan and its generated code, as all steps have one known size."""
    return {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.shuffle.partitions": str(
            max(_MIN_TASKS, edge_count // _EDGES_PER_TASK)
        ),
    }


def _iterate_pagerank(
    scores: DataFrame, transitions: DataFrame, damping: float
) -> DataFrame:
    """Run one checkpoint interval of steps; ``before`` holds the score prior to the last step."""
    target_node = col("target").alias("node")
    new_score = (1 + damping * F.sum(col("share") * col("score"))).alias("score")
    previous_score = F.max(when(isnotnull("dead_end"), col("score"))).alias("before")

    def run_step(scores: DataFrame, *extra_aggs: Column) -> DataFrame:
        contributions = transitions.join(scores.hint("shuffle_hash"), "node")
        return contributions.groupBy(target_node).agg(new_score, *extra_aggs)

    for _ in range(_STEPS_PER_CHECKPOINT - 1):
        scores = run_step(scores)
    return run_step(scores, previous_score, F.max("dead_end").alias("dead_end"))


def _extend_paths(paths: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Extend newly improved paths by one edge and keep the lowest cost for each node pair."""
    # Partition by source so that partial aggregation reduces its candidates before the shuffle.
    num_partitions = paths.sparkSession.sparkContext.defaultParallelism
    frontier = paths.filter("improved").repartition(num_partitions, "source")
    candidates = (
        lookup_join(frontier, next_edges, "target", "inner")
        .filter(col("source") != col("next"))
        .select(
            "source", col("next").alias("target"), expr("cost + step").alias("cost")
        )
    )
    return (
        paths.select("source", "target", "cost", col("cost").alias("known"))
        .unionByName(candidates, allowMissingColumns=True)
        .groupBy("source", "target")
        .agg(
            F.min("cost").alias("cost"),
            (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
        )
    )


def _checkpoint_with_metrics(
    scratch: ScratchDirectory, df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, float]]:
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return scratch.keep(df.observe(observation, *metric_cols)), observation.get
