"""Connected components and PageRank on a DataFrame of edges ``(source, target)`` between named nodes."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, expr, lit, xxhash64

from lullwatch.operators.sizing import join_dimension
from lullwatch.session import checkpointed

_TOLERANCE = 1e-12


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``(node, component)`` for every node on an edge, labelling each component with one of its nodes.

    Each iteration finds the local components of every partition and then contracts the graph, until all partitions
    agree on every node's root. Roots are chosen by a hash that is reseeded each iteration, so even a long path shrinks
    by a constant factor. ``edges`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    edges = edges.select("source", "target")
    node_type = edges.schema["source"].dataType.simpleString()
    components = None
    for iteration in count():
        hashed = edges.withColumns(
            {
                f"{side}_draw": xxhash64(lit(iteration), side)
                for side in ("source", "target")
            }
        )
        assignments = checkpointed(
            hashed.repartition(edges.count() // edges_per_task + 1)
            .mapInPandas(
                _find_local_roots, f"node {node_type}, leader {node_type}, draw long"
            )
            .groupBy("node")
            .agg(
                expr("min(struct(draw, leader)).leader AS leader"),
                expr("min(leader) <> max(leader) AS disputed"),
            )
        )
        roots = assignments.select("node", "leader")
        if components is None:
            components = roots.toDF("node", "component")
        else:
            components = checkpointed(_map_to_roots(components, "component", roots))
        if not assignments.where("disputed").count():
            return components.select("node", "component")
        contracted = _map_to_roots(
            _map_to_roots(edges, "source", roots), "target", roots
        ).where("source <> target")
        edges = checkpointed(
            contracted.selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            ).distinct()
        )


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF(column, "leader"), column, "left")
    return joined.withColumn(column, coalesce("leader", column)).drop("leader")


def _find_local_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node in a partition to its root: the node with the lowest hash in its local component."""
    if partition_batches := list(batches):
        edges = pd.concat(partition_batches)
        nodes, sources, targets = _index_nodes(edges)
        hashes = np.empty(len(nodes), dtype=np.int64)
        hashes[sources], hashes[targets] = edges["source_draw"], edges["target_draw"]
        hash_order = np.argsort(hashes)
        hash_rank = np.argsort(hash_order)
        roots = hash_order[
            min_component_labels(len(nodes), hash_rank[sources], hash_rank[targets])[
                hash_rank
            ]
        ]
        yield pd.DataFrame(
            {"node": nodes, "leader": nodes[roots], "draw": hashes[roots]}
        )


def min_component_labels(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each of ``num_nodes`` nodes with the lowest node index in its connected component.

    Vectorized union-find: link each tree to its lowest adjacent tree and compress paths until no edge spans two trees.
    """
    parent = np.arange(num_nodes)
    while not np.array_equal(left := parent[sources], right := parent[targets]):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return parent


def _index_nodes(edges: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, nodes = pd.factorize(np.concatenate([edges["source"], edges["target"]]))
    return nodes, indices[: len(edges)], indices[len(edges) :]


def page_rank(
    edges: DataFrame, damping: float = 0.85, edges_per_block: int = 500_000
) -> DataFrame:
    """Return PageRank ``(node, score)`` rows for edges with a ``weight``. Scores sum to 1.

    A dangling node distributes its score over all nodes, which only rescales the solution of
    ``mass = 1 + damping * inflow``. That equation is solved by block iteration. Nodes are partitioned into blocks of
    about ``edges_per_block`` edges, with each component in as few blocks as possible. In every iteration, a block
    propagates its residual mass until it is absorbed or sent to other blocks. Iteration stops once the total residual
    is within tolerance.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    outgoing = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total"), F.count("*").alias("n")
    )
    nodes = checkpointed(connected_components(edges).join(outgoing, "node", "left"))
    num_nodes, num_edges = nodes.selectExpr("count(*)", "coalesce(sum(n), 0)").first()
    num_blocks = (
        num_edges // edges_per_block
        + edges.sparkSession.sparkContext.defaultParallelism
    )
    split_counts = nodes.groupBy("component").agg(
        ceil(F.sum("n") / edges_per_block).alias("pieces")
    )
    block = expr(
        f"pmod(hash(component) + pmod(xxhash64(node), pieces), {num_blocks}) AS block"
    )
    nodes = checkpointed(
        join_dimension(nodes, split_counts, ["component"], salt_by="node").select(
            "node", block, "total"
        )
    )
    flows = checkpointed(
        edges.join(nodes.toDF("source", "block", "total"), "source")
        .join(nodes.selectExpr("node AS target", "block AS target_block"), "target")
        .selectExpr(
            "block",
            "source",
            "target",
            "target_block",
            f"{damping}D * weight / total AS share",
        )
    )

    state = nodes.selectExpr("block", "node", "0D AS mass", "1D AS arriving")
    residual = num_nodes
    while residual > _TOLERANCE * num_nodes:
        by_block = state.groupBy("block").cogroup(flows.groupBy("block"))
        state = checkpointed(by_block.applyInPandas(_solve_block_ranks, state.schema))
        residual = state.agg(F.sum("arriving")).first()[0]
    return state.where("mass > 0").select(
        "node", (col("mass") / state.agg(F.sum("mass")).scalar()).alias("score")
    )


def _solve_block_ranks(state: pd.DataFrame, flows: pd.DataFrame) -> pd.DataFrame:
    """Return the updated mass of a block's local nodes and the residual mass sent to nodes in other blocks."""
    target_nodes = pd.DataFrame(
        {
            "block": flows["target_block"],
            "node": flows["target"],
            "mass": 0.0,
            "arriving": 0.0,
        }
    )
    nodes = (
        pd.concat([state, target_nodes])
        .groupby(["node", "block"])
        .sum()
        .reset_index("block")
    )
    sources, targets = (
        nodes.index.get_indexer(flows[side]) for side in ("source", "target")
    )
    is_local = nodes["block"].to_numpy() == state["block"].iloc[0]
    edge_weights = flows["share"].to_numpy()
    residual = nodes["arriving"].to_numpy()
    received = np.zeros(len(nodes))
    while residual.max() > _TOLERANCE / 1_000:
        received += residual
        residual = np.bincount(
            targets, weights=residual[sources] * edge_weights, minlength=len(nodes)
        )
    return nodes.assign(
        mass=nodes["mass"] + received * is_local, arriving=received * ~is_local
    ).reset_index()
