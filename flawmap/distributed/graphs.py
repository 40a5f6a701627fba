"""Graph algorithms that run in a logarithmic number of iterations and never collect a node's adjacency list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode, struct

from flawmap.distributed.checkpoints import materialize, materialize_and_count
from flawmap.distributed.rows import lookup_join

_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return `(node, component)` for an undirected edge list with two string or integer columns.

    The component id is the smallest node in the component. Self-loops are ignored.
    """
    stars_df = find_component_roots(edges_df, edges_per_task)
    return stars_df.union(
        stars_df.select("component").distinct().select("component", "component")
    )


def find_component_roots(
    edges_df: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root node to its component's root. Like `connected_components`, but omits the roots' own rows.

    Edges are rewired towards smaller nodes until every component is a star (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014). Each task holds about `edges_per_task` edges in memory.
    """
    oriented_df = edges_df.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    stars_df, edge_count = materialize_and_count(oriented_df.where("high != low"))
    # Rewiring never adds edges, so the initial count determines the partition count for every iteration.
    num_partitions = 1 + edge_count // edges_per_task
    stars_df = _contract_and_checkpoint(stars_df, num_partitions)
    while num_partitions > 1 and not _is_star_forest(stars_df):
        stars_df = _contract_and_checkpoint(
            _large_star(stars_df).distinct(), num_partitions
        )
        stars_df = _contract_and_checkpoint(
            _small_star(stars_df).distinct(), num_partitions
        )
    return stars_df.toDF("node", "component")


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return lookup_join(edges_df, min_neighbours_df, ["low"]).selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    with_min_neighbour_df = lookup_join(
        edges_df, _get_min_neighbours(edges_df), ["high"]
    )
    return with_min_neighbour_df.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.where("is_high = 1 AND degree > 1").isEmpty()


def _contract_and_checkpoint(edges_df: DataFrame, num_partitions: int) -> DataFrame:
    """Contract each partition's edges into stars and checkpoint the result. This avoids most global iterations."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if partition_batches := list(batches):
            edge_table = pa.Table.from_batches(partition_batches)
            nodes = pc.unique(
                pa.chunked_array(edge_table["high"].chunks + edge_table["low"].chunks)
            ).sort()
            high, low = (
                pc.index_in(edge_table[endpoint], nodes).to_numpy()
                for endpoint in ("high", "low")
            )
            root = np.arange(len(nodes))
            while (root[high] != root[low]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[high], root[low]),
                    np.minimum(root[high], root[low]),
                )
                while (root != root[root]).any():
                    root = root[root]
            leaves = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.record_batch(
                {"high": nodes.take(leaves), "low": nodes.take(root[leaves])}
            )

    return materialize(
        edges_df.repartition(num_partitions).mapInArrow(
            contract_partition, edges_df.schema.toNullable()
        )
    )


def resolve_chains(links_df: DataFrame) -> DataFrame:
    """Follow `(node, successor)` links, one per node, to the terminal node of each chain.

    Returns `(node, last, hops)`, where `last` and `hops` are null for a path that enters a cycle. Uses pointer
    jumping, so each iteration doubles the distance covered. Terminating paths have consecutive lengths, so once
    an iteration resolves no new path, all remaining paths lead into cycles.
    """
    links_df = links_df.toDF("node", "last")
    non_terminal_df = links_df.select(
        col("node").alias("last"), lit(True).alias("continues")
    )
    first_hops_df = lookup_join(links_df, non_terminal_df, ["last"])
    paths_df = materialize(
        first_hops_df.selectExpr(
            "node", "last", "1L AS hops", "continues IS NULL AS ended"
        )
    )

    prev_unresolved_count = None
    while (unresolved_count := paths_df.where("NOT ended").count()) not in (
        0,
        prev_unresolved_count,
    ):
        jumps_df = paths_df.select(
            col("node").alias("last"), struct("last", "hops", "ended").alias("onward")
        )
        extended_df = lookup_join(
            paths_df.where("NOT ended"), jumps_df, ["last"]
        ).selectExpr(
            "node", "onward.last", "hops + onward.hops AS hops", "onward.ended"
        )
        paths_df = materialize(
            paths_df.where("ended").unionByName(extended_df).hint("rebalance")
        )
        prev_unresolved_count = unresolved_count
    return paths_df.selectExpr(
        "node", "if(ended, last, NULL) AS last", "if(ended, hops, NULL) AS hops"
    )
