"""Connected components by repeated graph contraction, without collecting a whole component in one task.

Each task contracts bounded chunks of edges, labeling every node with the smallest node reachable within its chunk.
A node with multiple labels connects those labels, and the resulting edges form the next, smaller graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.arrays import split_batches, lengths_to_offsets, row_lengths
from loanlens.llm.salting import salted_left_join
from loanlens.runtime import checkpoint

_CHUNK_NODES = 2**20


def connected_components(
    edges: DataFrame, chunk_nodes: int = _CHUNK_NODES
) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    Each row of ``edges`` has a ``nodes`` column: a non-empty array of connected node ids (longs).
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _find_local_roots(chunk["nodes"])
            for chunk in split_batches(batches, "nodes", chunk_nodes)
        )

    # Sorting co-locates related edges in a chunk and keeps chunk boundaries deterministic across task retries.
    local_roots = (
        edges.select("nodes")
        .sortWithinPartitions("nodes")
        .mapInArrow(contract_partition, "node long, root long")
    )
    roots_by_node = checkpoint(
        local_roots.groupBy("node").agg(
            F.sort_array(F.collect_set("root")).alias("roots")
        )
    )
    min_roots = roots_by_node.select("node", F.col("roots")[0].alias("root"))
    next_edges = roots_by_node.where(F.size("roots") > 1).select(
        F.col("roots").alias("nodes")
    )
    if not next_edges.count():
        return min_roots
    final_roots = connected_components(
        next_edges.distinct().repartitionByRange("nodes"), chunk_nodes
    ).toDF("root", "final")
    joined = salted_left_join(min_roots, final_roots, ["root"], "node")
    return joined.select("node", F.coalesce("final", "root").alias("root"))


def _find_local_roots(groups: pa.Array) -> pa.RecordBatch:
    """Run union-find with path compression, attaching larger roots to smaller ones until no edge spans two trees."""
    nodes, right = np.unique(groups.flatten().to_numpy(), return_inverse=True)
    sizes = row_lengths(groups)
    left = np.repeat(right[lengths_to_offsets(sizes)[:-1]], sizes)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
