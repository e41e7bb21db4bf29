"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.frames import stage
from tallyhouse.llm.common.tasks import Columns, map_partitions, numpy_columns
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.reshape import explode_records


def connected_components(edge_list: DataFrame, block_size: int = 1 << 20) -> DataFrame:
    """Return ``(node, root)`` for every non-root node, where the root is the smallest node in the component.

    ``edge_list`` has two columns of node ids. Each iteration contracts blocks of about ``block_size`` neighbouring
    edges into stars, then hooks the stars together across blocks, which halves long chains. Large components
    therefore stay distributed over many blocks and are never collected in one place.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    while True:
        edges = stage(edges)
        blocks = edges.repartitionByRange("root", "node").coalesce(
            1 + edges.count() // block_size
        )
        edges = stage(
            map_partitions(
                blocks,
                lambda batches: _contract_blocks(batches, block_size),
                "node long, root long",
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _hook_and_jump(edges)


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[Columns]:
    block = []
    for batch in batches:
        block.append(np.stack(numpy_columns(batch, "node", "root")))
        if sum(edges.shape[1] for edges in block) >= block_size:
            yield _contract_to_stars(np.concatenate(block, axis=1))
            block = []
    if block:
        yield _contract_to_stars(np.concatenate(block, axis=1))


def _contract_to_stars(edges: np.ndarray) -> Columns:
    """Link each node directly to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes[roots] != nodes
    return {"node": nodes[is_child], "root": nodes[roots[is_child]]}


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        explode_records(
            {"id": F.col(name), "has_root": name == "node"} for name in edges.columns
        )
    )
    return (
        endpoints.groupBy("id")
        .agg((F.bool_or("has_root") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Hook each node and its other neighbours to its smallest neighbour, then apply one pointer-jumping step."""
    parents = stage(edges.groupBy("node").agg(F.min("root").alias("parent")))
    child = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
        F.col("root")
    )
    hooked_edges = stage(
        salted_join(edges, parents, ["node"]).select(child.alias("node"), "parent")
    )
    with_grandparents = salted_join(
        hooked_edges, parents.toDF("parent", "grandparent"), ["parent"], "left"
    )
    return with_grandparents.select(
        "node", F.coalesce("grandparent", "parent").alias("root")
    ).distinct()
