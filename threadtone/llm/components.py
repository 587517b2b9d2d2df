"""Distributed connected components, without loading the whole graph into a single task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from threadtone.plans.scratch import materialize
from threadtone.plans.skew import lookup_join

EDGES_SCHEMA = "node bigint, parent bigint"
EDGES_PER_BATCH = 1 << 20


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    The input is an edge list of two bigint columns. Roots themselves have no output row. Two steps
    alternate until every component is a star: each task contracts its local edges into stars, and
    pointer jumping redirects each edge to its grandparent. Paths shrink by at least half per
    iteration, and the number of edges never grows.
    """
    endpoint_columns = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    while True:
        # A star's centre may have most of the edges, so partition by child node to avoid skew.
        partitioned_df = edges_df.repartition("node").sortWithinPartitions("node")
        stars_df = materialize(
            partitioned_df.mapInArrow(_contract_edges, EDGES_SCHEMA), "stars"
        )
        if _has_converged(stars_df):
            return stars_df.withColumnRenamed("parent", "root")
        grandparents_df = (
            stars_df.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        edges_df = lookup_join(stars_df, grandparents_df, "parent", "left").select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every child node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("has_parent").alias("child"), count("*").alias("n")
    )
    return degrees_df.where((col("child") == 1) & (col("n") > 1)).count() == 0


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["parent"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= EDGES_PER_BATCH:
            yield _build_star_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(np.hstack(buffer))


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its local component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})
