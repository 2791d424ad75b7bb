"""Connected components by randomised contraction.

Each round merges every node into the member of its neighbourhood with the smallest hash. This shrinks any graph by
a constant factor, so long chains take O(log n) rounds; see Bögeholz, Brand and Todor, "In-database
connected component analysis" (2020). Once few enough edges remain, they are processed in a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ampatlas.functions.expressions import aliased_columns
from ampatlas.operators.joins import skew_safe_left_join, measure
from ampatlas.session import checkpoint

MAX_TASK_LINKS = 250_000


def compute_component_labels(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Label each node of an in-memory graph with the smallest node ID in its component. IDs are zero-based."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_batches = list(batches)
    if not edge_batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in edge_batches]
    ).dictionary_encode()
    root = compute_component_labels(
        *endpoints.indices.to_numpy().reshape(2, -1), len(endpoints.dictionary)
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
    )


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Return the representative (`leader`) and `degree` of each node (`lookup_key`)."""
    hashed_a, hashed_b = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS node)"
        for endpoint in "ab"
    )
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS lookup_key", f"least({hashed_a}, {hashed_b}) AS lower"
    )
    return endpoints.groupBy("lookup_key").agg(
        *aliased_columns(leader="min(lower).node", degree="count(*)")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    for endpoint, other in ("ab", "ba"):
        joined = skew_safe_left_join(
            edges, endpoint, representatives, ["a", "b"], key_rows="degree"
        )
        edges = joined.selectExpr(f"leader AS {endpoint}", other).distinct()
    return edges.filter("a != b")


def connected_components(
    edges: DataFrame, max_task_links: int = MAX_TASK_LINKS
) -> DataFrame:
    """Return each `node` linked by the (`a`, `b`) edges with its `component`, identified by one member node."""
    remaining = measure(edges.select("a", "b").filter("a != b"))
    round_mappings = []
    while remaining.rows > max_task_links:
        representatives = checkpoint(
            _select_representatives(remaining.frame, len(round_mappings))
        )
        round_mappings.append(
            representatives.selectExpr("lookup_key AS node", "leader")
        )
        remaining = measure(_contract_edges(remaining.frame, representatives))

    schema = remaining.frame.toDF("node", "component").schema
    labels = checkpoint(
        remaining.frame.coalesce(1).mapInArrow(_label_components_locally, schema)
    )
    for mapping in reversed(round_mappings):
        labelled = skew_safe_left_join(
            mapping, "leader", labels.withColumnRenamed("node", "lookup_key"), ["node"]
        )
        labels = labelled.selectExpr("node", "ifnull(component, leader) AS component")
    return labels
