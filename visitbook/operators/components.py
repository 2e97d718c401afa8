"""Connected components of an undirected graph by repeated contraction.

The method follows Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions" (2018).
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitbook.operators.joins import join_lookup, estimate_key_counts
from visitbook.workspace import frees_scratch, materialize

EDGE_BATCH_SIZE = 1_000_000


@frees_scratch
def connected_components(
    links: DataFrame, links_at_once: int = EDGE_BATCH_SIZE
) -> DataFrame:
    """Return each ``node`` and its ``component``, given an edge list of two non-null string or integer columns.

    A component is labelled by one of its nodes. Each task contracts its local edges in batches of
    ``links_at_once``. A node with different labels in different batches creates edges between those labels. This
    gives a smaller graph, which is contracted again until it fits in one task. Labels are chosen by hash, so the
    graph shrinks by a constant factor per level, even for a path graph. High-degree nodes are split across tasks.
    """
    node_type = links.dtypes[0][1]
    schema = f"node {node_type}, label {node_type}"
    levels = []
    links = materialize(links.toDF("node", "other"))
    while links.count() > links_at_once:
        symmetric_edges = links.selectExpr(
            "inline(array(struct(node, other), struct(other AS node, node AS other)))"
        )
        # Sorting keeps a node's edges together and makes labels deterministic across task retries.
        sorted_edges = (
            symmetric_edges.distinct()
            .repartitionByRange("node", "other")
            .sortWithinPartitions("node", "other")
        )
        local_labels = sorted_edges.mapInPandas(
            _make_component_labeler(len(levels), links_at_once), schema
        )
        # A node has at most one row per edge batch, regardless of its degree.
        min_hash_label = F.min_by("label", F.xxhash64("label")).over(
            Window.partitionBy("node")
        )
        levels.append(materialize(local_labels.withColumn("component", min_hash_label)))
        links = (
            levels[-1]
            .where("label != component")
            .selectExpr("label AS node", "component AS other")
        )

    components = (
        links.coalesce(1)
        .mapInPandas(_make_component_labeler(len(levels), links_at_once), schema)
        .toDF("node", "component")
    )
    for level in reversed(levels):
        label_mapping = materialize(components.toDF("component", "merged"))
        nodes = level.select("node", "component").distinct()
        relabelled = join_lookup(
            nodes,
            label_mapping,
            ["component"],
            counts=estimate_key_counts(level, ["component"]),
        )
        components = relabelled.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    return components


def _make_component_labeler(
    level: int, links_at_once: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a ``mapInPandas`` function that labels each node with the lowest-hash node in its local component."""

    def label_components(links: pd.DataFrame) -> pd.DataFrame:
        endpoints, nodes = pd.factorize(links.to_numpy().ravel())
        hash_order = np.argsort(
            pd.util.hash_array(
                pd.util.hash_array(nodes, categorize=False) + np.uint64(level)
            )
        )
        endpoints = np.argsort(hash_order)[endpoints].reshape(-1, 2)
        nodes = nodes[hash_order]
        root = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while (root != root[root]).any():
                root = root[root]
            endpoints = root[endpoints]
        return pd.DataFrame({"node": nodes, "label": nodes[root]})

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_at_once:
                yield label_components(pd.concat(buffer))
                buffer = []
        if buffer:
            yield label_components(pd.concat(buffer))

    return label_partition
