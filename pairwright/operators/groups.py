"""Merge questions that are linked by duplicate labels into groups.

Connected components are found by randomised contraction (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020): each node is merged into the neighbour with the lowest random
priority, and the algorithm recurses on the edges between the resulting clusters. Each level removes a
constant fraction of the nodes, so even a long chain needs only O(log n) levels. To avoid skew,
high-degree nodes only go through aggregations or salted joins.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairwright.functions.randomness import random_bits
from pairwright.operators.skew import join_both_sides, salted_join
from pairwright.sources.storage import materialise

# Once the contracted graph has at most this many edges, it is processed in a single task.
MAX_EDGES_PER_TASK = 500_000


def group_questions(pairs: DataFrame) -> DataFrame:
    """Return each ``qid`` with its ``group_id`` (the smallest qid in its component) and ``group_size``."""
    links = pairs.filter(F.col("is_duplicate") == 1)
    members = connected_components(links, "qid1", "qid2").withColumnRenamed(
        "node", "qid"
    )
    groups = members.groupBy("root").agg(
        F.min("qid").alias("group_id"), F.count("*").alias("group_size")
    )
    grouped = salted_join(members, groups, "root", spread_by="qid")
    questions = pairs.select(F.explode(F.array("qid1", "qid2")).alias("qid")).distinct()
    return questions.join(grouped, "qid", "left").select(
        "qid",
        F.coalesce("group_id", "qid").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each linked ``node`` with a ``root`` that uniquely identifies its connected component.

    ``src_col`` and ``dst_col`` name the bigint edge endpoints. The result is materialised.
    """
    return materialise(
        _find_components(_distinct_edges(links, src_col, dst_col), level=0).toDF(
            "node", "root"
        )
    )


def _distinct_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    edges = df.select(
        F.least(src_col, dst_col).alias("qid1"),
        F.greatest(src_col, dst_col).alias("qid2"),
    )
    return materialise(edges.filter(F.col("qid1") != F.col("qid2")).distinct())


def _find_components(links: DataFrame, level: int) -> DataFrame:
    clusters = materialise(_join_lowest_neighbour(links, level))
    keyed_edges = links.withColumn("link", F.hash("qid1", "qid2"))
    cluster_edges = join_both_sides(keyed_edges, clusters, spread_by="link")
    contracted_edges = _distinct_edges(cluster_edges, "q1_root", "q2_root")
    if contracted_edges.count() <= MAX_EDGES_PER_TASK:
        components = contracted_edges.groupBy().applyInArrow(
            _label_components, "qid bigint, root bigint"
        )
    else:
        components = _find_components(contracted_edges, level + 1)
    resolved = salted_join(
        clusters, components.toDF("root", "top"), "root", spread_by="qid", how="left"
    )
    return resolved.select("qid", F.coalesce("top", "root").alias("root"))


def _join_lowest_neighbour(links: DataFrame, level: int) -> DataFrame:
    def get_priority(node_col: str) -> Column:
        return random_bits(level, "contraction", node_col)

    min_endpoint = F.when(
        get_priority("qid1") < get_priority("qid2"), F.col("qid1")
    ).otherwise(F.col("qid2"))
    candidates = links.select(
        F.explode(F.array("qid1", "qid2")).alias("qid"), min_endpoint.alias("root")
    )
    return candidates.groupBy("qid").agg(
        F.min_by("root", get_priority("root")).alias("root")
    )


def _label_components(links: pa.Table) -> pa.Table:
    """Label components in memory by repeatedly hooking each tree to its lowest neighbour and compressing paths."""
    qids, endpoints = np.unique(
        [links["qid1"].to_numpy(), links["qid2"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(qids))
    while (parent[endpoints[0]] != parent[endpoints[1]]).any():
        np.minimum.at(
            parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pa.table({"qid": qids, "root": qids[parent]})
