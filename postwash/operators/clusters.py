"""Repost clusters: connected components of posts linked by shared text.

Two posts are linked when they share a title, or a body, of at least a
minimum length.  Links are never materialized as pairs: each post is linked to
the smallest post id that holds the same text, which connects the same posts
with one edge per post and text.  The smallest id is an aggregate, which Spark
combines in every task before the shuffle, however many posts share a text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwash.operators.analytics import latest_deliveries
from postwash.operators.components import connected_components


def text_links(posts: DataFrame, min_length: int = 20) -> DataFrame:
    """Edges (id, first) from each post to the smallest id that shares a text with it.

    Texts are compared by a SHA-256 digest of the field name and value.
    """
    def field(name: str) -> DataFrame:
        value = F.col(name)
        return (posts.where(value.isNotNull() & (F.length(value) >= min_length))
                .select("id", F.unhex(F.sha2(F.concat(F.lit(name + ":"), value), 256)).alias("k")))

    held = field("title").unionByName(field("selftext"))
    first = held.groupBy("k").agg(F.min("id").alias("first"), F.max("id").alias("_last"))
    return (held.join(first.where(F.col("first") != F.col("_last")), "k")
            .where(F.col("id") != F.col("first")).select("id", "first"))


def repost_clusters(posts: DataFrame, min_length: int = 20) -> DataFrame:
    """Posts in clusters of two or more: id, cluster_id (smallest id), size.

    Each post is taken from its latest delivery first.
    """
    components = connected_components(text_links(latest_deliveries(posts, "title", "selftext"), min_length))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (components.join(sizes, "component")
            .select(F.col("node").alias("id"), F.col("component").alias("cluster_id"), "size"))
