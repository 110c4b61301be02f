"""Connected components of an undirected graph, for graphs of any size.

Links are rewired in rounds until every node points straight at the smallest node of its
component: first each node hands its larger neighbours to its smallest one, then its smaller
neighbours. Only the smallest neighbour is gathered per node, with partial aggregation, so a
node with a very large number of links is no burden on one task, and no component is ever
held in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassabok.session import work_dir

MAX_ROUNDS = 50


def _store(df: DataFrame) -> DataFrame:
    path = work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour of every node a of links (a, b)."""
    return links.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: columns node, component (the smallest node).

    `links` has two BIGINT columns a and b; direction, repeats and self-links don't matter.
    """
    a, b = F.col("a"), F.col("b")
    links = _store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    for _ in range(MAX_ROUNDS):
        both = links.unionByName(links.select(b.alias("a"), a.alias("b")))
        low = _smallest(both).select("a", F.least("a", "low").alias("low"))
        # Larger neighbours move to the smallest node known here.
        links = (
            links.select(b.alias("a"), a.alias("b")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b").distinct()
        )
        # Each node now points down only; its smaller neighbours move to the smallest of them.
        low = _smallest(links)
        links = _store(
            links.join(low, "a").select(b.alias("a"), F.col("low").alias("b")).where("a > b")
            .unionByName(low.select("a", F.col("low").alias("b"))).distinct()
        )
        seen = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == state:
            break
        state = seen
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return links.select(a.alias("node"), b.alias("component")).unionByName(
        links.select(b.alias("node"), b.alias("component")).distinct()
    )
