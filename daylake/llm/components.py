"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daylake.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """`id` and `component`, the smallest id it is linked to by any path, for every id in `edges` (a, b).

    Every round sends each node to its smallest neighbour, follows these
    pointers to their end by doubling, and merges the nodes that meet there.
    Loops and repeated edges do no harm; an empty table gives an empty result.
    """
    links = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                   "links")
    found = None
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        to = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("low"))
                    .select("id", F.least("id", "low").alias("root")), "pointers")
        while True:
            further = to.select(F.col("id").alias("root"), F.col("root").alias("next"))
            jumped = stored(to.join(further, "root").select("id", "root", "next"), "pointers")
            moved = jumped.where("next <> root")
            to = jumped.select("id", F.col("next").alias("root"))
            if moved.isEmpty():
                break
        if found is None:
            found = to.select("id", F.col("root").alias("component"))
        else:
            step = to.select(F.col("id").alias("component"), "root")
            found = stored(found.join(step, "component", "left")
                           .select("id", F.coalesce("root", "component").alias("component")), "components")
        ends = to.select(F.col("id").alias("a"), F.col("root").alias("low"))
        links = stored(
            links.join(ends, "a").select(F.col("low").alias("x"), F.col("b").alias("a")).join(ends, "a")
            .select(F.least("x", "low").alias("a"), F.greatest("x", "low").alias("b")).where("a <> b").distinct(), "links")
    if found is None:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found
