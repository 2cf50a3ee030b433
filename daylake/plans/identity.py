"""Identity groups of app devices linked through shared advertising or loyalty ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.text import is_all_zero_id
from daylake.session import read_table

# Node kinds sort devices first, so a component's smallest node is its smallest device.
_KINDS = [("Device_ID", "0"), ("Advertising_ID", "1"), ("Customer_User_ID", "2")]


def identity_edges(events: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between the id nodes each row carries, both directions.

    Node ids are `kind + NUL + value`, so the three kinds never collide.
    Zeroed advertising ids are no identity and are left out. Each row links
    its nodes in a star around its first present node.
    """
    def node(col, kind):
        ok = F.col(col).isNotNull()
        if col == "Advertising_ID":
            ok = ok & ~is_all_zero_id(F.col(col))
        return F.when(ok, F.concat(F.lit(kind + "\u0000"), F.col(col)))

    nodes = events.select(F.array_compact(F.array(*[node(c, k) for c, k in _KINDS])).alias("n")).distinct()
    hub = F.col("n")[0]
    star = nodes.select(hub.alias("src"), F.explode(F.slice("n", 2, 2)).alias("dst"))
    selfs = nodes.where(F.size("n") >= 1).select(hub.alias("src"), hub.alias("dst"))
    both = star.unionByName(star.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.unionByName(selfs).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of the node's component.

    Every round, each node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (labels are nodes of the same
    component, so the jump never leaves it); the jump makes chains converge
    in about logarithmically many rounds instead of one round per link. The
    minimum combines partially before the shuffle, so a node with a huge
    degree does not collect its links in one task. Rounds stop when no label
    changes; labels are checkpointed each round to keep the plan short.
    """
    edges = edges.checkpoint()
    labels = edges.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        msgs = (edges.join(labels.select(F.col("node").alias("dst"), "label"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("cand")))
        step = (labels.join(msgs, "node", "left")
                .select("node", "label", F.least("label", F.coalesce("cand", "label")).alias("_l")))
        jumped = (step.join(step.select(F.col("node").alias("_l"), F.col("_l").alias("_ll")), "_l", "left")
                  .select("node", "label", F.least("_l", F.coalesce("_ll", "_l")).alias("_new")))
        new = (jumped.select("node", F.col("_new").alias("label"), (F.col("_new") < F.col("label")).alias("_changed"))
               .checkpoint())
        changed = new.where("_changed").limit(1).count()
        labels = new.drop("_changed")
        if not changed:
            return labels


def device_identity_graph(events: DataFrame) -> DataFrame:
    """Per distinct device: the smallest device of its identity group and the group's device count."""
    labels = connected_components(identity_edges(events))
    dev = (labels.where(F.col("node").startswith("0\u0000"))
           .select(F.substring("node", 3, 1 << 30).alias("Device_ID"), F.substring("label", 3, 1 << 30).alias("group_id")))
    sizes = dev.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_devices"))
    return dev.join(sizes, "group_id").select("Device_ID", "group_id", "group_devices")


def run_device_identity_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_identity_graph(read_table(spark, tables_dir, "app_events"))
