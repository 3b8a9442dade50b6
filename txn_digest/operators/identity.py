"""Client identity groups: client codes linked by a shared address.

Nodes are ``(account, ucc)``; a node and an address key are linked when a
master row holds both. Groups are the connected components, found by
min-label propagation over the node-address graph: each round takes the
smallest label per address, then per node, and then lets every node jump to
its label's own label (labels are node ids), which halves long chains, so
the number of rounds grows with the logarithm of the longest chain of links.
The propagation steps are aggregations (map-side combined, so a popular
address does not pile up in one task) and each round is checkpointed to the
shared folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_key
from ..session import shared_dir


def client_identity_groups(clients: DataFrame) -> DataFrame:
    """One row per node with ``group_id`` (smallest ``account|ucc`` of its
    component, binary order) and ``group_size``."""
    shared_dir(clients.sparkSession)
    rows = clients.where(F.col("ucc").isNotNull())
    node_id = F.concat(F.col("account"), F.lit("|"), F.col("ucc"))
    nodes = rows.select("account", "ucc", node_id.alias("node")).distinct()
    edges = (rows.select(node_id.alias("node"), email_key("email").alias("addr"))
             .where(F.col("addr").isNotNull()).distinct().checkpoint(eager=True))
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint(eager=True)
    while True:
        by_addr = (edges.join(labels, "node").groupBy("addr")
                   .agg(F.min("label").alias("addr_label")))
        offered = (edges.join(by_addr, "addr").groupBy("node")
                   .agg(F.min("addr_label").alias("offer")))
        stepped = (labels.join(offered, "node", "left")
                   .select("node", F.least("label", F.coalesce("offer", "label")).alias("label"),
                           F.col("label").alias("before")))
        hop = stepped.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        nxt = (stepped.join(hop, "label", "left")
               .select("node", F.least("label", F.coalesce("hop", "label")).alias("label"),
                       "before")
               .checkpoint(eager=True))
        changed = nxt.where(F.col("label") < F.col("before")).limit(1).count()
        labels = nxt.drop("before")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (nodes.join(labels, "node").join(sizes, "label")
            .select("account", "ucc", F.col("label").alias("group_id"), "group_size"))
