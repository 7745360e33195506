"""Connected components of a bipartite membership graph.

Members (students) are linked when they share a group (a class). Each
member starts with its own id as label; every round a group takes the
smallest label of its members and every member the smallest label of its
groups. Both steps are aggregations with map-side combining over the
distinct (member, group) edges, so a school-wide class with a tenth of all
students costs one partial minimum per partition, never one task holding
the class. After that, every member also takes the label of its label
(pointer jumping), which lets labels travel along long chains of classes
in far fewer rounds than one hop each. Labels shrink monotonically and the
loop ends when no member changes; the final label is the smallest member
id of the component. Each round's labels are checkpointed to the shared
checkpoint folder, which keeps the plan short and lets a lost executor
recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schoolstar.session import checkpoint_root


def connected_components(edges: DataFrame, member: str, group: str) -> DataFrame:
    """(member, component_id, component_size) for every member of ``edges``.

    ``edges`` holds (member, group) pairs with non-NULL values; component_id
    is the smallest member id in the component.
    """
    checkpoint_root(edges.sparkSession)
    pairs = edges.select(F.col(member).alias("m"), F.col(group).alias("g")).distinct().checkpoint()
    labels = pairs.select("m").distinct().select("m", F.col("m").alias("label")).checkpoint()
    changed = 1
    while changed:
        group_label = pairs.join(labels, "m").groupBy("g").agg(F.min("label").alias("glabel"))
        proposed = pairs.join(group_label, "g").groupBy("m").agg(F.min("glabel").alias("proposed"))
        hopped = labels.join(proposed, "m", "left").select(
            "m",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("hop"),
        )
        # Pointer jumping: a member's new label is at most its label's label.
        jumps = hopped.select(F.col("m").alias("via"), F.col("hop").alias("via_label"))
        updated = (
            hopped.join(jumps, hopped["hop"] == jumps["via"], "left")
            .select("m", "old", F.least(F.col("hop"), F.coalesce(F.col("via_label"), F.col("hop"))).alias("new"))
            .checkpoint()
        )
        changed = updated.where(F.col("new") != F.col("old")).limit(1).count()
        labels = updated.select("m", F.col("new").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("m").alias(member), F.col("label").alias("component_id"), "component_size"
    )
