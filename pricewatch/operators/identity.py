"""Spec ids that share an attribute key, grouped into connected components.

Production price rows carry no usable key, so specs whose rows coincide on
every attribute cannot be told apart.  Components are found by min-label
propagation over the bipartite spec--key graph: every round is two grouped
minimums (map-side combined, so a key shared by a third of all rows is still
spread over tasks) and a pointer jump over the labels, and never emits pairs
of specs.  Each round's labels are
checkpointed to the shared checkpoint folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.operators.history import ATTRIBUTE_KEY

KEY_COLUMNS = ["line_id"] + ATTRIBUTE_KEY


def identity_groups(hist: DataFrame) -> DataFrame:
    """org_spec_id, group_id (least spec id of its component), group_size.

    Rounds repeat until no label moves: labels only ever decrease and stay
    spec ids of their component, so the loop ends."""
    rows = hist.filter(F.col("org_spec_id").isNotNull())
    key = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")) for c in KEY_COLUMNS])
    # The key is carried as the full struct so that a hash collision cannot
    # merge two different attribute keys.
    edges = (rows.select("org_spec_id", key.alias("kh"), F.struct(*KEY_COLUMNS).alias("k"))
             .distinct().checkpoint())
    labels = edges.select("org_spec_id").distinct().withColumn("label", F.col("org_spec_id")).checkpoint()
    while True:
        key_min = (edges.join(labels, "org_spec_id")
                   .groupBy("kh", "k").agg(F.min("label").alias("kl")))
        hop = (edges.join(key_min, ["kh", "k"])
               .groupBy("org_spec_id").agg(F.min("kl").alias("label")))
        # Pointer jumping: a spec also takes its label's own label, which is
        # in the same component, so long chains settle in far fewer rounds.
        parent = hop.select(F.col("org_spec_id").alias("label"), F.col("label").alias("up"))
        new = (hop.join(parent, "label")
               .select("org_spec_id", F.least("label", "up").alias("label"))).checkpoint()
        moved = (new.join(labels.withColumnRenamed("label", "old"), "org_spec_id")
                 .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = new
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select("org_spec_id", F.col("label").alias("group_id"),
                                              F.col("group_size").cast("long"))
