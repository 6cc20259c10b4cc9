"""Connected components of a record-linkage graph, as repeated joins.

Records that share a key (an e-mail, a name at a branch) are linked as a
*star*: every member points to the smallest id of its key group, instead of
one link per pair, so a key shared by a third of the rows adds one link per
row, not a quadratic number. Components are then found by min-label
propagation with pointer jumping: each round takes the smallest label among a
node's neighbours and then the label of that label, which converges in about
log(diameter) rounds. Rounds go on until no label changes, and each is written
to the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.session import stored


def star_links(df: DataFrame, node: str, key: Column | Sequence[Column]) -> DataFrame:
    """Links (src, dst) from each record to the smallest id sharing its key; NULL keys link nothing."""
    keys = [key] if isinstance(key, Column) else list(key)
    d = df.select(F.col(node).alias("node"), *[k.alias(f"_k{i}") for i, k in enumerate(keys)])
    present = F.lit(True)
    for i in range(len(keys)):
        present = present & F.col(f"_k{i}").isNotNull()
    d = d.where(present & F.col("node").isNotNull())
    kcols = [f"_k{i}" for i in range(len(keys))]
    hubs = d.groupBy(*kcols).agg(F.min("node").alias("hub"))
    return d.join(hubs, kcols).where(F.col("node") != F.col("hub")).select(
        F.col("node").alias("src"), F.col("hub").alias("dst")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node id."""
    e = links.select("src", "dst").unionByName(
        links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct()
    e = stored(e)
    labels = stored(e.select(F.col("src").alias("node")).distinct().withColumn("comp", F.col("node")))
    while True:
        from_neighbours = e.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "comp"
        )
        step = labels.unionByName(from_neighbours).groupBy("node").agg(F.min("comp").alias("comp"))
        rep = step.select(F.col("node").alias("comp"), F.col("comp").alias("_rep_comp"))
        jumped = step.join(rep, "comp", "left").select(
            "node", F.least(F.col("comp"), F.coalesce(F.col("_rep_comp"), F.col("comp"))).alias("comp")
        )
        # The round's labels and whether any changed are stored together, so the
        # convergence test reads the stored table instead of recomputing the round.
        marked = jumped.join(labels.withColumnRenamed("comp", "_old"), "node").select(
            "node", "comp", (F.col("comp") != F.col("_old")).alias("_changed")
        )
        marked = stored(marked)
        labels = marked.select("node", "comp")
        if marked.where(F.col("_changed")).isEmpty():
            return labels
