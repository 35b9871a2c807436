"""Connected components of a graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every vertex starts with its
own id as label; each round it takes the smallest label among itself and
its neighbours, then the previous round's label of that label (labels are
vertex ids of the same component, so this only shortcuts).  Jumping lets a long chain settle
in a logarithmic number of rounds instead of one round per link.  Each
round is a few joins and aggregations keyed by vertex, so work spreads
over vertices whatever the size of a component; labels are checkpointed
every round, which cuts the lineage and lets a lost executor recompute
from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (either direction is enough).  Returns ``id`` and ``component``.
    """
    # The link list is used every round: store it once instead of rebuilding
    # the edges each time.
    links = (edges.select("src", "dst")
             .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
             .where(F.col("src") != F.col("dst")).distinct().checkpoint())
    labels = vertices.select("id", F.col("id").alias("component")).distinct().checkpoint()
    while True:  # labels only fall, so this ends
        offered = (links.join(labels, links.src == labels.id)
                   .select(F.col("dst").alias("id"), F.col("component")))
        spread = (labels.unionByName(offered).groupBy("id")
                  .agg(F.min("component").alias("component")))
        hop = labels.select(F.col("id").alias("_via"), F.col("component").alias("_hop"))
        updated = (spread.join(hop, spread.component == hop._via, "left")
                   .select("id", F.least("component", F.coalesce("_hop", "component")).alias("component"))
                   .checkpoint())
        changed = (updated.alias("u").join(labels.alias("o"), "id")
                   .where(F.col("u.component") < F.col("o.component")).limit(1).count())
        labels = updated
        if changed == 0:
            return labels
