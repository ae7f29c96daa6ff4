"""Spatial hotspots: connected areas of busy grid cells, and k-means clusters of locations.

Connected components use min-label propagation over the eight-neighbour
graph of hot cells, as DataFrame joins: each round every cell takes the
smallest label among itself and its neighbours, then jumps to the label of
its label (pointer jumping), which shortens long chains quickly. Each round
is checkpointed to the shared checkpoint folder to keep the plan short, and
the loop ends when no label changes. Only one row per hot cell takes part,
never raw complaint rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import ensure_checkpoint_dir

CELL_FEET = 1000
# Cell ids pack (cell_x, cell_y) as cell_x * 1000000 + cell_y.
CELL_ID_FACTOR = 1000000


def cell_counts(fact: DataFrame, cell_feet: int = CELL_FEET) -> DataFrame:
    located = fact.where(F.col("x_coord_cd").isNotNull() & F.col("y_coord_cd").isNotNull())
    return located.groupBy(
        F.floor(F.col("x_coord_cd") / cell_feet).cast("bigint").alias("cell_x"),
        F.floor(F.col("y_coord_cd") / cell_feet).cast("bigint").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("cell_count"))


def default_threshold(fact: DataFrame) -> int:
    """The larger of 2 and ceil(0.0005 * located rows)."""
    n = fact.where(F.col("x_coord_cd").isNotNull() & F.col("y_coord_cd").isNotNull()).count()
    return max(2, math.ceil(0.0005 * n))


def connected_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    ``nodes`` has column ``id``; ``edges`` has ``src``, ``dst`` in both directions.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    labels = nodes.select("id", F.col("id").alias("label")).checkpoint(eager=True)
    while True:
        via = edges.join(labels, edges.dst == labels.id).select(F.col("src").alias("id"), "label")
        best = labels.unionByName(via).groupBy("id").agg(F.min("label").alias("label"))
        hop = best.alias("a").join(best.alias("b"), F.col("a.label") == F.col("b.id")).select(
            F.col("a.id").alias("id"), F.least(F.col("a.label"), F.col("b.label")).alias("label")
        )
        nxt = hop.checkpoint(eager=True)
        changed = nxt.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = nxt
        if changed == 0:
            return labels


def hot_cell_components(fact: DataFrame, threshold: int | None = None, cell_feet: int = CELL_FEET) -> DataFrame:
    """Hot grid cells (count >= threshold) grouped into eight-neighbour connected areas."""
    if threshold is None:
        threshold = default_threshold(fact)
    cid = F.col("cell_x") * CELL_ID_FACTOR + F.col("cell_y")
    hot = cell_counts(fact, cell_feet).where(F.col("cell_count") >= threshold).withColumn("id", cid)
    # Stored once, so that the rounds below do not count the fact rows again.
    ensure_checkpoint_dir(fact.sparkSession)
    hot = hot.checkpoint()
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if dx or dy])
    near = hot.select("id", "cell_x", "cell_y", F.inline(offsets)).select(
        F.col("id").alias("src"), (F.col("cell_x") + F.col("dx")).alias("nx"), (F.col("cell_y") + F.col("dy")).alias("ny")
    )
    edges = near.join(
        hot.select(F.col("cell_x").alias("nx"), F.col("cell_y").alias("ny"), F.col("id").alias("dst")), ["nx", "ny"]
    ).select("src", "dst").checkpoint()
    labels = connected_labels(hot.select("id"), edges)
    cells = hot.join(labels, "id")
    comp = cells.groupBy("label").agg(
        F.count(F.lit(1)).alias("component_cells"), F.sum("cell_count").cast("bigint").alias("component_rows")
    )
    return cells.join(comp, "label").select(
        "cell_x", "cell_y", "cell_count", F.col("label").alias("component_id"), "component_cells", "component_rows"
    )


def spatial_cluster_hotspots(fact: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 30) -> DataFrame:
    """Cluster located complaints into ``k`` hotspots with k-means on grid coordinates.

    Training and assignment run on Spark ML's distributed k-means (k-means||
    initialisation); every located complaint gets its cluster and the
    cluster centre. Rows without coordinates are left out.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = fact.where(F.col("x_coord_cd").isNotNull() & F.col("y_coord_cd").isNotNull())
    features = VectorAssembler(inputCols=["x_coord_cd", "y_coord_cd"], outputCol="features").transform(
        located.select("cmplnt_num", "rpt_dt", "addr_pct_cd", "x_coord_cd", "y_coord_cd")
    )
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="hotspot").fit(features)
    centres = model.clusterCenters()
    centre_x = F.element_at(F.array(*[F.lit(float(c[0])) for c in centres]), F.col("hotspot") + 1)
    centre_y = F.element_at(F.array(*[F.lit(float(c[1])) for c in centres]), F.col("hotspot") + 1)
    out = model.transform(features)
    return out.select(
        "cmplnt_num", "rpt_dt", "addr_pct_cd", "x_coord_cd", "y_coord_cd",
        F.col("hotspot").cast("int").alias("hotspot"),
        centre_x.alias("centre_x"), centre_y.alias("centre_y"),
    )
