"""Connected components of the teaching network (teachers - subjects - classes).

Components grow by joins and ``min`` aggregations until no edge changes, so the
work per round is linear in the edges and spread over the cluster.  Each
round's edges are written to the shared checkpoint folder, which cuts the
lineage and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (``src``, ``dst``).

    Returns (node, component) for every node with an edge to another node.
    Rounds link each node's larger neighbours, then its smaller ones, to the
    smallest node around it.  The rounds grow with the logarithm of the longest
    path, and they end when no edge changes.
    """
    ends = edges.where("src is not null and dst is not null and src <> dst")
    pairs = stored(ends.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    before = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if mark == before:
            return pairs.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(
                pairs.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
            )
        before = mark
        both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        around = both.groupBy("src").agg(F.min("dst").alias("least")).select("src", F.least("src", "least").alias("least"))
        large = both.where("dst > src").join(around, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct()
        below = large.groupBy("src").agg(F.min("dst").alias("least"))
        small = large.join(below, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst")).where("src <> dst")
        pairs = stored(small.unionByName(below.select("src", F.col("least").alias("dst"))).distinct())


def propagate_min_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest seed reachable from it.

    ``nodes``: (node, seed) with seed NULL for nodes that carry no label of
    their own; ``edges``: (src, dst), read in both directions.  A component
    without any seed keeps NULL.  Returns (node, label).
    """
    seeds = nodes.groupBy("node").agg(F.min("seed").alias("seed"))
    grouped = seeds.join(connected_components(edges), "node", "left").select(
        "node", "seed", F.coalesce("component", "node").alias("component")
    )
    labels = grouped.groupBy("component").agg(F.min("seed").alias("label"))
    return grouped.join(labels, "component").select("node", "label")


def teaching_network_components(
    professeur: DataFrame,
    matiere: DataFrame,
    classe: DataFrame,
    enseigner: DataFrame,
    concerner: DataFrame,
) -> DataFrame:
    """Every teacher, subject and class with the smallest subject id of its component.

    Edges: teacher-subject pairs and subject-class pairs; a pair naming a
    missing node adds that node.  Components without a subject get NULL.
    """

    def key(kind: str, col: str):
        return F.concat(F.lit(kind + ":"), F.col(col).cast("string"))

    node_rows = (
        professeur.select(F.lit("professeur").alias("noeud_type"), F.col("id_professeur").alias("noeud_id"))
        .unionByName(matiere.select(F.lit("matiere").alias("noeud_type"), F.col("id_matiere").alias("noeud_id")))
        .unionByName(classe.select(F.lit("classe").alias("noeud_type"), F.col("id_classe").alias("noeud_id")))
        .unionByName(enseigner.select(F.lit("professeur").alias("noeud_type"), F.col("id_professeur").alias("noeud_id")))
        .unionByName(enseigner.select(F.lit("matiere").alias("noeud_type"), F.col("id_matiere").alias("noeud_id")))
        .unionByName(concerner.select(F.lit("matiere").alias("noeud_type"), F.col("id_matiere").alias("noeud_id")))
        .unionByName(concerner.select(F.lit("classe").alias("noeud_type"), F.col("id_classe").alias("noeud_id")))
        .where(F.col("noeud_id").isNotNull())
        .distinct()
    )
    nodes = node_rows.select(
        F.concat(F.col("noeud_type"), F.lit(":"), F.col("noeud_id").cast("string")).alias("node"),
        F.when(F.col("noeud_type") == "matiere", F.col("noeud_id")).alias("seed"),
    )
    edges = enseigner.select(key("professeur", "id_professeur").alias("src"), key("matiere", "id_matiere").alias("dst")).unionByName(
        concerner.select(key("matiere", "id_matiere").alias("src"), key("classe", "id_classe").alias("dst"))
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = propagate_min_labels(nodes, edges)
    keyed = node_rows.withColumn(
        "node", F.concat(F.col("noeud_type"), F.lit(":"), F.col("noeud_id").cast("string"))
    )
    return keyed.join(labels, "node").select(
        "noeud_type", F.col("noeud_id").cast("long"), F.col("label").cast("long").alias("composante")
    )
