"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostpulse.llm.staging import drop, stage

#: Ids that are sent to every task; more are joined by a shuffle.
FEW_IDS = 1_000_000


def if_few(ids: DataFrame, staged: DataFrame) -> DataFrame:
    """``ids``, to be sent to every task unless the table they come from is long. It has
    a row for two of them."""
    return F.broadcast(ids) if 2 * staged.count() <= FEW_IDS else ids


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one root, which has none itself."""
    ends = edges.select(F.col("node").alias("end"), F.lit(1).alias("roots"), F.lit(False).alias("is_root"))
    ends = ends.unionAll(edges.select("root", F.lit(0), F.lit(True)))
    ends = ends.groupBy("end").agg(F.sum("roots").alias("roots"), F.bool_or("is_root").alias("is_root"))
    return ends.where("roots > 1 or (roots > 0 and is_root)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked with, for every
    node of ``links`` (``one``, ``other``) but the roots.

    Every node hands its larger neighbours, then its smaller ones, over to the
    smallest neighbour it knows (large-star and small-star steps), until each
    component is a star. The number of steps grows with the logarithm of the
    component's size, and no node's neighbours are gathered in one row."""
    edges = links.select(F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")).where("node > root").distinct()
    edges = stage(edges, "links")
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        larger = both.join(if_few(smallest, edges), "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        smallest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(if_few(smallest, edges), "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        last, edges = edges, stage(smaller.unionAll(smallest.withColumnRenamed("low", "root")).distinct(), "links")
        drop(last)
    return edges


def merged_components(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """What ``connected_components`` gives for ``links`` and those that led to
    ``roots`` together. Only whole components are linked anew, so this costs little
    where few of them meet. ``roots`` is removed."""
    if roots is None:
        return connected_components(links)
    for end in ("one", "other"):
        known = roots.select(F.col("node").alias(end), F.col("root").alias("known"))
        links = links.join(if_few(known, roots), end, "left").withColumn(end, F.coalesce("known", end)).drop("known")
    met = connected_components(links)
    moved = roots.join(if_few(met.select(F.col("node").alias("root"), F.col("root").alias("low")), met), "root", "left")
    merged = stage(moved.select("node", F.coalesce("low", "root").alias("root")).unionAll(met), "roots")
    drop(roots, met)
    return merged
