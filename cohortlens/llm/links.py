"""Saved intermediates and connected components for jobs that link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.intermediate import shared_folder


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from the shared checkpoint folder.

    The rows survive the loss of an executor, and the lineage before them is cut.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def connected(edges: DataFrame) -> DataFrame:
    """The component of every node of an undirected graph.

    ``edges`` has the columns ``a`` and ``b``, nodes of one sortable type.  Returns
    ``node`` and ``root``, the smallest node of its component; a component's root has
    a row too.  An empty graph gives no rows; loops and repeated edges are allowed,
    and edges with a NULL end are left out.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to the smallest node around it, then every node links its smaller
    neighbours likewise.  Each step is a grouped minimum and a join, so neither a
    component nor a busy node has to fit into one task, and the number of repeats
    grows with the logarithm of the longest chain.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = saved(links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    before = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            break
        before = after
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
    members = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return members.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
