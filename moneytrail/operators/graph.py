"""Iterative graph operators over edge DataFrames.

Vertices and edges stay DataFrames; each round is a join and an aggregate.
State between rounds is checkpointed to the session's checkpoint folder, so
lineage stays short and a lost executor only replays one round. Only
scalars (a changed-label count, a probability mass) ever reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.session import storage_root


def _cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint folder and cut its lineage."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)


def forward_reach(edges: DataFrame, seeds: DataFrame, hops: int) -> DataFrame:
    """Least number of forward edges from any seed, for vertices within ``hops``.

    ``edges`` has ``src`` and ``dst``; ``seeds`` has ``vertex``. Breadth-first:
    each round joins the newly reached frontier with its out-edges and keeps
    vertices not reached before.
    """
    pairs = edges.select("src", "dst").distinct()
    reached = _cut(seeds.select("vertex").distinct().withColumn("distance", F.lit(0)))
    frontier = reached.select("vertex")
    for d in range(1, hops + 1):
        step = (frontier.join(pairs, frontier["vertex"] == pairs["src"])
                .select(F.col("dst").alias("vertex")).distinct()
                .join(reached, "vertex", "left_anti"))
        step = _cut(step)
        if step.isEmpty():
            break
        reached = _cut(reached.unionByName(step.withColumn("distance", F.lit(d))))
        frontier = step
    return reached.select("vertex", F.col("distance").cast("int"))


def longest_walks(edges: DataFrame) -> DataFrame:
    """Per vertex of an acyclic graph, the vertices of the longest path that ends with it.

    Round ``d`` keeps the edges whose source ends a path of ``d`` vertices.
    These sets only shrink, so a vertex's number is that of the last round
    that reaches it, and later rounds handle only the longest paths' edges.
    """
    left = _cut(edges.select("src", "dst").distinct())
    reached = left.select("src").union(left.select("dst")).toDF("vertex").distinct().withColumn("length", F.lit(1))
    length = 1
    while not left.isEmpty():
        length += 1
        ends = left.select(F.col("dst").alias("vertex")).distinct()
        reached = reached.unionByName(ends.withColumn("length", F.lit(length)))
        left = _cut(left.join(ends, left["src"] == ends["vertex"], "left_semi"))
    return reached.groupBy("vertex").agg(F.max("length").cast("long").alias("length"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's undirected component.

    Alternates two steps until every vertex hangs on its component's smallest
    one: larger neighbours of a vertex move to its smallest neighbour, then a
    vertex and its smaller neighbours do. Rounds grow with the logarithm of
    the component's size, not with its diameter, and edges never multiply.
    """
    pairs = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    pairs = _cut(pairs)
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_least"))
        large = (both.join(least, "src").where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.least("src", "_least").alias("dst")).distinct())
        least = large.groupBy("src").agg(F.min("dst").alias("_least"))
        small = (large.join(least, "src").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
                 .where(F.col("src") != F.col("dst")).unionByName(least.toDF("src", "dst")).distinct())
        pairs = _cut(small)
        new = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if new == state:
            return (pairs.toDF("vertex", "label")
                    .unionByName(pairs.select(F.col("dst").alias("vertex"), F.col("dst").alias("label")).distinct()))
        state = new


def personalized_pagerank(vertices: DataFrame, edges: DataFrame, seeds: DataFrame,
                          iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """Random walk with restart to the seed set, for an exact number of steps.

    ``edges`` has ``src``, ``dst`` and a positive ``weight``; a vertex's out-
    probabilities are its weights over their sum. Mass on vertices without
    out-edges is returned to the seeds, so ranks always sum to 1.
    """
    seed_set = seeds.select("vertex").distinct()
    n_seeds = seed_set.count()
    if n_seeds == 0:
        return vertices.select("vertex", F.lit(0.0).alias("rank"))
    restart = seed_set.withColumn("s", F.lit(1.0 / n_seeds))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = _cut(edges.join(out_weight, "src")
                 .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p")))
    base = _cut(vertices.select("vertex").distinct()
                .join(restart, "vertex", "left")
                .join(out_weight.select(F.col("src").alias("vertex"),
                                        F.lit(False).alias("_dangling")), "vertex", "left")
                .select("vertex", F.coalesce("s", F.lit(0.0)).alias("s"),
                        F.col("_dangling").isNull().alias("dangling")))
    rank = _cut(base.select("vertex", F.col("s").alias("rank")))
    for _ in range(iterations):
        dangling_mass = (rank.join(base.where("dangling").select("vertex"), "vertex")
                         .agg(F.sum("rank")).first()[0]) or 0.0
        flow = (trans.join(rank, trans["src"] == rank["vertex"])
                .groupBy(F.col("dst").alias("vertex")).agg(F.sum(F.col("rank") * F.col("p"))
                                                          .alias("_in")))
        rank = _cut(base.join(flow, "vertex", "left").select(
            "vertex",
            ((1 - damping) * F.col("s")
             + damping * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling_mass) * F.col("s")))
            .alias("rank")))
    return rank
