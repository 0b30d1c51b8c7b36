"""Connected components of a link table, by alternating star joins."""

from pyspark.sql import DataFrame, functions as F

from ..sources.workspace import materialize, run_folder


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Hang a node's neighbours on the smallest node among them and itself.

    ``links`` has rows ``(a, b)`` with ``b < a``. The minimum comes from a
    partial aggregate, and the links are joined back to it, so the links of a
    hub never meet in one group.
    """
    if larger_only:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    joined = both.join(least, "a")
    if larger_only:
        hung = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            joined.select("a", F.col("m").alias("b")))
    return hung.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is the smallest node
    that can be reached. Nodes without links are not listed.

    Rounds of large and small stars end when the links stop changing. Each
    round is written to the shared folder, so a lost executor costs one round.
    """
    folder = run_folder(links.sparkSession, "components")
    now = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                      .where(F.col("a") != F.col("b")).distinct(), f"{folder}/0")
    mark, step = None, 0
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if seen == mark or seen[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark, step = seen, step + 1
        now = materialize(_star(_star(now, True), False), f"{folder}/{step}")
