"""Connected components by rounds of local contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberwatch.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of the links (u, v) the name of its component: columns node, root.

    In each round every node joins the neighbour of lowest rank, itself
    included, where ranks are drawn anew by hashing, and the joined nodes act
    as one from then on. A constant share of nodes goes per round whatever the
    shape of the components, so long chains take few rounds too. All links of
    a node meet only as a grouped minimum, summed up within tasks first. Links
    may repeat or lead back to their own node; a null end is ignored.
    """
    links = links.where("u is not null and v is not null and u <> v")
    links = stored(links.select("u", "v").union(links.select("v", "u")).distinct(), "component-links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda node, seed=len(steps): F.struct(F.xxhash64(F.lit(seed), node).alias("rank"), F.col(node).alias("node"))
        lowest = F.least(F.min(rank("v")), rank("u"))
        step = stored(links.groupBy("u").agg(lowest.alias("low")).select(F.col("u").alias("node"), F.col("low.node").alias("root")), "component-step")
        steps.append(step)
        for end in ("u", "v"):
            links = links.join(step.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("root", end)
        links = stored(links.where("u <> v").select("u", "v").distinct(), "component-links")
    if not steps:
        return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("final"))
        roots = steps.pop().join(later, "root", "left").select("node", F.coalesce("final", "root").alias("root"))
    return roots
