"""Connected components of a link table, in joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxflow.llm.tables import RunTables


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("node", "root") % (1 << 40)).alias("h")).first()
    return row["n"], row["h"]


def connected_components(links: DataFrame, run: RunTables) -> DataFrame:
    """(node, root) for every linked node except the roots; root is the smallest id reachable.

    ``links`` has two columns of ids, ``a`` and ``b``. Alternating star contraction:
    each round ties the larger neighbours of a node to its smallest neighbour, then the
    smaller ones, until nothing changes. The number of rounds grows with the logarithm
    of the longest chain. Every round is written out, so a lost executor costs one round.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges = run.save("links-0", edges)
    before, step = _fingerprint(edges), 0
    while before[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.min(F.least("node", "root")).alias("low"))
        larger = (
            both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        ).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").select(
            F.explode(
                F.array(
                    F.struct(F.col("node"), F.col("low").alias("root")),
                    F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                )
            ).alias("edge")
        )
        edges = run.save(f"links-{step}", smaller.select("edge.*").where("node <> root").distinct())
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges
