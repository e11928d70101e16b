"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.storing import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(doc_id, component_id) for every document that a row of ``links`` (a, b) names.

    ``component_id`` is the smallest doc_id reachable by links.  Every round
    points each document, and whatever links to it, at the smallest document
    it knows, so the number of rounds grows with the logarithm of the longest
    chain.  Each round is joins and partial minima over the links: no
    component is gathered anywhere.  A link with a null end is ignored.
    """
    links = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    while not _flat(links):
        links = stored(_towards_smallest(links), "links")
    return (
        links.select(F.col("a").alias("doc_id"), F.col("b").alias("component_id"))
        .unionAll(links.select("b", "b"))
        .distinct()
    )


def _flat(links: DataFrame) -> bool:
    """True if every document links straight to the smallest one and to no other."""
    ends = links.select(F.col("a").alias("doc_id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.unionAll(links.select("b", F.lit(0), F.lit(1)))
    seen = ends.groupBy("doc_id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up + down > 1").isEmpty()


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round: links (a, b) with a > b, rewired to smaller documents.

    First every larger neighbour of a document is linked to the document's
    smallest neighbour, then every smaller neighbour is.  Both keep the
    components as they are.
    """
    both = links.unionAll(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = (
        both.where("b > a")
        .join(least, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )
    low = larger.groupBy("a").agg(F.min("b").alias("low"))
    return (
        larger.join(low, "a")
        .select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        .where("a <> b")
        .distinct()
    )
