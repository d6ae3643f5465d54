"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.sources import storage


def components(links: DataFrame) -> DataFrame:
    """``links`` (a, b: longs) as id and component, the smallest id that links lead to.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest neighbour it knows. Each
    step only groups and joins by node, so no component meets in one task.
    Links of a node to itself and null ids are left out.
    """
    links = links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct()
    with storage.Scratch(links.sparkSession) as scratch:
        links = scratch.written(links, "links")
        before, now = None, ()
        while now != before:
            both = links.union(links.select("b", "a"))
            links = _tied(_tied(both, True, scratch), False, scratch)
            before, now = now, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        found = links.selectExpr("a as id", "b as component").union(links.selectExpr("b", "b").distinct())
        return storage.written(found, "components")


def _tied(links: DataFrame, larger: bool, scratch: storage.Scratch) -> DataFrame:
    """Each node's neighbours (the larger ones, or all of ``links`` and the node) tied to its smallest neighbour."""
    smallest = links.groupBy("a").agg(F.min("b").alias("smallest"))
    met = links.join(scratch.written(smallest, "smallest"), "a")
    if larger:
        tied = met.where("b > a").selectExpr("b as a", "least(a, smallest) as b")
    else:
        tied = met.selectExpr("b as a", "smallest as b").union(met.selectExpr("a", "smallest"))
    return scratch.written(tied.where("a <> b").distinct(), "links")
