"""Connected components by alternating star contraction.

Each round lets every item hang its larger neighbours on its smallest neighbour
("large star"), then its smaller ones ("small star"). Chains roughly halve per
round, so the number of rounds grows with the logarithm of a component's
diameter, and the loop runs until a round changes nothing. Links are never
expanded into pairs: items sharing a key are linked to the smallest of them.

The smallest neighbour per item is written before it is joined back, so the
join reads two plain tables and Spark can split an item with very many links.
Superseded rounds are deleted as soon as the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.materialize import Scratch


def _star(scratch: Scratch, links: DataFrame, centre_links: DataFrame, only_larger: bool) -> DataFrame:
    """Hang each row's neighbour `b` of `a` on the smallest of a and its neighbours."""
    smallest = scratch.write(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "smallest")
    hung = centre_links.join(smallest, "a")
    if only_larger:
        hung = hung.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        # The item itself also moves to its smallest neighbour.
        hung = hung.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    stars = scratch.write(hung.where(F.col("a") != F.col("b")).distinct(), "stars")
    scratch.drop(smallest)
    return stars


def _fingerprint(links: DataFrame) -> tuple:
    """Row count and an order-free hash of all links, to see whether a round changed any."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components_of_links(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(item, component) for every item on a link; component is its smallest member.

    Links are undirected; repeated links, links of an item to itself and links with
    a NULL end are allowed (the last are ignored).
    """
    scratch = Scratch(links.sparkSession)
    first, second = F.greatest(a, b), F.least(a, b)
    named = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    stars = scratch.write(named.select(first.alias("a"), second.alias("b")).distinct(), "links")
    own = stars.where("a = b").select("a", "b")
    state, before = _fingerprint(stars), None
    current = stars
    while state[0] and state != before:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(scratch, both, both, only_larger=True)
        small = _star(scratch, large, large, only_larger=False)
        if current is not stars:
            scratch.drop(current)
        scratch.drop(large)
        current, before, state = small, state, _fingerprint(small)
    members = current.where("a != b").select(F.col("a").alias("item"), F.col("b").alias("component"))
    roots = members.select(F.col("component").alias("item"), "component").distinct()
    linked = members.unionByName(roots)
    alone = own.select(F.col("a").alias("item")).join(linked, "item", "left_anti")
    return linked.unionByName(alone.select("item", F.col("item").alias("component")))


def connected_components(memberships: DataFrame, item: str = "item", key: str = "key") -> DataFrame:
    """(item, component) where two items are linked when they share a key."""
    scratch = Scratch(memberships.sparkSession)
    rows = scratch.write(memberships.select(F.col(item).alias("item"), F.col(key).alias("key")), "memberships")
    smallest = scratch.write(rows.groupBy("key").agg(F.min("item").alias("first")), "key-firsts")
    found = components_of_links(rows.join(smallest, "key").select("item", "first"), "item", "first")
    return found.withColumnRenamed("item", item)
