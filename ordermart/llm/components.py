"""Connected components of a link table, as joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.materialize import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node it reaches.

    Every pass joins each node to the smallest node next to it and then to that node's own
    smallest (so distances halve), and stores the rewritten links.  Links only ever shrink
    towards stars, no matter how large a component is.  Null ends are ignored; an empty
    table gives an empty result.
    """
    links = links.filter("a IS NOT NULL AND b IS NOT NULL AND a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    links = materialize(links.distinct(), "links")
    before = _fingerprint(links)
    while True:
        # Each node's larger neighbours move to its smallest neighbour ...
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(large.distinct(), "links")
        # ... and then its smaller neighbours and itself do.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").unionByName(
            least.select("a", F.col("m").alias("b"))
        )
        new = materialize(small.distinct(), "links")
        after = _fingerprint(new)
        if after == before:
            return new.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                new.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links, before = new, after
