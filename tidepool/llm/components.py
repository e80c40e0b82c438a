"""Connected components of a graph given as links between ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import checkpoint_root, stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Every node's neighbours tied to the smallest id among them and the node itself.

    With ``larger``, only neighbours above the node are tied; otherwise the node and its
    neighbours below it. Both keep the components as they are.
    """
    sides = (links.select("a", "b").union(links.select("b", "a")) if larger
             else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    # Cut off from the join, so that the partition of an id with very many links can be split there.
    smallest = sides.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")).checkpoint()
    tied = sides.join(smallest, "a")
    if larger:
        tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", F.col("m").alias("b")))
    return tied.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The component of every id that has a link: ``id, component`` (its smallest id).

    Alternates two steps that tie ids to the smallest id near them until every component is
    a star around its smallest id, in a number of rounds that grows with the logarithm of
    the ids. Each round is one job of joins and partial aggregates whose links are stored; no
    component is ever gathered in one task. Links from an id to itself and repeated links
    change nothing; no links give an empty table.
    """
    checkpoint_root(links.sparkSession)
    links = (links.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
             .distinct().checkpoint())
    mark = None
    while True:
        # A checkpoint keeps the size that Spark guessed for its plan. Joins multiply such guesses, so
        # within a dozen rounds the number itself would fill the memory of the driver.
        links = stored(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == mark:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        mark = tuple(found)
