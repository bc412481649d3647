"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.operators.partitioning import lookup_join
from assayframe.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum id, given edges `(node, root)` with `root <= node`.

    The minimum node of a component has no output row. The number of iterations is logarithmic in
    the size of the largest component. Neighbours are aggregated map-side and joined with salting,
    never collected into adjacency lists.
    """
    edges = materialize(
        edges.filter("root < node").select("node", "root").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("upwards", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("upwards").alias("upwards"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("upwards") == 1) & (F.col("all") > 1)).count() == 0


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node").agg(F.min("root").alias("least")).toDF(join_key, "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own minimum neighbour, if smaller."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges, "root"), "root", "left", ["node"]
    )
    relinked = joined.select("node", F.coalesce("least", "root").alias("root"))
    return materialize(relinked.distinct(), "edges")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(
        edges, _find_min_neighbours(edges, "node"), "node", "inner", ["root"]
    )
    endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        joined.select(endpoint, "least").toDF("node", "root").distinct(), "edges"
    )
