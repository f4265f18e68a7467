"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tallyflow.operators.skew import salted_join
from tallyflow.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edge_list`` has two node columns. The number of iterations is logarithmic in the component
    size, the edge count never grows, and adjacency lists are never collected.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns), least(*edge_list.columns)
    ).toDF("node", "root")
    edges = materialize(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its minimum neighbour, if that is smaller."""
    joined = salted_join(edges, _min_neighbours(edges, "root"), ["root"], "left")
    return materialize(joined.select("node", coalesce("least", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = salted_join(edges, _min_neighbours(edges, "node"), ["node"])
    child = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    return materialize(joined.select(child, "least").toDF("node", "root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("hangs", "end"))
    nodes = endpoints.groupBy("end").agg(
        ((F.max("hangs") == 1) & (count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").count() == 0
