"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import SizedFrame, lookup, sized
from starloom.scratch import Scratch, checkpoint, observe_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to its component's smallest node, ``root``. Roots are omitted.

    The number of iterations is logarithmic in the length of the longest chain. Neighbour lists are never collected:
    each node's minimum neighbour is computed by an aggregation and attached with a skew-aware join.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    with Scratch(edges.sparkSession) as scratch:
        previous_metrics = None
        while True:
            # A step can only decrease endpoint ids or merge edges, so an unchanged count and sum imply convergence.
            edges, metrics = observe_metrics(
                edges.distinct(),
                edges="count(*)",
                ends="sum(CAST(high AS decimal(20,0)) + low)",
            )
            edges = scratch.keep(edges)
            if metrics.get == previous_metrics:
                return checkpoint(edges.toDF("node", "root"))
            previous_metrics = metrics.get
            edges = _small_star(scratch.keep(_large_star(edges)))


def _find_min_neighbours(edges: DataFrame) -> SizedFrame:
    return sized(edges.groupBy("high").agg(F.min("low").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges, _find_min_neighbours(edges), {"low": "high"}, spread_by=["high"]
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _find_min_neighbours(edges), "high", spread_by=["low"])
    return joined.selectExpr("IF(low = lowest, high, low) AS high", "lowest AS low")
