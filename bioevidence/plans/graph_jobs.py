"""Jobs over the molecule–target measurement graph of all landed activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import graph as G
from ..sources.tables import Tables


def molecule_target_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected components of the molecule–target graph, labelled by their smallest target id."""
    edges = G.measurement_edges(Tables(spark, folder).activities)
    return G.with_component_size(G.components(edges))


def target_molecule_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of targets in the molecule–target graph, with their number of distinct molecules."""
    return G.pagerank(G.measurement_edges(Tables(spark, folder).activities))
