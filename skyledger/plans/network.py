"""The operated route network: components, reachability and traffic rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..session import checkpoint_root
from .model import Model


def operated_routes(staged: DataFrame) -> DataFrame:
    """(src, dst, weight): operated rows per directed route, pre-aggregated."""
    ops = staged.filter(F.col("cancelled_flg") == 0)
    return ops.groupBy(F.col("origin_code").alias("src"), F.col("dest_code").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the undirected network of operated routes."""
    checkpoint_root(spark)
    routes = operated_routes(Model(spark, data_dir).staged).checkpoint(eager=True)
    labels = graph.connected_components(routes)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("airport_code"), F.col("label").alias("component"), "component_size"
    )


def busiest_origin(staged: DataFrame) -> str:
    """Origin with the most staged rows, ties to the smallest code (one row read)."""
    top = staged.groupBy("origin_code").count().orderBy(F.col("count").desc(), "origin_code").first()
    return top["origin_code"]


def hub_reachability(spark: SparkSession, data_dir: str, start: str | None = None) -> DataFrame:
    """Fewest operated legs from a start airport (default: the busiest origin) to each airport."""
    checkpoint_root(spark)
    staged = Model(spark, data_dir).staged
    start = start or busiest_origin(staged)
    routes = operated_routes(staged).checkpoint(eager=True)
    hops = graph.shortest_hops(routes, start)
    return hops.select(F.col("node").alias("airport_code"), F.col("hops").cast("int").alias("legs"))


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic-weighted PageRank (damping 0.85) of airports in the operated network."""
    checkpoint_root(spark)
    routes = operated_routes(Model(spark, data_dir).staged).checkpoint(eager=True)
    ranks = graph.pagerank(routes)
    return ranks.select(F.col("node").alias("airport_code"), "rank")
