"""Jobs over the network of car movements between monitors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamkit.operators.graph import connected_components, pagerank, shortest_paths
from streamkit.plans.readings import car_monitor_transitions, car_transitions, distinct_readings, readings_table


def transition_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination edges weighted by transition counts."""
    moves = car_transitions(readings_table(spark, tables_dir))
    return moves.groupBy(F.col("from_monitor").alias("src"),
                         F.col("to_monitor").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("weight"))


def monitor_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of monitors over the car-transition graph."""
    edges = transition_edges(spark, tables_dir).checkpoint(eager=True)
    ranks = pagerank(edges)
    return ranks.select(F.col("node").alias("monitor_id"), "rank")


def monitor_flow_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of monitors linked by car movements, direction ignored."""
    edges = transition_edges(spark, tables_dir).checkpoint(eager=True)
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("monitor_id"), F.col("component").alias("group_id"), "group_size")


def quickest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quickest way from the busiest monitor to every monitor that cars reach from it.

    A link takes the mean time of all drives over it.
    """
    links = car_monitor_transitions(spark, tables_dir).select(
        F.col("from_monitor").alias("src"), F.col("to_monitor").alias("dst"),
        F.col("avg_travel_seconds").alias("weight"))
    busiest = (distinct_readings(readings_table(spark, tables_dir), "monitor_id")
               .groupBy(F.col("monitor_id").alias("node")).agg(F.count(F.lit(1)).alias("readings"))
               .orderBy(F.desc("readings"), "node").limit(1))
    return shortest_paths(links, busiest).select(
        F.col("node").alias("monitor_id"), F.col("distance").alias("travel_seconds"),
        F.col("previous").alias("previous_monitor"))
