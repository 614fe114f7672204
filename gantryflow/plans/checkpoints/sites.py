"""Cluster nearby checkpoints to identify junctions and duplicate registrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gantryflow.functions import usable
from gantryflow.operators.proximity import proximity_clusters
from gantryflow.plans.checkpoints.load import union_entries, get_latest_entries
from gantryflow.plans.checkpoints.locations import stored_position
from gantryflow.sources.dataset import read_table

SITE_RADIUS_KM = 0.1


def cluster_sites(
    checkpoints: DataFrame, radius_km: float = SITE_RADIUS_KM
) -> DataFrame:
    """Label each checkpoint that has valid coordinates with the smallest key and the size of its proximity cluster."""
    points = checkpoints.select("card", stored_position()).filter(
        usable.all_not_null("position")
    )
    clustered = proximity_clusters(points, radius_km)
    sites = clustered.groupBy("cluster").agg(
        F.min("card").alias("site_card"), count("*").alias("site_size")
    )
    return clustered.join(sites, "cluster").select("card", "site_card", "site_size")


def checkpoint_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster checkpoints within 100 metres of each other to identify junctions and duplicate registrations.

    Returns one row per ``card`` with valid coordinates after all deliveries are applied. A site is a connected
    component of such neighbours, identified by its smallest key, ``site_card``.
    """
    checkpoints, lines = (
        read_table(spark, data_dir, name)
        for name in ("checkpoints", "checkpoint_lines")
    )
    return cluster_sites(get_latest_entries(union_entries(checkpoints, lines)))
