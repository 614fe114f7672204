"""Clusters vehicles by time-of-day usage to distinguish commuters from all-day and night traffic."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from gantryflow.functions import clock
from gantryflow.operators.ordering import with_global_row_number
from gantryflow.plans.movement.sightings import distinct_sightings
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.workspace import materialize

MIN_SIGHTINGS = 20
CLUSTERS = 4
PARTS_OF_DAY = 6

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 3
_PROFILES_PER_TASK = 250_000


def build_usage_profiles(
    passages: DataFrame, min_sightings: int = MIN_SIGHTINGS
) -> DataFrame:
    """For each plate with enough sightings, compute their shares across six four-hour buckets of the UTC day."""
    bucket = clock.slot(clock.hour_of_day("time_s"), 24 // PARTS_OF_DAY)
    shares = (count_if(bucket == index) / count("*") for index in range(PARTS_OF_DAY))
    per_plate = distinct_sightings(passages).groupBy("car")
    profiles = per_plate.agg(
        count("*").alias("sightings"), array(*shares).alias("profile")
    )
    return profiles.filter(col("sightings") >= min_sightings)


def cluster_profiles(profiles: DataFrame, clusters: int = CLUSTERS) -> DataFrame:
    """Assign ``cluster_no`` using k-means. Clusters are numbered in the sort order of their centroids.

    The model is trained on distinct profiles weighted by count, in an order that depends only on the
    profiles. Its random initialization is therefore reproducible across runs and Spark cluster sizes.
    """
    profiles = materialize(profiles)
    distinct_profiles = profiles.groupBy("profile").count()
    num_profiles = distinct_profiles.count()
    if num_profiles <= clusters:
        numbered = with_global_row_number(distinct_profiles, [col("profile")], "no")
        cluster_no = (col("no") - 1).cast("int").alias("cluster_no")
        return profiles.join(numbered, "profile").select(*profiles.columns, cluster_no)

    partitioned = distinct_profiles.repartition(
        1 + num_profiles // _PROFILES_PER_TASK, "profile"
    ).sortWithinPartitions("profile")
    train_df = _with_features(materialize(partitioned))
    kmeans = KMeans(k=clusters, weightCol="count", maxIter=200, tol=1e-4)
    model = min(
        (kmeans.setSeed(seed).fit(train_df) for seed in range(_NUM_RESTARTS)),
        key=_model_sort_key,
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    cluster_numbers = lit([sorted(centroids).index(centroid) for centroid in centroids])
    predictions = model.transform(_with_features(profiles))
    return predictions.select(
        *profiles.columns, cluster_numbers[col("prediction")].alias("cluster_no")
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("profile"))


def _model_sort_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest cost, rounded to ignore floating-point noise."""
    non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
    return -non_empty_clusters, float(f"{model.summary.trainingCost:.9g}")


def vehicle_usage_clusters(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Cluster vehicles by time-of-day usage to distinguish commuters from all-day and night traffic.

    Returns one row per ``car`` with at least 20 ``sightings``. ``profile`` holds their shares across the six
    four-hour buckets of the UTC day. ``cluster_no`` is zero-based and deterministic.
    """
    return cluster_profiles(
        build_usage_profiles(read_passages(spark, data_dir)), clusters
    )
