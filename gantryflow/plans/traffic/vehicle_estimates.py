"""Approximate distinct vehicle counts using sketches that can be stored and merged without rereading passages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    hll_union_agg,
    least,
    lit,
    row_number,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    weekday,
    xxhash64,
)

from gantryflow.functions import clock, sketches, usable
from gantryflow.operators.ordering import explode_range, with_global_row_number
from gantryflow.sources.dataset import read_passages
from gantryflow.storage.tables import Layout, Table
from gantryflow.storage.workspace import materialize, new_folder

DAY_SKETCHES = Layout(
    "day_sketches",
    "day date, card bigint, sketch binary",
    key=("day", "card"),
    time="day",
)

# Each theta sketch retains 2 ** 12 hashes (32 KB), giving a standard error of 1.6% of the union size.
_THETA_BITS = 12


def merge_day_sketches(passages: DataFrame, table: Table) -> None:
    """Merge passages into the stored sketch for their checkpoint and day. The merge is idempotent."""
    new_sketches = (
        passages.filter(usable.all_not_null("car", "card") & usable.time())
        .groupBy(clock.to_local_date("time_s").alias("day"), "card")
        .agg(sketches.plate_sketch().alias("sketch"))
    )
    table.accumulate(new_sketches, {"sketch": hll_union_agg("sketch")})


def estimate_weekly_vehicles(day_sketches: DataFrame) -> DataFrame:
    """Estimate weekly distinct vehicles for each checkpoint and for the whole network (area ``all``)."""
    sketches_with_week = day_sketches.withColumn(
        "week_start", date_sub("day", weekday("day"))
    )
    return (
        sketches_with_week.groupingSets(
            [["week_start", "card"], ["week_start"]], "week_start", "card"
        )
        .agg(
            F.count("*").alias("card_days"),
            sketches.estimate_distinct_count(hll_union_agg("sketch")).alias(
                "vehicles_estimate"
            ),
        )
        .withColumn("area", coalesce(col("card").cast("string"), lit("all")))
        .select("week_start", "area", "card_days", "vehicles_estimate")
    )


def most_frequent_plates(passages: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` plates by row count.

    Counts are exact. They are partially aggregated before the shuffle and each task emits only its local top N,
    whereas a frequent-items sketch of the required precision would have to be merged in a single task.
    """
    sort_cols = [desc("count"), col("car")]
    top_plates = (
        passages.filter(usable.plate())
        .groupBy("car")
        .count()
        .orderBy(*sort_cols)
        .limit(count)
    )
    rank = row_number().over(Window.orderBy(*sort_cols))
    return top_plates.select(
        "car", rank.alias("rank_no"), col("count").alias("passages_estimate")
    )


def estimate_road_overlaps(passages: DataFrame) -> DataFrame:
    """Estimate the shared vehicle count and Jaccard similarity for each pair of roads.

    Passages are aggregated to one theta sketch per road, which avoids a self-join on plate. The result covers
    all road pairs, generated by exploding ranges of road indices distributed across tasks.
    """
    road_sketches = (
        passages.filter(usable.all_not_null("car", "road_id"))
        .groupBy("road_id")
        .agg(theta_sketch_agg(xxhash64("car"), _THETA_BITS).alias("sketch"))
    )
    indexed_roads = with_global_row_number(
        materialize(road_sketches), [col("road_id")], "no"
    )
    pairs = explode_range(
        indexed_roads.toDF("road_b", "b", "no_b"),
        lit(1),
        col("no_b") - 1,
        "no_a",
        chunk=256,
    )
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    union_size = theta_sketch_estimate(theta_union("a", "b", _THETA_BITS + 1))
    return pairs.join(indexed_roads.toDF("road_a", "a", "no_a"), "no_a").select(
        "road_a",
        "road_b",
        intersection_size.alias("shared_estimate"),
        least(intersection_size / union_size, lit(1.0)).alias("jaccard_estimate"),
    )


def vehicle_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly vehicles per checkpoint and overall from small daily sketches, without rereading passages.

    Writes one sketch per checkpoint and day, and returns one row per ``week_start`` (a Monday) and ``area``
    (a card or ``all``). ``card_days`` counts the daily sketches merged into the row.
    """
    table = DAY_SKETCHES.under(spark, new_folder(spark, "sketches"))
    merge_day_sketches(read_passages(spark, data_dir), table)
    return estimate_weekly_vehicles(table.read())


def most_seen_plates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 plates by passage count, to identify taxis, fleets and stuck readings.

    Returns one row per plate. Despite its name, ``passages_estimate`` is an exact count of the plate's rows.
    """
    return most_frequent_plates(read_passages(spark, data_dir))


def road_vehicle_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many vehicles each pair of roads shares, to show which roads serve the same traffic.

    Returns one row per pair with ``road_a < road_b``. ``jaccard_estimate`` is the number of vehicles seen on both
    roads divided by the number seen on either.
    """
    return estimate_road_overlaps(read_passages(spark, data_dir))
