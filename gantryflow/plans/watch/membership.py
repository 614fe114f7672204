"""Point-in-time watchlist membership. Plates are matched by exact string equality."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, timestamp_micros

from gantryflow.functions import clock
from gantryflow.operators.temporal import as_of_join, build_version_history
from gantryflow.sources.dataset import deduplicate_passages, read_passages, read_table
from gantryflow.storage.workspace import stage_as_parquet

# Messages are checked against the watchlist at the next multiple of this interval, regardless of the batch interval.
CHECK_INTERVAL_SECONDS = 5


def listing_states(watchlist: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the membership state per plate and ``valid_from``. The highest ``change_id`` breaks timestamp ties."""
    state_changes = (
        changes.filter(col("change_kind").isin("add", "remove"))
        .groupBy("car", col("changed_at").alias("valid_from"))
        .agg(max_by(col("change_kind") == "add", "change_id").alias("state"))
    )
    return state_changes.unionByName(
        watchlist.select("car", lit(True).alias("state")), allowMissingColumns=True
    )


def filter_listed_at(
    df: DataFrame, watchlist: DataFrame, changes: DataFrame, as_of_time: Column
) -> DataFrame:
    """Keep rows whose ``car`` is on the watchlist at ``as_of_time``. ``df`` is scanned multiple times.

    The watchlist and change log are first filtered to the plates in ``df``, so a small batch never shuffles them
    in full. Rows whose plate is in neither table are also dropped before any shuffle.
    """
    plates = df.select("car")
    watchlist, changes = (
        table.join(plates, "car", "left_semi") for table in (watchlist, changes)
    )
    candidates = df.join(
        watchlist.select("car").union(changes.select("car")), "car", "left_semi"
    )
    return (
        as_of_join(candidates, listing_states(watchlist, changes), ["car"], as_of_time)
        .filter("state")
        .select(*df.columns)
    )


def filter_watched_messages(
    messages: DataFrame, watchlist: DataFrame, changes: DataFrame
) -> DataFrame:
    """Keep messages whose plate is watchlisted at the first check after arrival, given all changes before that check."""
    check_time_s = (
        clock.slot_start(clock.arrival_second(), CHECK_INTERVAL_SECONDS)
        + CHECK_INTERVAL_SECONDS
    )
    return filter_listed_at(
        messages,
        watchlist,
        changes,
        timestamp_micros(check_time_s * clock.MICROS_PER_SECOND - 1),
    )


def listing_periods(
    watchlist: DataFrame, changes: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return each plate's watchlist periods, with the number of its passages that arrived during each."""
    versions = stage_as_parquet(
        build_version_history(listing_states(watchlist, changes), ["car"])
    )
    periods = versions.filter("state")
    ever_listed_plates = periods.select("car").distinct()
    watched_passages = deduplicate_passages(
        passages.join(ever_listed_plates, "car", "left_semi"), "car", "arrived_at"
    )
    version_lookup = versions.select(
        "car", "valid_from", col("version_no").alias("state")
    )
    passages_with_version = as_of_join(
        watched_passages, version_lookup, ["car"], col("arrived_at")
    )
    hit_counts = passages_with_version.groupBy(
        "car", col("state").alias("version_no")
    ).count()
    # Listed and unlisted versions alternate, so every other version is a listing period.
    return periods.join(hit_counts, ["car", "version_no"], "left").select(
        "car",
        clock.slot(col("version_no") + 1, 2).alias("period_no"),
        col("valid_from").alias("listed_from"),
        col("valid_to").alias("listed_to"),
        coalesce("count", lit(0)).alias("hits"),
    )


def watchlist_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit when each plate was on the watchlist and how many of its passages fell into each period.

    One row per ``car`` and ``period_no``. ``listed_from`` is null if the plate was listed from the start, and
    ``listed_to`` is null if it is still listed. ``hits`` are assigned to periods by arrival time.
    """
    watchlist, changes = (
        read_table(spark, data_dir, name) for name in ("watchlist", "watchlist_changes")
    )
    return listing_periods(watchlist, changes, read_passages(spark, data_dir))
