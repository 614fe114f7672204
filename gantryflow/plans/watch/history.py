"""Query stored passages for the history, daily tracks and fuzzy matches of watchlisted plates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    collect_list,
    count,
    desc,
    get,
    least,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)

from gantryflow.functions import clock, geo, usable
from gantryflow.functions.plates import normalize_plate
from gantryflow.operators.edit_distance import join_within_one_edit
from gantryflow.operators.ordering import with_row_number_per_key
from gantryflow.plans.checkpoints.locations import located_cards
from gantryflow.plans.movement.sightings import distinct_sightings
from gantryflow.sources.dataset import deduplicate_passages, read_passages, read_table
from gantryflow.sources.schemas import RECORD_FIELDS

PAGE_SIZE = 100


def record_json() -> Column:
    """Serialize the nine record fields as a JSON object, omitting nulls."""
    return to_json(struct(*RECORD_FIELDS), {"ignoreNullFields": "true"})


def with_history_position(hits: DataFrame, tiebreaker_col: str) -> DataFrame:
    """Add ``history_position``, the row number of each hit per plate, ordered by latest arrival first."""
    hour_bucket = -clock.slot(clock.arrival_second(), clock.HOUR)
    return with_row_number_per_key(
        hits,
        ["car"],
        hour_bucket,
        [desc("arrived_at"), desc(tiebreaker_col)],
        "history_position",
    )


def _watchlist_hits(passages: DataFrame, watchlist: DataFrame) -> DataFrame:
    watched_passages = passages.join(watchlist, "car", "left_semi").withColumnRenamed(
        "time_s", "time"
    )
    hits = deduplicate_passages(watched_passages, "arrived_at", *RECORD_FIELDS)
    return hits.select("car", "arrived_at", "passage_id", record_json().alias("record"))


def _collect_hit_lists(hits: DataFrame, *keys: str) -> DataFrame:
    entries = sort_array(
        collect_list(struct("arrived_at", "passage_id", "record")), asc=False
    )
    return (
        hits.groupBy(*keys)
        .agg(count("*").alias("hits"), entries.alias("entries"))
        .selectExpr(
            *keys,
            "hits",
            "entries.passage_id AS passage_ids",
            "entries.record AS history"
        )
    )


def history_lists(passages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return one row per watchlisted plate with all its passages as JSON, newest first.

    Row size grows with the plate's history. Use :func:`history_pages` for histories too large for one row.
    """
    return _collect_hit_lists(_watchlist_hits(passages, watchlist), "car")


def history_pages(
    passages: DataFrame, watchlist: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Split each watchlisted plate's full history into pages of up to ``page_size`` passages. Page 1 is the newest."""
    page_no = clock.slot(col("history_position") - 1, page_size) + 1
    numbered_hits = with_history_position(
        _watchlist_hits(passages, watchlist), "passage_id"
    )
    return _collect_hit_lists(
        numbered_hits.withColumn("page_no", page_no), "car", "page_no"
    )


def day_tracks(
    passages: DataFrame, watchlist: DataFrame, checkpoints: DataFrame
) -> DataFrame:
    """Return each watchlisted plate's daily sightings as time-ordered coordinates, with the total distance."""
    sightings = distinct_sightings(passages.join(watchlist, "car", "left_semi")).join(
        located_cards(checkpoints), "card"
    )
    tracks = sightings.groupBy("car", clock.to_local_date("time_s").alias("day")).agg(
        sort_array(collect_list(struct("time_s", "card", "position"))).alias("track")
    )
    segment_distances = transform(
        "track",
        lambda point, index: geo.distance_km(
            get("track", index - 1)["position"], point["position"]
        ),
    )
    return tracks.select(
        "car",
        "day",
        col("track.time_s").alias("times_s"),
        col("track.card").alias("cards"),
        transform(
            "track.position", lambda position: array(position["lon"], position["lat"])
        ).alias("points"),
        aggregate(
            array_compact(segment_distances),
            lit(0.0),
            lambda acc, distance: acc + distance,
        ).alias("distance_km"),
    )


def find_fuzzy_matches(passages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Find observed plates within one edit of a watchlisted plate after normalization, excluding exact matches."""
    seen_plates = (
        deduplicate_passages(passages.filter(usable.plate()), "car", "arrived_at")
        .groupBy(col("car").alias("seen_car"))
        .agg(count("*").alias("passages"), F.max("arrived_at").alias("last_arrival"))
        .withColumn("seen_form", normalize_plate(col("seen_car")))
    )
    listed_plates = watchlist.select(
        col("car").alias("listed_car"), normalize_plate(col("car")).alias("listed_form")
    )
    return (
        join_within_one_edit(listed_plates, "listed_form", seen_plates, "seen_form")
        .filter(
            (col("listed_car") != col("seen_car"))
            & (least("listed_form", "seen_form") != "")
        )
        .select("listed_car", "seen_car", "distance", "passages", "last_arrival")
    )


def watchlist_history_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search stored passages for watchlisted plates, so a newly listed plate's history is available immediately.

    One row per watchlisted plate with at least one passage. ``passage_ids`` and ``history`` (the JSON records) list
    all its ``hits``, latest arrival first. For very long histories use :func:`watchlist_history_pages`.
    """
    return history_lists(
        read_passages(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )


def watchlist_history_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate each watchlisted plate's full history, for plates with too many passages for one row.

    Like :func:`watchlist_history_lists`, with one row per plate and ``page_no``. Page 1 holds the newest
    passages.
    """
    return history_pages(
        read_passages(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        page_size,
    )


def watchlist_day_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily track of coordinates for each watchlisted plate.

    One row per ``car`` and UTC ``day``. ``times_s``, ``cards`` and ``points`` (each ``[lon, lat]``) list its sightings
    at checkpoints with coordinates, in time order. ``distance_km`` sums the straight-line distances between them.
    """
    watchlist, checkpoints = (
        read_table(spark, data_dir, name) for name in ("watchlist", "checkpoints")
    )
    return day_tracks(read_passages(spark, data_dir), watchlist, checkpoints)


def watchlist_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings that exact watchlist matching misses because a plate was typed or read slightly differently.

    One row per ``listed_car`` and differing ``seen_car``. ``distance`` is 0 if they differ only in case, character
    width or separators, and 1 if they also differ by one substitution, deletion or insertion.
    """
    return find_fuzzy_matches(
        read_passages(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
