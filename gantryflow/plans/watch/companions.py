"""Find the vehicles that most often co-occur with a watchlisted vehicle."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    desc,
    greatest,
    least,
    lit,
)

from gantryflow.functions import clock
from gantryflow.operators.band_join import SKEW_THRESHOLD_ROWS, interval_join
from gantryflow.operators.ordering import top_per_key
from gantryflow.operators.tile_join import (
    JoinSide,
    Tile,
    profile_plate_skew,
    distinct_pairs,
    run_starts,
    count_runs_per_group,
    tile_join,
)
from gantryflow.plans.movement.sightings import reads, distinct_sightings
from gantryflow.plans.watch.crowding import estimate_crowding
from gantryflow.session import pickle_module_by_value
from gantryflow.sources.dataset import read_passages, read_table
from gantryflow.storage.workspace import stage_as_parquet

pickle_module_by_value(__name__)

COMPANION_WINDOW_SECONDS = 30
TOP_COMPANIONS = 5

_PAIR_KEY = ["listed_car", "companion_car"]
_PAIR_COUNTS_SCHEMA = (
    "listed_car string, companion_car string, shared_cards bigint, together bigint"
)
# Use few blocks: watchlisted plates are a small share of the reads, and each block replicates the other join side.
_WATCHED_BLOCKS = 4


def find_companions(
    passages: DataFrame,
    watchlist: DataFrame,
    window_seconds: int = COMPANION_WINDOW_SECONDS,
    count: int = TOP_COMPANIONS,
    crowd: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Rank each watchlisted plate's companions by shared checkpoints, then by co-occurrence count.

    Pairs are aggregated per tile, and each tile emits only a plate's top ``count`` companions. A task materializes
    about ``crowd`` squared co-occurrences at a time. The few skewed plates with more reads than that fall back to
    a time-bucketed interval join.
    """
    plate_reads = reads(passages).withColumnRenamed("card", "place")
    size = crowd**2
    listed_plates = watchlist.select("car", lit(True).alias("listed")).distinct()
    read_counts = plate_reads.groupBy("car").count().join(listed_plates, "car", "left")
    skewed_plates, all_reads, watched_reads = profile_plate_skew(
        read_counts, size, col("listed")
    )

    unskewed_reads = plate_reads.filter(~col("car").isin(skewed_plates))
    watched_side = JoinSide(
        unskewed_reads.join(watchlist, "car", "left_semi"),
        watched_reads,
        _WATCHED_BLOCKS,
    )
    pair_counts = tile_join(
        watched_side,
        JoinSide(unskewed_reads, all_reads),
        window_seconds,
        partial(_top_companions_in_tile, count=count, size=size),
        _PAIR_COUNTS_SCHEMA,
    )
    if skewed_plates:
        pair_counts = pair_counts.unionByName(
            _skewed_pair_counts(
                passages, watchlist, skewed_plates, window_seconds, crowd
            )
        )

    order_by = [desc("shared_cards"), desc("together"), col("companion_car")]
    ranked = top_per_key(pair_counts, ["listed_car"], order_by, count)
    return ranked.select(
        "listed_car", "rank_no", "companion_car", "shared_cards", "together"
    )


def _top_companions_in_tile(
    tile: Tile, count: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield pair counts for the top ``count`` companions of each watchlisted plate in a tile."""
    for left_rows, right_plates in tile.open_meetings(size):
        right_plates, left_rows = distinct_pairs(right_plates, left_rows)
        starts = run_starts(right_plates, tile.left.plate[left_rows])
        card_counts = count_runs_per_group(starts, tile.left.place[left_rows])
        sighting_counts = np.diff(starts, append=len(left_rows))
        left_plates = tile.left.plate[left_rows[starts]]
        top_indices = _top_n_per_group(
            left_plates, card_counts << 32 | sighting_counts, count
        )
        pair_columns = tile.left.cars.take(
            left_plates[top_indices]
        ), tile.right.cars.take(right_plates[starts[top_indices]])
        yield pa.record_batch(
            [*pair_columns, card_counts[top_indices], sighting_counts[top_indices]],
            names=[*_PAIR_KEY, "shared_cards", "together"],
        )


def _top_n_per_group(
    group_ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return the row indices of the ``count`` highest positive scores per group. Ties go to the earlier row."""
    group_ids = (group_ids - group_ids.min()).astype(np.intp)
    remaining_scores = scores.copy()
    num_groups = group_ids.max() + 1
    for _ in range(count):
        max_scores = np.ones(num_groups, np.int64)
        first_rows = np.full(num_groups, len(group_ids))
        np.maximum.at(max_scores, group_ids, remaining_scores)
        top_rows = np.flatnonzero(remaining_scores == max_scores[group_ids])
        np.minimum.at(first_rows, group_ids[top_rows], top_rows)
        remaining_scores[first_rows[first_rows < len(group_ids)]] = 0
    return np.flatnonzero(remaining_scores == 0)


def _skewed_pair_counts(
    passages: DataFrame,
    watchlist: DataFrame,
    skewed_plates: list[str],
    window_seconds: int,
    crowd: int,
) -> DataFrame:
    """Compute counts for pairs that include a skewed plate. Each has at most one pair per other plate."""
    bitmaps = stage_as_parquet(_watched_minute_bitmaps(passages, watchlist))
    candidates = distinct_sightings(passages).withColumnRenamed("car", "companion_car")
    time_bounds = col("first_s") - window_seconds, col("last_s") + window_seconds
    crowd = estimate_crowding(reads(passages)).salting(crowd)
    is_listed_skewed, is_companion_skewed = (
        col(name).isin(skewed_plates) for name in _PAIR_KEY
    )
    skewed_listed_matches, skewed_companion_matches = (
        interval_join(
            *sides, ["card"], time_bounds, "time_s", 2 * window_seconds + 1, crowd
        )
        for sides in (
            (bitmaps.filter(is_listed_skewed), candidates),
            (bitmaps.filter(~is_listed_skewed), candidates.filter(is_companion_skewed)),
        )
    )
    return _aggregate_pair_counts(
        skewed_listed_matches.unionByName(skewed_companion_matches), window_seconds
    )


def _aggregate_pair_counts(matches: DataFrame, window_seconds: int) -> DataFrame:
    """Compute ``shared_cards`` and ``together`` per pair. Each aggregation combines map-side before its shuffle."""
    offset = col("time_s") - col("minute_s")
    overlap_mask = col("seen_in").bitwiseAND(
        _second_range_mask(offset - window_seconds, offset + window_seconds)
    )
    return (
        matches.filter(
            (col("listed_car") != col("companion_car")) & (overlap_mask != 0)
        )
        .groupBy(*_PAIR_KEY, "card", "minute_s")
        .agg(bit_count(bit_or(overlap_mask)).alias("together"))
        .groupBy(*_PAIR_KEY)
        .agg(
            F.size(collect_set("card")).alias("shared_cards"),
            F.sum("together").alias("together"),
        )
    )


def _watched_minute_bitmaps(passages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Build a ``seen_in`` bitmap per ``listed_car``, ``card`` and ``minute_s``, with the first and last read times.

    Each bit is one second, so a continuously read plate joins to each vehicle two or three times instead of sixty.
    """
    second_of_minute = col("time_s") % clock.MINUTE
    return (
        reads(passages)
        .join(watchlist, "car", "left_semi")
        .groupBy(
            col("car").alias("listed_car"),
            "card",
            clock.slot_start("time_s", clock.MINUTE).alias("minute_s"),
        )
        .agg(
            bit_or(_bit_mask(second_of_minute)).alias("seen_in"),
            F.min("time_s").alias("first_s"),
            F.max("time_s").alias("last_s"),
        )
    )


def _second_range_mask(start: Column, end: Column) -> Column:
    """Return a bitmask of the seconds from ``start`` to ``end`` inclusive, clamped to the minute."""
    return _bit_mask(least(end + 1, lit(clock.MINUTE))) - _bit_mask(
        greatest(start, lit(0))
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def watchlist_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five vehicles most often seen near each watchlisted plate, as possible escorts or followers.

    Near means at the same checkpoint within 30 seconds. ``together`` counts the watchlisted plate's sightings
    with the companion nearby. ``shared_cards`` counts their distinct checkpoints and is the primary ranking key.
    """
    return find_companions(
        read_passages(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
