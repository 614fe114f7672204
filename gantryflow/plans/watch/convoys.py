"""Detect convoys: vehicles that pass the same cameras within seconds, at several checkpoints and on several days.

Chance co-occurrences grow quadratically with a camera's traffic, so most fall at busy checkpoints, or on a single
day if clocks are stuck. A convoy must also co-occur elsewhere, so each plate's busiest checkpoints, or its busiest
day, are pruned during candidate generation and used only to verify the candidates. The result is exact, because a
convoy's co-occurrence at its least busy checkpoint or day is never pruned for either plate.

Both steps run inside the tiles of a join partitioned by plate, so tasks emit only convoys and chance
co-occurrences are never shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    col,
    collect_set,
    concat_ws,
    greatest,
    least,
    lit,
)

from gantryflow.functions import clock, usable
from gantryflow.operators.band_join import SKEW_THRESHOLD_ROWS, band_join
from gantryflow.operators.graphs.components import connected_components
from gantryflow.operators.tile_join import (
    JoinSide,
    Tile,
    profile_plate_skew,
    distinct_pairs,
    run_starts,
    count_runs_per_group,
    tile_join,
)
from gantryflow.plans.watch.crowding import CrowdingStats, estimate_crowding
from gantryflow.session import pickle_module_by_value
from gantryflow.sources.dataset import read_passages, read_table
from gantryflow.storage.workspace import stage_as_parquet

pickle_module_by_value(__name__)

MEETING_SECONDS = 5
MIN_CARDS = 3
MIN_DAYS = 2

_CAMERA_KEY = ["card", "camera_id"]
_PAIR_KEY = ["car_a", "car_b"]
_CONVOY_SCHEMA = "car_a string, car_b string, shared_cards bigint, shared_days bigint, first_time_s bigint"
# Approximate cost multiplier when a single co-occurrence is enough to make a pair a candidate.
_SINGLE_MEETING_COST = 10


class PruningStrategy(NamedTuple):
    """How many of each plate's busiest checkpoints or days to prune, and whether a convoy keeps two checkpoints."""

    part: str
    count: int
    leaves_two_cards: bool

    def cost(self, stats: CrowdingStats) -> float:
        """Estimate an upper bound on the work remaining after pruning."""
        remaining = stats.all_meetings - sum(
            list(stats.meetings[self.part].values())[: self.count]
        )
        return remaining if self.leaves_two_cards else remaining * _SINGLE_MEETING_COST

    def part_of(self, time_s: Column) -> Column:
        """Return a read's pruning key: its checkpoint, or the day containing ``time_s``."""
        return col("card") if self.part == "card" else clock.slot(time_s, clock.DAY)


PRUNING_STRATEGIES = (
    PruningStrategy("card", MIN_CARDS - 2, leaves_two_cards=True),
    PruningStrategy("card", MIN_CARDS - 1, leaves_two_cards=False),
    PruningStrategy("day", MIN_DAYS - 1, leaves_two_cards=False),
)


def find_convoy_pairs(
    passages: DataFrame,
    strategies: Sequence[PruningStrategy] = PRUNING_STRATEGIES,
    crowd: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Return pairs of plates that co-occur at three or more checkpoints and on two or more days.

    All ``strategies`` return the same pairs, so the one with the lowest estimated cost is used. A task materializes
    about ``crowd`` squared co-occurrences at a time. The few skewed plates with more reads than that fall back to
    a time-bucketed band join.
    """
    reads = passages.filter(
        usable.is_valid_sighting() & usable.all_not_null("camera_id")
    ).select(*_CAMERA_KEY, "car", "time_s")
    stats = estimate_crowding(reads)
    strategy = min(strategies, key=lambda strategy: strategy.cost(stats))
    size = crowd**2
    skewed_plates, unskewed_read_count = profile_plate_skew(
        reads.groupBy("car").count(), size
    )

    camera_key = concat_ws(" ", *_CAMERA_KEY).alias("place")
    rank_mask = _crowding_rank_mask(stats, strategy).alias("crowds")
    unskewed_side = JoinSide(
        reads.filter(~col("car").isin(skewed_plates)).select(
            "car", camera_key, "time_s", rank_mask
        ),
        unskewed_read_count,
    )
    process_tile = partial(
        _find_tile_convoys,
        open_cards=1 + strategy.leaves_two_cards,
        day=clock.DAY,
        size=size,
    )
    pairs = tile_join(
        unskewed_side,
        None,
        MEETING_SECONDS,
        process_tile,
        _CONVOY_SCHEMA,
        strategy.count,
    )
    if skewed_plates:
        pairs = pairs.unionByName(
            _find_skewed_convoys(reads, skewed_plates, stats.salting(crowd))
        )
    return pairs


def _crowding_rank_mask(stats: CrowdingStats, strategy: PruningStrategy) -> Column:
    """Encode the rank of a read's checkpoint or day as a bitmask: 2 for the busiest, 4 for the next, 1 if unranked."""
    ranked_keys = lit(list(stats.meetings[strategy.part])).cast("array<long>")

    def get_rank_bit(time_s: Column) -> Column:
        rank = array_position(ranked_keys, strategy.part_of(time_s))
        return call_function("shiftleft", lit(1).cast("long"), rank.cast("int"))

    # A co-occurrence is assigned to the day of its earlier read, but the later read may fall just after midnight.
    return get_rank_bit(col("time_s")).bitwiseOR(
        get_rank_bit(col("time_s") - MEETING_SECONDS)
    )


def _find_tile_convoys(
    tile: Tile, open_cards: int, day: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's convoys, verifying only pairs that share at least ``open_cards`` checkpoints after pruning."""
    left, right = tile.left, tile.right
    card_by_place = pc.list_element(
        pc.split_pattern(tile.places, " ", max_splits=1), 0
    ).dictionary_encode()
    card_by_place = card_by_place.indices.to_numpy()
    for left_rows, right_plates in tile.open_meetings(size):
        right_plates, left_rows = distinct_pairs(right_plates, left_rows)
        starts = run_starts(right_plates, left.plate[left_rows])
        candidates = starts[
            count_runs_per_group(starts, card_by_place[left.place[left_rows]])
            >= open_cards
        ]
        for left_matches, right_matches in tile.meetings_of(
            left.plate[left_rows[candidates]], right_plates[candidates], size
        ):
            starts = run_starts(left.plate[left_matches], right.plate[right_matches])
            pair_ids = np.repeat(
                np.arange(len(starts)), np.diff(starts, append=len(left_matches))
            )
            earlier_times = np.minimum(
                left.second[left_matches], right.second[right_matches]
            ).astype(np.int64)
            dimensions = card_by_place[left.place[left_matches]], earlier_times // day
            card_counts, day_counts = (
                np.bincount(distinct_pairs(pair_ids, dimension)[0])
                for dimension in dimensions
            )
            is_convoy = (card_counts >= MIN_CARDS) & (day_counts >= MIN_DAYS)
            plates = left.cars.take(
                left.plate[left_matches[starts[is_convoy]]]
            ), right.cars.take(right.plate[right_matches[starts[is_convoy]]])
            pair_columns = pc.min_element_wise(*plates), pc.max_element_wise(*plates)
            metrics = (
                card_counts[is_convoy],
                day_counts[is_convoy],
                np.minimum.reduceat(earlier_times, starts)[is_convoy],
            )
            yield pa.record_batch(
                [*pair_columns, *metrics],
                names=[*_PAIR_KEY, "shared_cards", "shared_days", "first_time_s"],
            )


def _find_skewed_convoys(
    reads: DataFrame, skewed_plates: list[str], crowd: int | None
) -> DataFrame:
    """Find convoy pairs that include a skewed plate. Each skewed plate has at most one pair per other plate."""
    skewed_reads = reads.filter(col("car").isin(skewed_plates)).distinct()
    other_reads = _alias_as_other(reads.distinct())
    matches = band_join(
        skewed_reads,
        other_reads,
        _CAMERA_KEY,
        ("time_s", "other_s"),
        MEETING_SECONDS,
        MEETING_SECONDS,
        crowd,
    )
    pairs = (
        _to_meetings(matches)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.size(collect_set("card")).cast("long").alias("shared_cards"),
            F.size(collect_set(clock.slot("time_s", clock.DAY)))
            .cast("long")
            .alias("shared_days"),
            F.min("time_s").alias("first_time_s"),
        )
    )
    return pairs.filter(
        (col("shared_cards") >= MIN_CARDS) & (col("shared_days") >= MIN_DAYS)
    )


def _alias_as_other(reads: DataFrame) -> DataFrame:
    return reads.select(
        *_CAMERA_KEY, col("car").alias("other"), col("time_s").alias("other_s")
    )


def _to_meetings(matches: DataFrame) -> DataFrame:
    """Drop self-matches and select the ordered plate pair, ``card`` and earlier ``time_s`` of each match."""
    pair_columns = least("car", "other").alias("car_a"), greatest("car", "other").alias(
        "car_b"
    )
    earlier_time = least("time_s", "other_s").alias("time_s")
    return matches.filter(col("car") != col("other")).select(
        *pair_columns, "card", earlier_time
    )


def find_convoy_groups(passages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Group plates by connected component of :func:`find_convoy_pairs`, adding group size and watchlisted count."""
    edges = stage_as_parquet(
        find_convoy_pairs(passages).selectExpr("car_a AS source", "car_b AS target")
    )
    members = connected_components(edges).withColumnRenamed("node", "car")
    groups = (
        members.join(watchlist.withColumn("listed", lit(True)), "car", "left")
        .groupBy("component")
        .agg(
            F.min("car").alias("group_car"),
            F.count("*").alias("group_size"),
            F.count("listed").alias("listed_cars"),
        )
    )
    return members.join(groups, "component").drop("component")


def convoy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that repeatedly travel together.

    One row per ``car_a`` and ``car_b`` that passed the same camera within five seconds of each other, at three
    or more checkpoints and on two or more days. ``first_time_s`` is the time of their first co-occurrence.
    """
    return find_convoy_pairs(read_passages(spark, data_dir))


def convoy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vehicles that repeatedly travel together and count the watchlisted plates in each group.

    One row per ``car`` in :func:`convoy_pairs`. A group is identified by its smallest plate, ``group_car``, and
    ``listed_cars`` counts its watchlisted members.
    """
    return find_convoy_groups(
        read_passages(spark, data_dir), read_table(spark, data_dir, "watchlist")
    )
