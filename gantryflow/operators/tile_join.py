"""Joins reads of different plates by place and time range, and aggregates by plate pair without shuffling the pairs.

Coincidental matches grow quadratically with traffic, and a join on place and time spreads one pair's matches across all
tasks. Instead, plates are hash-partitioned into *blocks*, and each pair of blocks forms a *tile*. A tile contains every
match of its plate pairs, so its task can generate them in batches and emit only the relevant pairs.

Reads must have ``car``, ``place`` and a valid ``time_s``. They are serialized to a few bytes each for the tile shuffle.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gantryflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Each read is replicated once per block of the other side, so blocks are added only when they get too large for a task.
DEFAULT_NUM_BLOCKS = 24
BLOCK_READS = 10_000_000
_PARCEL_READS = 500_000
_SECOND_BITS = 34


class JoinSide(NamedTuple):
    """One side of the join: its reads, their row count and the minimum number of blocks to partition them into."""

    reads: DataFrame
    size: int
    fewest_blocks: int = DEFAULT_NUM_BLOCKS

    @property
    def blocks(self) -> int:
        """The number of blocks."""
        return max(self.fewest_blocks, -(-self.size // BLOCK_READS))


class Block(NamedTuple):
    """Deduplicated reads, grouped by plate and then by place. ``plate`` holds indices into the sorted ``cars``."""

    cars: pa.Array
    plate: np.ndarray
    place: np.ndarray
    second: np.ndarray
    is_open: np.ndarray

    def timeline(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the reads by place and time, and the sorted composite keys."""
        sort_keys = self.place.astype(np.int64) << _SECOND_BITS | self.second
        order = np.argsort(sort_keys).astype(np.int32)
        return order, sort_keys[order]


class Tile:
    """A pair of blocks to join.

    A match (*meeting*) is a left and a right read of different plates at one place, at most ``max_gap`` seconds apart.
    """

    def __init__(self, left: Block, right: Block, places: pa.Array, max_gap: int):
        self.left = left
        self.right = right
        self.places = places
        self._order, right_keys = right.timeline()
        left_order, left_keys = (
            (self._order, right_keys) if left is right else left.timeline()
        )
        self._low = np.empty_like(left_order)
        self._high = np.empty_like(left_order)
        self._low[left_order] = np.searchsorted(right_keys, left_keys - max_gap)
        self._high[left_order] = np.searchsorted(
            right_keys, left_keys + max_gap, "right"
        )
        self._itself = pc.index_in(left.cars, right.cars).fill_null(-1).to_numpy()
        self._lookup = None

    def open_meetings(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the left read and right plate indices of each match between open reads.

        Batches contain about ``size`` matches and never split a plate pair.
        """
        is_open = self.right.is_open[self._order]
        open_plates = self.right.plate[self._order[is_open]]
        open_offsets = np.cumsum(np.r_[False, is_open], dtype=np.int32)
        low = open_offsets[self._low]
        high = open_offsets[self._high]
        reads = np.flatnonzero(self.left.is_open & (low < high))
        low, counts = low[reads], high[reads] - low[reads]
        starts = np.r_[run_starts(self.left.plate[reads]), len(reads)]
        for plate_slice in _batch_slices(
            np.add.reduceat(counts, starts[:-1], dtype=np.int64), size
        ):
            read_slice = slice(starts[plate_slice.start], starts[plate_slice.stop])
            # If a single plate has too many matches, split the right plates across several passes.
            num_passes = min(
                -(-int(counts[read_slice].sum()) // (4 * size)), len(self.right.cars)
            )
            for pass_index in range(num_passes):
                matches = []
                for batch in _batch_slices(counts[read_slice], size):
                    left_reads = np.repeat(
                        reads[read_slice][batch], counts[read_slice][batch]
                    )
                    right_plates = open_plates[
                        _concat_ranges(
                            low[read_slice][batch], counts[read_slice][batch]
                        )
                    ]
                    same_plate_index = self._itself[self.left.plate[left_reads]]
                    mask = (
                        right_plates > same_plate_index
                        if self.left is self.right
                        else right_plates != same_plate_index
                    )
                    if num_passes > 1:
                        mask &= right_plates % num_passes == pass_index
                    matches.append((left_reads[mask], right_plates[mask]))
                left_reads, right_plates = map(np.concatenate, zip(*matches))
                if len(left_reads):
                    yield left_reads, right_plates

    def meetings_of(
        self, plate: np.ndarray, right_plate: np.ndarray, size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield left and right read indices for all matches of the given pairs, open or not, by pair and then place."""
        self._lookup = self._lookup or self._by_plate()
        reads, offsets, counts, right_index = self._lookup
        for batch in _batch_slices(counts[plate], size):
            left_reads = reads[
                _concat_ranges(offsets[plate[batch]], counts[plate[batch]])
            ]
            key_prefix = np.repeat(
                right_plate[batch].astype(np.int64) << 32, counts[plate[batch]]
            )
            low, high = (
                np.searchsorted(right_index, key_prefix | bound[left_reads])
                for bound in (self._low, self._high)
            )
            yield np.repeat(left_reads, high - low), self._order[
                right_index[_concat_ranges(low, high - low)].astype(np.int32)
            ]

    def _by_plate(self) -> tuple[np.ndarray, ...]:
        """Return the left reads with candidate matches, their per-plate offsets and counts, and a right plate index."""
        reads = np.flatnonzero(self._low < self._high)
        plate = self.left.plate[reads]
        offsets = np.zeros(len(self.left.cars), np.int64)
        starts = run_starts(plate)
        offsets[plate[starts]] = starts
        right_index = self.right.plate[self._order].astype(np.int64) << 32 | np.arange(
            len(self._order), dtype=np.int32
        )
        right_index.sort()
        return reads, offsets, np.bincount(plate, minlength=len(offsets)), right_index


TileAggregator = Callable[[Tile], Iterator[pa.RecordBatch]]


def tile_join(
    left: JoinSide,
    right: JoinSide | None,
    max_gap: int,
    aggregator: TileAggregator,
    schema: str,
    num_skipped_crowds: int = 0,
) -> DataFrame:
    """Apply ``aggregator`` to every tile. If ``right`` is None, self-join ``left``, producing each plate pair once.

    With ``num_skipped_crowds``, reads need a ``crowds`` bitmask: 2 for the largest crowd, 4 for the next and so on, and
    1 for any unranked crowd. A read is *open* unless it belongs only to its plate's ``num_skipped_crowds`` largest crowds.
    """

    def replicate_blocks(
        side: JoinSide, num_partners: int, tile_keys: list[Column], is_left: Column
    ) -> DataFrame:
        replicated = _pack_blocks(side, num_skipped_crowds).withColumn(
            "partner", explode(sequence(lit(0), lit(num_partners - 1)))
        )
        return replicated.select(*tile_keys, is_left, "parcel").toDF(
            "left_block", "right_block", "is_left", "parcel"
        )

    block = col("block")
    partner = col("partner")
    is_self_join = right is None
    if is_self_join:
        chunks = replicate_blocks(
            left,
            left.blocks,
            [least(block, partner), greatest(block, partner)],
            block <= partner,
        )
    else:
        chunks = replicate_blocks(left, right.blocks, [block, partner], lit(True))
        chunks = chunks.union(
            replicate_blocks(right, left.blocks, [partner, block], lit(False))
        )

    def aggregate_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        blocks, places = _deserialize_blocks(batches)
        if len(blocks) == 2 or (is_self_join and key[0] == key[1]):
            yield from aggregator(Tile(blocks[0], blocks[-1], places, max_gap))

    return chunks.groupBy("left_block", "right_block").applyInArrow(
        aggregate_tile, schema
    )


def profile_plate_skew(counts: DataFrame, max_reads: int, *subsets: Column) -> tuple:
    """Find the plates with more than ``max_reads`` reads, which would skew the blocks, from a ``count`` per ``car``.

    Returns those plates, the total read count of the remaining plates, and then that total for each of ``subsets``.
    """
    within_limit = col("count") <= max_reads
    read_counts = (
        coalesce(F.sum(when(within_limit & subset, col("count"))), lit(0))
        for subset in (lit(True), *subsets)
    )
    return tuple(
        counts.agg(collect_list(when(~within_limit, col("car"))), *read_counts).first()
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of non-negative integers that fit in int32."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    packed = packed[run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def count_runs_per_group(starts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the runs of equal values in each group, given the group offsets in ``starts``."""
    is_run_start = np.r_[True, values[1:] != values[:-1]]
    is_run_start[starts] = True
    return np.diff(
        np.cumsum(is_run_start)[starts], append=np.count_nonzero(is_run_start) + 1
    )


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
        counts.sum()
    )


def _batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most ``limit``. An oversized item gets its own slice."""
    cumulative_sizes, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    cumulative_sizes,
                    cumulative_sizes[start] - sizes[start] + limit,
                    "right",
                )
            ),
        )
        yield slice(start, stop)
        start = stop


def _pack_blocks(side: JoinSide, num_skipped_crowds: int) -> DataFrame:
    """Serialize each ``block`` into binary chunks (``parcel``), keeping all reads of a plate in the same chunk."""
    num_blocks = side.blocks
    chunk_id = pmod(
        xxhash64("car"),
        lit(num_blocks * (side.size // (num_blocks * _PARCEL_READS) + 1)),
    ).cast("int")

    def serialize_chunk(key: tuple[pa.Scalar, ...], reads: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": pa.array([key[0].as_py() % num_blocks], pa.int32()),
                "parcel": [_serialize_reads(reads, num_skipped_crowds)],
            }
        )

    return (
        side.reads.withColumn("_parcel", chunk_id)
        .groupBy("_parcel")
        .applyInArrow(serialize_chunk, "block int, parcel binary")
    )


def _serialize_reads(reads: pa.Table, num_skipped_crowds: int) -> bytes:
    cars, places = (
        reads[name].combine_chunks().dictionary_encode() for name in ("car", "place")
    )
    plate = cars.indices.to_numpy()
    place = places.indices.to_numpy()
    time_s = reads["time_s"].to_numpy().astype(np.uint32)
    order = np.lexsort((time_s, place, plate))
    order = order[run_starts(plate[order], place[order], time_s[order])]
    plate, is_open = plate[order], True
    if num_skipped_crowds:
        crowd_masks = reads["crowds"].to_numpy()[order]
        remaining_crowds = np.bitwise_or.reduceat(crowd_masks, run_starts(plate)) & ~1
        for _ in range(num_skipped_crowds):
            remaining_crowds &= remaining_crowds - 1
        is_open = (crowd_masks & (remaining_crowds[plate] | 1)) != 0
    time_deltas = np.diff(time_s[order], prepend=np.uint32(0))
    encoded = np.column_stack([place[order] << 1 | is_open, time_deltas]).astype("<u4")
    # Byte shuffle: grouping bytes of equal significance improves compression.
    byte_planes = encoded.view(np.uint8).T.ravel()
    fields = {
        "cars": cars.dictionary,
        "places": places.dictionary,
        "counts": np.bincount(plate),
        "planes": byte_planes,
    }
    chunk = pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in fields.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, chunk.schema, options=options) as writer:
        writer.write(chunk)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[Block], pa.Array]:
    """Return a tile's left and right blocks, omitting empty ones, and their shared dictionary of places."""
    chunks_by_side = {True: [], False: []}
    for batch in batches:
        for is_left, payload in zip(batch["is_left"].to_pylist(), batch["parcel"]):
            chunk = pa.ipc.open_stream(payload.as_py()).read_next_batch()
            chunks_by_side[is_left].append(
                {name: chunk[name].values for name in chunk.schema.names}
            )
    places = pc.unique(
        pa.chunked_array(
            [chunk["places"] for side in chunks_by_side.values() for chunk in side]
        )
    )

    def decode_columns(chunk: dict[str, pa.Array]) -> tuple[np.ndarray, ...]:
        place_and_flag, time_deltas = (
            np.ascontiguousarray(chunk["planes"].to_numpy().reshape(8, -1).T)
            .view("<u4")
            .T
        )
        place = pc.index_in(chunk["places"], places).to_numpy()[place_and_flag >> 1]
        return (
            place,
            np.cumsum(time_deltas, dtype=np.uint32),
            (place_and_flag & 1).astype(bool),
        )

    def build_block(chunks: list[dict[str, pa.Array]]) -> Block:
        cars, counts = (
            pa.concat_arrays([chunk[name] for chunk in chunks])
            for name in ("cars", "counts")
        )
        order = pc.sort_indices(cars).to_numpy()
        plate = np.repeat(np.argsort(order).astype(np.int32), counts.to_numpy())
        return Block(
            cars.take(order),
            plate,
            *map(np.concatenate, zip(*map(decode_columns, chunks))),
        )

    return [build_block(side) for side in chunks_by_side.values() if side], places
