"""Exact substring deduplication using longest-previous-factor (LPF) arrays.

A single suffix array would be many times the size of a large corpus, and almost none of it would be needed. Suffixes
are instead partitioned by the minimizer of their leading bytes (their *window*), which co-locates identical windows:

1. Count minimizers across the corpus and skip windows whose minimizer occurs only once.
2. Shuffle the remaining candidates as *segments* (runs of overlapping windows), deduplicated to their first occurrence.
3. Sort the suffixes of each task's segments. A window duplicates an earlier one if its LPF covers the whole window.
4. Remove each document's candidate windows from step 2, except those retained in step 3.

Hashes are used only to route windows. Equality is checked on the actual bytes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    lit,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gantryflow.llm.arrays import (
    get_binary_buffers,
    is_run_start,
    lengths_to_offsets,
    ranges,
)
from gantryflow.llm.blocks import BLOCK_BYTES
from gantryflow.llm.corpus import (
    DOCUMENT_KEY,
    nest_rows,
    document_key,
    text_bytes,
    unnest_rows_with_text,
)
from gantryflow.llm.dedup.frequencies import with_frequencies
from gantryflow.llm.dedup.minimizers import MinimizerRuns, find_minimizer_runs
from gantryflow.llm.dedup.suffix_arrays import (
    longest_previous_factors,
    build_suffix_array,
)
from gantryflow.llm.tasks import Batches, StepWriter, kept, map_batches, passing_steps

# Maximum number of suffixes that a single minimizer may send to one task.
SKEW_THRESHOLD = 2**17

# Maximum windows per segment. It has many divisors, so periodic text tends to produce identical segments.
_WINDOWS_PER_SEGMENT = 840

_SUFFIX_BATCH_SIZE = 2**13
_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_SEGMENTS_SCHEMA = "doc_order long, text_hash long, start long, windows long, minimizer long, piece binary"
_RUNS_SCHEMA = "doc_order long, text_hash long, start long, windows long"
_SPANS_TYPE = "array<struct<start: long, stop: long>>"


def find_duplicate_spans(
    documents: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    block_bytes: int = BLOCK_BYTES,
    skew_threshold: int = SKEW_THRESHOLD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, maximal byte ``spans`` to remove, and remaining ``kept`` bytes.

    A byte is removed if it lies in a window of ``min_bytes`` UTF-8 bytes that also occurs earlier, in the same document
    or in one with a smaller id. If ``keep_first`` is false, any other occurrence counts. Matches may overlap, never
    cross documents, and are evaluated on the original input. Spans are zero-based with an exclusive ``stop``.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text are duplicates, but neither counts as earlier. Columns other
    than ``doc_id`` and ``text`` are ignored. Empty input returns an empty result.
    """
    rows = _with_spans(
        documents.select("doc_id", "text"),
        min_bytes,
        keep_first,
        block_bytes,
        skew_threshold,
    )
    return rows.select(
        col("row.doc_id").cast("long").alias("doc_id"),
        F.length("bytes").cast("long").alias("n_bytes"),
        "spans",
        _remove_spans(col("spans")).cast("binary").alias("kept"),
    )


def remove_duplicate_spans(
    documents: DataFrame, min_bytes: int = 200, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from ``text`` and recompute ``n_chars``.

    All rows and columns are preserved. A character partly covered by a span is removed entirely. Text may become
    empty; null text stays null.
    """

    def expand_to_char_boundaries(span: Column) -> Column:
        start = _align_to_char_boundary(span["start"], -1)
        stop = _align_to_char_boundary(span["stop"], 1)
        return struct(start.alias("start"), stop.alias("stop"))

    rows = _with_spans(documents, min_bytes, keep_first, BLOCK_BYTES, SKEW_THRESHOLD)
    return unnest_rows_with_text(
        rows,
        when(
            col("has_text"),
            _remove_spans(transform("spans", expand_to_char_boundaries)),
        ),
    )


def _with_spans(
    documents: DataFrame,
    length: int,
    keep_first: bool,
    block_bytes: int,
    skew_threshold: int,
) -> DataFrame:
    """Return each document as a nested ``row`` with its duplicate ``spans``, moving its text to ``bytes``."""
    if length < 2:
        raise ValueError("a repeat must be at least 2 bytes long")
    with passing_steps(documents.sparkSession) as writer:
        segments = with_frequencies(
            documents,
            lambda texts: find_minimizer_runs(*get_binary_buffers(texts), length),
            partial(_extract_candidate_segments, length),
            _SEGMENTS_SCHEMA,
            writer,
            block_bytes,
        )
        distinct_segments = _split_skewed_minimizers(
            writer.keep(_deduplicate_segments(segments.withColumn("copies", lit(1)))),
            length,
            skew_threshold,
            writer,
        )
        partitioned_segments = distinct_segments.repartition(
            "minimizer"
        ).sortWithinPartitions("minimizer")
        retained_runs = map_batches(
            partitioned_segments,
            partial(_find_retained_runs, length, keep_first),
            _RUNS_SCHEMA,
        )

        candidate_runs = segments.select(
            *_POSITION_KEY, "windows", lit(1).alias("sign")
        )
        runs = candidate_runs.unionByName(retained_runs.withColumn("sign", lit(-1)))
        run_struct = struct("start", "windows", "sign")
        runs_by_document = runs.groupBy(*DOCUMENT_KEY).agg(
            collect_set(run_struct).alias("runs")
        )
        schema = f"doc_order long, text_hash long, spans {_SPANS_TYPE}"
        spans = kept(
            map_batches(
                runs_by_document, partial(_compute_removal_spans, length), schema
            )
        )

    nested_rows = nest_rows(
        documents,
        *document_key(),
        text_bytes().alias("bytes"),
        col("text").isNotNull().alias("has_text"),
    )
    joined = nested_rows.withColumn("row", col("row").withField("text", lit(""))).join(
        spans, DOCUMENT_KEY, "left"
    )
    return joined.withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))


def _extract_candidate_segments(
    length: int,
    rows: pa.RecordBatch,
    places: np.ndarray,
    runs: MinimizerRuns,
    levels: np.ndarray,
) -> pa.Table:
    """Split a block's runs whose minimizer occurs more than once in the corpus into segments, including their bytes."""
    data, offsets = get_binary_buffers(rows["text"])
    candidate_idx = np.flatnonzero(np.isin(runs.minimizers, places[levels > 0]))
    segment_counts = -(-runs.windows[candidate_idx] // _WINDOWS_PER_SEGMENT)
    run_idx = np.repeat(candidate_idx, segment_counts)
    offset_in_run = (
        ranges(np.zeros_like(segment_counts), segment_counts) * _WINDOWS_PER_SEGMENT
    )
    starts = runs.starts[run_idx] + offset_in_run
    window_counts = np.minimum(
        runs.windows[run_idx] - offset_in_run, _WINDOWS_PER_SEGMENT
    )
    doc_idx = np.searchsorted(offsets, starts, side="right") - 1
    text = data.tobytes()
    segments = [
        text[start:stop]
        for start, stop in zip(
            starts.tolist(), (starts + window_counts + length - 1).tolist()
        )
    ]
    return pa.table(
        {
            **{name: rows[name].take(doc_idx) for name in DOCUMENT_KEY},
            "start": starts - offsets[doc_idx],
            "windows": window_counts,
            "minimizer": runs.minimizers[run_idx].view(np.int64),
            "piece": pa.array(segments, pa.binary()),
        }
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct segment, with its total count in ``copies``."""
    aggregated = segments.groupBy("minimizer", "windows", "piece").agg(
        F.min(struct(*_POSITION_KEY)).alias("first"), F.sum("copies").alias("copies")
    )
    return aggregated.select("first.*", "windows", "minimizer", "piece", "copies")


def _split_skewed_minimizers(
    segments: DataFrame, length: int, skew_threshold: int, writer: StepWriter
) -> DataFrame:
    """Explode the segments of skewed minimizers into single windows, each keyed by its own hash."""
    skew_flags = segments.groupBy("minimizer").agg(
        (F.sum("windows") > skew_threshold).alias("is_crowded")
    )
    skewed_keys = writer.keep(skew_flags.filter("is_crowded"))
    window_bytes = substring("piece", col("shift") + 1, length)
    single_windows = (
        segments.join(skewed_keys, "minimizer", "left_semi")
        .withColumn("shift", explode(sequence(lit(0), col("windows").cast("int") - 1)))
        .withColumns(
            {
                "start": col("start") + col("shift"),
                "windows": lit(1),
                "piece": window_bytes,
            }
        )
        .withColumn("minimizer", xxhash64("piece"))
    )
    return segments.join(skewed_keys, "minimizer", "left_anti").unionByName(
        _deduplicate_segments(single_windows)
    )


def _find_retained_runs(length: int, keep_first: bool, batches: Batches) -> Batches:
    """Yield the runs of windows to retain: first occurrences if ``keep_first``, otherwise only unique windows."""
    for segments in _rebatch_by_minimizer(batches):
        # Sort by position so that window indices follow corpus order.
        segments = segments.sort_by([(name, "ascending") for name in _POSITION_KEY])
        data, offsets = get_binary_buffers(segments["piece"])
        window_counts = segments["windows"].to_numpy()
        window_starts = ranges(offsets[:-1], window_counts)
        segment_idx = np.repeat(np.arange(len(segments)), window_counts)

        suffix_array, lcp = build_suffix_array(data, window_starts, length)
        is_duplicate = np.empty(len(suffix_array), bool)
        is_duplicate[suffix_array] = (
            longest_previous_factors(suffix_array, lcp, length) == length
        )
        if not keep_first:
            is_duplicate[suffix_array] |= (
                longest_previous_factors(-suffix_array, lcp, length) == length
            )
            is_duplicate |= (segments["copies"].to_numpy() > 1)[segment_idx]

        run_starts = np.flatnonzero(is_run_start(2 * segment_idx + is_duplicate))
        run_lengths = np.diff(run_starts, append=len(is_duplicate))[
            ~is_duplicate[run_starts]
        ]
        run_starts = run_starts[~is_duplicate[run_starts]]
        positions = segments.select(_POSITION_KEY).take(segment_idx[run_starts])
        start = (
            positions["start"].to_numpy()
            + window_starts[run_starts]
            - offsets[segment_idx[run_starts]]
        )
        yield positions.select(DOCUMENT_KEY).append_column(
            "start", start
        ).append_column("windows", run_lengths)


def _rebatch_by_minimizer(batches: Batches) -> Batches:
    """Regroup segments already sorted by minimizer into small batches, never splitting a minimizer across batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = np.flatnonzero(is_run_start(pending["minimizer"].to_numpy()))
        split_points = group_starts[
            is_run_start(
                lengths_to_offsets(pending["windows"].to_numpy())[group_starts]
                // _SUFFIX_BATCH_SIZE
            )
        ].tolist()
        yield from (
            pending[start:stop] for start, stop in zip(split_points, split_points[1:])
        )
        pending = pending[split_points[-1] :]
    if pending is not None:
        yield pending


def _compute_removal_spans(length: int, batches: Batches) -> Batches:
    """Compute each document's merged byte spans covered by candidate windows that were not retained."""
    span_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    for batch in batches:
        offsets = lengths_to_offsets(batch["runs"].value_lengths().to_numpy()).tolist()
        starts, window_counts, signs = (
            column.to_numpy() for column in batch["runs"].flatten().flatten()
        )
        spans = []
        for doc_slice in map(slice, offsets, offsets[1:]):
            endpoints = np.append(
                starts[doc_slice], starts[doc_slice] + window_counts[doc_slice]
            )
            order = np.argsort(endpoints)
            endpoints = endpoints[order]
            coverage = np.cumsum(np.append(signs[doc_slice], -signs[doc_slice])[order])
            duplicate_idx = np.flatnonzero(
                (coverage[:-1] > 0) & (endpoints[:-1] < endpoints[1:])
            )
            span_starts = endpoints[duplicate_idx]
            span_stops = endpoints[duplicate_idx + 1] + length - 1
            gaps = np.flatnonzero(span_starts[1:] > span_stops[:-1])
            spans.append(
                list(
                    zip(
                        [*span_starts[:1], *span_starts[gaps + 1]],
                        [*span_stops[gaps], *span_stops[-1:]],
                    )
                )
            )
        yield batch.select(DOCUMENT_KEY).append_column(
            "spans", pa.array(spans, span_type)
        )


def _remove_spans(spans: Column) -> Column:
    """Remove the spans from ``bytes`` and return the remainder as a string, without UTF-8 validation."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(F.length("bytes")))
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substring("bytes", start + 1, stop - start).cast("string"),
    )
    return array_join(parts, "")


def _align_to_char_boundary(offset: Column, direction: int) -> Column:
    """Align a byte offset to the nearest UTF-8 character boundary in the given direction."""

    def is_char_boundary(candidate: Column) -> Column:
        return ~substring("bytes", candidate + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))

    candidates = [offset + direction * distance for distance in range(4)]
    return coalesce(
        *(when(is_char_boundary(candidate), candidate) for candidate in candidates),
        offset,
    )
