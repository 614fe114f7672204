"""Tests comparing the generic operators with brute-force implementations on data skewed toward one hot key."""

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    sha1,
    timestamp_seconds,
    unix_seconds,
)

from gantryflow.operators.band_join import band_join
from gantryflow.operators.edit_distance import LONG_TEXT_THRESHOLD, join_within_one_edit
from gantryflow.operators.ordering import (
    TIME_BUCKET_SECONDS,
    explode_range,
    with_global_row_number,
    with_row_number_per_key,
    with_previous_row,
)
from gantryflow.operators.percentiles import exact_percentiles, histogram
from gantryflow.operators.repeats import split_duplicate_candidates
from gantryflow.operators.sessions import Measure, sessionize, with_session_start
from gantryflow.operators.sliding import SlidingWindow, sliding_sums
from gantryflow.operators.temporal import as_of_join, build_version_history
from gantryflow.operators.throttle import throttle
from tests.compare import assert_same_rows

GAP_SECONDS = 1800


def _generate_timelines():
    rng = random.Random(5)
    gaps_by_key = {
        "busy": [1, 7, 900, GAP_SECONDS],
        "calm": [1, GAP_SECONDS, GAP_SECONDS + 1, 3 * TIME_BUCKET_SECONDS],
        "edge": [GAP_SECONDS, TIME_BUCKET_SECONDS],
    }
    return {
        key: list(
            itertools.accumulate(
                rng.choices(gaps, k=300 if key == "busy" else 60),
                initial=-TIME_BUCKET_SECONDS,
            )
        )
        for key, gaps in gaps_by_key.items()
    }


TIMELINES = _generate_timelines()
EVENTS = [(key, second) for key, seconds in TIMELINES.items() for second in seconds]


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(EVENTS, "key string, second bigint").cache()


def _split_into_sessions(seconds):
    sessions = []
    for second in seconds:
        if not sessions or second - sessions[-1][-1] > GAP_SECONDS:
            sessions.append([])
        sessions[-1].append(second)
    return sessions


@pytest.mark.parametrize("within", [GAP_SECONDS, 3 * TIME_BUCKET_SECONDS])
def test_previous_row_is_found_across_time_buckets(events, within):
    expected = [
        (
            key,
            second,
            previous if previous is not None and second - previous <= within else None,
        )
        for key, seconds in TIMELINES.items()
        for previous, second in zip([None, *seconds], seconds)
    ]
    result_df = with_previous_row(events, ["key"], ["second"], within).select(
        "key", "second", "previous.second"
    )
    assert_same_rows(result_df.collect(), expected)


def test_sessionize_merges_partial_sessions(events):
    expected = [
        (key, session[0], session[-1], len(session))
        for key, seconds in TIMELINES.items()
        for session in _split_into_sessions(seconds)
    ]
    result_df = sessionize(
        events, ["key"], "second", GAP_SECONDS, {"size": Measure(count("*"), F.sum)}
    )
    assert_same_rows(result_df.collect(), expected)


def test_session_start_is_added_to_each_row(events):
    expected = [
        (key, second, session[0])
        for key, seconds in TIMELINES.items()
        for session in _split_into_sessions(seconds)
        for second in session
    ]
    assert_same_rows(
        with_session_start(events, ["key"], "second", GAP_SECONDS).collect(), expected
    )


@pytest.mark.parametrize("gap", [0, 1, 7])
def test_duplicates_within_gap_are_never_classified_as_unique(spark, gap):
    rows = EVENTS + EVENTS[:5]
    split_dfs = split_duplicate_candidates(
        spark.createDataFrame(rows, "key string, second bigint"), ["key"], "second", gap
    )
    unique_rows, candidate_rows = (df.collect() for df in split_dfs)
    assert_same_rows(unique_rows + candidate_rows, rows)
    assert len(unique_rows) > len(rows) / 4
    for key, second in unique_rows:
        assert (
            sum(
                other_key == key and abs(other_second - second) <= gap
                for other_key, other_second in rows
            )
            == 1
        )


def test_rows_are_numbered_per_key(events):
    expected = [
        (key, second, row_number)
        for key, seconds in TIMELINES.items()
        for row_number, second in enumerate(seconds, 1)
    ]
    numbered_df = with_row_number_per_key(
        events, ["key"], floor(col("second") / 5000), [col("second")], "no"
    )
    assert_same_rows(numbered_df.collect(), expected)


def test_rows_are_numbered_globally_across_partitions(spark):
    df = spark.range(300_000, numPartitions=5).withColumn(
        "padding", sha1(col("id").cast("string"))
    )
    numbered_df = with_global_row_number(df, [desc("id")], "no")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.filter(col("no") == 300_000 - col("id")).count() == 300_000


def test_explode_range_emits_all_values_across_chunks(spark):
    ranges = [(-3, 9), (4, 4), (5, 4), (0, 7)]
    df = spark.createDataFrame(ranges, "low bigint, high bigint")
    exploded_df = explode_range(df, col("low"), col("high"), "n", chunk=4)
    assert_same_rows(
        exploded_df.collect(),
        [(low, high, n) for low, high in ranges for n in range(low, high + 1)],
    )


@pytest.mark.parametrize(
    "windows", [SlidingWindow(300, 60), SlidingWindow(600, 10), SlidingWindow(60, 60)]
)
def test_sliding_sums_match_naive_window_expansion(events, windows):
    expected = defaultdict(list)
    for (key, second), pane_offset in itertools.product(
        EVENTS, range(1, windows.panes + 1)
    ):
        expected[(second // windows.step + pane_offset) * windows.step, key].append(
            second
        )
    sums_df = sliding_sums(
        events,
        ["key"],
        col("second"),
        windows,
        {"size": count("*"), "total": F.sum("second")},
    )
    assert_same_rows(
        sums_df.collect(),
        [(*window, len(values), sum(values)) for window, values in expected.items()],
    )


def test_empty_windows_are_zero_filled_only_within_given_ranges(spark):
    df = spark.createDataFrame([(1, 5)], "key int, second bigint")
    ranges_df = spark.createDataFrame(
        [(1, 20, 2000), (2, 30, 30), (3, 40, 30)],
        "key int, first_s bigint, last_s bigint",
    )
    sums_df = sliding_sums(
        df,
        ["key"],
        col("second"),
        SlidingWindow(20, 10),
        {"size": count("*")},
        ranges_df,
    )
    assert_same_rows(
        sums_df.collect(),
        [(end, 1, int(end <= 20)) for end in range(10, 2001, 10)] + [(30, 2, 0)],
    )


def test_extreme_value_causes_no_precision_loss_in_later_windows(spark):
    df = spark.createDataFrame(
        [(1, 0, 1e300), (1, 10, 0.25)], "key int, second bigint, value double"
    )
    sums_df = sliding_sums(
        df, ["key"], col("second"), SlidingWindow(20, 10), {"total": F.sum("value")}
    )
    assert_same_rows(sums_df.collect(), [(10, 1, 1e300), (20, 1, 1e300), (30, 1, 0.25)])


def test_window_length_must_be_a_multiple_of_step():
    with pytest.raises(ValueError):
        SlidingWindow(90, 60)


@pytest.mark.parametrize("crowd", [None, 2])
def test_band_join_returns_exactly_the_pairs_within_band(events, crowd):
    expected = [
        (key, a, b) for key, a in EVENTS for b in TIMELINES[key] if -7 <= b - a <= 900
    ]
    result_df = band_join(
        events, events.toDF("key", "other"), ["key"], ("second", "other"), 7, 900, crowd
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("banded", [False, True])
def test_percentiles_are_exact(spark, banded):
    rng = random.Random(2)
    values = {
        size: sorted(round(rng.gauss(0, 3), 1) for _ in range(size))
        for size in (1, 2, 20, 100, 701)
    }
    percentiles = {f"p{percent}": percent for percent in (1, 15, 50, 95, 100)}
    df = spark.createDataFrame(
        [(key, value) for key in values for value in values[key]], "key int, x double"
    )
    band = floor("value") if banded else None
    result_df = exact_percentiles(
        histogram(df, ["key"], col("x")), ["key"], percentiles, band
    )
    expected = [
        (
            n,
            n,
            *(
                values[n][math.ceil(percent * n / 100) - 1]
                for percent in percentiles.values()
            ),
        )
        for n in values
    ]
    assert_same_rows(result_df.collect(), expected)


def test_version_history_and_as_of_join_track_state_changes_per_key(spark, events):
    rng = random.Random(4)
    changes = [("busy", None, 0)]
    changes += [
        (key, second + rng.randrange(2), rng.randrange(2))
        for key, second in EVENTS[1::2]
    ]
    states_df = spark.createDataFrame(changes, "key string, since bigint, state int")
    states_df = states_df.select(
        "key", timestamp_seconds("since").alias("valid_from"), "state"
    )

    expected = []
    for key in TIMELINES:
        key_changes = [change for change in changes if change[0] == key]
        versions = [
            next(group)
            for _, group in itertools.groupby(key_changes, lambda change: change[2])
        ]
        end_times = [version[1] for version in versions[1:]] + [None]
        expected += [
            (key, version_no, version[2], version[1], valid_to)
            for version_no, (version, valid_to) in enumerate(
                zip(versions, end_times), 1
            )
        ]
    bounds = unix_seconds("valid_from"), unix_seconds("valid_to")
    assert_same_rows(
        build_version_history(states_df, ["key"])
        .select("key", "version_no", "state", *bounds)
        .collect(),
        expected,
    )

    def get_state_as_of(key, second):
        prior_states = [
            state
            for change_key, valid_from, state in changes
            if change_key == key and (valid_from is None or valid_from <= second)
        ]
        return prior_states[-1] if prior_states else None

    result_df = as_of_join(events, states_df, ["key"], timestamp_seconds("second"))
    assert_same_rows(
        result_df.collect(), [(*event, get_state_as_of(*event)) for event in EVENTS]
    )


@pytest.mark.parametrize("pause", [7, GAP_SECONDS, 5 * GAP_SECONDS])
def test_throttle_matches_sequential_implementation(events, pause):
    expected = []
    for key, second in EVENTS:
        if (
            not expected
            or expected[-1][0] != key
            or second * 10**6 >= expected[-1][1] + pause * 10**6
        ):
            expected.append((key, second * 10**6))
    event_times_df = events.select("key", (col("second") * 10**6).alias("at"))
    assert_same_rows(throttle(event_times_df, "key", pause * 10**6).collect(), expected)


def _edit_distance(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        _edit_distance(a[1:], b) + 1,
        _edit_distance(a, b[1:]) + 1,
        _edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("long_text", [0, 2, LONG_TEXT_THRESHOLD])
def test_edit_distance_join_finds_all_pairs_within_one_edit(spark, long_text):
    texts = [
        "".join(letters)
        for size in range(4)
        for letters in itertools.product("a汀汁😀", repeat=size)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "a string")
    expected = [
        (a, b, _edit_distance(a, b))
        for a in texts
        for b in texts
        if _edit_distance(a, b) <= 1
    ]
    assert_same_rows(
        join_within_one_edit(df, "a", df.toDF("b"), "b", long_text).collect(), expected
    )


def test_edit_distance_join_compares_long_strings_in_full(spark):
    text = "".join(random.Random(3).choices("ab汀", k=100_001))
    one_edit_variants = [
        text[:pos] + inserted + text[pos + num_deleted :]
        for pos in (0, 50_000, 100_000)
        for inserted, num_deleted in (("x", 0), ("", 1))
    ]
    candidates_df = spark.createDataFrame(
        [(variant,) for variant in [*one_edit_variants, text[:-2] + "xx"]], "b string"
    )
    result_df = join_within_one_edit(
        spark.createDataFrame([(text,)], "a string"), "a", candidates_df, "b"
    )
    assert_same_rows(
        result_df.select("b", "distance").collect(),
        [(variant, 1) for variant in one_edit_variants],
    )
