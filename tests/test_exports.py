"""Test that results serialized as JSON or numeric strings round-trip to their exact values."""

import json
from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from gantryflow.plans.exports import key_values, pseudonyms
from gantryflow.plans.watch import history
from gantryflow.sources.dataset import read_passages
from gantryflow.sources.schemas import RECORD_FIELDS
from tests.compare import assert_same_rows, query, to_tuples, run_reference_sql

WATCHED_PASSAGES_SQL = """
    SELECT row_number() OVER (PARTITION BY car ORDER BY arrived_at DESC, passage_id DESC), passage_id,
           car, city_code, county_code, card, camera_id, orientation, road_id, time_s, speed
    FROM (SELECT DISTINCT * FROM passages JOIN watchlist USING (car))
"""


def _parse_record(record_json):
    record = json.loads(record_json)
    assert list(record) == [
        name for name in RECORD_FIELDS if record.get(name) is not None
    ]
    if "speed" in record:
        record["speed"] = float(record["speed"])
    return [record.get(name) for name in RECORD_FIELDS]


def _parse_entries(row, first_position):
    assert row.hits == len(row.passage_ids) == len(row.history)
    entries = enumerate(zip(row.passage_ids, row.history), first_position)
    return [
        (position, passage_id, *_parse_record(record_json))
        for position, (passage_id, record_json) in entries
    ]


def test_history_lists_contain_all_passages_newest_first(spark, data_dir):
    history_rows = history.watchlist_history_lists(spark, data_dir).collect()
    entries = [entry for row in history_rows for entry in _parse_entries(row, 1)]
    assert_same_rows(entries, to_tuples(query(data_dir, WATCHED_PASSAGES_SQL)))


def test_history_pages_contain_all_passages_and_respect_page_size(spark, data_dir):
    pages = history.watchlist_history_pages(spark, data_dir, page_size=7).collect()
    assert max(page.hits for page in pages) == 7
    entries = [
        entry
        for page in pages
        for entry in _parse_entries(page, 7 * (page.page_no - 1) + 1)
    ]
    assert_same_rows(entries, to_tuples(query(data_dir, WATCHED_PASSAGES_SQL)))


def test_watch_history_keys(spark, awkward_dir):
    exported = key_values.watch_history_key_export(
        spark, awkward_dir, separator="|"
    ).collect()
    hits = to_tuples(run_reference_sql(awkward_dir, "watchlist_monitor_job"))
    assert_same_rows(
        [(key, index, *_parse_record(element)) for key, index, element in exported],
        [(f"dcs|{record[0]}", position - 1, *record) for _, *record, position in hits],
    )


def test_window_keys(spark, awkward_dir):
    ((now,),) = to_tuples(
        query(awkward_dir, "SELECT max(arrived_at) FROM passage_feed")
    )
    flow_rows = to_tuples(run_reference_sql(awkward_dir, "checkpoint_window_flow_job"))
    expected = [
        (f"SumCardOnWindowFlux|{window_end}|{card}", None, float(flux), None)
        for window_end, card, flux in flow_rows
    ]
    for window_end, road, speed, count in to_tuples(
        run_reference_sql(awkward_dir, "road_window_speed_job")
    ):
        age_seconds = (
            now - datetime.strptime(window_end, "%Y-%m-%d:%H:%M:%S")
        ).total_seconds()
        ttl = min(max(86400 - int(age_seconds), 0), 86400)
        key = f"SumReadAvgSpeed|{window_end}|{road}"
        expected += [(key, "avgSpeed", speed, ttl), (key, "sumCar", float(count), ttl)]
    exported = key_values.window_key_export(spark, awkward_dir, separator="|").collect()
    assert_same_rows(
        [(key, field, float(value), ttl) for key, field, value, ttl in exported],
        expected,
    )


def test_custom_separator_preserves_colon_between_day_and_card(spark, awkward_dir):
    separator_counts = defaultdict(set)
    for row in key_values.result_key_export(
        spark, awkward_dir, separator="|"
    ).collect():
        separator_counts[row.result_key.split("|")[0]].add(
            (row.result_key.count("|"), row.result_key.count(":"))
        )
    assert separator_counts == {
        "SumCardOnDayFlux": {(1, 1)},
        "SumRoadOnDayFlux": {(2, 0)},
    }


def test_pseudonym_export_drops_plates_and_fails_if_path_exists(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "export")
    passages_df = read_passages(spark, awkward_dir)
    pseudonyms.export_pseudonymised(passages_df, output_dir, "made-up salt")
    assert "car" not in spark.read.parquet(output_dir).columns
    with pytest.raises(AnalysisException, match="already exists"):
        pseudonyms.export_pseudonymised(passages_df, output_dir, "another made-up salt")
