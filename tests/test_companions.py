"""Test that companion detection is exact in dense traffic and does not shuffle incidental co-occurrences."""

import pytest

from gantryflow.operators import tile_join
from gantryflow.plans.watch.companions import find_companions, watchlist_companions
from gantryflow.sources.dataset import read_passages, read_table
from tests import made_up
from tests.compare import assert_same_table, run_reference_sql
from tests.shuffles import make_traffic_burst_tables, count_shuffled_rows


@pytest.fixture(scope="module")
def rush_dirs(tmp_path_factory):
    return [
        made_up.write_tables(
            tmp_path_factory.mktemp("rush"),
            **make_traffic_burst_tables(num_plates, 200)
        )
        for num_plates in (500, 2000)
    ]


def test_shuffle_size_scales_linearly_with_traffic(spark, rush_dirs):
    small_count, large_count = (
        count_shuffled_rows(spark, lambda: watchlist_companions(spark, data_dir))
        for data_dir in rush_dirs
    )
    assert 0 < large_count < 4.2 * small_count


def test_small_block_and_batch_sizes_do_not_change_results(
    spark, rush_dirs, monkeypatch
):
    monkeypatch.setattr(tile_join, "BLOCK_READS", 100)
    monkeypatch.setattr(tile_join, "_PARCEL_READS", 40)
    data_dir = rush_dirs[0]
    companions_df = find_companions(
        read_passages(spark, data_dir),
        read_table(spark, data_dir, "watchlist"),
        crowd=3,
    )
    assert_same_table(
        companions_df, run_reference_sql(data_dir, "watchlist_companions")
    )
