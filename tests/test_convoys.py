"""Test that convoy detection is exact in dense traffic and does not shuffle incidental co-occurrences."""

import pytest

from gantryflow.plans.watch import convoys
from gantryflow.sources.dataset import read_passages
from tests import made_up
from tests.compare import assert_same_table, run_reference_sql
from tests.shuffles import make_traffic_burst_tables, count_shuffled_rows


@pytest.fixture(scope="module")
def rush_dirs(tmp_path_factory):
    return [
        made_up.write_tables(
            tmp_path_factory.mktemp("rush"),
            **make_traffic_burst_tables(num_plates, 1500),
        )
        for num_plates in (500, 2000)
    ]


def test_convoy_pairs_shuffle_size_scales_linearly_with_traffic(spark, rush_dirs):
    small_count, large_count = (
        count_shuffled_rows(spark, lambda: convoys.convoy_pairs(spark, data_dir))
        for data_dir in rush_dirs
    )
    assert 0 < large_count < 4.2 * small_count


def test_convoy_pairs_match_reference_with_multiple_cameras_and_skewed_plates(
    spark, tmp_path
):
    passages = make_traffic_burst_tables(120, 30)["passages"]
    second_camera_reads = [
        {**row, "passage_id": 10**4 + row["passage_id"], "camera_id": "1 south"}
        for row in passages[::5]
    ]
    hot_plate_reads = [
        {**row, "passage_id": 10**5 + i, "car": f"STUCK{i % 5}"}
        for i, row in enumerate(passages[:150])
    ]
    data_dir = made_up.write_tables(
        tmp_path, passages=passages + second_camera_reads + hot_plate_reads
    )
    expected = run_reference_sql(data_dir, "convoy_pairs")
    assert expected.num_rows > 1000
    assert_same_table(
        convoys.find_convoy_pairs(read_passages(spark, data_dir), crowd=3), expected
    )


def test_convoy_groups_shuffle_size_scales_linearly_with_traffic(spark, rush_dirs):
    small_count, large_count = (
        count_shuffled_rows(spark, lambda: convoys.convoy_groups(spark, data_dir))
        for data_dir in rush_dirs
    )
    assert 0 < large_count < 4.2 * small_count
