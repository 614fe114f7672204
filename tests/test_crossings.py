"""Test shuffle size when deduplicating crossings."""

from gantryflow.operators.repeats import split_duplicate_candidates
from gantryflow.plans.quality.duplicates import deduplicate_crossings
from gantryflow.session import default_settings
from gantryflow.sources.dataset import read_passages
from tests import made_up
from tests.shuffles import make_traffic_burst_tables, count_shuffled_rows


def test_reads_are_shuffled_once_with_auto_broadcast_disabled(spark, tmp_path):
    rows = make_traffic_burst_tables(1000, 40_000)["passages"]
    passages_df = read_passages(
        spark, made_up.write_tables(tmp_path, passages=rows + rows[::50])
    )
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(rows)
            < count_shuffled_rows(spark, lambda: deduplicate_crossings(passages_df))
            < 2 * len(rows)
        )


def test_hot_key_duplicates_are_not_shuffled_to_one_task(spark):
    df = spark.range(200_000).selectExpr("'A' AS key", "least(id, 100) AS second")
    unique_df, candidates_df = split_duplicate_candidates(df, ["key"], "second")
    assert count_shuffled_rows(spark, lambda: unique_df.union(candidates_df)) <= 100
    assert (
        unique_df.count() > 90 and unique_df.count() + candidates_df.count() == 200_000
    )
    assert unique_df.filter("second = 100").isEmpty()
