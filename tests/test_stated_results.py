"""Tests that every report with a reference SQL query returns the same result as that query."""

import pytest

from gantryflow import plain_sql
from gantryflow.catalog import REPORTS
from tests.compare import assert_same_table, run_reference_sql

REPORTS_WITH_REFERENCE_SQL = sorted(plain_sql.names() & set(REPORTS))


@pytest.mark.parametrize("name", REPORTS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_cases(
    spark, awkward_dir, side_by_side, request, name
):
    def check_report(name):
        expected = run_reference_sql(awkward_dir, name)
        assert expected.num_rows > 0
        assert_same_table(REPORTS[name](spark, awkward_dir), expected)

    side_by_side(request, check_report)


@pytest.mark.parametrize("name", REPORTS_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_realistic_traffic(
    spark, sample_dir, side_by_side, request, name
):
    side_by_side(
        request,
        lambda name: assert_same_table(
            REPORTS[name](spark, sample_dir), run_reference_sql(sample_dir, name)
        ),
    )


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_handles_empty_tables(spark, empty_dir, side_by_side, request, name):
    def check_report(name):
        result_df = REPORTS[name](spark, empty_dir)
        if name in REPORTS_WITH_REFERENCE_SQL:
            assert_same_table(result_df, run_reference_sql(empty_dir, name))
        else:
            assert result_df.collect() == []

    side_by_side(request, check_report)
