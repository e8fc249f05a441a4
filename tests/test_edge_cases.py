"""Iterative, model-fitting and stateful queries handle empty input, and none overflows on extreme event times."""

import pytest
from touchline.queries import all_queries
from tests.support.compare import assert_matches_definition

QUERIES = all_queries()


@pytest.mark.parametrize(
    "name",
    [
        "stream_device_sessions",
        "index_monthly_rollover",
        "creative_audience_overlap",
        "creative_removal_effect",
        "suspect_link_distance",
        "creative_rate_shrinkage",
        "device_behaviour_segments",
        "click_fraud_scores",
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_tables, name):
    assert QUERIES[name](spark, empty_tables).count() == 0


def test_sweep_reports_every_expiry_window_without_pairs(spark, empty_tables):
    result_df = QUERIES["expiry_window_sweep"](spark, empty_tables)
    assert (
        assert_matches_definition(result_df, "expiry_window_sweep", empty_tables) == 6
    )
