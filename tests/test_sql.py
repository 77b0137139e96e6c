"""Free SQL over the chart tables gives what DuckDB gives for the same text."""

from __future__ import annotations

from oracle import assert_same_rows

from chartlake.plans.sql import ENTRIES_PER_PERIOD, run_sql


def test_report_with_bound_parameter(spark, sf_small):
    result = run_sql(spark, sf_small, ENTRIES_PER_PERIOD, {"market": "es"})
    assert not result.isEmpty()
    assert_same_rows(result, ENTRIES_PER_PERIOD.replace(":market", "'es'"), sf_small)


def test_parameters_are_values_not_text(spark, sf_small):
    # A made-up title that would end the text early if it were pasted into the query.
    title = "x' OR '1' = '1"
    assert run_sql(spark, sf_small, "SELECT * FROM spotify_daily WHERE track_name = :title", {"title": title}).isEmpty()
