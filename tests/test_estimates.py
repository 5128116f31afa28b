"""Compare approximate counts and quantiles with exact results."""

import pytest

from pitchledger.crosscheck import statement
from pitchledger.plans.leagues.jobs import approx_points_benchmarks
from pitchledger.plans.quality.jobs import (
    approx_load_delay_quantiles,
    approx_monthly_coverage,
)
from tests.builders import collect_sorted_rows
from tests.comparison import run_query


@pytest.fixture(params=["sample_dir", "unruly_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query_name, key_length):
    rows = (
        tuple(row.values())
        for row in run_query(data_dir, statement(query_name)).to_pylist()
    )
    return {row[:key_length]: row[key_length:] for row in rows}


def assert_quantiles(values, estimates, probabilities, tolerance):
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert estimate in values
        assert sum(value < estimate for value in values) <= (
            probability + tolerance
        ) * len(values)
        assert sum(value <= estimate for value in values) >= (
            probability - tolerance
        ) * len(values)


def test_coverage_is_within_five_percent(spark, data_dir):
    exact = query_exact_results(data_dir, "exact_monthly_coverage", 3)
    estimated = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(approx_monthly_coverage(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for period, (row_count, *distinct_counts) in exact.items():
        assert estimated[period][0] == row_count
        assert estimated[period][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)


def test_load_delay_quantiles_are_within_half_a_percent(spark, data_dir):
    exact = query_exact_results(data_dir, "monthly_load_delays", 2)
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_load_delay_quantiles(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for month, (row_count, *quantiles, max_delay) in estimated.items():
        [delays] = exact[month]
        assert (row_count, max_delay) == (len(delays), max(delays))
        assert_quantiles(delays, quantiles, (0.5, 0.9, 0.99), 0.005)


def test_points_benchmarks_are_within_one_percent(spark, data_dir):
    exact = query_exact_results(data_dir, "points_by_games_played", 1)
    estimated = {
        row[:1]: row[1:]
        for row in collect_sorted_rows(approx_points_benchmarks(spark, data_dir))
    }
    assert estimated.keys() == exact.keys()
    for played, (standing_count, *quantiles) in estimated.items():
        [points] = exact[played]
        assert standing_count == len(points)
        assert_quantiles(points, quantiles, (0.1, 0.5, 0.9), 0.01)
