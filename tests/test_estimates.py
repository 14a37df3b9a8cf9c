"""Tests that approximate queries match exact results within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from tillwatch.plain_sql import load_statement
from tillwatch.plans import queries
from tillwatch.streaming.queries import approx_active_users_stream


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def index_by_key(table, *keys):
    def make_key(row):
        return tuple(str(row[name]).removesuffix("+00:00") for name in keys)

    return {make_key(row): row for row in table.to_pylist()}


def assert_close_counts(actual, expected, column):
    estimated, exact = (
        np.array([rows[key][column] for key in actual]) for rows in (actual, expected)
    )
    errors = np.abs(estimated - exact)
    assert (errors > np.maximum(0.05 * exact, 2)).sum() <= 0.01 * len(exact)
    assert (errors <= np.maximum(0.15 * exact, 5)).all()


def test_latency_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_sql = f"""
        SELECT grain, period_start, list_sort(list(latency_ms)) AS latencies
        FROM (
            SELECT latency_ms, unnest(['minute', 'hour', 'all']) AS grain,
                   date_trunc(unnest(['minute', 'hour', NULL]), arrival_ts) AS period_start
            FROM ({load_statement("valid_events")})
        )
        GROUP BY ALL
    """
    keys = ("grain", "period_start")
    expected = index_by_key(run_sql(exact_sql, folder), *keys)
    actual = index_by_key(
        queries.approx_latency_percentiles(spark, folder).toArrow(), *keys
    )
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        latencies = expected[key]["latencies"]
        count = len(latencies)
        assert row["latency_count"] == count
        for percentile in (50, 95, 99):
            low = max(0, int(count * (percentile - 0.5) / 100) - 1)
            high = min(count - 1, int(count * (percentile + 0.5) / 100) + 1)
            assert latencies[low] <= row[f"p{percentile}"] <= latencies[high]


def test_distinct_users_per_day_month_and_overall(spark, folder):
    exact_sql = f"""
        SELECT merchant_id, grain, period_start, count(*) AS n,
               count(DISTINCT user_id) AS user_estimate
        FROM (
            SELECT *, unnest(['day', 'month', 'all']) AS grain,
                   unnest([txn_date, date_trunc('month', txn_date)::DATE, NULL]) AS period_start
            FROM ({load_statement("timed_history")})
        )
        WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
        GROUP BY ALL
    """
    keys = ("merchant_id", "grain", "period_start")
    expected = index_by_key(run_sql(exact_sql, folder), *keys)
    actual = index_by_key(queries.approx_distinct_users(spark, folder).toArrow(), *keys)
    assert {k: r["txn_count"] for k, r in actual.items()} == {
        k: r["n"] for k, r in expected.items()
    }
    assert_close_counts(actual, expected, "user_estimate")


def test_active_accounts_per_closed_window(spark, folder):
    exact_sql = f"""
        SELECT window_start, count(*) AS n, count(DISTINCT user_id) AS user_estimate,
               count(DISTINCT merchant_id) AS merchant_estimate
        FROM ({load_statement("valid_events")})
        WHERE window_end <= latest_arrival
        GROUP BY ALL
    """
    expected = index_by_key(run_sql(exact_sql, folder), "window_start")
    actual = index_by_key(
        approx_active_users_stream(spark, folder).toArrow(), "window_start"
    )
    assert {k: r["total_txns"] for k, r in actual.items()} == {
        k: r["n"] for k, r in expected.items()
    }
    for column in ("user_estimate", "merchant_estimate"):
        assert_close_counts(actual, expected, column)


def test_heavy_hitter_accounts_match_exact_results(spark, folder):
    exact_sql = """
        SELECT kind, id, count(*), (SELECT count(*) FROM txn_history) AS total
        FROM (
            SELECT unnest(['user', 'merchant']) AS kind, unnest([user_id, merchant_id]) AS id
            FROM txn_history
        )
        WHERE id IS NOT NULL
        GROUP BY kind, id
        HAVING 200 * count(*) >= total
    """
    expected = [tuple(row.values()) for row in run_sql(exact_sql, folder).to_pylist()]
    assert sorted(queries.approx_heavy_accounts(spark, folder).collect()) == sorted(
        expected
    )


def test_risk_percentiles_are_monotonic_and_within_half_a_percent(spark, folder):
    result = queries.approx_risk_percentile(spark, folder).toArrow().to_pandas()
    assert len(result) == run_sql("FROM txn_history", folder).num_rows
    assert result.risk_percentile.isna().equals(result.fraud_risk_score.isna())
    ranked = result.dropna(subset="fraud_risk_score").sort_values("fraud_risk_score")
    scores = ranked.fraud_risk_score
    percentiles = ranked.risk_percentile
    lower_bound = (scores.rank(method="min") - 1) / len(scores)
    upper_bound = scores.rank(method="max", pct=True)
    assert percentiles.between(lower_bound - 0.005, upper_bound + 0.005).all()
    assert percentiles.is_monotonic_increasing
    assert (percentiles.groupby(scores).agg(pd.Series.nunique) == 1).all()
