"""Edge case tests for the batch reports, with hand-computed expected results."""

import random

import pytest

from tests.builders import (
    append_parquet_file,
    at,
    make_event,
    make_dataframe,
    iso_timestamp,
    make_payment,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql
from tillwatch.plans import features, latency, network, queries, runs, score_reports
from tillwatch.plans.spend_baseline import robust_spend_baseline
from tillwatch.plans.velocity import user_velocity
from tillwatch.sources.tables import EVENTS, HISTORY, SENDS

HOUR, DAY = 3_600, 86_400


@pytest.mark.parametrize(
    ("limit", "expected"),
    [(2, [(1, 3)]), (3, [(1, 7), (4, 7)]), (4, [(1, None), (4, None), (8, None)])],
)
def test_failure_cutoff_stops_run_at_retry_limit(spark, limit, expected):
    amounts = [1.0, None, None, 1.0, None, None, None, 1.0]
    events = make_dataframe(
        spark,
        EVENTS,
        [make_event(seq, 0, amount=a) for seq, a in enumerate(amounts, 1)],
    )
    assert (
        collect_sorted_tuples(runs.failure_cutoff(events, limit), "seq", "stop_seq")
        == expected
    )


def test_consumer_stall_must_exceed_both_two_second_thresholds(spark):
    events = make_dataframe(
        spark,
        EVENTS,
        [make_event(n, second) for n, second in enumerate([0, 2, 10, 20])],
    )
    send_times = [2, 8, 10.5, 17.999999]
    sends = make_dataframe(
        spark, SENDS, [(n, 1, at(second), None) for n, second in enumerate(send_times)]
    )
    assert collect_sorted_tuples(
        runs.consumer_stalls(events, sends), "gap_s", "sends_in_gap", "cause"
    ) == [
        (8, 0, "producer_idle"),
        (10, 2, "consumer_stalled"),
    ]


def test_backlog_levels(spark):
    arrivals = [15] * 9_000 + [25] + [35] * 999
    events = make_dataframe(
        spark,
        EVENTS,
        [make_event(n, second, made=0) for n, second in enumerate(arrivals)],
    )
    assert collect_sorted_tuples(
        latency.backlog_depth(events), "backlog", "backlog_level"
    ) == [
        (0, "ok"),
        (999, "ok"),
        (1_000, "warning"),
        (10_000, "full"),
    ]


def test_velocity_windows_exclude_payments_at_lower_bound(spark):
    payments = [(0, 1, 0.125), (HOUR, 2, None), (DAY, 2, None), (DAY, None, None)]
    rows = [
        make_payment(timestamp=iso_timestamp(s), merchant_id=m, amount=amount)
        for s, m, amount in payments
    ]
    velocity = user_velocity(make_dataframe(spark, HISTORY, rows))
    columns = (
        "event_ts",
        "txn_count_1h",
        "txn_count_24h",
        "spend_24h",
        "merchant_count_24h",
    )
    assert collect_sorted_tuples(velocity, *columns) == [
        (at(0), 1, 1, 0.13, 1),
        (at(HOUR), 1, 2, 0.13, 2),
        (at(DAY), 2, 3, None, 1),
        (at(DAY), 2, 3, None, 1),
    ]


def test_top_risk_transactions_keeps_all_ties_at_cutoff(spark):
    rows = [make_payment(amount=amount) for amount in [90.0] + [50.0] * 30 + [1.0]]
    top = score_reports.top_risk_transactions(
        features.score_transactions(make_dataframe(spark, HISTORY, rows))
    )
    assert (
        collect_sorted_tuples(top, "risk_rank", "amount")
        == [(1, 90.0)] + [(2, 50.0)] * 30
    )


def test_subtotals_expand_aggregates_instead_of_user_rows(spark, odd_dir, capsys):
    queries.fraud_rate_breakdown(spark, odd_dir).explain()
    (expand_node,) = (
        line for line in capsys.readouterr().out.splitlines() if "Expand" in line
    )
    assert "user_id" not in expand_node


def test_subtotals_count_distinct_users_with_nulls_and_duplicates(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        make_payment(
            user_id=rng.choice([None, 1, rng.randrange(60), rng.randrange(60)]),
            category=rng.choice([None, "", "travel", "Travel"]),
            country=rng.choice([None, "", "US"]),
            amount=rng.choice([None, 1.0, 50.0, 5_000.0]),
            is_fraud=rng.choice([None, 0, 1]),
        )
        for _ in range(400)
    ]
    append_parquet_file(tmp_path, HISTORY, rows + rows[:50])
    breakdown = queries.fraud_rate_breakdown(spark, tmp_path)
    assert_matches_sql(breakdown, "fraud_rate_breakdown", tmp_path)


def test_outlier_trimming_keeps_equal_amounts_and_stops_after_ten_iterations(spark):
    amounts_by_user = {
        1: [0.1] * 37,
        2: [5.0],
        3: [1.0] * 30 + [10.0**power for power in range(1, 13)],
    }
    rows = [
        make_payment(user_id=user, amount=a)
        for user, amounts in amounts_by_user.items()
        for a in amounts
    ]
    baseline = robust_spend_baseline(make_dataframe(spark, HISTORY, rows))
    assert collect_sorted_tuples(
        baseline, "user_id", "kept_count", "max_kept_amount", "rounds"
    ) == [
        (1, 37, 0.1, 0),
        (2, 1, 5.0, 0),
        (3, 32, 100.0, 10),
    ]


def test_fraud_rings_are_transitive_and_respect_hour_boundaries(spark):
    frauds = [
        (5, 1, 0),
        (3, 1, HOUR - 1),
        (3, 2, DAY),
        (9, 2, DAY),
        (9, 3, 0),
        (7, 1, HOUR),
    ]
    rows = [
        make_payment(user_id=u, merchant_id=m, timestamp=iso_timestamp(s), is_fraud=1)
        for u, m, s in frauds
    ]
    rings = network.fraud_rings(make_dataframe(spark, HISTORY, rows))
    assert collect_sorted_tuples(rings) == [(3, 3, 3, 5), (5, 3, 3, 5), (9, 3, 3, 5)]


def test_fraud_risk_propagation_single_step(spark):
    rows = [
        make_payment(user_id=1, is_fraud=1),
        make_payment(user_id=2),
        make_payment(user_id=2, is_fraud=None),
    ]
    risk_scores = network.fraud_risk_propagation(
        make_dataframe(spark, HISTORY, rows), steps=1
    )
    assert dict(
        collect_sorted_tuples(risk_scores, "account_id", "propagated_risk")
    ) == pytest.approx({1: 0.15 + 0.85 / 2, 2: 0.85 / 2, 10: 0.15 / 2 + 0.85 / 3})
