"""Tests for applying deliveries to stored tables: resumption, idempotency and minimal rewrites."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    append_parquet_file,
    make_dataframe,
    iso_timestamp,
    make_payment,
    collect_sorted_tuples,
)
from tests.comparing import assert_matches_sql
from tillwatch.operators import corrections
from tillwatch.operators.staging import stage
from tillwatch.plans import deliveries
from tillwatch.sources.tables import DELIVERIES, HISTORY

DAY = 86_400


@pytest.fixture
def history(spark, odd_dir):
    return HISTORY.read(spark, odd_dir)


@pytest.fixture
def delivered(spark, odd_dir):
    return DELIVERIES.read(spark, odd_dir)


def filter_first_deliveries(deliveries_df):
    return deliveries_df.filter(F.col("delivery_no") == 1)


def data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def test_merge_resumes_after_last_applied_delivery(
    spark, history, delivered, odd_dir, tmp_path
):
    table = deliveries.TransactionTable(spark, str(tmp_path))
    table.load(history)
    assert table.merge(filter_first_deliveries(delivered)) == [1]
    first_snapshot = collect_sorted_tuples(table.read())

    assert table.merge(delivered) == [2, 10]
    assert table.merge(delivered) == []
    assert_matches_sql(table.read(), "upsert_transactions", odd_dir)
    assert collect_sorted_tuples(table.read(as_of=1)) == first_snapshot


def test_compaction_preserves_rows(spark, history, delivered, odd_dir, tmp_path):
    table = deliveries.TransactionTable(spark, str(tmp_path))
    table.load(history)
    table.merge(filter_first_deliveries(delivered))
    table.compact()
    table.merge(delivered)
    table.compact()
    assert_matches_sql(table.read(), "upsert_transactions", odd_dir)
    with pytest.raises(ValueError, match="older than the last compaction"):
        table.merge(delivered.withColumn("delivery_no", F.lit(5)))


def test_incremental_refresh_matches_full_rebuild(
    spark, history, delivered, odd_dir, tmp_path
):
    table = deliveries.FeatureTable(spark, str(tmp_path))
    table.load(history)
    initial_snapshot = table.read()
    table.refresh(filter_first_deliveries(delivered))
    table.refresh(delivered)
    files_before_rerun = data_files(tmp_path)
    table.refresh(delivered)

    assert data_files(tmp_path) == files_before_rerun
    assert_matches_sql(table.read(), "refresh_fraud_features", odd_dir)
    assert_matches_sql(initial_snapshot, "fraud_features", odd_dir)


def test_late_delivery_is_applied_in_order_or_rejected(
    spark, history, delivered, odd_dir, tmp_path
):
    table = deliveries.FeatureTable(spark, str(tmp_path))
    table.load(history)
    table.refresh(filter_first_deliveries(delivered))
    table.refresh(delivered.filter("delivery_no = 10"))
    with pytest.raises(ValueError, match=r"deliveries \[10\] are needed again"):
        table.refresh(delivered.filter("delivery_no = 2"))
    table.refresh(delivered.filter("delivery_no > 1"))
    assert_matches_sql(table.read(), "refresh_fraud_features", odd_dir)


def test_refresh_merges_only_affected_users(
    spark, history, delivered, tmp_path, monkeypatch
):
    merge_inputs = []
    merge = corrections.apply_deliveries
    monkeypatch.setattr(
        corrections,
        "apply_deliveries",
        lambda *args: merge_inputs.append(args[0]) or merge(*args),
    )
    table = deliveries.FeatureTable(spark, str(tmp_path))
    table.load(history)
    table.refresh(delivered.filter("user_id = 5"))
    assert [set(collect_sorted_tuples(df, "user_id")) for df in merge_inputs] == [
        {(5,)}
    ]


def test_refresh_of_most_users_stages_table_once(spark, tmp_path, monkeypatch):
    history_rows = [
        make_payment(transaction_id=f"payment {n}", user_id=n % 4) for n in range(40)
    ]
    changes = [
        history_rows[n] | {"change_id": n, "delivery_no": 1, "amount": 1.0}
        for n in range(3)
    ]
    table = deliveries.FeatureTable(spark, str(tmp_path))
    staged = []
    table.load(make_dataframe(spark, HISTORY, history_rows))
    monkeypatch.setattr(
        deliveries, "stage", lambda df: staged.append(stage(df)) or staged[-1]
    )
    table.refresh(make_dataframe(spark, DELIVERIES, changes))
    assert [
        result.row_count for result in staged if "amount" in result.rows.columns
    ] == [40]


@pytest.mark.parametrize("whole_table", [(True, False), (False, True)])
def test_merge_strategies_preserve_nulls_and_duplicates(
    spark, tmp_path, monkeypatch, whole_table
):
    keys = [
        {"transaction_id": t, "user_id": u}
        for t in ("a", "b", None)
        for u in (None, 1, 2)
    ]
    history_rows = [
        make_payment(**key, merchant_id=n % 3 or None, amount=n / 2)
        for n, key in enumerate(keys)
    ]
    changes = [
        make_payment(**keys[0], delivery_no=1, amount=None, is_fraud=None),
        make_payment(**keys[4], delivery_no=1, amount=900.0, is_fraud=1),
        make_payment(**keys[4], delivery_no=2, merchant_id=None),
        make_payment(**keys[6], delivery_no=2),
        make_payment(user_id=3, delivery_no=2),
    ]
    append_parquet_file(tmp_path, HISTORY, history_rows * 2)
    append_parquet_file(
        tmp_path,
        DELIVERIES,
        [row | {"change_id": n} for n, row in enumerate(changes * 2)],
    )
    strategy_choices = iter(whole_table)
    monkeypatch.setattr(deliveries, "_own_most_rows", lambda *_: next(strategy_choices))

    table = deliveries.FeatureTable(spark, f"{tmp_path}/features")
    table.load(HISTORY.read(spark, tmp_path))
    table.refresh(filter_first_deliveries(DELIVERIES.read(spark, tmp_path)))
    table.refresh(DELIVERIES.read(spark, tmp_path))
    assert_matches_sql(table.read(), "refresh_fraud_features", tmp_path)


def test_existing_merchant_versions_are_not_rewritten(
    history, delivered, odd_dir, tmp_path
):
    deliveries.store_merchant_versions(
        history, filter_first_deliveries(delivered), str(tmp_path)
    )
    initial_files = data_files(tmp_path)
    versions = deliveries.store_merchant_versions(history, delivered, str(tmp_path))
    assert versions.numbers() == [0, 1, 2, 10]
    assert initial_files < data_files(tmp_path)
    assert_matches_sql(versions.read_numbered(), "merchant_profile_versions", odd_dir)


def test_backfill_rewrites_only_affected_date_partitions(spark, tmp_path):
    history_rows = [
        make_payment(transaction_id=f"day {day}", timestamp=iso_timestamp(day * DAY))
        for day in range(3)
    ]
    first_change = history_rows[0] | {
        "change_id": 1,
        "delivery_no": 1,
        "timestamp": iso_timestamp(DAY),
        "amount": 2.675,
    }
    table = deliveries.DailyTotals(spark, str(tmp_path))

    def backfill(changes):
        table.load(make_dataframe(spark, HISTORY, history_rows))
        table.update(make_dataframe(spark, DELIVERIES, changes))
        return collect_sorted_tuples(
            table.read(), "txn_date", "txn_count", "total_amount"
        )

    assert len(backfill([])) == 3
    (unaffected_file,) = data_files(tmp_path / "totals" / "txn_date=2024-01-03")
    expected = [(date(2024, 1, 2), 2, 12.68), (date(2024, 1, 3), 1, 10.0)]
    assert backfill([first_change]) == expected
    files_before_rerun = data_files(tmp_path)
    assert backfill([first_change]) == expected
    assert data_files(tmp_path) == files_before_rerun

    second_change = first_change | {
        "change_id": 2,
        "delivery_no": 2,
        "timestamp": iso_timestamp(4 * DAY),
    }
    assert [row[1:] for row in backfill([first_change, second_change])] == [
        (1, 10.0),
        (1, 10.0),
        (1, 2.68),
    ]
    assert unaffected_file.exists()


def test_correction_reaggregates_only_affected_date(spark, tmp_path, monkeypatch):
    history_rows = [
        make_payment(transaction_id=f"day {day}", timestamp=iso_timestamp(day * DAY))
        for day in range(9)
    ]
    table = deliveries.DailyTotals(spark, str(tmp_path))
    agg_inputs = []
    table.load(make_dataframe(spark, HISTORY, history_rows))
    aggregate = table._summed
    monkeypatch.setattr(
        table, "_summed", lambda df: agg_inputs.append(df) or aggregate(df)
    )
    table.update(
        make_dataframe(
            spark, DELIVERIES, [history_rows[4] | {"change_id": 1, "delivery_no": 1}]
        )
    )
    assert [collect_sorted_tuples(df, "transaction_id") for df in agg_inputs] == [
        [("day 4",)]
    ]
