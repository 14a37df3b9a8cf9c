"""Tests that compare the skew-safe operators to brute-force results and check their query plans."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.builders import at, make_dataframe, collect_sorted_tuples
from tillwatch import settings
from tillwatch.operators import ranking
from tillwatch.operators.auc import area_under_roc
from tillwatch.operators.components import connected_components
from tillwatch.operators.lookup import lookup_join
from tillwatch.operators.percentiles import exact_percentiles, recent_percentiles
from tillwatch.operators.ranking import first_deliveries, prune_old_events
from tillwatch.operators.rolling import RollingSample
from tillwatch.operators.running import (
    running_count_if,
    running_max,
    running,
    running_sum,
)
from tillwatch.operators.search import with_bucket_index
from tillwatch.operators.slicing import slice_skewed_keys
from tillwatch.operators.staging import stage
from tillwatch.sources.tables import EVENTS

LATENCY_SCHEMA = "category string, arrival_ts timestamp, seq bigint, latency_us bigint"


@pytest.fixture
def without_coalescing(spark):
    with settings.overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="module")
def skewed():
    """Return (id, key, place, value) rows. Half have a null key, and half of those tie on place."""
    rng = random.Random(1)
    return [
        (
            row_id,
            None if row_id % 2 else rng.choice([1, 1, 1, 1, 2, rng.randrange(50)]),
            0 if row_id % 4 == 1 else rng.randrange(-20, 300),
            rng.choice([None, rng.randrange(-9, 99)]),
        )
        for row_id in range(1_200)
    ]


@pytest.fixture(scope="module")
def skewed_frame(spark, skewed):
    return make_dataframe(
        spark, "id bigint, key bigint, place bigint, value bigint", skewed
    )


def largest_task_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def expected_percentiles(latencies_us):
    sorted_us = sorted(latencies_us)
    return tuple(
        sorted_us[len(sorted_us) * percent // 100] / 1_000 for percent in (50, 95, 99)
    )


def test_stage_reports_row_count_and_size_including_strings(spark):
    staged = stage(
        make_dataframe(spark, "id bigint, note string", [(1, "x" * 10_000), (2, None)])
    )
    assert staged.row_count == 2
    assert 10_000 < staged.size_bytes < 10_100


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    ("keys", "order", "earlier_only"),
    [
        (["key"], ["place"], False),
        (["key"], ["place"], True),
        (["key"], ["place", "id"], True),
        ([], ["place"], False),
    ],
)
def test_running_aggregates_match_brute_force(
    skewed, skewed_frame, keys, order, earlier_only
):
    def sort_key(row):
        return (row[2], row[0])[: len(order)]

    def compute_expected(row):
        group = [other for other in skewed if not keys or other[1] == row[1]]
        ties = (
            []
            if earlier_only
            else [other for other in group if sort_key(other) == sort_key(row)]
        )
        window_rows = ties + [
            other for other in group if sort_key(other) < sort_key(row)
        ]
        values = [other[3] for other in window_rows if other[3] is not None]
        return (
            *row,
            len(window_rows),
            sum(values) if values else None,
            max(values, default=None),
        )

    value_col = F.col("value")
    aggregates = {
        "rows": running_count_if(),
        "total": running_sum(value_col),
        "largest": running_max(value_col),
    }
    result_df = running(
        skewed_frame, keys, order, aggregates, earlier_only=earlier_only
    )
    assert collect_sorted_tuples(result_df) == list(map(compute_expected, skewed))


@pytest.mark.usefixtures("as_if_huge", "without_coalescing")
@pytest.mark.parametrize("place", ["id", "0"], ids=["ordered rows", "exact copies"])
def test_running_distributes_skewed_key_across_partitions(spark, place):
    df = spark.range(20_000, numPartitions=16).selectExpr(
        "7 AS key", f"{place} AS place"
    )
    result_df = stage(
        running(df, ["key"], ["place"], {"rows": running_count_if()})
    ).rows
    assert largest_task_share(result_df) < 0.6


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_join_matches_dict_lookup(spark, skewed, skewed_frame, how):
    labels = {None: "null", 0: "zero", 1: "one", 99: "unused"}
    lookup_df = make_dataframe(spark, "key bigint, label string", labels.items())
    expected = {
        "left": [(*row, labels.get(row[1])) for row in skewed],
        "inner": [(*row, labels[row[1]]) for row in skewed if row[1] in labels],
        "semi": [row for row in skewed if row[1] in labels],
        "anti": [row for row in skewed if row[1] not in labels],
    }
    assert (
        collect_sorted_tuples(lookup_join(skewed_frame, lookup_df, ["key"], how))
        == expected[how]
    )


@pytest.mark.usefixtures("as_if_huge", "without_coalescing")
def test_lookup_above_broadcast_threshold_distributes_duplicates_across_partitions(
    spark, capsys
):
    duplicates_df = stage(
        spark.range(4_000, numPartitions=16).selectExpr("id DIV 4000 AS key")
    ).rows
    joined_df = lookup_join(
        duplicates_df, spark.range(10).selectExpr("id AS key", "-id AS label"), ["key"]
    )
    joined_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert largest_task_share(stage(joined_df).rows) < 0.6


def test_redeliveries_are_dropped_before_shuffle(spark, odd_dir, capsys):
    first_deliveries(EVENTS.read(spark, odd_dir)).explain()
    _, _, pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_binary_search_counts_bounds_at_or_below_value(spark):
    bounds = [1, 3, 3, 4, 8]
    values_df = make_dataframe(
        spark, "value bigint", [(None,), *((value,) for value in range(10))]
    )

    def is_at_or_above_bound(index):
        return F.get(F.lit(bounds), index) <= F.col("value")

    bucketed_df = with_bucket_index(
        values_df, "passed", is_at_or_above_bound, len(bounds)
    )
    expected = [(value, sum(bound <= value for bound in bounds)) for value in range(10)]
    assert collect_sorted_tuples(bucketed_df) == [(None, 0), *expected]


def test_binary_search_plan_grows_at_most_linearly_with_steps(spark):
    def get_plan_length(steps):
        bucketed_df = with_bucket_index(
            spark.range(9), "passed", lambda index: index < F.col("id"), 2**steps - 1
        )
        filtered_df = bucketed_df.filter(F.col("passed") > 6)
        assert collect_sorted_tuples(filtered_df) == [(7, 7), (8, 8)]
        return len(filtered_df._jdf.queryExecution().optimizedPlan().toString())

    assert get_plan_length(8) < 2.5 * get_plan_length(4)


@pytest.mark.usefixtures("as_if_huge")
def test_slicing_plan_size_is_nearly_independent_of_sort_column_count(spark):
    staged = stage(
        spark.range(2_000).selectExpr("id DIV 4 AS day", "id DIV 2 AS hour", "id")
    )

    def get_plan_length(*order_cols):
        return len(
            slice_skewed_keys(staged, [], order_cols)
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )

    assert get_plan_length("day", "hour", "id") < 1.25 * get_plan_length("id")


def test_exact_percentiles_use_floor_index(spark):
    histogram = [
        ("pair", 1_000, 1),
        ("pair", 2_000, 1),
        ("ties", -5, 99),
        ("ties", 7, 1),
    ]
    histogram += [("hundred", millis * 1_000, 1) for millis in range(1, 101)]
    histogram_df = make_dataframe(
        spark, "name string, latency_us bigint, events bigint", histogram
    )
    assert collect_sorted_tuples(exact_percentiles(histogram_df, ["name"])) == [
        ("hundred", 51, 96, 100, 100),
        ("pair", 2, 2, 2, 2),
        ("ties", -0.005, -0.005, 0.007, 100),
    ]


def test_recent_percentiles_exclude_oldest_events(spark):
    events = [("a", at(seq // 3), seq, seq * 1_000) for seq in range(1, 10_006)]
    percentiles_df = recent_percentiles(
        make_dataframe(spark, LATENCY_SCHEMA, events), ["category"], 10_000
    )
    assert collect_sorted_tuples(percentiles_df) == [("a", 5_006, 9_506, 9_906)]


@pytest.mark.parametrize("last_n", [1, 7])
def test_rolling_sample_matches_brute_force(spark, last_n):
    rng = random.Random(last_n)
    seconds = [rng.choice([15, rng.randrange(300)]) for _ in range(200)]
    arrivals = sorted(
        (second, seq, rng.choice("aab"), rng.randrange(-50, 999))
        for seq, second in enumerate(seconds)
    )

    def get_sample(category, cutoff):
        return [row for row in arrivals if row[2] == category and row[0] < cutoff][
            -last_n:
        ]

    def compute_expected(window_start, category):
        latencies = [row[3] for row in get_sample(category, window_start + 10)]
        return (
            at(window_start),
            category,
            *expected_percentiles(latencies),
            len(latencies),
        )

    events_df = make_dataframe(
        spark, LATENCY_SCHEMA, [(c, at(s), seq, us) for s, seq, c, us in arrivals]
    )
    rolling = RollingSample(events_df, ["category"], 10, last_n)
    windows = sorted({(row[0] // 10 * 10, row[2]) for row in arrivals})
    assert collect_sorted_tuples(rolling.percentiles()) == [
        compute_expected(*window) for window in windows
    ]
    assert collect_sorted_tuples(rolling.tail(), "seq") == sorted(
        (r[1],) for c in "ab" for r in get_sample(c, 300)
    )


def test_rolling_sample_preaggregates_by_window_before_running_count(
    spark, monkeypatch
):
    input_row_counts = []

    def spy_running(df, *args, **kwargs):
        input_row_counts.append(stage(df).row_count)
        return running(df, *args, **kwargs)

    monkeypatch.setattr("tillwatch.operators.rolling.running", spy_running)
    events_df = make_dataframe(
        spark, LATENCY_SCHEMA, [("a", at(n / 100), n, n * 1_000) for n in range(3_000)]
    )
    with settings.overridden(spark, {settings.SHUFFLE_PARTITIONS_KEY: 200}):
        percentiles_df = RollingSample(events_df, ["category"], 10, 1_500).percentiles()
        assert collect_sorted_tuples(percentiles_df, "p50", "latency_count") == [
            (500, 1000),
            (1250, 1500),
            (2250, 1500),
        ]
        assert input_row_counts == [3]
        assert (
            percentiles_df.rdd.getNumPartitions()
            == spark.sparkContext.defaultParallelism
        )


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_window_fills_sample_with_duplicates_at_cutoff(spark):
    burst_events = [(None, at(5), n // 2, n // 2 * 1_000) for n in range(2_000)]
    events = [*burst_events, (None, at(15), 1_000, 0)]
    rolling = RollingSample(
        make_dataframe(spark, LATENCY_SCHEMA, events), ["category"], 10, 5
    )
    assert collect_sorted_tuples(rolling.percentiles()) == [
        (at(s), None, 998, 999, 999, 5) for s in (0, 10)
    ]
    assert collect_sorted_tuples(rolling.tail()) == events[-5:]


@pytest.mark.usefixtures("as_if_huge", "without_coalescing")
def test_get_latest_events_distributes_ties_across_partitions(
    spark, tmp_path, monkeypatch
):
    arrival_seconds = F.when(F.col("id") % 2 == 0, 10**6).otherwise(F.col("id"))
    events_df = spark.range(20_000).select(
        F.timestamp_seconds(arrival_seconds).alias("arrival_ts"),
        F.col("id").alias("seq"),
    )
    events_df.write.parquet(f"{tmp_path}/events")
    running_calls = []
    original_running = ranking.running
    monkeypatch.setattr(
        ranking,
        "running",
        lambda *args: running_calls.append(args) or original_running(*args),
    )

    latest_df = ranking.get_latest_events(spark.read.parquet(f"{tmp_path}/events"), 50)
    assert collect_sorted_tuples(latest_df, "recency", "seq") == [
        (n, 20_000 - 2 * n) for n in range(1, 51)
    ]
    candidates = stage(original_running(*running_calls[-1]))
    assert candidates.row_count == 10_000 and largest_task_share(candidates.rows) < 0.6
    scan_plan = running_calls[-1][0]._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(arrival_ts" in scan_plan and "Coalesce" not in scan_plan


def test_running_stages_only_rows_with_skewed_keys(spark, monkeypatch):
    staged_results = []
    monkeypatch.setattr(
        "tillwatch.operators.running.stage",
        lambda df: staged_results.append(stage(df)) or staged_results[-1],
    )
    with settings.overridden(spark, {settings.ROWS_PER_TASK_KEY: 500}):
        for skewed_row_count in (0, 3_000):
            df = spark.range(9_000).selectExpr(
                f"greatest(id + 1, {skewed_row_count}) AS key", "id"
            )
            assert (
                running(df, ["key"], ["id"], {"rows": running_count_if()}).count()
                == 9_000
            )
    assert [staged.row_count for staged in staged_results] == [3_000]


@pytest.mark.usefixtures("as_if_huge")
def test_pruning_keeps_latest_events_per_key_regardless_of_event_rate(spark):
    high_rate_events = [("fast", at(seq / 1_000), seq, seq) for seq in range(4_000)]
    low_rate_events = [("slow", at(second), -second, 0) for second in range(1, 6)]
    events_df = make_dataframe(
        spark, LATENCY_SCHEMA, high_rate_events + low_rate_events
    )
    pruned_df = prune_old_events(stage(events_df), ["category"], 3).rows
    assert (
        collect_sorted_tuples(pruned_df)
        == high_rate_events[-100:] + low_rate_events[-3:]
    )

    per_second_df = (
        RollingSample(events_df, ["category"], 1, 3)
        .percentiles()
        .filter("category = 'fast'")
    )
    assert collect_sorted_tuples(per_second_df, "p50") == [
        (0.998,),
        (1.998,),
        (2.998,),
        (3.998,),
    ]


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain_nodes = random.Random(3).sample(range(100_000), 100_000)
    star_edges = [(-1, leaf) for leaf in range(-200, -1)]
    edges = [*pairwise(chain_nodes), *star_edges, *star_edges, (-500, -500)]
    components_df = connected_components(
        make_dataframe(spark, "node bigint, neighbour bigint", edges)
    )
    summary_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert collect_sorted_tuples(summary_df.drop("component")) == [
        (-200, -1, 200),
        (0, 99_999, 100_000),
    ]


def test_auc_counts_ties_as_half(spark):
    rows = [(0.9, 1), (0.5, 1), (0.5, 0), (0.1, 0), (None, 1), (0.7, None)]
    scores_df = make_dataframe(spark, "score double, is_fraud bigint", rows)
    assert collect_sorted_tuples(area_under_roc(scores_df, "score")) == [
        (2, 2, 3.5 / 4)
    ]
