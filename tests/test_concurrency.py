"""Tests for running Spark actions concurrently."""

import threading
from functools import partial

import pytest

from tillwatch.concurrency import run_concurrently


def test_actions_inherit_isolated_copies_of_local_properties(spark):
    sc = spark.sparkContext
    write_barrier = threading.Barrier(2, timeout=60)

    def extend_label(suffix):
        sc.setLocalProperty("test.label", sc.getLocalProperty("test.label") + suffix)
        write_barrier.wait()
        return sc.getLocalProperty("test.label")

    sc.setLocalProperty("test.label", "job ")
    labels = run_concurrently(
        spark, partial(extend_label, "a"), partial(extend_label, "b")
    )
    assert labels == ["job a", "job b"]


def test_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
