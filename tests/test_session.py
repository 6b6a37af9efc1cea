"""Tests for concurrent step execution."""

from threading import Barrier

import pytest

from slatehouse.session import run_concurrently


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    start_barrier, counts = Barrier(2, timeout=30), []

    def raise_error():
        start_barrier.wait()
        raise OSError("disk full")

    def count_rows():
        start_barrier.wait()
        counts.append(spark.range(5).count())

    with pytest.raises(OSError, match="disk full"):
        run_concurrently(spark, raise_error, count_rows)
    assert counts == [5]
