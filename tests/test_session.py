"""Tests for running actions concurrently and applying defaults without overriding user config."""

import threading
import time

import pytest

from tillsift.session import run_concurrently, apply_default_settings


def test_tasks_run_concurrently_and_results_keep_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count(n):
        barrier.wait()
        return spark.range(n).count()

    assert run_concurrently(spark, lambda: count(5), lambda: count(2)) == [5, 2]


def test_exception_is_raised_only_after_all_tasks_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(time.sleep(0.3))
        )
    assert completed


def test_defaults_do_not_override_user_settings(spark):
    defaults = {"spark.sql.shuffle.partitions": "99", "spark.tillsift.example": "1"}
    assert apply_default_settings(spark, defaults) == ["spark.tillsift.example"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
