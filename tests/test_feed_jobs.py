"""Tests for the repair, restatement and model refresh jobs: validation, failures and reruns."""

import pyarrow.parquet as pq
import pytest

from tests import by_hand
from tests.support import (
    assert_rows,
    frame,
    message,
    make_order,
    read_table_rows,
    to_tuples,
)
from tillsift.errors import UnusableDataError, VerificationError
from tillsift.jobs import repair, restatement
from tillsift.jobs.refresh import refresh_model
from tillsift.models.amount import AmountModel
from tillsift.models.store import ModelStore
from tillsift.operators.repair import repaired
from tillsift.plans import contamination, feed
from tillsift.schema import ORDER_COLUMNS


def sales(spark, ids, price):
    rows = [make_order(n, float(price * (n % 7)), quantity=n % 7) for n in ids]
    return frame(spark, rows, "order_rows")


def make_feed_df(spark, ids, price):
    rows = [message(n, n, float(price * (n % 7)), quantity=n % 7) for n in ids]
    return frame(spark, rows, "order_feed")


def test_repair_overwrites_on_rerun_and_is_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        contamination.amount_repair_job(spark, odd_dir, str(tmp_path))
    path = f"{tmp_path}/current/orders"
    assert pq.read_table(path).num_rows == len(read_table_rows(odd_dir, "order_rows"))
    repaired_df = spark.read.parquet(path).select(*ORDER_COLUMNS)
    assert_rows(
        repaired(repaired_df).select(*ORDER_COLUMNS),
        to_tuples(repaired_df),
        tolerance=0,
    )


def test_repair_handles_all_null_amounts_and_fails_on_row_loss(
    spark, tmp_path, monkeypatch
):
    orders = frame(
        spark, [make_order(1, None), make_order(2, None, quantity=None)], "order_rows"
    )
    assert_rows(
        repair.repair_orders(orders, str(tmp_path)),
        [("가온", "악기", 2, 1, 0, 1, 1e3, 0.0)],
    )
    monkeypatch.setattr(
        repair, "repaired", lambda df: repaired(df).where("order_id = 1")
    )
    with pytest.raises(VerificationError, match="2 orders were read, but 1 written"):
        repair.repair_orders(orders, str(tmp_path))
    assert pq.read_table(f"{tmp_path}/current/orders").num_rows == 2


def test_failed_restatement_writes_no_output(spark, tmp_path, monkeypatch):
    stored_df = sales(spark, [1], 10)
    original_clean = restatement.clean
    with pytest.raises(UnusableDataError, match="no valid value"):
        null_amount_feed = frame(spark, [message(1, 1, None)], "order_feed")
        restatement.restate_summary(stored_df, null_amount_feed, str(tmp_path))
    monkeypatch.setattr(
        restatement,
        "clean",
        lambda *args: original_clean(*args).where("cause != 'added'"),
    )
    with pytest.raises(VerificationError, match="new counts add up to 1, kept rows: 2"):
        restatement.restate_summary(
            stored_df, make_feed_df(spark, [2], 10), str(tmp_path)
        )
    assert not list(tmp_path.rglob("*.parquet"))


def test_both_models_are_evaluated_on_latest_holdout_messages(spark, data_dir):
    stored_rows = read_table_rows(data_dir, "order_rows")
    messages = sorted(
        read_table_rows(data_dir, "order_feed"),
        key=lambda x: (x["sent_at"], x["feed_id"]),
    )
    latest_by_id = {row["order_id"]: row for row in messages}
    merged_rows = [
        row for row in stored_rows if row["order_id"] not in latest_by_id
    ] + list(latest_by_id.values())
    lower, upper = by_hand.fence(by_hand.finite_amounts(stored_rows))

    def select_split(rows, is_holdout):
        complete_rows = [
            x for x in rows if None not in (x["quantity"], x["unit_price"], x["amount"])
        ]
        return [
            x
            for x in complete_rows
            if lower <= x["amount"] <= upper and (x["order_id"] % 5 == 0) == is_holdout
        ]

    test_rows = select_split(latest_by_id.values(), True)
    baseline_predictions = [row["quantity"] * row["unit_price"] for row in test_rows]
    actual = feed.model_refresh_job(spark, data_dir).collect()
    train_sizes = [
        ("previous", len(select_split(stored_rows, False))),
        ("refreshed", len(select_split(merged_rows, False))),
    ]
    assert [row[:3] for row in actual] == [
        (*size, len(test_rows)) for size in train_sizes
    ]
    baseline_r2 = by_hand.r_squared(
        baseline_predictions, by_hand.finite_amounts(test_rows)
    )
    assert min(row.r2 for row in actual) > baseline_r2 - 0.05
    assert [row for row in actual if row.in_use] == [
        max(actual, key=lambda row: row.r2)
    ]


def test_model_is_replaced_only_if_outperformed_and_save_succeeds(
    spark, tmp_path, monkeypatch
):
    store = ModelStore(spark, str(tmp_path))
    stored_df = sales(spark, range(200), 100)
    tied_result = refresh_model(
        stored_df, make_feed_df(spark, range(0, 200, 5), 100), store
    )
    assert_rows(
        tied_result.select("model", "in_use"),
        [("previous", True), ("refreshed", False)],
    )

    discounted_feed = make_feed_df(spark, range(300), 70)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AmountModel, "save", lambda *args: 1 / 0)
        refresh_model(stored_df, discounted_feed, store)
    assert store.load().train_rows == 160
    assert (
        refresh_model(stored_df, discounted_feed, store).where("in_use").first().model
        == "refreshed"
    )
    assert store.load().train_rows == 240

    with pytest.raises(UnusableDataError, match="no R²"):
        refresh_model(stored_df, make_feed_df(spark, [5], 100), store)
    with pytest.raises(UnusableDataError, match="at least 100"):
        refresh_model(
            sales(spark, range(50), 100), make_feed_df(spark, [5], 100), store
        )
