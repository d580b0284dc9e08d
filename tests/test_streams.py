"""Streaming results match batch results regardless of batching, ordering, restarts or replays."""

import math
import random

import pytest
from pyspark.errors import StreamingQueryException

from tests import by_hand
from tests.support import (
    assert_matches_sql,
    assert_rows,
    message,
    make_order,
    settings,
    read_table_rows,
    to_tuples,
    utc_datetime,
    write_table,
)
from tillsift.errors import InputError
from tillsift.functions.inflation import list_amount
from tillsift.limits import BATCH_BYTES
from tillsift.models.evaluation import predict
from tillsift.models.store import ModelStore
from tillsift.operators.fences import Bounds
from tillsift.operators.mean_tests import COMPARED_REGIONS
from tillsift.plans import feed, feed_sql
from tillsift.sources import storage
from tillsift.sources.tables import read_table, stream_table
from tillsift.sources.versions import AppendOnlyTable, Versions
from tillsift.streaming import sinks
from tillsift.streaming.feed import live_group_totals


@pytest.fixture
def in_pieces(spark, odd_dir, tmp_path, monkeypatch):
    """Run a streaming query over a shuffled table in three batches, restarting before each.

    The second batch fails right after publishing output, which forces it to be replayed.
    """
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    tables_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    write_table(tables_dir, "order_rows", read_table_rows(odd_dir, "order_rows"))
    write_text = storage.write_text

    def write_then_fail(*args):
        write_text(*args)
        raise OSError("stopped")

    def run(query, table="order_feed", inject_failure=True):
        rows = read_table_rows(odd_dir, table)
        random.Random(3).shuffle(rows)
        for batch_id in range(3):
            write_table(tables_dir, table, rows[batch_id::3], str(batch_id))
            if inject_failure and batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(storage, "write_text", write_then_fail)
                    query(spark, str(tables_dir), output_dir)
            result_df = query(spark, str(tables_dir), output_dir)
        return result_df

    return run


@pytest.fixture(scope="module")
def counted(odd_dir):
    """Return the deduplicated messages with amounts within the stored orders' IQR bounds."""
    amounts = [row["amount"] for row in read_table_rows(odd_dir, "order_rows")]
    lower, upper = by_hand.fence(
        [x for x in amounts if x is not None and not math.isnan(x)]
    )
    messages = {
        row["feed_id"]: row for row in read_table_rows(odd_dir, "order_feed")
    }.values()
    return [
        x for x in messages if x["amount"] is not None and lower <= x["amount"] <= upper
    ]


@pytest.mark.parametrize(
    "query",
    [
        feed.stream_group_totals,
        feed.stream_quality_monitor,
        feed.stream_latest_orders,
        feed.stream_corrected_monthly_trend,
    ],
)
def test_streaming_result_matches_batch_sql(in_pieces, odd_dir, query):
    assert_matches_sql(
        in_pieces(query), odd_dir, getattr(feed_sql, query.__name__.upper())
    )


def test_late_messages_are_aggregated_and_stored_separately(
    spark, in_pieces, odd_dir, counted, tmp_path
):
    assert_matches_sql(
        in_pieces(feed.stream_daily_totals), odd_dir, feed_sql.STREAM_DAILY_TOTALS
    )
    dated_rows = [row for row in counted if row["order_date"]]
    late_ids = [
        (x["feed_id"],)
        for x in dated_rows
        if (x["sent_at"].date() - x["order_date"]).days > 7
    ]
    assert_rows(
        AppendOnlyTable(spark, f"{tmp_path}/output/late_messages")
        .read()
        .select("feed_id"),
        late_ids,
    )


def test_daily_ttest_uses_cumulative_messages(in_pieces, counted):
    region_rows = [row for row in counted if row["region"] in COMPARED_REGIONS]
    expected = []
    for day in {row["sent_at"].date() for row in region_rows}:
        cumulative_rows = [row for row in region_rows if row["sent_at"].date() <= day]
        samples = (
            [x["amount"] for x in cumulative_rows if x["region"] == region]
            for region in COMPARED_REGIONS
        )
        *stats, _, pvalue, _, _ = by_hand.welch_t_test(*samples)
        expected.append((day, *stats, pvalue))
    assert_rows(in_pieces(feed.stream_region_ttest), expected, 1e-6)


def test_saved_model_scores_each_message_exactly_once(
    spark, in_pieces, odd_dir, tmp_path
):
    streamed_df = in_pieces(feed.stream_score_orders, inject_failure=False)
    model_store = ModelStore(spark, f"{tmp_path}/output/model")
    assert len(model_store.published()) == 1
    batch_df = predict(
        model_store.load(), read_table(spark, odd_dir, "order_feed").distinct()
    )
    assert_rows(streamed_df, to_tuples(batch_df.select(*streamed_df.columns)))

    _, upper = by_hand.fence(
        by_hand.finite_amounts(read_table_rows(odd_dir, "order_rows"))
    )
    inliers_df = batch_df.withColumn("listed", list_amount()).where(
        f"listed BETWEEN 0 AND {upper}"
    )
    assert (
        inliers_df.selectExpr("sum(abs(prediction - listed)) / sum(listed)").first()[0]
        < 0.15
    )

    # Simulate a crash after the last batch was written but before its checkpoint commit.
    for commit_file in (tmp_path / "output/progress/commits").glob("*2*"):
        commit_file.unlink()
    replayed_df = feed.stream_score_orders(
        spark, f"{tmp_path}/tables", f"{tmp_path}/output"
    )
    assert_rows(replayed_df, to_tuples(streamed_df))


def test_each_file_is_ingested_exactly_once(in_pieces, odd_dir):
    files = read_table_rows(odd_dir, "order_files")
    expected = []
    for day, daily_files in by_hand.group_rows(
        files, lambda row: row["arrived_at"].date()
    ).items():
        accepted = [
            x
            for row in daily_files
            if (x := by_hand.CsvFile(row["file_bytes"]).orders())
        ]
        orders = [
            order for orders_by_line in accepted for order in orders_by_line.values()
        ]
        amounts = by_hand.finite_amounts(orders)
        file_counts = (
            len(daily_files),
            len(accepted),
            len(daily_files) - len(accepted),
        )
        order_stats = (len(orders), len(orders) - len(amounts), math.fsum(amounts))
        expected.append((day, *file_counts, *order_stats))
    assert_rows(in_pieces(feed.stream_file_intake, "order_files"), expected)


def test_backlog_is_processed_in_multiple_batches(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    output_dir = tmp_path / "output"
    for feed_id, hour in enumerate((5, 9, 7)):
        record = message(
            feed_id, 1, float(hour), sent_at=utc_datetime(2025, 7, 1, hour)
        )
        write_table(tables_dir, "order_feed", [record], str(feed_id))
    with settings(spark, {BATCH_BYTES.setting: "1"}):
        latest_df = feed.stream_latest_orders(spark, str(tables_dir), str(output_dir))
    assert_rows(latest_df.select("amount", "n_versions"), [(9.0, 3)])
    assert (
        len(AppendOnlyTable(spark, f"{output_dir}/latest_orders/changes").published())
        == 3
    )


def test_restart_reuses_initial_outlier_bounds(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    for batch_id, scale in enumerate((1.0, 1e6)):
        write_table(
            tables_dir, "order_rows", [make_order(n, n * scale) for n in range(10, 20)]
        )
        write_table(
            tables_dir, "order_feed", [message(batch_id, batch_id, 15.0)], str(batch_id)
        )
        totals_df = feed.stream_group_totals(spark, str(tables_dir), output_dir)
    assert_rows(totals_df.select("total", "count"), [(30.0, 2)])


def test_duplicates_are_dropped_before_shuffle(spark, tmp_path):
    tables_dir = write_table(
        tmp_path / "tables", "order_feed", [message(1, 1, 5.0)] * 5_000
    )
    messages_df = stream_table(spark, tables_dir, "order_feed")
    job = live_group_totals(messages_df, Bounds(0, 9), str(tmp_path / "output"))
    query = job.start(availableNow=True)
    query.awaitTermination()
    (state,) = [
        x for x in query.lastProgress.stateOperators if x.operatorName == "dedupe"
    ]
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        1,
        0,
    )
    assert any(name.startswith("rocksdb") for name in state.customMetrics)


def test_missing_feed_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="absent"):
        feed.stream_latest_orders(spark, str(tmp_path))


def test_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    tables_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "output")
    write_table(
        tables_dir,
        "order_rows",
        [
            make_order(1, 1.0),
            make_order(1, 1.0),
            make_order(2, 2.0),
            make_order(2, 2.5),
        ],
    )
    input_dir = write_table(
        tables_dir, "order_feed", [message(1, 2, None), message(2, 3, 3.0)]
    )
    merged_df = feed.merge_feed_into_orders(spark, input_dir, output_dir)
    assert_rows(
        merged_df.select("order_id", "amount"),
        [(1, 1.0), (1, 1.0), (2, None), (3, 3.0)],
    )
    first_run_rows = to_tuples(merged_df.drop("origin"))
    assert_rows(spark.read.parquet(f"{output_dir}/current/counts"), [(1, 1, 2)])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillsift.jobs.runs.Run.note", lambda *args: 1 / 0)
        feed.merge_feed_into_orders(spark, input_dir, output_dir)
    assert Versions(spark, output_dir).published() == {1: f"{output_dir}/current"}

    rerun_df = feed.merge_feed_into_orders(spark, input_dir, output_dir)
    assert_rows(rerun_df.drop("origin"), first_run_rows)
