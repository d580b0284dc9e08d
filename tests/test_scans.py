"""Tests for how many times the more expensive operators and jobs scan their input."""

import pytest

from tests.support import assert_rows, settings
from tillsift.jobs.intake import load_uploads
from tillsift.jobs.study import study_export
from tillsift.limits import BUCKET_ROWS, FILE_ROWS
from tillsift.models.evaluation import cross_validate
from tillsift.models.samples import select_amount_model_rows
from tillsift.operators.cleaning import clean
from tillsift.operators.profiling import describe
from tillsift.sources import uploads
from tillsift.sources.exports import SalesExport
from tillsift.sources.tables import read_table
from tillsift.streaming.order_index import OrderIndex


@pytest.fixture
def passes(spark, data_dir):
    """Return a function that runs a job on a table and reports rows read / rows in the table."""

    def count_scans(job, table_name="order_rows"):
        df = read_table(spark, data_dir, table_name)
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        job(df.mapInArrow(count_rows, df.schema))
        return rows_read.value / df.count()

    return count_scans


def test_describe_shares_scans_across_columns(passes):
    assert passes(describe) <= 4


def test_cross_validation_shares_scans_across_folds(passes):
    assert passes(lambda df: cross_validate(select_amount_model_rows(clean(df)))) <= 7


def test_study_scans_parsed_orders_at_most_eight_times(spark, passes, tmp_path):
    def run_study(orders_df):
        export = SalesExport(spark, "parsed already")
        export.loaded = orders_df
        study_export(export, str(tmp_path))

    assert passes(run_study) <= 8


def test_uploads_are_validated_once_and_parsed_once(passes, tmp_path, monkeypatch):
    with_faults, validations = uploads.with_faults, []
    monkeypatch.setattr(
        uploads, "with_faults", lambda df: validations.append(df) or with_faults(df)
    )
    assert (
        passes(lambda files_df: load_uploads(files_df, str(tmp_path)), "order_files")
        == 2
    )
    assert len(validations) == 1


def test_point_lookup_scans_small_fraction_of_stored_orders(spark, tmp_path):
    orders_df = spark.range(20_000).selectExpr("id AS order_id", "2 * id AS total")
    with settings(spark, {BUCKET_ROWS.setting: "1000"}):
        OrderIndex(orders_df, str(tmp_path), orders_df.count)
    index = OrderIndex(
        orders_df.where("raise_error('read again') IS NULL"),
        str(tmp_path),
        orders_df.count,
    )
    point_lookup_df = index.find(spark.range(77, 78).toDF("order_id"))
    assert point_lookup_df.collect() == [(77, 154)]
    scan = point_lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 1_200
    bulk_lookup_df = index.find(spark.range(18_000, 22_000).toDF("order_id"))
    assert_rows(bulk_lookup_df, [(n, 2 * n) for n in range(18_000, 20_000)])


@pytest.mark.parametrize("n_orders", [4_000, 24_000])
def test_order_index_splits_bucket_sort_across_tasks(spark, tmp_path, n_orders):
    orders_df = spark.range(n_orders).selectExpr("id AS order_id", "2 * id AS total")
    with settings(spark, {BUCKET_ROWS.setting: "10000", FILE_ROWS.setting: "1000"}):
        index = OrderIndex(orders_df, str(tmp_path), orders_df.count)
    tasks_df = index.rows.selectExpr(
        "regexp_extract(input_file_name(), 'part-([0-9]+)') AS task"
    )
    assert (
        max(row["count"] for row in tasks_df.groupBy("task").count().collect()) < 2_000
    )
    assert_rows(index.rows, [(n, 2 * n) for n in range(n_orders)])
    assert index.find(spark.range(77, 78).toDF("order_id")).collect() == [(77, 154)]
