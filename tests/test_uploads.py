"""Tests for upload validation and ingestion against a line-by-line Python reference parser."""

import math

import pytest

from tests import by_hand
from tests.odd_tables import BOM, HEADER
from tests.support import (
    assert_rows,
    settings,
    read_table_rows,
    to_tuples,
    make_upload,
    write_table,
)
from tillsift.jobs.intake import IngestionStore
from tillsift.limits import UPLOAD_BYTES
from tillsift.plans import uploads, whole_jobs
from tillsift.schema import ORDER_COLUMNS, REQUIRED_COLUMNS
from tillsift.sources.versions import Versions


@pytest.fixture(scope="module")
def files(folder):
    rows = read_table_rows(folder, "order_files")
    return [row | {"csv": by_hand.CsvFile(row["file_bytes"])} for row in rows]


@pytest.fixture
def whole_or_in_pieces(either_plan, monkeypatch):
    monkeypatch.setattr("tillsift.sources.uploads.PIECE_LINES", 2)


@pytest.mark.usefixtures("whole_or_in_pieces")
def test_validation_reports_first_error_and_line_number(spark, folder, files):
    result_df = uploads.csv_file_gate(spark, folder)
    assert_rows(
        result_df.drop("message"), [(x["file_id"], *x["csv"].verdict()) for x in files]
    )
    columns_by_file = {x["file_id"]: x["csv"].names for x in files}
    for row in result_df.collect():
        assert (row.message is None) == (row.status == "ok")
        assert (
            row.status != "missing_columns"
            or ", ".join(columns_by_file[row.file_id]) in row.message
        )


@pytest.mark.usefixtures("whole_or_in_pieces")
def test_accepted_files_are_loaded_by_column_name(spark, folder, files):
    expected = [
        (x["file_id"], line_no, *order.values())
        for x in files
        for line_no, order in x["csv"].orders().items()
    ]
    assert_rows(uploads.csv_ingest_orders(spark, folder), expected)


@pytest.mark.usefixtures("whole_or_in_pieces")
def test_all_malformed_lines_are_quarantined(spark, folder, files):
    def get_line_details(csv, line_no):
        fields = csv.fields[line_no]
        return (len(fields), csv.lines[line_no].decode()) if fields else (None, None)

    expected = [
        (x["file_id"], line_no, reason, *get_line_details(x["csv"], line_no))
        for x in files
        for line_no, reason in x["csv"].faults.items()
    ]
    assert_rows(uploads.csv_bad_line_quarantine(spark, folder), expected)


def test_encoding_audit_counts_invalid_utf8_lines(spark, folder, files):
    expected = []
    for x in files:
        content = x["file_bytes"]
        n_invalid = list(x["csv"].faults.values()).count("encoding")
        file_stats = (len(content), content.startswith(BOM), len(x["csv"].lines))
        expected.append(
            (x["file_id"], x["file_name"], *file_stats, n_invalid, n_invalid == 0)
        )
    assert_rows(uploads.csv_encoding_audit(spark, folder), expected)


def test_header_audit_groups_readable_files_by_header(spark, folder, files):
    readable_files = [x for x in files if x["csv"].names]
    files_by_header = by_hand.group_rows(
        readable_files, lambda x: x["csv"].lines[x["csv"].header_no].decode()
    )
    expected = []
    for header, group in files_by_header.items():
        columns, arrival_times = group[0]["csv"].names, [x["arrived_at"] for x in group]
        missing = [name for name in REQUIRED_COLUMNS if name not in columns]
        unknown = [name for name in columns if name not in ORDER_COLUMNS]
        expected.append(
            (
                header,
                columns,
                missing,
                unknown,
                len(group),
                min(arrival_times),
                max(arrival_times),
            )
        )
    assert_rows(uploads.csv_header_audit(spark, folder), expected)


@pytest.mark.usefixtures("whole_or_in_pieces")
def test_cleaning_uses_per_file_outlier_bounds(spark, folder, files):
    def compute_cleaning_stats(orders):
        amounts = [order["amount"] for order in orders if order["amount"] is not None]
        if not amounts:
            return (len(orders), len(orders), 0, 0, *[None] * 5)
        lower, upper = by_hand.fence(amounts)
        inliers = [amount for amount in amounts if lower <= amount <= upper]
        counts = (
            len(orders),
            len(orders) - len(amounts),
            len(amounts) - len(inliers),
            len(inliers),
        )
        quartiles = (by_hand.quantile(amounts, p) for p in (0.25, 0.75))
        return (*counts, *quartiles, lower, upper, math.fsum(inliers))

    accepted = {x["file_id"]: orders for x in files if (orders := x["csv"].orders())}
    expected = [
        (file_id, *compute_cleaning_stats(orders.values()))
        for file_id, orders in accepted.items()
    ]
    assert_rows(uploads.per_file_cleaning_account(spark, folder), expected)


def test_cleaning_stats_with_overflowing_amounts_are_unaffected_by_chunking(
    spark, tmp_path
):
    amounts_per_file = [
        (1, 2, 3, 4, "1e999"),
        (1, 2, 3, "1e999"),
        ("-1e999", 2, 3, 4),
        (1, "1e999", "1e999"),
    ]
    contents = [
        HEADER + "".join(f"1,a,b,{x}\n" for x in amounts).encode()
        for amounts in amounts_per_file
    ]
    input_dir = write_table(
        tmp_path, "order_files", [make_upload(*file) for file in enumerate(contents)]
    )
    unchunked_rows = to_tuples(uploads.per_file_cleaning_account(spark, input_dir))
    assert (0, 5, 0, 1, 4, 2.0, 4.0, -1.0, 7.0, 10.0) in unchunked_rows
    with settings(spark, {UPLOAD_BYTES.setting: "1"}):
        assert_rows(uploads.per_file_cleaning_account(spark, input_dir), unchunked_rows)


def test_summary_aggregates_accepted_files_and_lists_rejected_files(
    spark, folder, files, tmp_path
):
    cleaned_orders = by_hand.clean(
        order for x in files for order in x["csv"].orders().values()
    )
    groups = by_hand.group_rows(
        cleaned_orders, lambda order: (order["region"], order["category"])
    )
    totals = sorted(
        (-math.fsum(by_hand.finite_amounts(x)), key, len(x))
        for key, x in groups.items()
    )
    assert_rows(
        whole_jobs.uploaded_files_summary_job(spark, folder, str(tmp_path)),
        [
            (rank, *key, -total, -total / n, n)
            for rank, (total, key, n) in enumerate(totals, start=1)
        ],
    )
    rejected_df = spark.read.parquet(
        f"{Versions(spark, str(tmp_path)).current()}/rejected_files"
    )
    statuses = [(x["file_id"], x["csv"].verdict()[0]) for x in files]
    assert_rows(
        rejected_df.select("file_id", "status"), [x for x in statuses if x[1] != "ok"]
    )


def test_ingestion_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    tables_dir = tmp_path / "tables"
    output_dir = str(tmp_path / "loaded")
    input_dir = write_table(
        tables_dir, "order_files", [make_upload(1, HEADER + b"1,a,b,5\n")], "first"
    )
    uploads.csv_ingest_orders(spark, input_dir, output_dir)
    write_table(
        tables_dir,
        "order_files",
        [make_upload(2, HEADER + b"1,a,b,5\n"), make_upload(3, b"")],
        "second",
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tillsift.sources.storage.write_text", lambda *args: 1 / 0)
        uploads.csv_ingest_orders(spark, input_dir, output_dir)
    assert_rows(
        IngestionStore(spark, output_dir).read().orders.select("file_id"), [(1,)]
    )

    for _ in range(2):
        loaded_df = uploads.csv_ingest_orders(spark, input_dir, output_dir)
        assert_rows(loaded_df.select("file_id", "line_no"), [(1, 2), (2, 2)])
    assert IngestionStore(spark, output_dir).read().files.count() == 3
